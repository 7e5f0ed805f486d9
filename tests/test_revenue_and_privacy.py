"""Releases, restatements, the purge of departed subscribers, simultaneous calls and spikes on hand-made rows."""

import datetime as dt

from switchyard.plans import call_patterns, feedback, privacy, revenue
from switchyard.plans.tables import RAW_SCHEMAS
from tests.helpers import normalise, shuffled_rows

BILL = RAW_SCHEMAS["billing"]


def warehouse(spark, name):
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/{name}"


def test_a_release_stays_whole_while_totals_are_published_again(spark):
    rows = [("b1", "a", "2024-01-05", None, None, "10"), ("b1", "a", "2024-01-05", None, None, "10"), ("b2", "x", "2024-01-06", None, None, "n/a"),
            ("b3", "x", None, None, None, "2.5")]
    customers = spark.createDataFrame([("a",) + (None,) * 7, ("a",) + (None,) * 7], RAW_SCHEMAS["customers"])
    revenue.publish_revenue(spark.createDataFrame(rows, BILL), customers)
    released = revenue.released_revenue(spark)
    revenue.publish_totals(spark.sql("SELECT date'2024-01-01' billing_date, 999D bill_amount"))
    for frames in (released, revenue.released_revenue(spark)):
        found = {r.billing_month: tuple(r)[2:] for r in revenue.revenue_reconciliation(**frames).collect()}
        assert found == {1: (3, 1, 20.0, 20.0, 1, 10.0, 1, 0.0), None: (1, 0, 2.5, 2.5, 0, 0.0, 1, 2.5)}


def test_a_month_emptied_by_a_correction_is_still_reported(spark):
    base = spark.createDataFrame([("b1", "a", "2024-01-05", None, None, "10")], BILL)
    moved = [(batch, "b1", "a", "2024-02-05", None, None, "12") for batch in (1, 2)]
    rows = revenue.revenue_restatement(base, spark.createDataFrame(moved, RAW_SCHEMAS["billing_increments"]), warehouse(spark, "restated")).collect()
    assert {(r.run, r.billing_month): tuple(r)[3:] for r in rows} == {
        (0, 1): (1, 0, 10.0, None), (1, 1): (0, 0, None, 10.0), (1, 2): (1, 1, 12.0, None), (2, 2): (1, 1, 12.0, 12.0)}


def test_purging_twice_changes_nothing_more(spark):
    frame = lambda name, *rows: spark.createDataFrame([r + (None,) * (RAW_SCHEMAS[name].count(",") + 1 - len(r)) for r in rows], RAW_SCHEMAS[name])
    # Made-up subscribers: "old" left long ago, "back" left but was billed later, "here" shares a number with "old".
    raw = {"customers": frame("customers", ("old", None, None, "2015550101"), ("old", None, None, "2015550102"), ("here", None, None, "2015550102"), (None,)),
           "ratings": frame("ratings", ("old", 1), ("back", 2)), "devices": frame("devices", ("old",), ("old",), ("here",)),
           "churn_events": frame("churn_events", ("old", "2022-01-01"), ("back", "2022-01-01"), (None, "2020-01-01"), ("here", "soon")),
           "billing": frame("billing", ("b1", "old", "2021-12-31"), ("b2", None, "2024-01-01")),
           "billing_increments": frame("billing_increments", (1, "b3", "back", "2022-01-02")),
           "calls": frame("calls", ("1-201-555-0101", "2015550102"), ("2015550102", None))}
    report = lambda df: {r.table_name: tuple(r)[1:] for r in df.collect()}
    first = warehouse(spark, "purged")
    assert report(privacy.purge_departed(raw, first)) == {
        "customers": (4, 2, 0), "ratings": (2, 1, 0), "devices": (3, 2, 0), "churn_events": (4, 1, 0), "billing": (2, 0, 1),
        "billing_increments": (1, 0, 0), "calls": (2, 0, 1)}
    purged = {name: spark.read.parquet(f"{first}/{name}") for name in raw}
    assert normalise(purged["calls"].select("caller_number", "receiver_number").collect()) == normalise([(None, "2015550102"), ("2015550102", None)])
    assert normalise(purged["billing"].select("billing_id", "customer_id").collect()) == normalise([("b1", None), ("b2", None)])
    assert all(removed == masked == 0 for _, removed, masked in report(privacy.purge_departed(purged, warehouse(spark, "purged_again"))).values())


def test_calls_across_many_pieces_count_as_simultaneous(spark):
    at = lambda minute: str(dt.datetime(2024, 10, 1) + dt.timedelta(minutes=minute))
    spans = [("1", "r", at(0), at(600), "x", " Oslo"), ("1", "r", at(500), at(510), "x", "oslo"), ("1", "r", at(505), at(520), "x", None),
             ("1", "r", at(600), at(610), "x", "Rome"), ("1", "r", at(605), at(605), "x", "Rome"), ("2", "r", at(0), at(5), "x", "a"), ("2", "r", at(5), at(9), "x", "b"),
             ("3", "r", at(0), at(5), "x", "a"), ("3", "s", at(0), at(5), "x", "b"), ("3", "s", at(0), at(5), "x", "b")]
    calls = spark.createDataFrame(spans, RAW_SCHEMAS["calls"])
    # All numbers in pieces, number 1 alone, and none.
    for piece, busy in [(60, 0), (86400, 0), (60, 3), (86400, 3), (60, 99)]:
        rows = {r.caller_number: (r.peak_calls, str(r.peak_start), r.overlapping_calls, r.calls_elsewhere)
                for r in call_patterns.simultaneous_calls(calls, piece, busy).collect()}
        assert rows == {"1": (3, at(505), 3, 0), "3": (2, at(0), 2, 2)}


def test_simultaneous_calls_shuffle_little_more_than_the_calls(spark):
    # Made-up calls of many numbers, two of each at a time.
    calls = spark.range(20000).selectExpr(
        "cast(id % 5000 AS string) AS caller_number", "cast(id AS string) AS receiver_number", "'2024-10-01 10:00:00' AS start_time",
        "concat('2024-10-01 10:01:', 10 + id % 50) AS end_time", "'x' AS suspected_reason", "cast(id % 7 AS string) AS location")
    found = call_patterns.simultaneous_calls(calls)
    assert found.count() == 5000
    assert shuffled_rows(found) < 2 * 20000


def test_only_hours_above_the_week_before_are_alerts(spark):
    start = dt.datetime(2024, 10, 1)
    hours = [("a", start + dt.timedelta(hours=h), n) for h, n in [(0, 20), (167, 50), *[(h, 10) for h in range(200, 368)], (368, 10), (369, 11), (370, 11)]]
    rows = call_patterns.fraud_spike_alerts(spark.createDataFrame([*hours, (None, start, 99)], "location string, window_start timestamp, calls bigint"))
    found = {(r.window_start - start) // dt.timedelta(hours=1): (r.expected, round(r.deviation, 6)) for r in rows.collect()}
    # Hour 368 equals a steady week and is no alert; 369 exceeds it, and so still does 370.
    assert found[369] == (10.0, 0.0) and 368 not in found and 370 in found and 0 not in found and 167 not in found


def test_terms_count_once_for_each_response(spark):
    ratings = spark.createDataFrame([("a", 1, "Good, GOOD\nnetwork!"), ("b", 5, "good"), ("c", None, "good"), ("d", 4, "Not Available"), ("e", 3, "?!")],
                                    RAW_SCHEMAS["ratings"])
    found = {r.term: tuple(r)[1:] for r in feedback.feedback_terms(ratings).collect()}
    assert found == {"good": (2, 3.0, 0.5, 0.5), "network": (1, 1.0, 1.0, 0.0), "good good": (1, 1.0, 1.0, 0.0), "good network": (1, 1.0, 1.0, 0.0)}
