"""Sessions, correction history, snapshots, directory and cohorts on hand-made rows."""

import datetime as dt
import re

from pyspark.sql import functions as F

from switchyard.plans import billing_history, call_patterns, departures, subscribers
from switchyard.plans.churn import ranking_quality
from switchyard.plans.reports import monthly_billing_totals
from switchyard.plans.silver import silver_billing, silver_customers
from switchyard.plans.tables import RAW_SCHEMAS
from tests.helpers import data_dir


def calls_at(spark, seconds, caller="1"):
    start = dt.datetime(2024, 10, 1)
    rows = [(caller, str(i % 7), str(start + dt.timedelta(seconds=s)), None, "x", None) for i, s in enumerate(seconds)]
    return spark.createDataFrame(rows, RAW_SCHEMAS["calls"])


def test_a_session_across_many_pieces_stays_whole(spark):
    # A call every 30 minutes for ten days, then one a second too late.
    steps = [1800 * i for i in range(480)]
    rows = call_patterns.caller_sessions(calls_at(spark, [*steps, *steps[:5], steps[-1] + 1801])).orderBy("session_start").collect()
    assert [(r.calls, r.distinct_receivers, r.locations) for r in rows][0][0] >= 480 and len(rows) == 2
    assert rows[1].calls == 1 and rows[0].last_start - rows[0].session_start == dt.timedelta(seconds=steps[-1])
    short = call_patterns.caller_sessions(calls_at(spark, steps), piece=600).collect()
    assert len(short) == 1 and short[0].calls == 480


def test_calls_of_one_caller_spread_over_pieces(spark):
    plan = call_patterns.caller_sessions(calls_at(spark, [0, 1]))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(caller_number" in plan and "_piece" in plan


def test_copies_of_a_call_need_no_shuffle_of_their_own(spark):
    plan = call_patterns.caller_sessions(calls_at(spark, [0, 1]))._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\([^)]*suspected_reason", plan)


BILL = "billing_id string, customer_id string, billing_date string, due_date string, payment_date string, bill_amount string"


def test_a_bill_is_compared_with_its_latest_earlier_version(spark):
    day = "2024-01-01"
    base = spark.createDataFrame([("a", "c", day, day, None, "1"), ("b", "c", day, day, None, None)], BILL)
    batches = [(1, "a", "c", day, day, None, "2"), (3, "a", "c", day, day, day, "2"), (3, "a", "c", day, day, day, "2"), (2, "b", "c", day, day, None, None),
               (2, "n", None, None, None, None, "5"), (1, None, "c", day, day, None, "9")]
    found = {(r.batch, r.billing_id): r for r in billing_history.billing_change_log(base, spark.createDataFrame(batches, f"batch int, {BILL}")).collect()}
    assert {k: (r.change, r.changed_columns) for k, r in found.items()} == {
        (1, "a"): ("updated", ["bill_amount"]), (3, "a"): ("updated", ["payment_date"]), (2, "b"): ("unchanged", []), (2, "n"): ("inserted", [])}
    assert found[3, "a"].old_amount == "2" and found[3, "a"].new_payment_date == dt.date(2024, 1, 1)


def test_later_rows_change_only_the_label(spark):
    bills = spark.sql("SELECT 'a' customer_id, date'2024-05-01' billing_date, date'2024-08-01' payment_date, 5D bill_amount")
    later = spark.sql("SELECT 'a' customer_id, date'2024-07-01' billing_date, date'2024-07-02' payment_date, 9D bill_amount")
    customers = spark.createDataFrame([("a",), ("a",)], "customer_id string")
    events = lambda *rows: spark.createDataFrame([(*r, "Port-out") for r in rows], RAW_SCHEMAS["churn_events"])
    at = lambda b, e: [tuple(r) for r in departures.churn_training_set(customers, b, e).filter("snapshot_date = '2024-07-01'").collect()]
    (stays,), (leaves,) = at(bills, events()), at(bills.union(later), events(("a", "2024-09-28"), ("a", "unknown")))
    assert stays == (dt.date(2024, 7, 1), "a", 1, 1, 5.0, 1, 61, False)
    assert leaves[:-1] == stays[:-1] and leaves[-1] is True
    assert at(bills, events(("a", "2024-09-29"))) == [stays] and at(bills, events(("a", "2024-06-30"))) == []


def test_departures_from_the_last_snapshot_on_change_no_probability(spark):
    read = lambda name: spark.read.parquet(f"{data_dir('sf0.1')}/{name}.parquet")
    events = read("churn_events")
    rows = departures.churn_training_set(silver_customers(read("customers")), silver_billing(read("billing")), events).cache()
    last = F.col("snapshot_date") == departures.SNAPSHOTS[-1]
    folder = spark.conf.get("spark.sql.warehouse.dir") + "/outcome_model"
    scores = departures.score_outcomes(departures.train_outcome_model(rows.filter(~last), folder), rows.filter(last))
    quality = ranking_quality(scores.withColumn("label", F.col("churned").cast("double"))).first()
    assert quality.area_under_roc >= 0.7 and quality.churned >= 100
    early = events.filter(~F.coalesce(F.col("event_date") >= departures.SNAPSHOTS[-1], F.lit(False)))
    again = departures.churn_training_set(silver_customers(read("customers")), silver_billing(read("billing")), early)
    inputs = ["snapshot_date", "customer_id", *departures.INPUTS]
    # Earlier labels look at most 90 days ahead, so they end before the last snapshot.
    assert again.filter(~last).exceptAll(rows.filter(~last)).isEmpty() and again.select(inputs).exceptAll(rows.select(inputs)).isEmpty()


def test_spellings_of_one_number_are_one_row(spark):
    customers = spark.createDataFrame([("b", "(201) 555-0123"), ("a", "+12015550123"), ("a", "02015550123"), (None, "2015550199"), ("c", "911")],
                                      "customer_id string, customer_phone string")
    calls = spark.createDataFrame([("12015550123", "2015550123"), ("2015550123", "+442015550123")], "caller_number string, receiver_number string")
    assert [tuple(r) for r in subscribers.subscriber_phone_directory(customers, calls).collect()] == [("2015550123", ["a", "b"], 2, 1)]


def test_repeated_bills_change_only_the_amount(spark):
    bills = spark.sql("SELECT 'a' customer_id, date'2024-01-31' billing_date, 5D bill_amount UNION ALL SELECT 'a', date'2024-03-01', 2D UNION ALL "
                      "SELECT 'b', date'2024-01-01', NULL")
    rows = lambda df: {(r.cohort_month.month, r.months_since): tuple(r)[2:] for r in billing_history.billing_retention_cohorts(df).collect()}
    assert rows(bills) == {(1, 0): (2, 2, 1.0, 5.0), (1, 2): (2, 1, 0.5, 2.0)}
    assert rows(bills.union(bills)) == {(1, 0): (2, 2, 1.0, 10.0), (1, 2): (2, 1, 0.5, 4.0)}


def test_one_absurd_amount_stops_no_total(spark):
    bills = spark.sql("SELECT date'2024-01-31' billing_date, 5D bill_amount UNION ALL SELECT date'2024-01-30', 1e34")
    assert monthly_billing_totals(bills).first().total_bill_amount == 5.0
