"""The gold reports, built from per-customer summaries, equal their plain
join definitions - including repeated customer rows, missing children and
NULL amounts - and hand-computed cases."""

import collections
import datetime as dt
import itertools
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from switchyard.plans import adhoc, reports
from tests.helpers import normalise, sorted_columns

CUST = "customer_id string, full_name string, customer_email string, customer_phone string, dob date, " \
       "system_status string, connection_type string, value_segment string"
BILL = "billing_id string, customer_id string, billing_date date, due_date date, payment_date date, bill_amount double"
RATE = "customer_id string, rating int, feedback string"
DEV = "customer_id string, imei_tac string, brand_name string, model_name string, os_name string, os_vendor string"
PLAN = "tier string, voice_service string, mobile_data string, message string, spam_detection string, " \
       "fraud_prevention string, ott string, emergency string"


def make_tables(spark, seed):
    rnd = random.Random(seed)
    ids = [f"C{i}" for i in range(6)]
    day = dt.date(2024, 1, 1)
    customers = []
    for cid in ids[:5]:
        for _ in range(rnd.choice([1, 1, 2])):  # repeated customer rows
            customers.append((cid, rnd.choice(["Ann", "Bo"]), None, None, None,
                              rnd.choice(["Active", "Suspended"]), "Prepaid",
                              rnd.choice(["Gold", "Silver", "Basic"])))
    bills = [(f"B{i}", rnd.choice(ids), day + dt.timedelta(rnd.randrange(60)), None,
              rnd.choice([None, day + dt.timedelta(rnd.randrange(90))]),
              rnd.choice([None, round(rnd.uniform(-5, 90), 2)]))
             for i in range(rnd.randrange(0, 14))]
    ratings = [(rnd.choice(ids), rnd.choice([None, 0, 1, 2, 3, 4, 5]), "x") for _ in range(rnd.randrange(0, 10))]
    devices = [(rnd.choice(ids), rnd.choice(["T1", "T2", "T3", "Not Available"]), rnd.choice(["Acme", "Zed"]),
                "m", rnd.choice(["Android", "LG OS", "android"]), "v") for _ in range(rnd.randrange(0, 10))]
    plans = [("Gold", "Yes", "Yes", "Yes", "No", "No", "Yes", "Yes"), ("Gold", "Yes", "No", "Yes", "No", "No", "No", "Yes"),
             ("Silver", "No", "Yes", "Yes", "No", "No", "No", "Yes")]
    return (spark.createDataFrame(customers, CUST), spark.createDataFrame(bills, BILL),
            spark.createDataFrame(ratings, RATE), spark.createDataFrame(devices, DEV),
            spark.createDataFrame(plans, PLAN))


def combine(rows, *sides):
    """Every tuple of a customer row with one matching row of each side.  A side is
    ``(rows, matches, keep)``; with ``keep``, None stands in where nothing matches."""
    for row in rows:
        found = [[r for r in side if matches(row, r)] or ([None] if keep else []) for side, matches, keep in sides]
        for chosen in itertools.product(*found):
            yield (row, *chosen)


def by(key, tuples):
    groups = collections.defaultdict(list)
    for t in tuples:
        groups[key(t)].append(t)
    return groups.items()


def values(group, side, name):
    """The non-null values of one column over a group of combinations."""
    return [t[side][name] for t in group if t[side] is not None and t[side][name] is not None]


def mean(xs):
    return sum(xs) / len(xs) if xs else None


def total(xs):
    return sum(xs) if xs else None


def days(paid, billed):
    return (max(paid) - min(billed)).days if paid and billed else None


def own(c, r):
    return c["customer_id"] == r["customer_id"]


def own_plan(c, p):
    return c["value_segment"] == p["tier"]


def expected_churn(customers, ratings, bills, devices):
    everything = combine(customers, (ratings, own, True), (bills, own, True), (devices, own, True))
    for key, g in by(lambda t: (t[0]["customer_id"], t[0]["value_segment"], t[0]["system_status"]), everything):
        rating = mean(values(g, 1, "rating"))
        yield (*key, None if rating is None else int(rating), len(values(g, 2, "billing_id")), len(values(g, 3, "imei_tac")),
               len(values(g, 2, "payment_date")), len(g) if key[2] == "Suspended" else 0)


def expected_satisfaction(customers, ratings, bills, plans, devices):
    everything = combine(customers, (ratings, own, True), (bills, own, True), (plans, own_plan, True), (devices, own, True))
    for key, g in by(lambda t: (t[0]["customer_id"], t[0]["full_name"], t[0]["value_segment"]), everything):
        scores, paid = values(g, 1, "rating"), values(g, 2, "payment_date")
        yield (*key, mean(scores), values(g, 3, "voice_service").count("Yes"), values(g, 3, "mobile_data").count("Yes"),
               len(values(g, 2, "billing_id")), total(values(g, 2, "bill_amount")), days(paid, values(g, 2, "billing_date")),
               len(values(g, 4, "imei_tac")), len(paid), values(g, 0, "system_status").count("Suspended"),
               sum(x <= 2 for x in scores) / len(g), sum(x >= 4 for x in scores) / len(g))


def expected_lifetime(customers, bills):
    for key, g in by(lambda t: (t[0]["customer_id"], t[0]["full_name"], t[0]["value_segment"]), combine(customers, (bills, own, False))):
        amount, span = total(values(g, 1, "bill_amount")), days(values(g, 1, "payment_date"), values(g, 1, "billing_date"))
        yield (*key, amount, len(g), span, None if amount is None else amount / len(g),
               amount / span if span and amount is not None else None)


def expected_device_spend(customers, bills, devices):
    pairs = combine(customers, (bills, own, False), (devices, own, False))
    for key, g in by(lambda t: (t[0]["customer_id"], t[0]["full_name"], t[0]["value_segment"], t[2]["os_name"], t[2]["brand_name"]), pairs):
        yield (*key, total(values(g, 1, "bill_amount")))


def expected_tiers(customers, ratings, bills):
    for tier, g in by(lambda t: t[0]["value_segment"], combine(customers, (ratings, own, False), (bills, own, False))):
        yield tier, mean(values(g, 1, "rating")), total(values(g, 2, "bill_amount"))


def expected_brands(devices, bills):
    for brand, g in by(lambda t: t[0]["brand_name"], combine(devices, (bills, own, True))):
        distinct = [(0, "customer_id"), (0, "imei_tac"), (1, "billing_id"), (1, "payment_date")]
        yield brand, *(len(set(values(g, side, name))) for side, name in distinct)


def same(report, expected):
    return normalise([tuple(r) for r in report.collect()]) == normalise(list(expected))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(min_value=0, max_value=10_000))
def test_reports_equal_loops_over_all_combinations(spark, seed):
    frames = make_tables(spark, seed)
    customers, bills, ratings, devices, plans = frames
    c, b, r, d, p = (f.collect() for f in frames)
    assert same(reports.churn_features(customers, ratings, bills, devices), expected_churn(c, r, b, d))
    assert same(reports.customer_satisfaction(customers, ratings, bills, plans, devices), expected_satisfaction(c, r, b, p, d))
    assert same(reports.customer_lifetime_value(customers, bills), expected_lifetime(c, b))
    assert same(reports.customer_device_spend(customers, bills, devices), expected_device_spend(c, b, d))
    assert same(reports.tier_ratings(customers, ratings, bills), expected_tiers(c, r, b))
    assert same(reports.brand_preference(devices, bills), expected_brands(d, b))


def test_churn_hand_case(spark):
    ci = spark.createDataFrame([("C1", "A", None, None, None, "Active", "P", "Gold")], CUST)
    cr = spark.createDataFrame([("C1", 3, "x"), ("C1", 4, "y")], RATE)
    d = dt.date(2024, 1, 1)
    bi = spark.createDataFrame([(f"B{i}", "C1", d, None, d, 1.0) for i in range(3)], BILL)
    di = spark.createDataFrame([("C1", "T1", "Acme", "m", "Android", "v"), ("C1", "T2", "Acme", "m", "Android", "v")], DEV)
    r = reports.churn_features(ci, cr, bi, di).collect()[0]
    assert (r.avg_rating, r.total_transactions, r.total_devices_used, r.days_active) == (3, 12, 12, 12)


def test_satisfaction_customer_without_children(spark):
    ci = spark.createDataFrame([("C9", "Z", None, None, None, "Active", "P", "Basic")], CUST)
    def empty(schema):
        return spark.createDataFrame([], schema)

    r = reports.customer_satisfaction(ci, empty(RATE), empty(BILL), empty(PLAN), empty(DEV)).collect()[0]
    assert (r.voice_service_count, r.total_transactions, r.total_devices_used, r.days_active,
            r.suspended_status_count) == (0, 0, 0, 0, 0)
    assert (r.low_rating_ratio, r.high_rating_ratio) == (0.0, 0.0)
    assert (r.avg_rating, r.total_billing_amount, r.customer_tenure) == (None, None, None)


def test_clv_same_day_payment_and_repeated_customer(spark):
    d = dt.date(2024, 5, 1)
    ci = spark.createDataFrame([("C1", "A", None, None, None, "Active", "P", "Gold")] * 2, CUST)
    bi = spark.createDataFrame([("B1", "C1", d, None, d, 10.0)], BILL)
    r = reports.customer_lifetime_value(ci, bi).collect()[0]
    assert (r.total_billing_amount, r.total_transactions, r.days_active, r.avg_transaction_amount,
            r.daily_revenue) == (20.0, 2, 0, 10.0, None)


def test_billing_trend_ties(spark):
    d = dt.date(2024, 1, 1)
    bi = spark.createDataFrame([("B1", "C1", d, None, None, 10.0), ("B2", "C1", d, None, None, 20.0),
                                ("B3", "C1", d, None, None, 60.0)], BILL)
    rows = adhoc.billing_trend(bi).collect()
    assert [(r.avg_bill_amount, r.previous_bill_amount) for r in rows] == [(10.0, None), (10.0, 10.0), (15.0, 20.0)]


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_billing_trend_equals_running_over_each_account(spark, reuse):
    rnd = random.Random(5)
    d = dt.date(2024, 1, 1)
    rows = [(f"B{i:03d}", rnd.choice(["C1", "C1", "C1", "C2", None]), rnd.choice([None, d + dt.timedelta(rnd.randrange(150))]),
             None, None, rnd.choice([None, float(rnd.randrange(100))])) for i in range(120)]
    expected, seen, last = [], {}, {}
    for bill, customer, date, _, _, amount in sorted(rows, key=lambda r: (r[1] or "", r[2] or dt.date.min, r[0])):
        known = seen.setdefault(customer, [])
        expected.append((customer, date, amount, sum(known) / len(known) if known else amount, last.get(customer)))
        last[customer] = amount
        known += [amount] if amount is not None else []
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        assert [tuple(r) for r in adhoc.billing_trend(spark.createDataFrame(rows, BILL)).collect()] == expected
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_bills_are_not_sorted_to_find_their_owners(spark, large_tables):
    devices = spark.createDataFrame([("a", "1", "X"), ("a", "2", "X"), ("b", "3", "Y")], "customer_id string, imei_tac string, brand_name string")
    bills = spark.createDataFrame([("a", "b1", "2024-01-01"), ("a", "b1", "2024-01-01"), ("a", "b2", None)], "customer_id string, billing_id string, payment_date string")
    found = reports.brand_preference(devices, bills)
    assert normalise(found.collect()) == normalise([("X", 1, 2, 2, 1), ("Y", 1, 1, 0, 0)])
    assert "billing_id" not in sorted_columns(found)
