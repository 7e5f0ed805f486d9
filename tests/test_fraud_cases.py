"""Hand-computed cases for the call reports, and the reports with ANSI off."""

import pytest

from switchyard.plans import fraud, jobs, reports
from switchyard.plans.silver import silver_customers
from tests.helpers import data_dir, diff, sorted_columns

CALLS = ",".join(f"{c} string" for c in fraud.CALL_COLUMNS)
CUSTOMERS = ("customer_id string, full_name string, customer_email string, customer_phone string, dob string, "
             "system_status string, connection_type string, value_segment string")


def customers(spark):
    # Made-up subscribers for the test.
    raw = spark.createDataFrame([
        ("C1", "Ann", None, "2000000001", None, "Active", "Prepaid", "Gold"),
        ("C2", "Bo", None, "2000000002", None, "Active", "Prepaid", "Silver"),
        ("C3", "Cy", None, None, None, "Active", "Prepaid", "Gold"),
    ], CUSTOMERS)
    return silver_customers(raw)


def test_self_call_two_party_call_and_unmatched_numbers(spark):
    calls = spark.createDataFrame([
        ("2000000001", "2000000001", None, None, "r", None),   # self-call
        ("2000000001", "2000000002", None, None, "r", None),   # two subscribers
        ("Not Available", "9", None, None, "r", None),          # placeholder never matches
        (None, None, None, None, "r", None),
    ], CALLS)
    pairs = fraud.fraud_customer_match(calls, customers(spark)).collect()
    assert sorted((r.caller_number, r.receiver_number, r.customer_id) for r in pairs) == [
        ("2000000001", "2000000001", "C1"), ("2000000001", "2000000002", "C1"),
        ("2000000001", "2000000002", "C2")]
    exposure = {r.customer_id: (r.calls_made, r.calls_received, r.distinct_reasons)
                for r in fraud.customer_fraud_exposure(calls, customers(spark)).collect()}
    assert exposure == {"C1": (2, 1, 1), "C2": (0, 1, 1)}
    segments = {(r.value_segment, r.suspected_reason): r.matched_calls
                for r in fraud.fraud_reason_by_segment(calls, customers(spark)).collect()}
    assert segments == {("Gold", "r"): 2, ("Silver", "r"): 1}


def test_calls_are_not_sorted_to_find_their_subscribers(spark, large_tables):
    calls = spark.range(100).selectExpr("cast(2000000000 + id AS string) AS caller_number", *[f"'x' AS {c}" for c in fraud.CALL_COLUMNS[1:]])
    found = fraud.fraud_customer_match(calls, customers(spark))
    assert found.count() == 2
    assert "caller_number" not in sorted_columns(found)


def test_location_counts_with_null_and_late_rows(spark):
    calls = spark.createDataFrame([("1", "2", None, None, None, "X"), ("1", "2", None, None, None, None),
                                   ("1", "2", None, None, None, "X")], CALLS)
    got = {r.location: r.no_of_fraud_calls for r in fraud.fraud_calls_by_location(calls).collect()}
    assert got == {"X": 2, None: 0}


def test_durations_parse_exact_pattern_only(spark):
    calls = spark.createDataFrame([
        ("1", "2", "2024-10-01 10:00:00", "2024-10-01 10:01:30", "a", None),
        ("1", "2", "2024-10-01 10:00:00", "2024-10-01 09:59:00", "a", None),   # negative kept
        ("1", "2", "2024-10-01T10:00:00Z", "2024-10-01 10:01:00", "a", None),  # other shape
        ("1", "2", "unknown", "2024-10-01 10:01:00", "b", None),
        ("1", "2", "2024-02-30 10:00:00", "2024-03-01 10:00:00", "b", None),   # impossible date
    ], CALLS)
    got = {r.suspected_reason: r.avg for r in fraud.call_duration_by_reason(calls).collect()}
    assert got == {"a": 15.0, "b": None}


REPORTS = {
    "customer_satisfaction": (jobs.customer_satisfaction, reports.CUSTOMER_SATISFACTION_SQL),
    "churn_features": (jobs.churn_features, reports.CHURN_FEATURES_SQL),
    "customer_lifetime_value": (jobs.customer_lifetime_value, reports.CUSTOMER_LIFETIME_VALUE_SQL),
    "call_duration_by_reason": (jobs.call_duration_by_reason, fraud.CALL_DURATION_BY_REASON_SQL),
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_reports_same_without_ansi(spark, name):
    job, sql = REPORTS[name]
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        folder = data_dir("odd")
        assert diff(job(spark, folder), sql, folder) is None
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
