"""Sketch-based reports stay within their stated error of the exact figures."""

import bisect
import math

from switchyard.plans import fraud, jobs
from switchyard.plans.silver import SILVER_BILLING_SQL
from tests.helpers import data_dir, duckdb_rows


def close(estimate, exact):
    if exact in (0, 1):
        return estimate == exact
    return abs(estimate - exact) <= 0.05 * exact


def test_distinct_callers_estimates(spark):
    folder = data_dir("sf0.01")
    _, exact = duckdb_rows("SELECT location, count(DISTINCT caller_number) FROM calls GROUP BY 1", folder)
    got = {r.location: r.distinct_callers for r in jobs.approx_distinct_callers_by_location(spark, folder).collect()}
    assert set(got) == {loc for loc, _ in exact}
    assert all(close(got[loc], n) for loc, n in exact)


def test_brand_preference_estimates(spark):
    folder = data_dir("sf0.01")
    exact = {r.brand_name: r for r in jobs.brand_preference(spark, folder).collect()}
    approx = {r.brand_name: r for r in jobs.approx_brand_preference(spark, folder).collect()}
    assert set(exact) == set(approx)
    for brand, e in exact.items():
        a = approx[brand]
        for col in ("customer_count", "device_count", "total_transactions", "days_active"):
            assert close(getattr(a, col), getattr(e, col)), (brand, col)


def rank_ok(values, q, v):
    n = len(values)
    lo = bisect.bisect_left(values, v) + 1
    hi = bisect.bisect_right(values, v)
    target = math.ceil(q * n)
    return lo <= hi and (lo - 0.01 * n <= target <= hi + 0.01 * n)


def test_duration_quantiles_are_ranked_values(spark):
    folder = data_dir("sf0.01")
    _, groups = duckdb_rows(
        "SELECT suspected_reason, list(d ORDER BY d) FROM (SELECT suspected_reason, "
        "epoch(" + fraud._TS.format(c="end_time") + ") - epoch(" + fraud._TS.format(c="start_time") + ") AS d "
        "FROM calls) WHERE d IS NOT NULL GROUP BY 1", folder)
    expected = {reason: sorted(values) for reason, values in groups}
    calls = spark.read.parquet(f"{folder}/calls.parquet")
    got = fraud.call_duration_quantiles_by_reason(calls).collect()
    assert {r.suspected_reason for r in got} == set(expected)
    for r in got:
        values = expected[r.suspected_reason]
        assert r.calls == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_ok(values, q, v)


def test_bill_amount_quantiles_are_ranked_values(spark):
    folder = data_dir("sf0.01")
    _, groups = duckdb_rows(
        f"SELECT year(billing_date), month(billing_date), list(bill_amount ORDER BY bill_amount) "
        f"FROM ({SILVER_BILLING_SQL}) WHERE bill_amount IS NOT NULL GROUP BY 1, 2", folder)
    expected = {(y, m): sorted(v) for y, m, v in groups}
    got = jobs.bill_amount_quantiles_by_month(spark, folder).collect()
    assert {(r.billing_year, r.billing_month) for r in got} == set(expected)
    for r in got:
        values = expected[(r.billing_year, r.billing_month)]
        assert r.bill_count == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_ok(values, q, v)
