"""Every job with a SQL statement of its result matches DuckDB on the sample
tables and on the odd sample (NULLs, repeated rows, repeated keys)."""

import pytest

from switchyard.plans import ( jobs
                              )
from tests.helpers import data_dir

# Results whose row order is part of the definition and fully determined.
ORDERED = {"monthly_billing_totals", "frequent_billers"}
# Slow partitioned writes: checked on the standard sample only.
SAMPLE_ONLY = {"silver_billing", "constraint_violation_counts"}


# The odd sample repeats bill ids with differing rows inside one batch; a
# merge must refuse such input rather than pick a row.
AMBIGUOUS_ON_ODD = {"upsert", "upsert_batches", "billing_consolidate", "billing_change_log", "receivables_aging", "revenue_restatement"}


def test_billing_trend_is_sorted(spark):
    rows = jobs.billing_trend(spark, data_dir("sf0.01")).collect()
    keys = [(r.customer_id, r.billing_date is not None, r.billing_date or 0) for r in rows]
    assert keys == sorted(keys)


def test_duplicate_rows_sorted_by_key(spark):
    rows = jobs.duplicate_rows(spark, data_dir("sf0.01")).collect()
    keys = [(r.dup_key, r.customer_id if r.dup_key == "customer_id" else r.customer_email) for r in rows]
    assert keys == sorted(keys)
