"""What became of the bills: corrections batch by batch, money still owed, and
how long new subscribers keep being billed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchyard.functions import NOT_AVAILABLE, parse_number
from switchyard.plans.incremental import _TYPED, KEY, TYPED_COLUMNS, UPSERT_BATCHES_SQL, ordered_batches
from switchyard.plans.silver import SILVER_CTES_SQL, _NUMBER
from switchyard.plans.summaries import money

DETAILS = [c for c in TYPED_COLUMNS if c != KEY]


def billing_change_log(base: DataFrame, increments: DataFrame) -> DataFrame:
    """For every bill in every correction batch: what it changed.

    A bill is compared with the latest earlier version of it, which may be
    several batches back; the base is the batch before the first.  ``change`` is
    ``inserted``, ``updated`` or ``unchanged``, and ``changed_columns`` lists the
    columns that differ (NULL equals NULL).  Exact repeated rows of a batch
    count once; differing rows with one bill id make the job fail.  All
    versions of a bill meet in one map-side-combined aggregation.
    """
    rows = ordered_batches(base, increments).filter(F.col(KEY).isNotNull())
    versions = rows.groupBy(KEY).agg(F.array_sort(F.collect_set(F.struct("_order", *DETAILS))).alias("v"))
    ambiguous = F.size(F.array_distinct(F.transform("v", lambda v: v["_order"]))) != F.size("v")
    checked = F.when(ambiguous, F.raise_error(F.concat(F.lit("differing rows share billing_id = "), KEY, F.lit(" within one batch")))).otherwise(F.col(KEY))
    steps = F.transform("v", lambda v, i: F.struct(v.alias("new"), F.when(i > 0, F.get("v", i - 1)).alias("old")))
    # The base has order (-1, 0), batch n has (0, n).
    pairs = versions.select(checked.alias(KEY), F.explode(steps).alias("s")).select(KEY, "s.*").filter("new._order.col1 = 0")
    differs = F.array_compact(F.array(*[F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in DETAILS]))
    inserted = F.col("old").isNull()
    changed = F.when(inserted, F.array().cast("array<string>")).otherwise(differs)
    return (pairs.withColumn("changed_columns", changed)
            .select(F.col("new._order.col2").alias("batch"), KEY,
                    F.when(inserted, "inserted").when(F.size("changed_columns") > 0, "updated").otherwise("unchanged").alias("change"),
                    "changed_columns", F.col("old.bill_amount").alias("old_amount"), F.col("new.bill_amount").alias("new_amount"),
                    F.col("old.payment_date").alias("old_payment_date"), F.col("new.payment_date").alias("new_payment_date")))


BUCKETS = {"not_due": "days <= 0", "overdue_1_30": "days BETWEEN 1 AND 30", "overdue_31_60": "days BETWEEN 31 AND 60",
           "overdue_61_90": "days BETWEEN 61 AND 90", "overdue_over_90": "days > 90", "no_due_date": "days IS NULL"}


def receivables_aging(bills: DataFrame, on: str = "2024-12-31") -> DataFrame:
    """Money owed per customer on the date ``on``, split by days overdue.

    ``bills`` holds the merged, typed billing rows.  A bill is open if it was
    issued by then and not paid by then; an unreadable payment date counts as
    unpaid, an unreadable amount as no bill.  Refunds are negative.
    """
    day = F.lit(on).cast("date")
    is_open = (F.col("billing_date") <= day) & (F.col("payment_date").isNull() | (F.col("payment_date") > day))
    owed = (bills.withColumn("amount", money(parse_number("bill_amount"))).filter(is_open & F.col("amount").isNotNull())
            .withColumn("days", F.datediff(day, "due_date")))
    total = lambda amount: F.coalesce(F.sum(amount), F.lit(0)).cast("double")
    return owed.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("open_bills"), total("amount").alias("total_open"),
        *[total(F.when(F.expr(condition), F.col("amount"))).alias(name) for name, condition in BUCKETS.items()])


def billing_retention_cohorts(billing: DataFrame) -> DataFrame:
    """Subscribers grouped by the month of their first bill, and how many of them
    are billed again in each later month, for how much.

    ``billing`` is the silver frame; bills without a date or a customer are
    left out.  Bills are first summed per customer and month.
    """
    month = F.trunc("billing_date", "month")
    monthly = (billing.filter(F.col("billing_date").isNotNull() & (F.col("customer_id") != NOT_AVAILABLE))
               .groupBy("customer_id", month.alias("month")).agg(F.sum(money("bill_amount")).alias("billed")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cohorts = (monthly.withColumn("cohort_month", first)
               .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
               .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("billed").cast("double").alias("billed")))
    sizes = cohorts.filter("months_since = 0").select("cohort_month", F.col("active_customers").alias("cohort_size"))
    return cohorts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers", (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "billed")


# DuckDB statements over the raw tables.
_DIFFERS = ", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in DETAILS)
BILLING_CHANGE_LOG_SQL = f"""
WITH v AS (SELECT DISTINCT {_TYPED}, 0 AS batch FROM billing UNION SELECT DISTINCT {_TYPED}, batch FROM billing_increments),
p AS (SELECT n.*, (SELECT max(batch) FROM v o WHERE o.billing_id = n.billing_id AND o.batch < n.batch) AS before
      FROM v n WHERE batch > 0 AND billing_id IS NOT NULL),
d AS (SELECT n.batch, n.billing_id, n.before, list_filter([{_DIFFERS}], lambda x: x IS NOT NULL) AS diff, o.bill_amount AS old_amount,
             n.bill_amount AS new_amount, o.payment_date AS old_payment_date, n.payment_date AS new_payment_date
      FROM p n LEFT JOIN v o ON o.billing_id = n.billing_id AND o.batch = n.before)
SELECT batch, billing_id, CASE WHEN before IS NULL THEN 'inserted' WHEN len(diff) > 0 THEN 'updated' ELSE 'unchanged' END AS change,
       CASE WHEN before IS NULL THEN [] ELSE diff END AS changed_columns, old_amount, new_amount, old_payment_date, new_payment_date FROM d"""

RECEIVABLES_AGING_SQL = f"""
WITH m AS ({UPSERT_BATCHES_SQL}),
o AS (SELECT customer_id, {_NUMBER.format(c='bill_amount')} AS amount, DATE '2024-12-31' - due_date AS days FROM m
      WHERE billing_date <= DATE '2024-12-31' AND (payment_date IS NULL OR payment_date > DATE '2024-12-31'))
SELECT customer_id, count(*) AS open_bills, sum(amount) AS total_open,
       {', '.join(f'coalesce(sum(amount) FILTER ({condition}), 0) AS {name}' for name, condition in BUCKETS.items())}
FROM o WHERE amount IS NOT NULL GROUP BY customer_id"""

BILLING_RETENTION_COHORTS_SQL = SILVER_CTES_SQL + """
, b AS (SELECT *, date_trunc('month', billing_date)::DATE AS month, min(date_trunc('month', billing_date)::DATE) OVER (PARTITION BY customer_id) AS first
        FROM sb WHERE billing_date IS NOT NULL AND customer_id <> 'Not Available')
SELECT first AS cohort_month, datediff('month', first, month)::INT AS months_since,
       (SELECT count(DISTINCT customer_id) FROM b c WHERE c.first = b.first) AS cohort_size, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / (SELECT count(DISTINCT customer_id) FROM b c WHERE c.first = b.first) AS retention, sum(bill_amount) AS billed
FROM b GROUP BY first, month"""
