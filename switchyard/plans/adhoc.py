"""Ad-hoc reports over the silver tables, written in Spark SQL.

``bind_silver_views`` exposes the silver frames as the views the statements
read: ``customer_information``, ``device_information``,
``billing_information``, ``customer_rating`` and ``plans``.  Joined figures
are computed from per-customer summaries in CTEs (the plain three-way join
would pair every device of a customer with every bill).  The billing trend
uses the DataFrame API because its running figures are split across tasks
for very large accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchyard.plans.silver import SILVER_CTES_SQL
from switchyard.plans.summaries import MONEY
from switchyard.sources.sinks import bind_views, ctas_if_absent

VIEW_NAMES = {
    "customers": "customer_information",
    "devices": "device_information",
    "billing": "billing_information",
    "ratings": "customer_rating",
    "plans": "plans",
}

ADHOC_TABLES = {
    "multi_device_customers": "ad_hoc.customers_with_multiple_devices",
    "billing_summary": "ad_hoc.customer_billing_summary",
}


def bind_silver_views(silver: dict[str, DataFrame]) -> None:
    bind_views({VIEW_NAMES[k]: v for k, v in silver.items() if k in VIEW_NAMES})


MULTI_DEVICE_CUSTOMERS = f"""
WITH customer_rows AS (
    SELECT customer_id, COUNT(*) AS customer_rows FROM customer_information GROUP BY customer_id),
device_rows AS (
    SELECT customer_id, COUNT(*) AS device_rows, COUNT(DISTINCT imei_tac) AS device_count
    FROM device_information GROUP BY customer_id),
billed AS (
    SELECT customer_id, SUM(CAST(bill_amount AS {MONEY})) AS amount
    FROM billing_information GROUP BY customer_id)
SELECT c.customer_id, d.device_count,
       CAST(c.customer_rows * d.device_rows * b.amount AS DOUBLE) AS total_bill_amount
FROM customer_rows c
JOIN device_rows d ON c.customer_id = d.customer_id
JOIN billed b ON c.customer_id = b.customer_id
WHERE d.device_count > 1
"""

BILLING_SUMMARY = f"""
SELECT customer_id,
       COUNT(*) AS number_of_bills,
       CAST(SUM(CAST(bill_amount AS {MONEY})) AS DOUBLE) AS total_bill_amount,
       try_divide(CAST(SUM(CAST(bill_amount AS {MONEY})) AS DOUBLE), COUNT(bill_amount))
           AS average_bill_amount
FROM billing_information
GROUP BY customer_id
"""

# Operating systems reported as columns, with their column names.
PIVOT_OS = [("Android", "Android"), ("Google", "Google"), ("LG OS", "LG_OS"),
            ("Samsung OS", "Samsung_OS"), ("Proprietary OS", "Proprietary_OS")]


def brand_os_pivot_sql(systems=PIVOT_OS) -> str:
    counts = ",\n       ".join(f"COUNT_IF(os_name = '{os}') AS {col}" for os, col in systems)
    return f"SELECT brand_name,\n       {counts}\nFROM device_information\nGROUP BY brand_name"


FREQUENT_BILLERS = f"""
WITH per_customer AS (
    SELECT customer_id, COUNT(*) AS bill_count,
           try_divide(CAST(SUM(CAST(bill_amount AS {MONEY})) AS DOUBLE), COUNT(bill_amount))
               AS avg_bill_amount
    FROM billing_information
    GROUP BY customer_id)
SELECT customer_id, bill_count, avg_bill_amount
FROM per_customer
WHERE bill_count > (SELECT AVG(bill_count) FROM per_customer)
ORDER BY customer_id
"""


def multi_device_customers(spark: SparkSession) -> DataFrame:
    """Customers with more than one distinct device code (``'Not Available'``
    is a code) and a bill: ``(customer_id, device_count, total_bill_amount)``,
    the total counting each bill once per customer row and device row."""
    return spark.sql(MULTI_DEVICE_CUSTOMERS)


def billing_summary(spark: SparkSession) -> DataFrame:
    """Per customer id: number of bills, total billed, average of the known amounts."""
    return spark.sql(BILLING_SUMMARY)


def brand_os_pivot(spark: SparkSession) -> DataFrame:
    """Per brand, the device rows on each of five named operating systems."""
    return spark.sql(brand_os_pivot_sql())


def frequent_billers(spark: SparkSession) -> DataFrame:
    """Customers with more bills than the mean over billed customers.  The
    mean is a scalar subquery evaluated once, not a join."""
    return spark.sql(FREQUENT_BILLERS)


def billing_trend(billing: DataFrame, keep_id: bool = False) -> DataFrame:
    """Per bill, in (billing_date NULLs first, billing_id, bill_amount) order
    within each customer: the mean of the known amounts of all earlier bills
    (the bill's own amount when there is none) and the previous bill's amount.
    Sorted by customer and that order.

    A per-customer window would put a whole account - possibly a large share
    of all bills - in one task.  Instead running figures are computed inside
    each (customer, billing month) piece and offset by the totals of the
    customer's earlier months (a second, small window over month totals).
    """
    order = [F.asc_nulls_first("billing_date"), F.asc_nulls_first("billing_id"),
             F.asc_nulls_first("bill_amount")]
    # Bills without a date come first, as month 0.
    month = F.coalesce(F.year("billing_date") * 12 + F.month("billing_date"), F.lit(0))
    # Inside a struct NULL ids equal each other, so the join below can use the partitioning of the windows.
    bills = billing.select("customer_id", "billing_date", "billing_id", "bill_amount", month.alias("_month"),
                           F.struct("customer_id").alias("_account"))
    amount = F.col("bill_amount").cast(MONEY)

    piece = Window.partitionBy("_account", "_month").orderBy(*order)
    before = piece.rowsBetween(Window.unboundedPreceding, -1)
    local = bills.select(
        "*",
        F.sum(amount).over(before).alias("_sum"),
        F.count("bill_amount").over(before).alias("_n"),
        F.lag("bill_amount").over(piece).alias("_prev"),
        F.row_number().over(piece).alias("_pos"))

    totals = bills.groupBy("_account", "_month").agg(
        F.sum(amount).alias("_month_sum"), F.count("bill_amount").alias("_month_n"),
        F.max_by("bill_amount", F.struct("billing_date", "billing_id", "bill_amount")).alias("_month_last"))
    months = Window.partitionBy("_account").orderBy("_month")
    earlier = months.rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        "_account", "_month",
        F.sum("_month_sum").over(earlier).alias("_c_sum"),
        F.sum("_month_n").over(earlier).alias("_c_n"),
        F.lag("_month_last").over(months).alias("_c_last"))

    j = local.join(carry, ["_account", "_month"])
    total = F.coalesce("_c_sum", F.lit(0)) + F.coalesce("_sum", F.lit(0))
    count = F.coalesce("_c_n", F.lit(0)) + F.coalesce("_n", F.lit(0))
    mean = F.when(count > 0, total.cast("double") / count)
    return (j.select("customer_id", "billing_date", "bill_amount",
                     F.coalesce(mean, F.col("bill_amount")).alias("avg_bill_amount"),
                     F.when(F.col("_pos") == 1, F.col("_c_last")).otherwise(F.col("_prev"))
                     .alias("previous_bill_amount"),
                     "billing_id")
            .orderBy(F.asc_nulls_first("customer_id"), *order)
            .drop(*([] if keep_id else ["billing_id"])))


def bill_amount_anomalies(billing: DataFrame, factor: float = 3.0) -> DataFrame:
    """Bills more than ``factor`` times the mean of the customer's earlier
    known amounts (positive means only), for dispute review: ``customer_id,
    billing_id, billing_date, bill_amount, avg_bill_amount, ratio``, sorted
    like the billing trend."""
    trend = billing_trend(billing, keep_id=True)
    # A bill without earlier amounts carries its own amount as the mean, so
    # its ratio is 1 and it never qualifies.
    ratio = F.col("bill_amount") / F.col("avg_bill_amount")
    return (trend.filter((F.col("avg_bill_amount") > 0) & (ratio > factor))
            .select("customer_id", "billing_id", "billing_date", "bill_amount", "avg_bill_amount",
                    ratio.alias("ratio")))


def run_adhoc_reports(spark: SparkSession, silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Bind the silver views, save the two ad-hoc tables if absent and return
    all five reports by name."""
    bind_silver_views(silver)
    return {
        "multi_device_customers": ctas_if_absent(multi_device_customers(spark),
                                                 ADHOC_TABLES["multi_device_customers"]),
        "billing_summary": ctas_if_absent(billing_summary(spark), ADHOC_TABLES["billing_summary"]),
        "brand_os_pivot": brand_os_pivot(spark),
        "billing_trend": billing_trend(silver["billing"]),
        "frequent_billers": frequent_billers(spark),
    }


# DuckDB statements over the raw tables, as plain joins and windows.
MULTI_DEVICE_CUSTOMERS_SQL = SILVER_CTES_SQL + """
SELECT sc.customer_id, count(DISTINCT sd.imei_tac) AS device_count,
       CAST(sum(CAST(sb.bill_amount AS DECIMAL(38,6))) AS DOUBLE) AS total_bill_amount
FROM sc JOIN sd ON sc.customer_id = sd.customer_id JOIN sb ON sc.customer_id = sb.customer_id
GROUP BY sc.customer_id HAVING count(DISTINCT sd.imei_tac) > 1"""

BILLING_SUMMARY_SQL = SILVER_CTES_SQL + """
SELECT customer_id, count(*) AS number_of_bills,
       CAST(sum(CAST(bill_amount AS DECIMAL(38,6))) AS DOUBLE) AS total_bill_amount,
       CAST(sum(CAST(bill_amount AS DECIMAL(38,6))) AS DOUBLE) / count(bill_amount) AS average_bill_amount
FROM sb GROUP BY customer_id"""

BRAND_OS_PIVOT_SQL = SILVER_CTES_SQL + """
SELECT brand_name,
       count(CASE WHEN os_name = 'Android' THEN 1 END) AS Android,
       count(CASE WHEN os_name = 'Google' THEN 1 END) AS Google,
       count(CASE WHEN os_name = 'LG OS' THEN 1 END) AS LG_OS,
       count(CASE WHEN os_name = 'Samsung OS' THEN 1 END) AS Samsung_OS,
       count(CASE WHEN os_name = 'Proprietary OS' THEN 1 END) AS Proprietary_OS
FROM sd GROUP BY brand_name"""

BILLING_TREND_SQL = SILVER_CTES_SQL + """
, w AS (
  SELECT customer_id, billing_date, billing_id, bill_amount,
         CAST(sum(CAST(bill_amount AS DECIMAL(38,6))) OVER p AS DOUBLE) / nullif(count(bill_amount) OVER p, 0) AS running,
         lag(bill_amount) OVER o AS previous_bill_amount
  FROM sb
  WINDOW o AS (PARTITION BY customer_id ORDER BY billing_date NULLS FIRST, billing_id NULLS FIRST, bill_amount NULLS FIRST),
         p AS (o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT customer_id, billing_date, bill_amount, coalesce(running, bill_amount) AS avg_bill_amount,
       previous_bill_amount
FROM w ORDER BY customer_id NULLS FIRST, billing_date NULLS FIRST, billing_id NULLS FIRST, bill_amount NULLS FIRST"""

FREQUENT_BILLERS_SQL = SILVER_CTES_SQL + """
, per_customer AS (
  SELECT customer_id, count(*) AS bill_count,
         CAST(sum(CAST(bill_amount AS DECIMAL(38,6))) AS DOUBLE) / count(bill_amount) AS avg_bill_amount
  FROM sb GROUP BY customer_id)
SELECT customer_id, bill_count, avg_bill_amount FROM per_customer
WHERE bill_count > (SELECT avg(bill_count) FROM per_customer) ORDER BY customer_id"""

BILL_AMOUNT_ANOMALIES_SQL = SILVER_CTES_SQL + """
, w AS (
  SELECT customer_id, billing_id, billing_date, bill_amount,
         CAST(sum(CAST(bill_amount AS DECIMAL(38,6))) OVER p AS DOUBLE) / nullif(count(bill_amount) OVER p, 0) AS running
  FROM sb
  WINDOW o AS (PARTITION BY customer_id ORDER BY billing_date NULLS FIRST, billing_id NULLS FIRST, bill_amount NULLS FIRST),
         p AS (o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT customer_id, billing_id, billing_date, bill_amount, running AS avg_bill_amount, bill_amount / running AS ratio
FROM w WHERE running > 0 AND bill_amount / running > 3.0"""
