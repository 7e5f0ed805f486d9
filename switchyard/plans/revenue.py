"""Trust in the published revenue: reconcile it with the bills behind it, and
show how corrections restated it.

Silver bills, silver customers and monthly totals are separate tables, and any
of them may be published again while a report reads the others.  A *release*
therefore names the folders that belong together.  It is a table of three rows
that changes in one step, and published folders are never rewritten, so its
readers always see totals beside the very bills they were computed from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.operators.upsert import upsert_batches
from switchyard.plans.incremental import _TYPED, KEY, TYPED_BILLING_DDL, typed_billing, write_snapshot
from switchyard.plans.reports import GOLD_TABLES, monthly_billing_totals
from switchyard.plans.silver import BILLING_COLUMNS, SILVER_CTES_SQL, _NUMBER, publish_silver, silver_billing
from switchyard.plans.summaries import money
from switchyard.plans.tables import qualified
from switchyard.sources.sinks import ensure_database, partitioned_table_sink, point_table, read_table, set_table_metadata, table_folder, table_publish

RELEASE_TABLE = "revenue_release"
CURRENT_BILLING_TABLE = "merge_db.billing_current"
RELEASED = {"billing": "billing_id string, customer_id string, due_date date, payment_date date, bill_amount double, billing_date date",
            "customers": "customer_id string", "totals": "billing_year int, billing_month int, total_bill_amount double"}
MONTH = ["billing_year", "billing_month"]


def publish_totals(billing: DataFrame) -> str:
    """Publish the monthly totals of silver bills; returns the folder of this version."""
    table = qualified(GOLD_TABLES["monthly_billing_totals"])
    folder = partitioned_table_sink(monthly_billing_totals(billing), table, merge_schema=False)
    set_table_metadata(billing.sparkSession, table, "Revenue of each calendar month", {"quality": "gold"})
    return folder


def publish_revenue(billing: DataFrame, customers: DataFrame) -> None:
    """Clean and publish raw bills and customers and the monthly totals of the published bills, then release the three together."""
    spark = billing.sparkSession
    tables = publish_silver({"billing": billing, "customers": customers}, names=("billing", "customers")).tables
    folders = {name: table_folder(spark, table) for name, table in tables.items()}
    folders["totals"] = publish_totals(spark.read.schema(RELEASED["billing"]).parquet(folders["billing"]))
    table_publish(spark.createDataFrame(list(folders.items()), "name string, folder string"), qualified(RELEASE_TABLE),
                  "Folders of the bills, customers and monthly totals that belong together", "gold")


def released_revenue(spark: SparkSession) -> dict[str, DataFrame]:
    """``billing``, ``customers`` and ``totals`` of the current release."""
    folders = {r.name: r.folder for r in read_table(spark, qualified(RELEASE_TABLE)).collect()}
    return {name: spark.read.schema(schema).parquet(folders[name]) for name, schema in RELEASED.items()}


def revenue_reconciliation(billing: DataFrame, customers: DataFrame, totals: DataFrame) -> DataFrame:
    """Per calendar month: the bills, what they add up to, the total as published, and what makes it doubtful.

    That is bills without a readable amount, surplus copies of equal bills, and
    bills of no known subscriber, copies included.  Bills are summed per customer
    and month before customers are joined, so a large account is a few rows.
    """
    zero = lambda c: F.coalesce(F.sum(c), F.lit(0))
    copies = billing.groupBy(*BILLING_COLUMNS).agg(F.count(F.lit(1)).alias("n"), F.sum(money("bill_amount")).alias("all"), F.max(money("bill_amount")).alias("one"))
    accounts = copies.groupBy("customer_id", F.year("billing_date").alias("billing_year"), F.month("billing_date").alias("billing_month")).agg(
        F.sum("n").alias("bills"), F.sum(F.when(F.col("bill_amount").isNull(), F.col("n")).otherwise(0)).alias("unreadable_bills"), zero("all").alias("billed"),
        F.sum(F.col("n") - 1).alias("repeated_bills"), zero(F.col("all") - F.col("one")).alias("repeated_amount"))
    known = customers.select("customer_id", F.lit(True).alias("_known")).distinct()
    unknown = F.col("_known").isNull()
    months = accounts.join(known, "customer_id", "left").groupBy(*MONTH).agg(
        *[F.sum(c).alias(c) for c in ("bills", "unreadable_bills", "billed", "repeated_bills", "repeated_amount")],
        zero(F.when(unknown, F.col("bills"))).alias("unattributed_bills"), zero(F.when(unknown, F.col("billed"))).alias("unattributed_amount"))
    published = totals.toDF("_year", "_month", "published_total")
    same_month = months["billing_year"].eqNullSafe(published["_year"]) & months["billing_month"].eqNullSafe(published["_month"])
    amount = lambda c: F.col(c).cast("double").alias(c)
    return months.join(published, same_month, "left").select(
        *MONTH, "bills", "unreadable_bills", amount("billed"), "published_total", "repeated_bills", amount("repeated_amount"),
        "unattributed_bills", amount("unattributed_amount"))


def revenue_restatement(base: DataFrame, increments: DataFrame, folder: str) -> DataFrame:
    """Merge the correction batches one after another and show how each restated the monthly revenue.

    Run 0 is the base; every later run merges one batch into the billing table
    and publishes the monthly totals again.  Returns, per run and month with bills
    after this run or the one before, ``(run, billing_year, billing_month, bills,
    corrected_bills, total_bill_amount, previous_total)``.  ``folder`` is a new
    folder for the versions of the billing table.  A batch in which differing
    rows share a bill id makes the job fail.
    """
    spark = base.sparkSession
    ensure_database(spark, CURRENT_BILLING_TABLE)
    batches = sorted(r.batch for r in increments.select("batch").distinct().collect())
    current, months = None, []
    for run, batch in enumerate([None, *batches]):
        arrived = typed_billing(base if batch is None else increments.filter(F.col("batch") == batch)).withColumn("run", F.lit(run))
        # A row keeps the number of the run that brought it.
        merged = upsert_batches([arrived] if current is None else [current, arrived], KEY)
        current = write_snapshot(merged, f"{folder}/billing_{run}")
        point_table(spark, CURRENT_BILLING_TABLE, f"{folder}/billing_{run}", spark.createDataFrame([], TYPED_BILLING_DDL).schema)
        publish_totals(silver_billing(current))
        bills = silver_billing(current.filter(F.col("run") != run)).withColumn("new", F.lit(0)).unionByName(
            silver_billing(current.filter(F.col("run") == run)).withColumn("new", F.lit(int(run > 0))))
        months.append(write_snapshot(
            bills.groupBy(F.year("billing_date").alias("billing_year"), F.month("billing_date").alias("billing_month"))
            .agg(F.count(F.lit(1)).alias("bills"), F.sum("new").alias("corrected_bills"), F.sum(money("bill_amount")).cast("double").alias("total_bill_amount"))
            .select(F.lit(run).alias("run"), "*"), f"{folder}/months_{run}"))
    after = months[0]
    for part in months[1:]:
        after = after.unionByName(part)
    # Every month also counts, as the previous total, towards the run that follows.
    before = after.filter(F.col("run") < len(batches)).select((F.col("run") + 1).alias("run"), *MONTH, F.col("total_bill_amount").alias("previous_total"))
    return after.unionByName(before, allowMissingColumns=True).groupBy("run", *MONTH).agg(
        F.coalesce(F.sum("bills"), F.lit(0)).alias("bills"), F.coalesce(F.sum("corrected_bills"), F.lit(0)).alias("corrected_bills"),
        F.max("total_bill_amount").alias("total_bill_amount"), F.max("previous_total").alias("previous_total"))


# DuckDB statements over the raw tables.
REVENUE_RECONCILIATION_SQL = SILVER_CTES_SQL + """
, b AS (SELECT *, row_number() OVER (PARTITION BY billing_id, customer_id, billing_date, due_date, payment_date, bill_amount) > 1 AS surplus,
               customer_id NOT IN (SELECT customer_id FROM sc) AS unknown FROM sb)
SELECT year(billing_date)::INT AS billing_year, month(billing_date)::INT AS billing_month, count(*) AS bills,
       count(*) FILTER (bill_amount IS NULL) AS unreadable_bills, coalesce(sum(bill_amount), 0) AS billed, sum(bill_amount) AS published_total,
       count(*) FILTER (surplus) AS repeated_bills, coalesce(sum(bill_amount) FILTER (surplus), 0) AS repeated_amount,
       count(*) FILTER (unknown) AS unattributed_bills, coalesce(sum(bill_amount) FILTER (unknown), 0) AS unattributed_amount
FROM b GROUP BY ALL"""

REVENUE_RESTATEMENT_SQL = f"""
WITH b AS (SELECT DISTINCT {_TYPED}, 0 AS o FROM billing WHERE billing_id IS NOT NULL
           UNION SELECT {_TYPED}, batch AS o FROM billing_increments WHERE billing_id IS NOT NULL),
r AS (SELECT unnest(range((SELECT max(o) + 1 FROM b)))::INT AS run),
v AS (SELECT run, b.*, {_NUMBER.format(c='bill_amount')} AS amount FROM r JOIN b ON o <= run
      QUALIFY row_number() OVER (PARTITION BY run, billing_id ORDER BY o DESC) = 1),
m AS (SELECT run, year(billing_date)::INT AS y, month(billing_date)::INT AS m, count(*) AS n, count(*) FILTER (o = run AND run > 0) AS c, sum(amount) AS t
      FROM v GROUP BY ALL)
SELECT coalesce(a.run, p.run + 1)::INT AS run, coalesce(a.y, p.y) AS billing_year, coalesce(a.m, p.m) AS billing_month, coalesce(a.n, 0) AS bills,
       coalesce(a.c, 0) AS corrected_bills, a.t AS total_bill_amount, p.t AS previous_total
FROM m a FULL JOIN (SELECT * FROM m WHERE run < (SELECT max(run) FROM r)) p
  ON a.run = p.run + 1 AND coalesce(a.y, 0) = coalesce(p.y, 0) AND coalesce(a.m, 0) = coalesce(p.m, 0)"""
