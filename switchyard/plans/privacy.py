"""Remove the personal data of subscribers who left long ago."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from switchyard.functions import parse_date
from switchyard.plans.incremental import write_snapshot
from switchyard.plans.silver import _DATE
from switchyard.plans.subscribers import _REDUCED, phone_number
from switchyard.sources.sinks import remove_own_folder

LEFT_BEFORE = "2023-01-01"
# Tables that lose the rows of purged subscribers, and tables that only lose their ids.
PERSONAL = ("customers", "ratings", "devices", "churn_events")
ACCOUNTING = ("billing", "billing_increments")


def departed_customers(raw: Mapping[str, DataFrame], left_before: str = LEFT_BEFORE) -> DataFrame:
    """Ids whose latest departure is before ``left_before`` and who were not billed for any later date."""
    left = (raw["churn_events"].filter("customer_id IS NOT NULL").groupBy("customer_id").agg(F.max(parse_date("event_date")).alias("_left"))
            .filter(F.col("_left") < F.lit(left_before).cast("date")))
    bills = raw["billing"].select("customer_id", "billing_date").unionByName(raw["billing_increments"].select("customer_id", "billing_date"))
    billed = bills.groupBy("customer_id").agg(F.max(parse_date("billing_date")).alias("_billed"))
    return left.join(billed, "customer_id", "left").filter("_billed IS NULL OR _billed <= _left").select("customer_id")


def purge_departed(raw: Mapping[str, DataFrame], folder: str, left_before: str = LEFT_BEFORE) -> DataFrame:
    """Write all seven raw tables without the personal data of departed subscribers to ``folder/<table>``.

    Their customer, rating, device and departure rows go.  Bills stay, without
    the id, so revenue does not change.  Calls stay too, but a number that only
    purged subscribers held becomes NULL.  ``folder`` is new; the tables read are
    left as they are.  Returns ``(table_name, rows_before, rows_removed,
    rows_masked)``, counted by the writes.  Purging the result again changes nothing.
    """
    spark = raw["customers"].sparkSession
    gone = write_snapshot(departed_customers(raw, left_before), f"{folder}/_departed").withColumn("_gone", F.lit(True))
    holders = raw["customers"].filter("customer_id IS NOT NULL").select(phone_number("customer_phone").alias("_number"), "customer_id").filter("_number IS NOT NULL")
    numbers = write_snapshot(holders.join(gone, "customer_id", "left").groupBy("_number").agg(F.min(F.coalesce("_gone", F.lit(False))).alias("_free"))
                             .filter("_free").select("_number"), f"{folder}/_numbers")

    marked = {name: raw[name].join(gone, "customer_id", "left").withColumn("_hit", F.coalesce("_gone", F.lit(False))) for name in PERSONAL + ACCOUNTING}
    for name in ACCOUNTING:
        marked[name] = marked[name].withColumn("customer_id", F.when(~F.col("_hit"), F.col("customer_id")))
    calls, hit = raw["calls"], F.lit(False)
    for side in ("caller_number", "receiver_number"):
        calls = calls.join(numbers.select(F.col("_number").alias(f"_{side}")), phone_number(side) == F.col(f"_{side}"), "left")
        hit = hit | F.col(f"_{side}").isNotNull()
    calls = calls.withColumn("_hit", hit)
    for side in ("caller_number", "receiver_number"):
        calls = calls.withColumn(side, F.when(F.col(f"_{side}").isNull(), F.col(side)))
    marked["calls"] = calls

    report = []
    for name, rows in marked.items():
        counts = Observation(f"purge_{name}")
        rows = rows.observe(counts, F.count(F.lit(1)).alias("rows"), F.count_if("_hit").alias("hits"))
        kept = rows.filter(~F.col("_hit")) if name in PERSONAL else rows
        kept.select(raw[name].columns).write.parquet(f"{folder}/{name}")
        hits = counts.get["hits"]
        report.append((name, counts.get["rows"], hits if name in PERSONAL else 0, 0 if name in PERSONAL else hits))
    # These two lists are personal data themselves.
    for part in ("_departed", "_numbers"):
        remove_own_folder(spark, f"{folder}/{part}")
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_removed bigint, rows_masked bigint")


# DuckDB statement over the raw tables.
DEPARTED_SUBSCRIBER_PURGE_SQL = f"""
WITH e AS (SELECT customer_id, max({_DATE.format(c='event_date')}) AS d FROM churn_events WHERE customer_id IS NOT NULL GROUP BY 1),
b AS (SELECT customer_id, {_DATE.format(c='billing_date')} AS d FROM billing UNION ALL SELECT customer_id, {_DATE.format(c='billing_date')} FROM billing_increments),
g AS MATERIALIZED (SELECT customer_id AS id FROM e WHERE d < DATE '{LEFT_BEFORE}' AND NOT EXISTS (SELECT 1 FROM b WHERE b.customer_id = e.customer_id AND b.d > e.d)),
h AS (SELECT {_REDUCED.format(c='customer_phone')} AS p, customer_id IN (SELECT id FROM g) AS gone FROM customers WHERE customer_id IS NOT NULL),
n AS MATERIALIZED (SELECT p FROM h WHERE length(p) = 10 GROUP BY p HAVING bool_and(gone))
""" + " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, count(*) AS rows_before, count(*) FILTER (customer_id IN (SELECT id FROM g)) AS rows_removed, 0 AS rows_masked FROM {t}" for t in PERSONAL]
    + [f"SELECT '{t}', count(*), 0, count(*) FILTER (customer_id IN (SELECT id FROM g)) FROM {t}" for t in ACCOUNTING]
    + [f"SELECT 'calls', count(*), 0, count(*) FILTER ({_REDUCED.format(c='caller_number')} IN (SELECT p FROM n) "
       f"OR {_REDUCED.format(c='receiver_number')} IN (SELECT p FROM n)) FROM calls"])
