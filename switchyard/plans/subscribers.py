"""One view of each subscriber: the phone directory and the full profile."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.functions import NOT_AVAILABLE
from switchyard.plans.departures import first_departures
from switchyard.plans.fraud import CUSTOMER_FRAUD_EXPOSURE_SQL, customer_fraud_exposure
from switchyard.plans.silver import SILVER_CTES_SQL, _DATE
from switchyard.plans.summaries import money


def phone_number(c: str | Column) -> Column:
    """The ten digits of a phone however it was typed, without a leading 0 or country code 1; NULL for anything else."""
    digits = F.regexp_replace(c, "[^0-9]", "")
    digits = F.regexp_replace(digits, r"\A[01]([0-9]{10})\z", "$1")
    return F.when(F.length(digits) == 10, digits)


def subscriber_phone_directory(customers: DataFrame, calls: DataFrame) -> DataFrame:
    """``(phone_number, customer_ids, calls_made, calls_received)`` for every number of a subscriber.

    Raw frames; all spellings of a number are one row.  Calls are counted per
    number as typed before the numbers are reduced and joined.
    """
    holders = (customers.filter("customer_id IS NOT NULL").select(phone_number("customer_phone").alias("phone_number"), "customer_id")
               .filter("phone_number IS NOT NULL").groupBy("phone_number").agg(F.array_sort(F.collect_set("customer_id")).alias("customer_ids")))
    sides = [calls.groupBy(F.col(side).alias("typed")).agg(F.count(F.lit(1)).alias("n"))
             .select("typed", *[(F.col("n") if name == side else F.lit(0)).alias(name) for name in ("caller_number", "receiver_number")])
             for side in ("caller_number", "receiver_number")]
    counts = (sides[0].unionByName(sides[1]).groupBy(phone_number("typed").alias("phone_number"))
              .agg(F.sum("caller_number").alias("calls_made"), F.sum("receiver_number").alias("calls_received")))
    return holders.join(counts, "phone_number", "left").fillna(0, ["calls_made", "calls_received"])


def customer_360(silver: Mapping[str, DataFrame], calls: DataFrame, events: DataFrame) -> DataFrame:
    """One row per subscriber id with its true totals.

    Each table is summed per id before it is joined, so none multiplies
    another's figures.  Repeated bills count once, repeated ratings each time.
    """
    customers = silver["customers"].groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("records"), F.array_sort(F.collect_set("value_segment")).alias("segments"))
    bills = silver["billing"].distinct().groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("bills"), F.sum(money("bill_amount")).cast("double").alias("billed"), F.max("billing_date").alias("last_bill_date"))
    ratings = silver["ratings"].groupBy("customer_id").agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating"))
    devices = silver["devices"].filter(F.col("imei_tac") != NOT_AVAILABLE).groupBy("customer_id").agg(F.count_distinct("imei_tac").alias("device_codes"))
    exposure = customer_fraud_exposure(calls, silver["customers"]).drop("distinct_reasons")
    out = customers
    for part in (bills, ratings, devices, exposure, first_departures(events)):
        out = out.join(part, "customer_id", "left")
    return (out.fillna(0, ["bills", "ratings", "device_codes", "calls_made", "calls_received"])
            .select("customer_id", "records", "segments", "bills", "billed", "last_bill_date", "ratings", "avg_rating", "device_codes",
                    "calls_made", "calls_received", "left_on"))


# DuckDB statements over the raw tables.
_REDUCED = "regexp_replace(regexp_replace({c}, '[^0-9]', '', 'g'), '^[01]([0-9]{{10}})$', '\\1')"
SUBSCRIBER_PHONE_DIRECTORY_SQL = f"""
WITH h AS (SELECT {_REDUCED.format(c='customer_phone')} AS p, customer_id FROM customers WHERE customer_id IS NOT NULL),
m AS (SELECT {_REDUCED.format(c='caller_number')} AS p, count(*) AS n FROM calls GROUP BY 1),
r AS (SELECT {_REDUCED.format(c='receiver_number')} AS p, count(*) AS n FROM calls GROUP BY 1)
SELECT h.p AS phone_number, list_sort(list(DISTINCT customer_id)) AS customer_ids, coalesce(any_value(m.n), 0) AS calls_made,
       coalesce(any_value(r.n), 0) AS calls_received
FROM h LEFT JOIN m ON m.p = h.p LEFT JOIN r ON r.p = h.p WHERE length(h.p) = 10 GROUP BY h.p"""

CUSTOMER_360_SQL = f"""{SILVER_CTES_SQL}, x AS ({CUSTOMER_FRAUD_EXPOSURE_SQL}),
c AS (SELECT customer_id, count(*) AS records, list_sort(list(DISTINCT value_segment)) AS segments FROM sc GROUP BY 1),
b AS (SELECT customer_id, count(*) AS bills, sum(bill_amount) AS billed, max(billing_date) AS last_bill_date FROM (SELECT DISTINCT * FROM sb) GROUP BY 1),
r AS (SELECT customer_id, count(*) AS ratings, avg(rating) AS avg_rating FROM sr GROUP BY 1),
d AS (SELECT customer_id, count(DISTINCT imei_tac) AS device_codes FROM sd WHERE imei_tac <> 'Not Available' GROUP BY 1),
e AS (SELECT customer_id, min({_DATE.format(c='event_date')}) AS left_on FROM churn_events GROUP BY 1)
SELECT c.customer_id, records, segments, coalesce(bills, 0) AS bills, billed, last_bill_date, coalesce(ratings, 0) AS ratings, avg_rating,
       coalesce(device_codes, 0) AS device_codes, coalesce(calls_made, 0) AS calls_made, coalesce(calls_received, 0) AS calls_received, left_on
FROM c LEFT JOIN b USING (customer_id) LEFT JOIN r USING (customer_id) LEFT JOIN d USING (customer_id)
LEFT JOIN x USING (customer_id) LEFT JOIN e USING (customer_id)"""
