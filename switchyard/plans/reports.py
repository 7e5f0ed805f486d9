"""Gold customer and billing reports, computed from silver frames.

Every report reproduces the figures of its defining join (customers joined
to their child rows, aggregates over every combination) without building the
combinations; see ``summaries`` for the algebra.  Repeated customer rows
multiply totals exactly as the join would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.plans.summaries import (
    Summaries,
    at_least_one,
    bills_by_customer,
    customer_groups,
    devices_by_customer,
    money,
    product,
    ratings_by_customer,
    zero_if_null,
)
from switchyard.plans.silver import SILVER_CTES_SQL

# Gold table name per report.
GOLD_TABLES = {
    "monthly_billing_totals": "monthly_billing_totals",
    "customer_lifetime_value": "customer_lifetime_value",
    "churn_features": "churn_prediction",
    "customer_satisfaction": "customer_satisfaction",
    "brand_preference": "customer_brand_pref",
    "customer_device_spend": "customer_fact_aggre",
    "tier_ratings": "tier_by_ratings",
}


def monthly_billing_totals(billing: DataFrame) -> DataFrame:
    """Total billed per (year, month) of billing date; NULL dates form one
    group.  Sorted by year and month, the NULL group first."""
    return (billing.groupBy(F.year("billing_date").alias("billing_year"),
                            F.month("billing_date").alias("billing_month"))
            .agg(F.sum(money("bill_amount")).cast("double").alias("total_bill_amount"))
            .orderBy(F.asc_nulls_first("billing_year"), F.asc_nulls_first("billing_month")))


def customer_lifetime_value(customers: DataFrame, billing: DataFrame,
                            summaries: Summaries | None = None) -> DataFrame:
    """Per (customer_id, full_name, value_segment) over customers inner-joined
    to their bills: total billed, number of (customer row, bill) pairs, days
    from first bill to last payment, average per pair and revenue per day.

    Bills with a NULL amount count in the average's divisor, and each repeated
    customer row repeats its bills, as in the join.
    """
    groups = customer_groups(customers, ["customer_id", "full_name", "value_segment"])
    bills = summaries.bills if summaries else bills_by_customer(billing)
    j = groups.join(bills, "customer_id")
    total = (F.col("c_rows") * F.col("b_amount")).cast("double")
    pairs = F.col("c_rows") * F.col("b_rows")
    days = F.datediff("b_last_payment", "b_first_billing")
    return j.select(
        "customer_id", "full_name", "value_segment",
        total.alias("total_billing_amount"),
        pairs.cast("bigint").alias("total_transactions"),
        days.alias("days_active"),
        F.try_divide(total, pairs.cast("double")).alias("avg_transaction_amount"),
        F.when(days != 0, F.try_divide(total, days.cast("double"))).alias("daily_revenue"),
    )


def churn_features(customers: DataFrame, ratings: DataFrame, billing: DataFrame,
                   devices: DataFrame, summaries: Summaries | None = None) -> DataFrame:
    """Churn model inputs per (customer_id, tier, system_status) over customers
    left-joined to ratings, bills and devices: average rating (truncated),
    and counts of bills, devices, paid bills and suspended rows over the
    joined combinations."""
    g = customer_groups(customers, ["customer_id", "value_segment", "system_status"])
    sm = summaries or Summaries(ratings_by_customer(ratings), bills_by_customer(billing),
                                devices_by_customer(devices), None)
    j = sm.join_children(g)
    r1, b1, d1 = at_least_one("r_rows"), at_least_one("b_rows"), at_least_one("d_rows")
    c = F.col("c_rows")
    return j.select(
        "customer_id", F.col("value_segment").alias("tier"), "system_status",
        F.try_divide(F.col("r_sum"), F.col("r_count")).cast("int").alias("avg_rating"),
        product(c, r1, d1, zero_if_null("b_ids")).cast("bigint").alias("total_transactions"),
        product(c, r1, b1, zero_if_null("d_codes")).cast("bigint").alias("total_devices_used"),
        product(c, r1, d1, zero_if_null("b_paid")).cast("bigint").alias("days_active"),
        product(F.col("c_suspended"), r1, b1, d1).cast("bigint").alias("suspended_status_count"),
    )


def customer_satisfaction(customers: DataFrame, ratings: DataFrame, billing: DataFrame,
                          plans: DataFrame, devices: DataFrame,
                          summaries: Summaries | None = None) -> DataFrame:
    """Satisfaction inputs per (customer_id, full_name, value_segment) over
    customers left-joined to ratings, bills, the plan rows of their tier and
    devices.  Counts are over every joined combination; the rating ratios are
    shares of joined rows, a missing rating counting as not qualifying."""
    g = customer_groups(customers, ["customer_id", "full_name", "value_segment"])
    sm = summaries or Summaries.of(ratings, billing, devices, plans)
    j = sm.join_children(g).join(sm.plans, F.col("value_segment") == F.col("tier"), "left")
    r1, b1, d1, p1 = (at_least_one(c) for c in ("r_rows", "b_rows", "d_rows", "p_rows"))
    c = F.col("c_rows")
    return j.select(
        "customer_id", "full_name", "value_segment",
        F.try_divide(F.col("r_sum").cast("double"), F.col("r_count")).alias("avg_rating"),
        product(c, r1, b1, d1, zero_if_null("p_voice")).cast("bigint").alias("voice_service_count"),
        product(c, r1, b1, d1, zero_if_null("p_mobile")).cast("bigint").alias("mobile_data_count"),
        product(c, r1, p1, d1, zero_if_null("b_ids")).cast("bigint").alias("total_transactions"),
        product(c, r1, p1, d1, F.col("b_amount")).cast("double").alias("total_billing_amount"),
        F.datediff("b_last_payment", "b_first_billing").alias("customer_tenure"),
        product(c, r1, b1, p1, zero_if_null("d_codes")).cast("bigint").alias("total_devices_used"),
        product(c, r1, p1, d1, zero_if_null("b_paid")).cast("bigint").alias("days_active"),
        product(F.col("c_suspended"), r1, b1, p1, d1).cast("bigint").alias("suspended_status_count"),
        (zero_if_null("r_low") / r1).cast("double").alias("low_rating_ratio"),
        (zero_if_null("r_high") / r1).cast("double").alias("high_rating_ratio"),
    )


def brand_preference(devices: DataFrame, billing: DataFrame) -> DataFrame:
    """Per device brand: exact distinct customers and device codes among its
    devices, and distinct bill ids and payment dates among its owners' bills.

    The owners' bills are reached through distinct (brand, customer) pairs,
    so a bill is paired once per brand its owner uses, never once per device.
    Bills stream past the owners: they are neither sorted nor kept for the join.
    """
    per_brand = devices.groupBy("brand_name").agg(
        F.count_distinct("customer_id").alias("customer_count"),
        F.count_distinct("imei_tac").alias("device_count"))
    owners = devices.select("brand_name", "customer_id").distinct()
    bills = billing.select("customer_id", "billing_id", "payment_date")
    used = bills.join(owners.hint("shuffle_hash"), "customer_id").groupBy("brand_name").agg(
        F.count_distinct("billing_id").alias("total_transactions"), F.count_distinct("payment_date").alias("days_active"))
    return (per_brand.join(used, "brand_name", "left")
            .select("brand_name", "customer_count", "device_count",
                    zero_if_null("total_transactions").cast("bigint").alias("total_transactions"),
                    zero_if_null("days_active").cast("bigint").alias("days_active")))


def approx_brand_preference(devices: DataFrame, billing: DataFrame, lg_k: int = 14) -> DataFrame:
    """``brand_preference`` with estimated distinct counts, for very large
    histories.

    Customer and device counts use HyperLogLog++ per brand.  For the bill and
    payment-date counts, each customer's bills are folded into one mergeable
    HLL sketch per column; a brand's sketch is the union of its owners'
    sketches, so no bill row is ever paired with a device or brand.  With
    ``lg_k = 14`` the relative standard error is about 0.8%; small counts
    (0 or 1) are exact.
    """
    per_brand = devices.groupBy("brand_name").agg(
        F.approx_count_distinct("customer_id", 0.01).alias("customer_count"),
        F.approx_count_distinct("imei_tac", 0.01).alias("device_count"))
    sketches = billing.groupBy("customer_id").agg(
        F.hll_sketch_agg("billing_id", lg_k).alias("bill_sketch"),
        F.hll_sketch_agg(F.col("payment_date").cast("string"), lg_k).alias("payment_sketch"))
    owners = devices.select("brand_name", "customer_id").distinct()
    merged = (owners.join(sketches, "customer_id").groupBy("brand_name")
              .agg(F.hll_union_agg("bill_sketch", True).alias("bills"),
                   F.hll_union_agg("payment_sketch", True).alias("payments")))
    return (per_brand.join(merged, "brand_name", "left")
            .select("brand_name", "customer_count", "device_count",
                    F.coalesce(F.hll_sketch_estimate("bills"), F.lit(0)).cast("bigint")
                    .alias("total_transactions"),
                    F.coalesce(F.hll_sketch_estimate("payments"), F.lit(0)).cast("bigint")
                    .alias("days_active")))


def customer_device_spend(customers: DataFrame, billing: DataFrame, devices: DataFrame,
                          summaries: Summaries | None = None) -> DataFrame:
    """Amount billed per customer record and device OS and brand, over
    customers inner-joined to bills and devices: (customer rows) x (device
    rows with that OS and brand) x (the id's billed sum)."""
    g = customer_groups(customers, ["customer_id", "full_name", "value_segment"])
    bills = (summaries.bills if summaries else bills_by_customer(billing)).select("customer_id", "b_amount")
    devs = devices.groupBy("customer_id", "os_name", "brand_name").agg(
        F.count(F.lit(1)).alias("d_rows"))
    j = g.join(bills, "customer_id").join(devs, "customer_id")
    return j.select(
        F.col("customer_id").alias("id"), F.col("full_name").alias("name"),
        F.col("value_segment").alias("tier"), F.col("os_name").alias("os"),
        F.col("brand_name").alias("brand_used"),
        product(F.col("c_rows"), F.col("d_rows"), F.col("b_amount")).cast("double")
        .alias("total_amount_paid"))


def tier_ratings(customers: DataFrame, ratings: DataFrame, billing: DataFrame,
                 summaries: Summaries | None = None) -> DataFrame:
    """Per tier, over customers inner-joined to their ratings and bills:
    average rating (each rating weighted by its customer's bill and customer
    rows) and total billed (each bill weighted by rating and customer rows)."""
    g = customer_groups(customers, ["customer_id", "value_segment"])
    if summaries:
        j = summaries.join_children(g).filter(F.col("r_rows").isNotNull() & F.col("b_rows").isNotNull())
    else:
        j = g.join(ratings_by_customer(ratings), "customer_id").join(bills_by_customer(billing), "customer_id")
    c = F.col("c_rows")
    return (j.groupBy(F.col("value_segment").alias("tier"))
            .agg(F.try_divide(F.sum(product(c, F.col("b_rows"), F.col("r_sum"))).cast("double"),
                              F.sum(product(c, F.col("b_rows"), F.col("r_count")))).alias("avg_rating"),
                 F.sum(product(c, F.col("r_rows"), F.col("b_amount"))).cast("double")
                 .alias("total_amount")))


def bill_amount_quantiles_by_month(billing: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of bill amounts per
    (year, month) of billing date, with the exact count of amounts.  Each
    percentile is an actual amount whose rank is within ``1/accuracy`` of the
    requested one."""
    return (billing.filter(F.col("bill_amount").isNotNull())
            .groupBy(F.year("billing_date").alias("billing_year"),
                     F.month("billing_date").alias("billing_month"))
            .agg(F.count("bill_amount").alias("bill_count"),
                 F.percentile_approx("bill_amount", [0.5, 0.9, 0.99], accuracy).alias("q"))
            .select("billing_year", "billing_month", "bill_count",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


# DuckDB statements of the reports over the raw tables, written as the plain
# joins that define them (with exact decimal money sums), to check the
# summary algebra independently.
_M = "CAST({c} AS DECIMAL(38,6))"

MONTHLY_BILLING_TOTALS_SQL = SILVER_CTES_SQL + """
SELECT CAST(year(billing_date) AS INTEGER) AS billing_year, CAST(month(billing_date) AS INTEGER) AS billing_month,
       CAST(sum(CAST(bill_amount AS DECIMAL(38,6))) AS DOUBLE) AS total_bill_amount
FROM sb GROUP BY ALL ORDER BY billing_year NULLS FIRST, billing_month NULLS FIRST"""

CUSTOMER_LIFETIME_VALUE_SQL = SILVER_CTES_SQL + """
, j AS (SELECT customer_id, full_name, value_segment,
        CAST(sum(CAST(bill_amount AS DECIMAL(38,6))) AS DOUBLE) AS total_billing_amount,
        count(billing_id) AS total_transactions,
        CAST(date_diff('day', min(billing_date), max(payment_date)) AS INTEGER) AS days_active
        FROM sc JOIN sb USING (customer_id) GROUP BY ALL)
SELECT customer_id, full_name, value_segment, total_billing_amount, total_transactions, days_active,
       total_billing_amount / total_transactions AS avg_transaction_amount,
       total_billing_amount / nullif(days_active, 0) AS daily_revenue
FROM j"""

CHURN_FEATURES_SQL = SILVER_CTES_SQL + """
SELECT customer_id, value_segment AS tier, system_status,
       CAST(trunc(avg(rating)) AS INTEGER) AS avg_rating,
       count(billing_id) AS total_transactions, count(imei_tac) AS total_devices_used,
       count(payment_date) AS days_active,
       CAST(sum(CASE WHEN system_status = 'Suspended' THEN 1 ELSE 0 END) AS BIGINT) AS suspended_status_count
FROM sc LEFT JOIN sr USING (customer_id) LEFT JOIN sb USING (customer_id) LEFT JOIN sd USING (customer_id)
GROUP BY customer_id, value_segment, system_status"""

CUSTOMER_SATISFACTION_SQL = SILVER_CTES_SQL + """
SELECT sc.customer_id, sc.full_name, sc.value_segment,
       avg(sr.rating) AS avg_rating,
       CAST(sum(CASE WHEN sp.voice_service = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS voice_service_count,
       CAST(sum(CASE WHEN sp.mobile_data = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS mobile_data_count,
       count(sb.billing_id) AS total_transactions,
       CAST(sum(CAST(sb.bill_amount AS DECIMAL(38,6))) AS DOUBLE) AS total_billing_amount,
       CAST(date_diff('day', min(sb.billing_date), max(sb.payment_date)) AS INTEGER) AS customer_tenure,
       count(sd.imei_tac) AS total_devices_used, count(sb.payment_date) AS days_active,
       CAST(sum(CASE WHEN sc.system_status = 'Suspended' THEN 1 ELSE 0 END) AS BIGINT) AS suspended_status_count,
       avg(CASE WHEN sr.rating <= 2 THEN 1 ELSE 0 END) AS low_rating_ratio,
       avg(CASE WHEN sr.rating >= 4 THEN 1 ELSE 0 END) AS high_rating_ratio
FROM sc LEFT JOIN sr ON sc.customer_id = sr.customer_id
        LEFT JOIN sb ON sc.customer_id = sb.customer_id
        LEFT JOIN sp ON sc.value_segment = sp.tier
        LEFT JOIN sd ON sc.customer_id = sd.customer_id
GROUP BY sc.customer_id, sc.full_name, sc.value_segment"""

BRAND_PREFERENCE_SQL = SILVER_CTES_SQL + """
SELECT sd.brand_name, count(DISTINCT sd.customer_id) AS customer_count,
       count(DISTINCT sd.imei_tac) AS device_count,
       count(DISTINCT sb.billing_id) AS total_transactions,
       count(DISTINCT sb.payment_date) AS days_active
FROM sd LEFT JOIN sb ON sd.customer_id = sb.customer_id
GROUP BY sd.brand_name"""

CUSTOMER_DEVICE_SPEND_SQL = SILVER_CTES_SQL + """
SELECT sc.customer_id AS id, sc.full_name AS name, sc.value_segment AS tier, sd.os_name AS os,
       sd.brand_name AS brand_used,
       CAST(sum(CAST(sb.bill_amount AS DECIMAL(38,6))) AS DOUBLE) AS total_amount_paid
FROM sc JOIN sb ON sc.customer_id = sb.customer_id JOIN sd ON sc.customer_id = sd.customer_id
GROUP BY ALL"""

TIER_RATINGS_SQL = SILVER_CTES_SQL + """
SELECT sc.value_segment AS tier, avg(sr.rating) AS avg_rating,
       CAST(sum(CAST(sb.bill_amount AS DECIMAL(38,6))) AS DOUBLE) AS total_amount
FROM sc JOIN sr ON sc.customer_id = sr.customer_id JOIN sb ON sc.customer_id = sb.customer_id
GROUP BY sc.value_segment"""


def billing_payment_delay(billing: DataFrame) -> DataFrame:
    """Collections view per (year, month) of billing date: bills, paid bills,
    mean days from billing to payment over paid bills, and the shares of
    bills paid after their due date and of bills still unpaid.  Bills
    without a billing date form one group with both keys NULL."""
    paid = F.col("payment_date").isNotNull()
    return (billing.groupBy(F.year("billing_date").alias("billing_year"),
                            F.month("billing_date").alias("billing_month"))
            .agg(F.count(F.lit(1)).alias("bills"),
                 F.count_if(paid).alias("paid_bills"),
                 F.avg(F.datediff("payment_date", "billing_date")).alias("avg_days_to_pay"),
                 F.count_if(F.col("payment_date") > F.col("due_date")).alias("_late"),
                 F.count_if(~paid).alias("_unpaid"))
            .select("billing_year", "billing_month", "bills", "paid_bills", "avg_days_to_pay",
                    (F.col("_late") / F.col("bills")).alias("late_share"),
                    (F.col("_unpaid") / F.col("bills")).alias("unpaid_share")))


BILLING_PAYMENT_DELAY_SQL = SILVER_CTES_SQL + """
SELECT CAST(year(billing_date) AS INTEGER) AS billing_year, CAST(month(billing_date) AS INTEGER) AS billing_month,
       count(*) AS bills, count(payment_date) AS paid_bills,
       avg(date_diff('day', billing_date, payment_date)) AS avg_days_to_pay,
       count(*) FILTER (WHERE payment_date > due_date) / count(*) AS late_share,
       count(*) FILTER (WHERE payment_date IS NULL) / count(*) AS unpaid_share
FROM sb GROUP BY ALL"""


def device_model_churn(devices: DataFrame, customers: DataFrame) -> DataFrame:
    """Per device brand and model: distinct owners (customer ids with a
    customer record), how many of them have a suspended record, and that
    share - which handsets precede suspension.

    Owners come from distinct (brand, model, customer) triples and each
    customer's status is folded to one row first, so neither a popular model
    nor a repeated customer multiplies rows.
    """
    status = customers.groupBy("customer_id").agg(
        F.max((F.col("system_status") == "Suspended").cast("int")).alias("suspended"))
    owners = devices.select("brand_name", "model_name", "customer_id").distinct()
    return (owners.join(status, "customer_id")
            .groupBy("brand_name", "model_name")
            .agg(F.count(F.lit(1)).alias("owners"), F.sum("suspended").cast("bigint").alias("suspended_owners"))
            .withColumn("suspended_share", F.col("suspended_owners") / F.col("owners")))


DEVICE_MODEL_CHURN_SQL = SILVER_CTES_SQL + """
, st AS (SELECT customer_id, max(CASE WHEN system_status = 'Suspended' THEN 1 ELSE 0 END) AS suspended
         FROM sc GROUP BY customer_id),
ow AS (SELECT DISTINCT brand_name, model_name, customer_id FROM sd)
SELECT brand_name, model_name, count(*) AS owners, CAST(sum(suspended) AS BIGINT) AS suspended_owners,
       sum(suspended) / count(*) AS suspended_share
FROM ow JOIN st USING (customer_id) GROUP BY brand_name, model_name"""
