"""Silver layer: typed, filled and validated copies of the raw datasets.

Each builder takes the raw (bronze) frame with normalised column names and
returns the cleaned frame; row constraints are counted in the same pass that
drops the failing rows.  ``publish_silver`` writes all five tables,
partitioned, and returns the constraint counts.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession

from switchyard.operators import cleaning as C
from switchyard.operators.quality import Constraint, constraint_report, expect_or_drop
from switchyard.plans.tables import DATABASE, SILVER_TABLES, qualified
from switchyard.sources.sinks import table_publish

BILLING_COLUMNS = ["billing_id", "customer_id", "billing_date", "due_date", "payment_date", "bill_amount"]
CUSTOMER_COLUMNS = ["customer_id", "full_name", "customer_email", "customer_phone", "dob",
                    "system_status", "connection_type", "value_segment"]
RATING_COLUMNS = ["customer_id", "rating", "feedback"]
PLAN_FLAGS = ["voice_service", "mobile_data", "message", "spam_detection", "fraud_prevention",
              "ott", "emergency"]
PLAN_COLUMNS = ["tier", *PLAN_FLAGS]
DEVICE_COLUMNS = ["customer_id", "imei_tac", "brand_name", "model_name", "os_name", "os_vendor"]

VALID_BILLING_ID = Constraint("valid billing_id", "billing_id IS NOT NULL")
VALID_CUSTOMER_ID = Constraint("valid customer_id", "customer_id IS NOT NULL")
VALID_TIER = Constraint("valid tier", "tier IS NOT NULL")

# Silver table -> (dataset, constraint, partition column).
SILVER_SPEC = {
    "billing": (VALID_BILLING_ID, "billing_date"),
    "customers": (VALID_CUSTOMER_ID, "value_segment"),
    "ratings": (VALID_CUSTOMER_ID, "rating"),
    "devices": (VALID_CUSTOMER_ID, "brand_name"),
    "plans": (VALID_TIER, "tier"),
}


def silver_billing(raw: DataFrame, observation: Observation | None = None,
                   constrain: bool = True) -> DataFrame:
    """Bills with a billing id; three typed dates, the amount as a double
    (unreadable amounts NULL, never 0, so averages stay honest) and a missing
    customer id shown as 'Not Available'."""
    df = expect_or_drop(raw, VALID_BILLING_ID, observation) if constrain else raw
    df = C.strings_to_date(df, ["billing_date", "due_date", "payment_date"])
    df = C.cast_or_null(df, ["bill_amount"])
    df = C.fill_not_available(df, ["customer_id"])
    return df.select(*BILLING_COLUMNS)


def silver_customers(raw: DataFrame, observation: Observation | None = None,
                     constrain: bool = True) -> DataFrame:
    """Customer records with an id: typed birth date, blanks filled, phones
    longer than ten characters and invalid emails masked.  Repeated ids stay."""
    df = expect_or_drop(raw, VALID_CUSTOMER_ID, observation) if constrain else raw
    df = C.strings_to_date(df, ["dob"])
    df = C.fill_not_available(df, ["full_name", "customer_email", "customer_phone",
                                   "system_status", "connection_type", "value_segment"])
    df = C.validate_phone_length(df, "customer_phone")
    df = C.validate_email(df, "customer_email")
    return df.select(*CUSTOMER_COLUMNS)


def silver_ratings(raw: DataFrame, observation: Observation | None = None,
                   constrain: bool = True) -> DataFrame:
    """Ratings with a customer id; missing feedback filled, nothing trimmed."""
    df = expect_or_drop(raw, VALID_CUSTOMER_ID, observation) if constrain else raw
    return C.fill_not_available(df, ["feedback"]).select(*RATING_COLUMNS)


def silver_plans(raw: DataFrame, observation: Observation | None = None,
                 constrain: bool = True) -> DataFrame:
    """Plan tiers with a name; missing service flags filled.  Flag columns are
    matched case-insensitively ('OTT' is ott)."""
    df = expect_or_drop(raw, VALID_TIER, observation) if constrain else raw
    df = C.fill_not_available(df, PLAN_FLAGS)
    return df.select(*[C.resolve_columns(df, [c], "silver_plans")[0] for c in PLAN_COLUMNS]).toDF(
        *PLAN_COLUMNS)


def silver_devices(raw: DataFrame, observation: Observation | None = None,
                   constrain: bool = True) -> DataFrame:
    """Devices with a customer id; missing code, brand, model and OS filled."""
    df = expect_or_drop(raw, VALID_CUSTOMER_ID, observation) if constrain else raw
    df = C.fill_not_available(df, ["imei_tac", "brand_name", "model_name", "os_name", "os_vendor"])
    return df.select(*DEVICE_COLUMNS)


BUILDERS = {
    "billing": silver_billing,
    "customers": silver_customers,
    "ratings": silver_ratings,
    "plans": silver_plans,
    "devices": silver_devices,
}


def silver_frames(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """All five silver frames (lazy, nothing written), by dataset name."""
    return {name: BUILDERS[name](raw[name]) for name in BUILDERS if name in raw}


@dataclass
class SilverRun:
    tables: dict[str, str]
    constraints: DataFrame


def publish_silver(raw: Mapping[str, DataFrame], database: str = DATABASE,
                   names=tuple(BUILDERS)) -> SilverRun:
    """Write the silver tables, partitioned, tagged ``quality = silver``.

    Rows are rebalanced on the partition column, then checked, counted and
    dropped inside the tasks that write them: the counts come from the same
    pass as the write, and from its final stage, whose tasks report their
    metrics exactly once even when lost executors force stages to rerun.
    Returns the table names and the constraint counts.
    """
    spark: SparkSession | None = None
    observed = []
    written = {}
    for name in names:
        constraint, partition = SILVER_SPEC[name]
        observation = Observation(f"silver_{name}")
        cleaned = BUILDERS[name](raw[name], constrain=False).hint("rebalance", partition)
        df = expect_or_drop(cleaned, constraint, observation)
        spark = df.sparkSession
        table = qualified(SILVER_TABLES[name], database)
        table_publish(df, table, f"silver {name}: cleaned and validated", "silver", partition,
                      rebalance=False)
        observed.append((SILVER_TABLES[name], constraint, observation))
        written[name] = table
    return SilverRun(written, constraint_report(spark, observed))


def constraint_counts(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per silver table and constraint, raw rows passed and dropped, counted
    by the aggregate that also scans for them - one pass per table and no
    table written.  (``publish_silver`` reports the same counts from its
    writes.)"""
    from pyspark.sql import functions as F

    parts = []
    for name in ("billing", "customers", "ratings", "devices", "plans"):
        constraint, _ = SILVER_SPEC[name]
        ok = constraint.holds()
        parts.append(raw[name].agg(F.count_if(ok).alias("passed_rows"),
                                   F.count_if(~ok).alias("failed_rows"))
                     .select(F.lit(SILVER_TABLES[name]).alias("table_name"),
                             F.lit(constraint.name).alias("constraint_name"),
                             "passed_rows", "failed_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# The silver datasets in DuckDB SQL, over views of the raw tables named
# billing, customers, ratings, plans and devices.  Used by the tests to check
# the Spark builders and every report built on them.
_DATE = ("CASE WHEN regexp_matches(trim({c}), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
         "THEN CAST(try_strptime(trim({c}), '%Y-%m-%d') AS DATE) END")
_NUMBER = ("CASE WHEN regexp_matches(trim({c}), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') "
           "THEN TRY_CAST(trim({c}) AS DOUBLE) END")

SILVER_BILLING_SQL = f"""
SELECT billing_id, coalesce(customer_id, 'Not Available') AS customer_id,
       {_DATE.format(c='billing_date')} AS billing_date,
       {_DATE.format(c='due_date')} AS due_date,
       {_DATE.format(c='payment_date')} AS payment_date,
       {_NUMBER.format(c='bill_amount')} AS bill_amount
FROM billing WHERE billing_id IS NOT NULL"""

SILVER_CUSTOMERS_SQL = f"""
SELECT customer_id, coalesce(full_name, 'Not Available') AS full_name,
       CASE WHEN regexp_full_match(customer_email, '[a-zA-Z0-9+_.-]+@[a-zA-Z0-9.-]+')
            THEN customer_email ELSE 'Not Available' END AS customer_email,
       CASE WHEN length(coalesce(customer_phone, 'Not Available')) > 10 THEN 'Not Available'
            ELSE coalesce(customer_phone, 'Not Available') END AS customer_phone,
       {_DATE.format(c='dob')} AS dob,
       coalesce(system_status, 'Not Available') AS system_status,
       coalesce(connection_type, 'Not Available') AS connection_type,
       coalesce(value_segment, 'Not Available') AS value_segment
FROM customers WHERE customer_id IS NOT NULL"""

SILVER_RATINGS_SQL = """
SELECT customer_id, rating, coalesce(feedback, 'Not Available') AS feedback
FROM ratings WHERE customer_id IS NOT NULL"""

SILVER_PLANS_SQL = "SELECT tier, " + ", ".join(
    f"coalesce({c}, 'Not Available') AS {c}" for c in PLAN_FLAGS) + " FROM plans WHERE tier IS NOT NULL"

SILVER_DEVICES_SQL = """
SELECT customer_id, coalesce(imei_tac, 'Not Available') AS imei_tac,
       coalesce(brand_name, 'Not Available') AS brand_name,
       coalesce(model_name, 'Not Available') AS model_name,
       coalesce(os_name, 'Not Available') AS os_name,
       coalesce(os_vendor, 'Not Available') AS os_vendor
FROM devices WHERE customer_id IS NOT NULL"""

# A WITH prefix defining sb, sc, sr, sp and sd (silver billing, customers,
# ratings, plans, devices) for report checks.
SILVER_CTES_SQL = (f"WITH sb AS ({SILVER_BILLING_SQL}), sc AS ({SILVER_CUSTOMERS_SQL}), "
                   f"sr AS ({SILVER_RATINGS_SQL}), sp AS ({SILVER_PLANS_SQL}), "
                   f"sd AS ({SILVER_DEVICES_SQL})")

CONSTRAINT_COUNTS_SQL = """
SELECT 'billingp_silver' AS table_name, 'valid billing_id' AS constraint_name,
       count(billing_id) AS passed_rows, count(*) - count(billing_id) AS failed_rows FROM billing
UNION ALL SELECT 'customer_info_silver', 'valid customer_id', count(customer_id), count(*) - count(customer_id) FROM customers
UNION ALL SELECT 'customer_rating_silver', 'valid customer_id', count(customer_id), count(*) - count(customer_id) FROM ratings
UNION ALL SELECT 'device_information_silver', 'valid customer_id', count(customer_id), count(*) - count(customer_id) FROM devices
UNION ALL SELECT 'plans_silver', 'valid tier', count(tier), count(*) - count(tier) FROM plans"""
