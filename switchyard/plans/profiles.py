"""The data-quality review of the raw datasets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.operators import cleaning as C
from switchyard.operators import profiling as P
from switchyard.plans.tables import BATCH_DATASETS

# Columns reviewed by each profile.
DUPLICATE_KEYS = {"billing": ["billing_id", "customer_id"],
                  "customers": ["customer_id", "customer_email"]}
DISTINCT_COLUMNS = {"customers": ["system_status", "connection_type", "value_segment"],
                    "ratings": ["feedback"],
                    "devices": ["brand_name", "model_name", "os_name", "os_vendor"]}
WHITESPACE_COLUMNS = {"customers": ["full_name", "customer_email"], "ratings": ["feedback"]}
CUSTOMER_TEXT = ["full_name", "customer_email", "customer_phone", "dob", "system_status",
                 "connection_type", "value_segment"]


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def profile_nulls(raw: Mapping[str, DataFrame]) -> DataFrame:
    return P.profile_nulls({n: raw[n] for n in BATCH_DATASETS})


def profile_duplicates(raw: Mapping[str, DataFrame]) -> DataFrame:
    return _union([P.profile_duplicates(t, raw[t], cols) for t, cols in DUPLICATE_KEYS.items()])


def profile_distinct(raw: Mapping[str, DataFrame]) -> DataFrame:
    return _union([P.profile_distinct(t, raw[t], cols) for t, cols in DISTINCT_COLUMNS.items()])


def profile_whitespace(raw: Mapping[str, DataFrame]) -> DataFrame:
    return _union([P.profile_whitespace(t, raw[t], cols) for t, cols in WHITESPACE_COLUMNS.items()])


def duplicate_customers(raw: Mapping[str, DataFrame]) -> DataFrame:
    return P.duplicate_rows(raw["customers"], ["customer_id", "customer_email"])


def phone_length_histogram(raw: Mapping[str, DataFrame]) -> DataFrame:
    return P.length_histogram(raw["customers"], "customer_phone", "phone_length")


def table_overview(raw: Mapping[str, DataFrame]) -> DataFrame:
    return P.table_overview({n: raw[n] for n in BATCH_DATASETS})


def trim_customer_text(raw: Mapping[str, DataFrame]) -> DataFrame:
    return C.trim_columns(raw["customers"], CUSTOMER_TEXT)


def data_quality_review(raw: Mapping[str, DataFrame]) -> DataFrame:
    """All findings of the review in one long table:
    ``(check, table_name, column_name, value, amount)``."""
    def shape(df, check, value_col=None, amount_col=None, table=None, column=None):
        return df.select(
            F.lit(check).alias("check"),
            (F.col("table_name") if table is None else F.lit(table)).alias("table_name"),
            (F.col("column_name") if column is None else F.lit(column)).alias("column_name"),
            (F.col(value_col).cast("string") if value_col else F.lit(None).cast("string")).alias("value"),
            (F.col(amount_col).cast("bigint") if amount_col else F.lit(None).cast("bigint")).alias("amount"))

    dup_rows = (duplicate_customers(raw).groupBy("dup_key").count()
                .select(F.lit("customers").alias("table_name"), F.col("dup_key").alias("column_name"),
                        "count"))
    return _union([
        shape(profile_nulls(raw), "null_count", amount_col="null_count"),
        shape(profile_duplicates(raw), "duplicate_values", amount_col="duplicate_value_count"),
        shape(dup_rows, "rows_with_repeated_key", amount_col="count"),
        shape(profile_whitespace(raw), "padded_values", amount_col="padded_count"),
        shape(profile_distinct(raw), "distinct_value", value_col="value"),
        shape(phone_length_histogram(raw), "phone_length", value_col="phone_length", amount_col="count",
              table="customers", column="customer_phone"),
        shape(table_overview(raw), "schema", value_col="data_type", amount_col="row_count"),
    ])


PROFILE_NULLS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) - count({c}) AS null_count FROM {t}"
    for t, cols in {
        "billing": ["billing_id", "customer_id", "billing_date", "due_date", "payment_date", "bill_amount"],
        "customers": ["customer_id", *CUSTOMER_TEXT],
        "ratings": ["customer_id", "rating", "feedback"],
        "devices": ["customer_id", "imei_tac", "brand_name", "model_name", "os_name", "os_vendor"],
        "plans": ["tier", "voice_service", "mobile_data", "message", "spam_detection",
                  "fraud_prevention", "ott", "emergency"],
    }.items() for c in cols)

PROFILE_DUPLICATES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"(SELECT count(*) FROM (SELECT {c} FROM {t} GROUP BY {c} HAVING count(*) > 1)) AS duplicate_value_count"
    for t, cols in DUPLICATE_KEYS.items() for c in cols)

PROFILE_DISTINCT_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM {t}"
    for t, cols in DISTINCT_COLUMNS.items() for c in cols)

PROFILE_WHITESPACE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE trim({c}, ' ') <> {c}) AS padded_count FROM {t}"
    for t, cols in WHITESPACE_COLUMNS.items() for c in cols)

DUPLICATE_ROWS_SQL = """
SELECT * EXCLUDE (k) FROM (
  SELECT 'customer_id' AS dup_key, customer_id AS k, * FROM customers
  WHERE customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL
  SELECT 'customer_email', customer_email, * FROM customers
  WHERE customer_email IN (SELECT customer_email FROM customers WHERE customer_email IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
ORDER BY dup_key, k"""

LENGTH_HISTOGRAM_SQL = """
SELECT CAST(length(customer_phone) AS INTEGER) AS phone_length, count(*) AS count
FROM customers WHERE customer_phone IS NOT NULL GROUP BY 1"""

TRIM_COLUMNS_SQL = "SELECT customer_id, " + ", ".join(
    f"trim({c}, ' ') AS {c}" for c in CUSTOMER_TEXT) + " FROM customers"

VALIDATE_PHONE_DIGITS_SQL = """
SELECT customer_id,
       CASE WHEN length(regexp_replace(coalesce(customer_phone, ''), '[^0-9]', '', 'g')) = 10
            THEN customer_phone ELSE 'Not Available' END AS customer_phone
FROM customers"""

STRINGS_TO_NUMBER_SQL = """
SELECT billing_id, customer_id, billing_date, due_date, payment_date,
       coalesce(CASE WHEN regexp_matches(trim(bill_amount), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
                     THEN TRY_CAST(trim(bill_amount) AS DOUBLE) END, 0.0) AS bill_amount
FROM billing"""

TABLE_OVERVIEW_SQL = """
SELECT c.table_name, c.column_name, CAST(c.ordinal_position AS INTEGER) AS ordinal,
       CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
            WHEN 'DOUBLE' THEN 'double' ELSE lower(c.data_type) END AS data_type,
       n.row_count
FROM information_schema.columns c
JOIN (""" + " UNION ALL ".join(
    f"SELECT '{t}' AS t, count(*) AS row_count FROM {t}" for t in BATCH_DATASETS) + """) n
  ON c.table_name = n.t"""
