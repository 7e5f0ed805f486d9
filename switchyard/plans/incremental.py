"""Incremental billing: fold correction batches into the typed billing table.

A merge never rewrites the files it reads: every result is written to a new
folder and the catalog table is pointed at it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.functions import parse_date
from switchyard.operators.upsert import latest_by_key, upsert
from switchyard.sources.readers import csv_scan, increment_scan
from switchyard.sources.sinks import csv_sink, typed_table_create

KEY = "billing_id"
TYPED_BILLING_DDL = ("billing_id string, customer_id string, billing_date date, due_date date, "
                     "payment_date date, bill_amount string")
TYPED_COLUMNS = ["billing_id", "customer_id", "billing_date", "due_date", "payment_date", "bill_amount"]
MERGE_TABLE = "merge_db.billing_merge"


def typed_billing(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Billing rows in the merge table's types: the three dates parsed (valid
    ``yyyy-MM-dd`` text, spaces ignored, else NULL), the rest unchanged text.
    Columns in ``keep`` are carried along."""
    return df.select(
        "billing_id", "customer_id",
        *[parse_date(c).alias(c) for c in ("billing_date", "due_date", "payment_date")],
        "bill_amount", *keep)


def upsert_increment(base: DataFrame, increment: DataFrame) -> DataFrame:
    """Merge one typed correction batch into the typed billing rows."""
    return upsert(typed_billing(base), typed_billing(increment), KEY)


def ordered_batches(base: DataFrame, increments: DataFrame, base_last: bool = False,
                    batch: str = "batch") -> DataFrame:
    """Base rows and increment rows in one frame with an ``_order`` column:
    increments by their ``batch`` number, the base before them (corrections
    win) or, with ``base_last``, after them (the base wins)."""
    base_rank = 1 if base_last else -1
    base_rows = typed_billing(base.withColumn("_order", F.struct(F.lit(base_rank), F.lit(0))), ("_order",))
    increment_rows = typed_billing(
        increments.withColumn("_order", F.struct(F.lit(0), F.col(batch).cast("int"))), ("_order",))
    return base_rows.unionByName(increment_rows)


def upsert_batches(base: DataFrame, increments: DataFrame, base_last: bool = False) -> DataFrame:
    """Apply the base and every increment batch in order in one pass; per
    billing id the row of the last batch holding it wins."""
    return latest_by_key(ordered_batches(base, increments, base_last), KEY, "_order")


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write a merge result to a new folder and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def consolidate_billing(spark: SparkSession, base: DataFrame, increments: DataFrame,
                        snapshot_path: str, export_path: str, table: str = MERGE_TABLE,
                        base_last: bool = True, include_current: bool = False) -> tuple[DataFrame, int]:
    """Fold the increment batches and then the base file into ``table``.

    Creates the database and the empty typed table if absent, then folds, in
    order, the table's current rows (only with ``include_current``; by
    default the table is rebuilt from an empty state), the increment batches
    by batch number and the base - last by default, so the base overrides its
    own corrections.  The merged rows are written to the new folder
    ``snapshot_path``, ``table`` is pointed there, the rows are counted and
    exported as CSV with a header to ``export_path`` (a new path, never one
    being read).  Returns the table and the merged row count.
    """
    typed_table_create(spark, table, TYPED_BILLING_DDL)
    rows = ordered_batches(base, increments, base_last)
    if include_current:
        current = spark.table(table).withColumn("_order", F.struct(F.lit(-2), F.lit(0)))
        rows = current.unionByName(rows)
    write_snapshot(latest_by_key(rows, KEY, "_order"), snapshot_path)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{snapshot_path}'")
    spark.catalog.refreshTable(table)
    merged = spark.table(table)
    count = merged.count()
    csv_sink(merged, export_path)
    return merged, count


RAW_BILLING_DDL = ("billing_id string, customer_id string, billing_date string, due_date string, "
                   "payment_date string, bill_amount string")


def consolidate_billing_files(spark: SparkSession, increments_folder: str, base_path: str,
                              snapshot_path: str, export_path: str, table: str = MERGE_TABLE,
                              base_last: bool = True) -> tuple[DataFrame, int]:
    """``consolidate_billing`` for landing files: every CSV in
    ``increments_folder`` is one batch, in file-name order, and ``base_path``
    is the base billing CSV.  All files are read as text with a header; the
    increments in one scan."""
    increments = increment_scan(spark, increments_folder, RAW_BILLING_DDL)
    base = csv_scan(spark, base_path, RAW_BILLING_DDL)
    return consolidate_billing(spark, base, increments, snapshot_path, export_path, table, base_last)


# DuckDB statements over the raw tables: the latest batch per key.
_TYPED = ("billing_id, customer_id, "
          + ", ".join(f"CASE WHEN regexp_matches(trim({c}), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
                      f"THEN CAST(try_strptime(trim({c}), '%Y-%m-%d') AS DATE) END AS {c}"
                      for c in ("billing_date", "due_date", "payment_date"))
          + ", bill_amount")


def _latest_sql(batches: str) -> str:
    return f"""
WITH b AS (SELECT DISTINCT * FROM ({batches})),
ranked AS (SELECT *, row_number() OVER (PARTITION BY billing_id ORDER BY o DESC) AS rn FROM b
           WHERE billing_id IS NOT NULL)
SELECT billing_id, customer_id, billing_date, due_date, payment_date, bill_amount FROM ranked WHERE rn = 1
UNION ALL
SELECT billing_id, customer_id, billing_date, due_date, payment_date, bill_amount FROM b WHERE billing_id IS NULL"""


UPSERT_SQL = _latest_sql(
    f"SELECT {_TYPED}, 0 AS o FROM billing UNION ALL "
    f"SELECT {_TYPED}, 1 AS o FROM billing_increments WHERE batch = 1")
UPSERT_BATCHES_SQL = _latest_sql(
    f"SELECT {_TYPED}, 0 AS o FROM billing UNION ALL SELECT {_TYPED}, batch AS o FROM billing_increments")
BILLING_CONSOLIDATE_SQL = _latest_sql(
    f"SELECT {_TYPED}, batch AS o FROM billing_increments UNION ALL SELECT {_TYPED}, 1000 AS o FROM billing")
