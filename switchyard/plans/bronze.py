"""Landing and bronze layers: raw datasets with normalised headers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from switchyard.operators.cleaning import rename_columns
from switchyard.plans.tables import BRONZE_TABLES, DATABASE, LANDING_TABLES, qualified
from switchyard.sources.readers import Source, csv_scan
from switchyard.sources.sinks import csv_sink, ensure_database, partitioned_table_sink, set_table_metadata, table_publish

BRONZE_COMMENTS = {
    "billing": "Raw billing extract",
    "customers": "Raw customer information",
    "ratings": "Raw customer ratings",
    "plans": "Raw plans",
    "devices": "Devices seen on each line, as delivered",
}


def read_landing(spark: SparkSession, sources: Mapping[str, Source]) -> dict[str, DataFrame]:
    """Each landing dataset read in its own format, headers normalised
    (lower case, spaces to '_'; a collision is an error)."""
    return {name: rename_columns(src.read(spark)) for name, src in sources.items()}


def bronze_load(spark: SparkSession, sources: Mapping[str, Source],
                database: str = DATABASE) -> DataFrame:
    """Publish every landing dataset unchanged as its bronze table.

    Rows are not trimmed, cast, filtered or de-duplicated; only the column
    names are normalised.  Each table gets a comment and ``quality =
    bronze``.  Returns ``(table_name, row_count)``, the counts taken by the
    writes themselves.
    """
    ensure_database(spark, qualified("x", database))
    rows = []
    for name, df in read_landing(spark, sources).items():
        table = qualified(BRONZE_TABLES[name], database)
        observation = Observation(f"bronze_{name}")
        partitioned_table_sink(df.observe(observation, F.count(F.lit(1)).alias("rows")), table, merge_schema=False)
        set_table_metadata(spark, table, BRONZE_COMMENTS[name], {"quality": "bronze"})
        rows.append((BRONZE_TABLES[name], int(observation.get["rows"])))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def fill_report(df: DataFrame, name: str) -> DataFrame:
    """``(table_name, column_name, row_count, filled, distinct_values)`` for each column of ``df``.

    Values that are neither NULL nor empty count as filled; distinct ones are
    told apart as text without line breaks.  Values are counted per column
    before they are compared, so a common one is never gathered.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.nullif(F.col(c).cast("string"), F.lit("")).alias("value"))
                                 for c in df.columns]))
    counts = (df.select(values.alias("v")).groupBy("v.column_name", F.regexp_replace("v.value", "[\r\n]", "").alias("value"))
              .agg(F.count(F.lit(1)).alias("n")))
    filled = counts.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"),
        F.count("value").alias("distinct_values"))
    # An empty table has a row for each of its columns too.
    columns = df.sparkSession.createDataFrame([(name, c) for c in df.columns], "table_name string, column_name string")
    return columns.join(filled, "column_name", "left").fillna(0).select("table_name", "column_name", "row_count", "filled", "distinct_values")


def landing_load(spark: SparkSession, sources: Mapping[str, Source], database: str = DATABASE) -> DataFrame:
    """Load every landing dataset unchanged into its raw table, each value under the
    name in its own file's header, and report how each column filled (see ``fill_report``)."""
    reports = []
    for name, df in read_landing(spark, sources).items():
        table = table_publish(df, qualified(LANDING_TABLES[name], database), f"{name} as delivered", "bronze")
        reports.append(fill_report(spark.table(table), name))
    return reduce(DataFrame.unionByName, reports)


def landing_harmonize(spark: SparkSession, sources: Mapping[str, Source], out_dir: str,
                      rewrite=("customers", "plans")) -> DataFrame:
    """Normalise the headers of the landing datasets and rewrite customers and
    plans as CSV with a header under ``out_dir/<name>`` for the bronze layer.

    Surrounding spaces are trimmed and empty values become NULL; tabs, line
    breaks and inner spaces stay.  Returns the rewritten customers, read back as text (phones keep
    their leading zeros; quoted line breaks are kept).
    """
    frames = read_landing(spark, sources)
    base = out_dir.rstrip("/")
    for name in rewrite:
        df = frames[name]
        trimmed = df.select(*[F.nullif(F.trim(F.col(c)), F.lit("")).alias(c) for c in df.columns])
        csv_sink(trimmed, f"{base}/{name}", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    customers = frames["customers"]
    schema = ", ".join(f"`{c}` string" for c in customers.columns)
    return csv_scan(spark, f"{base}/customers", schema, multiline=True)


# DuckDB statement over the raw tables: the bronze row counts.
BRONZE_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {name}"
    for name, table in BRONZE_TABLES.items())
