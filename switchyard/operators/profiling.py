"""Data-quality profiles.  Each returns a DataFrame computed in one scan per
table; none prints, plots or collects rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _q(name: str):
    return F.col(f"`{name}`")


def _unpivot_aggregate(df: DataFrame, table: str, exprs: dict[str, F.Column],
                       value_name: str) -> DataFrame:
    """One global aggregate, turned into rows ``(table_name, column_name, value)``."""
    row = df.agg(*[e.alias(c) for c, e in exprs.items()])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), _q(c).cast("bigint").alias(value_name))
                      for c in exprs])
    return row.select(F.lit(table).alias("table_name"), F.inline(pairs))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def profile_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, null_count)`` for every column of every table.

    Only real NULLs count: empty text, spaces and the text ``'NULL'`` do not.
    """
    return _union([
        _unpivot_aggregate(df, name, {c: F.count_if(_q(c).isNull()) for c in df.columns}, "null_count")
        for name, df in tables.items()])


def profile_whitespace(table: str, df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """``(table_name, column_name, padded_count)``: rows whose value has a leading
    or trailing space (U+0020).  NULLs do not count."""
    return _unpivot_aggregate(
        df, table, {c: F.count_if(F.trim(_q(c)) != _q(c)) for c in columns}, "padded_count")


def _as_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Unpivot the listed columns, as text, into ``(column_name, value)`` rows."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), _q(c).cast("string").alias("value"))
                      for c in columns])
    return df.select(F.inline(pairs))


def profile_duplicates(table: str, df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """``(table_name, column_name, duplicate_value_count)``: per column, the number of
    distinct values (NULL being one) that occur in more than one row.

    Counting per (column, value) is a map-side-combined aggregate, so a value
    held by a third of all rows costs no more than any other.
    """
    columns = list(columns)
    per_value = _as_values(df, columns).groupBy("column_name", "value").count()
    counted = per_value.groupBy("column_name").agg(
        F.count_if(F.col("count") > 1).alias("duplicate_value_count"))
    listed = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (listed.join(F.broadcast(counted), "column_name", "left")
            .select(F.lit(table).alias("table_name"), "column_name",
                    F.coalesce("duplicate_value_count", F.lit(0)).cast("bigint")
                    .alias("duplicate_value_count")))


def profile_distinct(table: str, df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """``(table_name, column_name, value)`` for every distinct value, NULL included."""
    return (_as_values(df, list(columns)).distinct()
            .select(F.lit(table).alias("table_name"), "column_name", "value"))


def duplicate_rows(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Every row whose value in a key column occurs in more than one row, tagged
    with ``dup_key``; a row can appear once per key.  NULL never repeats.

    Sorted by ``dup_key`` and then by the key's value.  The remaining columns
    break ties, so the range partitioning of the sort can split a value held
    by a large share of rows across tasks.
    """
    parts = []
    for key in keys:
        repeated = (df.filter(_q(key).isNotNull()).groupBy(key).count()
                    .filter(F.col("count") > 1).select(key))
        parts.append(df.join(repeated, key, "left_semi")
                     .select(F.lit(key).alias("dup_key"), _q(key).cast("string").alias("_key_value"),
                             *[_q(c) for c in df.columns]))
    ties = [_q(c).asc_nulls_first() for c in df.columns]
    return _union(parts).orderBy("dup_key", "_key_value", *ties).drop("_key_value")


def length_histogram(df: DataFrame, column: str, length_name: str | None = None) -> DataFrame:
    """``(<column>_length, count)``: rows by the character length of the text
    form of ``column``; NULLs form no row."""
    name = length_name or f"{column.split('_')[-1]}_length"
    return (df.filter(_q(column).isNotNull())
            .groupBy(F.length(_q(column).cast("string")).alias(name)).count())


def table_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, ordinal, data_type, row_count)``: the schema of
    each table with its row count, from one count per table."""
    parts = []
    for name, df in tables.items():
        schema_rows = F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("ordinal"),
                     F.lit(f.dataType.simpleString()).alias("data_type"))
            for i, f in enumerate(df.schema.fields, start=1)])
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), F.inline(schema_rows), "row_count"))
    return _union(parts).select("table_name", "column_name", "ordinal", "data_type", "row_count")


def preview(df: DataFrame, rows: int = 20) -> DataFrame:
    """The first rows of a table, for a quick look."""
    return df.limit(rows)
