"""Joins whose condition is an OR over several columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_distinct(df: DataFrame, columns: Sequence[str], name: str,
                     exclude: Sequence[str] = ()) -> DataFrame:
    """One row per distinct non-NULL value among ``columns`` of each row, in
    column ``name``.  A row whose columns hold the same value yields it once."""
    values = F.array_distinct(F.array(*[F.col(f"`{c}`") for c in columns]))
    keep = F.filter(values, lambda v: v.isNotNull() & ~v.isin(*exclude) if exclude else v.isNotNull())
    return df.withColumn(name, F.explode(keep))


def join_any_of(left: DataFrame, columns: Sequence[str], right: DataFrame, right_key: str,
                exclude: Sequence[str] = ()) -> DataFrame:
    """Pair each ``left`` row with every ``right`` row whose ``right_key`` equals
    any of the ``left`` ``columns`` - the rows of
    ``left JOIN right ON c1 = k OR c2 = k ...`` - as an equi-join.

    Spark plans such an OR condition as a nested-loop join; exploding the
    distinct candidate values turns it into a hash/sort-merge equi-join with
    identical rows.  Values in ``exclude`` (placeholders such as
    'Not Available') never match.  ``right`` is taken to be the smaller side.
    Output: left columns, then right columns.
    """
    probe = "_match_value"
    exploded = explode_distinct(left, columns, probe, exclude)
    filtered = right.filter(F.col(right_key).isNotNull())
    if exclude:
        filtered = filtered.filter(~F.col(right_key).isin(*exclude))
    # Only the smaller side is held in memory; a sort would hold the left rows, with all their columns.
    joined = exploded.join(filtered.hint("shuffle_hash"), exploded[probe] == filtered[right_key], "inner")
    return joined.select(*[exploded[f"`{c}`"] for c in left.columns],
                         *[filtered[f"`{c}`"] for c in right.columns])
