"""Keyed upserts on immutable files: replace matched rows, insert new ones.

A table format with ``MERGE`` is not assumed.  Applying batches one after
another is the same as keeping, per key, the row of the last batch that holds
it, so any number of batches folds into a single aggregation by key - one
shuffle instead of one join and rewrite per batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BATCH = "_upsert_batch"
_ROWS = "_upsert_rows"


def latest_by_key(rows: DataFrame, key: str, order: str) -> DataFrame:
    """Keep, per non-NULL ``key``, the row with the greatest ``order`` value.

    ``order`` names the batch each row came from (any orderable column, such
    as an int or a struct); it is not part of the output.  This is the result
    of merging the batches one after another into an empty table:

    * per non-NULL key, the row of the last batch holding it - matched rows
      replaced in every column, unmatched rows inserted, nothing deleted;
    * within one batch, exact repeated rows count once; differing rows
      sharing a non-NULL key are ambiguous and make the job fail
      (``raise_error``) rather than pick one silently;
    * NULL keys never match, so every distinct NULL-key row of every batch
      is kept.

    Keys are grouped with a map-side-combined ``collect_set`` of distinct
    ``(order, row)`` structs, bounded by the number of batches per key, so a
    key repeated in a third of the input costs nothing extra.
    """
    columns = [c for c in rows.columns if c != order]
    if key not in columns:
        raise ValueError(f"key column {key!r} is not in {columns}")
    tagged = rows.withColumnRenamed(order, _BATCH)
    unkeyed = tagged.filter(F.col(key).isNull()).distinct().select(*columns)

    others = [c for c in columns if c != key]
    grouped = (tagged.filter(F.col(key).isNotNull())
               .groupBy(key)
               .agg(F.collect_set(F.struct(F.col(_BATCH), *[F.col(f"`{c}`") for c in others]))
                    .alias(_ROWS)))
    batch_numbers = F.transform(F.col(_ROWS), lambda r: r[_BATCH])
    ambiguous = F.size(F.col(_ROWS)) != F.size(F.array_distinct(batch_numbers))
    latest = F.array_max(F.col(_ROWS))
    checked_key = F.when(
        ambiguous,
        F.raise_error(F.concat(F.lit(f"differing rows share {key} = "), F.col(key).cast("string"),
                               F.lit(" within one batch"))),
    ).otherwise(F.col(key))
    keyed = grouped.select(
        *[(checked_key if c == key else latest[c]).alias(c) for c in columns])
    return keyed.unionByName(unkeyed)


def upsert_batches(batches: Sequence[DataFrame], key: str) -> DataFrame:
    """Fold ``batches`` in list order into an empty table keyed by ``key``
    (see ``latest_by_key``).  Batches are aligned by name to the first
    batch's columns."""
    if not batches:
        raise ValueError("upsert_batches needs at least one batch")
    columns = batches[0].columns
    tagged = None
    for number, batch in enumerate(batches):
        part = batch.select(*[F.col(f"`{c}`") for c in columns]).withColumn(_BATCH, F.lit(number))
        tagged = part if tagged is None else tagged.unionByName(part)
    return latest_by_key(tagged, key, _BATCH)


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Merge ``source`` into ``target`` by ``key``: ``target`` rows whose key is
    NULL or absent from ``source`` are kept, every ``source`` row is inserted.
    ``source`` is aligned to the target's columns by name."""
    return upsert_batches([target, source.select(*target.columns)], key)
