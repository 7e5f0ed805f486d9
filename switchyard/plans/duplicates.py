"""Subscribers probably registered twice: equal birth dates, nearly equal names.

Comparing everyone born on one day with everyone else breaks down at scale.
Instead each name is reduced to keys that any two names within two edits have
in common, and only names with an equal key and birth date are compared.  The
keys are passages of the name; on a date that very many records share, such as a
placeholder, the more selective variants of the name take their place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.functions import NOT_AVAILABLE

MAX_EDITS = 2
# Names born on one day from which on variants are the cheaper keys.
CROWDED = 10_000
# A name of n characters has about n * n / 2 variants, so longer names are always matched by passages.
LONG_NAME = 40


def plain_name(c: str | Column) -> Column:
    """The name in lower case, with single spaces between its words only."""
    return F.lower(F.trim(F.regexp_replace(c, r"\p{IsWhite_Space}+", " ")))


def _without_one(text: Column) -> Column:
    """``text`` without each one of its characters in turn."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
                       lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def _variants(name: Column) -> Column:
    """``name`` with up to two characters left out: names within two edits share one of these."""
    once = F.array_distinct(_without_one(name))
    return F.array_distinct(F.concat(F.array(name), once, F.flatten(F.transform(once, _without_one))))


def _passages(name: Column, longer_by: int | None = None) -> Column:
    """The three thirds of ``name``, or the passages of a name ``longer_by`` characters longer that can equal one.

    Two edits leave a third of the shorter name intact.  Of those, one has at most
    as many edits on its left as thirds, and likewise on its right, which bounds
    how far it has moved (Li et al., "Pass-Join", VLDB 2011).
    """
    length = F.length(name) - (longer_by or 0)
    third = F.floor(length / 3).cast("int")
    passages = []
    for part in range(3):
        size = third if part < 2 else length - 2 * third
        shifts = [0] if longer_by is None else [s for s in range(-part, part + 1) if abs(longer_by - s) <= MAX_EDITS - part]
        for shift in shifts:
            start = third * part + 1 + shift
            passages.append(F.when((start > 0) & (length > 0), F.concat_ws(":", length, F.lit(part), F.substring(name, start, size))))
    return F.array_compact(F.array(*passages))


def duplicate_subscribers(customers: DataFrame) -> DataFrame:
    """``(customer_id, other_customer_id, name_distance)`` for silver customers.

    One row per pair of ids of which some records have the same birth date and
    names at most two typing errors apart (characters inserted, deleted or
    replaced; case and spacing don't count).  Records without a birth date or
    name take no part, and repeated records change nothing.
    """
    people = (customers.filter((F.col("full_name") != NOT_AVAILABLE) & F.col("dob").isNotNull())
              .select("customer_id", "dob", plain_name("full_name").alias("name")).filter("name <> ''").distinct()
              .withColumn("person", F.xxhash64("dob", "name")))
    names = people.select("person", "dob", "name").distinct()
    # At most one day for every CROWDED names.
    crowded = names.groupBy("dob").count().filter(F.col("count") > CROWDED).select("dob", F.lit(True).alias("crowded"))
    dated = names.join(F.broadcast(crowded), "dob", "left")
    # On a crowded day, a name shorter than LONG_NAME may pair with a longer one, so names around that length have both kinds of key.
    name, is_crowded = F.col("name"), F.col("crowded").isNotNull()
    variants = F.when(is_crowded & (F.length(name) < LONG_NAME + MAX_EDITS), _variants(name)).otherwise(F.array().cast("array<string>"))
    by_passage = ~is_crowded | (F.length(name) >= LONG_NAME)

    def keyed(person: str, passages: Column) -> DataFrame:
        keys = F.concat(variants, F.when(by_passage, passages).otherwise(F.array().cast("array<string>")))
        return (dated.select(F.col("person").alias(person), "dob", F.explode(keys).alias("key"))
                .select(person, F.xxhash64("dob", "key").alias("key")))

    longer = F.concat(*[_passages(name, by) for by in range(MAX_EDITS + 1)])
    # Spark sizes the keys like the names they come from and would broadcast them.
    near = (keyed("a", _passages(name)).hint("merge").join(keyed("b", longer), "key").filter("a <> b")
            .select(F.least("a", "b").alias("person"), F.greatest("a", "b").alias("other")).distinct())
    # Hashes only propose pairs; dates and names decide.
    others = names.toDF("other", "other_dob", "other_name")
    pairs = (near.join(names, "person").join(others, "other").filter("dob = other_dob")
             .withColumn("name_distance", F.levenshtein("name", "other_name", MAX_EDITS)).filter("name_distance >= 0")
             .select("dob", "name", "other_name", "name_distance"))
    pairs = pairs.unionByName(names.select("dob", "name", F.col("name").alias("other_name"), F.lit(0).alias("name_distance")))

    ids = people.select("customer_id", "dob", "name")
    found = (pairs.join(ids, ["dob", "name"])
             .join(ids.toDF("other_customer_id", "dob", "other_name"), ["dob", "other_name"])
             .filter("customer_id <> other_customer_id"))
    return (found.groupBy(F.least("customer_id", "other_customer_id").alias("customer_id"),
                          F.greatest("customer_id", "other_customer_id").alias("other_customer_id"))
            .agg(F.min("name_distance").alias("name_distance")))
