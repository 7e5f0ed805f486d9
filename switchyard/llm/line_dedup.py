"""Removal of repeated lines, exact or with one word changed, added or left out.

Lines are compared through their deletion neighbourhood: two lines are within
one word edit exactly if they agree after deleting at most one word from each
at fitting places.  Every line that can have such a partner emits the hash of
each variant; equal hashes are joined, the edit distance of the pair is
verified on the words, and the earliest line is kept.

Only DataFrame functions are used.  Work on a frequent line is shared out:
equal lines are merged before the join, a group of variants is linked to its
earliest line instead of pairwise, and no window or list spans documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchyard.llm.storage import materialise


# Scripts written without spaces, in which each character counts as a word.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"


def spaced(line: str) -> Column:
    """``line`` with a space before each character of an unspaced script, for near copies.

    Such characters take three bytes, so most lines are known to need no change by their size.
    """
    return F.when(F.octet_length(line) >= 2 * F.char_length(line), F.regexp_replace(line, UNSPACED, " $1")).otherwise(F.col(line))


def _anchors() -> Column:
    """Hashes of the first and last ``m`` words of ``line``, m being a power of two below half its length.

    Of two lines within one edit, the edit lies behind the first or before the
    last m words of both, so they share an anchor.  A line also gives the
    anchors of the next shorter length, whose m may be smaller.
    """
    half = lambda n: F.pow(F.lit(2.0), F.floor(F.log2(F.greatest((n - 1) / 2, F.lit(1.0))))).cast("int")
    ends = []
    for m in (half(F.col("n_words")), half(F.col("n_words") - 1)):
        ends += [F.xxhash64(m, F.call_function("substring_index", "line", F.lit(" "), m)),
                 F.xxhash64(-m, F.call_function("substring_index", "line", F.lit(" "), -m))]
    return F.array_distinct(F.array(*ends))


def line_table(docs: DataFrame, id: str, text: str, min_words: int) -> DataFrame:
    """``(at, key, anchors)`` for every line that is not blank.

    ``at`` is (document id, line number), by which lines are ordered; ``key``
    are two independent 64-bit hashes that stand for the line's text.  Lines
    under ``min_words`` words have no anchors, so only exact copies meet them.
    """
    lines = docs.select(F.col(id).alias("doc"), F.posexplode(F.split(text, "\n")).alias("line_no", "exact"))
    anchors = F.when(F.col("n_words") >= min_words, _anchors()).otherwise(F.array().cast("array<bigint>"))
    return (lines.filter(F.col("exact").rlike(r"[^\s\p{Z}]")).withColumn("line", spaced("exact")).withColumn("n_words", F.size(F.split("line", " ")))
            .select(F.struct("doc", "line_no").alias("at"),
                    F.struct(F.xxhash64("exact").alias("a"), F.xxhash64(F.lit(1), "exact").alias("b")).alias("key"),
                    anchors.alias("anchors")))


def _variants(lines: DataFrame) -> DataFrame:
    """``(variant, kind, at)``: hashed deletion variants of ``lines (doc, line_no, line)``.

    Kinds: ``same`` - word i left out, marked with i and the length, which
    equals that of lines with another word i; ``longer`` - word i left out;
    ``whole`` - nothing left out, which equals the ``longer`` variant of lines
    with one more word.
    """
    line = Window.partitionBy("doc", "line_no")
    before = line.orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    after = line.orderBy("i").rowsBetween(1, Window.unboundedFollowing)
    xor = lambda value, over: F.coalesce(F.bit_xor(value).over(over), F.lit(0).cast("long"))
    words = lines.select("doc", "line_no", F.posexplode(F.split("line", " ")).alias("i", "word"))
    words = words.select("doc", "line_no", "i", F.xxhash64("word", "i").alias("here"), F.xxhash64("word", F.col("i") - 1).alias("moved"))
    # The hash of a word sequence is the xor of its words' hashes with their places.
    left, right, shifted = xor("here", before), xor("here", after), xor("moved", after)
    n = F.count(F.lit(1)).over(line)
    hashed = words.select("doc", "line_no", "i", "here", left.alias("left"), right.alias("right"), shifted.alias("shifted"), n.alias("n"))
    entry = lambda kind, variant: F.struct(F.lit(kind).alias("kind"), variant.alias("variant"))
    whole = F.col("left").bitwiseXOR(F.col("right")).bitwiseXOR(F.col("here"))
    both = [entry("same", F.xxhash64(F.col("left").bitwiseXOR(F.col("right")), "i", "n")),
            entry("longer", F.xxhash64(F.col("left").bitwiseXOR(F.col("shifted")), F.col("n") - 1))]
    emitted = F.when(F.col("i") == 0, F.array(*both, entry("whole", F.xxhash64(whole, "n")))).otherwise(F.array(*both))
    return (hashed.select(F.struct("doc", "line_no").alias("at"), F.explode(emitted).alias("e"))
            .select("e.variant", "e.kind", "at"))


def _mark_likely(rows: DataFrame, wanted: DataFrame, keys: list[str], wanted_keys: list[str]) -> DataFrame:
    """``rows`` with a column ``_likely``, true for each row whose keys are in ``wanted`` and for few others.

    Each wanted key sets one of 2^25 bits, kept as at most 2^19 rows of 64
    bits whatever the size of the corpus, so the bits can be broadcast and the
    text of the other rows need not be shuffled.
    """
    word = lambda columns: F.shiftrightunsigned(F.xxhash64(*columns), 45)
    bit = lambda columns: F.xxhash64(*columns).bitwiseAND(F.lit(63)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit(wanted_keys))
    bits = wanted.groupBy(word(wanted_keys).alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    likely = F.coalesce(F.bit_get("_bits", bit(keys)) == 1, F.lit(False))
    return (rows.withColumn("_word", word(keys)).join(F.broadcast(bits), "_word", "left")
            .withColumn("_likely", likely).drop("_word", "_bits"))


def _likely_repeated(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` occurs more than once, and few others.

    Most keys occur once.  Counting short hashes of the keys finds them without
    shuffling whole rows.
    """
    short = rows.withColumn("_short", F.hash(key))
    repeated = short.groupBy("_short").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("_short")
    repeated = materialise(repeated, f"repeated_{key}")
    return _mark_likely(short, repeated, ["_short"], ["_short"]).filter("_likely").drop("_likely", "_short")


def within_one_edit(a: str, b: str) -> Column:
    """Whether two lines differ by at most one word substituted, inserted or deleted."""
    x, y = F.split(a, " "), F.split(b, " ")
    longer, shorter = F.when(F.size(x) >= F.size(y), x).otherwise(y), F.when(F.size(x) >= F.size(y), y).otherwise(x)
    first = F.array_position(F.zip_with(longer, shorter, lambda p, q: p.eqNullSafe(q)), F.lit(False)).cast("int")
    rest = lambda words, start: F.slice(words, start, F.greatest(F.size(words), F.lit(1)))
    extra = F.size(longer) - F.size(shorter)
    return ((first == 0) | ((extra == 0) & (rest(longer, first + 1) == rest(shorter, first + 1)))
            | ((extra == 1) & (rest(longer, first + 1) == rest(shorter, first))))


def _near_links(docs: DataFrame, distinct: DataFrame, id: str, text: str) -> DataFrame:
    """``(at, kept)``: distinct lines that have an earlier line within one edit, and the earliest such line."""
    anchors = _likely_repeated(distinct.select("at", F.explode("anchors").alias("anchor")), "anchor")
    shared = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor")
    wanted = materialise(anchors.join(shared, "anchor").select("at.doc", "at.line_no").distinct(), "candidate_lines")
    every_line = docs.select(F.col(id).alias("doc"), F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    place = ["doc", "line_no"]
    # An inner join stays behind the filter; a semi join would be moved before it and shuffle every line.
    lines = _mark_likely(every_line, wanted, place, place).filter("_likely").drop("_likely").join(wanted, place)
    lines = lines.withColumn("line", spaced("line"))
    lines = materialise(lines, "lines_with_partners")
    # Dealt by document, the lines are shuffled as text; their words then stay in place.
    variants = materialise(_variants(lines.repartition("doc")), "line_variants")
    variants = _likely_repeated(variants, "variant")
    first = lambda kind: F.min(F.when(F.col("kind") == kind, F.col("at")))
    groups = (variants.groupBy("variant")
              .agg(first("same").alias("same"), first("longer").alias("longer"), first("whole").alias("whole"),
                   F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    partner = (F.when(F.col("kind") == "same", F.col("same")).when(F.col("kind") == "longer", F.col("whole"))
               .otherwise(F.col("longer")))
    pairs = variants.join(groups, "variant").select("at", partner.alias("kept")).filter("kept < at").distinct()
    pairs = materialise(pairs, "line_pairs")
    lines = lines.select(F.struct("doc", "line_no").alias("at"), "line")
    one = _mark_likely(lines, pairs, ["at"], ["at"]).filter("_likely").drop("_likely")
    other = (_mark_likely(lines, pairs, ["at"], ["kept"]).filter("_likely")
             .select(F.col("at").alias("kept"), F.col("line").alias("kept_line")))
    return (pairs.join(one, "at").join(other, "kept").filter(within_one_edit("line", "kept_line"))
            .groupBy("at").agg(F.min("kept").alias("kept")))


def repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", min_words: int = 10) -> DataFrame:
    """``(id, line_no, kept_id, kept_line_no)`` for every line that repeats an earlier one.

    Lines are ordered by document id and position.  A line is repeated if an
    earlier line equals it or, where both have at least ``min_words``
    words, is one word edit away; the named line is the earliest such one, even
    if it repeats another line itself and is cut as well.  In scripts written
    without spaces each character is a word.  Blank lines are never repeated: they only set
    paragraphs apart.  Null texts have no lines.  Ids are distinct.
    """
    table = materialise(line_table(docs, id, text, min_words), "lines")
    groups = table.groupBy("key").agg(F.min("at").alias("at"), F.first("anchors").alias("anchors"), F.count(F.lit(1)).alias("n"))
    # A line that occurs once and is too short for near copies has no part in what follows.
    groups = materialise(groups.filter("n > 1 OR size(anchors) > 0"), "distinct_lines")
    near = materialise(_near_links(docs, groups, id, text), "near_lines")
    # Only lines with a copy or a near copy are shuffled to meet the line that is kept for them.
    origin = (_mark_likely(groups, near, ["at"], ["at"]).filter("n > 1 OR _likely").join(near, "at", "left")
              .filter("n > 1 OR kept IS NOT NULL").select("key", F.coalesce("kept", "at").alias("kept")))
    origin = materialise(origin, "kept_lines")
    return (_mark_likely(table.select("at", "key"), origin, ["key"], ["key"]).filter("_likely").join(origin, "key").filter("at != kept")
            .select(F.col("at.doc").alias(id), "at.line_no", F.col("kept.doc").alias("kept_id"), F.col("kept.line_no").alias("kept_line_no")))


def deduplicate_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", min_words: int = 10,
                      broadcast_bytes: int = 32 << 20) -> DataFrame:
    """``docs`` with every repeated line (see ``repeated_lines``) cut out of ``text``.

    Every row stays, with its other columns; two columns are added:
    ``n_lines`` and ``n_removed``, in place of any columns of these names.  A text that only repeats earlier lines
    becomes empty; a null text stays null, and an empty table stays empty.  The numbers of the lines to cut are
    broadcast if they take at most ``broadcast_bytes``; beyond that, the
    documents that lose lines are shuffled to meet them.
    """
    names = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    # Numbered names cannot clash with the columns added on the way.
    numbered = {name: f"column_{i}" for i, name in enumerate(names)}
    docs, id, text = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in numbered.items()]), numbered[id], numbered[text]
    removed = (repeated_lines(docs, id, text, min_words).groupBy(F.col(id).alias("_doc"))
               .agg(F.collect_list("line_no").alias("_removed")))
    removed = materialise(removed, "removed_lines")
    row_bytes = 64 + F.octet_length(F.col("_doc").cast("string")) + 4 * F.size("_removed")
    if (removed.agg(F.sum(row_bytes)).first()[0] or 0) <= broadcast_bytes:
        joined = docs.join(F.broadcast(removed), F.col(id) == F.col("_doc"), "left").drop("_doc")
    else:
        marked = _mark_likely(docs, removed, [id], ["_doc"])
        joined = (marked.filter("_likely").join(removed, F.col(id) == F.col("_doc"), "left").drop("_doc")
                  .unionByName(marked.filter("NOT _likely").withColumn("_removed", F.lit(None).cast("array<int>")))
                  .drop("_likely"))
    lines = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_removed"))
    cut = F.array_join(F.transform(kept, lambda i: F.get(F.col("_lines"), i)), "\n")
    return (joined.withColumn("_lines", lines)
            .withColumn(text, F.when(F.col("_removed").isNull(), F.col(text)).otherwise(cut))
            .withColumn("n_lines", F.when(F.col("_lines").isNotNull(), F.size("_lines")).otherwise(0))
            .withColumn("n_removed", F.coalesce(F.size("_removed"), F.lit(0)))
            .select(*[F.col(n).alias(c) for c, n in numbered.items()], "n_lines", "n_removed"))
