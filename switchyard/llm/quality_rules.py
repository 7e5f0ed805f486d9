"""Rule-based quality verdicts from how far a text's distributions diverge from its language.

Two histograms describe a text: its characters by class, and its words by
common word of each language (all others count together).  A language's
reference is the mean histogram of all documents of that language.  A text
is kept if, for some language, both Jensen-Shannon distances stay within
limits that widen for short texts, whose histograms are rough.  Everything is
a DataFrame expression; a text is read and split once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchyard.llm.storage import materialise

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"

# The most common words of each language.
COMMON_WORDS = {
    "en": "the of and to in a is that it for on was with be as this by are at from".split(),
    "fr": "de la le et les des en un que du par pour au qui dans sur pas avec une est".split(),
    "de": "der die und von zu den das mit des ein auf im sich nicht dem als ist eine auch für".split(),
    "es": "de la que el en y a los se del las un por con una para su no al lo".split(),
}


def common_words(docs: DataFrame, text: str, lang: str, size: int = 20) -> dict[str, list[str]]:
    """``COMMON_WORDS``, and the ``size`` most frequent words of every other language in ``lang``, counted over all its documents."""
    known = F.col(lang).isin(list(COMMON_WORDS))
    if lang not in docs.columns or docs.filter(~known).select(lang).isEmpty():
        return COMMON_WORDS
    words = (docs.filter(~known).select(F.col(lang).alias("lang"), F.explode(F.split(F.lower(text), SPACE)).alias("word"))
             .filter("word <> ''").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    found = words.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= size).groupBy("lang").agg(F.collect_list("word").alias("words"))
    return COMMON_WORDS | {row.lang: row.words for row in found.collect()}


def vocabulary(languages: dict[str, list[str]]) -> list[str]:
    return sorted({word for words in languages.values() for word in words})


# Largest Jensen-Shannon distance that passes: a constant, and a part that shrinks with the root of the word count.
CHARACTER_LIMIT = (0.12, 1.1)
WORD_LIMIT = (0.10, 2.5)


def _repeated_words(words: str, windows: str) -> tuple[Column, Column]:
    """Hashed 3-word windows in sorted order, and from them the words that lie in a repeated window."""
    at = lambda i: F.get(words, i)
    hashed = F.when(F.size(words) >= 3, F.sort_array(F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(at(i), at(i + 1), at(i + 2)).alias("h"), i.alias("i")))))
    same = lambda x, j: F.coalesce(F.get(windows, j)["h"] == x["h"], F.lit(False))
    repeated = F.filter(windows, lambda x, j: same(x, j + 1) | same(x, j - 1))
    starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    # Windows may overlap: each adds only the words after the end of the one before.
    covered = F.aggregate(
        starts, F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("total")),
        lambda acc, i: F.struct(i.alias("last"), (acc["total"] + F.least(F.lit(3), i - acc["last"])).alias("total")),
        lambda acc: acc["total"])
    return hashed, F.coalesce(covered, F.lit(0).cast("long"))


def text_measures(docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang",
                  languages: dict[str, list[str]] = COMMON_WORDS) -> DataFrame:
    """``(id, lang, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, characters, common)``.

    ``characters`` and ``common`` are the two histograms.  A null text is empty.
    """
    listed = vocabulary(languages)
    known = [form for word in listed for form in dict.fromkeys((word, word.capitalize()))]
    language = F.col(lang) if lang in docs.columns else F.lit(None).cast("string")
    rows = docs.select(F.col(id).alias("id"), language.alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    without = lambda pattern: F.char_length("text") - F.char_length(F.regexp_replace("text", pattern, ""))
    rows = rows.select(
        "id", "lang", F.array_remove(F.split("text", SPACE), "").alias("words"), F.char_length("text").alias("n_chars"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        without(SYMBOLS).cast("long").alias("n_symbols"), without(r"\p{Ll}+").alias("lower"),
        without(r"\p{Lu}+").alias("upper"), without(r"\p{Nd}+").alias("digits"))
    windows, repeat_words = _repeated_words("words", "windows")
    rows = rows.select(
        "*", windows.alias("windows"), F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        # Each common word between two spaces, so that counting one is cutting it out.
        F.concat(F.lit(" "), F.lower(F.array_join(F.filter("words", lambda w: w.isin(known)), "  ")), F.lit(" ")).alias("found"))
    times = lambda word: ((F.char_length("found") - F.char_length(F.replace("found", F.lit(f" {word} "), F.lit(""))))
                          / (len(word) + 2)).cast("double")
    rows = rows.select(
        "id", "lang", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeat_words.alias("n_repeat_words"), "n_chars", "lower", "upper", "digits",
        F.array(*map(times, listed)).alias("common"))
    spaces = F.col("n_chars") - F.col("word_chars")
    classes = [F.col("lower"), F.col("upper"), F.col("digits"), spaces,
               F.col("word_chars") - F.col("lower") - F.col("upper") - F.col("digits")]
    total = F.aggregate("common", F.lit(0.0), lambda a, b: a + b)
    return rows.select(
        F.col("id").alias(id), F.col("lang"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.array(*(c.cast("double") for c in classes)).alias("characters"),
        F.concat("common", F.array(F.col("n_words") - total)).alias("common"))


def language_references(measures: DataFrame, min_words: int = 50,
                        languages: dict[str, list[str]] = COMMON_WORDS) -> dict[str, dict[str, list[float]]]:
    """Per language of ``languages`` that occurs: the mean of both histograms, as shares, over
    all its documents of at least ``min_words`` words.  Each counts once, whatever its length."""
    sizes = {"characters": 5, "common": len(vocabulary(languages)) + 1}
    totals = {"characters": F.col("word_chars") + F.get("characters", F.lit(3)), "common": F.col("n_words")}
    sums = [F.sum(F.get(name, F.lit(i)) / totals[name]).alias(f"{name}{i}") for name, n in sizes.items() for i in range(n)]
    references = {}
    for row in measures.filter(F.col("lang").isin(list(languages)) & (F.col("n_words") >= min_words)).groupBy("lang").agg(*sums).collect():
        counts = {name: [row[f"{name}{i}"] for i in range(n)] for name, n in sizes.items()}
        references[row.lang] = {name: [x / sum(xs) for x in xs] for name, xs in counts.items()}
    return references


def jensen_shannon(counts: str, reference: list[float]) -> Column:
    """Distance (0 to 1) between a histogram column, as shares of its total, and ``reference``."""
    add = lambda a, b: a + b
    total = F.greatest(F.aggregate(counts, F.lit(0.0), add), F.lit(1.0))
    part = lambda x, mean: F.when(x > 0, x * F.log2(x / mean)).otherwise(0.0)
    # The total enters as an array element, so that it is summed once and not per element.
    return F.aggregate(F.transform(F.array(total), lambda n: F.sqrt(F.greatest(F.lit(0.0), F.aggregate(
        F.zip_with(counts, F.array(*map(F.lit, reference)),
                   lambda x, q: part(x / n, (x / n + q) / 2) + part(q, (x / n + q) / 2)), F.lit(0.0), add) / 2))),
        F.lit(0.0), add)


def quality_verdicts(docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang",
                     min_words: int = 50) -> DataFrame:
    """``(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept)`` per row.

    ``base_failed``: under ``min_words`` words, or more than half of the words
    in repeated 3-word windows.  Such texts, null and empty ones among them,
    are not kept; no histogram is judged on fewer words.  Repeated rows are
    judged one by one, and an empty table has no verdicts.  Documents without a
    language are judged like others but add to no reference; if no
    language has a reference, the base rules decide alone.
    """
    languages = common_words(docs, text, lang)
    measures = materialise(text_measures(docs, id, text, lang, languages), "text_measures")
    references = language_references(measures, max(1, min_words), languages)
    limit = lambda constant, slack: constant + slack / F.sqrt(F.greatest("n_words", F.lit(1)))
    close = F.lit(not references)
    for reference in references.values():
        close |= ((jensen_shannon("characters", reference["characters"]) <= limit(*CHARACTER_LIMIT))
                  & (jensen_shannon("common", reference["common"]) <= limit(*WORD_LIMIT)))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measures.select(id, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           failed.alias("base_failed"), (~failed & close).alias("kept"))
