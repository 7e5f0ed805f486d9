"""Collocations: phrases whose words occur together far more often than by chance.

Texts are parsed into chunks that end where the next few words hash to zero
modulo a number, so equal passages give equal chunks wherever they stand.
Neighbouring chunks overlap by one word less than the longest phrase, and each
phrase belongs to the chunk in which it starts outside the overlap, so it is
counted once.  Phrases are then counted inside the distinct chunks only, each
weighted by how often its chunk occurs: copied text costs no more than one copy.

A phrase can only be frequent if its parts are, so each length counts just the
phrases whose two shorter parts passed; what passed lies in sorted files that
workers map into memory.  These passes tell phrases apart by a few more bits of
a hash than the size of the corpus needs, so that now and then a rare phrase
passes too; the last pass counts the words themselves.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from switchyard.llm.key_sets import COUNTS, KeySet, OpenKeySet, dealt_counts, store_frequent, summed
from switchyard.llm.pretokens import WordMemory
from switchyard.llm.storage import materialise

BREAK = b"\n"
BREAK_HASH = np.uint64(xxh64_intdigest(BREAK))
MIX = np.uint64(0x9E3779B97F4A7C15)
# A-Z in lower case, every mark that ends a piece as a line feed, tabs as spaces.
NORMAL = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 9 + b" ")


def tokens_of(text: str | None) -> list[bytes]:
    """The words of ``text`` with a ``BREAK`` between its pieces."""
    return [t for t in (text or "").encode().translate(NORMAL).replace(BREAK, b" \n ").split(b" ") if t]


def hashes_of(tokens: list[bytes], memory: WordMemory) -> np.ndarray:
    return np.fromiter(map(memory.__getitem__, tokens), np.uint64, len(tokens))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` successive tokens."""
    total = hashes[:max(0, len(hashes) - length + 1)]
    for i in range(1, length):
        total = (total ^ (total >> np.uint64(29))) * MIX + hashes[i:len(hashes) - length + 1 + i]
    return total


def chunks_of(tokens: list[bytes], overlap: int, modulus: int, memory: WordMemory) -> Iterator[tuple[bytes, bool]]:
    """Chunks of ``tokens``, each with the ``overlap`` tokens that also begin the next one, and
    whether another one follows."""
    ends = np.flatnonzero(window_hashes(hashes_of(tokens, memory), overlap) % np.uint64(modulus) == 0)
    starts = [0, *ends[ends > 0].tolist()]
    for start, end in zip(starts, starts[1:]):
        yield b" ".join(tokens[start:end + overlap]), True
    if tokens:
        yield b" ".join(tokens[starts[-1]:]), False


def chunk_dictionary(docs: DataFrame, text: str, lang: str, overlap: int, modulus: int) -> DataFrame:
    """The distinct chunks of each language and how often they occur: ``(lang, chunk binary,
    continued, copies, hashes binary)``, the last one holding a hash for each token and a final break."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordMemory(xxh64_intdigest)
        for batch in batches:
            found = Counter()
            for language, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                found.update((language, *chunk) for chunk in chunks_of(tokens_of(value.as_py()), overlap, modulus, memory))
            rows = list(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary()),
                 pa.array([r[2] for r in rows], pa.bool_()), pa.array(list(found.values()), pa.int64())],
                ["lang", "chunk", "continued", "copies"])

    def add_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordMemory(xxh64_intdigest)
        for batch in batches:
            hashes = [hashes_of([*chunk.split(b" "), BREAK], memory).tobytes() for chunk in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hashes, pa.binary())], [*batch.schema.names, "hashes"])

    rows = docs.select(F.coalesce(lang, F.lit("und")).alias("_lang"), F.col(text).alias("_text"))
    columns = "lang string, chunk binary, continued boolean, copies long"
    return (rows.mapInArrow(parse, columns).groupBy("lang", "chunk", "continued").agg(F.sum("copies").alias("copies"))
            .mapInArrow(add_hashes, f"{columns}, hashes binary"))


class ChunkBlock:
    """The tokens of several chunks in a row, with the weight of each token's chunk."""

    def __init__(self, batch: pa.RecordBatch, overlap: int, bits: int):
        self.cut = np.uint64(64 - bits)
        self.languages = languages = batch["lang"].to_pylist()
        hashes = [np.frombuffer(h, np.uint64) for h in batch["hashes"].to_pylist()]
        lengths = np.fromiter(map(len, hashes), np.int64, len(hashes))
        hashes = np.concatenate([np.empty(0, np.uint64), *hashes])
        self.size, self.starts = len(hashes), np.cumsum(lengths) - lengths
        self.row = np.repeat(np.arange(len(lengths)), lengths)
        self.weight = batch["copies"].to_numpy()[self.row]
        # The last tokens of a continued chunk begin the next one, which counts what starts there.
        to_end = np.cumsum(lengths)[self.row] - 1 - np.arange(self.size)
        self.own = ~(np.array(batch["continued"].to_pylist(), bool)[self.row] & (to_end <= overlap))
        self.broken = np.concatenate([[0], np.cumsum(hashes == BREAK_HASH)])
        seed = {name: xxh64_intdigest(name.encode(), 1) for name in set(languages)}
        self.hashes = hashes ^ np.array([seed[name] for name in languages], np.uint64)[self.row]

    def keys(self, length: int) -> np.ndarray:
        # The upper bits of a product are the well-mixed ones.
        return (window_hashes(self.hashes, length) * MIX) >> self.cut

    def whole(self, length: int) -> np.ndarray:
        """Whether the tokens from each place on are ``length`` words of one piece."""
        places = max(0, self.size - length + 1)
        return self.broken[length:length + places] == self.broken[:places]


def in_set(keys: np.ndarray, wanted: np.ndarray, passed: OpenKeySet) -> np.ndarray:
    """``wanted`` without the places whose key is not in ``passed``."""
    distinct, place = np.unique(keys[wanted], return_inverse=True)
    wanted = wanted.copy()
    wanted[wanted] = passed.contains(distinct)[place]
    return wanted


def longer(shorter: np.ndarray, block: ChunkBlock, length: int) -> np.ndarray:
    """Places at which a phrase of ``length`` words starts, both of whose parts without one end are in ``shorter``."""
    return shorter[:-1] & shorter[1:] & block.whole(length)


def frequent_keys(chunks: DataFrame, length: int, shorter: KeySet | None, minimum: int, overlap: int, bits: int,
                  held: int = 1 << 21) -> KeySet:
    """The keys of all phrases of ``length`` words that occur ``minimum`` times or more, given those
    of one word less."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passed, keys, weights = shorter and shorter.open(), [], []

        def totals() -> pa.RecordBatch:
            counts = dealt_counts(np.concatenate([np.empty(0, np.uint64), *keys]), np.concatenate([np.empty(0, np.int64), *weights]), minimum)
            keys.clear(), weights.clear()
            return counts

        for batch in batches:
            block = ChunkBlock(batch, overlap, bits)
            places = block.whole(1)
            if passed:
                places = longer(in_set(block.keys(length - 1), block.whole(length - 1), passed), block, length)
            places = np.flatnonzero(places & block.own[:len(places)])
            keys.append(block.keys(length)[places])
            weights.append(block.weight[places])
            if sum(map(len, keys)) > held:
                yield totals()
        yield totals()

    counts = chunks.select("lang", "continued", "copies", "hashes").mapInArrow(count, COUNTS)
    return store_frequent(counts, minimum, f"frequent_phrases_{length}")


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 5, minimum: int = 100,
                  modulus: int = 128) -> tuple[DataFrame, DataFrame]:
    """``(lang, phrase, n_words, n)`` for every phrase of up to ``longest`` words with at least
    ``minimum`` occurrences, and ``(lang, total)``, the number of words of each language."""
    overlap = longest - 1
    chunks = materialise(chunk_dictionary(docs, text, lang, overlap, modulus), "phrase_chunks")
    # Four million words for each 2**32 keys: few phrases share one, whatever the size.
    tokens = chunks.agg(F.sum(F.octet_length("hashes") / 8)).first()[0] or 1
    bits = 32 + max(0, math.ceil(math.log2(tokens / (1 << 22))))
    passed: list[KeySet] = []
    for length in range(1, longest):
        passed.append(frequent_keys(chunks, length, passed[-1] if passed else None, minimum, overlap, bits))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, counts = [keys.open() for keys in passed], Counter()

        def rows() -> pa.RecordBatch:
            columns = list(zip(*counts)) or [(), (), ()]
            numbers = list(counts.values())
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.binary()),
                                               pa.array(columns[2], pa.int32()), pa.array(numbers, pa.int64())], ["lang", "phrase", "n_words", "n"])

        for batch in batches:
            block, texts = ChunkBlock(batch, overlap, bits), {}
            places = block.whole(1)
            # All words count towards the total, frequent or not.
            words = np.flatnonzero(places & block.own)
            for name, n in zip(block.languages, np.bincount(block.row[words], block.weight[words], len(block.languages)).tolist()):
                counts[name, None, 0] += int(n)
            for length in range(1, longest + 1):
                places = longer(places, block, length) if length > 1 else places
                places = in_set(block.keys(length), places, opened[length - 1]) if length < longest else places
                own = np.flatnonzero(places & block.own[:len(places)])
                # Phrases are told apart by all bits of their hash here.
                _, first, which = np.unique(window_hashes(block.hashes, length)[own], return_index=True, return_inverse=True)
                totals = np.bincount(which, block.weight[own], len(first)).astype(np.int64).tolist()
                rows_of = block.row[own[first]]
                for row, at, n in zip(rows_of.tolist(), (own[first] - block.starts[rows_of]).tolist(), totals):
                    if row not in texts:
                        texts[row] = batch["chunk"][row].as_py().split(b" ")
                    counts[block.languages[row], b" ".join(texts[row][at:at + length]), length] += n
            if len(counts) > 1 << 19:
                yield rows()
        yield rows()

    counted = (chunks.mapInArrow(spell, "lang string, phrase binary, n_words int, n long")
               .groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n")))
    counted = materialise(counted.filter((F.col("n") >= minimum) | F.col("phrase").isNull())
                          .withColumn("phrase", F.col("phrase").cast("string")), "phrase_counts")
    return (counted.filter(F.col("phrase").isNotNull()),
            counted.filter(F.col("phrase").isNull()).select("lang", F.col("n").alias("total")))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 5, minimum: int = 100,
                 top: int = 2000, modulus: int = 128) -> DataFrame:
    """The ``top`` phrases of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    A phrase of 2 to ``longest`` words qualifies with ``a >= minimum``
    occurrences.  Cut in two, it scores ``floor(1000 * a * n / (l * r))``, where
    ``l`` and ``r`` count its parts and ``n`` all words of the language; the
    weakest cut decides, the first of equal ones.  Phrases that only occur
    inside one longer qualifying phrase are left out.

    A-Z is lower-cased; line breaks and ``. , ; : ! ?`` end a phrase.  A null
    language is ``und``; null, empty and blank texts hold no words; repeated
    rows count each time, and an empty table has no collocations.
    """
    counts, totals = phrase_counts(docs, text, lang, longest, minimum, modulus)
    found = counts.filter("n_words > 1").select("lang", "phrase", "n_words", F.col("n").alias("a"))
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")

    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
    cuts = cuts.withColumns({"left": part(F.lit(1), F.col("k")), "right": part(F.col("k") + 1, F.col("n_words") - F.col("k"))})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = lambda name: F.col(name).cast("decimal(20,0)")
    cuts = (cuts.join(totals, "lang").withColumns({"_above": F.lit(1000) * exact("a") * exact("total"), "_below": exact("l") * exact("r")})
            .withColumn("score", F.expr("_above div _below")))
    weakest = (cuts.groupBy("lang", "phrase", "a", F.col("total").alias("n"))
               .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    # Each shorter phrase inside a longer one, with the longer one's count.
    inner = (found.filter("n_words > 2").withColumn("_length", F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)))
             .withColumn("_start", F.explode(F.sequence(F.lit(1), F.col("n_words") - F.col("_length") + 1)))
             .select("lang", part(F.col("_start"), F.col("_length")).alias("phrase"), F.col("a").alias("_longer"))
             .groupBy("lang", "phrase").agg(F.max("_longer").alias("_longer")))
    kept = weakest.join(inner, ["lang", "phrase"], "left").filter(F.coalesce(F.col("_longer") < F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
