"""Interpolated modified Kneser-Ney n-gram model over a whole corpus.

Counting runs in one shuffle per order, in which words travel as numbers.
Tasks first merge the n-grams of
their own texts and deal them out by the hash of the context, the words before
the last; each of those shards then holds all followers of its contexts, and
deals what it knows about each n-gram without its first word (its count and
number of distinct predecessors) out in the same way, down to single words.
Every shard stores its share as sorted arrays of hashes in the shared folder.
Workers map these files into memory and look up many words at a time in sorted
order, so a batch touches every file once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from switchyard.llm.array_files import open_arrays, write_arrays
from switchyard.llm.storage import materialise
from switchyard.llm.word_numbers import OpenWordNumbers, number_words
from switchyard.session import new_run_dir

# White space is never part of a word, so these two cannot clash with one.
START, END = np.uint64(xxh64_intdigest(b" ")), np.uint64(xxh64_intdigest(b"\n"))

MIX = np.uint64(0x9E3779B97F4A7C15)

# Arrays of a follower file: contexts, the sums of their counts, and contexts seen only once in all, each with its
# follower (see lone_keys); for the first, how many followers occurred twice and where the lists of followers seen once
# and more often end; then both lists (32-bit hashes, sorted per context) and the counts.
FOLLOWERS = ("<u8", "<u8", "<u8", "<u4", "<u4", "<u4", "<u4", "<u4", "<u4")
LOW_BITS = np.uint64(2**24 - 1)
# Arrays of a word file: words, occurrences, distinct predecessors.
WORDS = ("<u8", "<i8", "<u4")
PARTS = pa.schema([("shard", pa.int32()), ("grams", pa.binary()), ("counts", pa.binary()), ("occurrences", pa.binary()),
                   ("length", pa.int32()), ("path", pa.string()), ("sizes", pa.list_(pa.int64())), ("stats", pa.list_(pa.int64()))])
PARTS_SQL = ("shard int, grams binary, counts binary, occurrences binary, length int, path string, "
             "sizes array<long>, stats array<long>")
LISTED = ["shard", "length", "path", "sizes", "stats"]
LISTING = "shard int, length int, path string, sizes array<long>, stats array<long>"


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words of ``text``, A-Z lower-cased, and of the end that follows them."""
    words = (text or "").encode().lower().split()
    return np.append(np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)), END)


def texts_in_blocks(batches: Iterator[pa.RecordBatch], tokens: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Rows of the batches (all columns but the last, which is the text) with their word hashes, in
    blocks of about ``tokens`` words."""
    rows, hashes, size = [], [], 0
    for batch in batches:
        for *row, text in zip(*(c.to_pylist() for c in batch.columns)):
            rows.append(row)
            hashes.append(word_hashes(text))
            size += len(hashes[-1])
            if size >= tokens:
                yield rows, hashes
                rows, hashes, size = [], [], 0
    if rows:
        yield rows, hashes


def n_grams(hashes: list[np.ndarray], order: int) -> list[np.ndarray]:
    """For each word, the ``order - 1`` words before it, farthest first, and itself; START before a text."""
    return [np.concatenate([np.append(np.repeat(START, back), h)[:len(h)] for h in hashes]) for back in range(order - 1, -1, -1)]


def sequence_hash(words: list[np.ndarray]) -> np.ndarray:
    """One hash for each sequence of words; that of a single word is its own."""
    total = words[0]
    for word in words[1:]:
        total = total * MIX + word
    return total


def home(grams: list[np.ndarray]) -> np.ndarray:
    """The hash by which n-grams are dealt out: that of their context, or of the word if there is none."""
    return sequence_hash(grams[:-1] or grams)


def summed(grams: list[np.ndarray], *values: np.ndarray) -> tuple[list[np.ndarray], ...]:
    """Distinct n-grams sorted by ``home`` and last word, and each of ``values`` summed over equal ones."""
    order = np.lexsort((grams[-1], home(grams)))
    grams = [g[order] for g in grams]
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([g[1:] != g[:-1] for g in grams], axis=0)
    starts = np.flatnonzero(new)
    return [g[starts] for g in grams], *(np.add.reduceat(v[order], starts) if len(starts) else v[:0] for v in values)


def squeezed(array: np.ndarray) -> bytes:
    """``array`` compressed with equal bytes of its numbers side by side, after its length."""
    planes = np.ascontiguousarray(array.view(np.uint8).reshape(-1, array.itemsize).T)
    return len(array).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unsqueezed(data: bytes, kind: str) -> np.ndarray:
    length, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], length * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, length).T).view(kind).ravel()


def packed(numbers: np.ndarray, counts: np.ndarray, occurrences: np.ndarray) -> dict[str, bytes]:
    """N-grams, given by the ``numbers`` of their words, in an order that compresses well."""
    order = np.lexsort(numbers[::-1])
    return {"grams": squeezed(numbers[:, order].ravel()),
            "counts": squeezed(counts[order].astype("<i8")), "occurrences": squeezed(occurrences[order].astype("<i8"))}


def shard_bounds(words: np.ndarray, shift: int, shards: int) -> np.ndarray:
    """Where each shard (the top bits of the hash) begins in sorted ``words``, and the end."""
    if shards == 1:
        return np.array([0, len(words)])
    return np.append(np.searchsorted(words, np.arange(shards, dtype=np.uint64) << np.uint64(shift)), len(words))


def lone_keys(contexts: np.ndarray, shards: int, followers: np.ndarray | np.uint64 = np.uint64(0)) -> np.ndarray:
    """The 40 bits of each context below those that name its shard, and 24 of its follower.

    Shards don't grow with the corpus, so neither does the chance of about one in a million to take an unseen context for one of these.
    """
    return ((contexts << np.uint64(shards.bit_length() - 1)) & ~LOW_BITS) | (followers & LOW_BITS)


def count_of_counts(counts: np.ndarray) -> list[int]:
    return [int((counts == c).sum()) for c in (1, 2, 3, 4)]


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and 3 or more.

    Small corpora may lack a count of counts; a discount then stays within
    half and all of what the count allows.
    """
    y = n1 / max(1, n1 + 2 * n2)
    raw = [k - (k + 1) * y * b / a if a else k / 2 for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return np.array([0.0, *(min(max(d, k / 10), k * 0.95) for k, d in enumerate(raw, 1))])


@dataclass
class Model:
    """Listing of the model's files and the totals that probabilities need."""

    shards: int
    followers: dict[int, dict]
    words: dict
    tokens: int
    types: int
    texts: int
    bigrams: int
    follower_discounts: dict[int, np.ndarray]
    word_discounts: np.ndarray
    word_rest: float

    @property
    def shift(self) -> int:
        return 64 - (self.shards.bit_length() - 1)


def train(docs: DataFrame, text: str = "text", order: int = 3, shard_bytes: int = 16 << 20, block: int = 1_500_000) -> Model:
    """Count the n-grams of up to ``order`` (2 or more) words of every text of ``docs`` and store the model in the shared folder."""
    if order < 2:
        raise ValueError("order must be at least 2")
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text)).alias("n"), F.count(F.lit(1)).alias("rows")).first()
    shards = 1 << max(0, math.ceil(math.log2(max(1, (size.n or 0) / shard_bytes))))
    shift, folder = 64 - (shards.bit_length() - 1), new_run_dir(spark, "ngram_lm")

    # Every task looks words up in all their files, so these are fewer than the shards.
    lists = max(1, shards // 16)

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            bounds = shard_bounds(found, 64 - (lists.bit_length() - 1), lists)
            short = np.minimum(counts, 2**16 - 1).astype("<u2")
            return pa.RecordBatch.from_pylist([{"shard": shard, "words": found[a:b].tobytes(), "counts": short[a:b].tobytes()}
                                               for shard, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if a < b], schema)

        schema = pa.schema([("shard", pa.int32()), ("words", pa.binary()), ("counts", pa.binary())])
        found, counts = np.array([START]), np.array([1])
        for _, hashes in texts_in_blocks(batches, block):
            new, n = np.unique(np.concatenate(hashes), return_counts=True)
            found, place = np.unique(np.append(found, new), return_inverse=True)
            counts = np.bincount(place, np.append(counts, n)).astype(np.int64)
            if len(found) > 1 << 22:
                yield rows()
                found, counts = found[:0], counts[:0]
        yield rows()

    words_of_corpus = number_words(docs.select(text).mapInArrow(distinct_words, "shard int, words binary, counts binary"))

    def dealt(known: OpenWordNumbers, grams: list[np.ndarray], counts: np.ndarray, occurrences: np.ndarray) -> list[dict]:
        grams, counts, occurrences = summed(grams, counts, occurrences)
        numbers = known.numbers(np.concatenate(grams)).reshape(len(grams), -1)
        bounds = shard_bounds(home(grams), shift, shards)
        return [{"shard": shard} | packed(numbers[:, a:b], counts[a:b], occurrences[a:b])
                for shard, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if a < b]

    def gathered(known: OpenWordNumbers, parts: pa.Table, length: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        column = lambda name: np.concatenate([np.empty(0, "<i8"), *(unsqueezed(x, "<i8") for x in parts[name].to_pylist() if x)])
        numbers = [unsqueezed(x, "<u4").reshape(length, -1) for x in parts["grams"].to_pylist() if x]
        numbers = np.concatenate([np.empty((length, 0), "<u4"), *numbers], axis=1)
        return summed(list(known.hashes(numbers.ravel()).reshape(length, -1)), column("counts"), column("occurrences"))

    def listed_before(parts: pa.Table) -> list[dict]:
        """Listings of stored files travel with the n-grams to the last step."""
        return [r for r in parts.select(LISTED).to_pylist() if r["path"]]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = words_of_corpus.open()
        for _, hashes in texts_in_blocks(batches, block):
            grams = n_grams(hashes, order)
            ones = np.ones(len(grams[-1]), np.int64)
            yield pa.RecordBatch.from_pylist(dealt(known, grams, ones, ones), PARTS)

    def store_followers(length: int):
        def store(parts: pa.Table) -> pa.Table:
            known = words_of_corpus.open()
            grams, counts, occurrences = gathered(known, parts, length)
            shard = parts["shard"][0].as_py()
            context = home(grams)
            # N-grams arrive in order of their contexts.
            first = np.append(True, context[1:] != context[:-1])[:len(context)]
            place = np.cumsum(first) - 1
            lone = (np.bincount(place)[place] == 1) & (counts == 1)
            lone_contexts = np.sort(lone_keys(context[lone], shards, grams[-1][lone]))
            contexts, place = context[first & ~lone], np.cumsum((first & ~lone)[~lone]) - 1
            short, count = grams[-1][~lone].astype("<u4"), counts[~lone]
            by_hash = np.argsort((place.astype(np.uint64) << np.uint64(32)) | short)
            short, count, place = short[by_hash], count[by_hash], place[by_hash]
            once = count == 1
            number = lambda chosen: np.bincount(place[chosen], minlength=len(contexts))
            arrays = [contexts, np.bincount(place, count, len(contexts)).astype("<u8"), lone_contexts,
                      number(count == 2).astype("<u4"), np.cumsum(number(once)).astype("<u4"), np.cumsum(number(~once)).astype("<u4"),
                      short[once], short[~once], np.minimum(count[~once], 2**32 - 1).astype("<u4")]
            path = f"{folder}/followers-{length}-{shard}-{xxh64_intdigest(context.tobytes()):x}"
            write_arrays(path, arrays)
            # A start has nothing before it, so what follows it keeps its count; the rest counts distinct predecessors.
            rows = dealt(known, grams[1:], np.where(grams[1] == START, counts, 1), occurrences)
            listing = {"shard": shard, "length": length, "path": path, "sizes": [len(a) for a in arrays], "stats": count_of_counts(counts)}
            return pa.Table.from_pylist([*rows, *listed_before(parts), listing], PARTS)
        return store

    def store_words(parts: pa.Table) -> pa.Table:
        (words,), predecessors, occurrences = gathered(words_of_corpus.open(), parts, 1)
        shard = parts["shard"][0].as_py()
        path = f"{folder}/words-{shard}-{xxh64_intdigest(words.tobytes()):x}"
        arrays = [words, occurrences, predecessors.astype("<u4")]
        write_arrays(path, arrays)
        listing = {"shard": shard, "length": 1, "path": path, "sizes": [len(a) for a in arrays],
                   "stats": [*count_of_counts(predecessors), int(predecessors.sum()), int(occurrences.sum())]}
        # Listings keep the shard of their file, which need not be the one they arrived in.
        return pa.Table.from_pylist([*listed_before(parts), listing], pa.schema([PARTS.field(name) for name in LISTED]))

    parts = docs.select(text).mapInArrow(split, PARTS_SQL)
    for length in range(order, 1, -1):
        parts = parts.groupBy("shard").applyInArrow(store_followers(length), PARTS_SQL)
    listing = materialise(parts.groupBy("shard").applyInArrow(store_words, LISTING), "ngram_lm_listing").collect()
    files = {length: [r for r in listing if r.length == length] for length in range(1, order + 1)}
    add = lambda rows, n: np.sum([r.stats for r in rows], axis=0).tolist() if rows else [0] * n
    *word_counts, bigrams, tokens = add(files[1], 6)
    types = sum(r.sizes[0] for r in files[1])
    word_discounts = discounts(*word_counts)
    frequent = types - word_counts[0] - word_counts[1]
    rest = float(word_discounts[1:] @ [word_counts[0], word_counts[1], frequent]) / bigrams if bigrams else 1.0
    place = {length: {r.shard: (r.path, list(r.sizes)) for r in rows} for length, rows in files.items()}
    words = place.pop(1)
    return Model(shards, place, words, tokens, types, size.rows, bigrams,
                 {length: discounts(*add(files[length], 4)) for length in place}, word_discounts, rest)


class Scorer:
    """Looks up blocks of texts in the model's files."""

    def __init__(self, model: Model):
        self.model = model
        self.follower_files = {length: {s: open_arrays(path, FOLLOWERS, sizes) for s, (path, sizes) in files.items()}
                               for length, files in model.followers.items()}
        self.word_files = {s: open_arrays(path, WORDS, sizes) for s, (path, sizes) in model.words.items()}

    def word_counts(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences and distinct predecessors of each of ``words`` (sorted, distinct)."""
        found = np.zeros((2, len(words)), np.int64)
        bounds = shard_bounds(words, self.model.shift, self.model.shards)
        for shard, (keys, occurrences, predecessors) in self.word_files.items():
            part = slice(bounds[shard], bounds[shard + 1])
            at = np.minimum(np.searchsorted(keys, words[part]), max(0, len(keys) - 1))
            if len(keys) and len(at):
                known = keys[at] == words[part]
                found[:, part] = np.where(known, occurrences[at], 0), np.where(known, predecessors[at], 0)
        return found[0], found[1]

    def follower_counts(self, length: int, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count of each word after its context, the context's total and its discount mass; ``before`` is sorted."""
        counts, totals, mass = np.zeros(len(before), np.int64), np.zeros(len(before), np.int64), np.zeros(len(before))
        bounds = shard_bounds(before, self.model.shift, self.model.shards)
        after, d = after.astype(np.uint32), self.model.follower_discounts[length]
        for shard, arrays in self.follower_files[length].items():
            keys, sums, lone, twice, once_end, more_end, once, more, more_counts = arrays
            here = np.arange(bounds[shard], bounds[shard + 1])
            if len(lone) and len(here):
                wanted = lone_keys(before[here], self.model.shards)
                near = lone[np.minimum(np.searchsorted(lone, wanted), len(lone) - 1)]
                known = near & ~LOW_BITS == wanted
                part = here[known]
                totals[part], mass[part], counts[part] = 1, d[1], near[known] & LOW_BITS == after[part] & LOW_BITS
            part, at = find_sorted(keys, before, here)
            begin = lambda ends: np.where(at > 0, ends[at - 1], 0).astype(np.int64)
            low, high = begin(once_end), once_end[at].astype(np.int64)
            low_more, high_more = begin(more_end), more_end[at].astype(np.int64)
            n_once, n_twice = high - low, twice[at].astype(np.int64)
            totals[part] = sums[at]
            mass[part] = d[1] * n_once + d[2] * n_twice + d[3] * (high_more - low_more - n_twice)
            single, _ = find_in_ranges(once, low, high, after[part])
            counts[part] = single
            other = np.flatnonzero(~single)
            several, where = find_in_ranges(more, low_more[other], high_more[other], after[part[other]])
            counts[part[other[several]]] = more_counts[where[several]]
        return counts, totals, mass

    def score(self, hashes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text: known tokens, add-0.1 unigram score and model score (both log10)."""
        m = self.model
        *before, after = n_grams(hashes, max(m.followers))
        distinct, place = np.unique(after, return_inverse=True)
        occurrences, predecessors = (x[place] for x in self.word_counts(distinct))
        starts = np.cumsum([0, *map(len, hashes[:-1])])
        taken = lambda c, d: np.maximum(c - d[np.minimum(c, 3)], 0)
        p = m.word_rest / (m.types + 1) + taken(predecessors, m.word_discounts) / max(1, m.bigrams)
        for length in sorted(m.followers):
            context = sequence_hash(before[1 - length:])
            order = np.argsort(context)
            counts, totals, mass = self.follower_counts(length, context[order], after[order])
            total = np.maximum(totals, 1)
            p[order] = np.where(totals > 0, taken(counts, m.follower_discounts[length]) / total + mass / total * p[order], p[order])
        base = np.log10((occurrences + 0.1) / (m.tokens + 0.1 * (m.types + 1)))
        return (np.add.reduceat((occurrences > 0).astype(np.int64), starts), np.add.reduceat(base, starts),
                np.add.reduceat(np.log10(p), starts))


def find_sorted(keys: np.ndarray, wanted: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``part`` whose ``wanted`` is in the sorted ``keys``, and where."""
    if not len(keys):
        return part[:0], part[:0]
    at = np.minimum(np.searchsorted(keys, wanted[part]), len(keys) - 1)
    known = keys[at] == wanted[part]
    return part[known], at[known]


def find_in_ranges(values: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search of each ``wanted[i]`` in ``values[low[i]:high[i]]``: found or not, and where."""
    at = low.copy()
    # Ranges that take equally many steps are searched together.
    steps = np.frexp((high - low).astype(float))[1].astype(np.int8)
    by_steps = np.argsort(steps, kind="stable")
    bounds = np.cumsum(np.bincount(steps, minlength=1))
    for bits, (start, end) in enumerate(zip(bounds[:-1], bounds[1:]), 1):
        part = by_steps[start:end]
        place, last, want = low[part], high[part] - 1, wanted[part]
        for step in (1 << b for b in range(bits - 1, -1, -1) if len(part)):
            ahead = place + (step - 1)
            place += step * ((ahead <= last) & (values.take(np.minimum(ahead, last)) < want))
        at[part] = place
    found = at < high
    found[found] = values[at[found]] == wanted[found]
    return found, at


def score_texts(docs: DataFrame, model: Model, id: str = "doc_id", text: str = "text", block: int = 500_000) -> DataFrame:
    """``(id, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``docs``.

    ``score`` is the log10 probability of the whole text and its end;
    ``base_score`` that of a unigram model with 0.1 added to each count.  The
    perplexity is 10 ** (-score / n_tokens).  A null text is empty: its end alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for rows, hashes in texts_in_blocks(batches, block):
            known, base, own = scorer.score(hashes)
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], kind), pa.array(list(map(len, hashes)), pa.int64()), pa.array(known),
                 pa.array(np.full(len(rows), shared.value.tokens, np.int64)), pa.array(base), pa.array(own)],
                ["key", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    rows = docs.select(F.col(id).cast("long").alias("key"), F.col(text).alias("value"))
    kind = pa.int64()
    return (rows.mapInArrow(score, "key long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
            .withColumnRenamed("key", id))


def held_out(id: str = "doc_id") -> Column:
    """A tenth of the documents, by a checksum of their id, is kept out of training."""
    return F.coalesce(F.crc32(F.col(id).cast("string").cast("binary")) % 10 == 0, F.lit(True))


def corpus_scores(docs: DataFrame, id: str = "doc_id", text: str = "text", order: int = 3) -> DataFrame:
    """Train on all but the held-out documents and score every one; see ``score_texts``."""
    scores = score_texts(docs, train(docs.filter(~held_out(id)), text, order), id, text)
    return scores.select(id, held_out(id).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
