"""Token counts of whole texts through a two-tier table of word lengths.

The corpus is never shuffled by word.  A small table with the token counts of
the most frequent words (measured on a sample, which affects speed only) is
broadcast; other words are encoded once by each worker and remembered there.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from switchyard.llm.pretokens import LETTERS, SUFFIXES, WordMemory, byte_alphabet, cut_long, is_common

WORDS = re.compile(f"{SUFFIXES}| ?[{LETTERS}]+| ?[0-9]+| ?[^\\s{LETTERS}0-9]+|\\s+(?!\\S)|\\s+")


class TokenCounter:
    """Counts the ids that a byte-level BPE ``tokenizers`` file gives for a text."""

    def __init__(self, tokenizer_path: str, frequent: dict[str, int] | None = None):
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        alphabet, model = byte_alphabet(), self.tokenizer.model
        self.lengths = WordMemory(
            lambda word: len(model.tokenize(word.encode().decode("latin-1").translate(alphabet))), frequent)

    def count(self, text: str) -> int:
        if is_common(text):
            return sum(map(self.lengths.__getitem__, WORDS.findall(text)))
        return sum(len(self.tokenizer.encode(part, add_special_tokens=False).ids) for part in cut_long(text))


def frequent_word_lengths(texts: DataFrame, tokenizer_path: str, text: str = "text",
                          words: int = 32_768, sample_rows: int = 2_000) -> dict[str, int]:
    """Token counts of the ``words`` most frequent words of about ``sample_rows`` texts."""
    fraction = min(1.0, sample_rows / max(1, texts.count()))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                if value and is_common(value):
                    counts.update(WORDS.findall(value))
        yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())},
                                         schema=pa.schema([("word", pa.string()), ("n", pa.int64())]))

    top = (texts.select(F.col(text)).sample(fraction, seed=7).mapInArrow(tally, "word string, n long")
           .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(words))
    counter = TokenCounter(tokenizer_path)
    return {row.word: counter.lengths[row.word] for row in top.collect()}


def token_counts(docs: DataFrame, tokenizer_path: str, id: str = "doc_id", text: str = "text",
                 limit: int = 512) -> DataFrame:
    """``(id, n_bytes, n_tokens, over_limit)`` for every row of ``docs``.

    A null text counts as empty: 0 bytes, 0 tokens.  Special strings inside a
    text count as the tokenizer's own single tokens; none are added around it.
    Repeated rows are counted each; other columns of ``docs`` are ignored.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_word_lengths(docs, tokenizer_path, text))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer_path, frequent.value)
        for batch in batches:
            tokens = [counter.count(value) if value else 0 for value in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(tokens, pa.int64())],
                                             ["key", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id).alias("key"), F.col(text).alias("value"),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    key_type = rows.schema["key"].dataType.simpleString()
    return (rows.mapInArrow(count, f"key {key_type}, n_bytes long, n_tokens long")
            .select(F.col("key").alias(id), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
