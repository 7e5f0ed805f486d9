"""Packing of tokenised documents into training sequences of bounded length.

Each scan partition packs its own documents online, so no text is shuffled.
A document goes, uncut where possible, into the open window (a sequence still
being filled) whose new fill level keeps the sum of squared counts of
partially filled windows smallest; levels that fit each other are then used
up instead of piling up.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from switchyard.llm.pretokens import LETTERS, SUFFIXES, WordMemory, byte_alphabet, cut_long, is_common

WORDS = re.compile(f"{SUFFIXES}|[{LETTERS}]+|[0-9]|[^\\s{LETTERS}0-9]+")
ID_BYTES = 4
PIECES = ("doc_id {}, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, sequence_length long")


class WordEncoder:
    """Ids, as little-endian unsigned 32-bit integers, of a lower-casing BPE
    ``tokenizers`` file that drops white space."""

    def __init__(self, tokenizer_path: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        alphabet, model = byte_alphabet(), self.tokenizer.model

        as_bytes = [i.to_bytes(ID_BYTES, "little") for i in range(self.tokenizer.get_vocab_size())]

        def encode_word(word: str) -> bytes:
            visible = word if word.isascii() else word.encode().decode("latin-1").translate(alphabet)
            return b"".join([as_bytes[token.id] for token in model.tokenize(visible)])

        # Words recur with the punctuation around them, so whole space-separated runs are remembered too.
        words = WordMemory(encode_word, limit=700_000)
        self.runs = WordMemory(lambda run: b"".join(map(words.__getitem__, WORDS.findall(run))), limit=1_200_000)

    def encode(self, text: str) -> bytes:
        if is_common(text):
            return b"".join(map(self.runs.__getitem__, text.lower().split()))
        return b"".join(np.array(self.tokenizer.encode(part, add_special_tokens=False).ids, "<u4").tobytes()
                        for part in cut_long(text))


class Piece(NamedTuple):
    doc_id: object
    start: int
    ids: bytes
    doc_tokens: int


class LevelPacker:
    """Online packing into windows of ``size`` ids by the sum-of-squares rule.

    ``levels[f]`` counts the open windows that hold ``f`` ids.  At most
    ``max_open`` windows stay open; beyond that, and at the end, open windows
    are joined and cut anew, which leaves at most one of them partly filled.
    """

    def __init__(self, size: int = 2048, max_open: int = 1024):
        self.size, self.max_open = size, max_open
        self.levels = np.zeros(size + 1)
        self.levels[size] = -0.5  # full windows leave the sum: the rule's cost falls out of the same formula
        self.open: dict[int, list[list[Piece]]] = {}
        self.n_open = 0

    def _put(self, fill: int, window: list[Piece]) -> None:
        self.open.setdefault(fill, []).append(window)
        self.levels[fill] += 1
        self.n_open += 1

    def _take(self, fill: int) -> list[Piece]:
        self.levels[fill] -= 1
        self.n_open -= 1
        return self.open[fill].pop()

    def best_level(self, length: int) -> int:
        """Fill level (0: a new window) whose growth by ``length`` adds least to the sum of squares."""
        before, after = self.levels[1:self.size - length + 1], self.levels[length + 1:]
        cost = np.where(before > 0, after - before + 1, np.inf)[::-1]  # the fullest window wins ties
        best = int(cost.argmin()) if len(cost) else 0
        if not len(cost) or cost[best] > self.levels[length] + 0.5:
            return 0
        return len(cost) - best

    def add(self, doc_id: object, ids: bytes) -> Iterator[list[Piece]]:
        """Place one document; yields the windows that it completes."""
        total = len(ids) // ID_BYTES
        whole = total - total % self.size
        for start in range(0, whole, self.size):
            yield [Piece(doc_id, start, ids[start * ID_BYTES:(start + self.size) * ID_BYTES], total)]
        length = total - whole
        if length:
            piece = Piece(doc_id, whole, ids[whole * ID_BYTES:], total)
            fill = self.best_level(length)
            window = [*self._take(fill), piece] if fill else [piece]
            if fill + length == self.size:
                yield window
            else:
                self._put(fill + length, window)
            if self.n_open > self.max_open:
                yield from self._join_open()

    def _join_open(self) -> Iterator[list[Piece]]:
        pieces = [p for fill in sorted(self.open, reverse=True) for window in self.open[fill] for p in window]
        self.open.clear()
        self.levels[:-1] = 0
        self.n_open = 0
        window, fill = [], 0
        for piece in pieces:
            for part in cut_piece(piece, self.size - fill, self.size):
                window.append(part)
                fill += len(part.ids) // ID_BYTES
                if fill == self.size:
                    yield window
                    window, fill = [], 0
        if window:
            self._put(fill, window)

    def finish(self) -> Iterator[list[Piece]]:
        """The remaining windows; the last one is cut into powers of two, which need no padding."""
        yield from self._join_open()
        for fill in list(self.open):
            for window in self.open[fill]:
                rest = fill
                while rest:
                    size = 1 << (rest.bit_length() - 1)
                    head, taken = [], 0
                    while taken < size:
                        first, *others = cut_piece(window[0], size - taken, self.size)
                        head.append(first)
                        taken += len(first.ids) // ID_BYTES
                        window = [*others, *window[1:]]
                    yield head
                    rest -= size


def cut_piece(piece: Piece, first: int, size: int) -> Iterator[Piece]:
    """``piece`` cut after ``first`` ids and then after every ``size``."""
    at, length = 0, len(piece.ids) // ID_BYTES
    while at < length:
        end = min(length, first if at == 0 else at + size)
        yield Piece(piece.doc_id, piece.start + at, piece.ids[at * ID_BYTES:end * ID_BYTES], piece.doc_tokens)
        at = end


def pack_documents(docs: DataFrame, tokenizer_path: str, id: str = "doc_id", text: str = "text",
                   size: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document: ``(id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset, sequence_length)``.

    Each document is its ids followed by ``end_id`` (a null or empty text is
    that id alone).  Sequences hold at most ``size`` ids; those shorter than
    ``size`` have a power of two as length.  Repeated rows are packed each;
    an empty table gives no rows.  Sequence ids are unique, not consecutive.
    A repeated task packs the same rows of its partition into the same ids.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = WordEncoder(tokenizer_path), LevelPacker(size)
        end = end_id.to_bytes(ID_BYTES, "little")
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def windows() -> Iterator[list[Piece]]:
            for batch in batches:
                for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    yield from packer.add(doc_id, encoder.encode(value or "") + end)
            yield from packer.finish()

        def flush() -> pa.RecordBatch:
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), [key_type, *[pa.int64()] * 7])]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        for window in windows():
            offset, filled = 0, sum(len(p.ids) for p in window) // ID_BYTES
            for p in window:
                length = len(p.ids) // ID_BYTES
                rows.append((p.doc_id, p.start, length, zlib.crc32(p.ids), p.doc_tokens, sequence, offset, filled))
                offset += length
            sequence += 1
            if len(rows) >= 10_000:
                yield flush()
        if rows:
            yield flush()

    source = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"))
    kind = source.schema["doc_id"].dataType
    key_type = pa.string() if kind.simpleString() == "string" else pa.int64() if kind.simpleString() == "bigint" else pa.int32()
    schema = PIECES.format(kind.simpleString())
    names = [part.split()[0] for part in schema.split(", ")]
    return source.mapInArrow(pack, schema).withColumnRenamed("doc_id", id)
