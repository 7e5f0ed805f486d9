"""Byte-level BPE encoding and decoding with a local rank file."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.pretokens import cut_long

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = 1 << 16
# Ids, or bytes, that a task gathers before it passes rows on.
SLICE = 1 << 20


@lru_cache(maxsize=4)
def encoding(rank_path: str) -> tiktoken.Encoding:
    """The encoding of a rank file (base64 token, space, rank on each line)."""
    with open(rank_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("local", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def encoded_pieces(encoder: tiktoken.Encoding, text: str | None, piece: int = PIECE) -> Iterator[np.ndarray]:
    """The ids of ``text``, one array for each part of about ``piece`` characters.

    Parts are cut where no match of the split pattern can cross, so the ids
    equal those of the whole text.  Special strings are plain text.
    """
    for part in cut_long(text, piece) if text else ():
        yield encoder.encode_to_numpy(part, disallowed_special=())


def decoded_pieces(encoder: tiktoken.Encoding, ids: np.ndarray, piece: int = PIECE) -> Iterator[bytes]:
    """The bytes that ``ids`` stand for, ``piece`` ids at a time."""
    for start in range(0, len(ids), piece):
        yield encoder.decode_bytes(ids[start:start + piece].tolist())


def slices(rows: Iterator[tuple[object, np.ndarray | bytes]], size: int = SLICE) -> Iterator[tuple[list, list]]:
    """Pairs of keys and values, handed on as soon as their values hold ``size`` items."""
    keys, values, held = [], [], 0
    for key, value in rows:
        keys.append(key)
        values.append(value)
        held += len(value)
        if held >= size:
            yield keys, values
            keys, values, held = [], [], 0
    if keys:
        yield keys, values


def id_lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(arrays).astype(np.int32)))


def encode_texts(docs: DataFrame, rank_path: str, id: str = "doc_id", text: str = "text",
                 piece: int = PIECE) -> DataFrame:
    """``(id, ids array<int>)``: the token ids of every whole text.

    Null and empty texts give an empty array, repeated rows a row each and an
    empty table none.  See ``encoded_pieces`` for very long texts.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(rank_path)
        for batch in batches:
            rows = ((key, np.concatenate([np.empty(0, np.uint32), *encoded_pieces(encoder, value.as_py(), piece)]))
                    for key, value in zip(batch.column(0), batch.column(1)))
            for keys, ids in slices(rows):
                yield pa.RecordBatch.from_arrays([pa.array(keys, batch.schema.field(0).type), id_lists(ids)], ["key", "ids"])

    rows = docs.select(F.col(id).alias("key"), F.col(text).alias("value"))
    return (rows.mapInArrow(encode, f"key {rows.schema['key'].dataType.simpleString()}, ids array<int>")
            .withColumnRenamed("key", id))


def decode_ids(tokens: DataFrame, rank_path: str, id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``(id, bytes binary)``: the raw bytes that each id array stands for.

    Bytes, not text: a part of a document may end inside a character.  Null
    arrays give empty bytes.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(rank_path)
        for batch in batches:
            rows = ((key, b"".join(decoded_pieces(encoder, value.values.to_numpy()) if value.is_valid else ()))
                    for key, value in zip(batch.column(0), batch.column(1)))
            for keys, raw in slices(rows):
                yield pa.RecordBatch.from_arrays([pa.array(keys, batch.schema.field(0).type), pa.array(raw, pa.binary())],
                                                 ["key", "bytes"])

    rows = tokens.select(F.col(id).alias("key"), F.col(ids).alias("ids"))
    return (rows.mapInArrow(decode, f"key {rows.schema['key'].dataType.simpleString()}, bytes binary")
            .select(F.col("key").alias(id), "bytes"))


def round_trip_digests(docs: DataFrame, rank_path: str, id: str = "doc_id", text: str = "text",
                       piece: int = PIECE) -> DataFrame:
    """``(id, n_tokens, ids_sha256, decoded_sha256)``: every whole text encoded and
    decoded again, with digests of the ids, as little-endian unsigned 32-bit
    integers, and of the decoded bytes.

    Each part of a text is encoded, decoded and added to the digests before
    the next one, so a task never holds the ids of a whole text.  Null and
    empty texts give the digests of nothing; repeated rows get a row each.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(rank_path)
        for batch in batches:
            counts, id_digests, byte_digests = [], [], []
            for value in batch.column(1):
                count, of_ids, of_bytes = 0, hashlib.sha256(), hashlib.sha256()
                for ids in encoded_pieces(encoder, value.as_py(), piece):
                    count += len(ids)
                    of_ids.update(ids.astype("<u4", copy=False).data)
                    for raw in decoded_pieces(encoder, ids):
                        of_bytes.update(raw)
                counts.append(count)
                id_digests.append(of_ids.hexdigest())
                byte_digests.append(of_bytes.hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(id_digests, pa.string()),
                                              pa.array(byte_digests, pa.string())],
                                             ["key", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col(id).alias("key"), F.col(text).alias("value"))
    kind = rows.schema["key"].dataType.simpleString()
    return (rows.mapInArrow(digest, f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
            .withColumnRenamed("key", id))
