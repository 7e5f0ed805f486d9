"""Large sets of keys that occur often, as sorted arrays in the shared folder, which workers map into memory."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_hexdigest

from switchyard.llm.array_files import open_arrays, write_arrays
from switchyard.llm.storage import materialise
from switchyard.session import new_run_dir

COUNTS = "shard int, keys binary, counts binary"


@dataclass(frozen=True)
class KeySet:
    """Files of a stored set, ``(first key, path, number of keys)`` in ascending order of their keys."""

    files: tuple[tuple[int, str, int], ...]

    def open(self) -> OpenKeySet:
        return OpenKeySet([first for first, _, _ in self.files],
                          [open_arrays(path, ["<u8"], [size])[0] for _, path, size in self.files])


class OpenKeySet:
    def __init__(self, firsts: list[int], arrays: list[np.ndarray]):
        self.firsts, self.arrays = np.array(firsts, np.uint64), arrays

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Whether each of ``keys`` (unsigned, sorted) is in the set."""
        found = np.zeros(len(keys), bool)
        bounds = [*np.searchsorted(keys, self.firsts), len(keys)]
        for array, start, end in zip(self.arrays, bounds[:-1], bounds[1:]):
            part = keys[start:end]
            found[start:end] = array[np.minimum(np.searchsorted(array, part), len(array) - 1)] == part
        return found


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``keys`` in ascending order and the sum of each one's ``counts``."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts[:0]


def dealt_counts(keys: np.ndarray, counts: np.ndarray, minimum: int) -> pa.RecordBatch:
    """Counts of ``keys`` as one row for each 2**32 values, four bytes a key.

    Counts stop at ``minimum``: more doesn't matter for what is frequent.
    """
    keys, counts = summed(keys, counts)
    shards, starts = np.unique(keys >> np.uint64(32), return_index=True)
    low, counts = keys.astype("<u4"), np.minimum(counts, minimum).astype("<u4")
    bounds = [*starts.tolist(), len(keys)]
    parts = list(zip(bounds[:-1], bounds[1:]))
    return pa.RecordBatch.from_arrays([pa.array(shards.astype(np.int32)), pa.array([low[a:b].tobytes() for a, b in parts], pa.binary()),
                                       pa.array([counts[a:b].tobytes() for a, b in parts], pa.binary())], ["shard", "keys", "counts"])


def store_frequent(counts: DataFrame, minimum: int, name: str) -> KeySet:
    """Store the keys whose ``dealt_counts`` add up to ``minimum`` or more; only the list of files reaches the driver."""
    folder = new_run_dir(counts.sparkSession, name)

    def store(parts: pa.Table) -> pa.Table:
        column = lambda name: np.concatenate([np.frombuffer(b, "<u4") for b in parts[name].to_pylist()])
        keys, totals = summed(column("keys"), column("counts").astype(np.int64))
        keys = keys[totals >= minimum].astype("<u8") + (parts["shard"][0].as_py() << 32)
        path = f"{folder}/keys-{xxh64_hexdigest(keys.tobytes())}"
        if len(keys):
            write_arrays(path, [keys])
        return pa.Table.from_pylist([{"first": int(keys[0]), "path": path, "size": len(keys)}] if len(keys) else [],
                                    pa.schema([("first", pa.int64()), ("path", pa.string()), ("size", pa.int64())]))

    files = counts.groupBy("shard").applyInArrow(store, "first long, path string, size long")
    return KeySet(tuple(sorted(tuple(r) for r in materialise(files, f"{name}_files").collect())))
