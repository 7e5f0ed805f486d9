"""Numbers for all words of a corpus.

The distinct word hashes lie in sorted files in the shared folder, each with its
rank among the words of its file, the most frequent first; a number tells rank and
file.  Tasks that exchange words send these numbers, which are small for frequent
words and so compress well, and turn them back on arrival.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_hexdigest

from switchyard.llm.array_files import open_arrays, write_arrays
from switchyard.llm.storage import materialise
from switchyard.session import new_run_dir


@dataclass(frozen=True)
class WordNumbers:
    """The files, ``(path, number of words)`` in ascending order of their hashes."""

    files: tuple[tuple[str, int], ...]

    def open(self) -> OpenWordNumbers:
        return OpenWordNumbers([open_arrays(path, ["<u8", "<u8", "<u4"], [size] * 3) for path, size in self.files])


class OpenWordNumbers:
    def __init__(self, files: list[list[np.ndarray]]):
        """``files`` hold their words in order of hash and of rank, and the ranks of the former."""
        self.files = files
        self.firsts = np.array([words[0] for words, _, _ in files], np.uint64)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each of ``hashes``, which are words of the corpus."""
        distinct, place = np.unique(hashes, return_inverse=True)
        bounds = [*np.searchsorted(distinct, self.firsts), len(distinct)]
        found = [ranks[np.searchsorted(words, distinct[start:end])] * np.int64(len(self.files)) + file
                 for file, ((words, _, ranks), start, end) in enumerate(zip(self.files, bounds[:-1], bounds[1:]))]
        return np.concatenate([np.empty(0, np.int64), *found]).astype("<u4")[place]

    def hashes(self, numbers: np.ndarray) -> np.ndarray:
        """The words with these ``numbers``."""
        distinct, place = np.unique(numbers, return_inverse=True)
        ranks, file = np.divmod(distinct, np.uint32(len(self.files)))
        by_file = np.argsort(file, kind="stable")
        bounds = np.searchsorted(file[by_file], np.arange(len(self.files) + 1))
        found = np.empty(len(distinct), np.uint64)
        for (_, ranked, _), start, end in zip(self.files, bounds[:-1], bounds[1:]):
            found[by_file[start:end]] = ranked[ranks[by_file[start:end]]]
        return found[place]


def number_words(parts: DataFrame) -> WordNumbers:
    """Number the words of ``parts``, rows of ``(shard int, words binary, counts binary)``.

    ``words`` holds hashes as unsigned 64-bit integers, all those of a shard below
    those of the next, and ``counts`` their occurrences as 16-bit integers, which
    only decide the ranks.  Only the list of files reaches the driver.
    """
    folder = new_run_dir(parts.sparkSession, "word_numbers")

    def store(rows: pa.Table) -> pa.Table:
        column = lambda name, kind: np.concatenate([np.frombuffer(b, kind) for b in rows[name].to_pylist()])
        words, place = np.unique(column("words", "<u8"), return_inverse=True)
        order = np.argsort(-np.bincount(place, column("counts", "<u2")), kind="stable")
        ranks = np.empty(len(words), "<u4")
        ranks[order] = np.arange(len(words))
        path = f"{folder}/words-{xxh64_hexdigest(words.tobytes())}"
        write_arrays(path, [words, words[order], ranks])
        return pa.table({"shard": pa.array([rows["shard"][0].as_py()], pa.int32()), "path": [path], "size": [len(words)]})

    files = materialise(parts.groupBy("shard").applyInArrow(store, "shard int, path string, size long"), "word_numbers_files")
    return WordNumbers(tuple((r.path, r.size) for r in sorted(files.collect())))
