"""Words get numbers, small ones if they are frequent, and can be told from them, also over several files."""

import numpy as np

from switchyard.llm.word_numbers import number_words


def test_numbers_and_back(spark):
    words = np.unique(np.random.default_rng(5).integers(0, 2**64, 5000, np.uint64))
    quarter = words >> np.uint64(62)
    # Some words arrive twice, from different tasks.
    rows = [(q, *(bytearray(a.tobytes()) for a in (part, np.where(part == words[7], 9, 1).astype("<u2"))))
            for q in range(4) for part in (words[quarter == q], words[quarter == q][::-3])]
    known = number_words(spark.createDataFrame(rows, "shard int, words binary, counts binary")).open()
    assert len(known.files) == 4 and known.numbers(words[7:8]) < 4
    mixed = np.random.default_rng(6).permutation(np.append(words, words[:100]))
    assert np.array_equal(known.hashes(known.numbers(mixed)), mixed) and len(np.unique(known.numbers(mixed))) == len(words)
    assert len(known.numbers(words[:0])) == len(known.hashes(np.empty(0, np.uint32))) == 0
