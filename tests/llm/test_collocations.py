"""Collocations against a count of every phrase in plain Python."""

import random
import re
from collections import Counter

import pytest

from switchyard.llm import collocations as C


def brute_force(rows, longest, minimum, top):
    f, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            f.update((lang, *words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    found = {}
    for (lang, *words), a in f.items():
        if len(words) > 1 and a >= minimum:
            cuts = [(1000 * a * total[lang] // (f[lang, *words[:k]] * f[lang, *words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found[lang, *words] = (a, f[lang, *words[:k]], f[lang, *words[k:]], total[lang], score)
    inside = Counter()
    for (lang, *words), (a, *_) in found.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                part = (lang, *words[i:i + n])
                inside[part] = max(inside[part], a)
    result = []
    for lang in total:
        own = [(-v[4], -v[0], " ".join(k[1:]).encode(), v) for k, v in found.items() if k[0] == lang and inside[k] < v[0]]
        result += [(lang, rank, phrase.decode(), *v) for rank, (_, _, phrase, v) in enumerate(sorted(own)[:top], 1)]
    return result


@pytest.mark.parametrize("modulus", [1, 3, 32])
def test_collocations_equal_a_plain_count(spark, modulus):
    pick = random.Random(modulus)
    sentence = lambda: "".join(pick.choice("abcdE") + pick.choice([" ", " ", " ", "\t", ". ", "\n", " ", " . "]) for _ in range(40))
    texts = [sentence() for _ in range(60)]
    # Odd rows: null, empty and blank texts, marks only, a null language, copies and one very long text.
    rows = [(pick.choice(["en", "fr", None]), t) for t in texts]
    rows += [("en", None), ("en", ""), (None, " \t"), ("fr", ".,;\x0b"), *[("en", texts[0])] * 30, ("de", "Ä b c " * 3000)]
    df = spark.createDataFrame([(*r, "clash", i) for i, r in enumerate(rows)], "lang string, text string, phrase string, n int").repartition(3)
    for top in (5, 2000):
        found = C.collocations(df, minimum=6, top=top, modulus=modulus).collect()
        assert sorted(map(tuple, found)) == sorted(brute_force(rows, 5, 6, top))


def test_no_rows_no_collocations(spark):
    assert C.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_copies_share_their_chunks():
    tokens = C.tokens_of("some text with words in it and more of them, again and again. " * 3)
    shifted = [b"x", *tokens]
    memory = C.WordMemory(C.xxh64_intdigest)
    own, other = (set(C.chunks_of(t, 4, 4, memory)) for t in (tokens, shifted))
    assert len(own & other) >= len(own) - 1
