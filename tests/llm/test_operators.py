"""Each corpus operator against a brute-force version or an exact round trip, on small rows with odd ones among them."""

import hashlib
import io
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from switchyard.llm import (byte_bpe, line_dedup, ngram_lm, packing, quality_classifier, quality_rules, simhash,
                            token_counts, topk_search, warc)

TOKENIZERS = os.environ["TOKENIZER_DIR"]
DOCS = "doc_id long, text string, lang string, source string, key string"


def prose(seed, words=120):
    """Random made-up English-like prose."""
    pick = random.Random(seed)
    common = "the of and to in a is that it for on was with be as this by are at from".split()
    word = lambda: pick.choice(common) if pick.random() < 0.45 else "".join(pick.choice("aeioulnrst") for _ in range(pick.randint(3, 9)))
    return "\n".join(" ".join(word() for _ in range(15)).capitalize() + "." for _ in range(words // 15))


# Made-up odd texts: null, empty, blank, other scripts, special strings, one long word, one very long text.
ODD = [None, "", " \n\t ", "x", "<|endoftext|> and <|startoftext|>", "İstanbul ΑΣ ½ ² 你好 🙂 é don't", "a" * 3000,
       "it's 12 o'clock!! " * 9000]


@pytest.fixture(scope="module")
def texts():
    base = [prose(i) for i in range(20)]
    return [*ODD, *base, base[3], base[3], base[4] + " Extra"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i % 5 else None, "s", "clash") for i, t in enumerate(texts)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_token_counts_equal_the_tokenizer(docs, texts, empty):
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(path)
    rows = {r.doc_id: r for r in token_counts.token_counts(docs, path).collect()}
    for i, text in enumerate(texts):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (rows[i].n_bytes, rows[i].n_tokens, rows[i].over_limit) == (len((text or "").encode()), n, n > 512)
    assert token_counts.token_counts(empty, path).count() == 0


def test_byte_bpe_round_trip(docs, texts, empty):
    path = f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
    whole: tiktoken.Encoding = byte_bpe.encoding(path)
    ids = {r.doc_id: r.ids for r in byte_bpe.encode_texts(docs, path, piece=50).collect()}
    raw = {r.doc_id: bytes(r.bytes) for r in byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path).collect()}
    digests = {r.doc_id: tuple(r)[1:] for r in byte_bpe.round_trip_digests(docs, path, piece=50).collect()}
    for i, text in enumerate(texts):
        want = whole.encode_ordinary(text or "")
        assert ids[i] == want and raw[i] == (text or "").encode()
        assert digests[i] == (len(want), hashlib.sha256(np.array(want, "<u4").tobytes()).hexdigest(),
                              hashlib.sha256(raw[i]).hexdigest())
    assert byte_bpe.encode_texts(empty, path).count() == byte_bpe.round_trip_digests(empty, path).count() == 0


def test_ids_leave_a_task_in_bounded_slices():
    rows = iter([(i, np.zeros(1 if i % 50 else 900)) for i in range(200)])
    parts = list(byte_bpe.slices(rows, 1000))
    assert [key for keys, _ in parts for key in keys] == list(range(200))
    assert max(sum(map(len, values)) for _, values in parts) < 2000


def test_packing_places_every_id_once(docs, texts, empty):
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, path, size=256).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert len(pieces) == len(texts)
    for i, own in pieces.items():
        ids = np.array([*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(own, key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at == own[0].sequence_length <= 256 and (at == 256 or at & (at - 1) == 0)
    assert packing.pack_documents(empty, path).count() == 0


def test_packer_keeps_few_windows_open():
    packer = packing.LevelPacker(size=16, max_open=4)
    windows = [w for i in range(200) for w in packer.add(i, b"\1\0\0\0" * 9)] + list(packer.finish())
    assert packer.n_open <= 5
    assert sum(len(p.ids) for w in windows for p in w) == 200 * 9 * 4


def test_simhash_groups_equal_all_pairs(spark, docs, texts, empty):
    rows = {r.doc_id: r for r in simhash.near_duplicate_groups(docs, radius=2).collect()}
    bits = [simhash.fingerprint(t) for t in texts]
    parent = list(range(len(texts)))
    root = lambda i: i if parent[i] == i else root(parent[i])
    for i in range(len(bits)):
        for j in range(i):
            if (bits[i] ^ bits[j]).bit_count() <= 2:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    assert {i: (f"{b:016x}", root(i)) for i, b in enumerate(bits)} == {i: (r.fingerprint, r.component_id) for i, r in rows.items()}
    assert simhash.near_duplicate_groups(empty).count() == 0


@pytest.mark.parametrize("shard_rows", [8, 64])
def test_links_across_many_small_shards(spark, shard_rows):
    pick = random.Random(1)
    values = {0, 2**64 - 1, *(pick.getrandbits(64) for _ in range(60))}
    flipped = lambda v, places: v ^ sum(1 << i for i in set(pick.choices(places, k=2)))
    values |= {flipped(v, range(64)) for v in list(values) for _ in range(3)}
    # One large group whose members differ in a few bits only.
    hot = pick.getrandbits(64)
    for _ in range(6):
        values |= {flipped(v, range(20, 40)) for v in [hot, *pick.sample(sorted(values), 40)]}
        values |= {flipped(hot, range(20, 40)) for _ in range(60)}
    signed = [simhash.signed(v) for v in sorted(values)]
    groups = spark.createDataFrame(list(enumerate(signed)), "first long, bits long")
    root = np.arange(len(signed))
    links = np.array([(r.src, r.dst) for r in simhash.near_links(groups, shard_rows=shard_rows).collect()])
    found = simhash.merge_labels(root.copy(), links[:, 0], links[:, 1])
    bits = np.array(sorted(values), np.uint64)
    near = np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= 2)
    want = list(range(len(bits)))
    for a, b in zip(*map(np.ndarray.tolist, near)):
        if want[a] != want[b]:
            low, high = sorted((want[a], want[b]))
            want = [low if w == high else w for w in want]
    assert found.tolist() == want


def test_vantage_point_tree_equals_a_full_scan():
    pick = np.random.default_rng(2)
    centres = pick.integers(0, 2**63, 150, dtype=np.uint64)
    bits = np.unique(np.concatenate([centres, centres ^ np.uint64(5), centres[:50] ^ np.uint64(15), np.arange(200, dtype=np.uint64)]))
    near = np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= 2)
    want = simhash.merge_labels(np.arange(len(bits)), *near)
    assert simhash.tree_links(bits, 2, leaf=4, held=50).tolist() == want.tolist()
    assert len(set(want.tolist())) > 100


def one_edit(a, b):
    return a == b or any(a[:i] + a[i + 1:] in (b, b[:i] + b[i + 1:]) for i in range(len(a))) or any(
        b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_repeated_lines_equal_brute_force(spark, empty):
    pick = random.Random(3)
    lines = [[pick.choice("abcdefgh") * pick.randint(1, 3) for _ in range(pick.randint(9, 14))] for _ in range(25)]
    for _ in range(75):
        line = list(pick.choice(lines))
        at = pick.randrange(len(line))
        line[at:at + pick.randint(0, 1)] = [[], ["new"], [line[at]]][pick.randrange(3)]
        lines.append(line)
    rows = [(i // 5, "\n".join(" ".join(line) for line in lines[i:i + 5]), "clash") for i in range(0, 100, 5)]
    df = spark.createDataFrame([*((3 * i, t, k) for i, t, k in rows), (1, None, None), (2, "", "")], "doc_id long, text string, line string")
    found = {(r.doc_id // 3, r.line_no): (r.kept_id // 3, r.kept_line_no) for r in line_dedup.repeated_lines(df).collect()}
    want = {}
    for i, line in enumerate(lines):
        near = lambda other: len(line) >= 10 and len(other) >= 10 and one_edit(line, other)
        earlier = next((j for j in range(i) if line == lines[j] or near(lines[j])), None)
        if earlier is not None:
            want[divmod(i, 5)] = divmod(earlier, 5)
    assert set(found) == set(want)
    result = {r.doc_id: r for r in line_dedup.deduplicate_lines(df).collect()}
    assert result[1].text is None and result[2].text == "" and result[0].line == "clash"
    for i, text, _ in rows:
        assert result[3 * i].text == "\n".join(t for n, t in enumerate(text.split("\n")) if (i, n) not in want)
    shuffled = line_dedup.deduplicate_lines(df, broadcast_bytes=0)
    assert {r.doc_id: r for r in shuffled.select(*next(iter(result.values())).__fields__).collect()} == result
    assert line_dedup.deduplicate_lines(empty).count() == 0


def test_short_lines_lose_exact_copies_only(spark):
    # Made-up lines: a short notice, one of a script without spaces, near copies of both, and blank lines of several kinds.
    first = "All rights reserved.\n\n这是一个没有空格的段落。\n \t\n\u3000\nAll rights reserved."
    second = "All rights kept.\n\n这是一个没有空格的段落。\n \t\n\u3000\nAll rights reserved.\n这是一个没有空格的段落！"
    df = spark.createDataFrame([(1, first), (2, second)], "doc_id long, text string")
    result = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.deduplicate_lines(df).collect()}
    assert result == {1: ("All rights reserved.\n\n这是一个没有空格的段落。\n \t\n\u3000", 1),
                      2: ("All rights kept.\n\n \t\n\u3000", 3)}


def test_line_dedup_with_clashing_columns_and_chains(spark):
    # B is one word from A, and C one from B: both go, although C is two words from A.
    a = "one two three four five six seven eight nine ten"
    rows = [(1, a, "x", 7), (2, a.replace("one", "1"), "x", 7), (3, a.replace("one", "1").replace("two", "2"), "x", 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, _removed string, n_lines int")
    result = line_dedup.deduplicate_lines(df)
    assert result.columns == ["doc_id", "text", "_removed", "n_lines", "n_removed"]
    assert {tuple(r) for r in result.collect()} == {(1, a, "x", 1, 0), (2, "", "x", 1, 1), (3, "", "x", 1, 1)}


def test_rules_learn_the_words_of_other_languages(spark):
    # A made-up fifth language with its own common words, next to English prose.
    english = [(i, prose(i, 300), "en") for i in range(20)]
    swap = dict(zip("the of and to in a is that it for on was with be as this by are at from".split(),
                    "zu ka mi po ne wi ro tau lem sif gor bax nup dil wex hoy juk fam cep vog".split()))
    other = [(100 + i, " ".join(swap.get(w, w) for w in prose(i, 300).split(" ")), "xx") for i in range(20)]
    df = spark.createDataFrame([*english, *other, (200, None, None)], "doc_id long, text string, lang string")
    assert len(quality_rules.common_words(df, "text", "lang")["xx"]) == 20
    kept = {r.doc_id for r in quality_rules.quality_verdicts(df).filter("kept").collect()}
    assert kept == {r[0] for r in [*english, *other]}


def test_jensen_shannon_equals_its_formula(spark):
    p, q = np.array([3.0, 0, 5, 2]), np.array([0.1, 0.2, 0.3, 0.4])
    share, mean = p / p.sum(), (p / p.sum() + q) / 2
    entropy = lambda x: -sum(v * np.log2(v) for v in x if v)
    df = spark.createDataFrame([(p.tolist(),)], "counts array<double>")
    assert df.select(quality_rules.jensen_shannon("counts", q.tolist())).first()[0] == pytest.approx(
        np.sqrt(entropy(mean) - (entropy(share) + entropy(q)) / 2))


def test_quality_measures_equal_brute_force(docs, texts, empty):
    rows = {r.doc_id: r for r in quality_rules.quality_verdicts(docs).collect()}
    for i, text in enumerate(texts):
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if line.strip()]
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert all(rows[i].kept for i in range(len(ODD), len(ODD) + 20))
    assert not any(rows[i].kept for i in range(len(ODD)))
    assert quality_rules.quality_verdicts(empty).count() == 0


def test_rules_reject_symbol_tables(spark):
    # The second text is a made-up table row of rare words between bars.
    good = [(i, prose(i), "en") for i in range(30)]
    table = " | ".join(w for w in prose(99, 400).split() if len(w) > 6)
    df = spark.createDataFrame([*good, (30, table, "en")], "doc_id long, text string, lang string")
    kept = {r.doc_id: r.kept for r in quality_rules.quality_verdicts(df).collect()}
    assert all(kept[i] for i in range(30)) and not kept[30]


def test_classifier_on_held_out_documents(spark, empty):
    # Made-up junk: shouting with symbols.
    junk = lambda i: " ".join(w.upper() + "!!" if i % 2 else w + "###" for w in prose(i).split())
    rows = [(i, junk(i) if i % 3 == 0 else prose(i), int(i % 3 != 0)) for i in range(240)]
    df = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, quality int")
    scores = {r.doc_id: r for r in quality_classifier.quality_scores(df, df.filter("quality IS NOT NULL")).collect()}
    held = [i for i, _, _ in rows if scores[i].held_out]
    assert len(held) > 40 and np.mean([scores[i].predicted == (i % 3 != 0) for i in held]) > 0.95
    assert all(0 <= s.score <= 1 for s in scores.values()) and len(scores) == 242
    one_class = quality_classifier.quality_scores(df, df.filter("quality = 1"))
    assert {r.score for r in one_class.collect()} == {1.0}


def test_top_k_equals_full_products(spark):
    pick = np.random.default_rng(5)
    vectors = pick.integers(-40, 40, (300, 12)) / 256
    vectors[50:60] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [0.5, None]), (1002, [float("nan")] * 12)]
    table = topk_search.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = topk_search.top_k(table, table.filter("vec_id % 10 = 0"), shard_rows=70, query_rows=9)
    whole = np.floor(vectors * 256).astype(int)
    want = set()
    for q in range(0, 300, 10):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(order, 1)}
    assert {tuple(r) for r in found.collect()} == want
    few = table.filter("vec_id < 3")
    assert topk_search.top_k(few, few).count() == 6
    assert topk_search.top_k(few.limit(0), few.limit(0)).count() == 0


def test_search_stops_early_without_losing_members():
    pick = np.random.default_rng(8)
    vectors = pick.normal(size=(4000, 64))
    vectors = np.floor(256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.int64)
    index, shares = topk_search.ImpactIndex(vectors), []
    for query in range(40):
        possible, scores, share = index.search(vectors[query], 5, query)
        whole = vectors @ vectors[query]
        whole[query] = np.iinfo(np.int64).min
        assert set(np.flatnonzero(whole >= np.sort(whole)[-5])) <= set(possible.tolist())
        assert (scores[possible != query] == whole[possible[possible != query]]).all()
        shares.append(share)
    assert max(shares) < 1 and np.median(shares) < 0.75


def test_warc_round_trip(spark):
    html = ["<p>a</p>", None, "", "ü" * 200_000, "<p>a</p>", "<p>a</p>", "\r\n\r\nWARC/1.1"]
    pages = spark.createDataFrame([(i, "http://example.org/ x" if i else None, h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string").repartition(2)
    rows = {r.page_id: r for r in warc.archive_round_trip(pages).collect()}
    for i, h in enumerate(html):
        payload = (h or "").encode()
        last = max(j for j, other in enumerate(html) if (other or "") == (h or ""))
        assert tuple(rows[i])[1:] == (len(payload), warc.base32_sha1(payload), "response" if last == i else "revisit",
                                      None if last == i else last)
    assert warc.archive_round_trip(pages.limit(0)).count() == 0


def test_warc_reader_reports_damage():
    good = warc.warc_record(1, "u", b"abc", warc.base32_sha1(b"abc"), 1)
    assert [r.payload for r in warc.read_records(io.BytesIO(good + good))] == [b"abc", b"abc"]
    for bad in (warc.warc_record(1, "u", b"abc", warc.base32_sha1(b"abd"), 1), good[:-20]):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(bad)))


def test_language_model_is_a_distribution(spark, docs, texts, empty):
    model = ngram_lm.train(docs, shard_bytes=20_000)
    assert model.shards > 1
    rows = {r.doc_id: r for r in ngram_lm.score_texts(docs, model).collect()}
    assert len(rows) == len(texts) and rows[0].n_tokens == 1
    assert rows[10].score > rows[10].base_score and rows[10].train_tokens == sum(r.n_tokens for r in rows.values())
    # After one word, the probabilities of all known words, the end and an unknown word add up to 1.
    words = sorted({w for t in texts for w in (t or "").encode().lower().split()})
    scorer = ngram_lm.Scorer(model)
    single = lambda text: scorer.score([ngram_lm.word_hashes(text)[:-1]])[2][0]
    before = single("the")
    total = sum(10 ** (single(f"the {w.decode()}") - before) for w in [*words, b"neverseen"])
    total += 10 ** (scorer.score([ngram_lm.word_hashes("the")])[2][0] - before)
    assert total == pytest.approx(1, abs=1e-9)
    assert ngram_lm.corpus_scores(empty).count() == 0


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_equals_brute_force(spark, order):
    pick = random.Random(5)
    texts = [" ".join(pick.choice("abcdeffff") for _ in range(pick.randint(0, 12))) for _ in range(60)]
    words = [[*["<"] * (order - 1), *t.split(), ">"] for t in texts]
    counts = {order: Counter(tuple(w[i:i + order]) for w in words for i in range(len(w) - order + 1))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter()
        for gram, c in counts[n + 1].items():
            counts[n][gram[1:]] += c if gram[1] == "<" else 1
    cut = {n: ngram_lm.discounts(*(list(c.values()).count(k) for k in (1, 2, 3, 4))) for n, c in counts.items()}

    def p(gram):
        n = len(gram)
        if not n:
            return 1 / (len(counts[1]) + 1)
        after = [c for g, c in counts[n].items() if g[:-1] == gram[:-1]]
        if not after:
            return p(gram[1:])
        own = counts[n][gram]
        return (own - cut[n][min(own, 3)] + sum(cut[n][min(c, 3)] for c in after) * p(gram[1:])) / sum(after)

    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = ngram_lm.train(df, order=order, shard_bytes=100)
    unseen = [*texts[:10], "a new b c a", "e d c b a a a"]
    scored = ngram_lm.score_texts(spark.createDataFrame(list(enumerate(unseen)), "doc_id long, text string"), model)
    for r in scored.collect():
        w = [*["<"] * (order - 1), *unseen[r.doc_id].split(), ">"]
        assert r.score == pytest.approx(sum(np.log10(p(tuple(w[i:i + order]))) for i in range(len(w) - order + 1)))
