"""Secret scan: the patterns against plain loops, the network on secrets of a form it never saw.

All keys and passwords here are made up at random for the tests.
"""

import hashlib
import random
import re

import numpy as np
import pytest

from switchyard.llm import secret_scan as S


def base_spans(text):
    spans = []
    for order, (kind, pattern, group, least) in enumerate([
            ("assign", r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
            ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]):
        spans += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]


def made_up_texts(n):
    pick = random.Random(4)
    text_of = lambda letters, k: "".join(pick.choices(letters, k=k))
    words = lambda: " ".join(text_of("abcdefghij", pick.randint(2, 9)) for _ in range(12))
    for i in range(n):
        secret = [f'token = "{text_of("0123456789abcdef", 40)}"', f"Password: {text_of('abcXYZ019', 12)}", "AKIA" + text_of("ABCDEF0123456789", 16),
                  text_of("0123456789", 16), f"10.{pick.randint(0, 255)}.112.{pick.randint(0, 255)}4", f"mail{i}.example.com"][i % 6]
        yield f"{words()} é {secret} {words()}"


ODD = [None, "", "token=abc", 'api_key\': "x" secret=token:abcdefgh', "AKIA" * 9, "TOKEN  =  'a.b-c=d'" * 40, "f" * 100_000, "ſecret=abcdefgh"]


@pytest.fixture(scope="module")
def found(spark):
    texts = [*ODD, *made_up_texts(600)]
    # Upper-case hex digits without a telling word match none of the patterns.
    unseen = "".join(random.Random(9).choices("0123456789ABCDEF", k=40))
    texts += [f"hello {unseen} you", "hello 4421099812345678 you"]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, key string").repartition(3)
    return texts, {r.doc_id: r for r in S.finding_digests(S.find_secrets(df)).collect()}


def test_patterns_equal_plain_loops(found):
    texts, rows = found
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        want = base_spans(text or "")
        assert (rows[i].n_assign, rows[i].n_access, rows[i].n_hex) == tuple(sum(w.startswith(k) for w in want) for k in ("assign", "access", "hex"))
        assert rows[i].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [s for s in rows[i].spans.split(",") if s and not s.startswith("other")] == want


def test_network_finds_an_unseen_form_and_spares_numbers(found):
    texts, rows = found
    assert rows[len(texts) - 2].spans == "other:6:46"
    assert rows[len(texts) - 1].spans == ""
    assert sum("other" in rows[i].spans for i in range(len(ODD), len(texts) - 2)) == 0


def test_gradients_equal_differences():
    random_state = np.random.default_rng(1)
    codes, labels = random_state.integers(32, 127, (5, S.BEFORE + S.INSIDE)).astype(np.uint8), np.array([0, 1, 1, 0, 1.0])
    network = S.Network(filters=3)
    loss = lambda: np.mean(np.logaddexp(0, network.respond(codes)[0]) - labels * network.respond(codes)[0])
    for p, g in zip(network.parameters, network.gradients(codes, labels)):
        for at in [np.unravel_index(i, p.shape) for i in np.argsort(-np.abs(g).ravel())[:5]]:
            before = p[at]
            p[at] = before + 1e-5
            high = loss()
            p[at] = before - 1e-5
            assert g[at] == pytest.approx((high - loss()) / 2e-5, abs=1e-6)
            p[at] = before


def test_threshold_keeps_the_wanted_recall():
    texts = list(made_up_texts(900))
    every = [f for t in texts for f in S.candidates(t) if f["secret"] is not None]
    scanner = S.train_scanner([f["window"] for f in every], [f["secret"] for f in every])
    fresh = [f for t in list(made_up_texts(1500))[900:] for f in S.candidates(t)]
    flagged = scanner.scores([f["window"] for f in fresh]) >= scanner.threshold
    secret = np.array([bool(f["secret"]) for f in fresh])
    assert flagged[secret].mean() > 0.95 and flagged[~secret].mean() < 0.02


def test_tasks_learn_from_every_finding(spark, monkeypatch):
    """More findings than are learnt from in one place: all of them still count."""
    unseen = "".join(random.Random(9).choices("0123456789ABCDEF", k=40))
    texts = [*made_up_texts(1200), f"hello {unseen} you", "hello 4421099812345678 you"]
    learnt_from = []
    train = S.train_scanner_in_tasks
    monkeypatch.setattr(S, "train_scanner_in_tasks", lambda labelled, *rest: learnt_from.append(labelled.count()) or train(labelled.repartition(3, "pick"), *rest))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.spans for r in S.finding_digests(S.find_secrets(df, at_once=50)).collect()}
    assert learnt_from == [len({(f["window"], f["secret"]) for t in texts for f in S.candidates(t) if f["secret"] is not None})]
    assert rows[1200] == "other:6:46" and rows[1201] == ""
    assert sum("other" in rows[i] for i in range(1200)) == 0


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "token = abcdefgh 4421099812345678")], "doc_id long, text string")
    assert S.find_secrets(df).first().findings[0][:3] == ("assign", 0, 16)
    assert S.find_secrets(df.limit(0)).count() == 0
