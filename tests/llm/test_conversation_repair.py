"""Conversation repair against a search over all edits."""

import hashlib
import heapq
import random
import re

import pytest

from switchyard.llm import conversation_repair as R


def cheapest(turns):
    """Counts, cost, audit and repaired lines by a shortest-path search over whole edit strings."""
    seen, faults = set(), []
    for role, text in turns:
        words = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, roles, lines = heapq.heappop(heap)
        if (i, roles[-1:]) in done:
            continue
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            break
        done.add((i, roles[-1:]))
        push = lambda price, letter, step, role, line: re.fullmatch("s?(ua)*u?", roles + role) and heapq.heappush(
            heap, (cost + price, audit + letter, i + step, roles + role, lines + line))
        for name in ("user", "assistant"):
            push(3, "I", 0, name[0], (f"{name}:",))
        if i < len(turns):
            role, text = turns[i]
            push(4, "D", 1, "", ())
            if faults[i] in (None, "truncated"):
                extra = 3 if faults[i] else 0
                if role[:1] in tuple("sua"):
                    push(extra, "K", 1, role[0], (f"{role}:{text}",))
                for name in ("user", "assistant"):
                    push(3 + extra, "R", 1, name[0], (f"{name}:{text}",))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def conversations(seed, n):
    """Made-up turns, many of them faulty: blank, repeated, cut short or with a wrong role."""
    pick = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    for conv in range(n):
        length = pick.choice([0, 1, 2, 5, 9, 30])
        one_role = pick.random() < 0.2
        yield conv, [("user" if one_role else pick.choice(roles),
                      pick.choice(["", " \t", "Hi.", "Yes! ", "No", f"Text {pick.randrange(99)}.", f"Cut {pick.randrange(99)}"]))
                     for _ in range(length)]


@pytest.mark.parametrize("rows", [1, 3, 4096])
def test_repairs_equal_a_search_over_all_edits(spark, rows):
    every = dict(conversations(rows, 60))
    turns = [(c, t, *row, "clash") for c, own in every.items() for t, row in enumerate(own)]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, edit string").repartition(3)
    found = {r.conv_id: tuple(r)[1:] for r in R.repair_summary(R.repair_edits(df, rows=rows)).collect()}
    assert found == {c: cheapest(own) for c, own in every.items() if own}


def test_odd_turns(spark):
    # Nulls, equal turn numbers, repeated rows and a conversation that lost all its turns.
    turns = [(1, None, None, None), (1, None, "user", "Hi."), (1, 4, "user", "Hi."), (1, 4, "user", "Hi."), (1, 9, "assistant", "Yo."),
             (2, None, "user", "A."), (2, None, "user", "A."), *[(3, 1, "user", "B.")] * 500]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    ids = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,)], "conv_id long")
    found = {r.conv_id: r for r in R.repaired_conversations(df, ids).collect()}
    assert (found[1].gaps, found[1].blank, found[1].duplicate, found[1].audit) == (4, 1, 2, "DKDDK")
    assert (found[2].gaps, found[2].duplicate, found[2].cost, found[2].audit) == (0, 1, 7, "KDI")
    assert (found[3].duplicate, found[3].illegal, found[3].audit) == (499, 499, "K" + "D" * 499 + "I")
    assert tuple(found[4])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert R.repaired_conversations(df.limit(0), ids.limit(0)).count() == 0


def test_fix_up_pass_stops_where_vectors_agree():
    marks = "uauauauXuaSuaua".replace("X", "x")
    speculative, _ = R.backward(marks, R.END)
    for end in [(0, 3, 0, 3), (5, 0, 1, 2)]:
        assert R.backward(marks, end, speculative)[0] == R.backward(marks, end)[0]
