"""Subscribers registered twice, against a comparison of all pairs."""

from __future__ import annotations

import datetime
import random
from itertools import combinations

import pytest

from switchyard.plans import duplicates
from switchyard.plans.duplicates import duplicate_subscribers

DAY, OTHER_DAY = datetime.date(1980, 5, 17), datetime.date(1991, 1, 2)


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(above + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def all_pairs(rows):
    best = {}
    for (a, day, x), (b, other, y) in combinations(rows, 2):
        if a != b and abs(len(x) - len(y)) < 9 and day and day == other and all(n.strip() and n != "Not Available" for n in (x, y)):
            d = distance(*(" ".join(n.lower().split()) for n in (x, y)))
            if d <= 2:
                key = (min(a, b), max(a, b))
                best[key] = min(d, best.get(key, d))
    return best


def edited(name: str, edits: int, rng: random.Random) -> str:
    for _ in range(edits):
        at = rng.randrange(len(name))
        name = rng.choice([name[:at] + name[at + 1:], name[:at] + "é" + name[at:], name[:at] + "z" + name[at + 1:]])
    return name


@pytest.mark.parametrize("crowded", [duplicates.CROWDED, 20])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, crowded):
    monkeypatch.setattr(duplicates, "CROWDED", crowded)
    # Made-up names, some much longer than real ones, with up to three typing errors.
    rng = random.Random(5)
    names = ["Zoë Ångström", "Li", "A", "Bo Ek", "x" * 39, "ab" * 20, "Maria de la " + "Cruz y " * 12 + "Gómez"]
    rows = [(f"C{i:03}", rng.choice([DAY, OTHER_DAY]), edited(rng.choice(names) + "  K", rng.randrange(4), rng)) for i in range(90)]
    rows += [("C001", DAY, "Second Record"), ("C900", DAY, "second  RECORD "), ("C900", DAY, "second  RECORD "),
             ("C901", None, "Second Record"), ("C902", DAY, "Not Available"), ("C903", DAY, "Not Available"), ("C904", DAY, " "), ("C905", DAY, "\t"),
             ("C906", DAY, "z"), ("C907", DAY, "yx"), ("C908", OTHER_DAY, "q" * 600), ("C909", OTHER_DAY, "q" * 601)]
    found = duplicate_subscribers(spark.createDataFrame(rows, "customer_id string, dob date, full_name string")).collect()
    assert {(r[0], r[1]): r[2] for r in found} == all_pairs(rows)
    assert len(found) == len(all_pairs(rows))


def test_no_customers(spark):
    assert duplicate_subscribers(spark.createDataFrame([], "customer_id string, dob date, full_name string")).isEmpty()


def test_keys_are_not_broadcast(spark):
    # There are many times more keys than names.
    rows = [("C1", DAY, "Ann Example"), ("C2", DAY, "Anne Example")]
    found = duplicate_subscribers(spark.createDataFrame(rows, "customer_id string, dob date, full_name string"))
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin [key" in plan
