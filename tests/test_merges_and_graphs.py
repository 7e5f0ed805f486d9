"""Keyed upserts and connected components against brute-force versions."""

import datetime as dt
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from switchyard.operators import graph
from switchyard.operators.graph import connected_components, with_component_size
from switchyard.operators.upsert import upsert, upsert_batches
from switchyard.plans import accounts, fraud, incremental
from switchyard.plans.silver import SILVER_CUSTOMERS_SQL
from tests.helpers import data_dir, duckdb_rows

SCHEMA = "k string, v int"


def fold_model(batches):
    """Merge batches one after another into an empty table, as a user would."""
    table = []
    for batch in batches:
        batch = list(dict.fromkeys(batch))  # exact repeats count once
        keys = {k for k, _ in batch if k is not None}
        table = [r for r in table if r[0] is None or r[0] not in keys] + batch
    return sorted(table, key=repr)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 3)),
                         max_size=5), min_size=1, max_size=4))
def test_fold_equals_sequential_merges(spark, batches):
    # make keys unique within a batch (apart from exact repeats)
    clean = []
    for b in batches:
        seen, rows = {}, []
        for k, v in b:
            if k is not None and seen.setdefault(k, v) != v:
                continue
            rows.append((k, v))
        clean.append(rows)
    frames = [spark.createDataFrame(b, SCHEMA) for b in clean]
    got = sorted((tuple(r) for r in upsert_batches(frames, "k").collect()), key=repr)
    assert got == fold_model(clean)


def test_upsert_keeps_null_keys_and_replaces_matches(spark):
    target = spark.createDataFrame([("B1", 10), (None, 1), ("B2", 5)], SCHEMA)
    source = spark.createDataFrame([("B1", 20), (None, 2), ("B3", 7)], SCHEMA)
    got = sorted((tuple(r) for r in upsert(target, source, "k").collect()), key=repr)
    assert got == sorted([("B1", 20), (None, 1), ("B2", 5), (None, 2), ("B3", 7)], key=repr)


def test_repeated_source_key_with_differing_rows_fails(spark):
    target = spark.createDataFrame([("B1", 10)], SCHEMA)
    source = spark.createDataFrame([("B1", 20), ("B1", 30)], SCHEMA)
    with pytest.raises(Exception, match="differing rows share k"):
        upsert(target, source, "k").collect()


def test_consolidation_order(spark, tmp_path):
    cols = "billing_id string, customer_id string, billing_date string, due_date string, payment_date string, bill_amount string"
    base = spark.createDataFrame([("B1", "C1", "2024-01-01", None, None, "10")], cols)
    inc = spark.createDataFrame([(1, "B1", "C1", "2024-01-01", None, None, "20")], "batch int, " + cols)
    default = incremental.upsert_batches(base, inc, base_last=True).collect()
    corrections_last = incremental.upsert_batches(base, inc, base_last=False).collect()
    assert [r.bill_amount for r in default] == ["10"]
    assert [r.bill_amount for r in corrections_last] == ["20"]
    merged, count = incremental.consolidate_billing(
        spark, base, inc, str(tmp_path / "snap"), str(tmp_path / "csv"), table="merge_test.billing_merge")
    assert count == 1 and merged.collect()[0].billing_date == dt.date(2024, 1, 1)
    assert spark.read.option("header", True).csv(str(tmp_path / "csv")).count() == 1


def union_find_components(edges, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {v: find(v) for v in vertices}
    # the component id is the smallest member
    smallest = {}
    for v, r in comp.items():
        smallest[r] = min(smallest.get(r, v), v)
    return {v: smallest[comp[v]] for v in vertices}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_match_union_find(spark, seed):
    rnd = random.Random(seed)
    names = [f"n{i:03d}" for i in range(60)]
    edges = [(rnd.choice(names), rnd.choice(names)) for _ in range(45)]
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]  # a long chain
    edges += [("n001", None), (None, None), ("x", "x")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    verts = {v for e in edges for v in e if v is not None}
    assert got == union_find_components([e for e in edges if None not in e], verts)


def test_call_graph_components_on_sample(spark):
    folder = data_dir("sf0.01")
    _, calls = duckdb_rows("SELECT caller_number, receiver_number FROM calls", folder)
    verts = {v for e in calls for v in e if v is not None}
    expected = union_find_components([e for e in calls if None not in e], verts)
    sizes = {}
    for c in expected.values():
        sizes[c] = sizes.get(c, 0) + 1
    df = fraud.call_graph_components(spark.read.parquet(f"{folder}/calls.parquet"))
    got = {r.number: (r.component, r.size) for r in df.collect()}
    assert got == {v: (c, sizes[c]) for v, c in expected.items()}


def test_linked_accounts_on_odd_sample(spark):
    from switchyard.plans.silver import silver_customers

    folder = data_dir("odd")
    _, rows = duckdb_rows(f"SELECT customer_id, customer_email, customer_phone FROM ({SILVER_CUSTOMERS_SQL})",
                          folder)
    ids = {r[0] for r in rows}
    edges, first = [], {}
    for cid, email, phone in rows:
        for kind, value in (("e", email), ("p", phone)):
            if value is not None and value != "Not Available":
                edges.append((cid, first.setdefault((kind, value), cid)))
    expected = union_find_components(edges, ids)
    sizes = {}
    for c in expected.values():
        sizes[c] = sizes.get(c, 0) + 1
    customers = silver_customers(spark.read.parquet(f"{folder}/customers.parquet"))
    got = {r.customer_id: (r.group_id, r.group_size)
           for r in accounts.linked_customer_accounts(customers).collect()}
    assert got == {v: (c, sizes[c]) for v, c in expected.items()}


def test_component_size_helper(spark):
    df = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c")], "vertex string, component string")
    got = {r.vertex: r.size for r in with_component_size(df).collect()}
    assert got == {"a": 2, "b": 2, "c": 1}


def test_components_without_edges(spark):
    edges = spark.createDataFrame([("a", None), ("b", "b")], "src string, dst string")
    got = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert got == {"a": "a", "b": "b"}


def test_consolidation_from_landing_files(spark, tmp_path):
    # Made-up billing files: two correction batches and a base file.
    folder = tmp_path / "increments"
    folder.mkdir()
    header = "billing_id,customer_id,billing_date,due_date,payment_date,bill_amount\n"
    (folder / "batch_1.csv").write_text(header + "B1,C1,2024-01-01,,,11\nB2,C1,2024-01-02,,,20\n")
    (folder / "batch_2.csv").write_text(header + "B1,C1,2024-01-01,,,12\n,C9,2024/01/03,,,5\n")
    (tmp_path / "base.csv").write_text(header + "B1,C1,2024-01-01,,,10\nB3,C2,2024-01-05,,2024-01-06,30\n")
    merged, count = incremental.consolidate_billing_files(
        spark, str(folder), str(tmp_path / "base.csv"), str(tmp_path / "snap"), str(tmp_path / "out"),
        table="merge_files_test.billing_merge")
    rows = [(r.billing_id, r.bill_amount, r.billing_date) for r in merged.collect()]
    assert count == 4
    assert sorted(rows, key=repr) == sorted([
        ("B1", "10", dt.date(2024, 1, 1)), ("B2", "20", dt.date(2024, 1, 2)),
        ("B3", "30", dt.date(2024, 1, 5)), (None, "5", None)], key=repr)
    corrections_last, _ = incremental.consolidate_billing_files(
        spark, str(folder), str(tmp_path / "base.csv"), str(tmp_path / "snap2"), str(tmp_path / "out2"),
        table="merge_files_test.billing_merge", base_last=False)
    assert {r.billing_id: r.bill_amount for r in corrections_last.collect() if r.billing_id}["B1"] == "12"


def test_hub_edges_stay_spread(spark, monkeypatch):
    """Vertices with very many edges: the same components, and no task is given all edges of one of them."""
    monkeypatch.setattr(graph, "HUB", 50)
    monkeypatch.setattr(graph, "EDGES_PER_TASK", 100)
    star = [(0, i) for i in range(1, 400)] + [(1000 + i, 2000) for i in range(300)]
    chain = [(5000 + i, 5001 + i) for i in range(40)]
    edges = spark.createDataFrame(star + chain + [(None, 7), (9000, 9000), (9001, None)], "src long, dst long")
    got = {r.vertex: (r.component, r["size"]) for r in with_component_size(connected_components(edges)).collect()}
    want = {i: (0, 400) for i in range(400)} | {i: (1000, 301) for i in [*range(1000, 1300), 2000]}
    assert got == want | {5000 + i: (5000, 41) for i in range(41)} | {9000: (9000, 1), 9001: (9001, 1)}

    rows = spark.range(10_000).selectExpr("id AS v", "0L AS u").repartition(8)
    met = graph._meet(rows, spark.createDataFrame([(0, 5, 10_000)], "u long, m long, _n long"), "u")
    assert met.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 2_000
