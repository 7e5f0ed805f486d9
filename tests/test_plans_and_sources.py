"""Physical-plan properties and source/sink round trips."""

import os
import tempfile
import zipfile
from concurrent.futures import ThreadPoolExecutor


from switchyard.operators import profiling as P
from switchyard.functions.parse import parse_number, parse_utc_timestamp
from switchyard.plans import fraud, reports
from switchyard.plans.silver import silver_frames
from switchyard.plans.tables import read_raw
from switchyard.sources import archive, readers, sinks
from tests.helpers import data_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python_and_push_filters(spark):
    s = silver_frames(read_raw(spark, data_dir("sf0.01")))
    df = reports.customer_satisfaction(s["customers"], s["ratings"], s["billing"], s["plans"], s["devices"])
    text = plan(df)
    assert "PythonUDF" not in text and "EvalPython" not in text
    assert "PushedFilters: [IsNotNull(customer_id)]" in text
    # only the columns a report needs are read: the filled device code can
    # never be NULL, so counting it needs no device column but the id
    assert "ReadSchema: struct<customer_id:string>" in text
    assert "due_date" not in text


def test_fraud_match_is_an_equi_join(spark):
    s = silver_frames(read_raw(spark, data_dir("sf0.01"), ["customers"]))
    calls = spark.read.parquet(f"{data_dir('sf0.01')}/calls.parquet")
    text = plan(fraud.fraud_customer_match(calls, s["customers"]))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_profiles_scan_each_table_once(spark):
    raw = read_raw(spark, data_dir("sf0.01"), ["customers"])
    text = plan(P.profile_nulls({"customers": raw["customers"]}))
    assert text.count("FileScan") == 1


def test_csv_and_json_round_trip(spark):
    out = tempfile.mkdtemp(prefix="rt-")
    df = spark.createDataFrame([("0201", "a,b\nc"), (None, " x ")], "phone string, note string")
    sinks.csv_sink(df, f"{out}/csv")
    back = readers.csv_scan(spark, f"{out}/csv", "phone string, note string", multiline=True)
    assert sorted(back.collect(), key=repr) == sorted([("0201", "a,b\nc"), (None, "x")], key=repr)
    df.write.json(f"{out}/json")
    assert readers.json_scan(spark, f"{out}/json", "phone string, note string").count() == 2


def test_increment_scan_orders_files(spark):
    out = tempfile.mkdtemp(prefix="inc-")
    for i, v in enumerate(["b", "a", "c"]):
        with open(os.path.join(out, f"part_{i}.csv"), "w") as fh:
            fh.write(f"k,v\nk{i},{v}\n")
    df = readers.increment_scan(spark, out, "k string, v string")
    assert sorted((r.k, r.batch) for r in df.collect()) == [("k0", 1), ("k1", 2), ("k2", 3)]


def test_parquet_multi_sink_statuses_and_untouched_folders(spark):
    out = tempfile.mkdtemp(prefix="multi-")
    a = spark.createDataFrame([(1,), (2,)], "x int")
    empty = a.limit(0)
    sinks.parquet_multi_sink({"empty": a}, {"empty": f"{out}/empty"})  # earlier output
    report = sinks.parquet_multi_sink({"a": a, "empty": empty, "orphan": a, "odd": 5},
                                      {"a": f"{out}/a", "empty": f"{out}/empty"})
    got = {r.name: (r.status, r.rows) for r in report.collect()}
    assert got == {"a": ("written", 2), "empty": ("skipped_empty", 0), "orphan": ("skipped_no_path", 0),
                   "odd": ("skipped_not_a_frame", 0)}
    assert spark.read.parquet(f"{out}/empty").count() == 2
    assert sorted(r.x for r in spark.read.parquet(f"{out}/a").collect()) == [1, 2]


def test_create_once_and_published_tables(spark):
    first = spark.createDataFrame([(1,)], "x int")
    sinks.ctas_if_absent(first, "adhoc_test.once")
    sinks.ctas_if_absent(spark.createDataFrame([(2,), (3,)], "x int"), "adhoc_test.once")
    assert [r.x for r in spark.table("adhoc_test.once").collect()] == [1]
    sinks.table_publish(first, "layer_test.gold_t", "a gold table", "gold")
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES layer_test.gold_t").collect()}
    assert props.get("quality") == "gold"


def test_partitioned_sink_keeps_old_columns(spark):
    sinks.partitioned_table_sink(spark.createDataFrame([("a", 1, "p")], "k string, old int, part string"),
                                 "layer_test.parted", "part")
    sinks.partitioned_table_sink(spark.createDataFrame([("b", "q")], "k string, part string"),
                                 "layer_test.parted", "part")
    t = spark.table("layer_test.parted")
    assert set(t.columns) == {"k", "old", "part"}
    assert [(r.k, r.old) for r in t.collect()] == [("b", None)]


def test_archive_ingest_rejects_escaping_members(spark):
    base = tempfile.mkdtemp(prefix="zip-")
    os.makedirs(f"{base}/in")
    with zipfile.ZipFile(f"{base}/in/a.zip", "w") as z:
        z.writestr("dir/", b"")
        z.writestr("dir/data.csv", b"k,v\n1,2\n")
        z.writestr("../evil.csv", b"x")
        z.writestr("/abs.csv", b"x")
    rows = {r.member: (r.path, r.size) for r in
            archive.archive_ingest(spark, f"{base}/in", f"{base}/landing").collect()}
    assert set(rows) == {"dir/data.csv", "../evil.csv", "/abs.csv"}
    assert rows["../evil.csv"][0] is None and rows["/abs.csv"][0] is None
    with open(rows["dir/data.csv"][0], "rb") as fh:
        assert fh.read() == b"k,v\n1,2\n"
    assert not os.path.exists(f"{base}/evil.csv")


def test_archives_with_equal_member_names_keep_all_files(spark):
    base = tempfile.mkdtemp(prefix="zip-")
    os.makedirs(f"{base}/in")
    for name in ("a", "b"):
        with zipfile.ZipFile(f"{base}/in/{name}.zip", "w") as z:
            z.writestr("customers.csv", name)
    paths = {r.archive: r.path for r in archive.archive_ingest(spark, f"{base}/in", f"{base}/landing").collect()}
    assert {name: open(path).read() for name, path in paths.items()} == {"a.zip": "a", "b.zip": "b"}


def test_two_jobs_can_publish_one_table_at_once(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS parallel_test")
    rows = spark.range(2000).selectExpr("id", "CAST(id % 7 AS STRING) AS part")
    publish = lambda _: sinks.table_publish(rows, "parallel_test.t", "c", "silver", partition_by="part")
    with ThreadPoolExecutor(2) as pool:
        assert list(pool.map(publish, range(4))) == ["parallel_test.t"] * 4
    assert spark.table("parallel_test.t").selectExpr("sum(id)", "count(part)").first()[:] == (1999000, 2000)


def test_parsers_reject_trailing_breaks_and_second_sixty(spark):
    row = spark.createDataFrame([("12.5\n", "2024-01-01 10:00:60", "2024-01-01 10:00:00\n")], "n string, a string, b string").select(
        parse_number("n"), parse_utc_timestamp("a"), parse_utc_timestamp("b")).first()
    assert tuple(row) == (None, None, None)


def test_top_callers_ties_and_bound(spark):
    calls = spark.createDataFrame(
        [("b", "x", None, None, "r1", None), ("a", "y", None, None, "r2", None), ("a", "y", None, None, None, None),
         ("b", None, None, None, "r1", None), (None, "z", None, None, "r3", None)],
        ",".join(f"{c} string" for c in fraud.CALL_COLUMNS))
    got = [tuple(r) for r in fraud.top_callers(calls, k=1).collect()]
    assert got == [(1, "a", 2, 1, ["r2"])]


def test_tables_survive_a_forgotten_catalog_entry(spark):
    # A catalog that forgot a table (e.g. a new session on an in-memory
    # catalog) must still let the table be rewritten or re-registered.
    sinks.table_publish(spark.createDataFrame([(1,)], "x int"), "forget_test.t", "c", "gold")
    spark.sql("DROP TABLE forget_test.t")
    sinks.table_publish(spark.createDataFrame([(2,)], "x int"), "forget_test.t", "c", "gold")
    assert [r.x for r in spark.table("forget_test.t").collect()] == [2]
    sinks.ctas_if_absent(spark.createDataFrame([(1,)], "x int"), "forget_test.once")
    spark.sql("DROP TABLE forget_test.once")
    again = sinks.ctas_if_absent(spark.createDataFrame([(9,)], "x int"), "forget_test.once")
    assert [r.x for r in again.collect()] == [1]


def test_each_csv_file_is_read_by_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text('Customer Id,Value Segment\nC1,"Go\nld"\n')
    (tmp_path / "b.csv").write_text("value segment,Extra,CUSTOMER ID\nBasic,x,C2\n")
    (tmp_path / "c.csv").write_text("")
    source = readers.Source(str(tmp_path), "csv", columns="customer_id string, value_segment string, dob string", multiline=True)
    assert {tuple(r) for r in source.read(spark).collect()} == {("C1", "Go\nld", None), ("C2", "Basic", None)}


def test_batches_take_their_number_from_the_file_name(spark, tmp_path):
    (tmp_path / "fix_12.csv").write_text("Id,Amount\na,1\n")
    (tmp_path / "fix_3.csv").write_text("amount,id\n2,b\n")
    read = lambda format: {tuple(r) for r in readers.Source(str(tmp_path), format, columns="batch int, id string, amount string").read(spark).collect()}
    assert read("csv_numbered") == {(12, "a", "1"), (3, "b", "2")}
    assert read("csv_batches") == {(1, "a", "1"), (2, "b", "2")}


def test_a_table_keeps_its_readers_while_it_is_published(spark):
    versions = [spark.range(n).toDF("n") for n in (3, 5)]
    sinks.table_publish(versions[0], "publish_test.numbers", "numbers", "gold")
    before = spark.table("publish_test.numbers")
    sinks.table_publish(versions[1], "publish_test.numbers", "numbers", "gold")
    assert (before.count(), spark.table("publish_test.numbers").count()) == (3, 5)
