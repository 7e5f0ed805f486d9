"""Streams: several micro-batches and restarts equal one batch run."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from switchyard.plans import fraud, jobs
from switchyard.plans.silver import silver_customers
from switchyard.plans.tables import RAW_SCHEMAS
from switchyard.streaming import rescue
from tests.helpers import data_dir, normalise


def split_calls(spark, parts):
    """The sample call rows split into ``parts`` files, in a fresh folder."""
    folder = tempfile.mkdtemp(prefix="calls-landing-")
    calls = spark.read.parquet(f"{data_dir('sf0.01')}/calls.parquet")
    staged = tempfile.mkdtemp(prefix="calls-staged-")
    calls.withColumn("_p", F.abs(F.xxhash64(*calls.columns)) % parts).write.partitionBy("_p").parquet(
        f"{staged}/out")
    files = []
    for p in range(parts):
        d = f"{staged}/out/_p={p}"
        for i, f in enumerate(sorted(x for x in os.listdir(d) if x.endswith(".parquet"))):
            files.append((os.path.join(d, f), f"calls_{p:02d}_{i:02d}.parquet"))
    return folder, files, calls


def land(folder, files):
    for src, name in files:
        shutil.copy(src, os.path.join(folder, name))


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_schema_rescue_keeps_every_row(spark):
    landing, files, calls = split_calls(spark, 2)
    run = tempfile.mkdtemp(prefix="rescue-run-")
    land(landing, files[:1])
    staged = tempfile.mkdtemp(prefix="drift-")
    second = spark.read.parquet(files[1][0])
    # an extra column, a missing column and a timestamp-typed time
    (second.withColumn("Network Operator", F.lit("op-1")).drop("location")
     .withColumn("start_time", F.try_to_timestamp("start_time", F.lit("yyyy-MM-dd HH:mm:ss")))
     .coalesce(1).write.parquet(f"{staged}/d"))
    drifted = [f for f in os.listdir(f"{staged}/d") if f.endswith(".parquet")][0]
    rescue.ingest_with_rescue(spark, landing, f"{run}/out", f"{run}/cp", f"{run}/schema.json")
    shutil.copy(f"{staged}/d/{drifted}", os.path.join(landing, "zz_drifted.parquet"))
    rescue.ingest_with_rescue(spark, landing, f"{run}/out", f"{run}/cp", f"{run}/schema.json")
    out = rescue.read_rescued(spark, f"{run}/out", f"{run}/schema.json")
    assert out.columns == [*fraud.CALL_COLUMNS, "_rescued_data"]
    assert out.count() == calls.count()
    late = out.filter(F.col("_rescued_data").isNotNull())
    assert late.count() == second.count()
    assert late.filter(F.col("location").isNotNull()).count() == 0
    assert late.filter(~F.col("_rescued_data").contains('"network_operator":"op-1"')).count() == 0
    expected_start = second.select(
        F.date_format(F.try_to_timestamp("start_time", F.lit("yyyy-MM-dd HH:mm:ss")),
                      "yyyy-MM-dd HH:mm:ss").alias("s"))
    assert rows(late.select(F.col("start_time").alias("s"))) == rows(expected_start)


def test_columns_with_colliding_names_are_rescued(spark):
    target = spark.createDataFrame([], "start_time string").schema
    row = spark.createDataFrame([("a", "b", "c")], "`Start Time` string, start_time string, `Net Op` string")
    out = rescue.conform(row, target).first()
    assert (out.start_time, out._rescued_data) == ("b", '{"Start Time":"a","net_op":"c"}')


def test_stream_jobs_resume_over_a_growing_landing_folder(spark):
    landing, files, calls = split_calls(spark, 2)
    spark.read.parquet(f"{data_dir('sf0.01')}/customers.parquet").write.parquet(f"{landing}/customers.parquet")
    reports = {jobs.fraud_calls_by_location_stream: fraud.fraud_calls_by_location,
               jobs.call_duration_by_reason_stream: fraud.call_duration_by_reason}
    for name in files:
        land(landing, [name])
        jobs.call_stream_ingest(spark, landing)
        jobs.fraud_stream_refresh(spark, landing)
        for job in reports:
            job(spark, landing)
    assert rows(jobs.call_stream_ingest(spark, landing)) == rows(calls)
    assert rows(spark.table("telecom.customer_stream_raw")) == rows(calls)
    for job, report in reports.items():
        assert rows(job(spark, landing)) == rows(report(calls))
    customers = silver_customers(spark.read.parquet(f"{landing}/customers.parquet"))
    assert spark.table("telecom.fraudIdentification").count() == fraud.fraud_customer_match(calls, customers).count()


@pytest.fixture(scope="module")
def folders_of_files(spark):
    """The sample tables, each written as a folder of several files."""
    landing = tempfile.mkdtemp(prefix="folders-landing-")
    for name in RAW_SCHEMAS:
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{landing}/{name}.parquet")
    return landing


@pytest.mark.parametrize("job", [jobs.call_duration_by_reason_stream, jobs.call_stream_ingest, jobs.fraud_calls_by_location_stream,
                                 jobs.fraud_calls_hourly_by_location, jobs.fraud_customer_match_stream, jobs.fraud_spike_alerts,
                                 jobs.fraud_stream_refresh])
def test_calls_in_a_folder_of_files(spark, folders_of_files, job):
    assert rows(job(spark, folders_of_files)) == rows(job(spark, data_dir("sf0.001")))


def test_refresh_of_all_layers_reads_calls_in_a_folder_of_files(spark):
    landing = tempfile.mkdtemp(prefix="layers-landing-")
    for name in RAW_SCHEMAS:
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").limit(12).repartition(2).write.parquet(f"{landing}/{name}.parquet")
    counts = {r.table_name: r.row_count for r in jobs.medallion_refresh(spark, landing).collect()}
    assert counts["customer_stream_raw"] == 12
