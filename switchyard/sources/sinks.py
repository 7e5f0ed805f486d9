"""Writers: files, catalog tables and published layer tables."""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def csv_sink(df: DataFrame, path: str, header: bool = True, **options: str | bool) -> None:
    """Overwrite a CSV folder, with a header line and further writer ``options``.  Never point ``path`` at a
    folder the same plan reads: the overwrite deletes it before reading."""
    df.write.mode("overwrite").options(header=header, **options).csv(path)


def ensure_database(spark: SparkSession, table: str) -> None:
    """Create the database part of ``db.table`` if it is absent."""
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.rsplit('.', 1)[0]}")


def table_location(spark: SparkSession, table: str) -> str:
    """The folder a table's files live in: ``<database location>/<name>``.

    Tables are written to this explicit folder (as external tables), so a
    session whose catalog does not remember an earlier session's table - an
    in-memory catalog, for example - can still overwrite or re-register it
    instead of failing on the existing folder.
    """
    ensure_database(spark, table)
    database, name = table.rsplit(".", 1) if "." in table else (spark.catalog.currentDatabase(), table)
    return f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{name}"


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a finished write left its files in ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(spark._jvm.org.apache.hadoop.fs.Path(jvm_path, "_SUCCESS")))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete ``path``, a folder that the calling job wrote itself in the same run."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jvm_path, True)


def table_folder(spark: SparkSession, table: str) -> str:
    """The folder whose files ``table`` reads at the moment."""
    with _REPOINTING:
        return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter("col_name = 'Location'").first().data_type


# While a table is pointed at new files it is briefly absent from the catalog.
_REPOINTING = threading.RLock()


def point_table(spark: SparkSession, table: str, folder: str, schema: StructType,
                partition_by: str | None = None) -> None:
    """Make ``table`` read the finished Parquet files of ``folder``.

    The files it read before stay, so queries that are still reading them
    finish undisturbed.  A table with the same columns only changes its
    location, so that no reader in any session finds it missing.
    """
    if not partition_by and spark.catalog.tableExists(table):
        kinds = [(f.name.lower(), f.dataType) for f in spark.table(table).schema.fields]
        if kinds == [(f.name.lower(), f.dataType) for f in schema.fields] and not any(c.isPartition for c in spark.catalog.listColumns(table)):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(table)
            return
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    partitioned = f"PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    with _REPOINTING:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {partitioned} LOCATION '{folder}'")
        if partition_by:
            spark.sql(f"MSCK REPAIR TABLE {table}")


def versions(spark: SparkSession, folder: str) -> list[str]:
    """The finished version folders below ``folder``, oldest first."""
    parent = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = parent.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [s.getPath().toString() for s in fs.listStatus(parent)] if fs.exists(parent) else []
    return sorted(path for path in found if is_complete(spark, path))


def write_version(df: DataFrame, folder: str, number: int) -> str:
    """Write ``df`` to a new folder below ``folder`` that sorts after those of lower numbers; returns its path."""
    path = f"{folder.rstrip('/')}/{number:010d}-{time.time_ns():020d}"
    df.write.parquet(path)
    return path


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """``table`` as last published, also while another thread is publishing it."""
    with _REPOINTING:
        return spark.table(table)


def typed_table_create(spark: SparkSession, table: str, schema_ddl: str) -> None:
    """Create the database and an empty typed Parquet table, if absent."""
    location = table_location(spark, table)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}) USING parquet LOCATION '{location}'")


def _saved_folder(spark: SparkSession, table: str) -> str:
    return f"{table_location(spark, table)}-saved"


def is_saved(spark: SparkSession, table: str) -> bool:
    """Whether ``ctas_if_absent`` would find ``table`` or its finished files."""
    return spark.catalog.tableExists(table) or bool(versions(spark, _saved_folder(spark, table)))


def ctas_if_absent(df: DataFrame, table: str) -> DataFrame:
    """Save a query result as ``table`` once; later runs leave it untouched
    (``CREATE TABLE IF NOT EXISTS ... AS SELECT``).  Files saved by an
    earlier session are registered again, not rewritten; a folder that a stopped
    run left unfinished is ignored.  Returns the table."""
    spark = df.sparkSession
    folder = _saved_folder(spark, table)
    if not spark.catalog.tableExists(table):
        finished = versions(spark, folder) or [write_version(df, folder, 0)]
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{finished[0]}'")
    return spark.table(table)


def partitioned_table_sink(df: DataFrame, table: str, partition_by: str | None = None,
                           merge_schema: bool = True, rebalance: bool = True) -> str:
    """Replace the rows of ``table``, partitioned by one column; returns the folder of the new rows.

    Every call writes a folder of its own and then points the table at it, so
    jobs that publish or read the same table at once do not disturb each other.

    With ``merge_schema``, columns the old table had but the frame lacks are
    kept (as NULL), so the table's schema only grows.  Rows are rebalanced on
    the partition column before writing, so each partition value is written
    by few tasks (few files) while adaptive execution still splits a hot value
    across tasks.  Pass ``rebalance=False`` when the frame is already
    rebalanced on the partition column.
    """
    spark = df.sparkSession
    ensure_database(spark, table)
    with _REPOINTING:
        old = spark.table(table).schema if merge_schema and spark.catalog.tableExists(table) else None
    if old:
        missing = [f for f in old.fields if f.name not in df.columns]
        if missing:
            df = df.unionByName(spark.createDataFrame([], StructType(missing)),
                                allowMissingColumns=True)
    writer = df
    if partition_by and rebalance:
        writer = df.hint("rebalance", partition_by)
    folder = f"{table_location(spark, table)}-{uuid.uuid4().hex}"
    w = writer.write.partitionBy(partition_by) if partition_by else writer.write
    w.parquet(folder)
    point_table(spark, table, folder, df.schema, partition_by)
    return folder


def set_table_metadata(spark: SparkSession, table: str, comment: str | None = None,
                       properties: Mapping[str, str] | None = None) -> None:
    """Attach a comment and table properties (such as ``quality``)."""
    with _REPOINTING:
        if properties:
            props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
            spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({props})")
        if comment is not None:
            escaped = comment.replace("'", "\\'")
            spark.sql(f"COMMENT ON TABLE {table} IS '{escaped}'")


def table_publish(df: DataFrame, table: str, comment: str, quality: str,
                  partition_by: str | None = None, rebalance: bool = True) -> str:
    """Write ``df`` as ``table``, tagged with its layer (``quality`` property:
    bronze, silver or gold) and a comment.  Returns the table name."""
    partitioned_table_sink(df, table, partition_by, merge_schema=partition_by is not None,
                           rebalance=rebalance)
    set_table_metadata(df.sparkSession, table, comment, {"quality": quality})
    return table


def bind_views(frames: Mapping[str, DataFrame]) -> None:
    """Expose frames to SQL under the given view names."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def parquet_multi_sink(frames: Mapping[str, object], paths: Mapping[str, str]) -> DataFrame:
    """Overwrite one Parquet folder per named frame; report ``(name, status, rows)``.

    ``status`` is ``written``; ``skipped_empty`` for a frame without rows;
    ``skipped_no_path`` for a name without a folder; ``skipped_not_a_frame``
    for a value that is not a DataFrame.  Skipped names leave whatever is at
    their folder untouched.  Written rows are counted by the write itself.
    """
    spark = None
    report = []
    for name, frame in frames.items():
        if not isinstance(frame, DataFrame):
            report.append((name, "skipped_not_a_frame", 0))
            continue
        spark = frame.sparkSession
        path = paths.get(name)
        if not path:
            report.append((name, "skipped_no_path", 0))
            continue
        if frame.isEmpty():
            report.append((name, "skipped_empty", 0))
            continue
        observation = Observation(f"rows_{name}")
        frame.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        report.append((name, "written", int(observation.get["rows"])))
    if spark is None:
        spark = SparkSession.active()
    return spark.createDataFrame(report, "name string, status string, rows bigint")
