"""Ingest call files whose schemas drift, without failing and without loss.

A Parquet stream with a fixed schema silently drops unexpected columns and
fails on a changed type.  Here the stream carries only file *paths*; each
micro-batch reads its files grouped by their own schema, conforms them to
the target schema stored with the stream, and sets every other column aside
as JSON in ``_rescued_data``.  Each micro-batch overwrites a folder named for
its batch id, so a replayed batch replaces its own output instead of
duplicating it.
"""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from switchyard.functions.names import normalize_name

RESCUE_COLUMN = "_rescued_data"
# The fixed schema of Spark's binaryFile source; only ``path`` is read.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _as_text(col, dtype: T.DataType, session_tz: str):
    if isinstance(dtype, T.TimestampType):
        return F.date_format(F.to_utc_timestamp(col, session_tz), "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, T.TimestampNTZType):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    return col.cast("string")


def conform(df: DataFrame, target: T.StructType) -> DataFrame:
    """Conform one file's rows to ``target`` (all text columns).

    Columns are matched by normalised name, an exactly named one first; a missing target column is NULL;
    timestamps become ``yyyy-MM-dd HH:mm:ss`` text in UTC; every other column
    goes into ``_rescued_data`` as a JSON object (NULL when there is none),
    under its own name where another column has the same normalised one.
    """
    tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
    by_name = {}
    for field in sorted(df.schema.fields, key=lambda f: f.name != normalize_name(f.name)):
        by_name.setdefault(normalize_name(field.name), field)
    matched = {by_name[f.name].name for f in target.fields if f.name in by_name}
    cols = []
    for field in target.fields:
        src = by_name.get(field.name)
        cols.append((_as_text(F.col(f"`{src.name}`"), src.dataType, tz) if src else F.lit(None))
                    .cast(field.dataType).alias(field.name))
    extra = {f.name: normalize_name(f.name) if by_name[normalize_name(f.name)] is f else f.name
             for f in df.schema.fields if f.name not in matched}
    if extra:
        rescued = F.to_json(F.struct(*[F.col(f"`{name}`").alias(label) for name, label in extra.items()]),
                            {"ignoreNullFields": "false"})
    else:
        rescued = F.lit(None).cast("string")
    return df.select(*cols, rescued.alias(RESCUE_COLUMN))


def load_or_store_schema(spark: SparkSession, schema_path: str, first_file: str | None) -> T.StructType:
    """The target schema stored at ``schema_path`` (a JSON file), or - on the
    first run - the first file's schema with normalised names, as text
    columns, stored there for every later run."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(schema_path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jvm_path):
        stream = fs.open(jvm_path)
        try:
            text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return T.StructType.fromJson(json.loads(text))
    if first_file is None:
        raise ValueError("no stored schema and no file to take it from")
    first = spark.read.parquet(first_file).schema
    target = T.StructType([T.StructField(normalize_name(f.name), T.StringType(), True)
                           for f in first.fields])
    out = fs.create(jvm_path, False)
    try:
        out.write(bytearray(json.dumps(target.jsonValue()).encode("utf-8")))
    finally:
        out.close()
    return target


def rescue_batch(spark: SparkSession, files: list[str], target: T.StructType) -> DataFrame | None:
    """Read ``files`` grouped by their own schema and conform each group."""
    groups: dict[str, list[str]] = defaultdict(list)
    for path in files:
        groups[spark.read.parquet(path).schema.json()].append(path)
    parts = [conform(spark.read.parquet(*paths), target) for paths in groups.values()]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_with_rescue(spark: SparkSession, landing: str, target_path: str, checkpoint: str,
                       schema_path: str, glob: str = "*.parquet", max_files_per_trigger: int = 1000,
                       wait: bool = True) -> StreamingQuery:
    """Stream the files of ``landing`` into ``target_path`` with schema rescue.

    The first file (by name) of the first run fixes the target schema, stored
    at ``schema_path``; later files never change it.  Read the result with
    ``read_rescued``.
    """
    paths = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
             .option("pathGlobFilter", glob)
             .option("maxFilesPerTrigger", max_files_per_trigger).load(landing).select("path"))

    def process(batch: DataFrame, batch_id: int) -> None:
        # Only the file names of one bounded micro-batch reach the driver.
        files = sorted(r.path for r in batch.collect())
        if not files:
            return
        schema = load_or_store_schema(spark, schema_path, files[0])
        rows = rescue_batch(spark, files, schema)
        rows.write.mode("overwrite").parquet(f"{target_path.rstrip('/')}/batch_{batch_id:08d}")

    query = (paths.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def read_rescued(spark: SparkSession, target_path: str, schema_path: str) -> DataFrame:
    """All rows ingested so far, in the stored target schema plus ``_rescued_data``."""
    target = load_or_store_schema(spark, schema_path, None)
    full = T.StructType(target.fields + [T.StructField(RESCUE_COLUMN, T.StringType(), True)])
    return spark.read.schema(full).option("recursiveFileLookup", "true").parquet(target_path)
