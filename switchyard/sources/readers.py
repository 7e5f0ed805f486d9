"""Readers for the landing formats.

Schemas are passed where they are known: inference costs a full extra pass
over CSV/JSON and turns ids and phones such as ``'0201...'`` into numbers.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from switchyard.operators.cleaning import rename_columns


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None,
             header: bool = True, multiline: bool = False, **options: str) -> DataFrame:
    """Read CSV with a header.  Without a schema every column is read as text.

    ``multiline`` lets quoted fields span lines; such files cannot be split,
    so keep it off for single-line extracts.
    """
    reader = spark.read.option("header", header).option("multiLine", multiline)
    for key, value in options.items():
        reader = reader.option(key, value)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def json_scan(spark: SparkSession, path: str, schema: StructType | str | None = None, **options: str) -> DataFrame:
    """Read JSON Lines (one object per line)."""
    reader = spark.read.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder; filters and column pruning reach the scan."""
    return spark.read.parquet(path)


def csv_headers(spark: SparkSession, files: list[str]) -> dict[str, tuple[str, ...]]:
    """The header of each CSV file, from one small read of its first bytes."""
    jvm, conf = spark._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def header(file: str) -> tuple[str, ...]:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        stream = path.getFileSystem(conf).open(path)
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
        try:
            return tuple(next(csv.reader([(lines.readLine() or "").removeprefix("\ufeff")]), []))
        finally:
            lines.close()

    with ThreadPoolExecutor(16) as pool:
        return dict(zip(files, pool.map(header, files)))


FILE = "_source_file"


def csv_scan_by_name(spark: SparkSession, path: str, multiline: bool = False, **options: str) -> DataFrame:
    """Read CSV files whose columns may stand in another order, or be spelled
    otherwise, in each file.

    Spark takes the columns of one file for all.  Here files with the same
    header are read together, and the groups are united by normalised name;
    columns that a file lacks are NULL.  The file's name is kept in ``FILE``.
    """
    groups = defaultdict(list)
    listing = spark.read.options(**{k: v for k, v in options.items() if k == "pathGlobFilter"}).text(path)
    for file, header in csv_headers(spark, sorted(listing.inputFiles())).items():
        groups[header].append(file)
    parts = []
    for header, files in groups.items():
        if header:
            schema = StructType([StructField(name, StringType()) for name in header])
            rows = spark.read.options(header=True, multiLine=multiline, **options).schema(schema).csv(files)
            parts.append(rename_columns(rows.select("*", F.col("_metadata.file_name").alias(FILE))))
    if not parts:
        return spark.createDataFrame([], f"{FILE} string")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def select_by_name(df: DataFrame, schema: str) -> DataFrame:
    """The columns of ``schema`` (``name type, ...``), found by normalised
    header name whatever their order.  A column that the files lack and a
    value of another type are NULL; other columns are left out."""
    df = rename_columns(df)
    wanted = [column.split() for column in schema.split(",")]
    return df.select(*[(F.col(name).try_cast(kind) if name in df.columns else F.lit(None).cast(kind)).alias(name)
                       for name, kind in wanted])


@dataclass(frozen=True)
class Source:
    """Where and how one landing dataset is read.

    ``schema`` names the columns of a file by position; ``columns`` instead
    picks them by header name (see ``select_by_name``).
    """

    path: str
    # parquet, csv, json, csv_batches (each CSV file a batch, in order of names) or csv_numbered (the
    # first number in a CSV file's name is its batch)
    format: str = "parquet"
    schema: StructType | str | None = None
    multiline: bool = False
    options: dict[str, str] = field(default_factory=dict)
    columns: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        df = self._read_files(spark)
        return select_by_name(df, self.columns) if self.columns else df

    def _read_files(self, spark: SparkSession) -> DataFrame:
        if self.format == "csv" and self.columns:
            return csv_scan_by_name(spark, self.path, self.multiline, **self.options)
        if self.format == "csv_numbered":
            batch = F.regexp_extract(FILE, "([0-9]+)", 1).try_cast("int")
            return csv_scan_by_name(spark, self.path, self.multiline, **self.options).withColumn("batch", batch)
        if self.format == "csv":
            return csv_scan(spark, self.path, self.schema, multiline=self.multiline, **self.options)
        if self.format == "json":
            return json_scan(spark, self.path, self.schema, **self.options)
        if self.format == "csv_batches":
            return increment_scan(spark, self.path, self.schema, **self.options)
        if self.format == "parquet":
            return parquet_scan(spark, self.path)
        raise ValueError(f"unsupported format {self.format!r}")


def increment_scan(spark: SparkSession, folder: str, schema: StructType | str | None,
                   glob: str = "*.csv", batch_column: str = "batch", **options: str) -> DataFrame:
    """Read every CSV file in ``folder`` as its own batch, in file-name order.

    One scan reads all files; the batch number (1, 2, ...) of each row is the
    position of its file in the sorted file list, joined by file name from the
    file index (metadata only, never the rows).
    """
    if schema is None:
        df = csv_scan_by_name(spark, folder, pathGlobFilter=glob, **options)
    else:
        df = csv_scan(spark, folder, schema, pathGlobFilter=glob, **options).select("*", F.col("_metadata.file_name").alias(FILE))
    files = sorted(unquote(urlparse(f).path.rpartition("/")[2]) for f in df.inputFiles())
    numbers = spark.createDataFrame(list(zip(files, range(1, len(files) + 1))), f"{FILE} string, {batch_column} int")
    # One row for each file name.
    return df.join(F.broadcast(numbers), FILE).drop(FILE)
