"""Unpack ZIP archives of landing files, in parallel, on the executors.

Only the archive paths are read through Spark (the ``binaryFile`` source with
its content column pruned); each task opens its archives with random access
through ``pyarrow.fs`` and streams every member to the landing folder, so an
archive is never held in memory whole and the landing folder may be any
filesystem pyarrow supports (local, HDFS, object stores).
"""

from __future__ import annotations

import posixpath
import shutil
import zipfile
from collections.abc import Iterator

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The extraction code runs in Python workers; ship it by value so executors
# need only pyspark, pandas and pyarrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ARCHIVE_MEMBERS_SCHEMA = "archive string, member string, path string, size bigint"


def safe_member_path(member: str) -> str | None:
    """The member's path relative to the target folder, or None when writing
    it would leave the folder (absolute paths, drive letters, ``..``)."""
    name = member.replace("\\", "/")
    if name.startswith("/") or (len(name) > 1 and name[1] == ":"):
        return None
    normalised = posixpath.normpath(name)
    if normalised in (".", "..") or normalised.startswith("../"):
        return None
    return normalised


def _filesystem(uri: str):
    from pyarrow import fs

    if "://" in uri or uri.startswith("file:"):
        return fs.FileSystem.from_uri(uri)
    return fs.LocalFileSystem(), uri


def _extract(batches: Iterator[pd.DataFrame], target: str) -> Iterator[pd.DataFrame]:
    target_fs, target_root = _filesystem(target)
    for batch in batches:
        rows = []
        for archive_uri in batch["path"]:
            source_fs, source_path = _filesystem(archive_uri)
            archive_name = posixpath.basename(source_path)
            with source_fs.open_input_file(source_path) as handle, zipfile.ZipFile(handle) as zf:
                for info in zf.infolist():
                    if info.is_dir():
                        continue
                    relative = safe_member_path(info.filename)
                    written = None
                    if relative is not None:
                        written = posixpath.join(target_root.rstrip("/"), posixpath.splitext(archive_name)[0], relative)
                        target_fs.create_dir(posixpath.dirname(written), recursive=True)
                        with zf.open(info) as src, target_fs.open_output_stream(written) as dst:
                            shutil.copyfileobj(src, dst, 1 << 20)
                    rows.append((archive_name, info.filename, written, info.file_size))
        yield pd.DataFrame(rows, columns=["archive", "member", "path", "size"])


def archive_ingest(spark: SparkSession, archives: str, target: str,
                   glob: str = "*.zip") -> DataFrame:
    """Unpack every ZIP under ``archives`` (a folder or glob) into ``target``.

    Each archive gets a sub-folder named after it, so members of equal names
    in different archives are all kept.

    Returns one row per file member: ``archive`` (file name), ``member`` (path
    inside the archive), ``path`` (where it was written; NULL when the member
    would escape ``target`` and was rejected) and ``size`` (uncompressed
    bytes).  Folder entries give no row.  The extraction runs when the
    returned frame is evaluated; persist or write it to run it once.
    """
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
               .load(archives).select("path"))
    n = max(1, spark.sparkContext.defaultParallelism)
    return listing.repartition(n).mapInPandas(lambda it: _extract(it, target),
                                              ARCHIVE_MEMBERS_SCHEMA)


def archive_listing(df: DataFrame) -> DataFrame:
    """Accepted and rejected member counts per archive, for a quick check."""
    return df.groupBy("archive").agg(F.count_if(F.col("path").isNotNull()).alias("extracted"),
                                     F.count_if(F.col("path").isNull()).alias("rejected"))
