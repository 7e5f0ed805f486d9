"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from switchyard.session import new_run_dir


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new shared folder and read it back.

    Later steps then start from files that outlive any executor instead of
    repeating the work above them.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
