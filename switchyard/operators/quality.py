"""Named row constraints, counted in the same pass that applies them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Constraint:
    """A named SQL predicate that every kept row must satisfy.

    A row whose predicate is false *or NULL* fails, as in ``WHERE``.
    """

    name: str
    predicate: str

    def holds(self):
        return F.coalesce(F.expr(self.predicate), F.lit(False))


def expect_or_drop(df: DataFrame, constraint: Constraint,
                   observation: Observation | None = None) -> DataFrame:
    """Drop the rows that fail ``constraint``.

    With an ``Observation``, the passed and failed rows are counted by the same
    scan that filters them (``passed_rows``/``failed_rows`` once an action on
    the result has run) - no extra pass over the data.
    """
    if observation is not None:
        ok = constraint.holds()
        df = df.observe(observation,
                        F.count_if(ok).alias("passed_rows"),
                        F.count_if(~ok).alias("failed_rows"))
    return df.filter(constraint.holds())


def constraint_report(spark: SparkSession,
                      results: list[tuple[str, Constraint, Observation]]) -> DataFrame:
    """One row per (table, constraint) with the observed passed/failed counts.

    Call after the actions that fed the observations have run.
    """
    rows = []
    for table, constraint, observation in results:
        metrics = observation.get
        rows.append((table, constraint.name, int(metrics.get("passed_rows") or 0),
                     int(metrics.get("failed_rows") or 0)))
    return spark.createDataFrame(
        rows, "table_name string, constraint_name string, passed_rows bigint, failed_rows bigint")
