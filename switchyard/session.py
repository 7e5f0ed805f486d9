"""Session construction and shared storage locations.

Jobs never pick machine-local folders on their own: scratch space for
streaming checkpoints and lineage cuts comes from the cluster's
``spark.checkpoint.dir``.  Only when that is unset (a laptop or a test run)
is a folder below the SQL warehouse used instead.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings that every job relies on: adaptive execution (runtime
# coalescing and skew splitting), UTC for timestamps, ANSI-independent code.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "switchyard",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as the cluster names it.

    Reads ``spark.checkpoint.dir`` (or the SparkContext's checkpoint dir).
    When neither is set, a ``_checkpoints`` folder under the SQL warehouse is
    registered as the checkpoint dir, so ``DataFrame.checkpoint`` works too.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def resumable_dir(spark: SparkSession, job: str, source: str) -> str:
    """The shared folder in which ``job`` keeps its progress over ``source``.

    It is the same in every session, so a later run resumes where the last
    one stopped.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark).rpartition("/")[0]
    return f"{root.rstrip('/')}/switchyard/{job}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job`` in shared storage."""
    return f"{checkpoint_root(spark)}/switchyard/{job}/{uuid.uuid4().hex}"
