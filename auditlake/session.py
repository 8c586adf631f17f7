"""Spark session helpers shared by the command line and the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every auditlake job relies on: UTC wall-clock timestamps and
# adaptive execution (coalescing, skew-join splitting, broadcast conversion).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "auditlake", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the auditlake defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs need to an existing session.

    Zone-less timestamps hold UTC, so whole-second differences and day
    boundaries are computed in UTC.  Writes pass their own overwrite mode.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Iterative operators cut their lineage there and jobs that need scratch
    tables write them below it.  When the session names none, a folder below
    the session's warehouse directory (the shared storage its tables live
    in) is used; a machine-local folder would be lost with its executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_auditlake_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name below the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/auditlake/{purpose}-{uuid.uuid4().hex}"
