"""Session settings the jobs rely on, and where jobs keep their work files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# SQL settings every job needs: instants are cut into days in UTC, and
# timestamps are written as INT64 microseconds so Parquet statistics and
# predicate pushdown apply to them.
JOB_SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Date-partitioned tables hold one folder per observation day (hundreds to a
    # few thousand); listing them with driver threads beats launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs assume to an existing session."""
    for key, value in JOB_SQL_CONF.items():
        spark.conf.set(key, value)
    return spark


# Startup settings: the web UI stays off, and checkpoint files of lineage cuts
# are removed once nothing refers to them.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "skyledger", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in STARTUP_CONF.items():
        builder = builder.config(key, value)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_SQL_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return configure_session(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and lineage checkpoints there, never to a
    machine-local folder.  The folder must be set by whoever owns the session.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared work folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared work folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
