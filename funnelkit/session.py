"""Session settings the jobs rely on, and the shared folder for materialised stages."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: wall-clock times carry no zone, AQE re-plans joins and
# splits skewed shuffle partitions at run time. Shuffles start with many partitions, which AQE joins
# up to the advisory size, so a task's share stays the same as a log grows and fits in its memory.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "600",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply JOB_CONF to an existing session (runtime-settable options only)."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "funnelkit", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with JOB_CONF applied; extra options override it."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for materialised stages: the session's spark.checkpoint.dir.

    On a cluster it must be set (a shared file system visible to every executor).
    Only a local-mode session without one gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs that materialise stages need a shared folder")
        root = tempfile.mkdtemp(prefix="funnelkit-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/funnelkit/{name}-{uuid.uuid4().hex[:12]}"
