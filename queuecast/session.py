"""Session helpers: building a session and finding shared storage for job state."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "queuecast", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time, and splits skewed join partitions.  Timestamps are wall-clock
    (TIMESTAMP_NTZ) throughout, so the session zone never shifts a reading.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder named by ``spark.checkpoint.dir``.

    Jobs keep their intermediate tables, models and streaming checkpoints under
    this folder, which on a cluster must be shared storage visible to every
    executor.  The configured path itself is used, not the subfolder Spark
    makes for each context, so a later process finds what an earlier one saved.
    Only a local-mode session without the setting gets a fresh folder of its
    own; on a cluster an unset value is an error.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local["):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage before running jobs that write state"
            )
        root = tempfile.mkdtemp(prefix="queuecast-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def output_folder(spark: SparkSession, name: str, folder: str) -> str:
    """The one place of job ``name``'s output for the input ``folder``; a rerun finds and replaces it."""
    return f"{checkpoint_root(spark)}/outputs/{name}-{hashlib.sha1(folder.rstrip('/').encode()).hexdigest()[:12]}"


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
