"""Session helpers: a configured local session and the shared work folder.

Jobs that write sinks or checkpoints place them under the folder named by the
session setting ``spark.checkpoint.dir`` (a folder every executor can reach on a
cluster).  Only a local session without that setting gets a fresh folder of its
own under the system temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "vitalstream") -> SparkSession:
    """A local session with the settings the library assumes: UTC, AQE on, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.forceDeleteTempCheckpointLocation", "true")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and sink output.

    Reads ``spark.checkpoint.dir`` from the session (or the context's checkpoint
    folder).  A local session without one gets a new folder under the system
    temporary directory, which is then registered as the checkpoint folder.  A
    cluster session without one is an error, since a machine-local folder would
    not survive the loss of an executor.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    context_dir = spark.sparkContext.getCheckpointDir()
    if context_dir:
        return context_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a shared folder; jobs keep checkpoints and sink output there"
        )
    folder = tempfile.mkdtemp(prefix="run-", dir=tempfile.gettempdir())
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A folder path under the shared root that no earlier run has used."""
    root = shared_root(spark)
    path = f"{root}/vitalstream/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path
