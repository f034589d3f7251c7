"""Spark session and shared-storage helpers."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "plume", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on, so joins and shuffles are re-planned from real sizes."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in `spark.checkpoint.dir`.

    Jobs keep their streaming checkpoints and materialized tables under it, so that they
    survive the loss of any executor. On a cluster it must be set by the cluster (or by the
    caller). A session in local mode runs on one machine, whose disk is then the shared storage,
    so when the setting is missing there a new folder is made for the session and recorded in it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="plume-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


# Version of the layout jobs keep in their state folders; state of another layout is not reused.
STATE_LAYOUT = "4"


def state_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder under the checkpoint root for one job over given inputs.

    The same job over the same inputs gets the same folder, so a restarted job resumes there.
    """
    digest = hashlib.sha1("\x1f".join((STATE_LAYOUT, *inputs)).encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/plume/{job}/{digest}"
