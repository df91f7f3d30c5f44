"""The shared folder that jobs use for checkpoints, staging and published output.

On a cluster this must be a folder every executor and the Spark driver can
reach (HDFS, an object store, a shared mount).  The session names it in
``spark.checkpoint.dir``; jobs read it from there and never fall back to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from seasonbook.errors import WorkspaceUnsetError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, without a trailing slash."""
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise WorkspaceUnsetError(
            f"set {CHECKPOINT_DIR_KEY} (or SparkContext.setCheckpointDir) to a folder "
            "that the Spark driver and every executor can reach"
        )
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared folder, one per call."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def published_folder(spark: SparkSession) -> str:
    """Where reports are published when the caller names no folder."""
    return f"{shared_folder(spark)}/published"
