"""Scratch directory shared by all executors, used for checkpoints and working copies."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from epiloom.errors import EpiloomError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it up for ``DataFrame.checkpoint`` if needed.

    Falls back to a temporary directory only when none is configured and Spark runs in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise EpiloomError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="epiloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/epiloom/{prefix}-{uuid.uuid4().hex}"
