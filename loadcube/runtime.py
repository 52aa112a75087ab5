"""Session-level helpers: where jobs write, and when a side may be broadcast."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Byte bound for a broadcast side. Record tables and mappings stay far below it.
BROADCAST_MAX_BYTES = 64 << 20


def checked_broadcast(df: DataFrame) -> DataFrame:
    """Mark ``df`` for broadcast if the planner's size bound for it is small.

    The bound comes from the plan's statistics, so no job runs. A larger side, or one of
    unknown size, is returned unmarked: Spark plans a shuffle join, which it can still
    change at run time from measured sizes.
    """
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return F.broadcast(df) if size <= BROADCAST_MAX_BYTES else df


def _checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """Shared folder for tables written by jobs: the session's checkpoint folder.

    On a cluster this must be set (``spark.checkpoint.dir``) to storage every
    executor can reach. Only a local session without one gets a fresh scratch
    folder, which is then registered as its checkpoint folder.
    """
    root = _checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs that write tables"
        )
    root = tempfile.mkdtemp(prefix="loadcube-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/loadcube/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a folder to write to."""
    shared_root(spark)
