"""Session settings and the shared working folder used by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  Time zone: all timestamps in the data are UTC
# wall-clock values and every bucket is a UTC day, hour or week.
_REQUIRED = {
    "spark.sql.session.timeZone": "UTC",
}

# Settings that only help; applied when the caller has not chosen otherwise.
_PREFERRED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Lets adaptive execution coalesce the partitions of persisted results
    # (small broadcast sides would otherwise keep one cached partition per
    # shuffle partition).
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs depend on and return the session."""
    for key, value in _REQUIRED.items():
        spark.conf.set(key, value)
    for key, value in _PREFERRED.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, models and written tables.

    Read from ``spark.checkpoint.dir`` (the folder every executor can reach),
    or from the context's checkpoint folder when one was registered.  When
    neither exists and Spark runs in local mode, a fresh folder is
    registered as the checkpoint folder, so later calls in the session find
    the same one; on a cluster an unset value is an error, because a
    machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path below the shared folder; ``fresh`` appends a unique suffix."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    name = "/".join(parts)
    if fresh:
        name = f"{name}-{uuid.uuid4().hex[:12]}"
    path = f"{root}/tidewater/{name}"
    if "://" not in path:
        os.makedirs(os.path.dirname(path), exist_ok=True)
    return path
