"""Session settings and the shared work area.

The library never assumes a machine-local folder: scratch tables, stream
checkpoints and lineage cuts go under the folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting
(a test or a laptop run) gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


# Session settings the jobs are designed for: adaptive execution coalesces small
# shuffle partitions and splits skewed ones, including the rebalanced writes of the
# lake and metrics tables; Parquet files are Snappy-compressed.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.parquet.compression.codec": "snappy",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED` to the session and return it.

    Results never depend on these settings (event times are parsed in UTC
    whatever the session time zone or parser policy); they only shape how
    the work is split. Library functions do not call this themselves.
    """
    for key, value in RECOMMENDED.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``. When it is unset and the session runs in
    local mode, a new temporary folder is made and registered as the
    session's checkpoint folder; on a cluster the setting is required.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    registered = spark.sparkContext.getCheckpointDir()
    if root and not registered:
        # DataFrame.checkpoint() needs the folder registered with the context too.
        spark.sparkContext.setCheckpointDir(root)
    root = root or registered
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {_CHECKPOINT_KEY} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="eventlake-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_area(spark: SparkSession, name: str) -> str:
    """Return a new, unused folder path for one run of a job called ``name``."""
    return f"{checkpoint_root(spark)}/eventlake/{name}-{uuid.uuid4().hex}"
