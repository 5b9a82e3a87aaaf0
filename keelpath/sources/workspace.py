"""Shared working space for tables a job writes along the way.

The cluster names a shared folder in ``spark.checkpoint.dir``; intermediate tables and
checkpoints go below it.  Only a session that runs on one machine may leave it unset; it
gets a fresh temporary folder.  On a cluster executors could not share that, so the setting
is required there.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, registering a fresh local one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="keelpath-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path below the checkpoint directory for one run's ``purpose``."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/keelpath/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once below the checkpoint directory and read it back.

    Steps that read a table more than once start from here: what made the table runs a
    single time, and each reader scans only the columns and rows it needs."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
