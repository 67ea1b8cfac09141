"""Shared scratch space for checkpoints and stored intermediate tables.

Work that must survive a lost executor is written under the folder the cluster
names in ``spark.checkpoint.dir``, which all executors must reach. That may be a
``file:`` path where every machine mounts the same folder. A session in local mode
without that setting uses a folder beneath its warehouse directory; on a cluster a
missing setting is an error before any work starts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_SUBDIR = "salescope-checkpoints"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set beneath the warehouse when absent."""
    try:
        sc = spark.sparkContext
    except Exception:
        # Spark Connect: the server keeps its own checkpoint folder.
        return (spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not sc.master.startswith("local") and not configured:
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(configured or f"{warehouse}/{_SUBDIR}")
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a new scratch folder and read back."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            return False
        raise
