"""Session helpers: where jobs keep the tables they write."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and streaming checkpoints below it, so they survive the loss
    of an executor. Only in local mode, when the setting is missing, is a scratch folder
    created and registered for the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder for jobs that write tables"
        )
    root = tempfile.mkdtemp(prefix="motorlens-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def workspace(spark: SparkSession, name: str) -> str:
    """A named folder under the checkpoint root, stable across runs of the same job."""
    return f"{checkpoint_root(spark)}/motorlens/{name}"


def fresh_workspace(spark: SparkSession, name: str) -> str:
    """A folder under the checkpoint root that no earlier run used."""
    return f"{checkpoint_root(spark)}/motorlens/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write below the shared checkpoint root."""
    root = checkpoint_root(spark)
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
        current = spark.sparkContext.getCheckpointDir()
    return current


def recommended_conf(total_cores: int, shuffle_bytes_per_partition: str = "256m") -> dict[str, str]:
    """Session settings the jobs are designed for on a large cluster.

    Adaptive execution re-plans joins from measured sizes (broadcasting only what turns out
    small), splits skewed shuffle partitions and merges tiny ones; the initial partition
    count is a few per core so coalescing has room to work.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": shuffle_bytes_per_partition,
        "spark.sql.shuffle.partitions": str(max(200, total_cores * 3)),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
