"""Session settings and shared work folders.

Jobs that write intermediate or output tables put them under the folder
the cluster names in ``spark.checkpoint.dir``; only when that setting is
absent (a local session) do they go below the session's warehouse folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes, splits skewed join partitions, and
# runtime filters prune fact scans from the filtered side of a join.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings where the session has not set them."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder;
    a local session without one uses a folder below ``spark.sql.warehouse.dir``,
    recorded in the session so later calls agree.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder name below the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, "dapur", *parts, uuid.uuid4().hex])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` into a new shared folder and read it back.

    It is computed once, lost executors only repeat their own tasks, and later
    joins know its size, so a small result is broadcast.
    """
    path = work_path(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_parent(path: str) -> None:
    if is_local_path(path):
        os.makedirs(os.path.dirname(path.replace("file:", "")) or ".", exist_ok=True)
