"""Session conventions shared by every job.

All instants are handled in UTC, and every job that materialises
intermediate tables writes them below the cluster's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster is a shared file system.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; hours and days are UTC everywhere."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no folder configured a fresh temporary one is
    set, which is what tests and single-machine runs need. On a cluster the
    setting is required, because a machine-local folder would be lost with
    its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder for this job on a cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tributary-ckpt-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job, below the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/runs/{name}-{uuid.uuid4().hex[:12]}"


#: Into so many parts a shuffle is cut at least. Spark joins small neighbours again before it reads them.
SHUFFLE_PARTS = 200


def cut_shuffles(spark: SparkSession) -> None:
    """Keep the parts of a large shuffle small, also where ``spark.sql.shuffle.partitions`` is.

    With as many parts as cores, what one task sorts grows with the input.
    Adaptive execution may start from more parts, as only it can join them again.
    """
    start = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    chosen = spark.conf.get(start, None) or spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(start, str(max(SHUFFLE_PARTS, int(chosen))))


def prepare(spark: SparkSession) -> None:
    """Apply the session settings every job relies on."""
    use_utc(spark)
    checkpoint_root(spark)
