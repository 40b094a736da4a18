"""Surrogate keys.

``assign_keys`` numbers rows 1, 2, 3, ... (plus an offset) in a sort order
without moving all rows to one task: the rows are range-partitioned and sorted,
each partition is counted, and a partition's first key is the sum of the
counts before it. The per-partition counts are the only thing broadcast, one
row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.session import checkpoint_root


def assign_keys(df: DataFrame, order: Sequence[Column | str], key: str, start: int = 0) -> DataFrame:
    """Add ``key`` = start + 1, start + 2, ... in ``order``; ``order`` should be unique.

    The sorted, numbered rows are checkpointed to the cluster's checkpoint
    folder so the numbering cannot change if a task is re-run.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    numbered = (
        df.orderBy(*order)
        .select(
            "*",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_row"),
        )
        .checkpoint(eager=True)
    )
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    within = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)
    return numbered.join(F.broadcast(offsets), "_part").select(
        *[F.col(c) for c in df.columns],
        (F.lit(start).cast("long") + F.col("_offset") + within + F.lit(1)).alias(key),
    )


def unique_ids(df: DataFrame, key: str) -> DataFrame:
    """Add a unique, not necessarily dense, positive BIGINT ``key`` with no shuffle."""
    return df.withColumn(key, F.monotonically_increasing_id() + F.lit(1))


def max_key(df: DataFrame, key: str) -> int:
    """Greatest value of ``key`` in ``df``, 0 when empty (a single scalar)."""
    row = df.agg(F.max(key).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0
