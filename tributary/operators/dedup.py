"""Top-1-per-group operators.

Each keeps exactly one row per key through a ``row_number`` window, which
Spark plans with a partial ``WindowGroupLimit`` before the shuffle, so
duplicates are already thinned out map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _cols(cols: Sequence[ColumnOrName]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]) -> DataFrame:
    """One row per ``keys``: the first by ``order``. Null keys compare equal.

    ``order`` must make rows of a key distinct for the survivor to be defined;
    ``dropDuplicates`` would keep an arbitrary row instead.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def rows_at_latest(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Every row whose ``ts`` equals the greatest ``ts`` of its key; ties are all kept.

    Written as an aggregate joined back on (keys, ts), so a key that holds a
    large share of the rows is spread over its distinct ``ts`` values instead
    of landing in one window partition.
    """
    latest = df.groupBy(*keys).agg(F.max(ts).alias(ts))
    return df.join(latest, [*keys, ts], "left_semi")
