"""Connected components of a table of links, by alternating star contractions.

Each pass hangs every node's larger neighbours on its smallest one, then every
node's smaller neighbours on the smallest, until nothing changes. Only links
move, in joins and grouped minima; no component is gathered in one task. The
minima are stored before they are joined, so that Spark can split the join of a
node with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.shared import materialise


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = materialise(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "least")
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = materialise(down.groupBy("u").agg(F.min("v").alias("m")), "least")
    moved = down.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
    return moved.unionByName(least.select("u", F.col("m").alias("v")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node in ``links`` (``u``, ``v``); the root is the smallest node it can reach."""
    links = materialise(links.where("u <> v").distinct(), "links")
    seen = None
    while True:
        spread = materialise(_large_star(links).distinct(), "links")
        links = materialise(_small_star(spread).distinct(), "links")
        state = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == seen:
            break
        seen = state
    return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
