"""Placing documents in shards by a tree of weighted hash draws.

Shards form racks and racks form regions. Every shard draws -ln(u) / weight,
with u a hash of key and shard; a rack's draw is the smallest of its shards',
a region's the smallest of its racks'. A key descends to the region, rack and
shard of the smallest draw, so each wins in proportion to its weight. When a
weight changes or a shard is added, all other draws stay as they were: keys
only move into a subtree that grew, or out of one that shrank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.shared import number_rows

#: One shard: region, rack, shard number, weight.
Leaf = tuple[str, str, int, float]


def even_tree(shards: int, per_rack: int = 4, per_region: int = 8) -> list[Leaf]:
    """Shards 0, 1, ... of weight one, filling racks and regions in turn. One more shard takes keys only into itself."""
    return [(f"region{s // per_region}", f"rack{s // per_rack}", s, 1.0) for s in range(shards)]


def tree_shard(key: Column, leaves: Sequence[Leaf]) -> Column:
    """Shard number of ``key`` in the tree of ``leaves`` (all weights positive)."""
    if not leaves or any(not leaf[3] > 0 for leaf in leaves):
        raise ValueError("a tree needs shards, and every shard a positive weight")
    # 53 bits of the hash give a number strictly between 0 and 1.
    unit = lambda shard: (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    least = lambda nodes: F.array_min(F.array(*nodes))
    tree: dict[str, dict[str, list[Column]]] = {}
    for region, rack, shard, weight in leaves:
        draw = F.struct((-F.log(unit(shard)) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard"))
        tree.setdefault(region, {}).setdefault(rack, []).append(draw)
    return least(least(least(shards) for shards in racks.values()) for racks in tree.values())["shard"].cast("int")


def shard_documents(docs: DataFrame, leaves: Sequence[Leaf], grown: Sequence[Leaf] | None = None,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Shard and place of every document: ``doc_id, size, text_crc32, shard, slot, grown_shard``.

    The identifier and the tree alone decide the shard. ``slot`` numbers a
    shard's documents from 0 by identifier, ``grown_shard`` is the shard in
    the tree ``grown``. ``size`` counts the text's UTF-8 bytes plus 16. Null
    texts are empty; null identifiers share one shard; repeated rows share a
    shard and get slots of their own.
    """
    body = F.coalesce(F.col(f"`{text}`").cast("binary"), F.lit(b""))
    key = F.coalesce(F.col(f"`{doc_id}`").cast("string"), F.lit(""))
    placed = docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"), (F.octet_length(body) + 16).cast("bigint").alias("size"),
        F.crc32(body).alias("text_crc32"), tree_shard(key, leaves).alias("shard"),
        (tree_shard(key, grown) if grown else F.lit(None)).cast("int").alias("grown_shard"))
    return number_rows(placed, ["shard"], ["doc_id", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")
