"""Near-duplicate documents by SimHash, found through segments with one bit left out.

A document's fingerprint is the bitwise majority of the XXH64 hashes of its
word shingles. Two 64-bit fingerprints that differ in at most three bits
differ in at most one bit of one of their halves. So each distinct half value
is indexed once for every bit left out; an equality match on what remains
brings together the half values one bit apart. Only fingerprints below such a
pair of half values (or below one shared half value) are compared in full.

Where many fingerprints share a half value, the other half is indexed in the same
way: of its two quarters one differs in at most one bit. What is compared then
shares 47 bits, so it stays small however many fingerprints there are. Each
comparison returns links that span its groups rather than all pairs, so output
stays in proportion to the rows, while no link between different fingerprints is lost.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.llm.components import connected_components
from tributary.llm.shared import materialise, scan_texts, ship_package, with_row_keys

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Fingerprints under a pair of half values up to which they are compared directly.
CROWD = 512
HALF, QUARTER = 32, 16


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """XXH64 (seed 42) of every run of ``width`` words; of the whole sequence if it is shorter."""
    import xxhash

    words = text.translate(LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < width:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), 42)], np.uint64)
    runs = zip(*[words[i:] for i in range(width)])
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42))
    return np.fromiter(hashes, np.uint64, len(words) - width + 1)


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per consecutive group of ``sizes`` (all positive) hashes, the bits set in over half of them.

    Eight bits are counted at once in the bytes of a word, in pieces of at
    most 255 hashes so that no byte overflows.
    """
    pieces = -(-sizes // 255)
    first = np.cumsum(pieces) - pieces
    inside = np.arange(pieces.sum()) - np.repeat(first, pieces)
    at = np.repeat(np.cumsum(sizes) - sizes, pieces) + 255 * inside
    bits = np.zeros(len(sizes), np.uint64)
    for k in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(k)) & np.uint64(0x0101010101010101), at)
        counts = np.add.reduceat(lanes.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        for byte in range(8):
            bits |= (2 * counts[:, byte] > sizes).astype(np.uint64) << np.uint64(8 * byte + k)
    return bits


def fingerprint_texts(texts: list[bytes], width: int) -> np.ndarray:
    """SimHash of each text as signed 64-bit integers; 0 for a text without words."""
    hashes = [shingle_hashes(t, width) for t in texts]
    sizes = np.array([len(h) for h in hashes], np.int64)
    result = np.zeros(len(texts), np.uint64)
    full = sizes > 0
    if full.any():
        result[full] = majority_bits(np.concatenate(hashes), sizes[full])
    return result.view(np.int64)


def with_fingerprints(docs: DataFrame, keep: list[str], text: str = "text", width: int = 3) -> DataFrame:
    """Columns ``row`` (struct of ``keep``) and ``fingerprint`` (bigint) for every document."""
    fields = T.StructType([T.StructField("fingerprint", T.LongType())])
    return scan_texts(docs, keep, text, lambda: lambda texts: {"fingerprint": fingerprint_texts(texts, width)}, fields)


def spanning_links(left: np.ndarray, right: np.ndarray | None, distance: int) -> list[tuple[int, int]]:
    """Links within ``distance`` bits that connect what all such links would connect.

    Links join members of ``left`` and ``right``, or members of ``left`` if
    ``right`` is None. Each member is visited once and compared with those
    not yet reached.
    """
    values = (left if right is None else np.concatenate([left, right])).view(np.uint64)
    side = np.zeros(len(values), bool) if right is None else np.arange(len(values)) >= len(left)
    waiting = np.ones(len(values), bool)
    links = []
    for start in range(len(values)):
        if not waiting[start]:
            continue
        waiting[start] = False
        reached = [start]
        while reached:
            one = reached.pop()
            others = np.flatnonzero(waiting if right is None else waiting & (side != side[one]))
            near = others[np.bitwise_count(values[others] ^ values[one]) <= distance]
            waiting[near] = False
            reached.extend(near.tolist())
            signed = values.view(np.int64)
            links.extend(zip(repeat(int(signed[one])), signed[near].tolist()))
    return links


def _link_units(distance: int):
    import pyarrow as pa

    def run(batches):
        for batch in batches:
            found: list[tuple[int, int]] = []
            for a, b, same in zip(batch.column("a"), batch.column("b"), batch.column("same").to_pylist()):
                left, right = (np.asarray(x.values, np.int64) for x in (a, b))
                found += spanning_links(left, None if same else right, distance)
            u, v = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], ["u", "v"])

    return run


def fingerprint_links(prints: DataFrame, distance: int = 3, crowd: int = CROWD) -> DataFrame:
    """Links (``u``, ``v``) that connect all fingerprints at most ``distance`` (up to 3) bits apart.

    ``prints`` holds distinct values in ``fingerprint``. Sets of more than
    ``crowd`` below one pair of half values are divided by their other half.
    """
    if not 0 <= distance <= 3:
        raise ValueError("halves with one bit left out find distances of 0 to 3")
    ship_package(prints.sparkSession)
    low = F.col("fingerprint").bitwiseAND(F.lit((1 << HALF) - 1))
    halves = prints.select("fingerprint", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), low.alias("half")),
        F.struct(F.lit(1).alias("side"), F.shiftrightunsigned("fingerprint", HALF).alias("half")),
    )).alias("h")).select("fingerprint", "h.side", "h.half")
    sized = halves.groupBy("side", "half").agg(F.count(F.lit(1)).alias("n"))

    # A half value and the size of its set travel as one number; at most two values share a variant.
    packed = F.shiftleft("half", 31).bitwiseOR(F.col("n"))
    variants = sized.select("side", packed.alias("packed"), "half", F.explode(F.expr(f"sequence(0, {HALF - 1})")).alias("bit"))
    rest = F.expr("half & ~shiftleft(1L, bit)")
    apart = variants.groupBy((F.shiftleft(rest, 6).bitwiseOR(F.col("bit") * 2 + F.col("side"))).alias("variant")).agg(
        F.min("packed").alias("x"), F.max("packed").alias("y")).where("x < y").select(
        F.col("variant").bitwiseAND(F.lit(1)).cast("int").alias("side"), "x", "y")
    alike = sized.where("n > 1").select("side", packed.alias("x"), packed.alias("y"))
    size = lambda c: F.expr(f"{c} & {(1 << 31) - 1}")
    pairs = apart.unionByName(alike).withColumn("crowded", F.greatest(size("x"), size("y")) > crowd)
    ends = pairs.select("*", F.explode(F.when(F.col("x") == F.col("y"), F.array(F.lit(0))).otherwise(
        F.array(F.lit(0), F.lit(1)))).alias("end")).withColumn(
        "half", F.shiftrightunsigned(F.when(F.col("end") == 0, F.col("x")).otherwise(F.col("y")), 31))

    # The other half's quarters, each with every bit left out in turn; one key for all where there is no crowd.
    other = F.when(F.col("side") == 0, F.shiftrightunsigned("fingerprint", HALF)).otherwise(low)
    quarters = F.array(other.bitwiseAND(F.lit((1 << QUARTER) - 1)), F.shiftright(other, QUARTER))
    keys = F.flatten(F.transform(quarters, lambda value, q: F.transform(F.sequence(F.lit(0), F.lit(QUARTER - 1)), lambda bit: (
        F.call_function("shiftleft", q * QUARTER + bit + 1, F.lit(QUARTER)).cast("bigint")
        + value.bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)))))))
    members = halves.join(materialise(ends, "half-pairs"), ["side", "half"]).select(
        "side", "x", "y", "end", "fingerprint",
        F.explode(F.when(F.col("crowded"), keys).otherwise(F.array(F.lit(0).cast("bigint")))).alias("key"))
    units = members.groupBy("side", "x", "y", "key").agg(
        F.collect_list(F.when(F.col("end") == 0, F.col("fingerprint"))).alias("a"),
        F.collect_list(F.when(F.col("end") == 1, F.col("fingerprint"))).alias("b"))
    alone = F.col("x") == F.col("y")
    some = F.when(alone, F.size("a") > 1).otherwise((F.size("a") > 0) & (F.size("b") > 0))
    return units.where(some).select("a", "b", alone.alias("same")).mapInArrow(_link_units(distance), "u bigint, v bigint")


def near_duplicates(prints: DataFrame, order: str, distance: int = 3) -> DataFrame:
    """Per distinct ``fingerprint``, the smallest ``order`` value reachable over links, as ``first``.

    ``prints`` has one row per document; equal fingerprints are reduced to one
    before anything is compared. Null ``order`` values lose to all others.
    """
    distinct = materialise(prints.groupBy("fingerprint").agg(F.min(order).alias("first")), "fingerprints")
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), distance))
    placed = materialise(distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "placed")
    firsts = materialise(placed.groupBy("root").agg(F.min("first").alias("smallest")), "firsts")
    return placed.select("fingerprint", "root").join(firsts, "root").select(
        "fingerprint", F.col("smallest").alias("first"))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 3,
                          distance: int = 3) -> DataFrame:
    """Fingerprint and group of every document: ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest identifier reachable over links. Null and
    blank texts have fingerprint 0 and are linked like any other; repeated
    rows are returned as often as they occur; documents without an identifier
    are grouped too, but never name a group that has one. No rows give none.
    """
    marked = materialise(with_fingerprints(docs, [doc_id], text, width).select(
        F.col(f"row.`{doc_id}`").alias("doc_id"), "fingerprint"), "simhash")
    groups = near_duplicates(marked, "doc_id", distance)
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("first").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 3,
                         distance: int = 3) -> DataFrame:
    """The documents with one row of each group of near-duplicates: that of the smallest identifier.

    All columns of ``docs`` are kept. Of rows that repeat the smallest
    identifier, one stays.
    """
    keyed = with_row_keys(docs, "_key")
    marked = materialise(with_fingerprints(keyed, [doc_id, "_key"], text, width).select(
        F.col(f"row.`{doc_id}`").alias("id"), "row._key", "fingerprint"), "simhash-rows")
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "_key")
    kept = near_duplicates(marked.select("fingerprint", order.alias("order")), "order", distance)
    return keyed.join(kept.select("first._key").distinct(), "_key", "left_semi").select(
        *[F.col(f"`{c}`") for c in docs.columns])
