"""Near-duplicate documents: those whose sets of word shingles have a Jaccard similarity of at least 0.8.

Every set gets a similarity sketch, cut into bands; sets that agree in a whole
band may be similar. A pair at exactly 0.8 shares none of the 48 bands of six
coordinates once in two million cases, and more similar pairs far more rarely.

Whether candidates are similar is decided on their full sets, without looking
at all pairs of a crowd. Each set is first compared with one pivot per band it
shares. Where that joins all sets of a band in one group, which it does for
copies of one text, the band is done. In the others, sets of different groups
are compared: pair by pair in small bands, in blocks of bounded size in large ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.llm.components import connected_components
from tributary.llm.shared import WordMemory, materialise, scan_texts, ship_package, with_row_keys
from tributary.llm.sketches import band_keys, fast_sketches, scramble

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
BANDS, BAND_ROWS = 48, 6
#: Sets under one band up to which they are compared pair by pair, and shingles that a block of a larger one holds.
SMALL_BAND = 32
BLOCK_SHINGLES = 1 << 18


def shingle_set(text: bytes, word_hash: WordMemory, width: int) -> np.ndarray:
    """The distinct runs of ``width`` words as sorted 64-bit hashes; a shorter text is one run, one without words none."""
    words = text.translate(LOWER).split()
    hashes = np.fromiter(map(word_hash.__getitem__, words), np.uint64, len(words))
    runs = len(words) - min(width, len(words)) + 1 if words else 0
    keys = np.zeros(runs, np.uint64)
    for i in range(min(width, len(words))):
        keys = scramble(keys * np.uint64(0x9E3779B97F4A7C15) ^ hashes[i:i + runs])
    return np.unique(keys)


def shingler(width: int):
    """A function from texts to their shingle sets, which remembers the hashes of words."""
    import xxhash

    memory = WordMemory(xxhash.xxh64_intdigest)
    return lambda texts: [shingle_set(t, memory, width) for t in texts]


def sketch_texts(docs: DataFrame, keep: list[str], text: str, width: int) -> DataFrame:
    """``row`` (struct of ``keep``), ``n_shingles``, and a ``digest`` and the ``bands`` of each set that is not empty."""

    def make_task():
        shingle = shingler(width)

        def run(texts: list[bytes]) -> dict[str, list]:
            sets = shingle(texts)
            full = [s for s in sets if len(s)]
            keys = iter(band_keys(fast_sketches(full, BANDS * BAND_ROWS), BANDS)) if full else iter(())
            return {"n_shingles": [len(s) for s in sets],
                    "digest": [hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets],
                    "bands": [next(keys) if len(s) else None for s in sets]}

        return run

    fields = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("digest", T.BinaryType()),
                           T.StructField("bands", T.ArrayType(T.LongType()))])
    return scan_texts(docs, keep, text, make_task, fields)


def full_sets(docs: DataFrame, node: str, text: str, width: int) -> DataFrame:
    """The shingle set of every document as ``node, items``."""

    def make_task():
        shingle = shingler(width)
        return lambda texts: {"items": [s.view(np.int64) for s in shingle(texts)]}

    return scan_texts(docs, [node], text, make_task, T.StructType([T.StructField("items", T.ArrayType(T.LongType()))])).select(
        F.col(f"row.`{node}`").alias("node"), "items")


def shared_bands(nodes: DataFrame) -> DataFrame:
    """Sets that agree in a band with another: ``band, node, n``, with the band's ``crowd``, ``shingles`` and ``pivot``.

    ``nodes`` has a row per different set.
    """
    bands = nodes.select("node", "n", F.explode("bands").alias("band"))
    # The pivot is the same set in most bands that the same sets share, which leaves fewer pairs.
    first = F.min(F.struct(F.xxhash64("node").alias("draw"), "node", "n")).alias("first")
    crowds = bands.groupBy("band").agg(F.count(F.lit(1)).alias("crowd"), F.sum("n").alias("shingles"), first).where("crowd > 1")
    return bands.join(materialise(crowds, "bands"), "band").select(
        "band", "node", "n", "crowd", "shingles", F.col("first.node").alias("pivot"), F.col("first.n").alias("pivot_n"))


def similar(a: str, b: str, percent: int) -> Column:
    """Whether two sizes allow sets of the wanted similarity."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` (``u``, ``v``) whose full sets are similar. ``sets`` holds each ``node`` with its ``items``."""
    named = lambda name: sets.select(F.col("node").alias(name), F.col("items").alias(f"{name}_items"))
    both = F.size(F.array_intersect("u_items", "v_items"))
    either = F.size("u_items") + F.size("v_items") - both
    return pairs.join(named("u"), "u").join(named("v"), "v").where(both * 100 >= either * percent).select("u", "v")


def similar_in_block(items: list[np.ndarray], groups: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Positions of similar sets that join different ``groups``; as few pairs as connect all that such pairs would."""
    sizes = np.array([len(s) for s in items])
    values, column, uses = np.unique(np.concatenate(items), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(items)), sizes)
    # Only shingles in several sets add to an intersection. They are taken in slices, each a small matrix.
    places = np.cumsum(uses > 1) - 1
    common = uses[column] > 1
    row, column = row[common], places[column[common]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(items), len(items)), np.float32)
    for start in range(0, int(places[-1]) + 1, 2048):
        low, high = np.searchsorted(column, [start, start + 2048])
        held = np.zeros((len(items), 2048), np.float32)
        held[row[low:high], column[low:high] - start] = 1
        both += held @ held.T
    near = 100 * both >= percent * (sizes[:, None] + sizes - both)
    found, group = [], groups.copy()
    for i, j in np.argwhere(np.triu(near & (groups[:, None] != groups))):
        if group[i] != group[j]:
            group[group == group[j]] = group[i]
            found.append((int(i), int(j)))
    return found


def links_in_blocks(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between sets of different groups in large bands. ``members`` holds ``band, node, root, shingles``."""
    ship_package(members.sparkSession)
    blocks = F.ceil(F.col("shingles") / BLOCK_SHINGLES).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # Every two blocks of a band meet once; a band of one block is compared with itself.
    units = members.withColumn("blocks", blocks).withColumn("own", own).select("band", "node", "root", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least(other, "own").alias("i"), F.greatest(other, "own").alias("j")))).alias("unit"))
    gathered = units.join(sets, "node").groupBy("band", "unit").agg(
        F.collect_list("node").alias("nodes"), F.collect_list("root").alias("roots"), F.collect_list("items").alias("items"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for nodes, roots, items in zip(*(batch.column(c) for c in ("nodes", "roots", "items"))):
                nodes = np.asarray(nodes.values)
                arrays = [np.asarray(s.values) for s in items.values]
                found = np.array(similar_in_block(arrays, np.asarray(roots.values), percent), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(nodes[found[:, 0]]), pa.array(nodes[found[:, 1]])], ["u", "v"])

    return gathered.select("nodes", "roots", "items").mapInArrow(run, "u bigint, v bigint")


def set_links(nodes: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int = 80) -> DataFrame:
    """Links (``u``, ``v``) that connect all similar sets.

    ``nodes`` has a row per different set, with its size ``n`` and ``bands``;
    ``sets_of`` returns ``node, items`` for those of its argument.
    """
    members = materialise(shared_bands(nodes), "band-members")
    sets = materialise(sets_of(members.select("node").distinct()), "shingle-sets")
    stars = members.where(F.col("node") != F.col("pivot")).where(similar("n", "pivot_n", percent)).select(
        F.col("pivot").alias("u"), F.col("node").alias("v")).distinct()
    links = materialise(confirmed(stars, sets, percent), "pivot-links")

    roots = connected_components(links)
    grouped = materialise(members.join(roots, "node", "left").select(
        "band", "node", "n", "crowd", "shingles", F.coalesce("root", "node").alias("root")), "band-groups")
    parted = materialise(grouped.groupBy("band").agg(F.min("root").alias("a"), F.max("root").alias("b")).where(
        "a < b").select("band"), "parted-bands")
    left = grouped.join(parted, "band", "left_semi")

    small = left.where(F.col("crowd") <= SMALL_BAND).groupBy("band").agg(
        F.array_sort(F.collect_list(F.struct("node", "root", "n"))).alias("all"))
    pairs = small.select("all", F.explode("all").alias("x")).select("x", F.explode(F.filter(
        "all", lambda y: (y["node"] > F.col("x.node")) & (y["root"] != F.col("x.root")))).alias("y"))
    pairs = pairs.where(similar("x.n", "y.n", percent)).select(
        F.col("x.node").alias("u"), F.col("y.node").alias("v")).distinct()
    large = left.where(F.col("crowd") > SMALL_BAND)
    return links.unionByName(confirmed(pairs, sets, percent)).unionByName(links_in_blocks(large, sets, percent))


def near_duplicate_sets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 4,
                        percent: int = 80) -> DataFrame:
    """Group of every document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when the shingles they share make up at least
    ``percent`` (80 to 100) of those that either has. ``component_id`` is the
    smallest identifier reachable over links, and ``kept`` marks the document
    that bears it. Letters A to Z count as small ones.

    Texts without words (null, empty or blank) are linked with nothing; texts
    of fewer than ``width`` words form one shingle. Repeated rows are returned
    each, and all kept if their identifier is. Documents without an identifier
    never name a group that has one.
    """
    if not 80 <= percent <= 100:
        raise ValueError("the bands find similarities of 80 to 100 percent")
    keyed = with_row_keys(docs, "_key")
    marked = materialise(sketch_texts(keyed, [doc_id, "_key"], text, width).select(
        F.col(f"row.`{doc_id}`").alias("doc_id"), "row._key", "n_shingles", "digest", "bands",
        F.monotonically_increasing_id().alias("at")), "sketches")
    # Equal sets are one node, named after one of the rows that have it.
    nodes = materialise(marked.where("digest is not null").groupBy("digest").agg(
        F.min(F.struct("at", "_key")).alias("row"), F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"),
        F.first("n_shingles").alias("n"), F.first("bands").alias("bands")).select(
        F.col("row.at").alias("node"), "row._key", "digest", "first", "copies", "n", "bands"), "sets")

    def sets_of(wanted: DataFrame) -> DataFrame:
        rows = nodes.select("node", "_key").join(wanted, "node", "left_semi")
        return full_sets(keyed.select("_key", F.col(f"`{text}`").alias("text")).join(rows, "_key"), "node", "text", width)

    roots = connected_components(set_links(nodes.select("node", "n", "bands"), sets_of, percent))
    placed = nodes.select("node", "digest", "first", "copies").join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    # Only copies and linked documents can belong to another one.
    groups = materialise(placed.join(smallest, "root").where("copies > 1 or not component_id <=> first").select(
        "digest", "component_id"), "groups")
    return marked.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
