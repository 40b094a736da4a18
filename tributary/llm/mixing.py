"""Mixing sources to target weights with proportionate-fair (Pfair) scheduling.

A source's rows are cut into blocks. With target weight w, its block number j
is released at slot floor(j / w) and due by slot ceil((j + 1) / w); giving each
slot to the released block with the earliest deadline keeps every source
within one block of its target share at every point of the sequence.

The weights are used as they are given, as exact fractions, so no error builds
up however long the sequence gets. How many blocks of each source went before
is all that the order of the following slots depends on. The driver walks
through the sequence once, a step per block, and notes these counts every
``SPAN`` slots; tasks then lay out the spans side by side. Blocks grow with the
table, so that there are never more than some ``MOST_BLOCKS`` to step over.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.shared import number_rows, ship_package, with_row_keys

SPAN = 16_384
#: Rows of a block, at least, and blocks that a table is cut into, at most (beside one more per source).
BLOCK_ROWS = 16
MOST_BLOCKS = 20_000_000


def whole_weights(weights: Sequence[float]) -> list[int]:
    """Whole numbers in exactly the proportions of ``weights``."""
    exact = [Fraction(w) for w in weights]
    scale = math.lcm(*[w.denominator for w in exact])
    return [int(w * scale) for w in exact]


def rows_per_block(rows: int, most_blocks: int = MOST_BLOCKS) -> int:
    """Rows of a block for a table of so many rows: a block is a 20-millionth of a very large one."""
    return max(BLOCK_ROWS, -(-rows // most_blocks))


def slots_in_order(weights: Sequence[int], done: Sequence[int]) -> Iterator[int]:
    """Earliest deadline first without end: the source of each slot, after ``done`` blocks of each source."""
    total, done = sum(weights), list(done)
    released = [(n * total // w, i) for i, (n, w) in enumerate(zip(done, weights))]
    heapq.heapify(released)
    waiting: list[tuple[int, int]] = []
    slot = sum(done)
    while True:
        while released and released[0][0] <= slot:
            i = heapq.heappop(released)[1]
            heapq.heappush(waiting, (-(-(done[i] + 1) * total // weights[i]), i))
        i = heapq.heappop(waiting)[1]
        yield i
        done[i] += 1
        heapq.heappush(released, (done[i] * total // weights[i], i))
        slot += 1


def walk(weights: Sequence[int], blocks: Sequence[int], span: int = SPAN) -> tuple[list[list[int]], list[int]]:
    """Blocks done of each source at the start of every span, and at the end, when each source had all its ``blocks``."""
    done, unread, starts = [0] * len(blocks), len(blocks), []
    for slot, i in enumerate(slots_in_order(weights, done)):
        if slot % span == 0:
            starts.append(done.copy())
        done[i] += 1
        unread -= done[i] == blocks[i]
        if not unread:
            return starts, done


def tempered_weights(docs: DataFrame, source: str = "source", power: float = 0.7) -> dict[str, float]:
    """Target weights in proportion to each source's rows to the given power, which lifts small sources."""
    named = docs.groupBy(F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source")).count()
    return {r["source"]: r["count"] ** power for r in named.toLocalIterator()}


def _lay_out(spark, weights: list[int], starts: list[list[int]], length: int, span: int) -> DataFrame:
    """The slot of every block: ``source_no, nth, slot``."""
    ship_package(spark)

    def run(batches):
        for batch in batches:
            for first, done in zip(batch.column("first").to_pylist(), batch.column("done").to_pylist()):
                sources, nth = [], []
                for i in islice(slots_in_order(weights, done), min(span, length - first)):
                    sources.append(i)
                    nth.append(done[i])
                    done[i] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(sources, pa.int32()), pa.array(nth, pa.int64()),
                     pa.array(range(first, first + len(nth)), pa.int64())], ["source_no", "nth", "slot"])

    spans = spark.createDataFrame([(k * span, done) for k, done in enumerate(starts)], "first bigint, done array<bigint>")
    return spans.mapInArrow(run, "source_no int, nth bigint, slot bigint")


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, doc_id: str = "doc_id",
                source: str = "source", block_rows: int | None = None, span: int = SPAN) -> DataFrame:
    """The documents in an order, and as often, as the target weights ask.

    Returns the columns of ``docs`` as the struct ``row`` and, beside it,
    ``slot`` (the block's place in the mixed sequence), ``source_block``,
    ``epoch`` (0 for the first reading of a source) and ``place`` (the row's
    place in its block).

    The sequence ends when every source was read in full at least once, so no
    document is left out; sources too small for their share are read again
    from their first block, and the last blocks of a source may end early.
    ``weights`` maps sources to any positive numbers; by default they are
    tempered by size. ``block_rows`` is by default ``rows_per_block`` of the
    table. A null source counts as the empty name. Every source in
    the table needs a weight; names without rows are ignored.
    """
    spark = docs.sparkSession
    keyed = with_row_keys(docs, "_key")
    named = keyed.select("_key", F.coalesce(F.col(f"`{source}`").cast("string"), F.lit("")).alias("source_name"),
                         F.xxhash64(F.col(f"`{doc_id}`")).alias("_mixed"))
    # Within a source the order is a hash of the identifier, so blocks are alike; repeated rows stay adjacent.
    ranked = number_rows(named, ["source_name"], ["_mixed"], "rank")
    sizes = {r["source_name"]: r["n"] for r in ranked.groupBy("source_name").agg(
        (F.max("rank") + 1).alias("n")).toLocalIterator()}
    if not sizes:
        weights = {}
    elif weights is None:
        weights = tempered_weights(ranked, "source_name")
    if missing := [s for s in sizes if not weights.get(s, 0) > 0]:
        raise ValueError(f"no positive weight for {len(missing)} sources, such as {missing[0]!r}")
    names = sorted(sizes)
    block_rows = block_rows or rows_per_block(sum(sizes.values()))
    blocks = [-(-sizes[s] // block_rows) for s in names]
    shares = whole_weights([weights[s] for s in names])
    starts, n_slots = walk(shares, blocks, span) if names else ([], [])

    plan = spark.createDataFrame([(s, i, blocks[i], n_slots[i]) for i, s in enumerate(names)],
                                 "source_name string, source_no int, n_blocks bigint, n_slots bigint")
    # Readings of a block are n_blocks apart, up to the last slot that its source has.
    read = ranked.withColumn("source_block", F.expr(f"rank div {block_rows}")).join(
        F.broadcast(plan), "source_name").withColumn("epoch", F.explode(F.expr(
            "sequence(0L, (n_slots - 1 - source_block) div n_blocks)")))
    read = read.withColumn("nth", F.col("source_block") + F.col("epoch") * F.col("n_blocks"))
    placed = read.join(_lay_out(spark, shares, starts, sum(n_slots), span), ["source_no", "nth"]).select(
        "_key", "slot", "source_block", F.col("epoch").cast("int").alias("epoch"),
        F.expr(f"rank % {block_rows}").cast("int").alias("place"))
    rows = keyed.select("_key", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.join(placed, "_key").select("row", "slot", "source_block", "epoch", "place")
