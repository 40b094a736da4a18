"""Exact duplicates by sorting contents.

Texts without their white space are range-partitioned at sampled splitters and
sorted by their first 32 bytes and then by their SHA-256 digest, which places
equal texts side by side. The digest stands in for the bytes after the 32nd
because the sampled splitters travel to the driver and must stay short. Each
row is compared in full with the row before it; where they differ a new run begins. Identifiers break
ties in the splitters, so a text with very many copies spreads over several
partitions, and the runs at partition edges are joined afterwards by comparing
the edge texts.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.shared import materialise, ship_package

SPACES = " \t\n\x0b\x0c\r"


def _mark_runs(batches):
    """Number the runs of equal neighbours in a sorted partition; keep its first text and its last."""
    last, run, schema = None, -1, None
    for batch in batches:
        if not batch.num_rows:
            continue
        body = batch.column("body")
        first = body[0].as_py()
        fresh = [last is None or first != last, *pc.not_equal(body.slice(1), body.slice(0, len(body) - 1)).to_pylist()]
        runs = pc.add(pc.cumulative_sum(pa.array(fresh).cast(pa.int64())), run)
        edge = pa.array([first if last is None else None, *[None] * (len(body) - 1)], pa.binary())
        own = [batch.column(c) for c in ("doc_id", "length", "text_sha256", "part")]
        made = pa.RecordBatch.from_arrays([*own, runs, edge], ["doc_id", "length", "text_sha256", "part", "run", "edge"])
        last, run, schema, part = body[-1].as_py(), runs[-1].as_py(), made.schema, own[3][0].as_py()
        yield made
    if schema is not None:  # a row without a length carries the last text
        yield pa.RecordBatch.from_pylist([{"part": part, "run": run, "edge": last}], schema)


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group of every document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical without their white space. Of each
    group the row with the longest original text stays, then the one with the
    smallest identifier. Null texts are empty; a null identifier loses to all
    others; of rows that repeat the identifier to keep, all are marked kept.
    """
    ship_package(docs.sparkSession)
    body = F.translate(F.coalesce(F.col(f"`{text}`"), F.lit("")), SPACES, "")
    ready = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), body.cast("binary").alias("body"),
                        F.coalesce(F.length(F.col(f"`{text}`")), F.lit(0)).alias("length"))
    # Splitters travel to the driver, so they hold the first bytes of a text and its digest, not all of it.
    hashed = ready.withColumn("text_sha256", F.sha2("body", 256))
    ordered = hashed.orderBy(F.substring("body", 1, 32), "text_sha256", F.xxhash64("doc_id"), "doc_id").select(
        "doc_id", "length", "text_sha256", F.spark_partition_id().alias("part"), "body")
    id_type = ready.schema["doc_id"].dataType.simpleString()
    runs = materialise(ordered.mapInArrow(
        _mark_runs, f"doc_id {id_type}, length int, text_sha256 string, part int, run bigint, edge binary"), "runs")

    # One row per partition: does its first text continue the run that ends the partition before? Digests tell which
    # edges to look at; their texts are then compared in full.
    is_last = F.col("length").isNull()
    texts = runs.where("edge is not null").select("part", is_last.alias("last"), "run", "edge", F.sha2("edge", 256).alias("digest"))
    edges = texts.groupBy("part").agg(
        F.max(F.when(~F.col("last"), F.col("digest"))).alias("first_digest"),
        F.max(F.when(F.col("last"), F.col("digest"))).alias("last_digest"),
        F.max(F.when(F.col("last"), F.col("run"))).alias("last_run"))
    along = Window.orderBy("part")
    near = edges.select("part", "last_run", F.when(F.col("first_digest") == F.lag("last_digest").over(along),
                                                   F.lag("part").over(along)).alias("previous"))
    ends = texts.where("last").select(F.col("part").alias("previous"), F.col("edge").alias("end"))
    equal = near.where("previous is not null").join(texts.where("not last").select("part", "edge"), "part").join(
        ends, "previous").where(F.col("edge") == F.col("end")).select("part", F.lit(True).alias("goes_on"))
    joined = near.join(equal, "part", "left").select("part", "last_run", F.coalesce("goes_on", F.lit(False)).alias("goes_on"))
    # The run at an edge takes its name from the last partition in which it began.
    begins = F.when((F.col("last_run") > 0) | ~F.col("goes_on"), F.struct(F.col("part").alias("p"), F.col("last_run").alias("r")))
    heads = joined.select("part", "goes_on", F.last(begins, ignorenulls=True).over(
        along.rowsBetween(Window.unboundedPreceding, -1)).alias("head")).where("goes_on").select(
        F.col("part").alias("part"), F.lit(0).cast("bigint").alias("run"), "head")

    rows = runs.where("length is not null").join(F.broadcast(heads), ["part", "run"], "left").select(
        "doc_id", "length", "text_sha256", F.coalesce("head.p", "part").alias("p"), F.coalesce("head.r", "run").alias("r"))
    best = F.min(F.struct((-F.col("length")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id")))
    # Stored first, so that Spark can split the join of a text with very many copies.
    groups = materialise(rows.groupBy("p", "r").agg(F.count(F.lit(1)).alias("group_size"), best.alias("best")), "text-groups")
    return rows.join(groups, ["p", "r"]).select(
        "doc_id", F.col("best.id").alias("keep_id"), "group_size",
        F.col("doc_id").eqNullSafe(F.col("best.id")).alias("kept"), "text_sha256")
