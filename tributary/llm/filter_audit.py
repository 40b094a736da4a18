"""How filters interact: what each removes in every order they could be applied in.

A document either survives a set of filters or not, so its whole fate fits in
one 32-bit word with a bit for each subset of the five filters. Counting the
ones at every bit position, per part of the corpus, says how many documents
survive each subset. What a filter removes after others, removes alone or
shares with them are differences of these counts, for all orders at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.llm.shared import materialise, scan_texts

#: The filters, by the bit each has in a set of filters: too short, repetitive, shouting, symbols, repeated text.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
CAPITALS, SYMBOLS = bytes(range(65, 91)), b"#$%&*|"
INNER_BYTES = bytes(range(0x80, 0xC0))  # UTF-8 bytes that do not begin a character
SUBSETS = 1 << len(FILTERS)


def failed_filters(text: bytes) -> int:
    """The set of filters A to D that a text fails."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    size = len(text.translate(None, INNER_BYTES))
    return ((len(words) < MIN_WORDS) | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MAX_CAPITALS_PERCENT * size) << 2 | (len(text.translate(None, SYMBOLS)) < len(text)) << 3)


def survival_words() -> np.ndarray:
    """For each set of failed filters, the word whose bit s is set if a document survives the filters in subset s."""
    return np.array([sum(1 << s for s in range(SUBSETS) if not s & failed) for failed in range(SUBSETS)], np.uint32)


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many 32-bit words have each bit set.

    Full adders turn three words of one weight into one of that weight and a
    carry of twice the weight, for all 32 positions at once, until at most two
    words are left per weight; only those are taken apart.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            half = a ^ b
            carries.append((a & b) | (half & c))
            words = np.concatenate([half ^ c, words[3 * third:]])
        counts += weight * ((words[:, None] >> np.arange(32, dtype=np.uint32)) & 1).sum(0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def _judge(texts: list[bytes]) -> dict[str, list]:
    return {"failed": [failed_filters(t) for t in texts], "digest": [hashlib.sha256(t).digest() for t in texts]}


def _count_survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Survivors of every subset per batch, part and labels, where there are any."""
    table = survival_words()
    for batch in batches:
        parts = batch.column("part").dictionary_encode()
        group = 4 * np.asarray(parts.indices, np.int64) + np.asarray(batch.column("labels"))
        order = np.argsort(group, kind="stable")
        words = table[np.asarray(batch.column("failed"))[order]]
        found, starts = np.unique(group[order], return_index=True)
        if not len(found):
            continue
        counts = np.array([positional_popcount(w) for w in np.split(words, starts[1:])])
        which, subset = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [parts.dictionary.take(pa.array(found[which] // 4)), pa.array(found[which] % 4, pa.int32()),
             pa.array(subset, pa.int32()), pa.array(counts[which, subset])], ["part", "labels", "subset", "n"])


def survivors(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
              source: str = "source") -> DataFrame:
    """How many documents survive each subset of filters: ``part, subset, documents, good, toxic``.

    ``good`` and ``toxic`` count the documents that ``labels`` (``doc_id``,
    ``quality``, ``toxic``) marks 1. Subsets without survivors have no row.
    """
    judged = materialise(scan_texts(docs, [doc_id, source], text, lambda: _judge, T.StructType([
        T.StructField("failed", T.IntegerType()), T.StructField("digest", T.BinaryType())])).select(
        F.col(f"row.`{doc_id}`").alias("doc_id"),
        F.coalesce(F.col(f"row.`{source}`").cast("string"), F.lit("")).alias("part"), "failed", "digest"), "judged")
    # Only texts that occur more than once can fail for repetition.
    repeated = materialise(judged.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where(
        "n > 1").select("digest", "first"), "repeated")
    mark = lambda name, bit: F.max(F.when(F.col(name) == 1, bit).otherwise(0))
    marks = labels.where("quality = 1 or toxic = 1").groupBy(F.col("doc_id").alias("doc_id")).agg(
        (mark("quality", 1) + mark("toxic", 2)).alias("labels"))
    late = F.when(F.col("doc_id") > F.col("first"), 1 << FILTERS.index("E")).otherwise(0)
    fates = judged.join(repeated, "digest", "left").select(
        "doc_id", "part", (F.col("failed") + late).alias("failed")).join(marks, "doc_id", "left").select(
        "part", F.coalesce("labels", F.lit(0)).alias("labels"), "failed")
    counts = fates.mapInArrow(_count_survivors, "part string, labels int, subset int, n bigint")
    marked = lambda bit: F.coalesce(F.sum(F.when(F.col("labels").bitwiseAND(bit) > 0, F.col("n"))), F.lit(0))
    return counts.groupBy("part", "subset").agg(
        F.sum("n").alias("documents"), marked(1).alias("good"), marked(2).alias("toxic"))


def all_steps() -> Column:
    """Every step of every order of the filters: order, step, its filter as a set (``own``), and those ``before`` it."""
    bit = lambda letters: sum(1 << FILTERS.index(f) for f in letters)
    steps = [("".join(order), k + 1, bit(order[k]), bit(order[:k]))
             for order in permutations(FILTERS) for k in range(len(FILTERS))]
    order, step, own, before = (F.lit(list(column)) for column in zip(*steps))
    return F.arrays_zip(order.alias("filter_order"), step.alias("step"), own.alias("own"), before.alias("before"))


def filter_interactions(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        source: str = "source") -> DataFrame:
    """A row per part of the corpus, order of the filters and step in it.

    The step's filter is the letter at its place in ``filter_order``:

    * A: fewer than 200 words, B: under half of the words distinct, C: over 2 %
      capitals A to Z, D: one of ``#$%&*|``, E: the same text under a smaller
      identifier anywhere in the table.

    Counts of documents: ``kept`` after the step, ``removed`` in it,
    ``redundant`` (fail the filter, but were removed before), ``unique_fails``
    (fail only this filter), ``good_lost`` and ``toxic_lost`` (removed here and
    labelled so), ``shapley`` (removed by the filter, summed over all orders).

    ``part`` is the source, empty for null. Null texts are empty; repeated rows
    count each, and are no repetition of each other; rows without an
    identifier never fail E. No documents give no rows.
    """
    kinds = F.struct("documents", "good", "toxic")
    parts = survivors(docs, labels, doc_id, text, source).groupBy("part").agg(
        F.map_from_entries(F.collect_list(F.struct("subset", kinds))).alias("left"))
    steps = parts.select("part", "left", F.inline(all_steps()))
    left = lambda subset, kind="documents": F.coalesce(F.try_element_at("left", subset)[kind], F.lit(0).cast("bigint"))
    own, before, every = F.col("own"), F.col("before"), F.lit(SUBSETS - 1)
    lost = lambda kind: left(before, kind) - left(before + own, kind)
    removed = lost("documents")
    return steps.select(
        "part", "filter_order", "step", "own", left(before + own).alias("kept"), removed.alias("removed"),
        (left(F.lit(0)) - left(own) - removed).alias("redundant"), (left(every - own) - left(every)).alias("unique_fails"),
        lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost")).select(
        "*", F.sum("removed").over(Window.partitionBy("part", "own")).alias("shapley")).drop("own")
