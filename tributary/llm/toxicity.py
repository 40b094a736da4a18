"""Toxic passages by maximum-scoring segments.

Words get the log-odds of appearing in toxic rather than other labelled
documents, under a Dirichlet prior in proportion to the words' overall use.
Within a text every word adds its log-odds, which are negative for harmless
ones, less a small fixed amount that keeps chance from adding up. A linear
scan finds every maximal segment. How high
the best segment of a harmless text gets by chance follows an extreme-value
law in the text's length; segments are judged against that law, and the
result is calibrated to a probability on the labelled documents.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.llm.logistic import fit_logistic, sigmoid
from tributary.llm.passages import WORD_BYTES
from tributary.llm.shared import materialise, scan_texts

#: Labelled documents used for learning, at most.
SAMPLE_ROWS = 40_000
#: Weight of the prior against the counts, and how many standard errors a word's log-odds must be from zero to count.
PRIOR_SHARE = 0.1
CLEAR = 3.5
#: What every word takes away from a segment.
DRIFT = 0.25


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the extreme-value law (``rate``, ``log_k``) and the calibration weights."""

    scores: dict[bytes, float]
    rate: float = 1.0
    log_k: float = 0.0
    weights: tuple[float, ...] = (-3.0, 0.0, 0.0)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a sequence as (first, end, score), in linear time.

    Each segment found so far knows the nearest one before it that starts at a
    lower running sum. Only along these links can a later one join it, so no
    segment is passed over twice.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    places = np.flatnonzero(np.asarray(scores) > 0)
    found: list[tuple[int, int, float, float, int]] = []  # first, end, sum before, sum after, link
    for first, before, after in zip(places.tolist(), sums[places].tolist(), sums[places + 1].tolist()):
        end, j = first + 1, len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= after:
                break
            first, _, before, _, link = found[j]
            del found[j:]
            j = link
        found.append((first, end, before, after, j))
    return [(first, end, after - before) for first, end, before, after, _ in found]


def _segments(text: bytes, scores: dict[bytes, float]) -> tuple[int, list[tuple[int, int, float]]]:
    words = text.translate(WORD_BYTES).split()
    return len(words), maximal_segments(np.array([scores.get(word, 0.0) for word in words]) - DRIFT) if words else []


def _features(n_words: int, segments: list[tuple[int, int, float]], model: ToxicityModel) -> tuple[float, float]:
    """Surprise of the best segment, and of all significant ones together, against chance in a text this long."""
    chance = model.log_k + np.log(max(n_words, 1))
    surprise = [model.rate * s - chance for *_, s in segments]
    return float(np.clip(max(surprise, default=-chance), -20, 50)), float(np.log1p(sum(x for x in surprise if x > 0)))


def _word_counts(sample: DataFrame, words: frozenset[bytes] | None = None) -> DataFrame:
    """Per word: the number of toxic and of other texts that use it, as ``in_toxic`` and ``in_other``.

    With ``words`` only those are counted, once per different word before
    them, so that the copies of one text count as one.
    """
    import pyarrow as pa

    def uses(text: bytes) -> set[tuple[bytes, bytes]]:
        found = text.translate(WORD_BYTES).split()
        if words is None:
            return {(word, b"") for word in set(found)}
        return {(word, before) for before, word in zip([b"", *found], found) if word in words}

    def count(batches):
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for toxic, body in zip(batch.column("toxic").to_pylist(), batch.column("text")):
                seen[toxic].update(uses(body.as_py()))
            for toxic, found in seen.items():
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array(c, pa.binary()) for c in zip(*found)), pa.array([toxic] * len(found), pa.int32()),
                         pa.array(found.values(), pa.int64())], ["word", "before", "toxic", "n"])

    ready = sample.select("toxic", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    counts = ready.mapInArrow(count, "word binary, before binary, toxic int, n bigint")
    if words is not None:
        counts = counts.select("word", "before", "toxic").distinct().withColumn("n", F.lit(1))
    hit = lambda label: F.coalesce(F.sum(F.when(F.col("toxic") == label, F.col("n"))), F.lit(0))
    return counts.groupBy("word").agg(hit(1).alias("in_toxic"), hit(0).alias("in_other"))


def _clear_words(words: DataFrame, toxic: int, other: int) -> dict[bytes, float]:
    """Words whose log-odds of toxic against other use are clearly not zero, with their log-odds.

    ``toxic`` and ``other`` are the sums of all words' counts. The prior is
    Dirichlet, in proportion to each word's overall use. There are no more
    such words than the bounded sample has.
    """
    prior = F.lit(PRIOR_SHARE) * (F.col("in_toxic") + F.col("in_other"))
    whole = PRIOR_SHARE * (toxic + other)
    odds = lambda y, n: F.log((F.col(y) + prior) / (F.lit(n + whole) - F.col(y) - prior))
    delta = odds("in_toxic", toxic) - odds("in_other", other)
    clear = delta / F.sqrt(1 / (F.col("in_toxic") + prior) + 1 / (F.col("in_other") + prior))
    found = words.select("word", delta.alias("delta"), clear.alias("clear")).where(F.abs("clear") >= CLEAR)
    return {bytes(r["word"]): r["delta"] for r in found.select("word", "delta").toLocalIterator()}


def learn_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   usable: Column | None = None, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from the documents that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks.

    ``usable`` is a condition on ``doc_id`` that labels must meet to be read.
    At most about ``sample_rows`` labelled documents are used, chosen by a hash
    of their identifier. Without labels of both kinds every text scores alike.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    known = (known.where(usable) if usable is not None else known).dropDuplicates(["doc_id"])
    rows = known.count()
    if rows > sample_rows:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * sample_rows / rows))
    # The sampled labels are few by their bound, so the texts need not be shuffled to meet them.
    sample = materialise(docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text")).join(
        F.broadcast(known), "doc_id").select("toxic", "text"), "toxicity-sample")

    words = materialise(_word_counts(sample), "toxicity-words")
    n1, n0 = words.agg(F.sum("in_toxic"), F.sum("in_other")).first()
    if not n1 or not n0:
        return ToxicityModel({})
    scores = _clear_words(_word_counts(sample, frozenset(_clear_words(words, n1, n0))), n1, n0)

    # Best segments of the sample: one small row per document.
    fields = T.StructType([T.StructField("n_words", T.LongType()), T.StructField(
        "segments", T.ArrayType(T.DoubleType()))])

    def make_task():
        def run(texts):
            found = [_segments(t, scores) for t in texts]
            return {"n_words": [n for n, _ in found], "segments": [[s for *_, s in x] for _, x in found]}
        return run

    seen = scan_texts(sample, ["toxic"], "text", make_task, fields).select("row.toxic", "n_words", "segments").collect()
    best = np.array([max(r["segments"], default=0.0) for r in seen])
    length = np.log(np.array([max(r["n_words"], 1) for r in seen], float))
    toxic = np.array([r["toxic"] for r in seen])
    rate, log_k = _extreme_value_law(best[toxic == 0], length[toxic == 0])
    model = ToxicityModel(scores, rate, log_k)
    features = np.array([_features(r["n_words"], [(0, 0, s) for s in r["segments"]], model) for r in seen])
    return ToxicityModel(scores, rate, log_k, tuple(fit_logistic(features, toxic).tolist()))


def _extreme_value_law(best: np.ndarray, length: np.ndarray) -> tuple[float, float]:
    """Fit P(best >= s) = 1 - exp(-K n exp(-rate s)) by the moments of the harmless texts' best segments."""
    spread = max(float(best.std()), 0.25)
    rate = float(np.pi / np.sqrt(6) / spread)
    return rate, float(rate * best.mean() - np.euler_gamma - length.mean())


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``score`` (probability of being toxic), and its significant ``passages``.

    A passage is a range of words with its segment score. Null and empty
    texts, having no segment, get the score of a harmless text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make_task():
        model = shared.value
        weights = np.array(model.weights)

        def run(texts):
            made = {"score": [], "passages": []}
            for text in texts:
                n, found = _segments(text, model.scores)
                x = _features(n, found, model)
                made["score"].append(float(sigmoid(weights[0] + weights[1] * x[0] + weights[2] * x[1])))
                floor = (model.log_k + np.log(max(n, 1))) / model.rate
                made["passages"].append([{"first": a, "end": b, "score": s} for a, b, s in found if s > floor])
            return made

        return run

    passage = T.StructType([T.StructField("first", T.LongType()), T.StructField("end", T.LongType()),
                            T.StructField("score", T.DoubleType())])
    fields = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("passages", T.ArrayType(passage))])
    return scan_texts(docs, [doc_id], text, make_task, fields).select(
        F.col(f"row.`{doc_id}`").alias("doc_id"), "score", "passages")
