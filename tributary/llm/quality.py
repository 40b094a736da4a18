"""Document quality by co-training two classifiers.

One classifier sees what a text says (its words and characters), the other
what is known about the page around it (language, source, length, line
layout). Each round both score all unlabelled documents, and each learns from
those that the other is surest of. Both are then calibrated on labelled
documents that neither was trained on, and combined.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.llm.logistic import fit_logistic, sigmoid
from tributary.llm.shared import materialise, scan_texts

#: Labelled documents used for learning, at most.
LABELLED_ROWS = 12_000
#: Documents that each classifier hands to the other per round and label, at most, and how sure it has to be of them.
PICKED_ROWS = 500
SURE = 0.95
ROUNDS = 4
#: Hashed features for languages and sources, and for the words of a text.
BUCKETS = 16
WORD_BUCKETS = 256
UPPER, DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
LETTERS = bytes([*range(65, 91), *range(97, 123), *range(128, 256)])
MARKS = b".,;:?'\"()-"
SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = bytes(b for b in range(33, 127) if b not in LETTERS + DIGITS + MARKS)


def content_features(text: bytes) -> tuple[list[float], list[int]]:
    """Shares of words and characters that tell prose from lists, shouting, symbols and repetition; buckets of its words."""
    words = text.split()
    n, size = max(len(words), 1), max(len(text), 1)
    share = lambda kind: (len(text) - len(text.translate(None, kind))) / size
    different = set(words)
    distinct = len(different)
    buckets = sorted({zlib.crc32(word.lower()) % WORD_BUCKETS for word in different})
    # Longer texts repeat more words; the expected number of distinct ones grows like a power of the length.
    return [np.log(max(distinct, 1)) / np.log(n + 1.0), distinct / n, share(UPPER), share(DIGITS), share(SYMBOLS),
            share(MARKS), share(SPACES), min(size / n, 50.0) / 10, float(share(SYMBOLS) > 0.02), float(share(UPPER) > 0.3)], buckets


def content_matrix(shares: list[list[float]], buckets: list[list[int]]) -> np.ndarray:
    """Features of the text view: a row per document, with its words as a unit vector over the buckets."""
    words = np.zeros((len(buckets), WORD_BUCKETS))
    sizes = np.array([len(b) for b in buckets], int)
    filled = np.fromiter((i for b in buckets for i in b), int, sizes.sum())
    words[np.repeat(np.arange(len(buckets)), sizes), filled] = np.repeat(1 / np.sqrt(np.maximum(sizes, 1)), sizes)
    return np.hstack([np.array(shares, float).reshape(len(buckets), -1), words])


def page_features(text: bytes, lang: str | None, source: str | None) -> list[float]:
    """Length and line layout, and the language and source hashed into buckets."""
    lines = text.count(b"\n") + 1
    made = [np.log1p(len(text)) / 10, np.log1p(lines) / 5, np.log1p(len(text) / lines) / 5]
    for name in (f"lang {lang}", f"source {source}"):
        bucket = zlib.crc32(name.encode()) % BUCKETS
        made += [float(i == bucket) for i in range(BUCKETS)]
    return made


@dataclass(frozen=True)
class QualityModel:
    """Weights of both views and of their calibrated combination."""

    content: np.ndarray
    page: np.ndarray
    combined: np.ndarray

    def score(self, content: np.ndarray, page: np.ndarray) -> np.ndarray:
        """Probability of good quality for rows of features."""
        views = np.column_stack([margin(content, self.content), margin(page, self.page)])
        return sigmoid(margin(views, self.combined))


def margin(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Log-odds of a linear classifier, bounded so that no view can outweigh the other without limit."""
    return np.clip(weights[0] + features @ weights[1:], -12, 12)


#: Features as they are stored per document.
FEATURES = ("shares", "buckets", "page")


def document_features(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, lang: str, source: str) -> DataFrame:
    """Features of every document that has words, with its ``label`` (null if it has none) and a ``digest`` of the features."""
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max(F.col("quality").cast("int")).alias("label"))
    found = _features(docs, [doc_id], text, lang, source).where(F.size("buckets") > 0).select(
        F.col(f"row.`{doc_id}`").alias("doc_id"), *FEATURES)
    return materialise(found.join(known, "doc_id", "left").select(
        "label", *FEATURES, F.xxhash64(*FEATURES).alias("digest")), "quality-features")


def matrices(rows) -> tuple[np.ndarray, np.ndarray]:
    """Both views of stored features, given as columns by name."""
    return content_matrix(rows["shares"], rows["buckets"]), np.array(rows["page"], float)


def surest_documents(features: DataFrame, weights: list[np.ndarray], used: set[int], most: int = PICKED_ROWS) -> list:
    """Unlabelled documents that a view is surest of: rows with ``view``, ``label`` and their features.

    All of them are scored. Per view and label the ``most`` surest ones return,
    without those whose digest is in ``used``; documents with equal features
    count once, so that copies do not crowd out others.
    """
    limit = np.log(SURE / (1 - SURE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[tuple[int, int], dict[int, tuple]] = {(v, label): {} for v in (0, 1) for label in (0, 1)}
        for batch in batches:
            rows = batch.to_pydict()
            for v, view in enumerate(matrices(rows)):
                margins = margin(view, weights[v])
                for label, sure in ((1, margins), (0, -margins)):
                    own = kept[v, label]
                    for i in np.flatnonzero(sure >= limit).tolist():
                        if rows["digest"][i] not in used:
                            own[rows["digest"][i]] = (float(sure[i]), *(rows[name][i] for name in FEATURES))
                    if len(own) > most:
                        kept[v, label] = dict(sorted(own.items(), key=lambda item: (-item[1][0], item[0]))[:most])
        for (v, label), own in kept.items():
            if own:
                sure, *columns = zip(*own.values())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v] * len(own), pa.int32()), pa.array([label] * len(own), pa.int32()), pa.array(own, pa.int64()),
                     pa.array(sure), pa.array(columns[0], pa.list_(pa.float64())), pa.array(columns[1], pa.list_(pa.int32())),
                     pa.array(columns[2], pa.list_(pa.float64()))], ["view", "label", "digest", "sure", *FEATURES])

    found = features.where("label is null").select("digest", *FEATURES).mapInArrow(
        run, "view int, label int, digest bigint, sure double, shares array<double>, buckets array<int>, page array<double>")
    best = lambda rows, *groups: rows.withColumn("place", F.row_number().over(
        Window.partitionBy("view", "label", *groups).orderBy(F.desc("sure"), "digest"))).where(F.col("place") <= most)
    # Chosen in many parts first, so that the last choice is between few however many tasks there are.
    parts = found.dropDuplicates(["view", "label", "digest"]).withColumn("part", F.pmod("digest", F.lit(64)))
    return best(best(parts, "part")).collect()


def learn_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", labelled_rows: int = LABELLED_ROWS,
                  picked_rows: int = PICKED_ROWS, rounds: int = ROUNDS, text: str = "text", lang: str = "lang",
                  source: str = "source") -> QualityModel | None:
    """Co-train on ``labels`` (``doc_id``, ``quality`` 0 or 1) and all unlabelled documents.

    At most ``labelled_rows`` labelled documents are used, chosen by a hash of
    their features, and every fourth of them is kept apart to calibrate and
    combine the views. Of the unlabelled ones, the ``picked_rows`` surest per
    round, view and label reach the fit. None if there are no labels of both kinds.
    """
    features = document_features(docs, labels, doc_id, text, lang, source)
    known = features.where("label is not null").orderBy("digest").limit(labelled_rows).collect()
    found = np.array([r["label"] for r in known])
    if not {0, 1} <= set(found.tolist()):
        return None
    columns = lambda rows: {name: [r[name] for r in rows] for name in FEATURES}
    views = matrices(columns(known))
    apart = np.arange(len(known)) % 4 == 0
    taught = [(view[~apart], found[~apart]) for view in views]
    weights = [fit_logistic(*rows) for rows in taught]
    used: set[int] = set()
    for _ in range(rounds):
        picked = surest_documents(features, weights, used, picked_rows)
        for v in (0, 1):
            if chosen := [r for r in picked if r["view"] != v]:  # the other view's choice
                more = matrices(columns(chosen))[v]
                taught[v] = (np.vstack([taught[v][0], more]), np.append(taught[v][1], [r["label"] for r in chosen]))
        used |= {r["digest"] for r in picked}
        weights = [fit_logistic(*rows) for rows in taught]
    calibrated = np.column_stack([margin(view[apart], w) for view, w in zip(views, weights)])
    return QualityModel(*weights, fit_logistic(calibrated, found[apart]))


FIELDS = T.StructType([T.StructField("shares", T.ArrayType(T.DoubleType())), T.StructField("buckets", T.ArrayType(T.IntegerType())),
                       T.StructField("page", T.ArrayType(T.DoubleType()))])


def _joined(text: str, lang: str, source: str):
    """Text with language and source before it, each on a line, as one value to scan."""
    line = lambda c: F.regexp_replace(F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")), "\n", " ")
    return F.concat_ws("\n", line(lang), line(source), F.coalesce(F.col(f"`{text}`"), F.lit("")))


def _split(texts: list[bytes]) -> dict[str, list]:
    """Features of texts from ``_joined``; a text without words has no buckets."""
    made: dict[str, list] = {name: [] for name in FEATURES}
    for joined in texts:
        lang, source, text = joined.split(b"\n", 2)
        shares, buckets = content_features(text)
        page = page_features(text, lang.decode("utf-8", "replace"), source.decode("utf-8", "replace"))
        for name, value in zip(FEATURES, (shares, buckets, page)):
            made[name].append(value)
    return made


def _features(docs: DataFrame, keep: list[str], text: str, lang: str, source: str) -> DataFrame:
    packed = docs.select(*[F.col(f"`{c}`") for c in keep], _joined(text, lang, source).alias("_joined"))
    return scan_texts(packed, keep, "_joined", lambda: _split, FIELDS)


def score_quality(docs: DataFrame, model: QualityModel | None, keep: list[str], text: str = "text",
                  lang: str = "lang", source: str = "source") -> DataFrame:
    """``row`` (struct of ``keep``) and ``score``, the probability that a document is of good quality.

    Null and blank texts score 0. Without a model (no labels to learn from)
    every other text scores 1, so that nothing is rejected for want of labels.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make_task():
        def run(texts):
            if not texts:
                return {"score": []}
            made = _split(texts)
            p = np.ones(len(texts)) if shared.value is None else shared.value.score(*matrices(made))
            return {"score": np.where([bool(b) for b in made["buckets"]], p, 0.0)}

        return run

    fields = T.StructType([T.StructField("score", T.DoubleType())])
    return scan_texts(docs.withColumn("_joined", _joined(text, lang, source)), keep, "_joined", make_task, fields)


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, doc_id: str = "doc_id") -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    scored = score_quality(docs, learn_quality(docs, labels, doc_id), docs.columns)
    return scored.where(F.col("score") >= threshold).select(*[F.col(f"row.`{c}`") for c in docs.columns])
