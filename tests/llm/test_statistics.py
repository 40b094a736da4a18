"""The filter audit and the whitening of embeddings, against plain computations on small tables."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.conftest import prose
from tributary.llm import filter_audit, whitening
from tributary.llm.eigen import leading_eigenvectors


def test_bits_are_counted_at_every_position():
    for n in (0, 1, 2, 3, 1000):
        words = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint32)
        want = [sum(int(w) >> i & 1 for w in words) for i in range(32)]
        assert filter_audit.positional_popcount(words).tolist() == want


def test_filter_counts_equal_applying_every_order(spark, unnamed_docs, odd_rows, no_docs):
    # Made-up documents at the edges of the filters, beside the odd rows.
    edges = ["w " * 199, "w " * 200, "a b " * 100, "A" + "b" * 49, "A" + "b" * 48, "a|b", prose(5, 250, 5000), prose(5, 250, 5000)]
    rows = [(r[0], r[1], r[3]) for r in odd_rows] + [(200 + i, t, f"s{i % 3}") for i, t in enumerate(edges)]
    labels = [(0, 1, 0), (2, 0, 1), (9, 1, 1), (206, 1, 0), (207, 1, 1), (207, 0, None), (999, 1, 1), (5, None, None)]
    marks = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").selectExpr("*", "1 as part", "2 as failed")
    got = filter_audit.filter_interactions(docs, marks).collect()
    want = plain.filter_interactions(rows, {d for d, q, _ in labels if q}, {d for d, _, t in labels if t})
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got} == want and len(got) == len(want)
    whole = filter_audit.filter_interactions(unnamed_docs, marks).where("filter_order = 'ABCDE' and step = 1")
    assert sum(r.kept + r.removed for r in whole.collect()) == unnamed_docs.count()
    assert filter_audit.filter_interactions(no_docs, marks).count() == 0


@pytest.mark.parametrize("spectrum", [[5, 3, 3, 3, 1, 0, 0], [1] * 6, [0] * 4, [7], [2, 1], list(range(40))])
def test_leading_eigenvectors_solve_the_matrix(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(spectrum),) * 2))[0]
    matrix = turn @ np.diag(np.array(spectrum, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = leading_eigenvectors(matrix, 32)
    assert np.allclose(values, sorted(spectrum, reverse=True)[:32], atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitened_components_equal_a_direct_solution(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))).round(3)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(0, vectors[0].tolist(), 1)]
    odd = [(900, None, 1), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (902, [float("nan")] * 6, 1), (903, [float("-inf")] + [0.0] * 5, 1),
           (904, [1.0], 1), (905, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, whitened int").repartition(3)
    got = sorted(whitening.whiten(table).collect(), key=lambda r: (r.vec_id, r.component))
    x = np.floor(64 * np.array([r[1] for r in sorted(rows, key=lambda r: r[0])])).astype(int) + 1_000_000
    n, centred = len(x), x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ directions[:, ::-1] / np.sqrt(values[::-1])
    assert len(got) == 6 * n and {r.n for r in got} == {n}
    assert [int(r.deviation) for r in got[::6]] == ((n * x - x.sum(0)) ** 2).sum(1).tolist()
    for component in range(6):
        mine = np.array([r.whitened for r in got if r.component == component + 1])
        assert min(np.abs(mine - want[:, component]).max(), np.abs(mine + want[:, component]).max()) < 1e-9
    assert np.isclose(got[0].explained, values[-1] / values.sum()) and got[0].identity_error < 1e-12


def test_vectors_without_variation_give_no_components(spark):
    schema = "vec_id bigint, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [0.5, 1.0]), (2, [0.5, 1.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0
    flat = whitening.whiten(spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 2.0])], schema)).collect()
    assert sorted((r.vec_id, r.component, abs(round(r.whitened, 9))) for r in flat) == [(1, 1, 1.0), (2, 1, 1.0)]
