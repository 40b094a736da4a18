"""Passages, personal data, toxicity, quality and token counts."""

from __future__ import annotations

import hashlib
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.conftest import prose
from tributary.llm import passages, personal_data, quality, token_counts, toxicity


def test_passages_match_a_plain_search(spark, odd_docs, odd_rows):
    base = odd_rows[0][1].split()
    items = [(1, " ".join(base[5:25])), (2, " ".join(base[40:52]).upper()), (10, "one"), (3, "two, WORDS"), (4, None), (5, ""),
             (6, "--"), (7, "señor 日本語 a"), (1, " ".join(base[5:15])), (8, odd_rows[9][1][-900:])]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    want = plain.contamination({r[0]: r[1] for r in odd_rows}, items)
    for pass_bytes in (passages.PASS_BYTES, 400):
        found = passages.find_passages(odd_docs, benchmark, ["doc_id"], pass_bytes=pass_bytes).collect()
        got = {r.row.doc_id: (r.n_words, sum(s.end - s.first for s in r.spans), len(r["items"]),
                              hashlib.sha256(",".join(r["items"]).encode()).hexdigest()) for r in found}
        assert got == want
    clean = passages.drop_contaminated(odd_docs, benchmark)
    assert clean.columns == odd_docs.columns
    assert {r.doc_id for r in clean.collect()} == {d for d, (_, hit, *_) in want.items() if not hit}


def test_passages_with_empty_tables(spark, no_docs, odd_docs):
    nothing = spark.createDataFrame([], "item_id bigint, text string")
    assert passages.contamination(odd_docs, nothing).where("contaminated").count() == 0
    assert passages.contamination(no_docs, nothing).count() == 0


def test_known_formats_match_plain_patterns(odd_docs, odd_rows, no_docs):
    got = {r.doc_id: r for r in personal_data.find_personal_data(odd_docs).collect()}
    for doc, text, *_ in odd_rows:
        want = plain.personal_data(text)
        assert got[doc].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), (doc, want, got[doc].spans)
        assert [s for s in got[doc].spans.split(",") if s and not s.startswith("id:")] == want
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_texts_with_very_many_matches_are_read_in_one_pass(spark):
    # Made-up addresses and keys; the last word before a match is longer than most.
    unit = f"{'a' * 60} 10.0.0.1, AB12CD34 u@m.example "
    text = unit * 30_000
    start = time.monotonic()
    row = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert (row.n_ip, row.n_email) == (30_000, 30_000) and time.monotonic() - start < 90
    at = (30_000 - 1) * len(unit) + 61
    assert f",ip:{at}:{at + 8}," in row.spans


def test_long_context_words_are_told_apart_by_their_beginning(spark):
    # Made-up identifiers: one of two words of 45 letters with the same end precedes sure ones.
    good, other = "b" * 5 + "x" * 40, "c" * 5 + "x" * 40
    rows = [(i, f"{good} u{i}@mail.example") for i in range(30)] + [(100, f"{good} QX-77-ab12"), (101, f"{other} QX-78-ab12")]
    got = {r.doc_id: r.n_id for r in personal_data.find_personal_data(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got[100] == 1 and got[101] == 0


def test_contexts_of_sure_identifiers_reveal_others(spark):
    # Invented identifiers: "member" precedes mail addresses and phone numbers, and then a form of its own.
    rows = [(i, f"{prose(i, 20)} member: u{i}@mail.example {prose(-i, 20)}") for i in range(30)]
    rows += [(100, f"{prose(7, 20)} member: QX-77-ab12 {prose(8, 20)}"), (101, f"{prose(7, 20)} model QX-77-ab12x")]
    got = {r.doc_id: r.n_id for r in personal_data.find_personal_data(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got[100] == 1 and got[101] == 0 and got[5] == 0


def test_words_common_in_other_prose_reveal_nothing(spark):
    # Invented identifiers after "member", a word that documents without any digit use far more often.
    rows = [(i, f"some member: u{i}@mail.example here") for i in range(30)] + [(100, "some member: QX-77-ab12 here")]
    rows += [(200 + i, "every member met another member") for i in range(100)]
    got = {r.doc_id: r.n_id for r in personal_data.find_personal_data(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got[100] == 0


def test_segments_are_the_maximal_ones():
    rng = random.Random(3)

    def slow(scores):
        """Split at the best range, then on both sides of it."""
        best = max(((sum(scores[a:b]), -(b - a), -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0, 0, 0))
        if best[0] <= 0:
            return []
        a, b = -best[2], -best[2] - best[1]
        return slow(scores[:a]) + [(a, b)] + [(x + b, y + b) for x, y in slow(scores[b:])]

    for _ in range(60):
        scores = [rng.choice([-1, -1, -1, rng.randrange(1, 50) / 16]) for _ in range(18)]
        assert [(a, b) for a, b, _ in toxicity.maximal_segments(np.array(scores, float))] == slow(scores)


def test_segments_take_time_in_proportion_to_the_words():
    # Toxic words apart, joining up, and each starting lower or higher than the one before.
    for gap in ([-3.0], [-0.5], [-0.5, -3.0], [-3.0] * 5 + [-0.9] * 5):
        taken = []
        for n in (50_000, 100_000):
            scores = np.ravel(np.column_stack([np.ones(n), np.resize(gap, n)]))
            start = time.process_time()
            toxicity.maximal_segments(scores)
            taken.append(time.process_time() - start)
        assert taken[1] < 5 * taken[0] + 0.1 and taken[1] < 3


@pytest.fixture(scope="module")
def judged(spark):
    """Made-up documents: some use made-up insults, some are symbol-laden junk; every third has no label."""
    rng, rows = random.Random(1), []
    for i in range(600):
        words = prose(i, rng.randrange(30, 200), 3000).split()
        if toxic := i % 5 == 0:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(["grubface", "snotbrain"]))
        if junk := i % 7 == 0:
            words = [w + rng.choice(["###", "$$$"]) for w in words]
        rows.append((i, " ".join(words), "en", f"s{i % 4}", int(not junk), int(toxic)))
    docs = spark.createDataFrame([r[:4] for r in rows], "doc_id bigint, text string, lang string, source string")
    labels = spark.createDataFrame([(r[0], r[4], r[5]) for r in rows if r[0] % 3], "doc_id bigint, quality int, toxic int")
    return docs, labels, rows


def test_toxicity_finds_unlabelled_documents(judged, odd_docs, no_docs):
    docs, labels, rows = judged
    model = toxicity.learn_toxicity(docs, labels)
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    right = [(got[r[0]].score >= 0.5) == r[5] for r in rows if r[0] % 3 == 0]
    assert np.mean(right) > 0.97
    assert all(got[r[0]].passages for r in rows if r[5])
    odd = toxicity.score_toxicity(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score < 0.5 for r in odd)
    assert toxicity.score_toxicity(no_docs, model).count() == 0
    unlearned = toxicity.learn_toxicity(no_docs, labels)
    assert all(0 <= r.score < 0.5 for r in toxicity.score_toxicity(odd_docs, unlearned).collect())


def test_quality_rejects_unlabelled_junk(judged, odd_docs, no_docs):
    docs, labels, rows = judged
    kept = {r.doc_id for r in quality.drop_low_quality(docs, labels).collect()}
    assert np.mean([(r[0] in kept) == r[4] for r in rows if r[0] % 3 == 0]) > 0.97
    model = quality.learn_quality(docs, labels)
    odd = {r.row.doc_id: r.score for r in quality.score_quality(odd_docs, model, ["doc_id"]).collect()}
    assert odd[4] == odd[5] == odd[6] == 0 and len(odd) == odd_docs.count()
    without = quality.drop_low_quality(odd_docs, labels.limit(0))
    assert without.columns == odd_docs.columns and without.count() == odd_docs.count() - 3
    assert quality.drop_low_quality(no_docs, labels).count() == 0


def test_surest_documents_come_from_all_unlabelled_ones(judged):
    docs, labels, rows = judged
    # One document of a source of its own, and a column that is named like a result.
    odd = docs.withColumns({"source": F.when(F.col("doc_id") == 3, "rare").otherwise(F.col("source")), "label": F.lit("x")})
    assert quality.drop_low_quality(odd, labels).columns == odd.columns
    features = quality.document_features(odd, labels, "doc_id", "text", "lang", "source")
    stored = features.where("label is null").collect()
    views = quality.matrices({name: [r[name] for r in stored] for name in quality.FEATURES})
    rng = np.random.default_rng(1)
    weights = [rng.standard_normal(view.shape[1] + 1) * 9 for view in views]
    used = {stored[0].digest}
    for most in (7, 10_000):
        got = quality.surest_documents(features, weights, used, most)
        for v, view in enumerate(views):
            margins = quality.margin(view, weights[v])
            for label, sure in ((1, margins), (0, -margins)):
                ranked = sorted((-s, r.digest) for s, r in zip(sure, stored) if s >= np.log(19) and r.digest not in used)
                assert {r.digest for r in got if (r.view, r.label) == (v, label)} == {d for _, d in ranked[:most]}


def test_longest_match_counts_equal_building_the_pieces():
    rng = random.Random(2)
    strings = {tuple(rng.randrange(3) for _ in range(rng.randrange(1, 6))) for _ in range(40)} | {(0,), (1,)}
    matcher = token_counts.LongestMatch(strings)
    for _ in range(500):
        word = tuple(rng.randrange(3) for _ in range(rng.randrange(0, 14)))
        at = pieces = 0
        while at < len(word):
            size = next((n for n in range(len(word) - at, 0, -1) if word[at:at + n] in strings), 0)
            if not size:
                pieces = 1
                break
            at, pieces = at + size, pieces + 1
        assert matcher.count(word) == pieces


def test_token_counts_of_odd_texts(odd_docs, no_docs):
    from tributary.llm.queries import tokenizer_json

    vocabulary = tokenizer_json()
    got = {r.doc_id: r for r in token_counts.count_tokens(odd_docs, vocabulary).collect()}
    assert [got[i].n_tokens for i in (4, 5, 6)] == [0, 0, 0]
    assert got[0].n_tokens == got[1].n_tokens == got[3].n_tokens == got[14].n_tokens > 120
    assert got[11].n_tokens == 30_000
    assert token_counts.count_tokens(no_docs, vocabulary).count() == 0
