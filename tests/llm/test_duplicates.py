"""Near and exact duplicates against comparisons of all pairs."""

from __future__ import annotations

import random

import numpy as np

from tests.llm import plain
from tests.llm.conftest import prose
from tributary.llm import exact_dedup, minhash, simhash
from tributary.llm.components import connected_components
from tributary.llm.sketches import FREE, fast_sketches


def test_fingerprints_and_groups_match_all_pairs(odd_docs, odd_rows):
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(odd_docs).collect()}
    prints = {r[0]: plain.fingerprint(r[1]) for r in odd_rows}
    assert {d: int(r.fingerprint, 16) for d, r in got.items()} == prints
    assert {d: r.component_id for d, r in got.items()} == plain.components(prints)


def _links(spark, values, crowd):
    prints = spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "fingerprint bigint")
    roots = {r.node: r.root for r in connected_components(simhash.fingerprint_links(prints, 3, crowd)).collect()}
    signed = {v: v - (v >> 63 << 64) for v in values}
    return {v: roots.get(s, s) for v, s in signed.items()}


def test_a_crowd_under_one_half_keeps_every_link(spark):
    rng = random.Random(6)
    values = {rng.getrandbits(32) << 32 | 12345 for _ in range(12_000)}
    values |= {v ^ 1 << rng.randrange(32) ^ 1 << 32 + rng.randrange(32) for v in list(values)[:500]}
    groups = _links(spark, values, simhash.CROWD)
    known, links = np.array(sorted(values), np.uint64), {}
    for i, value in enumerate(known):
        for other in known[i + 1:][np.bitwise_count(known[i + 1:] ^ value) <= 3].tolist():
            links.setdefault(int(value), []).append(other)
    assert sum(map(len, links.values())) > 500
    assert all(groups[a] == groups[b] for a, more in links.items() for b in more)
    assert len(set(groups.values())) >= len(values) - sum(map(len, links.values()))


def test_dense_sets_keep_every_link_when_divided(spark):
    rng = random.Random(5)
    values = {0, (1 << 64) - 1}
    for centre in (rng.getrandbits(64) for _ in range(6)):
        for _ in range(60):  # a cloud of values, many of them under one half
            values.add(centre ^ sum(1 << b for b in rng.sample(range(rng.choice([8, 64])), rng.randrange(5))))
    for crowd in (1, 7, 512):
        groups = _links(spark, values, crowd)
        want = plain.components({v: v for v in values})
        pairs = {(groups[v], want[v]) for v in values}
        assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_majority_needs_more_than_half_and_counts_past_one_byte():
    hashes = np.array([1] * 300 + [2] * 300 + [3], np.uint64)
    assert simhash.majority_bits(hashes, np.array([601])).tolist() == [3]
    assert simhash.majority_bits(hashes[:600], np.array([600])).tolist() == [0]


def test_one_row_of_each_group_stays_with_its_columns(unnamed_docs, odd_rows):
    kept = simhash.drop_near_duplicates(unnamed_docs)
    assert kept.columns == unnamed_docs.columns
    want = set(plain.components({r[0]: plain.fingerprint(r[1]) for r in odd_rows}).values())
    assert sorted(r.doc_id for r in kept.collect()) == sorted(want)


def test_empty_tables_give_empty_results(no_docs):
    assert simhash.near_duplicate_groups(no_docs).count() == 0
    assert simhash.drop_near_duplicates(no_docs).count() == 0
    assert exact_dedup.duplicate_groups(no_docs).count() == 0


def test_equal_texts_share_a_group(odd_docs, odd_rows):
    got = {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in exact_dedup.duplicate_groups(odd_docs).collect()}
    assert got == plain.duplicates([(r[0], r[1]) for r in odd_rows])


def test_a_text_with_many_copies_stays_one_group_across_partitions(spark):
    rows = [(i, "same text" if i % 4 else f"text {i % 8}") for i in range(4000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = exact_dedup.duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in got} == plain.duplicates(rows)


def test_unnamed_and_repeated_rows_are_returned_each(unnamed_docs):
    got = exact_dedup.duplicate_groups(unnamed_docs).collect()
    assert len(got) == unnamed_docs.count()
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got if r.doc_id is not None)
    assert simhash.near_duplicate_groups(unnamed_docs).count() == len(got)


def _edited(rng: random.Random, words: list[str], edits: int) -> str:
    changed = list(words)
    for at in rng.sample(range(len(words)), edits):
        changed[at] = f"new{rng.randrange(10**6)}"
    return " ".join(changed)


def test_similar_sets_match_comparing_all_pairs(spark, odd_docs, odd_rows, unnamed_docs, no_docs, monkeypatch):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicate_sets(odd_docs).collect()}
    assert got == plain.similar_sets({r[0]: r[1] for r in odd_rows})
    again = minhash.near_duplicate_sets(unnamed_docs).collect()
    assert len(again) == unnamed_docs.count() and all(r.kept == (r.doc_id == r.component_id) for r in again if r.doc_id is not None)
    assert minhash.near_duplicate_sets(no_docs).count() == 0

    # A crowd around one text, in which many edited copies are similar to some others only.
    rng, words = random.Random(8), prose(11, 60, 5000).split()
    texts = {i: _edited(rng, words, rng.randrange(5)) for i in range(150)} | {200 + i: prose(20 + i, 50, 5000) for i in range(20)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    want = plain.similar_sets(texts)
    assert 30 < len({c for _, c in want.values()}) < 160
    for block in (1 << 18, 1500):
        monkeypatch.setattr(minhash, "BLOCK_SHINGLES", block)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicate_sets(docs).collect()} == want


def test_sketches_agree_in_the_share_that_sets_have_in_common():
    rng = np.random.default_rng(3)
    for n in (1, 2, 10, 5000):
        pairs = [rng.integers(0, 2**63, n + n // 4, np.uint64) for _ in range(40)]
        sets = [np.unique(s) for p in pairs for s in (p[:n], p[n // 4:])]
        made = fast_sketches(sets, 288)
        assert (made < FREE).all()
        share = np.mean([len(np.intersect1d(a, b)) / len(np.union1d(a, b)) for a, b in zip(sets[::2], sets[1::2])])
        assert abs((made[::2] == made[1::2]).mean() - share) < 0.03
