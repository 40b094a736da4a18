"""Mixing, sharding and token files."""

from __future__ import annotations

import io
import itertools
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tributary.llm import mixing, sharding, token_files
from tributary.llm.shared import materialise, number_rows


def test_every_prefix_is_within_one_block_of_the_given_weights():
    rng = random.Random(4)
    for sources in (1, 2, 7, 20, 60, 1500):
        given = [rng.random() ** 3 + 1e-6 for _ in range(sources)] if sources != 20 else [1.0] * 20
        share, seen = np.array(given) / math.fsum(given), np.zeros(sources)
        order = mixing.slots_in_order(mixing.whole_weights(given), [0] * sources)
        for at, source in enumerate(itertools.islice(order, 10_000), 1):
            seen[source] += 1
            assert np.abs(seen - at * share).max() < 1 + 1e-9


def test_a_tiny_source_is_repeated_only_as_often_as_its_weight_asks():
    weights = mixing.whole_weights([75_000 ** 0.7] * 20 + [1.0])
    _, done = mixing.walk(weights, [4688] * 20 + [1])
    assert abs(done[-1] - sum(done) * weights[-1] / sum(weights)) < 1 and done[-1] <= 3


def test_blocks_grow_so_that_their_number_stays_bounded():
    assert mixing.rows_per_block(0) == mixing.rows_per_block(16 * mixing.MOST_BLOCKS) == 16
    for rows in (16 * mixing.MOST_BLOCKS + 1, 50_000_000_000, 10 ** 13 + 7):
        size = mixing.rows_per_block(rows)
        assert rows / size <= mixing.MOST_BLOCKS < rows / (size - 1)


def test_mixed_sequence_holds_all_rows_at_the_target_weights(spark):
    sizes, weights = {"big": 900, "mid": 200, "small": 30}, {"big": 0.5, "mid": 0.3, "small": 0.2, "absent": 1.0}
    rows = [(f"{s}{i}", s) for s, n in sizes.items() for i in range(n)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id string, source string"), weights, block_rows=10, span=50).collect()
    blocks = {r.slot: (r.row.source, r.source_block, r.epoch) for r in got}
    assert sorted(blocks) == list(range(len(blocks)))
    assert {r.row.doc_id for r in got} == {d for d, _ in rows}
    seen = Counter()
    for slot in range(len(blocks)):
        source, block, epoch = blocks[slot]
        assert seen[source] == epoch * math.ceil(sizes[source] / 10) + block
        seen[source] += 1
        assert all(abs(seen[s] - (slot + 1) * weights[s]) < 1 + 1e-9 for s in sizes)


def test_mixing_odd_and_empty_tables(unnamed_docs, no_docs):
    mixed = mixing.mix_sources(unnamed_docs).select("row.*")
    assert mixed.columns == unnamed_docs.columns
    assert {r.doc_id for r in mixed.collect()} == {r.doc_id for r in unnamed_docs.collect()}
    assert mixing.mix_sources(no_docs).count() == 0
    with pytest.raises(ValueError, match="no positive weight"):
        mixing.mix_sources(unnamed_docs, {"s0": 1.0})


def test_rows_are_numbered_without_gaps(spark):
    rows = [(i % 3 or None, i) for i in range(500)]
    got = defaultdict(list)
    for r in number_rows(spark.createDataFrame(rows, "g int, v int"), ["g"], ["v"], "n").collect():
        got[r.g].append((r.n, r.v))
    assert all(sorted(x) == list(enumerate(sorted(v for _, v in x))) for x in got.values()) and len(got) == 3


def test_shards_follow_weights_and_growth_moves_rows_one_way(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "'x' as text")
    tree = [("a", "a1", 0, 1.0), ("a", "a1", 1, 3.0), ("a", "a2", 2, 2.0), ("b", "b1", 3, 4.0)]
    heavier = [*tree[:2], ("a", "a2", 2, 4.0), tree[3]]
    got = sharding.shard_documents(docs, tree, heavier).collect()
    share = Counter(r.shard for r in got)
    assert all(abs(share[s] / len(got) - w / 10) < 0.015 for _, _, s, w in tree)
    assert all(r.shard == r.grown_shard or r.grown_shard in (0, 1, 2) for r in got)  # none moves into region b


def test_one_more_shard_takes_rows_only_into_itself(spark):
    docs = spark.range(2_000).select(F.col("id").cast("string").alias("key"))
    counts = range(1, 62)
    row = docs.select(*[sharding.tree_shard(F.col("key"), sharding.even_tree(n)).alias(str(n)) for n in counts]).collect()
    placed = np.array(row)
    for now, more in zip(placed.T, placed.T[1:]):
        assert set(more[now != more].tolist()) == {now.max() + 1}
    # The shard of the smallest draw of all, by plain arithmetic on the same hashes.
    draws = docs.select(*[F.xxhash64("key", F.lit(s)).alias(str(s)) for s in range(40)]).collect()
    units = ((np.array(draws).view(np.uint64) >> np.uint64(11)).astype(float) + 0.5) / 2**53
    assert (placed[:, 39] == np.argmin(-np.log(units), axis=1)).all()


def test_sharding_odd_and_empty_tables(unnamed_docs, no_docs):
    got = sharding.shard_documents(unnamed_docs, sharding.even_tree(3)).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert len(got) == unnamed_docs.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {r.size for r in got if r.doc_id in (4, 5)} == {16}
    assert sharding.shard_documents(no_docs, sharding.even_tree(3)).count() == 0


class _Source(io.BytesIO):
    def size(self) -> int:
        return len(self.getvalue())


def test_token_file_round_trip():
    rng = np.random.default_rng(1)
    parts = [rng.integers(0, 50_000, n) for n in (0, 1, 5, 1023, 1024, 1025, 700_000)]
    parts += [np.full(3000, 7), rng.integers(0, 2**32, 5000), np.where(rng.random(5000) < 0.02, 2**32 - 1, 3)]
    sink = io.BytesIO()
    writer = token_files.TokenWriter(sink)
    for i, ids in enumerate(parts):
        writer.add(i or None, ids.astype("<u4").tobytes())
    assert writer.close() == sum(map(len, parts))
    source = token_files.TokenFile(_Source(sink.getvalue()))
    for i, (name, start, ids) in enumerate(source.documents()):
        assert name == (i or None) and start == sum(map(len, parts[:i])) and np.array_equal(ids, parts[i])
    everything = np.concatenate(parts)
    for start, end in ((0, 1), (1000, 5000), (1024, 2048), (700_000, 703_000)):
        assert np.array_equal(source.ids(start, end), everything[start:end])
    assert len(sink.getvalue()) < 2.6 * len(everything)


def test_token_files_hold_what_the_tokenizer_gives(odd_docs, odd_rows, unnamed_docs, no_docs):
    from tokenizers import Tokenizer

    from tributary.llm.queries import tokenizer_json

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = {r.doc_id: r for r in token_files.token_files(odd_docs, tokenizer_json()).collect()}
    start = 0
    for doc, text, *_ in sorted(odd_rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (got[doc].start, got[doc].n_tokens, got[doc].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_files.token_files(unnamed_docs, tokenizer_json()).count() == unnamed_docs.count()
    assert token_files.token_files(no_docs, tokenizer_json()).count() == 0


def test_token_files_of_the_pipeline_keep_the_mixed_order(spark):
    rows = [(i, f"text {i}", "big" if i % 10 else "small") for i in range(2000)]
    docs = materialise(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), "mixing-test")
    want = [r.doc_id for r in mixing.mix_sources(docs).orderBy("slot", "place").select("row.doc_id").collect()]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files
    try:
        mixed = materialise(corpus_pipeline.mix_to_weights(spark, docs, ""), "mixed-test")
        assert len(mixed.inputFiles()) > 1
        got = corpus_pipeline.write_tokens(spark, mixed, "").orderBy("start").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(want) > len(rows) and [r.doc_id for r in got] == want
