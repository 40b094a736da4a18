"""The corpus operators applied to stored tables: ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds the Parquet tables ``documents``, ``labels``, ``benchmark``
and ``embeddings``. Tokenizer files come from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import (exact_dedup, filter_audit, minhash, mixing, passages, personal_data, quality, sharding, simhash,
                           token_counts, token_files, toxicity, whitening)
from tributary.session import prepare
from tributary.sources.tables import read_table

SHARDS = 40


def tokenizer_json(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer's JSON description, read on the driver."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it would be kept."""
    prepare(spark)
    docs = read_table(spark, data_dir, "documents")
    model = quality.learn_quality(docs, read_table(spark, data_dir, "labels"))
    return quality.score_quality(docs, model, ["doc_id"]).select(
        "row.doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    prepare(spark)
    found = passages.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.drop("spans", "items")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    prepare(spark)
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out from learning."""
    prepare(spark)
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.learn_toxicity(docs, read_table(spark, data_dir, "labels"), usable=~held_out)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of personal data in every document."""
    prepare(spark)
    return personal_data.find_personal_data(read_table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in an order that holds every source near its target share, small sources lifted."""
    prepare(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.mix_sources(docs).select("slot", "place", "row.doc_id", "row.source", "source_block", "epoch")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and return every document's place as read back from them."""
    prepare(spark)
    return token_files.token_files(read_table(spark, data_dir, "documents"), tokenizer_json())


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document now and with one more shard; the identifier alone decides."""
    prepare(spark)
    tree, grown = sharding.even_tree(SHARDS), sharding.even_tree(SHARDS + 1)
    return sharding.shard_documents(read_table(spark, data_dir, "documents"), tree, grown).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document, and the row that stays."""
    prepare(spark)
    return exact_dedup.duplicate_groups(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest-match token count of every document."""
    prepare(spark)
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_json())


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five text filters removes from every source, in every order of applying them."""
    prepare(spark)
    return filter_audit.filter_interactions(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document among those that share at least four fifths of their shingles."""
    prepare(spark)
    return minhash.near_duplicate_sets(read_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 leading whitened components of every embedding; a deviation too large for a bigint is null."""
    prepare(spark)
    return whitening.whiten(read_table(spark, data_dir, "embeddings")).withColumn(
        "deviation", F.col("deviation").try_cast("bigint"))
