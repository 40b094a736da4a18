"""The corpus pipeline: from raw documents to token files, in five stages.

Each stage takes the session, the documents its predecessor kept and the
folder of the input tables, and returns a DataFrame. Its result is written as
Parquet and read again before the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.llm import mixing, passages, quality, simhash, token_files
from tributary.llm.queries import tokenizer_json
from tributary.llm.shared import materialise
from tributary.session import prepare
from tributary.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    prepare(spark)
    return quality.drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    prepare(spark)
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold passages of the benchmark."""
    prepare(spark)
    return passages.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring sources to their target shares: every document stays, small sources repeat.

    The rows are sorted into the mixed sequence, which the files they are written to keep.
    """
    prepare(spark)
    return mixing.mix_sources(docs).orderBy("slot", "place").select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token files in their stored order, and return each one's place in them."""
    prepare(spark)
    return token_files.token_files(docs, tokenizer_json(), stored_order=True)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
