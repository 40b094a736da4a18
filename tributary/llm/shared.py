"""Helpers the corpus operators share: shipping code, materialising, scanning texts, ranking rows."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tributary.session import run_folder

#: Texts a task works on at once, which bounds the memory its intermediate arrays take.
SCAN_ROWS = 2048

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, so that it need not be installed there."""
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    package = Path(__file__).resolve().parents[1]
    folder = os.path.realpath(tempfile.mkdtemp(prefix="tributary-code-"))
    archive = shutil.make_archive(f"{folder}/{package.name}", "zip", package.parent, package.name)
    spark.sparkContext.addPyFile(archive)
    _shipped.add(app)


def materialise(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the shared checkpoint folder, and read back.

    Cuts the lineage, so that a lost executor costs a reread and generated
    row numbers cannot change.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_row_keys(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a column that tells rows apart, even equal ones: the file and position a row is stored at.

    Lets an operator decide over a few narrow columns and fetch whole rows
    afterwards. A table that does not come from files is written to some first.
    """
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at")).alias(name)
    try:
        return docs.select("*", place)
    except AnalysisException as error:
        if not (error.getCondition() or "").startswith("UNRESOLVED_COLUMN"):
            raise
        return materialise(docs, "rows").select("*", place)


def scan_texts(docs: DataFrame, keep: list[str], text: str, make_task: Callable[[], Callable[[list[bytes]], dict]],
               fields: T.StructType) -> DataFrame:
    """Run a Python task over whole texts, in Arrow batches and without a shuffle.

    ``make_task`` is called once per Spark task and returns a function from a
    list of UTF-8 texts (null counts as empty) to one array per field. The
    result holds the columns ``keep`` as the struct ``row``, which keeps their
    names apart from those of ``fields``.
    """
    ship_package(docs.sparkSession)
    packed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
        F.coalesce(F.col(f"`{text}`").cast("binary"), F.lit(b"")).alias("text"),
    )
    schema = T.StructType([packed.schema["row"], *fields.fields])
    names = fields.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = make_task()
        types = to_arrow_schema(fields)
        for batch in batches:
            for start in range(0, batch.num_rows, SCAN_ROWS):
                part = batch.slice(start, SCAN_ROWS)
                made = task(part.column("text").to_pylist())
                columns = [pa.array(made[n], types.field(n).type) for n in names]
                yield pa.RecordBatch.from_arrays([part.column("row"), *columns], ["row", *names])

    return packed.mapInArrow(run, schema)


def number_rows(df: DataFrame, group: list[str], order: list[Column | str], number: str) -> DataFrame:
    """Number the rows of each group 0, 1, 2, ... in ``order``, with no group gathered in one task.

    Rows are range-partitioned by group and order, so a large group spreads
    over many partitions; each partition counts its rows per group, and a
    row's number is its place in the partition plus the counts before it. The
    counts are the only rows that meet in a window: one per partition and
    group found there. With no ``group`` all rows are numbered together.
    """
    keys = [F.col(f"`{c}`") for c in group]
    placed = materialise(
        df.orderBy(*keys, *order).select("*", F.spark_partition_id().alias("_part"),
                                         F.monotonically_increasing_id().alias("_at")),
        "numbered",
    )
    names = [f"_g{i}" for i in range(len(group))]
    counts = placed.groupBy("_part", *[k.alias(n) for k, n in zip(keys, names)]).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_at").alias("_first"))
    before = Window.partitionBy(*names).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col("_part").alias("_p"), *names, "_first",
                           F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    same = F.col("_part") == F.col("_p")
    for k, n in zip(keys, names):
        same = same & k.eqNullSafe(F.col(n))
    return placed.join(F.broadcast(starts), same).select(
        *[F.col(f"`{c}`") for c in df.columns], (F.col("_at") - F.col("_first") + F.col("_before")).alias(number))


class WordMemory(dict):
    """What a function gives for each word, worked out once.

    Long words, such as whole paragraphs of scripts without blanks, are worked
    out each time. With at most ``limit`` words of ``longest`` bytes, after
    which it starts afresh, the memory stays below some 250 MB.
    """

    def __init__(self, function: Callable[[bytes], object], limit: int = 1_000_000, longest: int = 48):
        super().__init__()
        self.function, self.limit, self.longest = function, limit, longest

    def __missing__(self, word: bytes):
        value = self.function(word)
        if len(word) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value
