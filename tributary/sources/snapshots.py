"""Readers for bus-position snapshot documents.

A snapshot is one polled document: an envelope (ingestion time, source) and a
body ``data`` holding routes, each holding the vehicles it reported. Leaves are
declared as text so that one bad value never condemns a whole document; typing
happens later, column by column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VEHICLE = T.StructType(
    [
        T.StructField("p", T.StringType()),
        T.StructField("a", T.StringType()),
        T.StructField("ta", T.StringType()),
        T.StructField("px", T.StringType()),
        T.StructField("py", T.StringType()),
    ]
)

ROUTE = T.StructType(
    [
        T.StructField("cl", T.StringType()),
        T.StructField("c", T.StringType()),
        T.StructField("sl", T.StringType()),
        T.StructField("qv", T.StringType()),
        T.StructField("vs", T.ArrayType(VEHICLE)),
    ]
)

BODY = T.StructType(
    [
        T.StructField("hr", T.StringType()),
        T.StructField("l", T.ArrayType(ROUTE)),
    ]
)

# Envelope written by the landing step around each untouched body.
ENVELOPE = T.StructType(
    [
        T.StructField("ingestion_timestamp_utc", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("data", BODY),
    ]
)

# One row per landed snapshot file: its path, envelope, body, and the raw text
# when the file could not be parsed.
SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType())]
    + list(ENVELOPE.fields)
    + [T.StructField("corrupt_record", T.StringType())]
)


def read_snapshot_table(spark: SparkSession, path: str) -> DataFrame:
    """Snapshots already gathered into a table, one row per landed file."""
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)


def read_snapshot_files(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Raw snapshot files below ``path``, one JSON document per file.

    Folders are searched recursively; the ``data=YYYY-MM-DD`` folder names are
    not taken as partition columns, because the body has a field ``data`` too.
    Unparsable files keep their text in ``corrupt_record``; ``file_path`` is
    the full path of each file, whose order is landing order.
    """
    raw = (
        spark.read.schema(
            T.StructType(list(ENVELOPE.fields) + [T.StructField("corrupt_record", T.StringType())])
        )
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "corrupt_record")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .json(path)
    )
    return raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        *[F.col(f.name) for f in ENVELOPE.fields],
        "corrupt_record",
    )


def path_day(path_col: str = "file_path"):
    """The date in the ``data=YYYY-MM-DD`` folder of a landed file path."""
    return F.try_to_date(
        F.regexp_extract(F.col(path_col), r"data=(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd"
    )
