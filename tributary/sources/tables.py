"""Readers and writers for tables kept as Parquet folders or catalog tables."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Stands for a missing CSV field while it is read; no text holds a lone control character as its whole value.
NO_VALUE = "\u0001"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` stored as Parquet under ``root`` (``root/name.parquet``)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_master_csv(spark: SparkSession, path: str, schema: T.StructType, line_end: str = "\r\n") -> DataFrame:
    """A master-data CSV export: header line, UTF-8, quoted fields, records ended by ``line_end``.

    Values come back as exported: a field with nothing in it is null, ``""`` is
    the empty text, and blanks, backslashes and line breaks stay.
    """
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("lineSep", line_end)
        .option("nullValue", NO_VALUE)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_by_day(df: DataFrame, ts_col: str, path: str, day_col: str = "data_captura") -> None:
    """Write ``df`` partitioned by the UTC date of ``ts_col``, replacing only the days present.

    Rows are gathered by day first, so a day gets a few files of even size
    instead of one from every task; a very large day is split again.
    """
    (
        df.withColumn(day_col, F.to_date(F.col(ts_col)))
        .hint("rebalance", F.col(day_col))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col)
        .parquet(path)
    )


def replace_table(df: DataFrame, path: str, keep_if_empty: bool = False) -> bool:
    """Full refresh of the table at ``path``.

    With ``keep_if_empty`` an empty source leaves a stored table untouched, and
    creates an empty one where there is none (the emptiness test reads at most
    one row). Returns whether it replaced the rows.
    """
    if keep_if_empty and df.isEmpty():
        df.limit(0).write.mode("ignore").parquet(path)
        return False
    df.write.mode("overwrite").parquet(path)
    return True


def publish(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the present version of the table at ``path``, and read it back.

    Each version is written to a folder of its own and counts once a list of
    versions names it. So ``df`` may be derived from the version before, and a
    write that fails leaves that one in force. Old versions are not removed.
    """
    spark = df.sparkSession
    name = f"version-{uuid.uuid4()}"
    df.write.parquet(f"{path}/{name}")
    last = _versions(spark, path).agg(F.max("number")).first()[0]
    spark.createDataFrame([(name, (last or 0) + 1)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return spark.read.schema(df.schema).parquet(f"{path}/{name}")


def published(spark: SparkSession, path: str) -> DataFrame | None:
    """The present version of a table that ``publish`` wrote; None before the first."""
    latest = _versions(spark, path).orderBy(F.desc("number")).first()
    return spark.read.parquet(f"{path}/{latest['name']}") if latest else None


VERSIONS = "name string, number bigint"


def _versions(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(VERSIONS).parquet(f"{path}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], VERSIONS)


def append_rows(df: DataFrame, path: str) -> None:
    """Append ``df`` to the table at ``path`` with no duplicate check."""
    df.write.mode("append").parquet(path)
