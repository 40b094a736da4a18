"""Incremental Silver and Gold from a stream of landed snapshot files.

The file source's checkpoint records every file it has handed to a batch, so
each file is processed once, corrupt and empty ones included, and a restart
resumes where the last committed batch ended. Each batch runs the same
cleaning and first-wins deduplication as a full rebuild, then merges into the
stored capture days, where stored rows win. Late pings are accepted whatever
their age (no watermark) and land in their own capture day. A replayed batch
adds nothing, because its rows are already stored.

After the merge the Gold tables are recomputed from Silver, so late pings
correct earlier hours and intervals: activity and gaps of the touched capture
days are rewritten, and the intervals are put together from all days' gaps.
Distinct counts over an unbounded history are not supported as streaming
state, and this recompute is exact.
"""

from __future__ import annotations

from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tributary import session
from tributary.plans import telemetry as tl
from tributary.sources.snapshots import ENVELOPE, SNAPSHOT_SCHEMA

DEFAULT_TRIGGER = "300 seconds"
ANY_AGE = "36500d"


def snapshot_stream(spark: SparkSession, source_dir: str, file_format: str = "parquet",
                    max_files_per_trigger: int | None = None, max_file_age: str = ANY_AGE) -> DataFrame:
    """Streaming DataFrame of landed snapshots.

    ``parquet`` reads files that hold snapshot rows (path, envelope, body,
    corrupt text); ``json`` reads raw snapshot files, one document per file,
    taking the path from the file. After the first batch, files older than the
    newest one by more than ``max_file_age`` are never read; by default there
    is no such limit in practice, so backfilled files are read whenever they land.
    """
    reader = spark.readStream.option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_format == "parquet":
        return reader.schema(SNAPSHOT_SCHEMA).parquet(source_dir)
    raw = (
        reader.schema(T.StructType(list(ENVELOPE.fields) + [T.StructField("corrupt_record", T.StringType())]))
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "corrupt_record")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .json(source_dir)
    )
    return raw.select(F.col("_metadata.file_path").alias("file_path"), *[f.name for f in ENVELOPE.fields],
                      "corrupt_record")


def process_batch(spark: SparkSession, batch: DataFrame, silver_path: str, bronze_path: str | None = None,
                  gold_path: str | None = None, stream_id: str | None = None, batch_id: int = 0) -> None:
    """One flow step: land valid snapshots, merge Silver, then refresh Gold.

    A batch that is run again under its ``stream_id`` and ``batch_id`` replaces what it landed before.
    """
    if batch.isEmpty():
        return
    if bronze_path is not None:
        tl.land_snapshots(batch, bronze_path, stream_id, batch_id)
    days = tl.merge_by_day(spark, tl.clean_batch(batch), silver_path)
    if gold_path is not None and days:
        tl.refresh_gold(spark, silver_path, gold_path, days)


def start(spark: SparkSession, source_dir: str, silver_path: str, checkpoint: str, *,
          bronze_path: str | None = None, gold_path: str | None = None, file_format: str = "parquet",
          available_now: bool = False, trigger_interval: str = DEFAULT_TRIGGER,
          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the incremental flow; a batch every ``trigger_interval``, or all available files once.

    Several flows may land in one ``bronze_path``: each lands under its query's
    id, which stays the same when it is restarted from its ``checkpoint``.
    """
    session.prepare(spark)
    stream = snapshot_stream(spark, source_dir, file_format, max_files_per_trigger)

    stream_id: Future[str] = Future()  # known once the query has started, for which the first batch waits

    def step(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch.sparkSession, batch, silver_path, bronze_path, gold_path, stream_id.result(), batch_id)

    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    query = writer.start()
    stream_id.set_result(query.id)
    return query


def run_available(spark: SparkSession, source_dir: str, silver_path: str, checkpoint: str, **options) -> None:
    """Process every file not yet seen by ``checkpoint``, then stop."""
    query = start(spark, source_dir, silver_path, checkpoint, available_now=True, **options)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
