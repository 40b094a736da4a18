"""Runnable telemetry jobs: each takes a session and the folder of input tables.

Jobs that write tables do so in a fresh run folder below the cluster's
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary import session
from tributary.plans import telemetry as tl
from tributary.sources.snapshots import path_day

# Files landed on or before this day form the already-processed part of the feed.
PROCESSED_UNTIL = dt.date(2026, 6, 7)


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    session.cut_shuffles(spark)
    return tl.snapshots_from(spark, data_dir)


def flatten_snapshot_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One untyped row per reported vehicle, before any cleaning."""
    return tl.flatten_positions(_snapshots(spark, data_dir))


def rejected_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened pings that cleaning drops, with the first failing field."""
    return tl.rejected_pings(tl.type_pings(tl.flatten_positions(_snapshots(spark, data_dir))))


def _written_silver(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    snaps = _snapshots(spark, data_dir)
    path = session.run_folder(spark, "silver")
    tl.write_silver(tl.build_silver(snaps), path)
    return path, tl.read_silver(spark, path)


def build_silver_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full Silver rebuild written by UTC capture day, read back."""
    _, silver = _written_silver(spark, data_dir)
    return silver.select(*tl.SILVER_COLUMNS)


def silver_capture_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct vehicles per capture-day partition of the written Silver."""
    _, silver = _written_silver(spark, data_dir)
    return tl.capture_day_counts(silver)


def route_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pings, vehicles and capture span per route and sign of the written Silver."""
    _, silver = _written_silver(spark, data_dir)
    return tl.route_daily_activity(silver)


def route_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average speed per route and UTC hour of the written Silver."""
    _, silver = _written_silver(spark, data_dir)
    return tl.route_speed(silver)


def bus_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of positions with another bus of the route close by, per route, direction and UTC hour."""
    _, silver = _written_silver(spark, data_dir)
    return tl.bus_bunching(silver)


def silver_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row audit of a full Silver load, counted while Silver is written."""
    return tl.audited_load(_snapshots(spark, data_dir), session.run_folder(spark, "silver"))


def snapshot_file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unloadable snapshot files with their reason, written beside the Silver load."""
    snaps = _snapshots(spark, data_dir)
    run = session.run_folder(spark, "silver-load")
    tl.write_silver(tl.build_silver(snaps), f"{run}/silver")
    tl.quarantine(snaps).write.mode("overwrite").parquet(f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine")


def land_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze landing of the valid bodies, read back from the JSON it wrote."""
    snaps = _snapshots(spark, data_dir)
    bronze = session.run_folder(spark, "bronze")
    tl.land_snapshots(snaps, bronze)
    landed = tl.read_bronze(spark, bronze)
    from tributary.functions.parsing import iso_instant

    return landed.select(
        "file_path",
        "ingest_date",
        iso_instant(F.col("ingestion_timestamp_utc")).alias("ingestion_timestamp_utc"),
        "source",
        F.size("data.l").cast("int").alias("n_routes"),
    )


def unprocessed_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files not in the processed-files manifest; the grown manifest is written after."""
    snaps = _snapshots(spark, data_dir)
    run = session.run_folder(spark, "manifest")
    manifest = snaps.filter(path_day("file_path") <= F.lit(PROCESSED_UNTIL)).select("file_path").distinct()
    manifest.write.mode("overwrite").parquet(f"{run}/manifest-0")
    stored = spark.read.parquet(f"{run}/manifest-0")
    todo = tl.unprocessed(snaps, stored)
    todo.write.mode("overwrite").parquet(f"{run}/batch")
    batch = spark.read.parquet(f"{run}/batch")
    tl.grow_manifest(stored, batch).write.mode("overwrite").parquet(f"{run}/manifest-1")
    return batch


def merge_snapshot_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the files after the processed day into the Silver built from the earlier ones.

    Returns every row of the merged Silver on the days the batch touched.
    """
    snaps = _snapshots(spark, data_dir)
    silver_path = session.run_folder(spark, "silver")
    early = path_day("file_path") <= F.lit(PROCESSED_UNTIL)
    tl.write_silver(tl.build_silver(snaps.filter(early)), silver_path)
    batch = tl.clean_batch(snaps.filter(~early | path_day("file_path").isNull()))
    days = tl.merge_by_day(spark, batch, silver_path)
    return tl.read_silver(spark, silver_path, days).select(
        "data_captura", "prefixo_veiculo", "timestamp_captura", "codigo_linha",
        "letreiro_linha", "latitude", "longitude", "ingestion_timestamp_utc",
    )


def _gold(spark: SparkSession, data_dir: str) -> str:
    silver_path, _ = _written_silver(spark, data_dir)
    gold = session.run_folder(spark, "gold")
    tl.refresh_gold(spark, silver_path, gold)
    return gold


def active_vehicles_per_route_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold activity table, recomputed in full from Silver and replaced."""
    return tl.read_activity(spark, _gold(spark, data_dir))


def vehicle_report_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold interval table, recomputed in full from Silver and replaced."""
    gold = _gold(spark, data_dir)
    return tl.read_intervals(spark, gold)


def gold_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """A short look at both Gold tables after a load: the first five rows of each."""
    return tl.gold_preview(spark, _gold(spark, data_dir))
