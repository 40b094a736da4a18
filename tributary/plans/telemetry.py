"""Bus telemetry: snapshots -> Bronze landing -> Silver pings -> Gold aggregates.

Silver is one row per (vehicle, capture instant), kept in Parquet partitioned
by the UTC capture day. Gold holds distinct active vehicles per route, sign and
hour, and the mean reporting interval per vehicle and route.

The first duplicate wins everywhere: files in path (landing) order, then route
and vehicle position inside a file, and rows already stored beat new ones.
Cleaning runs before deduplication, so an invalid ping never displaces a valid
one. Late pings are never dropped; they land in their own capture day.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.parsing import (
    iso_instant,
    is_missing,
    real_number,
    text_boolean,
    whole_number,
)
from tributary.operators.dedup import keep_first
from tributary.sources.snapshots import path_day, read_snapshot_table
from tributary.sources.tables import write_by_day

FLAT_COLUMNS = [
    "file_path", "route_pos", "vehicle_pos", "ingestion_timestamp_utc", "hr",
    "cl", "c", "sl", "qv", "p", "a", "ta", "px", "py",
]

EARTH_RADIUS_KM = 6371.0
SNAPSHOTS_PER_TASK = 250
# Up to so many partitions Spark writes shuffled rows straight to disk; for more, a task gathers all it sends in memory.
MOST_SPREAD_TASKS = 200

SILVER_COLUMNS = [
    "ingestion_timestamp_utc", "hora_referencia_api", "codigo_linha", "letreiro_linha",
    "sentido", "qtd_veiculos_linha", "prefixo_veiculo", "acessivel", "timestamp_captura",
    "latitude", "longitude",
]

SILVER_SCHEMA = (
    "ingestion_timestamp_utc timestamp, hora_referencia_api string, codigo_linha bigint, letreiro_linha string, "
    "sentido int, qtd_veiculos_linha int, prefixo_veiculo string, acessivel boolean, timestamp_captura timestamp, "
    "latitude double, longitude double"
)

# Landing order of a ping: file, then route and vehicle position in the file.
PING_ORDER = ["file_path", "route_pos", "vehicle_pos"]
PING_KEY = ["prefixo_veiculo", "timestamp_captura"]


# --------------------------------------------------------------------------- Bronze


def valid_bodies(snapshots: DataFrame) -> DataFrame:
    """Snapshots that parsed and whose body has a route list (an empty list is valid)."""
    return snapshots.filter(
        F.col("corrupt_record").isNull() & F.col("data").isNotNull() & F.col("data.l").isNotNull()
    )


def quarantine(snapshots: DataFrame) -> DataFrame:
    """Files that cannot be loaded, with the first reason: corrupt, no_data or no_routes."""
    reason = (
        F.when(F.col("corrupt_record").isNotNull(), F.lit("corrupt"))
        .when(F.col("data").isNull(), F.lit("no_data"))
        .when(F.col("data.l").isNull(), F.lit("no_routes"))
    )
    return (
        snapshots.select(
            "file_path",
            reason.alias("reason"),
            F.when(F.col("corrupt_record").isNotNull(), F.length("corrupt_record")).alias("n_chars"),
        )
        .filter(F.col("reason").isNotNull())
    )


def bronze_records(snapshots: DataFrame) -> DataFrame:
    """Valid snapshot bodies wrapped with ingestion time and source, with their UTC ingestion day."""
    ts = iso_instant(F.col("ingestion_timestamp_utc"))
    return valid_bodies(snapshots).select(
        "file_path",
        "ingestion_timestamp_utc",
        "source",
        "data",
        F.coalesce(F.to_date(ts), path_day("file_path")).alias("ingest_date"),
    )


def land_snapshots(snapshots: DataFrame, bronze_path: str, landing_id: str | None = None, batch_id: int = 0) -> None:
    """Add the valid bodies, untouched, as JSON partitioned by UTC ingestion day.

    Within a day the files of each landing and batch have a folder of their
    own. A stream lands under its own id, which its checkpoint keeps, so a batch
    that is run again replaces what it landed before, and no landing touches the
    files of another. Without a ``landing_id`` a new one is made. A file landed
    twice under two paths is kept twice.
    """
    bronze_records(snapshots).withColumns(
        {"landing_id": F.lit(landing_id or str(uuid.uuid4())), "batch_id": F.lit(batch_id)}
    ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("ignoreNullFields", "false").partitionBy(
        "ingest_date", "landing_id", "batch_id").json(bronze_path)


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Landed Bronze records with their ingestion day, landing and batch."""
    from pyspark.sql import types as T

    from tributary.sources.snapshots import ENVELOPE

    schema = T.StructType(
        [T.StructField("file_path", T.StringType()), *ENVELOPE.fields,
         T.StructField("ingest_date", T.DateType()), T.StructField("landing_id", T.StringType()),
         T.StructField("batch_id", T.LongType())]
    )
    return spark.read.schema(schema).json(bronze_path)


def unprocessed(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Distinct file paths not yet in the processed-files manifest (exact text)."""
    return files.select("file_path").distinct().join(manifest.select("file_path"), "file_path", "left_anti")


def grow_manifest(manifest: DataFrame, processed: DataFrame) -> DataFrame:
    """The manifest after a batch commits: each path once."""
    return manifest.select("file_path").unionByName(processed.select("file_path")).distinct()


# --------------------------------------------------------------------------- Silver


def flatten_positions(snapshots: DataFrame) -> DataFrame:
    """One untyped row per reported vehicle of the loadable snapshots.

    Routes with a null or empty vehicle list, and bodies with an empty route
    list, give no rows. Text values are copied unchanged.
    """
    bodies = valid_bodies(snapshots).select(
        "file_path", "ingestion_timestamp_utc", F.col("data.hr").alias("hr"), F.col("data.l").alias("routes"))
    # Fields are taken out before each explode, so that a row doesn't carry the list it came from.
    routes = bodies.select("file_path", "ingestion_timestamp_utc", "hr", F.posexplode("routes").alias("route_pos", "route")).select(
        "file_path", "ingestion_timestamp_utc", "hr", "route_pos", *[F.col(f"route.{c}").alias(c) for c in ("cl", "c", "sl", "qv", "vs")])
    vehicles = routes.select(
        "file_path", "route_pos", "ingestion_timestamp_utc", "hr", "cl", "c", "sl", "qv", F.posexplode("vs").alias("vehicle_pos", "v"))
    return vehicles.select(
        "file_path",
        F.col("route_pos").cast("int").alias("route_pos"),
        F.col("vehicle_pos").cast("int").alias("vehicle_pos"),
        "ingestion_timestamp_utc", "hr", "cl", "c", "sl", "qv",
        F.col("v.p").alias("p"),
        F.col("v.a").alias("a"),
        F.col("v.ta").alias("ta"),
        F.col("v.px").alias("px"),
        F.col("v.py").alias("py"),
    )


def type_pings(flat: DataFrame) -> DataFrame:
    """Typed Silver columns next to the landing-order columns of each flattened ping."""
    return flat.select(
        *PING_ORDER,
        "p", "ta", "px", "py",
        iso_instant(F.col("ingestion_timestamp_utc")).alias("ingestion_timestamp_utc"),
        F.col("hr").alias("hora_referencia_api"),
        whole_number(F.col("cl"), "bigint").alias("codigo_linha"),
        F.col("c").alias("letreiro_linha"),
        whole_number(F.col("sl"), "int").alias("sentido"),
        whole_number(F.col("qv"), "int").alias("qtd_veiculos_linha"),
        F.col("p").alias("prefixo_veiculo"),
        text_boolean(F.col("a")).alias("acessivel"),
        iso_instant(F.col("ta")).alias("timestamp_captura"),
        real_number(F.col("py")).alias("latitude"),
        real_number(F.col("px")).alias("longitude"),
    )


def _reject_reason():
    return (
        F.when(F.col("timestamp_captura").isNull(), F.lit("timestamp_captura"))
        .when(is_missing(F.col("latitude")), F.lit("latitude"))
        .when(is_missing(F.col("longitude")), F.lit("longitude"))
    )


def rejected_pings(typed: DataFrame) -> DataFrame:
    """Pings cleaning drops: capture time, latitude or longitude null or NaN, first failing field."""
    return typed.withColumn("reason", _reject_reason()).filter(F.col("reason").isNotNull()).select(
        *PING_ORDER, "p", "ta", "px", "py", "reason"
    )


def complete_pings(typed: DataFrame) -> DataFrame:
    """Pings with a capture time and both coordinates (no range checks)."""
    return typed.filter(_reject_reason().isNull())


def first_pings(clean: DataFrame) -> DataFrame:
    """One ping per (vehicle, capture instant), null vehicles equal, first in landing order."""
    return keep_first(clean, PING_KEY, PING_ORDER)


def clean_batch(snapshots: DataFrame) -> DataFrame:
    """Snapshots to clean, deduplicated pings that still carry their landing order."""
    return first_pings(complete_pings(type_pings(flatten_positions(snapshots))))


def build_silver(snapshots: DataFrame) -> DataFrame:
    """Full rebuild of Silver from every snapshot."""
    return clean_batch(snapshots).select(*SILVER_COLUMNS)


def write_silver(silver: DataFrame, path: str) -> None:
    """Write Silver by UTC capture day, replacing only the days present."""
    write_by_day(silver.select(*SILVER_COLUMNS), "timestamp_captura", path)


def read_silver(spark: SparkSession, path: str, days: Sequence | None = None) -> DataFrame:
    """Silver rows, optionally only of ``days`` (pruned to those partitions)."""
    df = spark.read.schema(f"{SILVER_SCHEMA}, data_captura date").parquet(path)
    if days is not None:
        df = df.filter(F.col("data_captura").isin(list(days)))
    return df


def merge_by_day(spark: SparkSession, batch: DataFrame, silver_path: str) -> list:
    """Merge a clean, deduplicated batch into day-partitioned Silver.

    Only the capture days the batch touches are read and rewritten. Stored
    rows win; batch rows whose (vehicle, instant) is already stored, null
    vehicles equal, are dropped. Returns the touched days. The list of days
    is bounded by the calendar, not by the data, so it is brought to the
    driver to become a partition filter. The batch is stored first, as both the
    list and the merge read it. The days' rows pass from their old files to the
    new ones in one job: Spark replaces partitions only when all new files are written.
    """
    batch = batch.select(*SILVER_COLUMNS).withColumn("data_captura", F.to_date("timestamp_captura")).checkpoint(eager=True)
    days = [r["data_captura"] for r in batch.select("data_captura").distinct().collect()]
    if not days:
        return []
    merged = batch
    try:
        stored = read_silver(spark, silver_path, days)
        cond = [batch[k].eqNullSafe(stored[k]) for k in PING_KEY] + [batch["data_captura"] == stored["data_captura"]]
        fresh = batch.join(stored.select(*PING_KEY, "data_captura"), cond, "left_anti")
        merged = stored.select(*SILVER_COLUMNS, "data_captura").unionByName(fresh)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    write_by_day(merged.drop("data_captura"), "timestamp_captura", silver_path)
    return days


def capture_day_counts(silver: DataFrame) -> DataFrame:
    """Rows and distinct non-null vehicles per UTC capture day."""
    return silver.groupBy(F.to_date("timestamp_captura").alias("data_captura")).agg(
        F.count(F.lit(1)).alias("linhas"), F.count_distinct("prefixo_veiculo").alias("veiculos")
    )


def audited_load(snapshots: DataFrame, silver_path: str) -> DataFrame:
    """Write a full Silver load, and return its one-row audit.

    Corrupt files, flattened rows, rows rejected by cleaning, duplicates
    removed and final rows are counted while the rows pass on their way to
    Silver, so the feed is read once. Rows that Spark has to work through again
    because an executor was lost on the way count again.
    """
    files, pings, kept = Observation("files"), Observation("pings"), Observation("kept")
    seen = snapshots.observe(files, F.count_if(F.col("corrupt_record").isNotNull()).alias("corrupt"))
    typed = type_pings(flatten_positions(seen)).observe(
        pings, F.count(F.lit(1)).alias("rows"), F.count_if(_reject_reason().isNotNull()).alias("invalid"))
    write_silver(first_pings(complete_pings(typed)).observe(kept, F.count(F.lit(1)).alias("rows")), silver_path)
    rows, invalid, final = pings.get["rows"], pings.get["invalid"], kept.get["rows"]
    return snapshots.sparkSession.createDataFrame(
        [(files.get["corrupt"], rows, invalid, rows - invalid - final, final)],
        "arquivos_corrompidos bigint, linhas_brutas bigint, linhas_invalidas bigint, linhas_duplicadas bigint, "
        "linhas_finais bigint")


# --------------------------------------------------------------------------- Gold


def active_per_hour(silver: DataFrame) -> DataFrame:
    """Exact distinct non-null vehicles per route, sign and UTC hour."""
    return (
        silver.filter(F.col("codigo_linha").isNotNull() & F.col("letreiro_linha").isNotNull())
        .groupBy(
            "codigo_linha",
            "letreiro_linha",
            F.date_trunc("hour", F.col("timestamp_captura")).alias("data_hora"),
        )
        .agg(F.count_distinct("prefixo_veiculo").alias("qtd_veiculos_ativos"))
    )


def route_daily_activity(silver: DataFrame) -> DataFrame:
    """Per route, sign and UTC capture day: pings, distinct vehicles, first and last capture.

    A daily coverage view of the feed; rows with a null route or sign are
    left out, as in the hourly activity table.
    """
    return (
        silver.filter(F.col("codigo_linha").isNotNull() & F.col("letreiro_linha").isNotNull())
        .groupBy("codigo_linha", "letreiro_linha", F.to_date("timestamp_captura").alias("data_captura"))
        .agg(
            F.count(F.lit(1)).alias("qtd_capturas"),
            F.count_distinct("prefixo_veiculo").alias("qtd_veiculos"),
            F.min("timestamp_captura").alias("primeira_captura"),
            F.max("timestamp_captura").alias("ultima_captura"),
        )
    )


def distance_km(latitude: str, longitude: str, other_latitude: str, other_longitude: str) -> Column:
    """Great-circle distance between two points, whose coordinates the named columns hold in degrees."""
    lat, other = F.radians(latitude), F.radians(other_latitude)
    half_chord = (F.pow(F.sin((other - lat) / 2), 2) + F.cos(lat) * F.cos(other)
                  * F.pow(F.sin(F.radians(F.col(other_longitude) - F.col(longitude)) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half_chord, F.lit(1.0))))


def route_speed(silver: DataFrame, longest_gap: int = 900) -> DataFrame:
    """Average speed per route and UTC hour, from the legs between consecutive pings of each vehicle.

    A leg counts if both pings are on one known route, at most ``longest_gap``
    seconds apart and have possible coordinates. Its length is the great-circle
    distance; the hour is that of its first ping. Speed is total distance over
    total time, so standing time counts.
    """
    ping = ["timestamp_captura", "codigo_linha", "latitude", "longitude"]
    following = F.lead(F.struct(*ping)).over(Window.partitionBy("prefixo_veiculo").orderBy("timestamp_captura"))
    legs = silver.filter(F.col("prefixo_veiculo").isNotNull()).select("prefixo_veiculo", *ping).select(
        *ping, following.alias("next"))
    seconds = (F.unix_micros("next.timestamp_captura") - F.unix_micros("timestamp_captura")) / 1e6
    possible = [F.col(f"{at}latitude").between(-90, 90) & F.col(f"{at}longitude").between(-180, 180) for at in ("", "next.")]
    counted = legs.filter((F.col("codigo_linha") == F.col("next.codigo_linha")) & (seconds <= longest_gap)
                          & possible[0] & possible[1])
    return counted.select(
        "codigo_linha", F.date_trunc("hour", "timestamp_captura").alias("data_hora"), seconds.alias("seconds"),
        distance_km("latitude", "longitude", "next.latitude", "next.longitude").alias("km"),
    ).groupBy("codigo_linha", "data_hora").agg(
        F.count(F.lit(1)).alias("qtd_trechos"), F.sum("km").alias("distancia_km"),
        (F.sum("km") / (F.sum("seconds") / 3600)).alias("velocidade_media_kmh"))


def bus_bunching(silver: DataFrame, seconds: int = 60, metres: int = 200) -> DataFrame:
    """Per route, direction and UTC hour, the share of pings with another bus of the route close by.

    Close is at most ``seconds`` earlier or later and ``metres`` away. Pings
    without a vehicle, route, direction or possible place are left out.

    Pings meet by route, time slot and band of latitude, each four times as wide
    as what counts as close. One side stands in its own slot and band, the other
    also in those it comes close to, so a semi-join finds every close pair and
    counts a ping once, and only pings near a border are copied. A group holds
    what one route reports in a slot, however long the feed is.
    """
    route = ["codigo_linha", "sentido"]
    pings = silver.select(*route, "prefixo_veiculo", "timestamp_captura", "latitude", "longitude").dropna(
        subset=[*route, "prefixo_veiculo"]).filter(
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    reach = {"slot": seconds * 1_000_000, "band": math.degrees(metres / 1000 / EARTH_RADIUS_KM) * 1.001}
    place = {"slot": F.unix_micros("timestamp_captura"), "band": F.col("latitude")}
    cell = lambda c, shift=0: F.floor((place[c] + F.lit(shift * reach[c])) / F.lit(4 * reach[c]))
    placed = pings.withColumns({c: cell(c) for c in place})
    close_to = lambda c: F.explode(F.sequence(cell(c, -1), cell(c, 1))).alias(f"o_{c}")
    others = pings.select("*", close_to("slot")).select("*", close_to("band")).select(
        *[F.col(c).alias(f"o_{c}") for c in pings.columns], "o_slot", "o_band")
    apart = F.abs(F.unix_micros("timestamp_captura") - F.unix_micros("o_timestamp_captura"))
    near = placed.join(others, [
        *[F.col(c) == F.col(f"o_{c}") for c in (*route, "slot", "band")],
        F.col("prefixo_veiculo") != F.col("o_prefixo_veiculo"), apart <= seconds * 1_000_000,
        distance_km("latitude", "longitude", "o_latitude", "o_longitude") * 1000 <= metres], "left_semi")
    hour = F.date_trunc("hour", "timestamp_captura").alias("data_hora")
    counted = pings.select(*route, hour, F.lit(1).alias("all"), F.lit(0).alias("near")).unionByName(
        near.select(*route, hour, F.lit(0).alias("all"), F.lit(1).alias("near")))
    return counted.groupBy(*route, "data_hora").agg(
        F.sum("all").alias("qtd_capturas"), F.sum("near").alias("qtd_agrupadas"),
        (100.0 * F.sum("near") / F.sum("all")).alias("percentual_agrupado"))


def daily_gaps(silver: DataFrame) -> DataFrame:
    """Per vehicle, UTC capture day and route: total and number of the gaps within the day, first and last ping.

    Gaps are taken per vehicle across routes, in microseconds; a gap belongs
    to the route of the later ping.
    """
    at = F.unix_micros("timestamp_captura")
    pings = silver.filter(F.col("prefixo_veiculo").isNotNull()).select(
        F.to_date("timestamp_captura").alias("dia"), "prefixo_veiculo", "codigo_linha", at.alias("at"))
    before = F.lag("at").over(Window.partitionBy("prefixo_veiculo", "dia").orderBy("at"))
    return pings.withColumn("gap", F.col("at") - before).groupBy("dia", "prefixo_veiculo", "codigo_linha").agg(
        F.sum("gap").alias("soma"), F.count("gap").alias("qtd"),
        F.min("at").alias("primeira"), F.max("at").alias("ultima"))


def intervals_of_days(daily: DataFrame) -> DataFrame:
    """Mean gap, gap count and gap count + 1 per vehicle and route, from ``daily_gaps`` rows.

    The gap from a vehicle's last ping of one day to its first of the next is
    added here. Rows with a null route are dropped only after that.
    """
    edges = daily.groupBy("prefixo_veiculo", "dia").agg(
        F.min(F.struct("primeira", "codigo_linha")).alias("abre"), F.max("ultima").alias("ultima"))
    night = F.col("abre.primeira") - F.lag("ultima").over(Window.partitionBy("prefixo_veiculo").orderBy("dia"))
    across = edges.select("prefixo_veiculo", "abre.codigo_linha", night.alias("soma")).withColumn(
        "qtd", F.col("soma").isNotNull().cast("bigint"))
    gaps = daily.select("prefixo_veiculo", "codigo_linha", "soma", "qtd").unionByName(across)
    return (
        gaps.filter(F.col("codigo_linha").isNotNull())
        .groupBy("prefixo_veiculo", "codigo_linha")
        .agg(F.sum("soma").alias("soma"), F.sum("qtd").alias("qtd_intervalos_calculados"))
        .select("prefixo_veiculo", "codigo_linha",
                (F.try_divide("soma", "qtd_intervalos_calculados") / F.lit(1e6)).alias("intervalo_medio_segundos"),
                "qtd_intervalos_calculados", (F.col("qtd_intervalos_calculados") + 1).alias("qtd_capturas_total"))
    )


def reporting_intervals(silver: DataFrame) -> DataFrame:
    """Mean gap, gap count and gap count + 1 per vehicle and route, over all of Silver."""
    return intervals_of_days(daily_gaps(silver))


def ordered_activity(gold: DataFrame) -> DataFrame:
    """Activity in hour, then route order."""
    return gold.orderBy("data_hora", "codigo_linha", "letreiro_linha")


def ordered_intervals(gold: DataFrame) -> DataFrame:
    """Intervals by mean gap, nulls last."""
    return gold.orderBy(F.asc_nulls_last("intervalo_medio_segundos"), "prefixo_veiculo", "codigo_linha")


ACTIVITY_TABLE = "veiculos_ativos_por_linha_hora"
INTERVAL_TABLE = "intervalo_atualizacao_por_veiculo"
ACTIVITY_SCHEMA = "codigo_linha bigint, letreiro_linha string, data_hora timestamp, qtd_veiculos_ativos bigint"
DAILY_GAPS_TABLE = "intervalos_por_dia"
DAILY_GAPS_SCHEMA = ("prefixo_veiculo string, codigo_linha bigint, soma bigint, qtd bigint, primeira bigint, "
                     "ultima bigint, dia date")
INTERVAL_SCHEMA = ("prefixo_veiculo string, codigo_linha bigint, intervalo_medio_segundos double, "
                   "qtd_intervalos_calculados bigint, qtd_capturas_total bigint")
ACTIVITY_COLUMNS = ["codigo_linha", "letreiro_linha", "data_hora", "qtd_veiculos_ativos"]


def refresh_gold(spark: SparkSession, silver_path: str, gold_path: str, days: Sequence | None = None) -> None:
    """Recompute the Gold tables from stored Silver and replace them.

    Activity and the gaps within a day are stored by UTC day. With ``days``
    (the capture days a batch touched) only those Silver partitions are read
    and only those days are rewritten. The interval table follows from the
    stored gaps, one row per vehicle, route and day, not from the pings.
    """
    silver = read_silver(spark, silver_path, days)
    activity = active_per_hour(silver).withColumn("dia", F.to_date("data_hora"))
    for table, name in ((activity, ACTIVITY_TABLE), (daily_gaps(silver), DAILY_GAPS_TABLE)):
        table.hint("rebalance", F.col("dia")).write.partitionBy("dia").mode("overwrite").option(
            "partitionOverwriteMode", "static" if days is None else "dynamic").parquet(f"{gold_path}/{name}")
    daily = spark.read.schema(DAILY_GAPS_SCHEMA).parquet(f"{gold_path}/{DAILY_GAPS_TABLE}")
    intervals_of_days(daily).write.mode("overwrite").parquet(f"{gold_path}/{INTERVAL_TABLE}")


def read_activity(spark: SparkSession, gold_path: str) -> DataFrame:
    """The stored activity table, in hour then route order."""
    stored = spark.read.schema(f"{ACTIVITY_SCHEMA}, dia date").parquet(f"{gold_path}/{ACTIVITY_TABLE}")
    return ordered_activity(stored.select(*ACTIVITY_COLUMNS))


def read_intervals(spark: SparkSession, gold_path: str) -> DataFrame:
    """The stored interval table, by mean gap."""
    return ordered_intervals(spark.read.schema(INTERVAL_SCHEMA).parquet(f"{gold_path}/{INTERVAL_TABLE}"))


def spread(snapshots: DataFrame) -> DataFrame:
    """Spread snapshots over tasks that hold some ``SNAPSHOTS_PER_TASK`` each, one per core at least.

    A snapshot row carries a whole polled document with hundreds of pings, so
    a few well-compressed files can hold all the work. Hashing rows by path
    gives every core documents to flatten, and a task sorts no more pings when
    the feed is longer. A long feed is spread over ``MOST_SPREAD_TASKS``, which then
    hold more snapshots: with more tasks, each reader would keep all documents of its
    split in memory at once. A scan that already has enough splits is left as it is.
    """
    cores = snapshots.sparkSession.sparkContext.defaultParallelism
    tasks = max(cores, min(MOST_SPREAD_TASKS, math.ceil(snapshots.count() / SNAPSHOTS_PER_TASK)))
    if snapshots.rdd.getNumPartitions() >= tasks:
        return snapshots
    return snapshots.repartition(tasks, "file_path")


def gold_preview(spark: SparkSession, gold_path: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of each sorted Gold table, numbered by ``posicao``."""
    # The few rows kept are numbered in one task; the tables themselves are not.
    shown = []
    for name, rows, order in (
        (ACTIVITY_TABLE, read_activity(spark, gold_path), ["data_hora", "codigo_linha", "letreiro_linha"]),
        (INTERVAL_TABLE, read_intervals(spark, gold_path),
         [F.asc_nulls_last("intervalo_medio_segundos"), "prefixo_veiculo", "codigo_linha"]),
    ):
        place = F.row_number().over(Window.orderBy(*order)).cast("int")
        shown.append(rows.limit(n).select(F.lit(name).alias("tabela"), place.alias("posicao"), "*"))
    return shown[0].unionByName(shown[1], allowMissingColumns=True).select(
        "tabela", "posicao", *ACTIVITY_COLUMNS, "prefixo_veiculo", "intervalo_medio_segundos",
        "qtd_intervalos_calculados", "qtd_capturas_total")


def snapshots_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed snapshot table of a data folder."""
    return spread(read_snapshot_table(spark, f"{data_dir.rstrip('/')}/position_snapshots.parquet"))
