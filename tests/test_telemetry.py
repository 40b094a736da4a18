"""Telemetry: flattening, cleaning, first-wins dedup, Gold aggregates and the day merge.

Snapshot documents here are small invented examples built by the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from tributary.plans import telemetry as tl
from tributary.plans import telemetry_jobs
from tributary.sources.snapshots import SNAPSHOT_SCHEMA


def vehicle(p, ta, py="-23.5", px="-46.6", a="true"):
    return {"p": p, "a": a, "ta": ta, "px": px, "py": py}


def snapshot(path, routes, ingested="2026-07-10T15:00:10+00:00", corrupt=None, body=True):
    data = {"hr": "12:00", "l": routes} if body else None
    return {"file_path": path, "ingestion_timestamp_utc": ingested, "source": "feed", "data": data,
            "corrupt_record": corrupt}


def route(cl, c, vehicles, sl="1", qv="2"):
    return {"cl": cl, "c": c, "sl": sl, "qv": qv, "vs": vehicles}


def frame(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


# Three vehicles on both sides of a full hour.
FLEET = [vehicle("north", "2026-07-10T08:59:40+02:00", "48.2", "16.3"), vehicle("east", "2026-07-10T09:00:00+02:00", "48.1", "16.5"),
         vehicle("south", "2026-07-10T09:41:17+02:00", "48.0", "16.4")]


def test_flatten_keeps_order_and_route_code(spark):
    snaps = frame(spark, [snapshot("bronze/data=2026-07-10/a.json", [route("7", "Ring", FLEET), route("8", "Spur", FLEET[:1])])])
    rows = tl.flatten_positions(snaps).orderBy(*tl.PING_ORDER).collect()
    assert [(r["cl"], r["p"]) for r in rows] == [("7", "north"), ("7", "east"), ("7", "south"), ("8", "north")]


def test_empty_route_list_and_empty_vehicles_give_no_rows(spark):
    snaps = frame(spark, [snapshot("a", []), snapshot("b", [route("1", "x", [])]), snapshot("c", [route("1", "x", None)]),
                          snapshot("d", None), snapshot("e", None, body=False), snapshot("f", None, corrupt="{trunc")])
    assert tl.flatten_positions(snaps).count() == 0
    reasons = {r["file_path"]: r["reason"] for r in tl.quarantine(snaps).collect()}
    assert reasons == {"d": "no_routes", "e": "no_data", "f": "corrupt"}


def test_missing_coordinate_is_rejected(spark):
    snaps = frame(spark, [snapshot("a", [route("7", "Ring", [vehicle("lost", "2026-07-10T09:10:00Z", py=None), FLEET[2]])])])
    silver = tl.build_silver(snaps)
    assert [r["prefixo_veiculo"] for r in silver.collect()] == ["south"]
    assert [r["reason"] for r in tl.rejected_pings(tl.type_pings(tl.flatten_positions(snaps))).collect()] == ["latitude"]


def test_nan_time_only_and_empty_values_are_rejected_in_field_order(spark):
    vs = [vehicle("1", "12:00:05"), vehicle("2", "2026-07-10T12:00:05Z", py="NaN"),
          vehicle("3", "2026-07-10T12:00:05Z", px=""), vehicle("4", None)]
    typed = tl.type_pings(tl.flatten_positions(frame(spark, [snapshot("a", [route("1", "x", vs)])])))
    reasons = {r["p"]: r["reason"] for r in tl.rejected_pings(typed).collect()}
    assert reasons == {"1": "timestamp_captura", "2": "latitude", "3": "longitude", "4": "timestamp_captura"}


def test_duplicates_keep_the_first_in_landing_order(spark):
    # The same instant written with another offset, in a file that landed later but is listed first.
    again = [vehicle("east", "2026-07-10T07:00:00Z", py="1.5")]
    snaps = frame(spark, [snapshot("bronze/data=2026-07-10/b.json", [route("1", "x", again)]),
                          snapshot("bronze/data=2026-07-10/a.json", [route("1", "x", FLEET)])])
    silver = {r["prefixo_veiculo"]: r["latitude"] for r in tl.build_silver(snaps).collect()}
    assert silver == {"north": 48.2, "east": 48.1, "south": 48.0}


def test_null_vehicles_with_equal_time_are_one_key(spark):
    vs = [vehicle(None, "2026-07-10T12:00:05Z", py="-1"), vehicle(None, "2026-07-10T12:00:05Z", py="-2")]
    silver = tl.build_silver(frame(spark, [snapshot("a", [route("1", "x", vs)])])).collect()
    assert [r["latitude"] for r in silver] == [-1.0]


def test_casts(spark):
    vs = [vehicle("7", "2026-07-10T22:30:00-03:00", a="false")]
    snaps = frame(spark, [snapshot("a", [route("34012.0", "x", vs, sl="2", qv="3.0")], ingested="2026-07-11T01:31:00Z")])
    r = tl.build_silver(snaps).first()
    assert r["codigo_linha"] == 34012 and r["sentido"] == 2 and r["qtd_veiculos_linha"] == 3
    assert r["acessivel"] is False
    assert r["timestamp_captura"] == dt.datetime(2026, 7, 11, 1, 30)
    assert r["ingestion_timestamp_utc"] == dt.datetime(2026, 7, 11, 1, 31)


def test_activity_per_hour_counts_distinct_vehicles(spark):
    more = [vehicle("east", "2026-07-10T07:30:00Z"), vehicle(None, "2026-07-10T07:31:00Z")]
    rows = tl.active_per_hour(tl.build_silver(frame(spark, [snapshot("a", [route("7", "Ring", FLEET + more)])]))).collect()
    assert {r["data_hora"].hour: r["qtd_veiculos_ativos"] for r in rows} == {6: 1, 7: 2}


def test_intervals_cross_routes_and_count_plus_one(spark):
    vs_a = [vehicle("v", "2026-07-10T12:00:00Z"), vehicle("v", "2026-07-10T12:01:00Z")]
    vs_b = [vehicle("v", "2026-07-10T12:03:00Z")]
    snaps = frame(spark, [snapshot("a", [route("1", "A", vs_a), route("2", "B", vs_b)])])
    got = {r["codigo_linha"]: (r["intervalo_medio_segundos"], r["qtd_intervalos_calculados"], r["qtd_capturas_total"])
           for r in tl.reporting_intervals(tl.build_silver(snaps)).collect()}
    assert got == {1: (60.0, 1, 2), 2: (120.0, 1, 2)}


def test_single_ping_has_no_interval(spark):
    snaps = frame(spark, [snapshot("a", [route("1", "A", [vehicle("v", "2026-07-10T12:00:00Z")])])])
    r = tl.reporting_intervals(tl.build_silver(snaps)).first()
    assert (r["intervalo_medio_segundos"], r["qtd_intervalos_calculados"], r["qtd_capturas_total"]) == (None, 0, 1)


def test_silver_is_written_by_utc_capture_day(spark, tmp_path):
    vs = [vehicle("7", "2026-07-10T22:30:00-03:00")]
    path = str(tmp_path / "silver")
    tl.write_silver(tl.build_silver(frame(spark, [snapshot("a", [route("1", "x", vs)])])), path)
    assert [d for d in sorted(os.listdir(path)) if d.startswith("data_captura=")] == ["data_captura=2026-07-11"]


def test_merge_rewrites_only_touched_days_and_stored_rows_win(spark, tmp_path):
    path = str(tmp_path / "silver")
    old = [vehicle("7", "2026-06-10T10:00:00Z", py="-1"), vehicle("8", "2026-07-10T10:00:00Z", py="-1")]
    tl.write_silver(tl.build_silver(frame(spark, [snapshot("bronze/data=2026-07-10/a.json", [route("1", "x", old)])])), path)
    untouched = sorted(os.listdir(f"{path}/data_captura=2026-07-10"))
    late = [vehicle("7", "2026-06-10T10:00:00Z", py="-9"), vehicle("9", "2026-06-10T11:00:00Z", py="-9")]
    batch = tl.clean_batch(frame(spark, [snapshot("bronze/data=2026-07-11/b.json", [route("1", "x", late)])]))
    days = tl.merge_by_day(spark, batch, path)
    assert days == [dt.date(2026, 6, 10)]
    assert sorted(os.listdir(f"{path}/data_captura=2026-07-10")) == untouched
    june = {r["prefixo_veiculo"]: r["latitude"] for r in tl.read_silver(spark, path, days).collect()}
    assert june == {"7": -1.0, "9": -9.0}
    # A replayed batch changes nothing.
    tl.merge_by_day(spark, batch, path)
    assert spark.read.parquet(path).count() == 3


def test_merge_plan_reads_only_touched_partitions(spark, tmp_path):
    path = str(tmp_path / "silver")
    rows = [vehicle("7", "2026-06-10T10:00:00Z"), vehicle("8", "2026-07-10T10:00:00Z")]
    tl.write_silver(tl.build_silver(frame(spark, [snapshot("a", [route("1", "x", rows)])])), path)
    plan = tl.read_silver(spark, path, [dt.date(2026, 6, 10)])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(data_captura" in plan and "2026-06-10" in plan


def test_a_load_is_counted_while_it_is_written(spark, tmp_path):
    vs = FLEET + [FLEET[0], FLEET[1], vehicle("x", None)]
    snaps = frame(spark, [snapshot("a", [route("1", "x", vs)]), snapshot("b", None, corrupt="{"), snapshot("c", None, body=False)])
    r = tl.audited_load(snaps, str(tmp_path / "silver")).first().asDict()
    assert r == {"arquivos_corrompidos": 1, "linhas_brutas": 6, "linhas_invalidas": 1, "linhas_duplicadas": 2,
                 "linhas_finais": 3}
    assert tl.read_silver(spark, str(tmp_path / "silver")).count() == 3
    nothing = tl.audited_load(frame(spark, []), str(tmp_path / "empty")).first()
    assert set(nothing) == {0}


def test_landing_keeps_valid_bodies_and_reads_back(spark, tmp_path):
    snaps = frame(spark, [snapshot("bronze/data=2026-07-10/a.json", []),
                          snapshot("bronze/data=2026-07-09/b.json", [route("1", "x", FLEET)], ingested="bad"),
                          snapshot("c", None), snapshot("d", None, body=False)])
    path = str(tmp_path / "bronze")
    tl.land_snapshots(snaps, path)
    landed = {r["file_path"]: (r["ingest_date"], len(r["data"]["l"])) for r in tl.read_bronze(spark, path).collect()}
    assert landed == {"bronze/data=2026-07-10/a.json": (dt.date(2026, 7, 10), 0),
                      "bronze/data=2026-07-09/b.json": (dt.date(2026, 7, 9), 1)}


def test_raw_json_files_are_read_with_paths_and_corrupt_text(spark, tmp_path):
    from tributary.sources.snapshots import read_snapshot_files

    day = tmp_path / "bronze" / "data=2026-07-10"
    day.mkdir(parents=True)
    (day / "posicoes_1.json").write_text(
        '{\n "ingestion_timestamp_utc": "2026-07-10T15:00:00Z",\n "source": "feed",\n'
        ' "data": {"hr": "12:00", "l": [{"cl": 1, "c": "x", "sl": 1, "qv": 1,'
        ' "vs": [{"p": "1", "a": true, "ta": "2026-07-10T12:00:00Z", "px": -46.6, "py": -23.5}]}]}\n}\n'
    )
    # Deliberately truncated file, made up for the test.
    (day / "posicoes_2.json").write_text('{"ingestion_timestamp_utc": "2026-07-10T15:05:00Z", "data": {"l": [')
    snaps = read_snapshot_files(spark, str(tmp_path / "bronze")).cache()
    assert snaps.filter(F.col("corrupt_record").isNotNull()).count() == 1
    silver = tl.build_silver(snaps).collect()
    assert [(r["prefixo_veiculo"], r["codigo_linha"], r["acessivel"]) for r in silver] == [("1", 1, True)]


def test_a_longer_feed_is_spread_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(tl, "SNAPSHOTS_PER_TASK", 2)
    feed = frame(spark, [snapshot(f"bronze/data=2026-07-10/{i:02d}.json", []) for i in range(40)]).coalesce(1)
    spread = tl.spread(feed)
    assert spread.rdd.getNumPartitions() == 20 and spread.count() == 40


def test_a_very_long_feed_is_spread_without_gathering_documents_in_memory(spark):
    # More than 200 partitions make every reader hold all documents it sends.
    feed = spark.range(0, 60_000, 1, 1).select(F.format_string("bronze/%05d.json", "id").alias("file_path"))
    spread = tl.spread(feed)
    assert spread.rdd.getNumPartitions() == 200 and spread.distinct().count() == 60_000


def test_pings_do_not_carry_the_lists_they_come_from(spark):
    flat = tl.flatten_positions(frame(spark, [snapshot("a.json", [route("1", "A", [vehicle("v", "2026-07-10T12:00:00Z")])])]))
    plan = flat._jdf.queryExecution().optimizedPlan().toString()
    generators = [line for line in plan.splitlines() if "Generate posexplode" in line]
    assert len(generators) == 2
    # Spark lists the columns that a generator leaves out of its output.
    assert all("[]" not in line for line in generators), plan


def test_a_long_feed_is_cut_finer_than_the_session_says(spark, sf0001, capsys):
    few = "spark.sql.shuffle.partitions"
    before = spark.conf.get(few)
    spark.conf.set(few, "3")
    try:
        tl.first_pings(telemetry_jobs.flatten_snapshot_pings(spark, sf0001).selectExpr(
            "*", "p prefixo_veiculo", "ta timestamp_captura")).explain()
    finally:
        spark.conf.set(few, before)
    # The shuffle by vehicle and instant starts from many parts, so what a task sorts doesn't grow with the feed.
    assert re.search(r"hashpartitioning\(prefixo_veiculo#\d+, timestamp_captura#\d+, 200\)", capsys.readouterr().out)
