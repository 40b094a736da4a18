"""The incremental flow: files arrive over time, restarts resume, replays change nothing.

Snapshot documents here are small invented examples built by the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import time
from collections import Counter

import pytest

from tests.test_telemetry import frame, route, snapshot, vehicle
from tributary.plans import telemetry as tl
from tributary.streaming import snapshots as stream


def _rows(df):
    return Counter(tuple(r) for r in df.select(*tl.SILVER_COLUMNS).collect())


FILES = [
    snapshot("bronze/data=2026-07-10/a.json", [route("1", "A", [vehicle("v", "2026-07-10T12:00:00Z", py="-1"),
                                                                vehicle("w", "2026-07-10T12:00:00Z")])]),
    snapshot("bronze/data=2026-07-10/b.json", [route("1", "A", [vehicle("v", "2026-07-10T12:00:00Z", py="-2"),
                                                                vehicle("v", "2026-07-10T12:05:00Z")])]),
    snapshot("bronze/data=2026-07-11/c.json", [route("2", "B", [vehicle("x", "2026-06-01T08:00:00Z")])]),
    snapshot("bronze/data=2026-07-11/d.json", None, corrupt='{"data": '),
]


def test_stream_in_waves_equals_full_rebuild(spark, tmp_path):
    source, silver, ckpt, gold = (str(tmp_path / n) for n in ("landing", "silver", "ckpt", "gold"))
    for i, f in enumerate(FILES):
        frame(spark, [f]).coalesce(1).write.mode("append").parquet(source)
        stream.run_available(spark, source, silver, ckpt, gold_path=gold, max_files_per_trigger=1)
    full = tl.build_silver(frame(spark, FILES))
    assert _rows(spark.read.parquet(silver)) == _rows(full)
    # The late ping landed in its own capture day.
    assert "data_captura=2026-06-01" in os.listdir(silver)
    activity = tl.read_activity(spark, gold)
    assert Counter(tuple(r) for r in activity.collect()) == Counter(tuple(r) for r in tl.active_per_hour(full).collect())


def test_late_pings_correct_stored_intervals(spark, tmp_path):
    source, silver, ckpt, gold = (str(tmp_path / n) for n in ("landing", "silver", "ckpt", "gold"))
    waves = [[("1", "2026-07-10T23:59:00Z"), ("2", "2026-07-12T00:01:00Z")],
             [("2", "2026-07-11T12:00:00Z"), ("1", "2026-07-11T12:00:30Z")],  # between two stored days
             [("1", "2026-07-10T23:58:00Z"), ("2", "2026-07-12T00:01:00.5Z")]]
    for i, pings in enumerate(waves):
        landed = snapshot(f"bronze/data=2026-07-13/{i}.json", [route(c, "A", [vehicle("v", at)]) for c, at in pings])
        frame(spark, [landed]).coalesce(1).write.mode("append").parquet(source)
        stream.run_available(spark, source, silver, ckpt, gold_path=gold)
    gaps: dict[int, list[float]] = {}
    at = lambda ping: dt.datetime.fromisoformat(ping[1])
    ordered = sorted((p for wave in waves for p in wave), key=at)
    for before, ping in zip(ordered, ordered[1:]):
        gaps.setdefault(int(ping[0]), []).append((at(ping) - at(before)).total_seconds())
    got = {r["codigo_linha"]: (r["intervalo_medio_segundos"], r["qtd_intervalos_calculados"])
           for r in tl.read_intervals(spark, gold).collect()}
    assert got == {c: (pytest.approx(sum(g) / len(g)), len(g)) for c, g in gaps.items()}


def test_restart_without_new_files_does_no_work(spark, tmp_path):
    source, silver, ckpt = (str(tmp_path / n) for n in ("landing", "silver", "ckpt"))
    frame(spark, FILES[:2]).coalesce(1).write.mode("append").parquet(source)
    stream.run_available(spark, source, silver, ckpt)
    before = sorted(os.listdir(f"{silver}/data_captura=2026-07-10"))
    stream.run_available(spark, source, silver, ckpt)
    assert sorted(os.listdir(f"{silver}/data_captura=2026-07-10")) == before


def test_replayed_rows_change_nothing(spark, tmp_path):
    source, silver, ckpt = (str(tmp_path / n) for n in ("landing", "silver", "ckpt"))
    frame(spark, FILES[:2]).coalesce(1).write.mode("append").parquet(source)
    stream.run_available(spark, source, silver, ckpt)
    first = _rows(spark.read.parquet(silver))
    # The same documents land again in a new file.
    frame(spark, FILES[:2]).coalesce(1).write.mode("append").parquet(source)
    stream.run_available(spark, source, silver, ckpt)
    assert _rows(spark.read.parquet(silver)) == first


def test_files_of_any_age_are_read(spark, tmp_path):
    source, silver, ckpt = (str(tmp_path / n) for n in ("landing", "silver", "ckpt"))
    frame(spark, FILES[:1]).coalesce(1).write.mode("append").parquet(source)
    stream.run_available(spark, source, silver, ckpt)
    seen = set(os.listdir(source))
    frame(spark, FILES[2:3]).coalesce(1).write.mode("append").parquet(source)
    old = time.time() - 10 * 86400
    for name in set(os.listdir(source)) - seen:
        os.utime(f"{source}/{name}", (old, old))
    stream.run_available(spark, source, silver, ckpt)
    assert _rows(spark.read.parquet(silver)) == _rows(tl.build_silver(frame(spark, [FILES[0], FILES[2]])))


def test_a_batch_that_failed_after_landing_lands_once(spark, tmp_path, monkeypatch):
    source, silver, ckpt, bronze = (str(tmp_path / n) for n in ("landing", "silver", "ckpt", "bronze"))
    frame(spark, FILES).coalesce(1).write.mode("append").parquet(source)

    def fail(*_):
        raise RuntimeError("merge failed")

    with monkeypatch.context() as broken:
        broken.setattr(tl, "merge_by_day", fail)
        with pytest.raises(Exception, match="merge failed"):
            stream.run_available(spark, source, silver, ckpt, bronze_path=bronze)
    assert tl.read_bronze(spark, bronze).count() == 3
    stream.run_available(spark, source, silver, ckpt, bronze_path=bronze)
    assert sorted(r.file_path for r in tl.read_bronze(spark, bronze).collect()) == [f["file_path"] if isinstance(f, dict) else f[0] for f in FILES[:3]]


def test_two_streams_land_side_by_side(spark, tmp_path):
    silver, bronze = str(tmp_path / "silver"), str(tmp_path / "bronze")
    for name, landed in (("one", FILES[0]), ("two", FILES[1]), ("one", FILES[2])):
        frame(spark, [landed]).coalesce(1).write.mode("append").parquet(str(tmp_path / name))
        stream.run_available(spark, str(tmp_path / name), silver, str(tmp_path / f"ckpt-{name}"), bronze_path=bronze)
    tl.land_snapshots(frame(spark, FILES[:1]), bronze)
    landed = tl.read_bronze(spark, bronze).collect()
    assert sorted(r["file_path"] for r in landed) == sorted(f["file_path"] for f in [*FILES[:3], FILES[0]])
    # Both batches of the first stream carry its id, though it was restarted in between.
    assert len({r["landing_id"] for r in landed}) == 3 and {r["batch_id"] for r in landed} == {0, 1}


def test_first_batches_without_usable_pings(spark, tmp_path):
    source, silver, ckpt, gold = (str(tmp_path / n) for n in ("landing", "silver", "ckpt", "gold"))
    empty = snapshot("bronze/data=2026-07-10/e.json", [])
    tl.write_silver(tl.build_silver(frame(spark, [empty])), silver)
    tl.refresh_gold(spark, silver, gold)
    assert tl.read_silver(spark, silver).count() == tl.read_activity(spark, gold).count() == tl.read_intervals(spark, gold).count() == 0
    frame(spark, FILES[:1]).coalesce(1).write.parquet(source)
    stream.run_available(spark, source, silver, ckpt, gold_path=gold)
    assert tl.read_silver(spark, silver).count() == 2 and tl.read_activity(spark, gold).count() == 1
