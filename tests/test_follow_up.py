"""Jobs that follow a load: transfers, stockout losses, ledger audit, bus bunching, client merge, case news, forecast ahead.

All names, positions and payloads here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random
import unicodedata
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from tributary import session
from tributary.functions.names import plain_name
from tributary.plans import cases as cs
from tributary.plans import forecast_jobs, ledger_jobs
from tributary.plans import inventory as inv
from tributary.plans import telemetry as tl

LOSSES = "sala_key bigint, medicamento_key bigint, lote_key bigint, data_validade date, estoque int, perda_unidades decimal(12,2)"
OUTFLOW = "sala_key bigint, medicamento_key bigint, outflow bigint"


def unit_by_unit(losses, outflow):
    """Transfers found by lining up single units."""
    sold = {(s, m): n for s, m, n in outflow}
    moved = Counter()
    for med in {r[1] for r in losses}:
        mine = [r for r in losses if r[1] == med]
        offered = [(lot, room) for room, _, lot, until, _, lost in sorted(
            (r for r in mine if r[3] and r[3] >= dt.date(2026, 7, 29)), key=lambda r: (r[3], r[2], r[0])) for _ in range(int(lost))]
        stock = Counter({r[0]: 0 for r in mine})
        for room, _, _, until, held, _ in mine:
            stock[room] += held if until is None or until > dt.date(2026, 7, 1) else 0
        gaps = sorted(((sold.get((room, med), 0) - held, room) for room, held in stock.items()), key=lambda g: (-g[0], g[1]))
        needed = [room for gap, room in gaps for _ in range(max(gap, 0))]
        moved.update((med, lot, room, to) for (lot, room), to in zip(offered, needed))
    return moved


def test_transfers_equal_lining_up_single_units(spark):
    late, rng = dt.date(2026, 9, 1), random.Random(5)
    losses = [(1, 1, 1, late, 5, Decimal(5)), (2, 1, 2, late, 4, Decimal("4.90")), (3, 1, 3, None, 0, Decimal(0)),
              (4, 1, 4, dt.date(2026, 7, 1), 50, Decimal(50))]  # expired: neither offered nor usable
    outflow = [(3, 1, 6), (4, 1, 2)]
    for med in range(2, 30):
        for room in range(1, 7):
            for lot in range(rng.randrange(4)):
                held = rng.randrange(12)
                until = rng.choice([None, late, dt.date(2026, 7, 29), dt.date(2026, 7, 28), dt.date(2026, 6, 1), dt.date(2027, 1, 1)])
                losses.append((room, med, 10 * med + lot, until, held, Decimal(rng.randrange(100 * held + 1)) / 100))
            if rng.random() < 0.8:
                outflow.append((room, med, rng.randrange(25)))
    got = inv.stock_transfers(spark.createDataFrame(losses, LOSSES), spark.createDataFrame(outflow, OUTFLOW), "2026-07-01").collect()
    moved = {tuple(r)[:4]: r["quantidade"] for r in got}
    assert len(moved) == len(got) and moved == unit_by_unit(losses, outflow)
    assert {k: n for k, n in moved.items() if k[0] == 1} == {(1, 1, 1, 3): 5, (1, 2, 2, 3): 1, (1, 2, 2, 4): 2}


def test_a_spell_without_stock_loses_what_stocked_weeks_sold(spark):
    week = lambda n: dt.date(2026, 1, 5) + dt.timedelta(weeks=n)
    rows = [(1, 1, 1, week(0), 10, 5), (1, 1, 1, week(1), 20, 5), (1, 1, 1, week(2), 5, 0), (1, 1, 1, week(4), None, -1),
            (1, 1, 1, week(5), 0, 3), (1, 1, 2, week(5), 7, 0), (1, 1, 1, week(6), 1, 0),
            (2, 1, 1, week(0), 3, 0), (2, 1, 1, week(1), 3, 1), (2, 1, 1, None, 3, 0), (3, 2, 1, week(0), 1, 1), (3, 2, 1, week(1), 9, 0)]
    weekly = spark.createDataFrame(rows, "sala_key bigint, medicamento_key bigint, lote_key bigint, semana_referencia date, "
                                         "saidas int, saldo_final int")
    prices = spark.createDataFrame([(1, Decimal("2.50")), (2, None)], "medicamento_key bigint, preco_unitario decimal(10,2)")
    got = {(r["sala_key"], r["inicio"]): tuple(r)[3:] for r in inv.stockout_losses(weekly, prices).collect()}
    assert got == {(1, week(2)): (week(4), 2, 5, Decimal(25), Decimal("62.5")),
                   (1, week(6)): (week(6), 1, 1, Decimal("11.33"), Decimal("28.325")),  # (10 + 20 + 7) / 3 - 1
                   (2, week(0)): (week(0), 1, 3, None, None), (3, week(1)): (week(1), 1, 9, 0, None)}


def test_only_weeks_around_a_spell_are_kept_for_its_loss(spark):
    week = lambda n: dt.date(2025, 1, 6) + dt.timedelta(weeks=n)
    empty = {1: {20, 22, 23}, 2: set(), 3: {0, 59}}
    rows = [(room, 1, week(n), n, n not in weeks) for room, weeks in empty.items() for n in range(60)]
    by_week = spark.createDataFrame(rows, "sala_key bigint, medicamento_key bigint, semana_referencia date, saidas bigint, stocked boolean")
    kept = {(r["sala_key"], r["saidas"]): r["stretch"] for r in inv.weeks_around_spells(by_week, 4).collect()}
    assert kept == {(1, 16): 17, (1, 17): 18, (1, 18): 19, (1, 19): 20, (1, 20): 20, (1, 21): 21, (1, 22): 21, (1, 23): 21,
                    (3, 0): 0, (3, 55): 55, (3, 56): 56, (3, 57): 57, (3, 58): 58, (3, 59): 58}


def test_every_ledger_row_is_accounted_for(spark):
    day = dt.date(2026, 6, 1)
    rows = [(1, 1, 1, day, 5, 9), (1, 1, 1, day, 5, 9), (1, 1, 1, day, 4, 10), (9, 9, 9, day, 1, 0), (None, 1, 1, None, None, 0),
            (1, 9, 9, day, 2, 0), (1, 1, None, day, 3, 0), (1, 1, 1, None, None, 0)]
    movements = spark.createDataFrame(
        [(s, m, lot, w, 0, 0, sold, left, False, None) for s, m, lot, w, sold, left in rows],
        "sala_id bigint, medicamento_id bigint, lote_id bigint, semana_referencia date, saldo_inicial int, entradas int, "
        "saidas int, saldo_final int, ruptura_estoque boolean, valor_venda_unitario decimal(10,2)")
    dims = [spark.createDataFrame([(1,)], f"{n}_id bigint") for n in ("sala", "medicamento", "lote")]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in inv.ledger_audit(movements, *dims).collect()}
    assert got == {(day, "publicada"): (1, 4), (day, "substituida"): (2, 10), (day, "sala_desconhecida"): (1, 1),
                   (day, "medicamento_desconhecido"): (1, 2), (day, "lote_desconhecido"): (1, 3),
                   (None, "sala_desconhecida"): (1, 0), (None, "publicada"): (1, 0)}


def test_buses_are_bunched_across_hours_and_borders(spark):
    at = lambda minute, second=0: dt.datetime(2026, 7, 1, 12) + dt.timedelta(minutes=minute, seconds=second)
    metre = 1 / 111194.93
    rows = [("a", at(0), 5, 1, 0.0, 0.0), ("b", at(0), 5, 1, 150 * metre, 0.0), ("c", at(0), 5, 1, 300 * metre, 0.0),
            ("a", at(59, 30), 5, 1, 0.0, 179.9995), ("b", at(60, 30), 5, 1, 0.0, -179.9995),  # a minute apart, across 180 degrees
            ("a", at(70), 5, 1, 0.0, 0.0), ("b", at(71, 1), 5, 1, 0.0, 0.0),                  # too late
            ("a", at(80), 6, 1, 0.0, 0.0), ("b", at(80), 6, 2, 0.0, 0.0), ("a", at(80, 9), 6, 1, 0.0, 0.0),
            ("d", at(80), 6, None, 0.0, 0.0), (None, at(80), 6, 1, 0.0, 0.0), ("e", at(80), 6, 1, 91.0, 0.0)]
    silver = spark.createDataFrame(rows, "prefixo_veiculo string, timestamp_captura timestamp, codigo_linha bigint, sentido int, "
                                         "latitude double, longitude double")
    got = {(r[0], r[1], r[2].hour): tuple(r)[3:] for r in tl.bus_bunching(silver).collect()}
    assert got == {(5, 1, 12): (4, 4, 100.0), (5, 1, 13): (3, 1, 100 / 3), (6, 1, 13): (2, 0, 0.0), (6, 2, 13): (1, 0, 0.0)}


def test_names_compare_without_case_accents_and_extra_blanks(spark):
    names = ["JOSÉ  Lima ", "Jose\tLima", "josé\nlima", "Jose-Lima", "İnci Ångström", "inci angstrom", "Søren", "Soren", "ṩo", " "]
    got = [r[0] for r in spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string").orderBy("i").select(
        plain_name(F.col("n"))).collect()]
    bare = lambda n: "".join(c for c in unicodedata.normalize("NFD", n.lower()) if unicodedata.category(c)[0] != "M")
    assert got == [" ".join(bare(n).split()) for n in names]
    assert got[0] == got[1] == got[2] and got[4] == got[5] and got[6] != got[7]


def test_merged_clients_hand_over_their_cases_once(spark):
    clients = spark.createDataFrame([(3, "Jose Lima"), (1, "JOSÉ  Lima "), (2, "Ana"), (4, " "), (5, "  ")], "id bigint, nome string")
    groups = cs.client_groups(clients)
    assert {r["id"]: r["cliente_principal_id"] for r in groups.collect()} == {1: 1, 2: 2, 3: 1, 4: 4, 5: 5}
    cases = spark.createDataFrame([(10, 3), (11, 1), (12, 2), (13, 99)], "id bigint, cliente_id bigint")
    moved = cs.move_cases(cases, groups)
    assert {r["id"]: r["cliente_id"] for r in moved.collect()} == {10: 1, 11: 1, 12: 2, 13: 99}
    assert sorted(cs.move_cases(moved, groups).collect()) == sorted(moved.collect())


def test_only_later_movements_are_news(spark):
    a, b = {"codigo": 1, "nome": "A", "dataHora": "x"}, {"codigo": "2", "nome": "B"}
    on = lambda day: dt.datetime(2026, 5, day)
    body = lambda *moves: json.dumps({"movimentos": list(moves)})
    rows = [(1, on(2), body(a)), (1, on(9), body(a, 5, None, "text", b, b)), (1, on(1), "{cut off"), (1, on(1), None),
            (2, on(3), "{}"), (2, on(4), body(a)), (3, None, body(a)), (3, on(5), body()), (99, on(1), body(a)),
            (4, on(1), '{"movimentos": {"codigo": 1}}'), (4, on(2), body({}))]
    statuses = spark.createDataFrame(rows, "processo_id bigint, data_consulta timestamp_ntz, payload_bruto string")
    cases = spark.createDataFrame([(1,), (2,), (3,), (4,)], "id bigint")
    got = {(r["processo_id"], r["codigo"], r["nome"], r["data_hora"]): (r["primeira_consulta"], r["novidade"])
           for r in cs.movement_news(statuses, cases).collect()}
    assert got == {(1, 1, "A", "x"): (on(2), False), (1, 2, "B", None): (on(9), True), (2, 1, "A", "x"): (on(4), True),
                   (3, 1, "A", "x"): (None, False), (4, None, None, None): (on(2), True)}


def test_a_forecast_run_follows_the_newest_week_and_repeats_itself(spark, sf0001):
    ledger, warehouse = session.run_folder(spark, "ledger"), session.run_folder(spark, "warehouse")
    spark.read.parquet(f"{sf0001}/stock_movements.parquet").write.parquet(ledger)
    first = forecast_jobs.run_forecast(spark, sf0001, ledger, warehouse, ledger_jobs.AS_OF, "2026-08-31 00:00:00").collect()
    newest = spark.read.parquet(ledger).agg(F.max("semana_referencia")).first()[0]
    assert first and {r["data_previsao"] for r in first} == {newest + dt.timedelta(weeks=k) for k in range(1, 13)}
    assert len({r["fact_key"] for r in first}) == len({(r["sala_key"], r["medicamento_key"], r["data_previsao"]) for r in first}) == len(first)
    assert all(0 <= r["limite_inferior"] <= r["previsao_saidas"] <= r["limite_superior"] for r in first)
    again = forecast_jobs.run_forecast(spark, sf0001, ledger, warehouse, ledger_jobs.AS_OF, "2026-08-31 00:00:00").collect()
    assert sorted(tuple(r)[1:] for r in again) == sorted(tuple(r)[1:] for r in first)
