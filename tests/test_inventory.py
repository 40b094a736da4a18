"""Inventory rules: alert levels and texts, calendar, cover, keys, upserts and the lot check."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tributary.functions import stock
from tributary.functions.calendar import calendar_attributes, iso_year_week
from tributary.functions.parsing import ntz
from tributary.operators.keys import assign_keys
from tributary.operators.maintenance import ConstraintError
from tributary.plans import inventory as inv
from tributary.plans import inventory_jobs
from tributary.sources.tables import publish, published


def test_alert_boundaries(spark):
    cases = [
        (0, 20, 10, "RUPTURA", "Sem estoque disponível"),
        (20, 20, 10, "CRÍTICO", "Saldo abaixo do limite mínimo (20.00 un.)"),
        (21, 20, 30, "VENCIMENTO PRÓXIMO", "Lote vence em 30 dias"),
        (21, 20, 31, "ATENÇÃO", "Saldo próximo ao limite mínimo"),
        (40, 20, 0, "ATENÇÃO", "Saldo próximo ao limite mínimo"),
        (41, 20, -5, "OK", "Estoque saudável"),
        (5, None, None, "OK", "Estoque saudável"),
    ]
    df = spark.createDataFrame(
        [(b, None if lim is None else decimal.Decimal(lim), d) for b, lim, d, _, _ in cases],
        "saldo int, limite decimal(10,2), dias int",
    )
    got = df.select(
        stock.alert_level(F.col("saldo"), F.col("limite"), F.col("dias")).alias("n"),
        stock.alert_reason(F.col("saldo"), F.col("limite"), F.col("dias")).alias("m"),
    ).collect()
    assert [(r["n"], r["m"]) for r in got] == [(c[3], c[4]) for c in cases]


def test_days_of_cover(spark):
    df = spark.createDataFrame([(10, 3.0), (10, 0.0), (10, None)], "b int, d double")
    got = [r[0] for r in df.select(stock.days_of_cover(F.col("b"), F.col("d"))).collect()]
    assert got == [decimal.Decimal("23.3"), None, None]


def test_calendar_pairs_calendar_year_with_iso_week(spark):
    d = F.lit("2024-12-30").cast("date")
    row = spark.range(1).select(*[c.alias(n) for n, c in calendar_attributes(d).items()],
                                *[c.alias("iso_" + n) for n, c in iso_year_week(d).items()]).first()
    assert (row["ano"], row["semana_numero"], row["mes_nome"]) == (2024, 1, "December ")
    assert (row["dia_inicio_semana"], row["dia_fim_semana"]) == (dt.date(2024, 12, 29), dt.date(2025, 1, 4))
    assert row["iso_ano"] == 2025


def test_assign_keys_is_dense_and_ordered_across_partitions(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 1000).alias("k")).repartition(7)
    rows = assign_keys(df, ["k"], "key", start=10).orderBy("key").collect()
    assert [r["key"] for r in rows] == list(range(11, 511))
    assert [r["k"] for r in rows] == sorted(r["k"] for r in rows)


def _rooms(spark, rows):
    return spark.createDataFrame(
        rows, "sala_id bigint, nome string, regiao string, cidade string, uf string, capacidade_m3 decimal(12,4), "
              "createdt timestamp_ntz")


def test_upsert_keeps_keys_and_creation_times(spark):
    t1 = dt.datetime(2025, 1, 1)
    first = _rooms(spark, [(2, "B", "Sul", "X", "RS", decimal.Decimal(1), t1), (5, "E", "Sul", "Y", "SC", None, t1)])
    dim1 = inv.build_dim_room(first, None, ntz("2026-07-01 00:00:00")).cache()
    assert {r["sala_id"]: r["sala_key"] for r in dim1.collect()} == {2: 1, 5: 2}
    t2 = dt.datetime(2025, 8, 1)
    second = _rooms(spark, [(2, "B2", "Sul", None, "RS", decimal.Decimal(2), t2), (2, "B", "Sul", "X", "RS", decimal.Decimal(1), t1),
                            (1, "A", "Norte", "Z", "AM", None, t2), (9, " I", "Sul", "W", "PR", None, t2)])
    dim2 = {r["sala_id"]: r for r in inv.build_dim_room(second, dim1, ntz("2026-07-02 00:00:00")).collect()}
    assert (dim2[2]["sala_key"], dim2[2]["nome"], dim2[2]["cidade"]) == (1, "B2", None)
    assert dim2[2]["createdtm"] == dt.datetime(2026, 7, 1) and dim2[2]["changedtm"] == dt.datetime(2026, 7, 2)
    assert dim2[5]["changedtm"] is None and dim2[5]["sala_key"] == 2
    assert (dim2[1]["sala_key"], dim2[9]["sala_key"], dim2[9]["nome"]) == (3, 4, " I")
    assert dim2[1]["createdtm"] == dt.datetime(2026, 7, 2) and dim2[1]["changedtm"] is None


def test_empty_source_leaves_dimension_unchanged(spark):
    t1 = dt.datetime(2025, 1, 1)
    dim1 = inv.build_dim_room(_rooms(spark, [(2, "B", "Sul", "X", "RS", None, t1)]), None, ntz("2026-07-01 00:00:00"))
    dim2 = inv.build_dim_room(_rooms(spark, []), dim1, ntz("2026-07-02 00:00:00"))
    assert [r.asDict() for r in dim2.collect()] == [r.asDict() for r in dim1.collect()]


def test_conflicting_lot_rows_fail_the_load(spark):
    lots = spark.createDataFrame(
        [(1, 1, 1, None, dt.date(2026, 1, 1), 10), (1, 1, 1, None, dt.date(2026, 1, 1), 10),
         (2, 1, 1, None, dt.date(2026, 2, 1), 10), (2, 1, 1, None, dt.date(2026, 3, 1), 10)],
        "lote_id bigint, sala_id bigint, medicamento_id bigint, data_fabricacao date, data_validade date, "
        "quantidade_inicial int")
    with pytest.raises(ConstraintError):
        inv.build_dim_lot(lots, ntz("2026-07-01 00:00:00"))
    assert inv.build_dim_lot(lots.filter("lote_id = 1"), ntz("2026-07-01 00:00:00")).count() == 1


def test_latest_rows_keep_ties_and_repeats(spark):
    from tributary.operators.dedup import rows_at_latest

    df = spark.createDataFrame([(1, dt.date(2026, 6, 1), 10), (1, dt.date(2026, 6, 1), 10), (1, dt.date(2026, 6, 1), 11),
                                (1, dt.date(2026, 5, 1), 12), (2, dt.date(2026, 1, 1), 1)], "k int, w date, lot int")
    got = sorted((r["k"], r["lot"]) for r in rows_at_latest(df, ["k"], "w").collect())
    assert got == [(1, 10), (1, 10), (1, 11), (2, 1)]


def test_equal_versions_leave_the_same_row_in_any_order(spark):
    # Two made-up versions that agree in time and name.
    rows = [(1, "Rx", "c", "f", None, 2.0, 30, True, "2026-01-01"), (1, "Rx", "c", "f", "acid", 1.0, 30, True, "2026-01-01")]
    columns = "medicamento_id bigint, nome string, categoria string, fabricante string, principio_ativo string, " \
              "preco_unitario double, validade_dias_padrao int, armazenamento_refrigerado boolean, createdt string"
    for order in (rows, rows[::-1]):
        kept = inv.latest_versions(spark.createDataFrame(order, columns), "medicamento_id", inv.MEDICINE_ATTRS).collect()
        assert [r["principio_ativo"] for r in kept] == ["acid"]


def test_an_empty_source_keeps_the_stored_table_or_creates_an_empty_one(spark, tmp_path):
    from tributary.sources.tables import replace_table

    path, rows = str(tmp_path / "dim"), spark.range(3)
    assert not replace_table(rows.limit(0), path, keep_if_empty=True)
    assert spark.read.schema(rows.schema).parquet(path).count() == 0
    assert replace_table(rows, path, keep_if_empty=True)
    assert not replace_table(rows.limit(0), path, keep_if_empty=True)
    assert spark.read.parquet(path).count() == 3


def test_weekly_fact_keeps_the_least_of_repeats_and_of_two_limits(spark):
    week, month, late = dt.date(2026, 6, 8), dt.date(2026, 6, 1), dt.date(2026, 6, 15)
    row = lambda lot, out, end, room=1: (room, 1, lot, week, 10, 0, out, end, False, None)
    ledger = spark.createDataFrame(
        [row(1, 3, 7), row(1, 3, 7), row(1, 2, 8), row(1, None, 1), row(2, 1, 9), row(None, 0, 10), row(9, 0, 10), row(1, 5, 5, 2)],
        "sala_id bigint, medicamento_id bigint, lote_id bigint, semana_referencia date, saldo_inicial int, entradas int, "
        "saidas int, saldo_final int, ruptura_estoque boolean, valor_venda_unitario decimal(10,2)")
    number = decimal.Decimal
    limits = spark.createDataFrame(
        [(1, 1, month, None, number(1)), (1, 1, month, number(5), number(9)), (1, 1, month, number(5), number(8)),
         (1, 1, late, number(1), number(1)), (2, 1, late, number(1), number(1))],
        "sala_id bigint, medicamento_id bigint, mes_referencia date, limite_inferior decimal(10,2), limite_superior decimal(10,2)")
    rooms = spark.createDataFrame([(1, 10), (2, 20)], "sala_id bigint, sala_key bigint")
    medicines = spark.createDataFrame([(1, 30)], "medicamento_id bigint, medicamento_key bigint")
    lots = spark.createDataFrame([(1, 41), (2, 42)], "lote_id bigint, lote_key bigint")
    fact = inv.build_weekly_fact(ledger, rooms, medicines, lots, limits, ntz("2026-07-01 00:00:00")).collect()
    assert sorted((r["sala_key"], r["lote_key"], r["saidas"], r["limite_superior"]) for r in fact) == [
        (10, 41, 2, 8), (10, 42, 1, 8), (20, 41, 5, None)]


def test_a_refresh_keeps_what_is_stored_when_sources_are_empty_or_wrong(spark, tmp_path):
    rooms = _rooms(spark, [(i, name, "Sul", None, "RS", None, dt.datetime(2025, 1, 1)) for i, name in ((7, "A"), (9, "B"))])
    lots = spark.createDataFrame([(1, None, dt.date(2026, 1, 1), 5)],
                                 "lote_id bigint, data_fabricacao date, data_validade date, quantidade_inicial int")
    weeks = spark.createDataFrame([(dt.date(2026, 1, 5),)], "semana_referencia date")
    refresh = lambda rooms, lots, weeks, day: inventory_jobs.refresh_dimensions(
        spark, {"stock_rooms": rooms}, lots, weeks, str(tmp_path), f"2026-07-0{day} 00:00:00")
    rows = lambda dims: {name: sorted(dim.collect(), key=str) for name, dim in dims.items()}
    first = rows(refresh(rooms, lots, weeks, 1))
    assert rows(refresh(rooms.limit(0), lots.limit(0), weeks.limit(0), 2)) == first
    clash = lots.unionByName(lots.withColumn("quantidade_inicial", F.lit(6)))
    with pytest.raises(ConstraintError):
        refresh(rooms, clash, weeks, 3)
    assert {name: sorted(published(spark, f"{tmp_path}/{name}").collect(), key=str) for name in first} == first


def test_a_published_table_may_be_derived_from_itself(spark, tmp_path):
    path = str(tmp_path / "t")
    assert published(spark, path) is None
    publish(spark.range(3), path)
    assert publish(published(spark, path).selectExpr("id + 1 as id"), path).count() == 3

    def fail(batches):
        raise RuntimeError("lost")

    with pytest.raises(Exception, match="lost"):
        publish(spark.range(9).mapInArrow(fail, "id bigint"), path)
    assert sorted(r.id for r in published(spark, path).collect()) == [1, 2, 3]
