"""Whole runs and planning queries: weekly stock run, expiry losses, replenishment, master exports, bus speed."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from tributary import session
from tributary.plans import inventory as inv
from tributary.plans import ledger_jobs, masters
from tributary.plans import telemetry as tl
from tributary.sources.tables import published

WEEKLY = "sala_key bigint, medicamento_key bigint, lote_key bigint, semana_referencia date, saidas int, saldo_final int, " \
         "valor_venda_unitario decimal(10,2)"


def test_lots_sell_in_order_of_expiry(spark):
    week = dt.date(2026, 6, 29)
    weekly = spark.createDataFrame(
        [(1, 1, 1, week, 28, 10, Decimal("2.50")), (1, 1, 2, week, 0, 10, None), (1, 1, 3, week, None, 7, None),
         (1, 1, 4, dt.date(2026, 5, 4), 99, 50, None),  # an older week: neither in stock nor recent demand
         (2, 1, 5, week, 0, 4, Decimal("1.00")), (2, 1, 6, week, 0, -3, None)], WEEKLY)
    lots = spark.createDataFrame(
        [(1, dt.date(2026, 7, 6)), (2, dt.date(2026, 7, 13)), (3, None), (4, dt.date(2026, 7, 2)), (5, dt.date(2026, 6, 1)),
         (6, dt.date(2026, 8, 1))], "lote_key bigint, data_validade date")
    got = {r["lote_key"]: (r["estoque"], r["perda_unidades"], r["valor_perda"])
           for r in inv.expiry_losses(weekly, lots, "2026-07-01").collect()}
    assert got == {1: (10, 5, Decimal("12.5")), 2: (10, 3, None), 3: (7, 0, None), 5: (4, 4, 4), 6: (0, 0, None)}


def test_orders_fill_the_gap_to_the_recommended_stock(spark):
    week = dt.date(2026, 6, 29)
    weekly = spark.createDataFrame([(1, 1, 1, week, 0, 60, None), (1, 1, 2, week, 0, 40, None), (2, 1, 3, week, 0, 9, None),
                                    (3, 2, 4, week, 0, 9, None)], WEEKLY)
    recommended = spark.createDataFrame([(1, 1, Decimal("330.00")), (2, 1, Decimal("8.99")), (3, 2, Decimal("9.01"))],
                                        "sala_key bigint, medicamento_key bigint, estoque_recomendado_4s decimal(10,2)")
    medicines = spark.createDataFrame([(1, Decimal("2.50")), (2, None)], "medicamento_key bigint, preco_unitario decimal(10,2)")
    got = {r["sala_key"]: (r["saldo_atual"], r["qtd_repor"], r["valor_reposicao"])
           for r in inv.replenishment(recommended, weekly, medicines).collect()}
    assert got == {1: (100, 230, 575), 2: (9, 0, 0), 3: (9, 1, None)}


def test_a_second_week_keeps_keys_and_posts_only_what_is_missing(spark, sf0001):
    ledger, warehouse = session.run_folder(spark, "ledger"), session.run_folder(spark, "warehouse")
    before = spark.read.parquet(f"{sf0001}/stock_movements.parquet")
    before.write.parquet(ledger)
    stored = lambda name: {r[1]: r for r in published(spark, f"{warehouse}/{name}").collect()}
    ledger_jobs.run_week(spark, sf0001, ledger, warehouse, "2026-07-01", "2026-07-01 00:00:00")
    first = {name: stored(name) for name in ("dim_sala", "dim_medicamento", "dim_tempo")}
    once = spark.read.parquet(ledger).count()
    assert once > before.count()
    again = ledger_jobs.run_week(spark, sf0001, ledger, warehouse, "2026-07-08", "2026-07-08 00:00:00")
    assert again.count() > 0 and spark.read.parquet(ledger).count() > once
    for name in ("dim_sala", "dim_medicamento"):
        now = stored(name)
        assert {i: (r[0], r["createdtm"]) for i, r in now.items()} == {i: (r[0], r["createdtm"]) for i, r in first[name].items()}
        assert {r["changedtm"] for r in now.values()} == {dt.datetime(2026, 7, 8)}
    assert max(stored("dim_tempo")) == dt.date(2026, 7, 6) > max(first["dim_tempo"])
    assert ledger_jobs.post_missing_weeks(spark, sf0001, ledger, "2026-07-08").count() == 0


def test_exports_come_back_as_written(spark, tmp_path):
    # Made-up master files with the awkward values an export can hold.
    files = {
        "medicamentos": 'medicamento_id,nome,categoria,fabricante,principio_ativo,preco_unitario,validade_dias_padrao,'
                        'armazenamento_refrigerado,createdt\r\n'
                        '1," A ""x"", é",,"",back\\,1.50,30,true,2026-01-02 03:04:05.000006\r\n'
                        '1,"two\r\nlines",c,f,p,,,,\r\n',
        "salas_estoque": "sala_id,nome,regiao,cidade,uf,capacidade_m3,createdt\r\n",
        "clientes": "cliente_id,nome,tipo_cliente,cidade,uf,sala_id_principal,createdt\r\n7, B ,t,,SP,3,\r\n",
    }
    for table, text in files.items():
        (tmp_path / table).mkdir()
        (tmp_path / table / "part.csv").write_bytes(text.encode())
    rows = {(r["tabela"], r["nome"]): r for r in masters.load_exports(spark, str(tmp_path)).collect()}
    assert set(rows) == {("medicamentos", ' A "x", é'), ("medicamentos", "two\r\nlines"), ("clientes", " B ")}
    first = rows["medicamentos", ' A "x", é']
    assert (first["categoria"], first["fabricante"], first["principio_ativo"]) == (None, "", "back\\")
    assert first["createdt"] == dt.datetime(2026, 1, 2, 3, 4, 5, 6) and first["preco_unitario"] == Decimal("1.50")


def test_speed_counts_legs_on_one_route_within_the_gap(spark):
    at = lambda minute: dt.datetime(2026, 7, 1, 12, minute)
    rows = [("a", at(0), 5, 0.0, 0.0), ("a", at(10), 5, 1.0, 0.0),   # one degree in ten minutes
            ("a", at(26), 5, 1.0, 0.0),                              # too late after the last ping
            ("a", at(30), 6, 1.0, 0.0),                              # another route
            ("a", at(35), 6, 91.0, 0.0), ("a", at(40), 6, 1.0, 0.0),  # an impossible ping ends both its legs
            (None, at(0), 5, 0.0, 0.0), (None, at(1), 5, 1.0, 0.0)]
    silver = spark.createDataFrame(rows, "prefixo_veiculo string, timestamp_captura timestamp, codigo_linha bigint, "
                                         "latitude double, longitude double")
    (r,) = tl.route_speed(silver).collect()
    assert (r["codigo_linha"], r["qtd_trechos"]) == (5, 1)
    assert abs(r["distancia_km"] - 111.195) < 0.001 and abs(r["velocidade_media_kmh"] - 6 * 111.195) < 0.01
