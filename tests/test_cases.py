"""Court routing, compact dates, registration and the choice of a case's latest status.

Case numbers, names and payloads here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tributary.functions.courts import all_court_aliases, compact_date, court_alias, normalize_case_number
from tributary.functions.parsing import ntz
from tributary.plans import cases as cs
from tributary.plans import cases_jobs


def route(spark, numbers):
    df = spark.createDataFrame([(n,) for n in numbers], "n string")
    clean = normalize_case_number(F.col("n"))
    return [(r[0], r[1]) for r in df.select(clean.alias("c"), court_alias(clean).alias("a")).collect()]


def test_court_routing_examples(spark):
    got = route(spark, ["0000001-00.2024.8.26.0001", "0000001-00.2024.3.00.0001", "0000001-00.2024.4.03.0001",
                        "0000001 00 2024 5 24 0001", "0000001-00.2024.4.07.0001", "0000001-00.2024.6.01.0001",
                        "000001-00.2024.8.26.0001", None])
    assert [a for _, a in got] == ["tjsp", "stj", "trf3", "trt24", None, None, None, None]
    assert got[0][0] == "00000010020248260001"
    assert got[6][0] is None


def test_every_alias_is_reachable(spark):
    numbers = [f"0000001002024{b}{c:02d}0001" for b in (3, 4, 5, 8) for c in range(0, 30)]
    assert {a for _, a in route(spark, numbers) if a} == set(all_court_aliases())
    assert len(all_court_aliases()) == 58


def test_compact_dates(spark):
    df = spark.createDataFrame([("20230115103000",), ("2023-01-15T10:30:00",), ("20230231",), ("2023",), (None,)], "d string")
    assert [r[0] for r in df.select(compact_date(F.col("d"))).collect()] == [dt.date(2023, 1, 15), None, None, None, None]


def test_rejects_and_registration(spark):
    requests = spark.createDataFrame(
        [(1, dt.datetime(2026, 6, 1, 10), " Ana Souza ", "0000001-00.2024.8.26.0001"),
         (2, dt.datetime(2026, 6, 1, 11), "Bruno Lima", "0000002-00.2024.4.07.0001"),
         (3, dt.datetime(2026, 6, 1, 12), "   ", "0000003-00.2024.8.26.0001"),
         (4, dt.datetime(2026, 6, 1, 9), "Carla Dias", "0000004-00.2024.8.26.001"),
         (5, dt.datetime(2026, 6, 1, 13), "Ana Souza", "0000001-00.2024.8.26.0001"),
         (6, dt.datetime(2026, 6, 1, 14), "Davi Reis", "0000009-00.2024.5.02.0001")],
        "request_id bigint, requested_at timestamp_ntz, cliente_nome string, numero_processo string")
    rejects = {r["request_id"]: r["motivo"] for r in cs.request_rejects(requests).collect()}
    assert rejects == {2: "unmapped_court", 3: "missing_name", 4: "wrong_length"}
    clients = spark.createDataFrame([(10, "Davi Reis"), (11, "Davi Reis")], "id bigint, nome string")
    new_clients = {r["nome"]: r["id"] for r in cs.register_clients(clients, requests).collect() if r["id"] > 11}
    assert new_clients == {"Ana Souza": 12}
    stored = cs.register_clients(clients, requests)
    cases = spark.createDataFrame([(100, 10, "00000090020245020001", "trt2")],
                                  "id bigint, cliente_id bigint, numero_processo string, tribunal_alias string")
    table, inserted = cs.register_cases(cases, stored, requests)
    assert [(r["id"], r["cliente_id"], r["numero_processo"], r["tribunal_alias"]) for r in inserted.collect()] == [
        (101, 12, "00000010020248260001", "tjsp")]
    assert table.count() == 2


def _payload(moves=None, **extra):
    body = {"dataAjuizamento": "20230115103000", "grau": "G1", "nivelSigilo": 0, "tribunal": "TJSP",
            "classe": {"nome": "Cobrança", "codigo": 7}, "assuntos": [{"nome": "Tarifa", "codigo": 5}]}
    if moves is not None:
        body["movimentos"] = moves
    body.update(extra)
    return json.dumps(body)


def test_latest_status_skips_null_payloads_and_prefers_null_time(spark):
    cases = spark.createDataFrame([(1, 1, "n1", "tjsp"), (2, 1, "n2", "tjsp")],
                                  "id bigint, cliente_id bigint, numero_processo string, tribunal_alias string")
    statuses = spark.createDataFrame(
        [(1, dt.datetime(2026, 6, 1), _payload(grau="old")), (1, dt.datetime(2026, 6, 2), None),
         (2, dt.datetime(2026, 6, 2), _payload(grau="timed")), (2, None, _payload(grau="untimed")),
         (3, dt.datetime(2026, 6, 3), _payload())],
        "processo_id bigint, data_consulta timestamp_ntz, payload_bruto string")
    latest = {r["processo_id"]: json.loads(r["payload_bruto"])["grau"] for r in cs.latest_status(statuses, cases).collect()}
    assert latest == {1: "old", 2: "untimed"}


def test_refresh_and_movements(spark):
    cases = spark.createDataFrame([(1, 1, "n1", "tjsp"), (2, 1, "n2", "tjsp"), (3, 1, "n3", "tjsp")],
                                  "id bigint, cliente_id bigint, numero_processo string, tribunal_alias string")
    moves = [{"nome": "a", "codigo": 1, "dataHora": "2026-01-02T00:00:00Z"},
             {"nome": "b", "codigo": 2, "dataHora": "2026-01-03T00:00:00Z"},
             {"nome": "c", "codigo": 3, "dataHora": "2026-01-03T00:00:00Z", "orgaoJulgador": {"nome": "Vara"}},
             {"nome": "d", "codigo": 4}]
    statuses = spark.createDataFrame(
        [(1, dt.datetime(2026, 6, 1), _payload(moves, classe=None)), (2, dt.datetime(2026, 6, 1), '{"grau": "G1", "mov'),
         (3, dt.datetime(2026, 6, 1), _payload([]))],
        "processo_id bigint, data_consulta timestamp_ntz, payload_bruto string")
    latest = cs.latest_status(statuses, cases).cache()
    refreshed = {r["id"]: r for r in cs.refresh_cases(cases, latest, ntz("2026-06-15 12:00:00")).collect()}
    assert refreshed[1]["classe_nome"] is None and refreshed[1]["assunto_1_codigo"] == 5
    assert refreshed[1]["data_ajuizamento"] == dt.date(2023, 1, 15)
    assert refreshed[2]["ultima_atualizacao"] is None and refreshed[2]["grau"] is None
    assert refreshed[3]["ultima_atualizacao"] == dt.datetime(2026, 6, 15, 12)
    last = {r["processo_id"]: r["movimento_nome"] for r in cs.last_movement(latest).collect()}
    assert last == {1: "b"}
    assert [r["posicao"] for r in cs.movements(latest).orderBy("posicao").collect()] == [0, 1, 2, 3]


def test_collect_takes_first_hit_of_latest_valid_response(spark):
    cases = spark.createDataFrame([(1, 1, "n1", "tjsp"), (2, 1, "n2", "trf3")],
                                  "id bigint, cliente_id bigint, numero_processo string, tribunal_alias string")
    hit = lambda g: json.dumps({"hits": {"hits": [{"_source": {"grau": g}}, {"_source": {"grau": "second"}}]}})
    responses = spark.createDataFrame(
        [("tjsp", "n1", hit("early"), dt.datetime(2026, 6, 15, 6)), ("tjsp", "n1", hit("late"), dt.datetime(2026, 6, 15, 7)),
         ("tjsp", "n1", '{"hits": {"hits": [{"_source"', dt.datetime(2026, 6, 15, 8)),
         ("trf3", "n2", json.dumps({"hits": {"hits": []}}), dt.datetime(2026, 6, 15, 6))],
        "tribunal_alias string, numero_processo string, body string, fetched_at timestamp_ntz")
    rows = cs.match_responses(cases, responses, ntz("2026-06-15 12:00:00")).collect()
    assert [(r["processo_id"], json.loads(r["payload_bruto"])) for r in rows] == [(1, {"grau": "late"})]


def test_areas_follow_the_keyword_of_the_smallest_priority(spark):
    cases = spark.createDataFrame([(i, f"n{i}", name) for i, name in enumerate(
        ["Ação de COBRANÇA fiscal", "Execução", "execucao", None, "", "Sem regra"])], "id int, numero_processo string, classe_nome string")
    keywords = spark.createDataFrame(
        [(30, " Cobrança ", "Later"), (20, "cobrança", " First "), (40, "FISCAL", "Tax"), (5, "  ", "Blank"), (6, None, "Null"),
         (7, "ação", None), (8, "ação", " "), (50, "execução", "Enforcement")], "prioridade bigint, palavra_chave string, area string")
    got = {r["id"]: r["area"] for r in cs.classify_area(cases, keywords).collect()}
    assert got == {0: "First", 1: "Enforcement", 2: "Outros", 3: None, 4: "Outros", 5: "Outros"}
    assert {r["area"] for r in cs.classify_area(cases, keywords.limit(0)).collect()} == {None, "Outros"}


def test_collected_statuses_are_appended_every_time(spark, tmp_path):
    cases = spark.createDataFrame([(4, 1, "n1", "tjsp")], "id bigint, cliente_id bigint, numero_processo string, tribunal_alias string")
    body = json.dumps({"hits": {"hits": [{"_source": {"grau": "G1"}}]}})
    responses = spark.createDataFrame([("tjsp", "n1", body, dt.datetime(2026, 6, 15, 6))] * 2,
                                      "tribunal_alias string, numero_processo string, body string, fetched_at timestamp_ntz")
    log = str(tmp_path / "log")
    for day in (15, 16):
        assert cases_jobs.collect_statuses(spark, cases, responses, log, f"2026-06-{day} 12:00:00").count() == 1
    assert sorted(r["data_consulta"].day for r in spark.read.parquet(log).collect()) == [15, 16]
