"""Runnable case jobs: each takes a session and the folder of input tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary import session
from tributary.functions.parsing import ntz
from tributary.plans import cases as cs
from tributary.sources.tables import append_rows, read_table

log = logging.getLogger(__name__)

# Time of the daily collect and refresh run.
NOW = "2026-06-15 12:00:00"


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, data_dir, name)


def route_case_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised number and court alias of each registration request."""
    return cs.route_requests(_read(spark, data_dir, "case_requests"))


def _registration(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame, DataFrame, DataFrame]:
    """Write rejects, then clients, then cases of one bulk registration."""
    requests = _read(spark, data_dir, "case_requests")
    clients = read_table(spark, data_dir, "law_clients")
    cases = read_table(spark, data_dir, "court_cases")
    folder = session.run_folder(spark, "registration")
    cs.request_rejects(requests).write.mode("overwrite").parquet(f"{folder}/rejects")
    cs.register_clients(clients, requests).write.mode("overwrite").parquet(f"{folder}/clientes")
    stored_clients = spark.read.parquet(f"{folder}/clientes")
    new_cases, inserted = cs.register_cases(cases, stored_clients, requests)
    new_cases.write.mode("overwrite").parquet(f"{folder}/processos")
    stored_cases = spark.read.parquet(f"{folder}/processos")
    n_inserted = stored_cases.count() - cases.count()
    n_valid_numbers = cs.valid_requests(requests).select("numero_limpo").distinct().count()
    log.info("cases inserted=%d skipped=%d", n_inserted, n_valid_numbers - n_inserted)
    return folder, spark.read.parquet(f"{folder}/rejects"), stored_clients, stored_cases


def case_request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that cannot be registered, written beside the registration."""
    return _registration(spark, data_dir)[1]


def register_case_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client table after the bulk registration."""
    return _registration(spark, data_dir)[2]


def register_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case table after the bulk registration."""
    return _registration(spark, data_dir)[3]


def merge_duplicate_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients after registration, each with the one it was merged into and its number of cases.

    Writes the client table with one row per client, and the case table with
    every case at the client that stays.
    """
    folder, _, clients, cases = _registration(spark, data_dir)
    cs.client_groups(clients).write.parquet(f"{folder}/grupos_clientes")
    groups = spark.read.parquet(f"{folder}/grupos_clientes")
    groups.filter("id = cliente_principal_id").select("id", "nome").write.parquet(f"{folder}/clientes_unicos")
    cs.move_cases(cases, groups).write.parquet(f"{folder}/processos_unicos")
    held = spark.read.parquet(f"{folder}/processos_unicos").groupBy(F.col("cliente_id").alias("id")).agg(
        F.count(F.lit(1)).alias("qtd_processos"))
    return groups.join(held, "id", "left").select(
        "id", "nome", "cliente_principal_id", F.coalesce("qtd_processos", F.lit(0)).alias("qtd_processos"))


def collect_statuses(spark: SparkSession, cases: DataFrame, responses: DataFrame, log_path: str, now: str) -> DataFrame:
    """Append the raw statuses found in ``responses`` to the stored log, and return them. Every call appends."""
    found = cs.match_responses(cases, responses, ntz(now))
    batch = session.run_folder(spark, "collected_statuses")
    found.write.parquet(batch)
    found = spark.read.schema(found.schema).parquet(batch)
    append_rows(found, log_path)
    return found


def _stored_log(spark: SparkSession, data_dir: str) -> str:
    """A copy of the status log that a job may add to; the input stays as it is."""
    path = session.run_folder(spark, "status_log")
    _read(spark, data_dir, "case_statuses").write.parquet(path)
    return path


def log_case_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """New raw statuses of the cases found in the landed responses, as appended to the log."""
    log_path = _stored_log(spark, data_dir)
    return collect_statuses(spark, read_table(spark, data_dir, "court_cases"), read_table(spark, data_dir, "court_responses"),
                            log_path, NOW)


def _latest(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    cases = _read(spark, data_dir, "court_cases")
    return cases, cs.latest_status(read_table(spark, data_dir, "case_statuses"), cases)


def case_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known case, the size and quality of its status log."""
    cases = _read(spark, data_dir, "court_cases")
    return cs.status_history(read_table(spark, data_dir, "case_statuses"), cases)


def latest_case_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest non-null status payload of each known case."""
    return _latest(spark, data_dir)[1]


def _refreshed(spark: SparkSession, data_dir: str) -> DataFrame:
    cases, latest = _latest(spark, data_dir)
    folder = session.run_folder(spark, "processos")
    # One write replaces the whole table, so the refresh is applied all at once.
    cs.refresh_cases(cases, latest, ntz(NOW)).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def refresh_case_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case table with the attributes of each case's latest status."""
    return _refreshed(spark, data_dir)


def daily_case_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily run: register requested cases, collect responses for all cases, refresh every case.

    The run works on its own copy of the status log, to which the collected
    statuses are appended. The refreshed cases, with their client's name, are
    written at once: all or none.
    """
    folder, _, clients, cases = _registration(spark, data_dir)
    log_path = _stored_log(spark, data_dir)
    collect_statuses(spark, cases, read_table(spark, data_dir, "court_responses"), log_path, NOW)
    latest = cs.latest_status(spark.read.parquet(log_path), cases)
    names = clients.select(F.col("id").alias("cliente_id"), F.col("nome").alias("cliente_nome"))
    refreshed = cs.refresh_cases(cases, latest, ntz(NOW)).join(names, "cliente_id", "left").select(
        "id", "cliente_id", "cliente_nome", "numero_processo", "tribunal_alias", *cs.CASE_FIELDS)
    refreshed.write.parquet(f"{folder}/processos_atualizados")
    return spark.read.parquet(f"{folder}/processos_atualizados")


def last_case_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most recent docket movement of each case's latest status."""
    return cs.last_movement(_latest(spark, data_dir)[1])


def case_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every docket movement of each case's latest status."""
    return cs.movements(_latest(spark, data_dir)[1])


def new_case_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every docket movement ever reported, and whether it was news when it came."""
    cases = _read(spark, data_dir, "court_cases")
    return cs.movement_news(read_table(spark, data_dir, "case_statuses"), cases)


def case_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case count and newest update per client, plus an overall row."""
    refreshed = _refreshed(spark, data_dir)
    return cs.case_kpis(refreshed, read_table(spark, data_dir, "law_clients"))


def classify_case_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legal area of each case from the keyword table, as found in its class name."""
    return cs.classify_area(_refreshed(spark, data_dir), read_table(spark, data_dir, "area_keywords"))
