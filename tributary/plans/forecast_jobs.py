"""Runnable forecast jobs: each takes a session and the folder of input tables.

A run reads the weekly fact, fits one model and stores its output in the run
folder; forecasts and recommendations are both derived from that stored
output, so no model is fitted twice within a run.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary import session
from tributary.functions.parsing import ntz
from tributary.operators.maintenance import require_valid
from tributary.plans import forecast as fc
from tributary.plans import inventory as inv
from tributary.plans import ledger_jobs
from tributary.plans.inventory_jobs import NOW, load_star, stored_star
from tributary.sources.tables import publish, published, replace_table

log = logging.getLogger(__name__)

AS_OF = "2026-07-01"
# A second run one week later.
AS_OF_2 = "2026-07-08"
NOW_2 = "2026-07-08 00:00:00"


def _stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@dataclass
class Run:
    """One forecast run: its history, fitted output and global last week."""

    as_of: str
    history: DataFrame
    forecasts: DataFrame
    last: object
    gap_days: int = fc.CUTOFF_DAYS


@dataclass
class Workspace:
    folder: str
    weekly: DataFrame
    star: object


def workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """Dimensions and the weekly fact, stored once for the runs that follow."""
    star = load_star(spark, data_dir)
    weekly = _stored(spark, star.weekly(), f"{star.folder}/fact_estoque_semanal")
    return Workspace(star.folder, weekly, star)


def run(spark: SparkSession, ws: Workspace, as_of: str, tag: str, gap_days: int = fc.CUTOFF_DAYS) -> Run:
    """History and fitted forecasts of one run, stored in the workspace."""
    hist = _stored(spark, fc.numbered_rows(fc.history(ws.weekly, as_of, gap_days=gap_days)), f"{ws.folder}/{tag}/history")
    forecasts = _stored(spark, fc.all_forecasts(hist, hist), f"{ws.folder}/{tag}/forecasts")
    return Run(as_of, hist, forecasts, fc.last_week(hist), gap_days)


def _store_previsoes(spark: SparkSession, ws: Workspace, r: Run, stored: DataFrame | None, now: str, tag: str) -> DataFrame:
    table, new = fc.store_forecasts(stored, r.forecasts, r.last, ntz(now))
    require_valid(new, not_null=["sala_key", "medicamento_key", "semana_numero", "data_previsao"],
                  unique=[["sala_key", "medicamento_key", "data_previsao"]])
    out = _stored(spark, table, f"{ws.folder}/{tag}/previsoes_xgb")
    before = 0 if stored is None else stored.count()
    inserted = out.count() - before
    log.info("forecasts inserted=%d skipped=%d", inserted, r.forecasts.count() - inserted)
    return out


def _store_recs(spark: SparkSession, ws: Workspace, r: Run, stored: DataFrame | None, now: str, tag: str) -> DataFrame:
    recs = fc.recommendation_rows(r.history, r.forecasts, r.as_of, r.gap_days)
    table, _ = fc.store_recommendations(stored, recs, ntz(now))
    out = _stored(spark, table, f"{ws.folder}/{tag}/recomendacoes_estoque")
    before = 0 if stored is None else stored.count()
    inserted = out.count() - before
    log.info("recommendations inserted=%d skipped=%d", inserted, recs.count() - inserted)
    return out


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.history(workspace(spark, data_dir).weekly, AS_OF)


def forecast_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-window history of series with at least four rows."""
    return _history(spark, data_dir)


def forecast_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lagged model rows with the time-ordered holdout flag."""
    return fc.training_features(_history(spark, data_dir))


def mean_forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat fallback forecasts of the short series."""
    hist = _history(spark, data_dir)
    rows = fc.forecast_rows(fc.mean_forecasts(hist), fc.last_week(hist))
    return rows.select("sala_key", "medicamento_key", "semana_numero", "data_previsao", "previsao_saidas",
                       "limite_inferior", "limite_superior")


def demand_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand statistics and predictability tier per series."""
    return fc.demand_statistics(_history(spark, data_dir))


def _run1(spark: SparkSession, data_dir: str) -> tuple[Workspace, Run]:
    ws = workspace(spark, data_dir)
    return ws, run(spark, ws, AS_OF, "run-1")


def _models(spark: SparkSession, data_dir: str) -> DataFrame:
    _, r = _run1(spark, data_dir)
    return r.forecasts.filter(F.col("n_treino").isNotNull()).filter(F.col("semana_numero") == 1)


def holdout_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute one-step holdout error of each modelled series."""
    return _models(spark, data_dir).select(
        "sala_key", "medicamento_key", "n_treino", "n_teste",
        F.round("erro", 2).cast("decimal(10,2)").alias("erro_medio"),
    )


def build_previsoes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast table after the first run into an empty store."""
    ws, r = _run1(spark, data_dir)
    return _store_previsoes(spark, ws, r, None, NOW, "run-1")


def build_recomendacoes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendation table after the first run into an empty store."""
    ws, r = _run1(spark, data_dir)
    return _store_recs(spark, ws, r, None, NOW, "run-1")


def replenishment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to order now, from the first run's recommendations."""
    ws, r = _run1(spark, data_dir)
    recs = _store_recs(spark, ws, r, None, NOW, "run-1")
    return inv.replenishment(recs, ws.weekly, ws.star.dim_product)


def _dim_time(spark: SparkSession, ws: Workspace) -> DataFrame:
    return _stored(spark, inv.build_dim_time(ws.star.movements, ntz(NOW)), f"{ws.folder}/dim_tempo")


def _extended_calendar(spark: SparkSession, ws: Workspace, dim_time: DataFrame, previsoes: DataFrame, tag: str) -> DataFrame:
    dates = previsoes.select(F.col("data_previsao").alias("semana_referencia"))
    return _stored(spark, inv.extend_dim_time(dim_time, dates, ntz(NOW)), f"{ws.folder}/{tag}/dim_tempo")


def extend_dim_tempo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension extended with the forecast dates of the first run."""
    ws = workspace(spark, data_dir)
    dates = fc.forecast_calendar(fc.history(ws.weekly, AS_OF))
    return _extended_calendar(spark, ws, _dim_time(spark, ws), dates, "run-1")


def _publish(spark: SparkSession, ws: Workspace, previsoes: DataFrame, recs: DataFrame, calendar: DataFrame,
             tag: str) -> DataFrame:
    fact = fc.forecast_fact(previsoes, recs, calendar)
    path = f"{ws.folder}/{tag}/fact_estoque_forecast"
    replace_table(fact, path, keep_if_empty=True)
    return spark.read.schema(fact.schema).parquet(path)


def build_fact_estoque_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published forecast fact of the first run."""
    ws, r = _run1(spark, data_dir)
    previsoes = _store_previsoes(spark, ws, r, None, NOW, "run-1")
    recs = _store_recs(spark, ws, r, None, NOW, "run-1")
    calendar = _extended_calendar(spark, ws, _dim_time(spark, ws), previsoes, "run-1")
    return _publish(spark, ws, previsoes, recs, calendar, "run-1")


def forecast_run_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the first run."""
    ws = workspace(spark, data_dir)
    hist = fc.history(ws.weekly, AS_OF)
    return fc.run_profile(ws.weekly, hist, fc.demand_statistics(hist), AS_OF)


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-run forecasts against the outflow recorded for their weeks."""
    ws, r = _run1(spark, data_dir)
    previsoes = _store_previsoes(spark, ws, r, None, NOW, "run-1")
    return fc.forecast_vs_actual(previsoes, ws.weekly)


def _two_runs(spark: SparkSession, data_dir: str):
    ws, r1 = _run1(spark, data_dir)
    prev1 = _store_previsoes(spark, ws, r1, None, NOW, "run-1")
    recs1 = _store_recs(spark, ws, r1, None, NOW, "run-1")
    r2 = run(spark, ws, AS_OF_2, "run-2")
    prev2 = _store_previsoes(spark, ws, r2, prev1, NOW_2, "run-2")
    recs2 = _store_recs(spark, ws, r2, recs1, NOW_2, "run-2")
    return ws, prev1, recs1, prev2, recs2


def rerun_previsoes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast table after a second run one week later: stored rows are never revised."""
    return _two_runs(spark, data_dir)[3]


def rerun_recomendacoes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendation table after a second run one week later."""
    return _two_runs(spark, data_dir)[4]


def forecast_fact_after_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published forecast fact after two runs."""
    ws, prev1, _, prev2, recs2 = _two_runs(spark, data_dir)
    cal1 = _extended_calendar(spark, ws, _dim_time(spark, ws), prev1, "run-1")
    cal2 = _extended_calendar(spark, ws, cal1, prev2, "run-2")
    return _publish(spark, ws, prev2, recs2, cal2, "run-2")


def run_forecast(spark: SparkSession, data_dir: str, ledger_path: str, warehouse: str, as_of: str, now: str) -> DataFrame:
    """One forecast run for the weeks ahead, on a stored ledger and warehouse; returns the published fact.

    Posts the missing weeks, refreshes the dimensions, and forecasts from all
    weeks up to ``as_of``. Forecasts and recommendations are stored only where
    absent, so a second run on the same day changes none.
    """
    ledger_jobs.post_missing_weeks(spark, data_dir, ledger_path, as_of)
    star = stored_star(spark, data_dir, warehouse, spark.read.parquet(ledger_path), now)
    ws = Workspace(star.folder, _stored(spark, star.weekly(now), f"{star.folder}/fact_estoque_semanal"), star)
    r = run(spark, ws, as_of, "ahead", gap_days=0)
    kept = {name: f"{warehouse}/{name}" for name in ("previsoes_xgb", "recomendacoes_estoque", "dim_tempo", "fact_estoque_forecast")}
    forecasts = publish(_store_previsoes(spark, ws, r, published(spark, kept["previsoes_xgb"]), now, "ahead"), kept["previsoes_xgb"])
    recs = publish(_store_recs(spark, ws, r, published(spark, kept["recomendacoes_estoque"]), now, "ahead"),
                   kept["recomendacoes_estoque"])
    dates = forecasts.select(F.col("data_previsao").alias("semana_referencia"))
    calendar = publish(inv.extend_dim_time(published(spark, kept["dim_tempo"]), dates, ntz(now)), kept["dim_tempo"])
    return publish(fc.forecast_fact(forecasts, recs, calendar), kept["fact_estoque_forecast"])


def forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast run for the weeks after the newest posted one, on a copy of the ledger and an empty warehouse."""
    return run_forecast(spark, data_dir, ledger_jobs.stored_ledger(spark, data_dir), session.run_folder(spark, "warehouse"),
                        ledger_jobs.AS_OF, f"{ledger_jobs.AS_OF} 00:00:00")
