"""Forecast thresholds, statistics, model invariants and the forecast fan-out."""

from __future__ import annotations

import datetime as dt
import decimal

import numpy as np

from tributary.functions.parsing import ntz
from tributary.plans import forecast as fc

WEEKLY = "sala_key bigint, medicamento_key bigint, lote_key bigint, semana_referencia date, saidas int"


def weekly(spark, series):
    rows = []
    for (room, med), outflows in series.items():
        for i, v in enumerate(outflows):
            rows.append((room, med, 1, dt.date(2025, 1, 6) + dt.timedelta(days=7 * i), v))
    return spark.createDataFrame(rows, WEEKLY)


def test_short_series_thresholds(spark):
    hist = fc.history(weekly(spark, {(1, 1): [10, 20, 30], (1, 2): [10, 20, 30, 40],
                                     (1, 3): [10, 20, 30, 40, 50, 60]}), "2026-07-01")
    assert {(r[0], r[1]) for r in hist.select("sala_key", "medicamento_key").distinct().collect()} == {(1, 2), (1, 3)}
    flat = {(r["medicamento_key"], r["semana_numero"]): r["previsao"] for r in fc.mean_forecasts(hist).collect()}
    assert {k[1] for k in flat} == set(range(1, 13))
    assert {v for (m, _), v in flat.items() if m == 2} == {0.0}
    assert {v for (m, _), v in flat.items() if m == 3} == {55.0}
    stats = {r["medicamento_key"]: r for r in fc.demand_statistics(hist).collect()}
    assert (stats[2]["coeficiente_variacao"], stats[2]["nivel_previsibilidade"]) == (decimal.Decimal("44.72"), "BAIXA")
    assert (stats[3]["coeficiente_variacao"], stats[3]["nivel_previsibilidade"]) == (decimal.Decimal("48.80"), "BAIXA")
    recs = {r["medicamento_key"]: r for r in fc.recommendation_rows(hist, fc.mean_forecasts(hist), "2026-07-01").collect()}
    assert recs[3]["estoque_recomendado_4s"] == decimal.Decimal("330.00")
    assert recs[3]["data_calculo"] == dt.date(2026, 4, 1)


def test_fourteen_weeks_give_eight_training_and_two_holdout_rows(spark):
    hist = fc.history(weekly(spark, {(1, 1): list(range(10, 150, 10))}), "2026-07-01")
    feats = fc.training_features(hist).collect()
    assert len(feats) == 10 and sum(r["is_holdout"] for r in feats) == 2
    assert [r["feature_num"] for r in feats if r["is_holdout"]] == [9, 10]


def test_model_forecast_invariants(spark):
    rng = np.random.default_rng(3)
    series = {(1, k): [int(v) for v in 50 + 10 * np.sin(np.arange(60) / 4) + rng.integers(0, 5, 60)] for k in range(1, 4)}
    hist = fc.history(weekly(spark, series), "2026-07-01")
    forecasts = fc.all_forecasts(hist).cache()
    rows = fc.forecast_rows(forecasts, fc.last_week(hist)).collect()
    assert len(rows) == 36
    for r in rows:
        assert 0 <= r["limite_inferior"] <= r["previsao_saidas"] <= r["limite_superior"]
    last = fc.last_week(hist)
    assert {r["data_previsao"] for r in rows} == {last + dt.timedelta(days=7 * k) for k in range(1, 13)}


def test_holdout_error_is_the_mean_gap_of_the_last_rows(spark):
    # A steady series is predicted exactly in training, so the error is the holdout rows' distance from it.
    outflows = [50] * 24 + [50, 50, 50, 62]
    hist = fc.history(weekly(spark, {(1, 1): outflows}), "2026-07-01")
    features = fc.training_features(hist)
    row = fc.holdout_errors(fc.fit_model(features), features).first()
    assert (row["n_treino"], row["n_teste"]) == (19, 5)
    assert abs(row["erro"] - 12 / 5) < 1e-6


def test_equal_holdout_rows_are_predicted_once(spark):
    outflows = [10, 20, 30, 40] * 12
    features = fc.training_features(fc.history(weekly(spark, {(1, k): outflows for k in range(5)}), "2026-07-01"))
    model = fc.fit_model(features)
    by_row = model.transform(features.filter("is_holdout")).select("medicamento_key", "saidas", "previsao").collect()
    rows = fc.holdout_predictions(model, features)
    assert sorted(map(tuple, rows.select("medicamento_key", "saidas", "previsao").collect())) == sorted(map(tuple, by_row))


def test_equal_training_rows_are_fitted_as_one(spark):
    outflows = [10, 20, 30, 40] * 12
    cells = []
    for n in (1, 5):
        features = fc.training_features(fc.history(weekly(spark, {(1, k): outflows for k in range(n)}), "2026-07-01"))
        training = features.filter("not is_holdout")
        rows = fc.training_cells(training, fc.demand_levels(training)).collect()
        assert sum(r["peso"] for r in rows) == training.count()
        cells.append({tuple(r)[:-1] for r in rows})
    assert cells[0] == cells[1]


def test_series_are_forecast_in_many_tasks(spark):
    outflows = [10, 20, 30, 40] * 5
    features = fc.training_features(fc.history(weekly(spark, {(1, k): outflows for k in range(60)}), "2026-07-01"))
    per_task = fc.model_forecasts(features).groupBy(fc.F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in per_task) == 60 * fc.HORIZON
    # Few bytes, but much work: no task may get most of the series.
    assert max(r["count"] for r in per_task) <= 20 * fc.HORIZON


def test_no_long_series_gives_no_model_rows(spark):
    hist = fc.history(weekly(spark, {(1, 1): [10, 20, 30, 40, 50]}), "2026-07-01")
    assert fc.model_forecasts(fc.training_features(hist)).count() == 0
    assert fc.all_forecasts(hist).count() == 12


def test_forecast_dates_follow_the_last_week(spark):
    hist = fc.history(weekly(spark, {(1, 1): [10, 20, 30, 40]}), "2026-07-01")
    last = fc.last_week(hist)
    assert [r[0] for r in fc.forecast_calendar(hist).collect()] == [last + dt.timedelta(days=7 * k) for k in range(1, 13)]
    assert fc.forecast_calendar(hist.limit(0)).count() == 0


def test_forecast_joins_every_earlier_recommendation(spark):
    forecasts = spark.createDataFrame(
        [(1, 1, 1, dt.date(2026, 4, 13), decimal.Decimal(1), decimal.Decimal(0), decimal.Decimal(2))],
        "id bigint, sala_key bigint, medicamento_key bigint, data_previsao date, previsao_saidas decimal(10,2), "
        "limite_inferior decimal(10,2), limite_superior decimal(10,2)")
    recs = spark.createDataFrame([(1, 1, dt.date(2026, 4, 1), "a"), (1, 1, dt.date(2026, 4, 8), "b"),
                                  (1, 1, dt.date(2026, 4, 20), "c")],
                                 "sala_key bigint, medicamento_key bigint, data_calculo date, recomendacao string")
    calendar = spark.createDataFrame([(7, dt.date(2026, 4, 13))], "tempo_key bigint, semana_referencia date")
    got = sorted(r["recomendacao"] for r in fc.forecast_fact(forecasts, recs, calendar).collect())
    assert got == ["a", "b"]


def test_second_run_never_revises_stored_forecasts(spark):
    series = {(1, 1): [10, 20, 30, 40, 50, 60]}
    hist = fc.history(weekly(spark, series), "2026-07-01")
    stored, _ = fc.store_forecasts(None, fc.mean_forecasts(hist), fc.last_week(hist), ntz("2026-07-01 00:00:00"))
    stored = stored.cache()
    later = fc.mean_forecasts(hist).withColumn("previsao", fc.F.lit(99.0))
    table, new = fc.store_forecasts(stored, later, fc.last_week(hist) + dt.timedelta(days=7), ntz("2026-07-08 00:00:00"))
    rows = table.collect()
    assert len(rows) == 13 and new.count() == 1
    assert {r["previsao_saidas"] for r in rows if r["data_criacao"] == dt.datetime(2026, 7, 1)} == {decimal.Decimal("55.00")}
    assert len({r["id"] for r in rows}) == 13


def test_model_rows_take_one_shuffle_and_one_sort(spark, capsys):
    fact = weekly(spark, {(1, 1): list(range(10, 150, 10)), (1, 2): [10, 20, 30, 40, 50]})
    fc.numbered_rows(fc.history(fact, "2026-07-01")).explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange "), plan.count(" Sort [")) == (1, 1), plan


def test_gaps_are_left_out_of_lags_and_means(spark):
    outflows = [10, 20, 30, 40, 50, None, *range(60, 190, 10)]
    hist = fc.history(weekly(spark, {(1, 1): outflows, (1, 2): outflows[:7]}), "2026-07-01")
    features = fc.training_features(hist).orderBy("feature_num").collect()
    # The row without an outflow and the four after it are no model rows.
    assert [r["saidas"] for r in features] == [50, *range(100, 190, 10)]
    assert [r["feature_num"] for r in features] == list(range(1, 11))
    assert [r["is_holdout"] for r in features] == [False] * 8 + [True] * 2
    assert {(r["medicamento_key"], r["previsao"]) for r in fc.mean_forecasts(hist).collect()} == {(2, 50.0)}
