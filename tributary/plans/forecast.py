"""Demand forecasts and safety-stock recommendations per room and medicine.

A series is the weekly-fact rows of one (sala_key, medicamento_key) in the
training window, ordered by week then lot. Its rows (not calendar weeks) give
four outflow lags. Series with enough lagged rows are forecast by one boosted-tree
model, fitted on the first 80% of each series and scored on the rest; shorter
series get a flat mean forecast.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions import stock
from tributary.functions.calendar import day_of_week_from_sunday
from tributary.functions.parsing import day
from tributary.operators.keys import assign_keys, max_key

SERIES = ["sala_key", "medicamento_key"]
HISTORY_START = "2023-01-01"
CUTOFF_DAYS = 91          # 13 weeks between the last training week and the run date
MIN_ROWS = 4              # fewer history rows: no forecast at all
MIN_FEATURE_ROWS = 10     # fewer lagged rows: flat mean forecast
N_LAGS = 4
HOLDOUT_SHARE = 0.2
HORIZON = 12
BAND_WIDTH = 1.5          # bands are forecast +/- 1.5 x holdout error
LAGS = [f"lag_{k}" for k in range(1, N_LAGS + 1)]
CALENDAR = ["dia_semana", "mes", "trimestre"]
FEATURES = [*LAGS, *CALENDAR]
LEVELS = 32               # a lag counts by its quantile; trees try as many thresholds per feature
TASKS_PER_CORE = 3        # series are dealt out to so many tasks per core to be forecast

PREVISAO_COLUMNS = [
    "id", "sala_key", "medicamento_key", "semana_numero", "data_previsao", "previsao_saidas",
    "limite_inferior", "limite_superior", "data_criacao",
]
RECOMENDACAO_COLUMNS = [
    "id", "sala_key", "medicamento_key", "data_calculo", "media_historica", "desvio_historico",
    "coeficiente_variacao", "total_previsto_12s", "media_prevista", "erro_medio",
    "nivel_previsibilidade", "estoque_adicional_percentual", "estoque_recomendado_4s",
    "recomendacao", "data_criacao",
]


def training_end(as_of: str, gap_days: int = CUTOFF_DAYS) -> Column:
    """Last week date a run may train on: ``gap_days`` before the run date."""
    return F.date_sub(day(as_of), gap_days)


def history(weekly: DataFrame, as_of: str, start: str = HISTORY_START, gap_days: int = CUTOFF_DAYS) -> DataFrame:
    """Training-window rows of series with at least four rows, numbered in series order."""
    window = weekly.filter(F.col("semana_referencia").between(day(start), training_end(as_of, gap_days)))
    series = Window.partitionBy(*SERIES)
    ordered = series.orderBy("semana_referencia", "lote_key")
    d = F.col("semana_referencia")
    rows = window.select(
        *SERIES, "semana_referencia", "lote_key", "saidas",
        F.row_number().over(ordered).cast("int").alias("row_num"),
        F.count(F.lit(1)).over(series).alias("_n"),
    )
    return rows.filter(F.col("_n") >= MIN_ROWS).select(
        *SERIES, "row_num", "semana_referencia", "lote_key", "saidas",
        day_of_week_from_sunday(d).alias("dia_semana"),
        F.month(d).cast("int").alias("mes"),
        F.quarter(d).cast("int").alias("trimestre"),
        F.year(d).cast("int").alias("ano"),
    )


def numbered_rows(hist: DataFrame) -> DataFrame:
    """History rows with all that a model needs of them, found in the one order that ``history`` sorts them in.

    Adds lags 1-4 of outflow by row; ``completa``, whether these and the outflow
    are all there; ``n_completas``, how many such rows the series has; and, if
    they are enough for a model, ``feature_num`` and ``is_holdout`` of each.
    """
    series = Window.partitionBy(*SERIES)
    # The fact has one row per series, week and lot, so this is the order of row_num.
    ordered = series.orderBy("semana_referencia", "lote_key")
    rows = hist.withColumns({f"lag_{k}": F.lag("saidas", k).over(ordered) for k in range(1, N_LAGS + 1)})
    complete = F.col("saidas").isNotNull()
    for name in LAGS:
        complete = complete & F.col(name).isNotNull()
    rows = rows.withColumn("completa", complete)
    counted = F.count(F.when(F.col("completa"), 1))
    rows = rows.withColumns({
        "_at": counted.over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)), "n_completas": counted.over(series)})
    modelled = F.col("completa") & (F.col("n_completas") >= MIN_FEATURE_ROWS)
    test = F.ceil(F.col("n_completas") * F.lit(HOLDOUT_SHARE))
    return rows.withColumns({
        "feature_num": F.when(modelled, F.col("_at").cast("int")),
        "is_holdout": F.when(modelled, F.col("_at") > F.col("n_completas") - test)}).drop("_at")


def model_rows(rows: DataFrame) -> DataFrame:
    """Those of the ``numbered_rows`` that a model is fitted or tested on."""
    return rows.filter(F.col("feature_num").isNotNull()).select(
        *SERIES, "feature_num", "semana_referencia", "saidas", *FEATURES, "is_holdout")


def training_features(hist: DataFrame) -> DataFrame:
    """Model rows of series with at least ten lagged rows, the last ceil(20%) flagged holdout."""
    return model_rows(numbered_rows(hist))


def last_week(hist: DataFrame):
    """The latest week over the whole history (one date for every series)."""
    return hist.agg(F.max("semana_referencia").alias("m")).first()["m"]


def forecast_dates(last) -> Column:
    """Forecast date of step ``semana_numero``: the global last week plus 7 days per step."""
    return F.date_add(F.lit(last).cast("date"), F.col("semana_numero") * 7)


def _steps() -> Column:
    return F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("semana_numero")


def mean_forecasts(hist: DataFrame) -> DataFrame:
    """Flat forecasts of series with fewer than ten lagged rows: max(0, mean), error 0.

    Returns unrounded values per step, the common shape of every forecast.
    """
    return flat_forecasts(numbered_rows(hist))


def flat_forecasts(rows: DataFrame) -> DataFrame:
    """``mean_forecasts`` from the ``numbered_rows`` of the history."""
    short = rows.filter(F.col("n_completas") < MIN_FEATURE_ROWS).groupBy(*SERIES).agg(
        F.avg(F.when(F.col("completa"), F.col("saidas"))).alias("_mean"))
    value = F.greatest(F.lit(0.0), F.coalesce(F.col("_mean"), F.lit(0.0)))
    return short.select(
        *SERIES, _steps(),
        value.alias("previsao"),
        F.lit(0.0).alias("erro"),
        F.lit(None).cast("int").alias("n_treino"),
        F.lit(None).cast("int").alias("n_teste"),
    )


def demand_levels(training: DataFrame) -> Bucketizer:
    """Sorts each lag into one of at most ``LEVELS`` levels, which hold about equally many outflows."""
    shares = [k / LEVELS for k in range(1, LEVELS)]
    bounds = sorted(set(training.approxQuantile("lag_1", shares, 0.001)))
    return Bucketizer(splitsArray=[[-math.inf, *bounds, math.inf]] * N_LAGS, inputCols=LAGS,
                      outputCols=[f"nivel_{k}" for k in range(1, N_LAGS + 1)])


def training_cells(training: DataFrame, levels: Bucketizer) -> DataFrame:
    """Rows of equal levels and calendar as one row: their mean outflow, and their number as its weight.

    No tree can tell such rows apart, so a least-squares fit on the cells is
    the fit on all rows. There are at most as many cells as combinations of
    levels and months, however long the history is.
    """
    return levels.transform(training).groupBy(*levels.getOutputCols(), *CALENDAR).agg(
        F.avg("saidas").alias("saidas"), F.count(F.lit(1)).cast("double").alias("peso"))


def fit_model(features: DataFrame) -> PipelineModel:
    """One boosted-tree demand model over the non-holdout rows of all series."""
    training = features.filter(~F.col("is_holdout"))
    levels = demand_levels(training)
    assembler = VectorAssembler(inputCols=[*levels.getOutputCols(), *CALENDAR], outputCol="features")
    booster = GBTRegressor(featuresCol="features", labelCol="saidas", predictionCol="previsao", weightCol="peso", maxIter=100,
                           maxDepth=5, stepSize=0.1, seed=42)
    return PipelineModel([levels, assembler, booster.fit(assembler.transform(training_cells(training, levels)))])


def holdout_predictions(model: PipelineModel, features: DataFrame) -> DataFrame:
    """The holdout rows with their one-step prediction, made once for all rows of equal levels and calendar."""
    levels, *rest = model.stages
    cell = [*levels.getOutputCols(), *CALENDAR]
    held_out = levels.transform(features.filter("is_holdout")).select(*SERIES, "feature_num", "saidas", *cell)
    predicted = PipelineModel(rest).transform(held_out.select(*cell).distinct()).select(*cell, "previsao")
    return held_out.join(predicted, cell)


def holdout_errors(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Per series: training and holdout rows, and the mean absolute one-step error on the holdout rows."""
    # The holdout rows are the last of a series, so the first of them tells how many are before.
    return holdout_predictions(model, features).groupBy(*SERIES).agg(
        (F.min("feature_num") - 1).alias("n_treino"), F.count(F.lit(1)).cast("int").alias("n_teste"),
        F.avg(F.abs(F.col("saidas") - F.col("previsao"))).alias("erro"))


def model_forecasts(features: DataFrame) -> DataFrame:
    """Per modelled series, 12 recursive unclamped predictions and the holdout error.

    Step 1 predicts from the last feature row's own features; each next step
    shifts the lags, lag_1 taking the previous prediction; calendar features
    stay frozen. Every series is one row, and every step adds a column to it.
    """
    if features.filter(~F.col("is_holdout")).isEmpty():
        return features.limit(0).select(
            *SERIES, F.lit(0).alias("semana_numero"), F.lit(0.0).alias("previsao"), F.lit(0.0).alias("erro"),
            F.lit(0).alias("n_treino"), F.lit(0).alias("n_teste"))
    model = fit_model(features)
    newest = features.filter("is_holdout").groupBy(*SERIES).agg(
        *[F.max_by(c, "feature_num").alias(c) for c in FEATURES])
    # The newest row of a series is held out. A series is a short row with much work, so rows are dealt out by number, not by size,
    # and stay where they are until their forecasts are written.
    last = newest.join(holdout_errors(model, features), SERIES).repartition(
        TASKS_PER_CORE * features.sparkSession.sparkContext.defaultParallelism, *SERIES)
    for step in range(1, HORIZON + 1):
        predicted = model.transform(last).select(*last.columns, F.col("previsao").alias(f"passo_{step}"))
        shifted = {f"lag_{k}": F.col(f"lag_{k - 1}") for k in range(2, N_LAGS + 1)}
        last = predicted.withColumns({**shifted, "lag_1": F.col(f"passo_{step}")})
    steps = F.posexplode(F.array(*[f"passo_{k}" for k in range(1, HORIZON + 1)])).alias("_at", "previsao")
    return last.select(*SERIES, steps, "erro", "n_treino", "n_teste").select(
        *SERIES, (F.col("_at") + 1).alias("semana_numero"), "previsao", "erro", "n_treino", "n_teste")


def all_forecasts(hist: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Unrounded forecasts of every series: model where possible, else the flat mean.

    The model reads its rows several times; ``rows`` are the ``numbered_rows`` of the history if they are stored.
    """
    rows = numbered_rows(hist) if rows is None else rows
    return model_forecasts(model_rows(rows)).unionByName(flat_forecasts(rows))


def forecast_rows(forecasts: DataFrame, last) -> DataFrame:
    """Stored forecast values: clamped at 0, bands of 1.5 x rounded error, all to 2 places."""
    fc = F.greatest(F.lit(0.0), F.col("previsao"))
    err = F.round(F.col("erro"), 2)
    return forecasts.select(
        *SERIES, "semana_numero",
        forecast_dates(last).alias("data_previsao"),
        stock.money(fc).alias("previsao_saidas"),
        stock.money(F.greatest(F.lit(0.0), fc - F.lit(BAND_WIDTH) * err)).alias("limite_inferior"),
        stock.money(fc + F.lit(BAND_WIDTH) * err).alias("limite_superior"),
    )


def store_forecasts(stored: DataFrame | None, forecasts: DataFrame, last, now: Column) -> tuple[DataFrame, DataFrame]:
    """Insert forecasts whose (pair, date) is not stored yet; return (table, inserted rows)."""
    rows = forecast_rows(forecasts, last)
    if stored is None:
        stored = rows.select(
            F.lit(None).cast("bigint").alias("id"), *rows.columns, F.lit(None).cast("timestamp_ntz").alias("data_criacao")
        ).select(*PREVISAO_COLUMNS).limit(0)
    keys = [*SERIES, "data_previsao"]
    new = rows.join(stored.select(*keys), keys, "left_anti")
    new = assign_keys(new, [*SERIES, "semana_numero"], "id", start=max_key(stored, "id")).withColumn(
        "data_criacao", now.cast("timestamp_ntz")
    )
    new = new.select(*PREVISAO_COLUMNS)
    return stored.select(*PREVISAO_COLUMNS).unionByName(new), new


def demand_statistics(hist: DataFrame) -> DataFrame:
    """Mean, population deviation, CV and predictability tier of each series' outflow."""
    stats = hist.groupBy(*SERIES).agg(F.avg("saidas").alias("_mean"), F.stddev_pop("saidas").alias("_std"))
    cv = F.when(F.col("_mean") > 0, F.lit(100.0) * F.col("_std") / F.col("_mean")).otherwise(F.lit(0.0))
    stats = stats.withColumn("_cv", cv).withColumn("_tier", stock.predictability(F.col("_cv")))
    return stats.select(
        *SERIES,
        stock.money(F.col("_mean")).alias("media_historica"),
        stock.money(F.col("_std")).alias("desvio_historico"),
        stock.money(F.col("_cv")).alias("coeficiente_variacao"),
        F.col("_tier.nivel_previsibilidade").alias("nivel_previsibilidade"),
        F.col("_tier.estoque_adicional_percentual").alias("estoque_adicional_percentual"),
        F.col("_tier.recomendacao").alias("recomendacao"),
    )


def recommendation_rows(hist: DataFrame, forecasts: DataFrame, as_of: str, gap_days: int = CUTOFF_DAYS) -> DataFrame:
    """Recommendation of each series from its statistics and its 12 clamped, unrounded forecasts."""
    fc = F.greatest(F.lit(0.0), F.col("previsao"))
    totals = forecasts.groupBy(*SERIES).agg(
        F.sum(fc).alias("_total"),
        F.avg(fc).alias("_mean"),
        F.sum(F.when(F.col("semana_numero") <= 4, fc)).alias("_first4"),
        F.max("erro").alias("_err"),
    )
    stats = demand_statistics(hist)
    rows = stats.join(totals, SERIES, "left")
    buffer = F.col("estoque_adicional_percentual").cast("double")
    return rows.select(
        *SERIES,
        training_end(as_of, gap_days).alias("data_calculo"),
        "media_historica", "desvio_historico", "coeficiente_variacao",
        stock.money(F.col("_total")).alias("total_previsto_12s"),
        stock.money(F.col("_mean")).alias("media_prevista"),
        stock.money(F.coalesce(F.col("_err"), F.lit(0.0))).alias("erro_medio"),
        "nivel_previsibilidade", "estoque_adicional_percentual",
        stock.money(F.col("_first4") * (F.lit(1.0) + buffer / F.lit(100.0))).alias("estoque_recomendado_4s"),
        "recomendacao",
    )


def store_recommendations(stored: DataFrame | None, recs: DataFrame, now: Column) -> tuple[DataFrame, DataFrame]:
    """Insert recommendations whose (pair, calculation date) is not stored yet."""
    if stored is None:
        stored = recs.select(F.lit(None).cast("bigint").alias("id"), *recs.columns,
                             F.lit(None).cast("timestamp_ntz").alias("data_criacao")).select(*RECOMENDACAO_COLUMNS).limit(0)
    keys = [*SERIES, "data_calculo"]
    new = recs.join(stored.select(*keys), keys, "left_anti")
    new = assign_keys(new, SERIES, "id", start=max_key(stored, "id")).withColumn("data_criacao", now.cast("timestamp_ntz"))
    new = new.select(*RECOMENDACAO_COLUMNS)
    return stored.select(*RECOMENDACAO_COLUMNS).unionByName(new), new


def forecast_fact(forecasts: DataFrame, recs: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each forecast joined to every recommendation of its pair dated on or before it.

    A theta join on the pair plus a date inequality; the fan-out per forecast
    is the number of runs, not the size of the data.
    """
    f = forecasts.alias("f")
    r = recs.select(*SERIES, "data_calculo", "recomendacao").alias("r")
    cond = [F.col("f.sala_key") == F.col("r.sala_key"), F.col("f.medicamento_key") == F.col("r.medicamento_key"),
            F.col("f.data_previsao") >= F.col("r.data_calculo")]
    joined = f.join(r, cond).select(
        F.col("f.id").alias("id"), F.col("f.sala_key").alias("sala_key"),
        F.col("f.medicamento_key").alias("medicamento_key"), F.col("f.data_previsao").alias("data_previsao"),
        F.col("f.previsao_saidas").alias("previsao_saidas"), F.col("f.limite_inferior").alias("limite_inferior"),
        F.col("f.limite_superior").alias("limite_superior"), F.col("r.recomendacao").alias("recomendacao"),
    )
    keyed = joined.join(calendar.select(F.col("semana_referencia").alias("data_previsao"), "tempo_key"), "data_previsao")
    return keyed.withColumn("fact_key", F.monotonically_increasing_id() + F.lit(1)).select(
        "fact_key", "id", *SERIES, "tempo_key", "data_previsao", "previsao_saidas",
        "limite_inferior", "limite_superior", "recomendacao",
    )


def forecast_calendar(hist: DataFrame) -> DataFrame:
    """The dates every series is forecast for, one row each; none without history."""
    last = hist.agg(F.max("semana_referencia").alias("last")).filter(F.col("last").isNotNull())
    return last.select(F.explode(F.sequence(
        F.date_add("last", 7), F.date_add("last", 7 * HORIZON), F.expr("interval 7 days"))).alias("data_previsao"))


def run_profile(weekly: DataFrame, hist: DataFrame, stats: DataFrame, as_of: str) -> DataFrame:
    """One-row profile of a run, from one-row aggregates combined by union and sum."""
    window = weekly.filter(F.col("semana_referencia").between(day(HISTORY_START), training_end(as_of)))
    a = window.agg(
        F.count(F.lit(1)).alias("linhas_historico"),
        F.count_distinct("sala_key").alias("salas"),
        F.count_distinct("medicamento_key").alias("medicamentos"),
    )
    b = hist.select(*SERIES).distinct().agg((F.count(F.lit(1)) * HORIZON).alias("linhas_previsao"))
    tiers = {"ALTA": "pares_alta", "MEDIA": "pares_media", "BAIXA": "pares_baixa", "MUY BAIXA": "pares_muy_baixa"}
    c = stats.agg(*[F.count_if(F.col("nivel_previsibilidade") == k).alias(v) for k, v in tiers.items()])
    d = forecast_calendar(hist).agg(
        F.min("data_previsao").alias("primeira_previsao"), F.max("data_previsao").alias("ultima_previsao")
    )
    parts = a.unionByName(b, allowMissingColumns=True).unionByName(c, allowMissingColumns=True).unionByName(
        d, allowMissingColumns=True
    )
    counts = ["linhas_historico", "salas", "medicamentos", "linhas_previsao", *tiers.values()]
    out = parts.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.min("primeira_previsao").alias("primeira_previsao"), F.max("ultima_previsao").alias("ultima_previsao"),
    )
    return out.select("linhas_historico", "salas", "medicamentos", "linhas_previsao", "primeira_previsao",
                      "ultima_previsao", *tiers.values())


def forecast_vs_actual(forecasts: DataFrame, weekly: DataFrame) -> DataFrame:
    """Stored forecasts next to the outflow later recorded for the same pair and week."""
    actual = weekly.groupBy(*SERIES, F.col("semana_referencia").alias("data_previsao")).agg(
        F.sum("saidas").cast("bigint").alias("realizado")
    )
    j = forecasts.join(actual, [*SERIES, "data_previsao"])
    erro = (F.col("realizado").cast("decimal(20,2)") - F.col("previsao_saidas")).cast("decimal(12,2)")
    return j.select(
        *SERIES, "data_previsao", "realizado", "previsao_saidas",
        erro.alias("erro"), F.abs(erro).cast("decimal(12,2)").alias("erro_absoluto"),
        ((F.col("limite_inferior") <= F.col("realizado")) & (F.col("realizado") <= F.col("limite_superior"))).alias(
            "dentro_faixa"
        ),
    )
