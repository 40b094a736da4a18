"""Pharmacy inventory: raw masters and weekly ledger -> star schema -> alerts and KPIs.

Dimensions (rooms, medicines, clients) are Type 1: upserted by natural id,
keeping surrogate keys and creation times. The lot and time dimensions are
rebuilt in full. Facts resolve natural ids to surrogate keys with inner joins,
so a row with a null or unknown id is dropped.

Room and medicine dimensions are small master data; the lot dimension and the
facts grow with the ledger, so their joins are left to the planner and to
adaptive execution, which broadcasts a side only when its measured size is
below the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions import stock
from tributary.functions.calendar import calendar_attributes
from tributary.functions.parsing import day
from tributary.operators.dedup import keep_first, rows_at_latest
from tributary.operators.keys import assign_keys, max_key, unique_ids
from tributary.operators.maintenance import require_valid, upsert

ROOM_ATTRS = ["nome", "regiao", "cidade", "uf", "capacidade_m3"]
MEDICINE_ATTRS = [
    "nome", "categoria", "fabricante", "principio_ativo", "preco_unitario",
    "validade_dias_padrao", "armazenamento_refrigerado",
]
CLIENT_ATTRS = ["nome", "tipo_cliente", "cidade", "uf", "sala_id_principal"]
CALENDAR_COLUMNS = [
    "tempo_key", "semana_referencia", "ano", "trimestre", "mes", "mes_nome",
    "semana_numero", "dia_inicio_semana", "dia_fim_semana", "createdt", "changedtm",
]
WEEKLY_FACT_COLUMNS = [
    "fact_key", "sala_key", "medicamento_key", "lote_key", "semana_referencia",
    "saldo_inicial", "entradas", "saidas", "saldo_final", "ruptura_estoque",
    "valor_venda_unitario", "limite_inferior", "limite_superior", "createdtm", "changedtm",
]
CURRENT_FACT_COLUMNS = [
    "fact_key", "sala_key", "medicamento_key", "lote_key", "semana_referencia",
    "saldo_inicial", "entradas", "saidas", "saldo_final", "limite_inferior",
    "createdtm", "changedtm",
]
ALERT_COLUMNS = [
    "alerta_key", "sala_key", "medicamento_key", "lote_key", "semana_referencia",
    "saldo_atual", "limite_inferior", "dias_cobertura", "data_validade",
    "dias_para_vencer", "nivel_alerta", "motivo_alerta", "createdtm", "changedtm",
]


# --------------------------------------------------------------------------- dimensions


def latest_versions(raw: DataFrame, key: str, attrs: Sequence[str], version: str = "createdt") -> DataFrame:
    """One source row per natural key: distinct rows, the latest ``version``.

    Ties go to the greatest name and then to the greatest of each other
    attribute, nulls last, so the same row survives in any input order.
    """
    rows = raw.filter(F.col(key).isNotNull()).select(key, *attrs, version).distinct()
    return keep_first(rows, [key], [F.desc_nulls_last(c) for c in (version, "nome", *attrs)]).select(key, *attrs)


def empty_dimension(source: DataFrame, key: str, surrogate: str, attrs: Sequence[str]) -> DataFrame:
    """An empty dimension with the columns of ``source``, for a first load."""
    return source.select(
        F.lit(None).cast("bigint").alias(surrogate),
        key,
        *attrs,
        F.lit(None).cast("timestamp_ntz").alias("createdtm"),
        F.lit(None).cast("timestamp_ntz").alias("changedtm"),
    ).limit(0)


def maintain_dimension(raw: DataFrame, existing: DataFrame | None, key: str, surrogate: str,
                       attrs: Sequence[str], now: Column) -> DataFrame:
    """Upsert the resolved master rows into a Type 1 dimension; an empty source changes nothing."""
    source = latest_versions(raw, key, attrs)
    if existing is None:
        existing = empty_dimension(source, key, surrogate, attrs)
    if source.isEmpty():
        return existing
    return upsert(existing, source, key, surrogate, attrs, now).select(
        surrogate, key, *attrs, "createdtm", "changedtm"
    )


def build_dim_room(raw: DataFrame, existing: DataFrame | None, now: Column) -> DataFrame:
    """``dim_sala`` from the room master."""
    return maintain_dimension(raw, existing, "sala_id", "sala_key", ROOM_ATTRS, now)


def build_dim_product(raw: DataFrame, existing: DataFrame | None, now: Column) -> DataFrame:
    """``dim_medicamento`` from the medicine master."""
    return maintain_dimension(raw, existing, "medicamento_id", "medicamento_key", MEDICINE_ATTRS, now)


def build_dim_client(raw: DataFrame, existing: DataFrame | None, now: Column) -> DataFrame:
    """``dim_cliente`` from the pharmacy's customer master, maintained like the room dimension."""
    return maintain_dimension(raw, existing, "cliente_id", "cliente_key", CLIENT_ATTRS, now)


def build_dim_lot(lots: DataFrame, now: Column) -> DataFrame:
    """``dim_lote``, rebuilt in full; a lot id with two distinct rows fails the load."""
    source = lots.filter(F.col("lote_id").isNotNull()).select(
        "lote_id", "data_fabricacao", "data_validade", "quantidade_inicial"
    ).distinct()
    require_valid(source, not_null=["lote_id"], unique=[["lote_id"]])
    keyed = assign_keys(source, ["lote_id"], "lote_key")
    return keyed.select(
        "lote_key", "lote_id", "data_fabricacao", "data_validade", "quantidade_inicial",
        now.cast("timestamp_ntz").alias("createdt"), now.cast("timestamp_ntz").alias("changedtm"),
    )


def calendar_rows(dates: DataFrame, start: int, now: Column) -> DataFrame:
    """Time-dimension rows for distinct ``semana_referencia`` dates, keyed in date order above ``start``."""
    keyed = assign_keys(dates, ["semana_referencia"], "tempo_key", start=start)
    d = F.col("semana_referencia")
    return keyed.select(
        "tempo_key", "semana_referencia",
        *[c.alias(n) for n, c in calendar_attributes(d).items()],
        now.cast("timestamp_ntz").alias("createdt"), now.cast("timestamp_ntz").alias("changedtm"),
    )


def build_dim_time(movements: DataFrame, now: Column) -> DataFrame:
    """``dim_tempo`` of the observed, non-null ledger weeks."""
    weeks = movements.select("semana_referencia").filter(F.col("semana_referencia").isNotNull()).distinct()
    return calendar_rows(weeks, 0, now)


def extend_dim_time(dim_time: DataFrame, dates: DataFrame, now: Column) -> DataFrame:
    """Add absent dates (column ``semana_referencia``) with keys above the current maximum."""
    new = (
        dates.select("semana_referencia").filter(F.col("semana_referencia").isNotNull()).distinct()
        .join(dim_time.select("semana_referencia"), "semana_referencia", "left_anti")
    )
    if new.isEmpty():
        return dim_time
    return dim_time.select(*CALENDAR_COLUMNS).unionByName(calendar_rows(new, max_key(dim_time, "tempo_key"), now))


def list_dimensions(dims: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of several dimensions below each other: key, natural id or week, name, creation and change time."""
    ids = {"dim_sala": "sala", "dim_medicamento": "medicamento", "dim_cliente": "cliente", "dim_lote": "lote", "dim_tempo": "tempo"}
    rows = []
    for name, dim in dims.items():
        column = lambda c, kind: (F.col(c) if c in dim.columns else F.lit(None)).cast(kind)
        created = "createdtm" if "createdtm" in dim.columns else "createdt"
        rows.append(dim.select(
            F.lit(name).alias("dimensao"), F.col(f"{ids[name]}_key").alias("chave"), column(f"{ids[name]}_id", "bigint").alias("id"),
            column("semana_referencia", "date").alias("semana_referencia"), column("nome", "string").alias("nome"),
            F.col(created).alias("createdtm"), "changedtm"))
    return reduce(DataFrame.unionByName, rows)


# --------------------------------------------------------------------------- facts


def resolve_keys(fact: DataFrame, dim_room: DataFrame, dim_product: DataFrame, dim_lot: DataFrame | None) -> DataFrame:
    """Swap room, medicine and (optionally) lot ids for surrogate keys; unknown ids drop the row."""
    out = fact.join(dim_room.select("sala_id", "sala_key"), "sala_id").join(
        dim_product.select("medicamento_id", "medicamento_key"), "medicamento_id"
    )
    if dim_lot is not None:
        out = out.join(dim_lot.select("lote_id", "lote_key"), "lote_id")
    return out


def attach_monthly_limits(fact: DataFrame, limits: DataFrame, truncate_both: bool, month: Column | None = None) -> DataFrame:
    """Left join of the room and medicine's limits of the row's month.

    Without ``truncate_both`` only limits dated the 1st match; with it, any
    limit dated in the month matches, and two limits in a month give two rows.
    ``month`` is the column that holds the first day of the row's month, if there is one.
    """
    month = F.trunc(F.col("semana_referencia"), "month") if month is None else month
    lim_month = F.trunc(F.col("_lim_mes"), "month") if truncate_both else F.col("_lim_mes")
    measures = [c for c in ("limite_inferior", "limite_superior") if c in limits.columns]
    lim = limits.select(
        F.col("sala_id").alias("_lim_sala"), F.col("medicamento_id").alias("_lim_med"),
        F.col("mes_referencia").alias("_lim_mes"), *measures,
    )
    cond = [
        F.col("sala_id") == F.col("_lim_sala"),
        F.col("medicamento_id") == F.col("_lim_med"),
        month == lim_month,
    ]
    return fact.join(lim, cond, "left").drop("_lim_sala", "_lim_med", "_lim_mes")


#: What one row of the weekly fact stands for, and the columns that choose among ledger rows of one grain.
LEDGER_GRAIN = ["sala_id", "medicamento_id", "lote_id", "semana_referencia"]
LEDGER_MEASURES = ["saldo_inicial", "entradas", "saidas", "saldo_final", "ruptura_estoque", "valor_venda_unitario"]


def build_weekly_fact(movements: DataFrame, dim_room: DataFrame, dim_product: DataFrame,
                      dim_lot: DataFrame, limits: DataFrame, now: Column) -> DataFrame:
    """``fact_estoque_semanal``: one row per room, medicine, lot and week.

    Among candidates of one grain (re-appended rows, corrections, or two
    limits), the least by the measure columns ascending, nulls last, is kept.
    """
    # A grain lies in one month, so the least ledger row and the least limits make the least candidate:
    # both sides are reduced before they meet, and no join multiplies rows. Rows are dealt out by what the
    # limits are joined by, which keeps a grain together: one shuffle and one sort serve both steps.
    pair_month = ["sala_id", "medicamento_id", "_mes"]
    rows = movements.select(*LEDGER_GRAIN, *LEDGER_MEASURES).dropna(subset=LEDGER_GRAIN[:3])
    # A task's share of the lots' keys is small, so the ledger needs no sort to find them.
    lots = dim_lot.select("lote_id", "lote_key").hint("shuffle_hash")
    resolved = resolve_keys(rows, dim_room, dim_product, lots).withColumn("_mes", F.trunc("semana_referencia", "month"))
    ledger = keep_first(resolved.repartition(*pair_month), [*pair_month, "lote_id", "semana_referencia"],
                        [F.asc_nulls_last(c) for c in LEDGER_MEASURES])
    month_limits = keep_first(limits, ["sala_id", "medicamento_id", "mes_referencia"],
                              [F.asc_nulls_last(c) for c in ("limite_inferior", "limite_superior")])
    one = attach_monthly_limits(ledger, month_limits, truncate_both=False, month=F.col("_mes"))
    return unique_ids(one, "fact_key").select(
        *WEEKLY_FACT_COLUMNS[:-2],
        now.cast("timestamp_ntz").alias("createdtm"),
        F.lit(None).cast("timestamp_ntz").alias("changedtm"),
    )


def build_current_stock(movements: DataFrame, lots: DataFrame, dim_room: DataFrame, dim_product: DataFrame,
                        dim_lot: DataFrame, limits: DataFrame, now: Column) -> DataFrame:
    """``fact_estoque_atual``: every raw ledger row of each pair's latest week.

    The latest week is chosen before the joins, so a row whose lot is unknown
    is dropped with no fallback to an older week.
    """
    keyed = movements.filter(
        F.col("sala_id").isNotNull() & F.col("medicamento_id").isNotNull() & F.col("semana_referencia").isNotNull()
    )
    latest = rows_at_latest(keyed, ["sala_id", "medicamento_id"], "semana_referencia")
    known = latest.join(lots.select("lote_id").distinct(), "lote_id", "left_semi")
    joined = resolve_keys(known, dim_room, dim_product, dim_lot)
    joined = attach_monthly_limits(joined, limits.drop("limite_superior"), truncate_both=True)
    return unique_ids(joined, "fact_key").select(
        *CURRENT_FACT_COLUMNS[:-2],
        now.cast("timestamp_ntz").alias("createdtm"),
        F.lit(None).cast("timestamp_ntz").alias("changedtm"),
    )


def trailing_demand(weekly: DataFrame, as_of: str, days: int = 28) -> DataFrame:
    """Mean outflow per pair over rows with week on or after ``as_of`` - ``days`` (no upper bound)."""
    return (
        weekly.filter(F.col("semana_referencia") >= F.date_sub(day(as_of), days))
        .groupBy("sala_key", "medicamento_key")
        .agg(F.avg("saidas").alias("media_saidas_semanal"))
    )


def build_alerts(current: DataFrame, weekly: DataFrame, dim_lot: DataFrame, as_of: str, now: Column) -> DataFrame:
    """``fact_alerta_estoque``: cover, expiry and the first matching alert per current-stock row."""
    demand = trailing_demand(weekly, as_of)
    rows = current.join(dim_lot.select("lote_key", "data_validade"), "lote_key", "left").join(
        demand, ["sala_key", "medicamento_key"], "left"
    )
    balance = F.col("saldo_final")
    limit = F.col("limite_inferior")
    expiry_days = stock.days_between(F.col("data_validade"), day(as_of))
    out = rows.select(
        "sala_key", "medicamento_key", "lote_key", "semana_referencia",
        balance.alias("saldo_atual"),
        limit.alias("limite_inferior"),
        stock.days_of_cover(balance, F.col("media_saidas_semanal")).alias("dias_cobertura"),
        "data_validade",
        expiry_days.alias("dias_para_vencer"),
        stock.alert_level(balance, limit, expiry_days).alias("nivel_alerta"),
        stock.alert_reason(balance, limit, expiry_days).alias("motivo_alerta"),
    )
    return unique_ids(out, "alerta_key").select(
        *ALERT_COLUMNS[:-2],
        now.cast("timestamp_ntz").alias("createdtm"),
        now.cast("timestamp_ntz").alias("changedtm"),
    )


def check_alerts(alerts: DataFrame) -> None:
    """The alert table's NOT NULL and length rules, checked before a write."""
    require_valid(
        alerts,
        not_null=["sala_key", "medicamento_key", "semana_referencia", "saldo_atual", "nivel_alerta"],
        max_len={"nivel_alerta": 20},
    )


def alert_summary(alerts: DataFrame) -> DataFrame:
    """Rows per alert level, largest first."""
    return alerts.groupBy("nivel_alerta").agg(F.count(F.lit(1)).alias("qtd")).orderBy(F.desc("qtd"), "nivel_alerta")


def grain_conflicts(movements: DataFrame) -> DataFrame:
    """Ledger grains (room, medicine, lot, week) with two or more rows, and their distinct rows."""
    grain = ["sala_id", "medicamento_id", "lote_id", "semana_referencia"]
    keyed = movements.filter(F.col("sala_id").isNotNull() & F.col("medicamento_id").isNotNull()
                             & F.col("lote_id").isNotNull() & F.col("semana_referencia").isNotNull())
    # Distinct rows counted by hashing a struct of all columns would risk
    # collisions; a distinct over all columns followed by a count is exact.
    rows = keyed.groupBy(*grain).agg(F.count(F.lit(1)).alias("linhas")).filter(F.col("linhas") > 1)
    distinct = keyed.distinct().groupBy(*grain).agg(F.count(F.lit(1)).alias("linhas_distintas"))
    return rows.join(distinct, grain).select(*grain, "linhas", "linhas_distintas")


def ledger_audit(movements: DataFrame, dim_room: DataFrame, dim_product: DataFrame, dim_lot: DataFrame) -> DataFrame:
    """Where every ledger row went in a load of the weekly fact: rows and outflow per week and destination.

    A row of an unknown room, medicine or lot counts as such, by the first that
    applies. Of the others, one per grain is published and the rest are
    replaced. Grains are reduced by aggregates, so one that was sent very often
    is combined before the shuffle.
    """
    dims = {"sala": dim_room, "medicamento": dim_product, "lote": dim_lot}
    rows = movements.select(*LEDGER_GRAIN, *LEDGER_MEASURES)
    for name, dim in dims.items():
        rows = rows.join(dim.select(f"{name}_id", F.lit(True).alias(f"has_{name}")), f"{name}_id", "left")
    unknown = F.coalesce(*[F.when(F.col(f"has_{n}").isNull(), F.lit(f"{f}")) for n, f in (
        ("sala", "sala_desconhecida"), ("medicamento", "medicamento_desconhecido"), ("lote", "lote_desconhecido"))])
    rows = rows.withColumn("destino", unknown)
    sold = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    order = F.struct(*[c for m in LEDGER_MEASURES for c in (F.col(m).isNull().alias(f"no_{m}"), F.col(m))])
    grains = rows.filter(F.col("destino").isNull()).groupBy(*LEDGER_GRAIN).agg(
        F.count(F.lit(1)).alias("n"), F.sum(sold(F.col("saidas"))).alias("total"), F.min(order)["saidas"].alias("kept"))
    split = grains.select("semana_referencia", F.explode(F.array(
        F.struct(F.lit("publicada").alias("destino"), F.lit(1).cast("bigint").alias("linhas"), sold(F.col("kept")).alias("saidas")),
        F.struct(F.lit("substituida").alias("destino"), (F.col("n") - 1).alias("linhas"),
                 (F.col("total") - sold(F.col("kept"))).alias("saidas")))).alias("d")).select("semana_referencia", "d.*")
    lost = rows.filter(F.col("destino").isNotNull()).select(
        "semana_referencia", "destino", F.lit(1).cast("bigint").alias("linhas"), sold(F.col("saidas")).alias("saidas"))
    return split.filter(F.col("linhas") > 0).unionByName(lost).groupBy("semana_referencia", "destino").agg(
        F.sum("linhas").alias("linhas"), F.sum("saidas").alias("saidas"))


# --------------------------------------------------------------------------- KPIs


def abc_curve(weekly: DataFrame) -> DataFrame:
    """Medicines ranked by outflow value; class A to 80% cumulative share, B to 95%, else C.

    The ranking runs over one row per medicine, a table bounded by the
    medicine master.
    """
    value = F.when(F.col("saidas").isNotNull() & F.col("valor_venda_unitario").isNotNull(),
                   F.col("saidas").cast("decimal(20,0)") * F.col("valor_venda_unitario"))
    per_med = weekly.groupBy("medicamento_key").agg(
        F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,2)").alias("valor_total")
    )
    rank_w = Window.orderBy(F.desc("valor_total"), F.asc("medicamento_key"))
    running = Window.orderBy(F.desc("valor_total"), F.asc("medicamento_key")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total = Window.partitionBy()
    share = F.try_divide(F.sum("valor_total").over(running).cast("double"),
                         F.sum("valor_total").over(total).cast("double"))
    out = per_med.select(
        "medicamento_key", "valor_total",
        F.row_number().over(rank_w).cast("int").alias("posicao"),
        share.alias("participacao_acumulada"),
    )
    return out.withColumn(
        "classe_abc",
        F.when(F.col("participacao_acumulada") <= 0.80, "A").when(F.col("participacao_acumulada") <= 0.95, "B").otherwise("C"),
    )


def turnover_and_cover(weekly: DataFrame) -> DataFrame:
    """Outflow over mean closing balance, and days of cover, per pair over its whole history."""
    agg = weekly.groupBy("sala_key", "medicamento_key").agg(
        F.sum("saidas").cast("bigint").alias("total_saidas"),
        F.avg("saldo_final").alias("saldo_medio"),
        F.avg("saidas").alias("_media_saidas"),
    )
    return agg.select(
        "sala_key", "medicamento_key", "total_saidas", "saldo_medio",
        F.when(F.col("saldo_medio") != 0, F.col("total_saidas") / F.col("saldo_medio")).alias("giro"),
        stock.days_of_cover(F.col("saldo_medio"), F.col("_media_saidas"), scale=1, precision=12).alias("cobertura_dias"),
    )


def stockout_rate(weekly: DataFrame) -> DataFrame:
    """Share of rows flagged as stockouts per pair."""
    return weekly.groupBy("sala_key", "medicamento_key").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_if(F.col("ruptura_estoque")).alias("rupturas"),
    ).withColumn("taxa_ruptura", F.col("rupturas") / F.col("linhas"))


def expiry_flags(current: DataFrame, dim_lot: DataFrame, as_of: str) -> DataFrame:
    """Expired, expiring within 30 days, or fine, per current-stock row."""
    rows = current.join(dim_lot.select("lote_key", "data_validade"), "lote_key", "left")
    days = stock.days_between(F.col("data_validade"), day(as_of))
    return rows.select(
        "sala_key", "medicamento_key", "lote_key", "semana_referencia", "data_validade",
        days.alias("dias_para_vencer"), stock.expiry_status(days).alias("status_validade"),
    )


def seasonality_index(weekly: DataFrame) -> DataFrame:
    """Mean outflow per medicine and calendar month over the medicine's overall mean."""
    monthly = weekly.groupBy("medicamento_key", F.month("semana_referencia").cast("int").alias("mes")).agg(
        F.avg("saidas").alias("media_mes"), F.count(F.lit(1)).alias("_n")
    ).filter(F.col("mes").isNotNull())
    overall = weekly.groupBy("medicamento_key").agg(F.avg("saidas").alias("media_geral"))
    return monthly.join(overall, "medicamento_key").select(
        "medicamento_key", "mes", "media_mes", "media_geral",
        F.when(F.col("media_geral") != 0, F.col("media_mes") / F.col("media_geral")).alias("indice"),
    )


def weeks_around_spells(by_week: DataFrame, weeks: int) -> DataFrame:
    """The empty weeks of each pair, and at least the last ``weeks`` stocked ones before each spell, numbered by stretch.

    Every stocked week opens a stretch, which holds the empty weeks up to the
    next one. A week among the last before a spell has an empty one among the
    ``weeks`` rows after it; all others are left out, and most stock never runs out.
    """
    in_order = Window.partitionBy("sala_key", "medicamento_key").orderBy("semana_referencia")
    empty = ~F.col("stocked")
    return by_week.withColumns({
        "stretch": F.count_if("stocked").over(in_order),
        "_soon": F.max(empty).over(in_order.rowsBetween(1, weeks)),
    }).filter(empty | F.col("_soon")).drop("_soon")


def stockout_losses(weekly: DataFrame, dim_product: DataFrame, weeks: int = 4) -> DataFrame:
    """Each spell without stock of a medicine in a room, with the units and money of sales lost.

    A week is empty if no lot closed it with stock. A spell is a run of empty
    weeks with no stocked week between; weeks without rows do not end it. What
    would have sold is the mean outflow of the last ``weeks`` stocked weeks
    before it, or of as many as there are; without any, the loss is unknown.
    """
    pair = ["sala_key", "medicamento_key"]
    week = F.col("semana_referencia")
    by_week = weekly.filter(week.isNotNull()).groupBy(*pair, "semana_referencia").agg(
        F.coalesce(F.sum("saidas"), F.lit(0)).alias("saidas"),
        F.coalesce(F.max("saldo_final") > 0, F.lit(False)).alias("stocked"))
    empty = ~F.col("stocked")
    spells = weeks_around_spells(by_week, weeks).groupBy(*pair, "stretch").agg(
        F.min(F.when(empty, week)).alias("inicio"), F.max(F.when(empty, week)).alias("fim"), F.count_if(empty).alias("semanas"),
        F.coalesce(F.sum(F.when(empty, F.col("saidas"))), F.lit(0)).alias("saidas"),
        F.sum(F.when(F.col("stocked"), F.col("saidas"))).alias("sold"))
    recent = Window.partitionBy(*pair).orderBy("stretch").rowsBetween(1 - weeks, Window.currentRow)
    known = spells.withColumns({"total": F.sum("sold").over(recent), "n": F.count("sold").over(recent)}).filter("semanas > 0")
    lost = F.greatest(F.col("semanas") * F.col("total") - F.col("saidas") * F.col("n"), F.lit(0)).cast("decimal(20,0)")
    return known.withColumn("perda_unidades", F.when(F.col("n") > 0, F.round(
        lost / F.col("n").cast("decimal(5,0)"), 2)).cast("decimal(12,2)")).join(
        dim_product.select("medicamento_key", "preco_unitario"), "medicamento_key", "left").select(
        *pair, "inicio", "fim", "semanas", "saidas", "perda_unidades",
        (F.col("perda_unidades") * F.col("preco_unitario")).cast("decimal(22,4)").alias("valor_perda"))


# --------------------------------------------------------------------------- planning


def recent_outflow(weekly: DataFrame, as_of: str, days: int = 28) -> DataFrame:
    """Total outflow per room and medicine in the ``days`` up to ``as_of``."""
    recent = weekly.filter(F.col("semana_referencia").between(F.date_sub(day(as_of), days), day(as_of)))
    return recent.groupBy("sala_key", "medicamento_key").agg(F.sum("saidas").alias("outflow"))


def expiry_losses(weekly: DataFrame, dim_lot: DataFrame, as_of: str, days: int = 28) -> DataFrame:
    """Units and value of each lot in stock that expire before they are sold.

    Lots of a room and medicine's latest week sell first-expired-first-out at
    the mean daily outflow of the last ``days`` days. With D the daily demand,
    T a lot's days to expiry and E the running stock, the units sold up to a
    lot are E + min(0, min over the lots so far of (D * T - E)): running
    window aggregates instead of a loop. All sums are whole numbers, in units
    of 1 / ``days``. Lots without an expiry date lose nothing and sell last.
    """
    pair = ["sala_key", "medicamento_key"]
    demand = recent_outflow(weekly, as_of, days)
    lots = rows_at_latest(weekly, pair, "semana_referencia").join(
        dim_lot.select("lote_key", "data_validade"), "lote_key", "left").join(demand, pair, "left").select(
        *pair, "lote_key", "data_validade", "valor_venda_unitario",
        F.greatest("saldo_final", F.lit(0)).alias("estoque"),
        (F.greatest(F.coalesce("outflow", F.lit(0)), F.lit(0))
         * F.greatest(F.datediff("data_validade", day(as_of)), F.lit(0))).alias("sellable"))
    ordered = Window.partitionBy(*pair).orderBy(F.asc_nulls_last("data_validade"), "lote_key")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sellable = F.when(F.col("data_validade").isNotNull(), F.col("sellable"))
    short = lots.withColumn("spare", sellable - days * F.sum("estoque").over(so_far)).withColumn(
        "short", F.least(F.lit(0), F.min("spare").over(so_far)))
    lost = F.lag("short", 1, 0).over(ordered) - F.col("short")
    units = F.when(F.col("data_validade").isNull(), 0).otherwise(lost).cast("decimal(18,0)") / F.lit(days).cast("decimal(5,0)")
    return short.withColumn("perda_unidades", F.round(units, 2).cast("decimal(12,2)")).select(
        *pair, "lote_key", "data_validade", "estoque", "perda_unidades",
        (F.col("perda_unidades") * F.col("valor_venda_unitario")).cast("decimal(22,4)").alias("valor_perda"))


def stock_transfers(losses: DataFrame, outflow: DataFrame, as_of: str, days: int = 28) -> DataFrame:
    """Units of each lot to move from rooms where they would expire unsold to rooms that will run out.

    ``losses`` comes from ``expiry_losses`` and ``outflow`` from
    ``recent_outflow``, for the same ``days``. Rooms offer the whole units they
    would lose of lots that keep for ``days`` more; a room needs what it sells in
    that time beyond its usable stock. Per medicine, offers are lined up by
    expiry and needs by size, and the nth unit offered covers the nth needed.

    Both lines are cut wherever an offer or a need ends. Each piece belongs to the
    offer and the need that end next, which one ordered pass finds.
    """
    by_medicine = Window.partitionBy("medicamento_key")
    units = F.floor("perda_unidades").cast("bigint")
    offers = losses.filter((F.col("data_validade") >= F.date_add(day(as_of), days)) & (units > 0)).select(
        "medicamento_key", F.struct("lote_key", "sala_key").alias("offer"),
        F.sum(units).over(by_medicine.orderBy("data_validade", "lote_key", "sala_key")).alias("end"))
    usable = F.col("data_validade").isNull() | (F.col("data_validade") > day(as_of))
    needs = losses.groupBy("sala_key", "medicamento_key").agg(
        F.coalesce(F.sum(F.when(usable, F.col("estoque"))), F.lit(0)).alias("stock")).join(
        outflow, ["sala_key", "medicamento_key"]).withColumn("need", F.col("outflow") - F.col("stock")).filter("need > 0").select(
        "medicamento_key", F.struct("sala_key").alias("need_of"),
        F.sum("need").over(by_medicine.orderBy(F.desc("need"), "sala_key")).alias("end"))
    backwards = by_medicine.orderBy(F.desc("end"))
    return offers.unionByName(needs, allowMissingColumns=True).select(
        "medicamento_key", F.last("offer", ignorenulls=True).over(backwards).alias("offer"),
        F.last("need_of", ignorenulls=True).over(backwards).alias("need_of"),
        (F.col("end") - F.lead("end", 1, 0).over(backwards)).alias("quantidade"),
    ).filter(F.col("offer").isNotNull() & F.col("need_of").isNotNull() & (F.col("quantidade") > 0)).select(
        "medicamento_key", "offer.lote_key", F.col("offer.sala_key").alias("sala_origem_key"),
        F.col("need_of.sala_key").alias("sala_destino_key"), "quantidade")


def replenishment(recommendations: DataFrame, weekly: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Units and money that lift each pair's current stock to its recommended four-week stock."""
    pair = ["sala_key", "medicamento_key"]
    stock_now = rows_at_latest(weekly, pair, "semana_referencia").groupBy(*pair).agg(
        F.sum("saldo_final").cast("bigint").alias("saldo_atual"))
    gap = F.ceil(F.col("estoque_recomendado_4s") - F.col("saldo_atual")).cast("bigint")
    return recommendations.select(*pair, "estoque_recomendado_4s").join(stock_now, pair).join(
        dim_product.select("medicamento_key", "preco_unitario"), "medicamento_key").withColumn(
        "qtd_repor", F.greatest(gap, F.lit(0).cast("bigint"))).select(
        *pair, "saldo_atual", "estoque_recomendado_4s", "qtd_repor", "preco_unitario",
        (F.col("qtd_repor").cast("decimal(9,0)") * F.col("preco_unitario")).cast("decimal(20,2)").alias("valor_reposicao"))
