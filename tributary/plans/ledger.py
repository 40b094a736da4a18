"""Bring the weekly stock ledger up to date from recorded inflow and demand.

For each room and medicine: start from its newest ledger row, list the weeks
still to post, choose a lot first-expired-first-out for each week, roll the
balance forward (outflow is cut to the stock on hand) and price the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.calendar import iso_year_week
from tributary.functions.parsing import day

PAIR = ["sala_id", "medicamento_id"]
LEDGER_COLUMNS = [
    "sala_id", "medicamento_id", "semana_referencia", "ano", "semana_numero", "saldo_inicial",
    "entradas", "saidas", "saldo_final", "ruptura_estoque", "lote_id", "valor_venda_unitario",
]


def latest_state(movements: DataFrame) -> DataFrame:
    """Newest row per pair: greatest week, then greatest lot (null lots last), then greatest balance.

    An aggregate, so a pair holding many rows is combined map-side.
    """
    keyed = movements.filter(
        F.col("sala_id").isNotNull() & F.col("medicamento_id").isNotNull() & F.col("semana_referencia").isNotNull()
    )
    best = keyed.groupBy(*PAIR).agg(F.max(F.struct("semana_referencia", "lote_id", "saldo_final")).alias("_b"))
    return best.select(
        *PAIR,
        F.col("_b.semana_referencia").alias("ultima_semana"),
        F.col("_b.saldo_final").alias("saldo_final"),
        F.col("_b.lote_id").alias("lote_id"),
    )


def missing_weeks(state: DataFrame, as_of: str) -> DataFrame:
    """Every 7th day after each pair's last week, up to ``as_of`` inclusive; interior gaps stay."""
    first = F.date_add(F.col("ultima_semana"), 7)
    end = day(as_of)
    weeks = F.when(first <= end, F.sequence(first, end, F.expr("INTERVAL 7 DAYS")))
    out = state.filter(first <= end).select(*PAIR, F.explode(weeks).alias("semana_referencia"))
    return out.select(*PAIR, "semana_referencia", *[c.alias(n) for n, c in iso_year_week(F.col("semana_referencia")).items()])


def fefo_lots(weeks: DataFrame, lots: DataFrame) -> DataFrame:
    """First-expired-first-out lot of each (pair, week).

    The lot with the earliest expiry on or after the week (ties: smallest
    id); when every lot expired before the week, the one with the latest
    expiry. A forward as-of join written as a union of weeks and lots ordered
    by date per pair, with a running ``last`` over the reversed order; only
    lots that can still be chosen enter the window, and the fallback is an
    aggregate. Weeks of pairs without lots give no row.
    """
    cand = lots.filter(F.col("data_validade").isNotNull()).select(*PAIR, "lote_id", "data_validade").distinct()
    first_week = weeks.groupBy(*PAIR).agg(F.min("semana_referencia").alias("_first_week"))
    latest_lot = cand.groupBy(*PAIR).agg(
        F.max(F.struct("data_validade", (-F.col("lote_id")).alias("neg_id"))).alias("_f")
    ).select(*PAIR, F.col("_f.data_validade").alias("_fb_validade"), (-F.col("_f.neg_id")).alias("_fb_lote"))
    live = cand.join(first_week, PAIR).filter(F.col("data_validade") >= F.col("_first_week")).drop("_first_week")
    events = weeks.select(
        *PAIR, F.col("semana_referencia").alias("_d"), F.lit(0).alias("_kind"),
        F.lit(None).cast("bigint").alias("lote_id"), F.lit(None).cast("date").alias("data_validade"),
        "semana_referencia",
    ).unionByName(
        live.select(*PAIR, F.col("data_validade").alias("_d"), F.lit(1).alias("_kind"), "lote_id",
                    "data_validade", F.lit(None).cast("date").alias("semana_referencia"))
    )
    w = Window.partitionBy(*PAIR).orderBy(F.desc("_d"), F.desc("_kind"), F.desc("lote_id")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    nxt = F.last(F.when(F.col("_kind") == 1, F.struct("data_validade", "lote_id")), ignorenulls=True).over(w)
    chosen = events.withColumn("_next", nxt).filter(F.col("_kind") == 0)
    return chosen.join(latest_lot, PAIR).select(
        *PAIR, "semana_referencia",
        F.coalesce(F.col("_next.lote_id"), F.col("_fb_lote")).alias("lote_id"),
        F.coalesce(F.col("_next.data_validade"), F.col("_fb_validade")).alias("data_validade"),
    )


def roll_balance(weeks: DataFrame, flows: DataFrame, state: DataFrame) -> DataFrame:
    """Roll each pair's balance over its weeks: closing = max(0, opening + in - demand).

    With S(t) the opening plus the running sum of (in - demand), the clamped
    closing balance is S(t) - min(0, min over k <= t of S(k)), so the fold is
    two running window aggregates instead of a loop. Served outflow is the
    opening plus inflow minus the closing balance; a missing flow is 0.
    """
    f = flows.select(*PAIR, "semana_referencia", "entradas", "saidas").distinct()
    rows = (
        weeks.select(*PAIR, "semana_referencia")
        .join(f, [*PAIR, "semana_referencia"], "left")
        .join(state.select(*PAIR, F.col("saldo_final").alias("_opening")), PAIR)
        .select(
            *PAIR, "semana_referencia", "_opening",
            F.coalesce(F.col("entradas"), F.lit(0)).cast("int").alias("entradas"),
            F.coalesce(F.col("saidas"), F.lit(0)).cast("int").alias("_demand"),
        )
    )
    ordered = Window.partitionBy(*PAIR).orderBy("semana_referencia")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = F.col("_opening").cast("long") + F.sum(F.col("entradas") - F.col("_demand")).over(running)
    rows = rows.withColumn("_s", s)
    closing = F.col("_s") - F.least(F.lit(0).cast("long"), F.min("_s").over(running))
    rows = rows.withColumn("saldo_final", closing.cast("int"))
    opening = F.coalesce(F.lag("saldo_final").over(ordered), F.col("_opening")).cast("int")
    rows = rows.withColumn("saldo_inicial", opening)
    return rows.select(
        *PAIR, "semana_referencia", "saldo_inicial", "entradas",
        (F.col("saldo_inicial") + F.col("entradas") - F.col("saldo_final")).cast("int").alias("saidas"),
        "saldo_final",
        (F.col("saldo_final") == 0).alias("ruptura_estoque"),
    )


def current_prices(medicines: DataFrame) -> DataFrame:
    """Unit price per medicine from its latest version (ties: greatest price)."""
    best = medicines.filter(F.col("medicamento_id").isNotNull()).groupBy("medicamento_id").agg(
        F.max(F.struct("createdt", "preco_unitario")).alias("_p")
    )
    return best.select("medicamento_id", F.col("_p.preco_unitario").alias("valor_venda_unitario"))


def extend_movements(movements: DataFrame, flows: DataFrame, lots: DataFrame, medicines: DataFrame,
                     as_of: str) -> DataFrame:
    """New ledger rows bringing every pair up to ``as_of``; pairs without a lot do not advance."""
    state = latest_state(movements)
    weeks = missing_weeks(state, as_of)
    chosen = fefo_lots(weeks.select(*PAIR, "semana_referencia"), lots)
    rolled = roll_balance(chosen, flows, state)
    return (
        rolled.join(chosen.select(*PAIR, "semana_referencia", "lote_id"), [*PAIR, "semana_referencia"])
        .join(weeks.select(*PAIR, "semana_referencia", "ano", "semana_numero"), [*PAIR, "semana_referencia"])
        .join(current_prices(medicines), "medicamento_id", "left")
        .select(*LEDGER_COLUMNS)
    )
