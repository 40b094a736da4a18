"""Ledger extension: FEFO lot choice and the clamped rolling balance against a sequential fold."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tributary.plans import ledger as lg

WEEK_SCHEMA = "sala_id bigint, medicamento_id bigint, semana_referencia date"


def test_fefo_picks_earliest_unexpired_then_latest(spark):
    weeks = spark.createDataFrame([(1, 1, dt.date(2026, 1, 10)), (1, 1, dt.date(2026, 1, 11)),
                                   (1, 1, dt.date(2026, 1, 21)), (2, 2, dt.date(2026, 1, 21))], WEEK_SCHEMA)
    lots = spark.createDataFrame(
        [(11, 1, 1, dt.date(2026, 1, 10)), (12, 1, 1, dt.date(2026, 1, 20)), (10, 1, 1, dt.date(2026, 1, 20)),
         (13, 1, 1, None), (11, 1, 1, dt.date(2026, 1, 10))],
        "lote_id bigint, sala_id bigint, medicamento_id bigint, data_validade date")
    got = {r["semana_referencia"]: r["lote_id"] for r in lg.fefo_lots(weeks, lots).collect()}
    # Ties in expiry go to the smallest id; a pair with no lot gives no row.
    assert got == {dt.date(2026, 1, 10): 11, dt.date(2026, 1, 11): 10, dt.date(2026, 1, 21): 10}


def _roll(spark, opening, flows):
    weeks = [(1, 1, dt.date(2026, 1, 5) + dt.timedelta(days=7 * i)) for i in range(len(flows))]
    flow_rows = [(1, 1, w[2], i, o) for w, (i, o) in zip(weeks, flows)]
    state = spark.createDataFrame([(1, 1, opening)], "sala_id bigint, medicamento_id bigint, saldo_final int")
    out = lg.roll_balance(
        spark.createDataFrame(weeks, WEEK_SCHEMA),
        spark.createDataFrame(flow_rows, WEEK_SCHEMA + ", entradas int, saidas int"),
        state,
    )
    return [(r["saldo_inicial"], r["saidas"], r["saldo_final"], r["ruptura_estoque"])
            for r in out.orderBy("semana_referencia").collect()]


def _fold(opening, flows):
    out, balance = [], opening
    for inflow, demand in flows:
        inflow, demand = inflow or 0, demand or 0
        closing = max(0, balance + inflow - demand)
        out.append((balance, balance + inflow - closing, closing, closing == 0))
        balance = closing
    return out


def test_roll_balance_example(spark):
    got = _roll(spark, 10, [(5, 0), (0, 20), (7, 0), (0, 3)])
    assert [g[2] for g in got] == [15, 0, 7, 4]
    assert [g[1] for g in got] == [0, 15, 0, 3]


def test_missing_flows_count_as_zero(spark):
    assert _roll(spark, 4, [(None, None), (None, 9)]) == _fold(4, [(0, 0), (0, 9)])


@settings(max_examples=15, deadline=None)
@given(st.integers(0, 50), st.lists(st.tuples(st.integers(0, 30), st.integers(0, 60)), min_size=1, max_size=12))
def test_roll_balance_equals_sequential_fold(spark, opening, flows):
    assert _roll(spark, opening, flows) == _fold(opening, flows)


def test_missing_weeks_stop_at_as_of(spark):
    state = spark.createDataFrame([(1, 1, dt.date(2026, 8, 10), 5, 1), (2, 2, dt.date(2026, 8, 28), 5, 1)],
                                  "sala_id bigint, medicamento_id bigint, ultima_semana date, saldo_final int, lote_id bigint")
    got = [(r["sala_id"], r["semana_referencia"]) for r in lg.missing_weeks(state, "2026-08-31").orderBy("semana_referencia").collect()]
    assert got == [(1, dt.date(2026, 8, 17)), (1, dt.date(2026, 8, 24)), (1, dt.date(2026, 8, 31))]
