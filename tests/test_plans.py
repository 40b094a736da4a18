"""Plan checks: no row-at-a-time Python, no Cartesian products, filters reach the scans."""

from __future__ import annotations

import pytest

from tributary.functions.parsing import ntz
from tributary.plans import cases as cs
from tributary.plans import forecast as fc
from tributary.plans import inventory as inv
from tributary.plans import ledger as lg
from tributary.plans import telemetry as tl
from tributary.plans.inventory_jobs import load_star
from tributary.sources.tables import read_table

FORBIDDEN = ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def builders(spark, sf001):
    star = load_star(spark, sf001)
    weekly = star.weekly()
    cases = read_table(spark, sf001, "court_cases")
    movements = read_table(spark, sf001, "stock_movements")
    return {
        "silver": tl.build_silver(tl.snapshots_from(spark, sf001)),
        "activity": tl.active_per_hour(tl.build_silver(tl.snapshots_from(spark, sf001))),
        "weekly": weekly,
        "alerts": inv.build_alerts(star.current(), weekly, star.dim_lot, "2026-07-01", ntz("2026-07-01 00:00:00")),
        "abc": inv.abc_curve(weekly),
        "ledger": lg.extend_movements(movements, read_table(spark, sf001, "pending_flows"),
                                      read_table(spark, sf001, "stock_lots"), read_table(spark, sf001, "medicines"),
                                      "2026-08-31"),
        "refresh": cs.refresh_cases(cases, cs.latest_status(read_table(spark, sf001, "case_statuses"), cases),
                                    ntz("2026-06-15 12:00:00")),
        "forecast": fc.all_forecasts(fc.history(weekly, "2026-07-01")),
    }


@pytest.mark.parametrize("name", ["silver", "activity", "weekly", "alerts", "abc", "ledger", "refresh", "forecast"])
def test_no_row_python_or_cartesian_products(builders, name):
    plan = plan_of(builders[name])
    assert not [op for op in FORBIDDEN if op in plan]


def test_no_plan_runs_python(builders):
    for plan in map(plan_of, builders.values()):
        assert "Pandas" not in plan and "Python" not in plan


def test_ledger_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(lg.latest_state(read_table(spark, sf001, "stock_movements")))
    assert "ReadSchema: struct<sala_id:bigint,medicamento_id:bigint,semana_referencia:date,saldo_final:int,lote_id:bigint>" in plan
    assert "IsNotNull(semana_referencia)" in plan


def test_the_ledger_is_not_sorted_to_find_its_lots(builders):
    assert "ShuffledHashJoin [lote_id" in plan_of(builders["weekly"])
