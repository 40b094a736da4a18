"""Runnable ledger-extension jobs: each takes a session and the folder of input tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tributary import session
from tributary.plans import inventory as inv
from tributary.plans import inventory_jobs
from tributary.plans import ledger as lg
from tributary.sources.tables import append_rows, read_table

log = logging.getLogger(__name__)

# The ledger is brought up to this date.
AS_OF = "2026-08-31"


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, data_dir, name)


def latest_stock_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest ledger row of each room and medicine."""
    return lg.latest_state(_read(spark, data_dir, "stock_movements"))


def missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks each room and medicine must still post up to the as-of date."""
    return lg.missing_weeks(lg.latest_state(_read(spark, data_dir, "stock_movements")), AS_OF)


def _fefo(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    state = lg.latest_state(_read(spark, data_dir, "stock_movements"))
    weeks = lg.missing_weeks(state, AS_OF)
    return state, lg.fefo_lots(weeks, read_table(spark, data_dir, "stock_lots"))


def fefo_lot_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-expired-first-out lot of each missing week."""
    return _fefo(spark, data_dir)[1]


def roll_stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances rolled forward over the missing weeks from the recorded flows."""
    state, chosen = _fefo(spark, data_dir)
    return lg.roll_balance(chosen, read_table(spark, data_dir, "pending_flows"), state)


def stored_ledger(spark: SparkSession, data_dir: str) -> str:
    """A copy of the ledger that a job may add to; the input stays as it is."""
    path = session.run_folder(spark, "stock_movements")
    _read(spark, data_dir, "stock_movements").write.parquet(path)
    return path


def post_missing_weeks(spark: SparkSession, data_dir: str, ledger_path: str, as_of: str) -> DataFrame:
    """Append the weeks missing up to ``as_of`` to the stored ledger, and return the new rows.

    Flows, lots and prices come from ``data_dir``. Once posted, a week is no
    longer missing, so a second call appends nothing.
    """
    new = lg.extend_movements(spark.read.parquet(ledger_path), _read(spark, data_dir, "pending_flows"),
                              read_table(spark, data_dir, "stock_lots"), read_table(spark, data_dir, "medicines"), as_of)
    posted = session.run_folder(spark, "posted_movements")
    new.write.parquet(posted)
    new = spark.read.schema(new.schema).parquet(posted)
    append_rows(new, ledger_path)
    return new


def extend_weekly_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger rows that bring every room and medicine up to the as-of date, as appended to the ledger."""
    return post_missing_weeks(spark, data_dir, stored_ledger(spark, data_dir), AS_OF)


def run_week(spark: SparkSession, data_dir: str, ledger_path: str, warehouse: str, as_of: str, now: str) -> DataFrame:
    """One weekly run on a stored ledger and warehouse; returns the alerts.

    Posts the missing weeks, refreshes the dimensions and rebuilds the facts
    from the grown ledger. Rooms and medicines keep their keys from run to run.
    """
    post_missing_weeks(spark, data_dir, ledger_path, as_of)
    star = inventory_jobs.stored_star(spark, data_dir, warehouse, spark.read.parquet(ledger_path), now)
    alerts = inventory_jobs.publish_alerts(spark, star, as_of, now)
    for row in inv.alert_summary(alerts).collect():
        log.info("alerts level=%s rows=%d", row["nivel_alerta"], row["qtd"])
    return alerts


def weekly_stock_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly run: post missing weeks, refresh dimensions and facts from the grown ledger, publish alerts."""
    return run_week(spark, data_dir, stored_ledger(spark, data_dir), session.run_folder(spark, "warehouse"),
                    inventory_jobs.AS_OF, inventory_jobs.NOW)
