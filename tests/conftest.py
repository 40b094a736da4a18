"""Shared fixtures: one local Spark session, the test-data folder, and a result comparer."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
import tempfile
import time
from collections import Counter
from pathlib import Path

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[4]")
        .appName("tributary-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tributary-test-ckpt-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return str(data_root / "sf0.001")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def duck(sql: str, data_dir: str):
    """Run DuckDB SQL over views named after the Parquet tables of ``data_dir``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _json(v):
    if v is None:
        return None
    try:
        return json.dumps(json.loads(v), sort_keys=True, ensure_ascii=False)
    except ValueError:
        return v


def rows_of(df, columns=None, json_columns=()):
    cols = columns or df.columns
    return [tuple(_json(r[c]) if c in json_columns else _norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def assert_same_rows(df, sql: str, data_dir: str, columns=None, json_columns=()):
    """The Spark result and the DuckDB result hold the same rows, in any order.

    Values of ``json_columns`` are compared as parsed JSON.
    """
    cols, expected = duck(sql, data_dir)
    use = columns or cols
    assert set(use) <= set(df.columns), (use, df.columns)
    got = Counter(rows_of(df, use, json_columns))
    idx = [cols.index(c) for c in use]
    want = Counter(
        tuple(_json(r[i]) if c in json_columns else _norm(r[i]) for c, i in zip(use, idx)) for r in expected
    )
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}"
    )
