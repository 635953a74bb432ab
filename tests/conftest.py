"""Shared fixtures: one local Spark session and DuckDB comparisons."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest

from shoplake.session import build_session
from shoplake.sources.tables import table_path

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="shoplake-test-ckpt-")
    session = build_session(master="local[8]", app_name="shoplake-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g", "spark.checkpoint.dir": ckpt})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small():
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return sf_dir("odd")


def duck_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            name = f[:-len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(base, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v))
                 for v in row)


def _close(a, b, rel, abs_tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(actual_cols, actual, expected_cols, expected, rel=1e-9, abs_tol=1e-9):
    """Order-insensitive comparison of two row lists, numbers within tolerance."""
    assert list(actual_cols) == list(expected_cols), (actual_cols, expected_cols)
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    bad = [(ra, re_) for ra, re_ in zip(a, e)
           if not all(_close(x, y, rel, abs_tol) for x, y in zip(ra, re_))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def check_against_sql(spark_df, base: str, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Run a query and its plain-SQL statement (in DuckDB) and compare their rows."""
    actual = [tuple(r) for r in spark_df.collect()]
    cols, expected = duck_rows(base, sql)
    assert_same_rows(spark_df.columns, actual, cols, expected, rel, abs_tol)
    return actual
