"""Shared fixtures: one local Spark session, the table folders, and a DuckDB runner for SQL restatements."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from quarry.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="quarry-tests", shuffle_partitions=8,
                            conf={"spark.driver.memory": "8g",
                                  "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="quarry-test-warehouse-")})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-test-ckpt-"))
    yield session
    session.stop()


def duck_query(data_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in a fresh in-process DuckDB with every table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    return con.execute(sql).fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def assert_same_rows(spark_rows, oracle_rows, places: int = 6):
    """Multiset equality of rows, floats compared after rounding to ``places`` decimals."""
    got, want = normalise(spark_rows, places), normalise(oracle_rows, places)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(want.values())}; "
                             f"unexpected {extra}; missing {missing}")
