"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1, odd) comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from revlens.session import build_session

TABLES = ("dump_lines", "businesses", "reviews", "reviewers")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    checkpoint_root = tempfile.mkdtemp(prefix="revlens-tests-")
    session = build_session(
        master="local[4]",
        app_name="revlens-tests",
        shuffle_partitions=4,
        conf={"spark.driver.memory": "4g"},
    )
    # Tests own their session; give it a shared folder only where none is set.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(checkpoint_root)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False):
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"{a} != {e}"
