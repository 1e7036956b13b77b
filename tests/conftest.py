"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import math
import os
import sys
from pathlib import Path

import duckdb
import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from starwright.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session("starwright-tests", cores=8, shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def rows_equal(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> bool:
    """Order-insensitive comparison with a relative tolerance on floats."""
    if len(left) != len(right):
        return False
    key = lambda r: tuple((v is None, str(v) if not isinstance(v, float) else f"{v:.6e}") for v in r)
    for a, b in zip(sorted(map(tuple, left), key=key), sorted(map(tuple, right), key=key)):
        if len(a) != len(b):
            return False
        for x, y in zip(a, b):
            x, y = _norm(x), _norm(y)
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False
                elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True


def assert_matches_sql(df, folder: str, sql: str, rel: float = 1e-9):
    got = [tuple(r) for r in df.collect()]
    want = duck(folder).execute(sql).fetchall()
    assert rows_equal(got, want, rel), f"spark={sorted(got, key=str)[:5]} duckdb={sorted(want, key=str)[:5]} ({len(got)} vs {len(want)})"
