"""Shared fixtures: one local Spark session, the test-data folder and DuckDB
connections over the same tables."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest

from sitecast.schemas import TABLES
from sitecast.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "sitecast-tests", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"})
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="sitecast-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(root: str, name: str) -> str:
    return os.path.join(root, name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        elif isinstance(v, (date, datetime)):
            out.append((1, v.isoformat()))
        else:
            out.append((1, str(v)))
    return out


def assert_same_rows(actual_rows, expected_rows, columns=None, rel=1e-9, abs_tol=1e-9):
    """Compare two row lists as multisets, floats with a tolerance."""
    a = sorted([tuple(_norm(v) for v in r) for r in actual_rows], key=_key)
    e = sorted([tuple(_norm(v) for v in r) for r in expected_rows], key=_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for i, (x, y) in enumerate(zip(ra, re_)):
            name = columns[i] if columns else i
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, f"{name}: {x!r} vs {y!r} in {ra} / {re_}"
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), f"{name}: {x!r} vs {y!r} in {ra} / {re_}"
            else:
                assert x == y, f"{name}: {x!r} vs {y!r} in {ra} / {re_}"
