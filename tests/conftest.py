"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB
comparison helper."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime

import pytest

from textweave.session import build_session


def data_root(sf: str = "sf0.01") -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="textweave-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="textweave-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.001")


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    return v


def normalized_rows(rows, places=6):
    out = [tuple(_norm(x, places) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def duckdb_rows(sql: str, root: str, tables: list[str]):
    import duckdb
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    con.execute("SET TimeZone='UTC'")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def assert_same(df, sql, root, tables, places=6):
    """The Spark result equals the DuckDB result, ignoring row order."""
    got = normalized_rows([tuple(r) for r in df.collect()], places)
    want_rows, cols = duckdb_rows(sql, root, tables)
    assert cols == df.columns, (cols, df.columns)
    want = normalized_rows(want_rows, places)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
