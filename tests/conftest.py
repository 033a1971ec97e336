"""Shared fixtures: a local Spark session, DuckDB views over the test tables,
and a multiset comparison of query results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import sys
import tempfile

import duckdb
import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
# Python workers of the shared session import the library from this checkout
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

TABLES = ["tracking_events", "stored_activity", "profiles", "profile_cells", "api_log", "search_calls", "ranking_log"]


def get_session(*args, **kwargs):
    from searchlens.session import get_session as make
    return make(*args, **kwargs)


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = get_session(
        "searchlens-tests", master="local[8]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
              "spark.searchlens.output.dir": os.path.join(scratch, "out")})
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, f"{x:.6g}" if isinstance(x, float) else str(x))
                 for x in row)


def _close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_rows(actual_rows, expected_rows, columns=None, tol=1e-9, ordered=False):
    """Multiset equality with a float tolerance (order-sensitive if ``ordered``)."""
    a = [tuple(_norm(v) for v in r) for r in actual_rows]
    e = [tuple(_norm(v) for v in r) for r in expected_rows]
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"width differs: {x} vs {y}"
        if not all(_close(p, q, tol) for p, q in zip(x, y)):
            raise AssertionError(f"row {i} differs ({columns}):\n  got      {x}\n  expected {y}")


def compare_with_sql(df, sql: str, root: str, tol=1e-9, ordered=False):
    con = duck_for(root)
    expected = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    assert df.columns == names, f"columns {df.columns} != {names}"
    assert_same_rows([tuple(r) for r in df.collect()], expected, names, tol, ordered)
