"""Shared fixtures: one local Spark session and DuckDB views over the stored tables.

The stored tables are read from ``$TEST_DATA_DIR/sf0.001`` (and sf0.01);
tests that need them are skipped when the variable is not set.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("linkgraph-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="linkgraph-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="linkgraph-test-")


TABLES = [
    "follows",
    "edge_lines",
    "upload_lines",
    "rank_lines",
    "node_lines",
    "search_nodes",
    "rank_checkpoints",
    "orders",
    "lineitem",
]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _sort_key(row):
    return tuple((x is None, 0 if x is None else (round(x, 6) if isinstance(x, float) else x)) for x in row)


def _close(a, b, rel, abs_):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_: float = 1e-9):
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert _close(x, y, rel, abs_), f"row {i} differs: {x} != {y}"


def assert_matches_sql(df, tables_dir: str, sql: str, rel: float = 1e-9, abs_: float = 1e-9):
    cols, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == cols, f"columns differ: {df.columns} != {cols}"
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, rel, abs_)
