"""Shared fixtures: one local Spark session, and DuckDB views over the sample tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest

from docketflow.session import build_session

TABLES = ["feed_lines", "messages", "reminders", "queued", "searches", "reply_templates"]


def data_dir(scale: str = "sf0.01") -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("docketflow-tests", master="local[*]",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.default.parallelism": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="docketflow-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(root):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    yield con
    con.close()


@pytest.fixture()
def scratch():
    """A fresh folder per test; nothing is removed afterwards."""
    return tempfile.mkdtemp(prefix="docketflow-run-")


def _norm(value):
    if value is None:
        return None
    if hasattr(value, "asDict"):
        value = value.asDict(recursive=True)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def normalized_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_matches_sql(df, duck, sql):
    """The DataFrame holds exactly the rows of the DuckDB statement (as a multiset)."""
    got = normalized_rows(df.collect())
    want = normalized_rows(duck.execute(sql).fetchall())
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"\n got: {a}\nwant: {b}"
