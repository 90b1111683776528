"""Shared fixtures: one local Spark session, the test table folders, a DuckDB comparer."""

from __future__ import annotations

import collections
import datetime
import decimal
import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
os.environ["PYTHONPATH"] = REPO + os.pathsep + os.environ.get("PYTHONPATH", "")

TABLES = ["backorder_lines", "supplier_master", "buyer_accounts", "mail_domains",
          "send_history", "delivery_receipts", "line_closings", "supplier_replies"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def data_dir() -> str:
    return data_root()


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession
    scratch = tempfile.mkdtemp(prefix="run-")
    session = (SparkSession.builder.master("local[*]").appName("tardio-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        configured = session.conf.get("spark.checkpoint.dir", None)
        session.sparkContext.setCheckpointDir(configured or f"{scratch}/checkpoints")
    yield session


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def normalise(value):
    if isinstance(value, decimal.Decimal):
        return ("D", str(value.quantize(decimal.Decimal("0.0001"))))
    if isinstance(value, float):
        return ("F", round(value, 9))
    if isinstance(value, datetime.datetime):
        return ("T", value.isoformat())
    if isinstance(value, datetime.date):
        return ("d", value.isoformat())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def as_multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(normalise(v) for v in r) for r in rows)


def duckdb_rows(folder: str, sql: str):
    import duckdb
    con = duckdb.connect()
    for t in filter(lambda t: os.path.exists(f"{folder}/{t}.parquet"), TABLES):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


def assert_same_rows(df, folder: str, sql: str) -> None:
    cols, expected = duckdb_rows(folder, sql)
    assert df.columns == cols
    got = as_multiset(df.collect())
    want = as_multiset(expected)
    assert got == want, (f"{sum((got - want).values())} rows only in Spark, "
                         f"{sum((want - got).values())} only in DuckDB; e.g. "
                         f"{list((got - want))[:2]} / {list((want - got))[:2]}")
