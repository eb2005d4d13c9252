"""Shared fixtures: one local Spark session, the test-data folder, and a
comparison of a Spark result with the rows a DuckDB statement returns."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from tidemark.session import DEFAULT_CONF

OWN_TABLES = [
    "stock_orders",
    "trade_confirms",
    "order_messages",
    "match_reports",
    "user_lines",
    "user_scores",
    "channel_hits",
    "channel_dim",
    "rating_lines",
    "goods_lines",
    "idname_lines",
    "part",
    "orders",
    "customer",
    "nation",
    "region",
    "supplier",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The sf0.01 folder (tests run over whole tables)."""
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("tidemark-tests")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", "8")
    builder = builder.config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="tidemark-warehouse-"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-ckpt-"))
    yield session
    session.stop()


@pytest.fixture
def folder_tables(spark, tmp_path) -> str:
    """Made-up orders, confirmations and messages, each table a folder of two files."""
    start = 1_772_415_000_000_000
    prices = [100, 104, 106, 110, 90, 120]
    orders = [(i, 0, "a1", i, "s1", "b", p, 1, start + i * 4_000_000) for i, p in enumerate(prices)]
    columns = ["msg_offset", "order_type", "acct_id", "order_no", "sec_code", "trade_dir", "order_price", "order_vol", "ts_long"]
    confirms = [(i, i, "a2", "s", 100, 1, start + 30_000_000 + i) for i in (0, 3)]
    confirm_columns = ["msg_offset", "order_no", "acct_id", "trade_dir", "trade_price", "trade_vol", "ts_long"]
    messages = [(i, dt.datetime(2026, 3, 2), f"message {i}") for i in range(6)]
    tables = {
        "stock_orders": spark.createDataFrame(orders, columns),
        "trade_confirms": spark.createDataFrame(confirms, confirm_columns),
        "order_messages": spark.createDataFrame(messages, ["msg_offset", "kafka_ts", "value"]).selectExpr(
            "msg_offset", "0 AS topic_partition", "kafka_ts", "value"
        ),
    }
    for name, rows in tables.items():
        rows.repartitionByRange(2, "msg_offset").write.parquet(str(tmp_path / "tables" / f"{name}.parquet"))
    return str(tmp_path / "tables")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in OWN_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def assert_matches_sql(df, data_dir: str, sql: str, con: duckdb.DuckDBPyConnection | None = None):
    """The Spark result equals the DuckDB query's rows, as a multiset."""
    res = (con or duck(data_dir)).execute(sql)
    names = [d[0] for d in res.description]
    expected = sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=_key)
    assert df.columns == names, (df.columns, names)
    got = rows_of(df)
    if got != expected:
        missing = [r for r in expected if r not in set(got)][:5]
        extra = [r for r in got if r not in set(expected)][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}"
        )
