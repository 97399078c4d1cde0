"""Shared fixtures: one local Spark session, the test data folders and DuckDB views over them."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from tributary.session import fresh_path
from tributary.sources.topics import ENVELOPE

TABLES = [
    "topic_messages",
    "product_reviews",
    "review_staging",
    "review_edits",
    "category_report",
    "export_checkpoints",
    "snapshot_log",
    "history_log",
    "review_changelog",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tributary-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tributary-tests-"))
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="tributary-warehouse-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_over(sf001)


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def duck_odd(odd):
    return duck_over(odd)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, duck_con, sql: str) -> None:
    """Multiset equality of a Spark result and a DuckDB query, columns by position."""
    got = normalized(spark_df.collect())
    expected = normalized(duck_con.execute(sql).fetchall())
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    mismatches = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not mismatches, f"{len(mismatches)} differing rows, first: {mismatches[0]}"


@pytest.fixture(scope="session")
def parted(spark) -> str:
    """A data folder whose message log is a folder of part files; the messages are made up for the tests."""
    root, at = fresh_path(spark, "parted"), dt.datetime(2024, 3, 1, 12)
    people = [(None, b'{"ID": "%d", "Nome": "Ana", "Sexo": "F"}' % k, "person", k % 2, k // 2, at, 0) for k in range(8)]
    others = [(None, b'{"review_id": "R%d", "star_rating": 4}' % k, "reviews", 0, k, at, 0) for k in range(3)]
    log = spark.createDataFrame(people + others + people[:1], ENVELOPE)  # the last message was delivered twice
    log.repartition(3).write.parquet(f"{root}/topic_messages.parquet")
    spark.range(5).write.parquet(f"{root}/labels.parquet")
    return root
