"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from tillbook.session import RECOMMENDED_CONF


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("tillbook-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"


def normalize(value):
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, (Decimal, float, int)):
        return round(float(value), 6)
    if isinstance(value, (datetime, date, str)):
        return value
    return value


def as_bag(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def duck_rows(base: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for name in os.listdir(base):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{base}/{name}')")
    return con.execute(sql).fetchall()


def make_tables(spark, folder: str, tables: dict[str, tuple[str, list]]) -> str:
    """Write small hand-made tables as Parquet under ``folder``; returns ``folder``."""
    from tillbook.sources.raw import RAW_SCHEMAS

    for name, rows in tables.items():
        schema = RAW_SCHEMAS[name]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists").parquet(
            f"{folder}/{name}.parquet")
    return folder
