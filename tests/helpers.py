"""Test helpers: a local Spark session, the test-data folders, a DuckDB comparison.

The folder that holds ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import duckdb
from pyspark.sql import Row, SparkSession

TABLES = (
    "menu_categories", "menu_products", "dining_tables", "staff_members", "pos_orders",
    "order_lines", "pos_payments", "order_requests", "line_requests", "status_requests",
    "payment_requests", "patch_requests", "line_status_changes", "opening_hours", "staff_shifts", "created_by",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def make_spark():
    scratch = tempfile.mkdtemp(prefix="comanda-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("comanda-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    return con


def normalize(value):
    if isinstance(value, Row):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, Decimal):
        return ("dec", str(value.normalize()) if value == value else "nan")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, float):
        return ("f", None if math.isnan(value) else round(value, 9))
    return value


def _key(row):
    return repr(row)


def rows_of(df) -> list:
    return sorted((normalize(r) for r in df.collect()), key=_key)


def sql_rows(folder: str, sql: str) -> list:
    con = duck(folder)
    try:
        res = con.execute(sql)
        return sorted((normalize(tuple(r)) for r in res.fetchall()), key=_key)
    finally:
        con.close()


def assert_same(df, folder: str, sql: str) -> None:
    got = rows_of(df)
    want = sql_rows(folder, sql)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected\nmissing: {missing}\nextra: {extra}")
