"""Caps that must not exist, and merges and streams that are stopped half-way.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from comanda import schemas
from comanda.functions.text import fold_key
from comanda.plans import changes, listings
from comanda.session import job_folder
from comanda.sources.storage import upsert_partitions, write_table
from comanda.streaming.live import VersionedAggregate, completed_sales

T0 = dt.datetime(2024, 5, 1, 12)


def _tables(spark, rows):
    """Dining tables with these ids, numbers and statuses."""
    tables = spark.createDataFrame([(i, n, s, T0) for i, n, s in rows], "id long, number string, status string, updated_at timestamp")
    return tables.select(*[F.col(f.name) if f.name in tables.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.TABLES.fields])


def test_new_tables_join_stored_ones(spark):
    stored = _tables(spark, [(7, "B1", "available")])
    requests = spark.createDataFrame([(1, "b1", None), (2, "c", 2), (3, "C", 2), (4, "d", None)], "seq long, number string, capacity int")
    got = {r.seq: (r.outcome, r.id) for r in changes.create_tables(requests, stored).collect()}
    assert got == {1: ("invalid_value", None), 2: ("accepted", 8), 3: ("invalid_value", None), 4: ("accepted", 9)}


def test_merge_empties_a_month_whose_only_row_moved(spark):
    schema = "id long, value string, updated_at long, month string"
    target = job_folder(spark, "merge-test")
    write_table(spark.createDataFrame([(1, "old", 1, "2024-01"), (2, "b", 1, "2024-02")], schema), target, "month")
    batch = spark.createDataFrame([(1, "new", 2, "2024-02")], schema)
    for _ in range(2):
        upsert_partitions(spark, target, batch, "id", "month", job_folder(spark, "merge-staging"), [F.desc("updated_at")])
        assert sorted((r.id, r.value) for r in spark.read.parquet(target).collect()) == [(1, "new"), (2, "b")]


def test_merge_resumes_from_finished_staging(spark):
    schema = "id long, value string, updated_at long, month string"
    target, staging = job_folder(spark, "merge-test"), job_folder(spark, "merge-staging")
    # The stopped run had replaced nothing yet but removed row 2's month.
    write_table(spark.createDataFrame([(3, "c", 1, "2024-03")], schema), target, "month")
    write_table(spark.createDataFrame([(1, "new", 2, "2024-02"), (2, "b", 1, "2024-02")], schema), staging, "month")
    batch = spark.createDataFrame([(1, "new", 2, "2024-02")], schema)
    upsert_partitions(spark, target, batch, "id", "month", staging, [F.desc("updated_at")], resume=True)
    assert sorted(r.id for r in spark.read.parquet(target).collect()) == [1, 2, 3]


def test_stream_restarts_after_a_stopped_first_write(spark):
    root = job_folder(spark, "stream-test")
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    left = jvm.org.apache.hadoop.fs.Path(f"{root}/current/_temporary/0")
    left.getFileSystem(conf).mkdirs(left)
    sales = VersionedAggregate(spark, root, "id", "updated_at", completed_sales, ["sale_date"], ["transactions", "revenue"])
    rows = spark.createDataFrame([(1, T0, "completed", T0, 5)], "id long, updated_at timestamp, status string, paid_at timestamp, amount_paid int")
    sales.process(rows, 0)
    assert [r.transactions for r in sales.totals().collect()] == [1]


def test_search_takes_a_backslash_as_it_is(spark):
    products = spark.createDataFrame([(1, "a\\b"), (2, "ab")], "id long, name string")
    for name, kind in {"category_id": "long", "is_active": "boolean", "sort_order": "int", "is_available": "boolean"}.items():
        products = products.withColumn(name, F.lit(1).cast(kind))
    categories = spark.createDataFrame([(1, "x", "#fff")], "id long, name string, color string")
    assert [r.id for r in listings.list_products(products, categories, search="a\\b").collect()] == [1]


def test_accents_fold_alike_in_both_forms(spark):
    pairs = [("ế", "ế"), ("Ṣ", "Ṣ")]
    for a, b in spark.createDataFrame(pairs, "a string, b string").select(fold_key("a"), fold_key("b")).collect():
        assert a == b and not any(unicodedata.decomposition(ch) for ch in a)
