"""Streaming jobs: the result after a split, shuffled stream equals the batch answer,
across restarts and replayed batches."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from comanda.sources.tables import read_raw
from comanda.streaming import intake, live
from comanda.streaming.late_dishes import stream_late_dishes
from helpers import assert_same, data_dir, rows_of


def _split(spark, name, parts, folder):
    """Write table ``name`` as ``parts`` files in random row order (versions shuffled)."""
    raw = read_raw(spark, data_dir("odd"), name).orderBy(F.rand(5))
    target = os.path.join(folder, f"{name}.parquet")
    for i, chunk in enumerate(raw.randomSplit([1.0] * parts, seed=3)):
        chunk.coalesce(1).write.mode("append").parquet(target)
        if i == parts // 2:
            yield target


DAILY_SQL = """
with p as (select * from pos_payments qualify row_number() over (partition by id order by updated_at desc) = 1),
d as (select cast(paid_at at time zone 'UTC' as date) as sale_date, count(*) as n, sum(amount_paid) as revenue
      from p where status = 'completed' and paid_at is not null group by 1)
select sale_date, n, cast(revenue as decimal(20,2)),
       (cast(sign(revenue) * ((abs(cast(revenue * 100 as hugeint)) * 20000 + n) // (2 * n)) as decimal(38,0))
        * cast(0.000001 as decimal(7,6))) :: decimal(14,6)
from d
"""


def test_daily_sales_survives_restart_and_late_versions(spark):
    folder = tempfile.mkdtemp()
    root = os.path.join(folder, "state")
    splitter = _split(spark, "pos_payments", 6, folder)
    next(splitter)
    first = live.stream_daily_sales(spark, folder, root, files_per_batch=1)
    assert first.count() > 0
    for _ in splitter:
        pass
    final = live.stream_daily_sales(spark, folder, root, files_per_batch=1)
    assert_same(final, data_dir("odd"), DAILY_SQL)


def test_replayed_batch_is_not_counted_twice(spark):
    folder = tempfile.mkdtemp()
    root = os.path.join(folder, "state")
    agg = live.VersionedAggregate(spark, root, "id", "updated_at", live.status_contribution, ["status"], ["count"])
    raw = read_raw(spark, data_dir("odd"), "pos_orders")
    a, b = raw.randomSplit([1.0, 1.0], seed=9)
    agg.process(a, 0)
    agg.process(b, 1)
    agg.process(b, 1)
    got = agg.totals().where("count > 0")
    assert_same(got, data_dir("odd"), """
        with o as (select * from pos_orders qualify row_number() over (partition by id order by updated_at desc) = 1)
        select status, count(*) from o group by status""")


@pytest.mark.parametrize(
    "stream",
    [live.stream_daily_sales, live.stream_order_status_counts, live.stream_kitchen_backlog, stream_late_dishes, intake.stream_order_intake],
)
def test_all_files_that_have_arrived_make_one_batch(spark, stream):
    folder = tempfile.mkdtemp()
    root = os.path.join(folder, "state")
    for name in ("pos_payments", "pos_orders", "order_lines", "line_status_changes", "order_requests", "menu_products", "dining_tables"):
        read_raw(spark, data_dir("sf0.001"), name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    stream(spark, folder, root)
    assert [name for name in os.listdir(f"{root}/checkpoint/commits") if name.isdigit()] == ["0"]


def test_a_batch_leaves_stored_rows_as_they_are(spark):
    root = tempfile.mkdtemp()
    agg = live.VersionedAggregate(spark, root, "id", "updated_at", live.status_contribution, ["status"], ["count"])
    batches = [[(i, 1, "open") for i in range(20)], [(0, 2, "paid"), (1, 0, "paid"), (20, 1, "open")], [(0, 3, "open"), (0, 2, "paid")]]
    files = set()
    for n, rows in enumerate(batches):
        agg.process(spark.createDataFrame(rows, "id long, updated_at long, status string"), n)
        now = {(path, os.stat(path).st_mtime_ns) for path in map(str, Path(root).rglob("*.parquet"))}
        assert files < now
        files = now
    assert rows_of(agg.totals().where("count > 0")) == [("open", 21)]


def test_state_of_the_earlier_layout_is_read(spark):
    root, schema = tempfile.mkdtemp(), "id long, updated_at long, status string"
    spark.createDataFrame([(1, 1, "open"), (2, 1, "open")], schema).write.parquet(f"{root}/current")
    spark.createDataFrame([("open", 2)], "status string, count long").write.parquet(f"{root}/totals/batch=0")
    agg = live.VersionedAggregate(spark, root, "id", "updated_at", live.status_contribution, ["status"], ["count"])
    agg.process(spark.createDataFrame([(1, 2, "paid")], schema), 1)
    assert rows_of(agg.totals()) == [("open", 1), ("paid", 1)]
