"""Late dishes from two streams equal one query over both whole tables, across restarts and repeated batches."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from comanda.plans.common import reference_sql
from comanda.sources.tables import read_raw
from comanda.streaming.late_dishes import line_states, late_dishes, stream_late_dishes
from helpers import assert_same, data_dir, rows_of


@pytest.mark.parametrize("first", ["order_lines", "line_status_changes"])
def test_restart_with_either_table_first(spark, first):
    source, folder = data_dir("odd"), tempfile.mkdtemp()
    root = os.path.join(folder, "state")
    read_raw(spark, source, "menu_products").write.parquet(f"{folder}/menu_products.parquet")
    second = "line_status_changes" if first == "order_lines" else "order_lines"
    halves = {name: read_raw(spark, source, name).withColumn("_half", F.pmod(F.xxhash64("id", F.rand(3)), F.lit(2))) for name in (first, second)}

    def arrive(name, half):
        halves[name].where(F.col("_half") == half).drop("_half").coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")

    spark.createDataFrame([], read_raw(spark, source, second).schema).write.parquet(f"{folder}/{second}.parquet")
    arrive(first, 0)
    stream_late_dishes(spark, folder, root)
    arrive(second, 0)
    arrive(first, 1)
    stream_late_dishes(spark, folder, root)
    arrive(second, 1)
    final = stream_late_dishes(spark, folder, root)
    assert_same(final, source, reference_sql("stream_late_dishes"))
    # The last batch was written but not yet marked as done: it runs again.
    commits = os.path.join(root, "checkpoint", "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    assert_same(stream_late_dishes(spark, folder, root), source, reference_sql("stream_late_dishes"))


def test_limits(spark):
    lines = spark.sql("""
        select id, timestamp '2024-03-01 12:00:00' + make_dt_interval(0, 0, 0, version) as updated_at, timestamp '2024-03-01 12:00:00' as created_at,
               product_id, status
        from values (1, 0, 7, 'pending'), (1, 1, 7, 'served'), (1, 1, 7, 'served'), (2, 0, 7, 'served'), (3, 0, 7, 'cancelled'), (4, 0, 8, 'pending'),
                    (5, 0, 7, null), (6, 0, 9, 'pending'), (7, 0, 7, 'pending') as t(id, version, product_id, status)""")
    changes = spark.sql("""
        select line_id, status, cast(at as timestamp) as changed_at
        from values (1, 'served', '2024-03-01 11:59:00'), (1, 'served', '2024-03-01 12:11:59'), (1, 'served', '2024-03-01 12:30:00'),
                    (2, 'served', '2024-03-01 12:10:00'), (3, 'served', '2024-03-01 13:00:00'), (7, 'SERVED', '2024-03-01 12:01:00'),
                    (7, 'served', null) as t(line_id, status, at)""")
    products = spark.sql("select * from values (7, 10), (8, 0) as t(id, preparation_time)")
    got = late_dishes(line_states(lines, changes), products).select("line_id", "minutes_late")
    assert rows_of(got) == [(1, 1), (7, None)]
    assert rows_of(late_dishes(line_states(lines.limit(0), changes.limit(0)), products)) == []
