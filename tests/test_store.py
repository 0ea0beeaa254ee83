"""Stored tables that change together: sales requests, late extracts, and jobs that are stopped half-way.

Small rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import sequential as seq
from comanda.operators.latest import latest_rows
from comanda.plans import channel_sales, sales
from comanda.plans.common import Tables
from comanda.session import job_folder
from comanda.sources.store import TableStore
from helpers import data_dir, rows_of

T0 = dt.datetime(2024, 5, 1, 12)


def _dicts(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def test_sales_equal_requests_one_by_one(spark):
    """Each log is applied once, though every step is run twice and the first payments are stopped before they are published."""
    t, store = Tables(spark, data_dir("odd")), sales.stored_sales(spark, data_dir("odd"), job_folder(spark, "store-test"))
    orders, payments, products, tables = (_dicts(x) for x in (t.orders, t.payments, t.products, t.tables))
    made = seq.create_orders(_dicts(t.order_requests), products, tables, max(o["id"] for o in orders), len(orders))
    asked = {q["seq"]: q for q in _dicts(t.order_requests)}
    for s, (outcome, *rest) in made.items():
        if outcome == "accepted":
            orders.append({"id": rest[0], "created_at": asked[s]["ts"], "status": "open", "total": rest[4]})
    by_id, pays = {o["id"]: o for o in orders}, {q["seq"]: q for q in _dicts(t.payment_requests)}
    settled = seq.settle(orders, [q for q in pays.values() if q["kind"] == "pay"], max(p["id"] for p in payments), len(payments))
    for s, (outcome, payment_id, *_) in settled.items():
        if outcome == "accepted":
            q = pays[s]
            by_id[q["order_id"]]["status"] = "paid"
            payments.append({"id": payment_id, "order_id": q["order_id"], "status": "completed", "paid_at": q["ts"], "amount_paid": q["amount_paid"]})
    paid = {p["id"]: p for p in payments}
    for s, (outcome, order_id, after) in seq.refund(payments, orders, [q for q in pays.values() if q["kind"] == "refund"]).items():
        if outcome == "accepted":
            paid[pays[s]["payment_id"]]["status"] = "refunded"
            if after:
                by_id[order_id]["status"] = after
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for o in orders:
        row = want[o["created_at"].date()]
        row[0], row[1], row[2] = row[0] + 1, row[1] + (o["status"] == "paid"), row[2] + (o["total"] or 0)
    for p in payments:
        if p["status"] == "completed" and p["paid_at"]:
            row = want[p["paid_at"].date()]
            row[3], row[4] = row[3] + 1, row[4] + p["amount_paid"]

    sales.apply_new_orders(spark, store, t.order_requests, "orders")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(TableStore, "_publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            sales.apply_payments(spark, store, t.payment_requests, "payments")
    for _ in range(2):
        # As after a restart: only what was published counts.
        store = TableStore(spark, store.root)
        sales.apply_sales(spark, store, t.order_requests, t.payment_requests)
    got = {r[0]: list(r[1:]) for r in sales.sales_by_day(store.read("pos_orders"), store.read("pos_payments")).collect()}
    assert got == dict(want)
    rejected = store.read("rejected_requests").groupBy("log").count().collect()
    assert {r["log"]: r["count"] for r in rejected}["orders"] == sum(o[0] != "accepted" for o in made.values())


ROWS = "id long, value string, created_at timestamp, updated_at timestamp"


def test_changes_show_together_or_not_at_all(spark):
    store = TableStore(spark, job_folder(spark, "store-test"))
    change = store.change()
    change.replace("a", spark.createDataFrame([(1, "x", T0, T0), (2, "y", T0 + dt.timedelta(40), T0), (3, "n", None, T0)], ROWS), by_month=True)
    change.replace("b", spark.createDataFrame([(1, "x", T0, T0)], ROWS))
    change.publish()
    values = lambda of, name: {r.id: r.value for r in of.read(name).collect()}

    first, second = store.change(), TableStore(spark, store.root).change()
    # Row 1 moves to another month, and row 2 has an older version that must lose.
    new = [(1, "new", T0 + dt.timedelta(40), T0 + dt.timedelta(1)), (1, "old", T0, T0 - dt.timedelta(1)), (2, "old", T0, T0 - dt.timedelta(1))]
    first.merge("a", spark.createDataFrame(new, ROWS), newest=True)
    first.insert("b", spark.createDataFrame([(2, "z", T0, T0)], ROWS))
    reader = TableStore(spark, store.root)
    assert values(reader, "a") == {1: "x", 2: "y", 3: "n"} and values(reader, "b") == {1: "x"}
    first.publish(log=7)
    reader = TableStore(spark, store.root)
    assert values(reader, "a") == {1: "new", 2: "y", 3: "n"} and values(reader, "b") == {1: "x", 2: "z"}
    assert reader.applied("log") == 7 and reader.applied("other") is None
    second.insert("b", spark.createDataFrame([(9, "lost", T0, T0)], ROWS))
    with pytest.raises(RuntimeError):
        second.publish()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refreshed_report_equals_a_fresh_one(spark, folder):
    t, store = Tables(spark, data_dir(folder)), TableStore(spark, job_folder(spark, "store-test"))
    names = ("pos_orders", "order_lines", "pos_payments")
    change = store.change()
    cut = F.lit("2024-03-01").cast("timestamp")
    for name in names:
        change.replace(name, latest_rows(t.raw(name).where(F.col("updated_at") < cut)), by_month=True)
    change.publish()
    channel_sales.store_report(store)
    extracts = [t.raw(name).where(F.col("updated_at") >= cut) for name in names]
    # Some orders change their type, some lines their order.
    extracts[0] = extracts[0].withColumn("type", F.when(F.col("id") % 5 == 0, "drive_in").otherwise(F.col("type")))
    extracts[1] = extracts[1].withColumn("order_id", F.when(F.col("id") % 7 == 0, F.col("order_id") + 1).otherwise(F.col("order_id")))
    for _ in range(2):
        channel_sales.refresh_channel_sales(spark, store, *extracts)
        fresh = channel_sales.channel_sales(*[store.read(name) for name in names])
        assert rows_of(store.read(channel_sales.REPORT)) == rows_of(fresh)
    assert store.read("pos_orders").count() == t.orders.count()
