"""Applying sales requests to stored tables, and the sales of each day read from them.

Each step takes a batch of requests, checks it against the tables as the step before left them, and
publishes everything it changes at once: orders, lines, payments, products, dining tables, the
rejected requests with their reasons, and how far the log has been applied.  A step that is stopped has changed
nothing; one that is repeated finds nothing left to apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda import schemas
from comanda.plans.changes import rejected_only
from comanda.plans.orders import create_orders, new_order_changes, read_scalars
from comanda.plans.payments import refund_payments, refunded_changes, settle_payments, settled_changes
from comanda.session import cleans_intermediates, materialize
from comanda.sources.store import Change, TableStore
from comanda.sources.tables import current

#: Tables that sales change, and whether they are kept by month.
SALES_TABLES = {"pos_orders": True, "order_lines": True, "pos_payments": True, "menu_products": False, "dining_tables": False}


def stored_sales(spark: SparkSession, data_dir: str, root: str) -> TableStore:
    """The store at ``root``; one that is empty first gets the current rows of the exports in ``data_dir``."""
    store = TableStore(spark, root)
    if not store.number:
        change = store.change()
        for name, by_month in SALES_TABLES.items():
            change.replace(name, current(spark, data_dir, name), by_month)
        change.publish()
    return store


def _rejected(change: Change, log: str, result: DataFrame) -> None:
    change.insert("rejected_requests", rejected_only(result.select("seq", "outcome")).withColumn("log", F.lit(log)))


@cleans_intermediates
def apply_new_orders(spark: SparkSession, store: TableStore, requests: DataFrame, log: str, tax_rate: str = schemas.DEFAULT_TAX_RATE) -> None:
    """Create orders from the requests of ``log`` that the store doesn't include yet."""
    requests = materialize(store.pending(log, requests))
    last = requests.agg(F.max("seq")).first()[0]
    if last is None:
        return
    orders, products, tables = store.read("pos_orders"), store.read("menu_products"), store.read("dining_tables")
    known = read_scalars(orders, max_id=F.max("id"), n=F.count("*"))
    result, lines = create_orders(requests, products, orders, tables, tax_rate, (known["max_id"], known["n"]))
    result, lines = materialize(result), materialize(lines)
    last_line = read_scalars(store.read("order_lines"), max_id=F.max("id"))["max_id"]
    new = new_order_changes(result, lines, requests, products, tables, last_line)
    change = store.change()
    change.insert("pos_orders", new["new_orders"])
    change.insert("order_lines", new["new_order_lines"])
    change.merge("menu_products", new["menu_products_changed"])
    change.merge("dining_tables", new["dining_tables_changed"])
    _rejected(change, log, result)
    change.publish(**{log: last})


@cleans_intermediates
def apply_payments(spark: SparkSession, store: TableStore, requests: DataFrame, log: str) -> None:
    """Settle orders by the payment requests of ``log`` that the store doesn't include yet."""
    requests = materialize(store.pending(log, requests.where("kind = 'pay'")))
    last = requests.agg(F.max("seq")).first()[0]
    if last is None:
        return
    payments = store.read("pos_payments")
    known = read_scalars(payments, max_id=F.max("id"), n=F.count("*"))
    orders = materialize(store.read("pos_orders").join(requests.select(F.col("order_id").alias("id")).distinct(), "id", "left_semi"))
    result = materialize(settle_payments(requests, orders, payments, (known["max_id"], known["n"])))
    new = settled_changes(result, orders, store.read("dining_tables"))
    change = store.change()
    change.insert("pos_payments", new["new_payments"])
    change.merge("pos_orders", new["pos_orders_changed"])
    change.merge("dining_tables", new["dining_tables_changed"])
    _rejected(change, log, result)
    change.publish(**{log: last})


@cleans_intermediates
def apply_refunds(spark: SparkSession, store: TableStore, requests: DataFrame, log: str) -> None:
    """Refund payments by the refund requests of ``log`` that the store doesn't include yet."""
    requests = materialize(store.pending(log, requests.where("kind = 'refund'")))
    last = requests.agg(F.max("seq")).first()[0]
    if last is None:
        return
    payments = materialize(store.read("pos_payments").join(requests.select(F.col("payment_id").alias("id")).distinct(), "id", "left_semi"))
    orders = materialize(store.read("pos_orders").join(payments.select(F.col("order_id").alias("id")).distinct(), "id", "left_semi"))
    result = materialize(refund_payments(requests, payments, orders))
    new = refunded_changes(result, payments, orders)
    change = store.change()
    change.merge("pos_payments", new["pos_payments_changed"])
    change.merge("pos_orders", new["pos_orders_changed"])
    _rejected(change, log, result)
    change.publish(**{log: last})


def apply_sales(spark: SparkSession, store: TableStore, order_requests: DataFrame, payment_requests: DataFrame, name: str = "") -> None:
    """Apply new orders, then payments, then refunds; ``name`` tells logs of different sources apart."""
    apply_new_orders(spark, store, order_requests, f"{name}orders")
    apply_payments(spark, store, payment_requests, f"{name}payments")
    apply_refunds(spark, store, payment_requests, f"{name}refunds")


def sales_by_day(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per UTC date: orders created, how many are paid, their totals, and the completed payments made that day."""
    created = orders.groupBy(F.to_date("created_at").alias("date")).agg(
        F.count("*").alias("orders"), F.count_if(F.col("status") == "paid").alias("paid_orders"), F.sum("total").alias("order_total")
    )
    paid = payments.where("status = 'completed' and paid_at is not null").groupBy(F.to_date("paid_at").alias("date")).agg(
        F.count("*").alias("transactions"), F.sum("amount_paid").alias("revenue")
    )
    zero = lambda name, kind: F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)
    return created.join(paid, "date", "full").select(
        "date", zero("orders", "bigint"), zero("paid_orders", "bigint"), zero("order_total", "decimal(20,2)"),
        zero("transactions", "bigint"), zero("revenue", "decimal(20,2)"),
    )
