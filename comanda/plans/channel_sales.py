"""Daily sales by order type, stored and kept current as new extracts arrive.

All figures are counts and sums over orders, so an extract changes them by the difference between what the orders it
touches contributed before and what they contribute now.  Only these orders are read with their lines and payments.
An order that changes its type or is cancelled leaves its old row this way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.session import cleans_intermediates, materialize
from comanda.sources.store import TableStore

REPORT = "channel_sales"
FIGURES = {"orders": "bigint", "units": "bigint", "line_revenue": "decimal(20,2)", "tendered": "decimal(20,2)", "tips": "decimal(20,2)"}


def order_figures(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """What each order that isn't cancelled adds to the row of its date and type."""
    sold = lines.where("status <> 'cancelled'").groupBy("order_id").agg(F.sum("quantity").alias("units"), F.sum("subtotal").alias("line_revenue"))
    paid = payments.where("status = 'completed'").groupBy("order_id").agg(F.sum("amount_paid").alias("tendered"), F.sum("tip_amount").alias("tips"))
    own = orders.where("status <> 'cancelled'").select(F.col("id").alias("order_id"), F.to_date("created_at").alias("date"), "type", F.lit(1).alias("orders"))
    joined = own.join(sold, "order_id", "left").join(paid, "order_id", "left")
    return joined.select("date", "type", *[F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c) for c, kind in FIGURES.items()])


def summed(figures: DataFrame) -> DataFrame:
    """One row per date and type that has orders."""
    totals = figures.groupBy("date", "type").agg(*[F.sum(c).cast(kind).alias(c) for c, kind in FIGURES.items()])
    return totals.where("orders > 0")


def channel_sales(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """The report made afresh."""
    return summed(order_figures(orders, lines, payments))


def store_report(store: TableStore) -> None:
    """Make the stored report from the stored tables."""
    change = store.change()
    change.replace(REPORT, channel_sales(*[store.read(name) for name in ("pos_orders", "order_lines", "pos_payments")]))
    change.publish()


@cleans_intermediates
def refresh_channel_sales(spark: SparkSession, store: TableStore, orders: DataFrame, lines: DataFrame, payments: DataFrame) -> None:
    """Merge new extracts into the stored orders, lines and payments, and bring the stored report up to date, all at once.

    The extracts may hold several versions and repeats of a row; the greatest ``updated_at`` holds.  Merging an extract
    again changes nothing.
    """
    extracts = {"pos_orders": orders, "order_lines": lines, "pos_payments": payments}
    touched = [orders.select("id")]
    for name in ("order_lines", "pos_payments"):
        ids = extracts[name].select("id").distinct()
        # A row may have belonged to another order before.
        held = store.read(name).join(ids, "id", "left_semi").select("order_id")
        touched += [extracts[name].select("order_id"), held]
    touched = materialize(reduce(DataFrame.union, touched).distinct().toDF("order_id"))

    def figures(read) -> DataFrame:
        own = touched.select(F.col("order_id").alias("id"))
        return order_figures(read("pos_orders").join(own, "id", "left_semi"), *[
            read(name).join(touched, "order_id", "left_semi") for name in ("order_lines", "pos_payments")
        ])

    change = store.change()
    for name, rows in extracts.items():
        change.merge(name, rows, newest=True)
    before = figures(store.read).select("date", "type", *[(-F.col(c)).alias(c) for c in FIGURES])
    change.replace(REPORT, summed(store.read(REPORT).unionByName(before).unionByName(figures(change.read))))
    change.publish()
