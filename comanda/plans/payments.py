"""Settling and refunding payments from request logs.

Applied one by one, a payment request sees the order as left by earlier
requests: once an order is paid, every later request for it is
'already_paid'.  Nothing else in the batch changes an order, so the set-based
form is: check each request against the stored order, take the first valid
request per order as the winner (a grouped minimum), and mark the later ones
'already_paid'.  Refunds work the same way per payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda import schemas
from comanda.functions.numbering import document_number
from comanda.functions.text import nullif_empty
from comanda.operators.scan import gapless_rank, plan_blocks
from comanda.plans.changes import ACCEPTED, rejected_only, outcome, with_target
from comanda.plans.common import Tables, updated_rows
from comanda.plans.orders import read_scalars, freed_tables
from comanda.session import cleans_intermediates, job_folder, materialize
from comanda.sources.storage import publish



def settle_payments(
    payment_requests: DataFrame, orders: DataFrame, payments: DataFrame, bases: tuple[int, int] | None = None
) -> DataFrame:
    """Outcome per pay request and, when accepted, the new payment's id, number and change.

    Reasons, first hit wins: 'not_found', 'already_paid' (stored as paid, or
    paid earlier in the batch), 'order_cancelled', 'insufficient_amount'
    (null or below the order total), 'invalid_value' (method outside cash,
    card, transfer, mixed; null means cash).
    """
    req = with_target(
        payment_requests.where(F.col("kind") == "pay"), orders, key="order_id", fields=("status", "total")
    )
    req = req.withColumn("_method", F.coalesce(F.col("method"), F.lit("cash")))
    reasons = [
        (~F.col("_found"), "not_found"),
        (F.col("_t_status") == "paid", "already_paid"),
        (F.col("_t_status") == "cancelled", "order_cancelled"),
        (F.col("amount_paid").isNull() | F.coalesce(F.col("amount_paid") < F.col("_t_total"), F.lit(False)),
         "insufficient_amount"),
        (~F.col("_method").isin(*schemas.PAYMENT_METHODS), "invalid_value"),
    ]
    req = materialize(req.withColumn("_own", outcome(*reasons)))
    winners = req.where(F.col("_own") == ACCEPTED).groupBy("order_id").agg(F.min("seq").alias("_winner"))
    req = req.join(winners, "order_id", "left")
    later = F.col("_found") & F.coalesce(F.col("seq") > F.col("_winner"), F.lit(False))
    req = req.withColumn("outcome", F.when(later, F.lit("already_paid")).otherwise(F.col("_own")))
    if bases is None:
        stats = read_scalars(payments, max_id=F.max("id"), n=F.count_distinct("id"))
        bases = (stats["max_id"], stats["n"])
    accepted = req.where(F.col("outcome") == ACCEPTED).select("seq", "ts")
    ranked = gapless_rank(accepted, "seq", "_rank", plan_blocks(payment_requests, "seq")).select(
        "seq",
        (F.col("_rank") + F.lit(bases[0])).alias("payment_id"),
        document_number("PAY", F.col("ts"), F.col("_rank") + F.lit(bases[1])).alias("payment_number"),
    )
    req = req.drop("payment_id").join(ranked, "seq", "left")
    change = F.when(F.col("payment_id").isNotNull(), (F.col("amount_paid") - F.col("_t_total")).cast("decimal(10,2)"))
    return req.withColumn("change_given", change)


def settled_changes(result: DataFrame, orders: DataFrame, tables: DataFrame) -> dict[str, DataFrame]:
    """What accepted payments change: the new payments, their orders and the freed tables, all as whole rows."""
    acc = result.where(F.col("outcome") == ACCEPTED)
    new_payments = acc.select(
        F.col("payment_id").alias("id"), "order_id", "payment_number", F.col("_method").alias("method"), "amount_paid",
        "change_given",
        *[F.coalesce(F.col(c), F.lit(0).cast("decimal(10,2)")).alias(c) for c in ("tip_amount", "cash_amount", "card_amount", "transfer_amount")],
        F.lit("completed").alias("status"), nullif_empty("reference").alias("reference"),
        nullif_empty("notes").alias("notes"), F.col("ts").alias("paid_at"), F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"),
    )
    paid = acc.select(F.col("order_id").alias("id"), F.lit("paid").alias("status"), F.col("ts").alias("closed_at"), F.col("ts").alias("updated_at"))
    return {
        "new_payments": new_payments,
        "pos_orders_changed": updated_rows(orders, paid),
        "dining_tables_changed": freed_tables(tables, orders, acc.select("order_id", "seq", "ts"), only_changed=True),
    }


@cleans_intermediates
def settle_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    stats = read_scalars(t.raw("pos_payments"), max_id=F.max("id"), n=F.count_distinct("id"))
    touched = t.payment_requests.where(F.col("kind") == "pay").select("order_id")
    orders = materialize(t.current_for("pos_orders", id=touched))
    result = materialize(settle_payments(t.payment_requests, orders, t.payments, (stats["max_id"], stats["n"])))
    frames = {
        "outcomes": result.select("seq", "outcome", "payment_id", "payment_number", "change_given"),
        **settled_changes(result, orders, t.tables),
        "rejected": rejected_only(result.select("seq", "outcome")),
    }
    return publish(spark, job_folder(spark, "settle_payments"), frames)["outcomes"]


def refund_payments(payment_requests: DataFrame, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Outcome per refund request; accepted refunds reopen the payment's order.

    'not_found' when the payment is unknown; 'not_completed' when it is not
    exactly completed, which includes a payment refunded earlier in the batch.
    """
    req = with_target(
        payment_requests.where(F.col("kind") == "refund"), payments, key="payment_id", fields=("status", "order_id")
    )
    req = req.withColumn(
        "_own", outcome((~F.col("_found"), "not_found"), (~F.col("_t_status").eqNullSafe(F.lit("completed")), "not_completed"))
    )
    first = req.where(F.col("_own") == ACCEPTED).groupBy("payment_id").agg(F.min("seq").alias("_first"))
    req = req.join(first, "payment_id", "left")
    later = F.col("_found") & F.coalesce(F.col("seq") > F.col("_first"), F.lit(False))
    req = materialize(req.withColumn("outcome", F.when(later, F.lit("not_completed")).otherwise(F.col("_own"))))
    known = orders.select(F.col("id").alias("_oid"), F.lit(True).alias("_order_known"))
    req = req.join(known, F.col("_t_order_id") == F.col("_oid"), "left")
    after = F.when((F.col("outcome") == ACCEPTED) & F.col("_order_known").isNotNull(), F.lit("open"))
    return req.select("*", F.col("_t_order_id").alias("refund_order_id"), after.alias("order_status_after"))


def refunded_changes(result: DataFrame, payments: DataFrame, orders: DataFrame) -> dict[str, DataFrame]:
    """What accepted refunds change: the payments and the orders that are open again, as whole rows."""
    acc = result.where(F.col("outcome") == ACCEPTED)
    old = payments.select(F.col("id").alias("payment_id"), F.col("notes").alias("_old_notes"))
    refunds = acc.select("payment_id", "ts", nullif_empty("notes").alias("_new_notes")).join(old, "payment_id").select(
        F.col("payment_id").alias("id"), F.lit("refunded").alias("status"), F.coalesce("_new_notes", "_old_notes").alias("notes"),
        F.col("ts").alias("updated_at"),
    )
    reopened = acc.where(F.col("order_status_after").isNotNull()).groupBy(F.col("refund_order_id").alias("id")).agg(
        F.max_by("ts", "seq").alias("updated_at")
    )
    return {
        "pos_payments_changed": updated_rows(payments, refunds),
        "pos_orders_changed": updated_rows(orders, reopened.withColumn("status", F.lit("open"))),
    }


@cleans_intermediates
def refund_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    refunds_log = t.payment_requests.where(F.col("kind") == "refund")
    payments = materialize(t.current_for("pos_payments", id=refunds_log.select("payment_id")))
    orders = materialize(t.current_for("pos_orders", id=payments.select("order_id")))
    result = materialize(refund_payments(t.payment_requests, payments, orders))
    frames = {
        "outcomes": result.select("seq", "outcome", F.col("refund_order_id").alias("order_id"), "order_status_after"),
        **refunded_changes(result, payments, orders),
        "rejected": rejected_only(result.select("seq", "outcome")),
    }
    return publish(spark, job_folder(spark, "refund_payments"), frames)["outcomes"]
