"""Figures for accounting and payroll that have to add up to the cent.

Amounts that are split (an order's tax over its lines, a day's tips over its staff) are rounded down first; the cents that
are left go one each to those who lost most, so the parts always sum to the whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comanda import schemas
from comanda.functions.money import rate_lit, tax
from comanda.operators.cumulative import totals_at
from comanda.plans.common import Tables
from comanda.session import job_folder
from comanda.sources.storage import MONTH, read_table, write_table

# ---------------------------------------------------------------- sold lines


def sales_facts(
    lines: DataFrame, orders: DataFrame, products: DataFrame, tables: DataFrame, created_by: DataFrame, tax_rate=schemas.DEFAULT_TAX_RATE
) -> DataFrame:
    """One row per line of a paid order, with everything reports group by and the line's share of the order's tax."""
    paid = orders.where("status = 'paid'").select(F.col("id").alias("order_id"), F.to_date("created_at").alias("date"), "type", "table_id")
    staff = created_by.where("order_id is not null").groupBy("order_id").agg(F.max_by("staff_id", "id").alias("staff_id"))
    sold = lines.where("status <> 'cancelled'").select(
        F.col("id").alias("line_id"), "order_id", "product_id", F.col("quantity").cast("bigint").alias("units"), F.col("subtotal").alias("net")
    ).join(paid, "order_id")
    exact = F.col("net") * rate_lit(tax_rate)
    sold = sold.withColumn("rounded", F.floor(exact * 100).cast("decimal(20,0)")).withColumn("lost", exact * 100 - F.col("rounded"))
    order = Window.partitionBy("order_id")
    missing = tax(F.sum("net").over(order), tax_rate) * 100 - F.sum("rounded").over(order)
    place = F.row_number().over(order.orderBy(F.desc("lost"), "line_id"))
    sold = sold.withColumn("cents", F.col("rounded") + F.when(place <= missing, 1).otherwise(0))
    return (
        sold.join(products.select(F.col("id").alias("product_id"), "category_id"), "product_id", "left")
        .join(tables.select(F.col("id").alias("table_id"), "section"), "table_id", "left")
        .join(staff, "order_id", "left")
        .select("line_id", "order_id", "date", "type", "section", "category_id", "product_id", "staff_id", "units", "net",
                (F.col("cents") / 100).cast("decimal(20,2)").alias("tax"))
    )


def sales_facts_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the table of sold lines by month."""
    t = Tables(spark, data_dir)
    out_path = out_path or job_folder(spark, "sales_facts")
    facts = sales_facts(t.lines, t.orders, t.products, t.tables, t.created_by)
    write_table(facts.withColumn(MONTH, F.date_format("date", "yyyy-MM")), out_path, MONTH)
    return read_table(spark, out_path).drop(MONTH)


# ---------------------------------------------------------------- restated days


def restated_days(payment_versions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per day, the money taken for its orders as known at the midnight that ended it, as known now, and what lies between."""
    dates = orders.select(F.col("id").alias("order_id"), F.to_date("created_at").alias("date"))
    versions = payment_versions.select("id", "updated_at", "order_id", "status", "amount_paid").distinct().join(dates, "order_id", "left")
    # A payment can only count on a date that one of its versions has.
    asked = versions.where("date is not null").select("id", F.col("date").alias("day")).distinct()
    amount = F.struct(F.when(F.expr("status = 'completed' and date = day"), F.col("amount_paid")).alias("amount"))
    by_then = F.when(F.col("updated_at") < F.date_add("day", 1).cast("timestamp"), F.col("updated_at"))
    both = versions.join(asked, "id").groupBy("day", "id").agg(
        F.max_by(amount, by_then)["amount"].alias("then"), F.max_by(amount, "updated_at")["amount"].alias("now")
    )
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("decimal(20,2)")
    only = lambda a, b: F.when(F.col(b).isNull(), F.col(a))
    return both.where("then is not null or now is not null").groupBy(F.col("day").alias("date")).agg(
        F.count("then").alias("reported_count"), total("then").alias("reported_revenue"),
        F.count("now").alias("current_count"), total("now").alias("current_revenue"),
        total(only("now", "then")).alias("added"), total(only("then", "now")).alias("removed"), total(F.col("now") - F.col("then")).alias("corrected"),
    )


def restated_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return restated_days(t.raw("pos_payments"), t.orders)


# ---------------------------------------------------------------- many periods


def period_reports(requests: DataFrame, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Sales of every requested period, both bounds included, and the revenue of the equally long one before it.

    ``requests`` has ``request_id, starts_at, ends_at``.  However many periods overlap, payments and orders are read once.
    """
    asked = requests.withColumn("before", F.expr("starts_at - (ends_at - starts_at)"))
    bounds = asked.select(F.explode(F.array("starts_at", "ends_at", "before")).alias("at"))
    completed = payments.where("status = 'completed'")
    paid = totals_at(completed, "paid_at", {"transactions": F.lit(1).cast("bigint"), "revenue": F.col("amount_paid"), "tips": F.col("tip_amount")}, bounds)
    kinds = {"orders": F.expr("cast(if(status <> 'cancelled', 1, 0) as bigint)"), "cancelled_orders": F.expr("cast(if(status = 'cancelled', 1, 0) as bigint)")}
    figures = paid.join(totals_at(orders, "created_at", kinds, bounds), "at")
    for bound in ("starts_at", "ends_at", "before"):
        named = figures.select(F.col("at").alias(bound), *[F.col(c).alias(f"{bound}_{c}") for c in figures.columns if c != "at"])
        asked = asked.join(named, bound)
    within = lambda name: (F.col(f"ends_at_{name}_until") - F.col(f"starts_at_{name}_before")).alias(name)
    previous = (F.col("starts_at_revenue_until") - F.col("before_revenue_before")).alias("previous_revenue")
    columns = [within(n) for n in ("transactions", "revenue", "tips", "orders", "cancelled_orders")]
    money = {"revenue", "tips", "previous_revenue"}
    found = asked.select("request_id", *columns, previous)
    return found.select(*[F.col(c).cast("decimal(20,2)").alias(c) if c in money else F.col(c) for c in found.columns])


# ---------------------------------------------------------------- tips


def worked_seconds(shifts: DataFrame) -> DataFrame:
    """``date, staff_id, seconds``: time worked per UTC date; what several shifts of a person cover counts once."""
    valid = shifts.where("ends_at > starts_at")
    days = valid.select("staff_id", "starts_at", "ends_at", F.explode(F.sequence(F.to_date("starts_at"), F.to_date("ends_at"))).alias("date"))
    parts = days.select(
        "date", "staff_id", F.unix_timestamp(F.greatest("starts_at", F.col("date").cast("timestamp"))).alias("low"),
        F.unix_timestamp(F.least("ends_at", F.date_add("date", 1).cast("timestamp"))).alias("high"),
    )
    earlier = Window.partitionBy("date", "staff_id").orderBy("low", "high").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.col("high") - F.greatest("low", F.coalesce(F.max("high").over(earlier), F.col("low"))), F.lit(0))
    return parts.withColumn("seconds", new).groupBy("date", "staff_id").agg(F.sum("seconds").alias("seconds")).where("seconds > 0")


def share_tips(payments: DataFrame, shifts: DataFrame) -> DataFrame:
    """Each day's tips, shared among the staff of that day in proportion to the time they worked."""
    tipped = payments.where("status = 'completed' and tip_amount > 0 and paid_at is not null")
    tips = tipped.groupBy(F.to_date("paid_at").alias("date")).agg((F.sum("tip_amount") * 100).cast("decimal(20,0)").alias("cents"))
    shared = tips.join(worked_seconds(shifts), "date", "left")
    day = Window.partitionBy("date")
    shared = shared.withColumns({
        "product": F.col("cents") * F.col("seconds").cast("decimal(12,0)"), "of": F.sum("seconds").over(day).cast("decimal(18,0)")
    })
    shared = shared.withColumns({"whole": F.expr("cast(product div of as decimal(20,0))"), "lost": F.expr("product % of")})
    left = F.col("cents") - F.sum("whole").over(day)
    more = F.when(F.row_number().over(day.orderBy(F.desc("lost"), "staff_id")) <= left, 1).otherwise(0)
    cents = F.when(F.col("staff_id").isNull(), F.col("cents")).otherwise(F.col("whole") + more)
    return shared.select("date", "staff_id", F.coalesce("seconds", F.lit(0)).cast("bigint").alias("seconds"), (cents / 100).cast("decimal(20,2)").alias("tips"))


def share_tips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return share_tips(t.payments, t.staff_shifts)
