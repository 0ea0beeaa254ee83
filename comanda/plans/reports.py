"""Sales reports over the current rows of orders, order lines and payments.

Every report filters with literal bounds, aggregates, and only then joins the
small aggregate to the dimension tables, so the fact table is shuffled once
(map-side combined by the partial aggregate) and never joined row by row.
Money sums stay exact decimals; means are rounded half away from zero.

Three meanings of revenue coexist, as in the point-of-sale system itself:
money tendered with change included (payment reports), line subtotals before
tax (product and category reports), and order totals with tax (table
performance).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda import schemas
from comanda.functions.money import mean_half_up
from comanda.functions.periods import between, period_bounds, to_day, to_instant, ts_lit
from comanda.plans.common import Tables, is_true

YEAR_START = "2024-01-01 00:00:00"
YEAR_END = "2025-01-01 00:00:00"


def _created(t: Tables, name: str, start, end) -> DataFrame:
    """Current rows of an export created in a period; the period reaches the scan."""
    return t.current_where(name, between("created_at", start, end))


def _payments_paid(t: Tables, start, end) -> DataFrame:
    """Current completed payments of a period; both conditions reach the scan."""
    return t.current_where("pos_payments", (F.col("status") == "completed") & between("paid_at", start, end))


def _completed(payments: DataFrame) -> DataFrame:
    return payments.where(F.col("status") == "completed")


def _live_lines(lines: DataFrame) -> DataFrame:
    """Lines whose status is not 'cancelled' (a null status is excluded)."""
    return lines.where(F.col("status") != "cancelled")


# ---------------------------------------------------------------- payments


def sales_totals(payments: DataFrame, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """One row: count, money tendered, tips and mean ticket of completed payments in a period."""
    return (
        _completed(payments)
        .where(between("paid_at", start, end))
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            F.sum("amount_paid").alias("total_revenue"),
            F.sum("tip_amount").alias("total_tips"),
        )
        .select(
            "total_transactions",
            F.col("total_revenue").cast("decimal(20,2)").alias("total_revenue"),
            F.col("total_tips").cast("decimal(20,2)").alias("total_tips"),
            mean_half_up("total_revenue", "total_transactions", 2, 6, 14).alias("avg_ticket"),
        )
    )


def sales_totals_job(spark: SparkSession, data_dir: str, start=YEAR_START, end=YEAR_END) -> DataFrame:
    return sales_totals(_payments_paid(Tables(spark, data_dir), start, end), start, end)


def payments_by_method(payments: DataFrame, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Completed payments in a period per stored method value: count and money tendered."""
    return (
        _completed(payments)
        .where(between("paid_at", start, end))
        .groupBy("method")
        .agg(F.count(F.lit(1)).alias("count"), F.sum("amount_paid").cast("decimal(20,2)").alias("total"))
    )


def payments_by_method_job(spark: SparkSession, data_dir: str, start=YEAR_START, end=YEAR_END) -> DataFrame:
    return payments_by_method(_payments_paid(Tables(spark, data_dir), start, end), start, end)


def _daily_totals(payments: DataFrame) -> DataFrame:
    return payments.groupBy(F.to_date("paid_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount_paid").alias("revenue")
    )


def daily_sales(payments: DataFrame, as_of="2024-12-31 12:00:00", days: int = 30) -> DataFrame:
    """Completed sales per UTC date since midnight ``days`` before the date of ``as_of``.

    There is no upper bound: rows after ``as_of`` count.  ``days=30`` spans
    31 dates; dates without sales are absent.
    """
    since = to_instant(to_instant(as_of).date() - dt.timedelta(days=days))
    daily = _daily_totals(_completed(payments).where(F.col("paid_at") >= ts_lit(since)))
    return daily.select(
        F.col("day").alias("sale_date"),
        F.col("n").alias("transactions"),
        F.col("revenue").cast("decimal(20,2)").alias("revenue"),
        mean_half_up("revenue", "n", 2, 6, 14).alias("avg_ticket"),
    )


def daily_sales_job(spark: SparkSession, data_dir: str, as_of="2024-12-31 12:00:00", days: int = 30) -> DataFrame:
    since = to_instant(to_instant(as_of).date() - dt.timedelta(days=days))
    narrow = (F.col("status") == "completed") & (F.col("paid_at") >= ts_lit(since))
    return daily_sales(Tables(spark, data_dir).current_where("pos_payments", narrow), as_of, days)


def daily_history(payments: DataFrame, limit: int = 30) -> DataFrame:
    """The latest ``limit`` dates that have completed payments, newest first."""
    daily = _daily_totals(_completed(payments).where(F.col("paid_at").isNotNull()))
    return (
        daily.orderBy(F.col("day").desc())
        .limit(limit)
        .select(
            F.col("day").alias("date"),
            F.col("revenue").cast("decimal(20,2)").alias("total_revenue"),
            F.col("n").alias("total_transactions"),
            mean_half_up("revenue", "n", 2, 6, 14).alias("avg_ticket"),
        )
    )


def daily_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_history(Tables(spark, data_dir).payments)


def _date_frame(spark: SparkSession, dates) -> DataFrame:
    if isinstance(dates, DataFrame):
        return dates.select(F.col(dates.columns[0]).cast("date").alias("date")).distinct()
    days = sorted({to_day(d) for d in dates})
    rows = [(d,) for d in days]
    return spark.createDataFrame(rows, "date date")


def _year_dates(year: int) -> Iterable[dt.date]:
    day = dt.date(year, 1, 1)
    while day.year == year:
        yield day
        day += dt.timedelta(days=1)


def day_close(payments: DataFrame, dates: DataFrame) -> DataFrame:
    """Close each date of ``dates``: completed payments with paid_at in [date, next date).

    Mixed and unknown methods count only in the total.  A date without
    payments gives zeros in every column.
    """
    day = F.to_date("paid_at")
    per_day = (
        _completed(payments)
        .where(F.col("paid_at").isNotNull())
        .select(day.alias("date"), "method", "amount_paid")
        .join(dates, "date", "left_semi")
        .groupBy("date")
        .agg(
            F.sum("amount_paid").alias("revenue"),
            F.count(F.lit(1)).alias("n"),
            *[
                F.sum(F.when(F.col("method") == m, F.col("amount_paid"))).alias(f"{m}_sum")
                for m in ("cash", "card", "transfer")
            ],
        )
    )
    zero = F.lit(0).cast("decimal(20,2)")
    return (
        dates.join(per_day, "date", "left")
        .select(
            "date",
            F.coalesce(F.col("revenue").cast("decimal(20,2)"), zero).alias("total_revenue"),
            F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("total_transactions"),
            F.coalesce(mean_half_up("revenue", "n", 2, 2, 10), F.lit(0).cast("decimal(10,2)")).alias(
                "avg_ticket"
            ),
            *[
                F.coalesce(F.col(f"{m}_sum").cast("decimal(20,2)"), zero).alias(f"{m}_total")
                for m in ("cash", "card", "transfer")
            ],
        )
    )


def daily_close_job(spark: SparkSession, data_dir: str, dates=None) -> DataFrame:
    """Close the given UTC dates (default: every date of 2024)."""
    tables = Tables(spark, data_dir)
    dates = _date_frame(spark, list(_year_dates(2024)) if dates is None else dates)
    first, last = dates.agg(F.min("date"), F.max("date")).first()
    if first is None:
        return day_close(tables.payments, dates)
    return day_close(_payments_paid(tables, first, last + dt.timedelta(days=1)), dates)


def refunds_by_day(payments: DataFrame) -> DataFrame:
    """Refunded payments per UTC date of the original payment: count, money and tips."""
    return (
        payments.where((F.col("status") == "refunded") & F.col("paid_at").isNotNull())
        .groupBy(F.to_date("paid_at").alias("refund_date"))
        .agg(
            F.count(F.lit(1)).alias("refunds"),
            F.sum("amount_paid").cast("decimal(20,2)").alias("refunded_amount"),
            F.sum("tip_amount").cast("decimal(20,2)").alias("refunded_tips"),
        )
    )


def refunds_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return refunds_by_day(Tables(spark, data_dir).payments)


# ---------------------------------------------------------------- orders


def orders_by_status(orders: DataFrame, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Orders created in a period per stored status value, cancelled included."""
    return (
        orders.where(between("created_at", start, end))
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def orders_by_status_job(spark: SparkSession, data_dir: str, start=YEAR_START, end=YEAR_END) -> DataFrame:
    return orders_by_status(_created(Tables(spark, data_dir), "pos_orders", start, end), start, end)


def orders_by_hour(orders: DataFrame, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Non-cancelled orders created in a period per UTC hour of day."""
    return (
        orders.where(between("created_at", start, end) & (F.col("status") != "cancelled"))
        .groupBy(F.hour("created_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def orders_by_hour_job(spark: SparkSession, data_dir: str, start=YEAR_START, end=YEAR_END) -> DataFrame:
    return orders_by_hour(_created(Tables(spark, data_dir), "pos_orders", start, end), start, end)


def orders_by_weekday_hour(orders: DataFrame, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Non-cancelled orders per (weekday 1=Sunday..7=Saturday, hour), for staffing."""
    return (
        orders.where(between("created_at", start, end) & (F.col("status") != "cancelled"))
        .groupBy(F.dayofweek("created_at").alias("weekday"), F.hour("created_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def orders_by_weekday_hour_job(spark: SparkSession, data_dir: str, start=YEAR_START, end=YEAR_END) -> DataFrame:
    return orders_by_weekday_hour(_created(Tables(spark, data_dir), "pos_orders", start, end), start, end)


def summary_report(
    orders: DataFrame,
    payments: DataFrame,
    period: str = "today",
    as_of="2024-06-15 12:00:00",
    start_date=None,
    end_date=None,
) -> DataFrame:
    """One nested row: period bounds, sales totals and three small breakdowns.

    Each part is a one-row aggregate; the parts are stacked and folded into a
    single row with ``first(ignorenulls)``, so no join is needed.  Each
    breakdown has one element per group (bounded by the number of distinct
    status, method or hour values), sorted by its first field.
    """
    start, end = period_bounds(period, as_of, start_date, end_date)
    sales = sales_totals(payments, start, end).select(F.struct("*").alias("sales"))

    def nested(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.sort_array(F.collect_list(F.struct(*df.columns))).alias(name))

    parts = [
        sales,
        nested(orders_by_status(orders, start, end), "orders_by_status"),
        nested(payments_by_method(payments, start, end), "payments_by_method"),
        nested(orders_by_hour(orders, start, end), "orders_by_hour"),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    names = ["sales", "orders_by_status", "payments_by_method", "orders_by_hour"]
    return stacked.agg(*[F.first(n, ignorenulls=True).alias(n) for n in names]).select(
        ts_lit(start).alias("period_start"), ts_lit(end).alias("period_end"), *names
    )


def summary_report_job(
    spark: SparkSession, data_dir: str, period: str = "today", as_of="2024-06-15 12:00:00",
    start_date=None, end_date=None,
) -> DataFrame:
    t = Tables(spark, data_dir)
    start, end = period_bounds(period, as_of, start_date, end_date)
    orders = t.current_where("pos_orders", between("created_at", start, end))
    payments = t.current_where("pos_payments", between("paid_at", start, end) & (F.col("status") == "completed"))
    return summary_report(orders, payments, period, as_of, start_date, end_date)


def table_performance(tables: DataFrame, orders: DataFrame, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Per active dining table: paid orders in a period, their revenue with tax and mean duration.

    Orders are filtered before the outer join, so idle tables keep a row with
    ``(0, null, null)``.  Durations are whole minutes truncated toward zero
    before averaging.
    """
    minutes = F.expr("(unix_micros(closed_at) - unix_micros(opened_at)) div 60000000")
    per_table = (
        orders.where(
            (F.col("status") == "paid") & between("created_at", start, end) & F.col("table_id").isNotNull()
        )
        .select("table_id", "total", minutes.alias("minutes"))
        .groupBy("table_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("total").alias("revenue"),
            F.sum("minutes").alias("minutes_sum"),
            F.count("minutes").alias("minutes_n"),
        )
    )
    return (
        tables.where(is_true("is_active"))
        .select("id", "number", "name", "section")
        .join(per_table, F.col("id") == F.col("table_id"), "left")
        .select(
            "id",
            "number",
            "name",
            "section",
            F.coalesce("n", F.lit(0).cast("long")).alias("total_orders"),
            F.col("revenue").cast("decimal(20,2)").alias("total_revenue"),
            mean_half_up("minutes_sum", "minutes_n", 0, 4, 14).alias("avg_duration_minutes"),
        )
    )


def table_performance_job(spark: SparkSession, data_dir: str, start=YEAR_START, end=YEAR_END) -> DataFrame:
    t = Tables(spark, data_dir)
    return table_performance(t.tables, _created(t, "pos_orders", start, end), start, end)


def stale_open_orders(orders: DataFrame, tables: DataFrame, as_of="2025-01-01 00:00:00", hours: int = 6) -> DataFrame:
    """Live orders created at least ``hours`` before ``as_of``, with their age in whole minutes."""
    cutoff = to_instant(as_of) - dt.timedelta(hours=hours)
    as_of_ts = ts_lit(as_of)
    live = orders.where(
        F.col("status").isin(*schemas.LIVE_ORDER_STATUSES) & (F.col("created_at") <= ts_lit(cutoff))
    )
    numbers = tables.select(F.col("id").alias("_table_id"), F.col("number").alias("table_number"))
    return live.join(numbers, live["table_id"] == numbers["_table_id"], "left").select(
        "id",
        "order_number",
        "table_id",
        "table_number",
        "status",
        "created_at",
        ((F.unix_micros(as_of_ts) - F.unix_micros("created_at")) / F.lit(60_000_000)).cast("long").alias(
            "age_minutes"
        ),
    )


def stale_open_orders_job(spark: SparkSession, data_dir: str, as_of="2025-01-01 00:00:00", hours: int = 6) -> DataFrame:
    t = Tables(spark, data_dir)
    live = t.current_where("pos_orders", F.col("status").isin(*schemas.LIVE_ORDER_STATUSES))
    return stale_open_orders(live, t.tables, as_of, hours)


# ---------------------------------------------------------------- order lines


def top_products(lines: DataFrame, start=YEAR_START, end=YEAR_END, k: int = 10) -> DataFrame:
    """The ``k`` best sellers in a period by units, grouped by product id and name as sold.

    ``order_count`` counts lines, not distinct orders.  Ties are broken by
    product id, then name.
    """
    return (
        _live_lines(lines)
        .where(between("created_at", start, end))
        .groupBy("product_id", "product_name")
        .agg(
            F.sum("quantity").cast("long").alias("total_sold"),
            F.sum("subtotal").cast("decimal(20,2)").alias("total_revenue"),
            F.count(F.lit(1)).alias("order_count"),
        )
        .orderBy(F.col("total_sold").desc(), "product_id", "product_name")
        .limit(k)
    )


def top_products_job(spark: SparkSession, data_dir: str, start=YEAR_START, end=YEAR_END, k: int = 10) -> DataFrame:
    return top_products(_created(Tables(spark, data_dir), "order_lines", start, end), start, end, k)


def _sales_per_product(lines: DataFrame, extra_keys: tuple = ()) -> DataFrame:
    return lines.groupBy("product_id", *extra_keys).agg(
        F.sum("quantity").alias("units"), F.sum("subtotal").alias("revenue")
    )


def _with_category(per_product: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    prod = products.select(F.col("id").alias("product_id"), "category_id")
    cats = categories.select(
        F.col("id").alias("category_id"), F.col("name").alias("category_name"), "color"
    )
    return per_product.join(prod, "product_id").join(cats, "category_id")


def sales_by_category(
    lines: DataFrame, products: DataFrame, categories: DataFrame, start=YEAR_START, end=YEAR_END
) -> DataFrame:
    """Units and line revenue in a period per category of each product's current category.

    Lines are first reduced to one row per product, so the joins to the
    product and category dimensions touch one row per product, not per line.
    """
    live = _live_lines(lines).where(between("created_at", start, end))
    return (
        _with_category(_sales_per_product(live), products, categories)
        .groupBy("category_id", "category_name", "color")
        .agg(
            F.sum("units").cast("long").alias("total_sold"),
            F.sum("revenue").cast("decimal(20,2)").alias("total_revenue"),
        )
        .orderBy(F.col("total_revenue").desc(), "category_id")
    )


def sales_by_category_job(spark: SparkSession, data_dir: str, start=YEAR_START, end=YEAR_END) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales_by_category(_created(t, "order_lines", start, end), t.products, t.categories, start, end)


def monthly_sales_by_category(lines: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Units and line revenue per UTC calendar month and current category, over all history."""
    month = F.trunc(F.to_date("created_at"), "month").alias("month")
    live = _live_lines(lines).select(month, "product_id", "quantity", "subtotal")
    return (
        _with_category(_sales_per_product(live, ("month",)), products, categories)
        .groupBy("month", "category_id", "category_name")
        .agg(
            F.sum("units").cast("long").alias("total_sold"),
            F.sum("revenue").cast("decimal(20,2)").alias("total_revenue"),
        )
    )


def monthly_sales_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return monthly_sales_by_category(t.lines, t.products, t.categories)


def product_daily_sales(lines: DataFrame) -> DataFrame:
    """Units, line revenue and line count per product and UTC day (unknown products kept)."""
    return (
        _live_lines(lines)
        .groupBy("product_id", F.to_date("created_at").alias("sale_date"))
        .agg(
            F.sum("quantity").cast("long").alias("units"),
            F.sum("subtotal").cast("decimal(20,2)").alias("revenue"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def product_daily_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_daily_sales(Tables(spark, data_dir).lines)


def cancellation_rate_by_product(lines: DataFrame) -> DataFrame:
    """Per product: lines, cancelled lines and units, and the share of lines cancelled."""
    cancelled = F.col("status") == "cancelled"
    return (
        lines.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(cancelled, 1)).alias("cancelled_lines"),
            F.coalesce(F.sum(F.when(cancelled, F.col("quantity"))), F.lit(0)).cast("long").alias("cancelled_units"),
        )
        .withColumn("cancel_rate", F.col("cancelled_lines").cast("double") / F.col("lines"))
    )


def cancellation_rate_by_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellation_rate_by_product(Tables(spark, data_dir).lines)


def product_margin(lines: DataFrame, products: DataFrame, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Units, line revenue, cost at the current unit cost and margin per product in a period."""
    per_product = _sales_per_product(_live_lines(lines).where(between("created_at", start, end)))
    costs = products.select(F.col("id").alias("product_id"), "cost")
    units = F.col("units").cast("long")
    cost = (units * F.col("cost")).cast("decimal(31,2)")
    revenue = F.col("revenue").cast("decimal(20,2)")
    return per_product.join(costs, "product_id").select(
        "product_id",
        units.alias("units"),
        revenue.alias("revenue"),
        cost.alias("cost"),
        (revenue - cost).cast("decimal(32,2)").alias("margin"),
    )


def product_margin_job(spark: SparkSession, data_dir: str, start=YEAR_START, end=YEAR_END) -> DataFrame:
    t = Tables(spark, data_dir)
    return product_margin(_created(t, "order_lines", start, end), t.products, start, end)



def menu_engineering(
    lines: DataFrame, products: DataFrame, start=YEAR_START, end=YEAR_END, popularity_factor: float = 0.7
) -> DataFrame:
    """Classify products sold in a period by popularity and unit margin within their category.

    Per product: units and line revenue (non-cancelled lines), unit margin =
    revenue / units - current cost.  A product is popular when its share of
    its category's units is at least ``popularity_factor`` times an equal
    share (1 / products sold in the category), and profitable when its unit
    margin is at least the category's unit-weighted mean margin.  Classes:
    star (popular, profitable), plowhorse (popular), puzzle (profitable),
    dog (neither); null when the cost is unknown.  Lines are reduced to one
    row per product before any join; category figures are one grouped
    aggregate over those rows.
    """
    sold = _sales_per_product(_live_lines(lines).where(between("created_at", start, end))).where(F.col("units") > 0)
    items = sold.join(
        products.select(F.col("id").alias("product_id"), "name", "category_id", "cost"), "product_id"
    ).withColumn("unit_margin", (F.col("revenue") / F.col("units") - F.col("cost")).cast("decimal(20,2)"))
    per_category = items.groupBy("category_id").agg(
        F.sum("units").alias("_cat_units"),
        F.count(F.lit(1)).alias("_cat_items"),
        (F.sum(F.col("unit_margin") * F.col("units")) / F.sum(F.when(F.col("unit_margin").isNotNull(), F.col("units"))))
        .alias("_cat_margin"),
    )
    joined = items.join(per_category, "category_id")
    share = F.col("units") / F.col("_cat_units")
    popular = share >= F.lit(popularity_factor) / F.col("_cat_items")
    profitable = F.col("unit_margin") >= F.col("_cat_margin")
    klass = (
        F.when(F.col("unit_margin").isNull(), F.lit(None))
        .when(popular & profitable, F.lit("star"))
        .when(popular, F.lit("plowhorse"))
        .when(profitable, F.lit("puzzle"))
        .otherwise(F.lit("dog"))
    )
    return joined.select(
        "product_id", "name", "category_id", F.col("units").cast("long").alias("units"),
        F.col("revenue").cast("decimal(20,2)").alias("revenue"), "unit_margin",
        share.cast("double").alias("popularity_share"), klass.alias("menu_class"),
    )


def menu_engineering_job(spark: SparkSession, data_dir: str, start=YEAR_START, end=YEAR_END) -> DataFrame:
    t = Tables(spark, data_dir)
    return menu_engineering(_created(t, "order_lines", start, end), t.products, start, end)
