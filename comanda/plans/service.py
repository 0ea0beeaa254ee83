"""Reports on how the floor, the kitchen and the staff work, and what guests order together.

Running values (orders open at once, the shift started last) are found within one day at a
time; only one row per day and group is carried from day to day.  So a section or a staff
member with a large share of all rows is still spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comanda.plans.common import Tables, is_true
from comanda.session import materialize


def bought_together(lines: DataFrame, min_orders: int = 5) -> DataFrame:
    """Pairs of products that share at least ``min_orders`` orders, and how much more often than by chance.

    An order counts as the set of products on its non-cancelled lines, so it holds at most
    the menu; its pairs are counted before the shuffle.
    """
    live = lines.where(F.col("status") != "cancelled")
    baskets = materialize(live.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products")))
    total = baskets.count()
    orders = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    firsts = baskets.select("products", F.posexplode("products").alias("pos", "product_a"))
    later = F.slice("products", F.col("pos") + 2, F.size("products"))
    pairs = firsts.select("product_a", F.explode(later).alias("product_b")).groupBy("product_a", "product_b").count()
    common = pairs.where(F.col("count") >= min_orders).withColumnRenamed("count", "orders_together")
    found = common.join(orders.toDF("product_a", "orders_a"), "product_a").join(orders.toDF("product_b", "orders_b"), "product_b")
    lift = F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return found.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bought_together(Tables(spark, data_dir).lines)


def with_section(orders: DataFrame, tables: DataFrame) -> DataFrame:
    """Orders with the ``section`` of their dining table, null where there is none."""
    return orders.join(tables.select(F.col("id").alias("table_id"), "section"), "table_id", "left")


def peak_open_orders(orders: DataFrame, tables: DataFrame) -> DataFrame:
    """Per section and UTC date: the most paid orders open at one time, and when that was first so.

    An order is open from ``opened_at`` until just before ``closed_at``.
    """
    paid = orders.where((F.col("status") == "paid") & (F.col("closed_at") > F.col("opened_at")))
    changes = F.array(F.struct(F.col("opened_at").alias("at"), F.lit(1).alias("step")), F.struct(F.col("closed_at").alias("at"), F.lit(-1).alias("step")))
    steps = with_section(paid, tables).select("section", F.explode(changes).alias("e")).select("section", F.to_date("e.at").alias("date"), "e.at", "e.step")
    moments = steps.groupBy("section", "date", "at").agg(F.sum("step").alias("net"), F.max("step").alias("opens"))
    today = F.sum("net").over(Window.partitionBy("section", "date").orderBy("at"))
    # The earliest of equal peaks has the greatest negated time.
    peak = F.when(F.col("opens") == 1, F.struct(F.col("today"), (-F.unix_micros("at")).alias("before")))
    days = moments.withColumn("today", today).groupBy("section", "date").agg(F.sum("net").alias("net"), F.max(peak).alias("peak"))
    earlier = F.sum("net").over(Window.partitionBy("section").orderBy("date").rowsBetween(Window.unboundedPreceding, -1))
    return days.withColumn("earlier", F.coalesce(earlier, F.lit(0))).where("peak is not null").select(
        "section", "date", (F.col("earlier") + F.col("peak.today")).alias("peak_orders"), F.timestamp_micros(-F.col("peak.before")).alias("peak_at")
    )


def peak_open_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return peak_open_orders(t.orders, t.tables)


def kitchen_service_times(changes: DataFrame, lines: DataFrame, orders: DataFrame, tables: DataFrame) -> DataFrame:
    """Per product, section and UTC date: median and 90th percentile of the whole minutes until a line was served."""
    served = changes.where(F.col("status") == "served").select("line_id", "changed_at")
    lines = lines.select(F.col("id").alias("line_id"), "order_id", "product_id", "created_at")
    first = (
        served.join(lines, "line_id").where("changed_at >= created_at")
        .groupBy("line_id", "order_id", "product_id", "created_at").agg(F.min("changed_at").alias("served_at"))
    )
    placed = first.join(with_section(orders, tables).select(F.col("id").alias("order_id"), "section"), "order_id", "left")
    minutes = F.floor((F.unix_micros("served_at") - F.unix_micros("created_at")) / 60_000_000)
    group = ["product_id", "section", "date"]
    counts = placed.groupBy("product_id", "section", F.to_date("created_at").alias("date"), minutes.alias("minutes")).agg(F.count("*").alias("n"))
    whole = Window.partitionBy(*group)
    ranked = counts.withColumns({"upto": F.sum("n").over(whole.orderBy("minutes")), "lines": F.sum("n").over(whole)})
    return ranked.groupBy(*group).agg(
        F.max("lines").alias("lines"),
        F.min(F.when(F.col("upto") * 2 >= F.col("lines"), F.col("minutes"))).alias("median_minutes"),
        F.min(F.when(F.col("upto") * 10 >= F.col("lines") * 9, F.col("minutes"))).alias("p90_minutes"),
    )


def kitchen_service_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return kitchen_service_times(t.line_status_changes, t.lines, t.orders, t.tables)


def table_turnover(tables: DataFrame, orders: DataFrame, opening_hours: DataFrame) -> DataFrame:
    """Per active dining table and UTC date with paid orders: orders per opening hour and mean seat occupancy.

    An opening period counts wholly on the date on which it starts.
    """
    paid = orders.where((F.col("status") == "paid") & F.col("table_id").isNotNull())
    days = paid.groupBy("table_id", F.to_date("created_at").alias("date")).agg(F.count("*").alias("paid_orders"), F.avg("customer_count").alias("guests"))
    length = (F.unix_micros("closes_at") - F.unix_micros("opens_at")) / 3_600_000_000
    hours = opening_hours.where("closes_at > opens_at").groupBy(F.to_date("opens_at").alias("date")).agg(F.sum(length).alias("open_hours"))
    active = tables.where(is_true("is_active")).select(F.col("id").alias("table_id"), "capacity")
    return days.join(active, "table_id").join(hours, "date", "left").select(
        "table_id", "date", "paid_orders", "open_hours",
        (F.col("paid_orders") / F.col("open_hours")).alias("orders_per_hour"),
        F.when(F.col("capacity") >= 1, F.col("guests") / F.col("capacity")).alias("seat_occupancy"),
    )


def table_turnover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return table_turnover(t.tables, t.orders, t.opening_hours)


def staff_activity(staff: DataFrame, shifts: DataFrame, created_by: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders and payments that each staff member created, per shift.

    They belong to the shift that the staff member started last, if it had not ended by then;
    those outside any shift are counted in a row without ``shift_id``.
    """

    def made(rows: DataFrame, key: str) -> DataFrame:
        maker = created_by.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(F.max_by("staff_id", "id").alias("staff_id"))
        is_order = F.lit(int(key == "order_id"))
        return rows.select("id", "created_at").join(maker, "id").where("staff_id is not null").select(
            "staff_id", F.col("created_at").alias("at"), is_order.alias("orders"), (1 - is_order).alias("payments")
        )

    activity = made(orders, "order_id").unionByName(made(payments, "payment_id"))
    started = shifts.select("staff_id", F.col("starts_at").alias("at"), F.struct("starts_at", "id", "ends_at").alias("shift"))
    events = started.unionByName(activity, allowMissingColumns=True).withColumn("date", F.to_date("at"))
    # At equal times a shift (without counts, so sorted first) comes before what is done in it.
    today = F.max("shift").over(Window.partitionBy("staff_id", "date").orderBy("at", F.col("orders").isNotNull()))
    days = events.groupBy("staff_id", "date").agg(F.max("shift").alias("shift"))
    earlier = F.max("shift").over(Window.partitionBy("staff_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("staff_id", "date", earlier.alias("earlier"))
    placed = events.withColumn("today", today).where("orders is not null").join(days, ["staff_id", "date"])
    placed = placed.withColumn("last", F.coalesce("today", "earlier"))
    within = F.col("last.ends_at").isNull() | (F.col("last.ends_at") > F.col("at"))
    counts = placed.groupBy("staff_id", F.when(within, F.col("last.id")).alias("shift_id")).agg(F.sum("orders").alias("orders"), F.sum("payments").alias("payments"))
    every = shifts.select("staff_id", F.col("id").alias("shift_id"), F.lit(0).cast("long").alias("orders"), F.lit(0).cast("long").alias("payments"))
    rows = every.unionByName(counts).groupBy("staff_id", "shift_id").agg(F.sum("orders").alias("orders"), F.sum("payments").alias("payments"))
    return rows.join(staff.select(F.col("id").alias("staff_id"), "name"), "staff_id", "left").select("staff_id", "shift_id", "name", "orders", "payments")


def staff_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return staff_activity(t.staff, t.staff_shifts, t.created_by, t.orders, t.payments)
