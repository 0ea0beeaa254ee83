"""Listings: menus, inventory, orders, payments, staff and dining tables.

A listing joins the current rows of a table to its parents (a nullable
struct or prefixed columns) and, for orders and payments, to their children
(one output row per child; a parent without children keeps one row with null
child columns).  Joins are plain equi-joins on the foreign keys; the planner
broadcasts a dimension when its runtime size is small and otherwise uses a
sort-merge join, splitting skewed keys (a product on a tenth of all lines)
with adaptive skew-join handling.  Newest-per-group picks use a grouped
``max_by``, which combines map-side instead of sorting a hot group in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda import schemas
from comanda.functions.periods import to_day, to_instant, ts_lit
from comanda.functions.text import fold_search
from comanda.plans.common import Tables, is_true, prefixed


def _present(value) -> bool:
    return value is not None and value != ""


def _day_range(day) -> tuple:
    start = to_instant(to_day(day))
    return start, start + dt.timedelta(days=1)


# ---------------------------------------------------------------- menu


def list_categories(categories: DataFrame, products: DataFrame, active_only: bool = False) -> DataFrame:
    """Categories with each of their active products; an empty category keeps one row."""
    if active_only:
        categories = categories.where(is_true("is_active"))
    active = products.where(is_true("is_active")).select(*prefixed(products, "product_"))
    joined = categories.join(active, categories["id"] == active["product_category_id"], "left")
    return joined.select(*[categories[c] for c in categories.columns], *active.columns).orderBy(
        "sort_order", F.col("name").asc_nulls_first(), "product_id"
    )


def list_categories_job(spark: SparkSession, data_dir: str, active_only: bool = False) -> DataFrame:
    t = Tables(spark, data_dir)
    return list_categories(t.categories, t.products, active_only)


def _with_category(products: DataFrame, categories: DataFrame, fields: tuple[str, ...] | None) -> DataFrame:
    fields = tuple(categories.columns) if fields is None else fields
    cat = categories.select(
        F.col("id").alias("_category_key"), F.struct(*[F.col(f) for f in fields]).alias("category")
    )
    joined = products.join(cat, products["category_id"] == cat["_category_key"], "left")
    return joined.select(*products.columns, "category")


def list_products(
    products: DataFrame, categories: DataFrame, category_id=None, available_only: bool = False, search=None
) -> DataFrame:
    """Active products with category ``(id, name, color)``, optionally filtered.

    ``search`` keeps names containing the text, ignoring case and the Spanish
    accented letters; ``%`` and ``_`` in it are wildcards.
    """
    keep = is_true("is_active")
    if _present(category_id):
        keep &= F.col("category_id") == F.lit(int(category_id))
    if available_only:
        keep &= is_true("is_available")
    if search is not None:
        pattern = F.concat(F.lit("%"), fold_search(F.lit(search.replace("\\", "\\\\"))), F.lit("%"))
        keep &= F.like(fold_search("name"), pattern)
    listed = _with_category(products.where(keep), categories, ("id", "name", "color"))
    return listed.orderBy("sort_order", "name", "id")


def list_products_job(
    spark: SparkSession, data_dir: str, category_id=None, available_only: bool = False
) -> DataFrame:
    t = Tables(spark, data_dir)
    return list_products(t.products, t.categories, category_id, available_only)


def search_products_job(spark: SparkSession, data_dir: str, text: str = "agua") -> DataFrame:
    t = Tables(spark, data_dir)
    return list_products(t.products, t.categories, search=text)


def product_detail(products: DataFrame, categories: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Products by id, inactive ones included, each with its whole category row."""
    if ids is not None:
        products = products.join(ids.select(F.col(ids.columns[0]).alias("id")).distinct(), "id", "left_semi")
    return _with_category(products, categories, None)


def product_detail_job(spark: SparkSession, data_dir: str, ids=None) -> DataFrame:
    t = Tables(spark, data_dir)
    frame = None if ids is None else spark.createDataFrame([(int(i),) for i in ids], "id bigint")
    return product_detail(t.products, t.categories, frame)


def list_inventory(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Active products with stock levels and category ``(id, name, color)``."""
    listed = _with_category(products.where(is_true("is_active")), categories, ("id", "name", "color"))
    return listed.orderBy("category_id", "sort_order", "id")


def list_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return list_inventory(t.products, t.categories)


def low_stock(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Active tracked products at or below their minimum stock, lowest stock first."""
    low = products.where(
        is_true("is_active")
        & F.col("stock").isNotNull()
        & F.col("min_stock").isNotNull()
        & (F.col("stock") <= F.col("min_stock"))
    )
    return _with_category(low, categories, ("id", "name")).orderBy("stock", "id")


def low_stock_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return low_stock(t.products, t.categories)


# ---------------------------------------------------------------- orders


def _order_rows(orders: DataFrame, lines: DataFrame, tables: DataFrame, products: DataFrame, whole: bool) -> DataFrame:
    """Orders with their table and their lines (each with its product), one row per line."""
    if whole:
        table_cols = prefixed(tables, "table_", exclude=("id",))
        product_cols = prefixed(products, "product_", exclude=("id",))
    else:
        table_cols = [tables["number"].alias("table_number"), tables["name"].alias("table_name")]
        product_cols = [
            products["name"].alias("product_current_name"),
            products["image_url"].alias("product_image_url"),
        ]
    tab = tables.select(tables["id"].alias("_table_key"), *table_cols)
    prod = products.select(products["id"].alias("_product_key"), *product_cols)
    items = lines.select(*prefixed(lines, "item_", exclude=("order_id",)), lines["order_id"].alias("_order_key"))
    items = items.join(prod, items["item_product_id"] == prod["_product_key"], "left").drop("_product_key")
    out = (
        orders.join(tab, orders["table_id"] == tab["_table_key"], "left")
        .join(items, orders["id"] == items["_order_key"], "left")
        .drop("_table_key", "_order_key")
    )
    return out


def _order_filter(status, type, date) -> Column:
    keep = F.lit(True)
    if _present(status):
        keep &= F.col("status") == F.lit(status)
    if _present(type):
        keep &= F.col("type") == F.lit(type)
    if _present(date):
        start, end = _day_range(date)
        keep &= F.col("created_at").between(ts_lit(start), ts_lit(end))
    return keep


def list_orders(
    orders: DataFrame, lines: DataFrame, tables: DataFrame, products: DataFrame, status=None, type=None, date=None
) -> DataFrame:
    """Orders with table and lines, filtered by optional status, type and date; newest first."""
    rows = _order_rows(orders.where(_order_filter(status, type, date)), lines, tables, products, whole=False)
    return rows.orderBy(F.col("created_at").desc(), F.col("id").desc(), "item_id")


def list_orders_job(spark: SparkSession, data_dir: str, status=None, type=None, date=None) -> DataFrame:
    t = Tables(spark, data_dir)
    orders, lines = t.orders, t.lines
    if _present(status) or _present(type) or _present(date):
        orders = t.current_where("pos_orders", _order_filter(status, type, date))
        lines = t.current_for("order_lines", order_id=orders.select("id"))
    return list_orders(orders, lines, t.tables, t.products, status, type, date)


def order_detail(
    orders: DataFrame, lines: DataFrame, tables: DataFrame, products: DataFrame, ids: DataFrame | None = None
) -> DataFrame:
    """Orders by id with their whole table row and each line with its whole product row."""
    if ids is not None:
        orders = orders.join(ids.select(F.col(ids.columns[0]).alias("id")).distinct(), "id", "left_semi")
    return _order_rows(orders, lines, tables, products, whole=True)


def order_detail_job(spark: SparkSession, data_dir: str, ids=None) -> DataFrame:
    t = Tables(spark, data_dir)
    if ids is None:
        return order_detail(t.orders, t.lines, t.tables, t.products)
    return order_detail(t.current_ids("pos_orders", "id", ids), t.current_ids("order_lines", "order_id", ids), t.tables, t.products)


def live_at_table() -> Column:
    return F.col("status").isin(*schemas.LIVE_ORDER_STATUSES) & F.col("table_id").isNotNull()


def tables_with_current_order(tables: DataFrame, orders: DataFrame) -> DataFrame:
    """Each active table with its newest live order (latest created_at, then larger id)."""
    live = orders.where(live_at_table())
    order_fields = [c for c in orders.columns if c != "table_id"]
    newest = live.groupBy("table_id").agg(
        F.max_by(F.struct(*order_fields), F.struct("created_at", "id")).alias("_order")
    )
    names = {"id": "order_id", "order_number": "order_number"}
    order_cols = [F.col("_order")[c].alias(names.get(c, "order_" + c)) for c in order_fields]
    out = tables.where(is_true("is_active")).join(newest, tables["id"] == newest["table_id"], "left")
    return out.select(*[tables[c] for c in tables.columns], *order_cols).orderBy(
        F.collate("number", "UNICODE_CI_AI"), "id"
    )


def tables_with_current_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return tables_with_current_order(t.tables, t.current_where("pos_orders", live_at_table()))


def list_tables(tables: DataFrame) -> DataFrame:
    """Every dining table, by number compared as text ignoring case and accents, then id."""
    return tables.orderBy(F.collate("number", "UNICODE_CI_AI"), "id")


def list_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_tables(Tables(spark, data_dir).tables)


# ---------------------------------------------------------------- payments


def _payment_filter(date, method, status) -> Column:
    keep = F.lit(True)
    if _present(method):
        keep &= F.col("method") == F.lit(method)
    if _present(status):
        keep &= F.col("status") == F.lit(status)
    if _present(date):
        start, end = _day_range(date)
        keep &= F.col("paid_at").between(ts_lit(start), ts_lit(end))
    return keep


def list_payments(payments: DataFrame, orders: DataFrame, date=None, method=None, status=None) -> DataFrame:
    """Payments with an order summary, filtered by optional date, method and status; newest first."""
    summary = orders.select(
        F.col("id").alias("_order_key"),
        F.struct("id", "order_number", "table_id", "customer_name", "total").alias("order"),
    )
    chosen = payments.where(_payment_filter(date, method, status))
    out = chosen.join(summary, chosen["order_id"] == summary["_order_key"], "left")
    return out.select(*chosen.columns, "order").orderBy(F.col("paid_at").desc(), F.col("id").desc())


def list_payments_job(spark: SparkSession, data_dir: str, date=None, method=None, status=None) -> DataFrame:
    t = Tables(spark, data_dir)
    payments, orders = t.payments, t.orders
    if _present(date) or _present(method) or _present(status):
        payments = t.current_where("pos_payments", _payment_filter(date, method, status))
        orders = t.current_for("pos_orders", id=payments.select("order_id"))
    return list_payments(payments, orders, date, method, status)


def payment_detail(payments: DataFrame, orders: DataFrame, lines: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Payments by id with their whole order and each line of that order.

    A payment whose order is missing or has no lines keeps one row with null
    line columns.
    """
    if ids is not None:
        payments = payments.join(ids.select(F.col(ids.columns[0]).alias("id")).distinct(), "id", "left_semi")
    order = orders.select(
        orders["id"].alias("_order_key"),
        *[orders[c].alias(c if c == "order_number" else "order_" + c) for c in orders.columns if c != "id"],
    )
    items = lines.select(lines["order_id"].alias("_line_order"), *prefixed(lines, "item_", exclude=("order_id",)))
    out = payments.join(order, payments["order_id"] == order["_order_key"], "left")
    out = out.join(items, out["_order_key"] == items["_line_order"], "left")
    return out.drop("_order_key", "_line_order")


def payment_detail_job(spark: SparkSession, data_dir: str, ids=None) -> DataFrame:
    t = Tables(spark, data_dir)
    if ids is None:
        return payment_detail(t.payments, t.orders, t.lines)
    payments = t.current_ids("pos_payments", "id", ids)
    orders = payments.select("order_id")
    return payment_detail(payments, t.current_for("pos_orders", id=orders), t.current_for("order_lines", order_id=orders))


# ---------------------------------------------------------------- staff


def list_users(staff: DataFrame, with_created_at: bool = False) -> DataFrame:
    """Active staff as id, name, role; supervisors, then employees, then other roles, then by name."""
    cols = ["id", "name", "role"] + (["created_at"] if with_created_at else [])
    role_rank = F.coalesce(F.array_position(F.array(F.lit("supervisor"), F.lit("empleado")), F.col("role")), F.lit(0))
    rank = F.when(role_rank == 0, F.lit(3)).otherwise(role_rank)
    return staff.where(is_true("is_active")).orderBy(rank, "name", "id").select(*cols)


def list_users_job(spark: SparkSession, data_dir: str, with_created_at: bool = False) -> DataFrame:
    return list_users(Tables(spark, data_dir).staff, with_created_at)
