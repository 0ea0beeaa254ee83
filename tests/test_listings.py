"""Listings against their DuckDB reference SQL, plus ordering and edge cases."""

from __future__ import annotations

import pytest

from comanda.plans import listings
from helpers import data_dir

LISTINGS = {
    "list_categories": listings.list_categories_job,
    "list_products": listings.list_products_job,
    "search_products": listings.search_products_job,
    "product_detail": listings.product_detail_job,
    "list_inventory": listings.list_inventory_job,
    "low_stock": listings.low_stock_job,
    "list_orders": listings.list_orders_job,
    "order_detail": listings.order_detail_job,
    "list_payments": listings.list_payments_job,
    "payment_detail": listings.payment_detail_job,
    "list_users": listings.list_users_job,
    "list_tables": listings.list_tables_job,
    "tables_with_current_order": listings.tables_with_current_order_job,
}


def test_users_supervisors_first(spark):
    roles = [r.role for r in listings.list_users_job(spark, data_dir("odd")).collect()]
    rank = {"supervisor": 0, "empleado": 1}
    keys = [rank.get(r, 2) for r in roles]
    assert keys == sorted(keys)


def test_search_folds_case_and_spanish_accents(spark):
    rows = spark.createDataFrame(
        [(1, "Té Frío", True), (2, "TE FRIO", True), (3, "Cafe", True), (4, "te frio", False)],
        "id bigint, name string, is_active boolean",
    )
    from pyspark.sql import functions as F

    products = rows.withColumn("category_id", F.lit(None).cast("bigint")).withColumn(
        "is_available", F.lit(True)
    ).withColumn("sort_order", F.lit(0))
    cats = rows.limit(0).select("id", "name").withColumn("color", F.lit("x"))
    for text in ("FRIO", "f_io", "té"):
        got = {r.id for r in listings.list_products(products, cats, search=text).collect()}
        assert got == {1, 2}, text
    assert {r.id for r in listings.list_products(products, cats, search="").collect()} == {1, 2, 3}


def test_listing_order_of_table_numbers(spark):
    tables = spark.createDataFrame(
        [(1, "1"), (2, "10"), (3, "2"), (4, "T1"), (5, "t0")], "id bigint, number string"
    )
    assert [r.number for r in listings.list_tables(tables).collect()] == ["1", "10", "2", "t0", "T1"]
