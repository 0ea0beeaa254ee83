"""Conforming exports to the declared schemas."""

from __future__ import annotations

from decimal import Decimal

from comanda import schemas
from comanda.sources.tables import cast_failures, conform_schema


def test_conform_adds_defaults_casts_and_drops(spark):
    # Made-up export rows with a missing column, an unknown column and bad text.
    raw = spark.createDataFrame(
        [("1", "Tacos", "#123456", "maybe", "x"), ("2", "Bebidas", None, "false", "y"), ("oops", "Postres", "#abcdef", "true", "z")],
        "id string, name string, color string, is_active string, legacy string",
    )
    out = conform_schema(raw, "menu_categories")
    assert out.schema.simpleString() == schemas.CATEGORIES.simpleString()
    rows = {r.name: r for r in out.collect()}
    assert rows["Tacos"].id == 1 and rows["Tacos"].sort_order == 0 and rows["Tacos"].is_active is None
    assert rows["Bebidas"].color is None
    assert rows["Bebidas"].is_active is False
    assert rows["Postres"].id is None
    failures = {(r.id, r.column) for r in cast_failures(raw, "menu_categories").collect()}
    assert failures == {(1, "is_active"), (None, "id")}


def test_conform_fills_money_defaults(spark):
    raw = spark.createDataFrame([(7, 3, "Taco", Decimal("10.00"), 2, Decimal("20.00"))],
                                "id long, order_id long, product_name string, unit_price decimal(10,2), quantity int, subtotal decimal(20,2)")
    row = conform_schema(raw, "order_lines").first()
    assert row.discount_amount == Decimal("0.00") and row.status == "pending" and row.product_id is None
