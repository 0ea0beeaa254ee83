"""Batch-change jobs equal applying the requests one by one (brute-force model)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import sequential as seq
from comanda.plans import changes
from comanda.plans.common import Tables
from helpers import data_dir

FOLDERS = ["sf0.01", "odd"]


def _dicts(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def _by_id(df, cols):
    return {r["id"]: tuple(r[c] for c in cols) for r in _dicts(df)}


def _model(rows, cols):
    return {i: tuple(r[c] for c in cols) for i, r in rows.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_deactivations(spark, folder):
    t = Tables(spark, data_dir(folder))
    cases = [
        (changes.deactivate_categories(t.categories, t.patch_requests), t.categories, "category", None),
        (changes.deactivate_products(t.products, t.patch_requests), t.products, "product", None),
        (changes.deactivate_users(t.staff, t.patch_requests), t.staff, "user",
         lambda row: "is_supervisor" if row["role"] == "supervisor" else None),
    ]
    for (after, outcomes), state, target, guard in cases:
        reqs = _dicts(changes.patch_log(t.patch_requests, target, "deactivate"))
        rows, want = seq.deactivate(_dicts(state), reqs, guard)
        assert _by_id(after, ["is_active", "updated_at"]) == _model(rows, ["is_active", "updated_at"])
        assert {r["seq"]: r["outcome"] for r in _dicts(outcomes)} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_toggle_stock_rename(spark, folder):
    t = Tables(spark, data_dir(folder))
    after, _ = changes.toggle_availability(t.products, t.patch_requests)
    want = seq.toggle(_dicts(t.products), _dicts(changes.patch_log(t.patch_requests, "product", "toggle_availability")))
    assert _by_id(after, ["is_available", "updated_at"]) == _model(want, ["is_available", "updated_at"])

    after, _ = changes.set_stock(t.products, t.patch_requests)
    want = seq.set_stock(_dicts(t.products), _dicts(changes.patch_log(t.patch_requests, "product", "set_stock")))
    cols = ["stock", "min_stock", "updated_at"]
    assert _by_id(after, cols) == _model(want, cols)

    after, _ = changes.rename_users(t.staff, t.patch_requests)
    want = seq.rename(_dicts(t.staff), _dicts(changes.patch_log(t.patch_requests, "user", "rename")))
    assert _by_id(after, ["name", "updated_at"]) == _model(want, ["name", "updated_at"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_status_changes(spark, folder):
    t = Tables(spark, data_dir(folder))
    after, outcomes = changes.set_table_status(t.tables, t.status_requests)
    reqs = [dict(r, id=r["target_id"]) for r in _dicts(t.status_requests.where(F.col("target") == "table"))]
    rows, want = seq.set_status(_dicts(t.tables), reqs, "target_id", seq.TABLE_STATUSES)
    assert _by_id(after, ["status", "updated_at"]) == _model(rows, ["status", "updated_at"])
    assert {r["seq"]: r["outcome"] for r in _dicts(outcomes)} == {k: v[0] for k, v in want.items()}

    after, result = changes.set_item_status(t.lines, t.line_requests)
    reqs = _dicts(t.line_requests.where(F.col("kind") == "set_status"))
    rows, want = seq.set_status(_dicts(t.lines), reqs, "item_id", seq.LINE_STATUSES)
    assert {r["seq"]: (r["outcome"], r["status_after"]) for r in _dicts(result)} == want
    assert _by_id(after, ["status", "updated_at"]) == _model(rows, ["status", "updated_at"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_creates(spark, folder):
    t = Tables(spark, data_dir(folder))
    reqs = t.tables.select(F.col("id").alias("seq"), F.col("created_at").alias("ts"), "number", "name", "capacity", "section")
    got = {r["seq"]: (r["outcome"], r["id"]) for r in _dicts(changes.create_tables(reqs))}
    want = seq.create(_dicts(reqs), lambda q: q["number"] in (None, "") or len(q["number"]) > 10, lambda q: seq.fold(q["number"]))
    assert got == want

    reqs = t.categories.select(F.col("id").alias("seq"), F.col("created_at").alias("ts"), "name", "description", "color", "icon", "sort_order")
    got = {r["seq"]: (r["outcome"], r["id"]) for r in _dicts(changes.create_categories(reqs))}
    want = seq.create(
        _dicts(reqs),
        lambda q: q["name"] is None or seq.blank(q["name"]) or len(q["name"]) > 50 or len(q["color"] or "") > 7,
        lambda q: seq.fold(q["name"]),
    )
    assert got == want

    reqs = t.products.select(F.col("id").alias("seq"), F.col("created_at").alias("ts"), "name", "description", "price",
                             "cost", "image_url", "sku", "category_id", "preparation_time", "sort_order")
    cats = {r["id"] for r in _dicts(t.categories)}
    got = {r["seq"]: (r["outcome"], r["id"]) for r in _dicts(changes.create_products(reqs, t.categories))}
    want = seq.create(
        _dicts(reqs),
        lambda q: q["name"] is None or seq.blank(q["name"]) or q["price"] is None or q["price"] < 0
        or q["category_id"] not in cats or len(q["name"]) > 150 or len(q["image_url"] or "") > 500
        or len(q["sku"] or "") > 50,
        lambda q: seq.fold(q["sku"]),
    )
    assert got == want


def _kind(data_type):
    name = data_type.typeName()
    return {"string": "str", "boolean": "bool", "integer": "int", "long": "int", "decimal": "dec"}[name]
