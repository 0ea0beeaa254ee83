"""A hand-worked restaurant day: reports, totals and request edge cases with known answers.

The rows are made up for the test: four products, four dining tables, six
orders, nine lines and four payments on 2024-01-10 (a Wednesday), reported
at 15:00 UTC for the period 'today'.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from comanda import schemas
from comanda.functions.periods import period_bounds
from comanda.plans import changes, listings, payments, reports

D = Decimal
AS_OF = "2024-01-10 15:00:00"


def ts(text):
    return dt.datetime.fromisoformat(text)


def frame(spark, schema, rows):
    """Rows given as dicts; columns not given are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


@pytest.fixture(scope="module")
def day(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = ts("2024-01-01 00:00:00")
    cats = frame(spark, schemas.CATEGORIES, [
        {"id": 1, "name": "mains", "color": "#111111", "created_at": base, "updated_at": base},
        {"id": 2, "name": "drinks", "color": "#222222", "created_at": base, "updated_at": base},
        {"id": 3, "name": "sweets", "color": "#333333", "created_at": base, "updated_at": base},
    ])
    products = frame(spark, schemas.PRODUCTS, [
        {"id": 1, "name": "Taco XL", "price": D("21.00"), "category_id": 1, "is_available": True, "is_active": True, "stock": 3},
        {"id": 2, "name": "Té Frío", "price": D("15.00"), "category_id": 2, "is_available": True, "is_active": True},
        {"id": 3, "name": "Wrap", "price": D("10.00"), "category_id": 1, "is_available": False, "is_active": True},
        {"id": 4, "name": "Soda", "price": D("10.00"), "category_id": 2, "is_available": None, "is_active": False},
    ]).withColumn("created_at", F.lit(base)).withColumn("updated_at", F.lit(base))
    tables = frame(spark, schemas.TABLES, [
        {"id": 1, "number": "1", "status": "occupied", "is_active": True},
        {"id": 2, "number": "2", "status": "occupied", "is_active": True},
        {"id": 3, "number": "10", "status": "available", "is_active": True},
        {"id": 4, "number": "T1", "status": "available", "is_active": False},
    ]).withColumn("created_at", F.lit(base)).withColumn("updated_at", F.lit(base))

    def order(i, table, status, sub, tax_, total, created, closed):
        c = ts(created)
        return {"id": i, "order_number": f"ORD-{i}", "table_id": table, "status": status, "type": "dine_in",
                "subtotal": D(sub), "tax_amount": D(tax_), "total": D(total), "opened_at": c, "created_at": c,
                "closed_at": ts(closed) if closed else None, "updated_at": c}

    order_rows = [
        order(1, 1, "paid", "57.00", "6.84", "63.84", "2024-01-10 12:00:50", "2024-01-10 12:45:10"),
        order(2, 1, "paid", "21.00", "2.52", "23.52", "2024-01-10 13:00:00", "2024-01-10 13:31:00"),
        order(3, 2, "cancelled", "30.00", "3.60", "33.60", "2024-01-10 13:10:00", "2024-01-10 13:15:00"),
        order(4, 2, "open", "15.00", "1.80", "16.80", "2024-01-10 14:00:00", "2024-01-10 14:20:00"),
        order(5, None, "paid", "10.00", "1.20", "11.20", "2024-01-10 23:50:00", "2024-01-11 00:00:00"),
        order(6, 2, "ready", "10.00", "1.20", "11.20", "2024-01-06 20:00:00", None),
    ]
    created = {o["id"]: o["created_at"] for o in order_rows}

    def line(i, o, p, name, price, qty, sub, status):
        return {"id": i, "order_id": o, "product_id": p, "product_name": name, "unit_price": D(price), "quantity": qty,
                "subtotal": D(sub), "status": status, "created_at": created[o], "updated_at": created[o]}

    line_rows = [
        line(1, 1, 1, "Taco", "21.00", 1, "21.00", "served"),
        line(2, 1, 1, "Taco", "21.00", 1, "21.00", "served"),
        line(3, 1, 2, "Té Frío", "15.00", 1, "15.00", "served"),
        line(4, 1, 3, "Wrap", "10.00", 5, "50.00", "cancelled"),
        line(5, 2, 1, "Taco XL", "21.00", 1, "21.00", "served"),
        line(6, 3, 3, "Wrap", "10.00", 3, "30.00", "pending"),
        line(7, 4, 2, "Té Frío", "15.00", 1, "15.00", "served"),
        line(8, 5, 4, "Soda", "10.00", 1, "10.00", "served"),
        line(9, 6, 4, "Soda", "10.00", 1, "10.00", "ready"),
    ]

    def pay(i, o, method, amount, change, tip, status, paid):
        p = ts(paid)
        return {"id": i, "order_id": o, "payment_number": f"PAY-{i}", "method": method, "amount_paid": D(amount),
                "change_given": D(change), "tip_amount": D(tip), "status": status, "paid_at": p,
                "created_at": p, "updated_at": p}

    pay_rows = [
        pay(1, 1, "cash", "70.00", "6.16", "5.00", "completed", "2024-01-10 12:45:10"),
        pay(2, 2, "mixed", "23.52", "0.00", "0.00", "completed", "2024-01-10 13:31:00"),
        pay(3, 4, "card", "16.80", "0.00", "0.00", "refunded", "2024-01-10 14:20:00"),
        pay(4, 5, "card", "11.20", "0.00", "1.00", "completed", "2024-01-11 00:00:00"),
    ]
    return {
        "categories": cats,
        "products": products,
        "tables": tables,
        "orders": frame(spark, schemas.ORDERS, order_rows),
        "lines": frame(spark, schemas.LINES, line_rows),
        "payments": frame(spark, schemas.PAYMENTS, pay_rows),
    }


def today():
    return period_bounds("today", AS_OF)


def tuples(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_sales_totals_count_the_payment_at_next_midnight(day):
    row = reports.sales_totals(day["payments"], *today()).first()
    assert (row.total_transactions, row.total_revenue, row.total_tips, row.avg_ticket) == (
        3, D("104.72"), D("6.00"), D("34.906667")
    )


def test_period_breakdowns(day):
    start, end = today()
    assert sorted(tuples(reports.orders_by_status(day["orders"], start, end), "status", "count")) == [
        ("cancelled", 1), ("open", 1), ("paid", 3)
    ]
    assert sorted(tuples(reports.payments_by_method(day["payments"], start, end), "method", "count", "total")) == [
        ("card", 1, D("11.20")), ("cash", 1, D("70.00")), ("mixed", 1, D("23.52"))
    ]
    assert sorted(tuples(reports.orders_by_hour(day["orders"], start, end), "hour", "count")) == [
        (12, 1), (13, 1), (14, 1), (23, 1)
    ]


def test_top_products_group_by_name_as_sold(day):
    got = tuples(reports.top_products(day["lines"], *today()), "product_id", "product_name", "total_sold",
                 "total_revenue", "order_count")
    assert got == [
        (3, "Wrap", 3, D("30.00"), 1),
        (1, "Taco", 2, D("42.00"), 2),
        (2, "Té Frío", 2, D("30.00"), 2),
        (1, "Taco XL", 1, D("21.00"), 1),
        (4, "Soda", 1, D("10.00"), 1),
    ]


def test_sales_by_category_counts_inactive_products(day):
    got = tuples(reports.sales_by_category(day["lines"], day["products"], day["categories"], *today()),
                 "category_name", "total_sold", "total_revenue")
    assert got == [("mains", 6, D("93.00")), ("drinks", 3, D("40.00"))]


def test_daily_sales_and_close(day):
    got = sorted(tuples(reports.daily_sales(day["payments"], AS_OF, 30), "sale_date", "transactions", "revenue", "avg_ticket"))
    assert got == [
        (dt.date(2024, 1, 10), 2, D("93.52"), D("46.760000")),
        (dt.date(2024, 1, 11), 1, D("11.20"), D("11.200000")),
    ]
    dates = day["payments"].sparkSession.createDataFrame([(dt.date(2024, 1, 10),), (dt.date(2024, 1, 9),)], "date date")
    close = {r.date: r for r in reports.day_close(day["payments"], dates).collect()}
    r = close[dt.date(2024, 1, 10)]
    assert (r.total_revenue, r.total_transactions, r.avg_ticket, r.cash_total, r.card_total, r.transfer_total) == (
        D("93.52"), 2, D("46.76"), D("70.00"), D("0.00"), D("0.00")
    )
    empty = close[dt.date(2024, 1, 9)]
    assert (empty.total_revenue, empty.total_transactions, empty.avg_ticket) == (D("0.00"), 0, D("0.00"))


def test_table_performance_truncates_minutes(day):
    got = sorted(tuples(reports.table_performance(day["tables"], day["orders"], *today()),
                        "id", "total_orders", "total_revenue", "avg_duration_minutes"))
    assert got == [(1, 2, D("87.36"), D("37.5000")), (2, 0, None, None), (3, 0, None, None)]


def test_floor_plan_sorts_numbers_as_text(day):
    got = tuples(listings.tables_with_current_order(day["tables"], day["orders"]), "number", "order_id")
    assert got == [("1", None), ("10", None), ("2", 4)]


def test_week_starts_on_sunday():
    for d in ("2024-01-10 09:00:00", "2024-01-07 00:00:00"):
        start, end = period_bounds("week", d)
        assert (start.date(), end.date()) == (dt.date(2024, 1, 7), dt.date(2024, 1, 14))


def _requests(spark, schema, rows):
    return frame(spark, schema, rows)


def test_pay_then_refund(spark, day):
    t0 = ts("2024-01-10 15:00:00")
    req = _requests(spark, schemas.PAYMENT_REQUESTS, [
        {"seq": 1, "ts": t0, "kind": "pay", "order_id": 6, "method": "cash", "amount_paid": D("11.19")},
        {"seq": 2, "ts": t0, "kind": "pay", "order_id": 6, "method": "cash", "amount_paid": D("20.00")},
        {"seq": 3, "ts": t0, "kind": "pay", "order_id": 6, "method": "cash", "amount_paid": D("5.00")},
        {"seq": 4, "ts": t0, "kind": "refund", "payment_id": 1},
        {"seq": 5, "ts": t0, "kind": "refund", "payment_id": 1},
    ])
    got = {r.seq: (r.outcome, r.change_given) for r in payments.settle_payments(req, day["orders"], day["payments"]).collect()}
    assert got == {1: ("insufficient_amount", None), 2: ("accepted", D("8.80")), 3: ("already_paid", None)}
    got = {r.seq: (r.outcome, r.order_status_after) for r in payments.refund_payments(req, day["payments"], day["orders"]).collect()}
    assert got == {4: ("accepted", "open"), 5: ("not_completed", None)}


def test_toggle_null_availability(spark, day):
    t0 = ts("2024-01-10 15:00:00")
    once = _requests(spark, schemas.PATCH_REQUESTS, [{"seq": 1, "ts": t0, "target": "product", "kind": "toggle_availability", "target_id": 4}])
    twice = once.unionByName(once.withColumn("seq", F.lit(2).cast("long")))
    assert changes.toggle_availability(day["products"], once)[0].where("id = 4").first().is_available is True
    assert changes.toggle_availability(day["products"], twice)[0].where("id = 4").first().is_available is False
