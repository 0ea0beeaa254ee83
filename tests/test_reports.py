"""Reports against their DuckDB reference SQL on generated and irregular data."""

from __future__ import annotations

import pytest

from comanda.plans import reports
from helpers import data_dir

REPORTS = {
    "sales_by_category": reports.sales_by_category_job,
    "sales_totals": reports.sales_totals_job,
    "orders_by_status": reports.orders_by_status_job,
    "payments_by_method": reports.payments_by_method_job,
    "orders_by_hour": reports.orders_by_hour_job,
    "orders_by_weekday_hour": reports.orders_by_weekday_hour_job,
    "top_products": reports.top_products_job,
    "daily_sales": reports.daily_sales_job,
    "daily_history": reports.daily_history_job,
    "daily_close": reports.daily_close_job,
    "refunds_by_day": reports.refunds_by_day_job,
    "table_performance": reports.table_performance_job,
    "monthly_sales_by_category": reports.monthly_sales_by_category_job,
    "product_daily_sales": reports.product_daily_sales_job,
    "cancellation_rate_by_product": reports.cancellation_rate_by_product_job,
    "product_margin": reports.product_margin_job,
    "stale_open_orders": reports.stale_open_orders_job,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_filtered_current_rows_equal_filter_after_collapse(spark, folder):
    from pyspark.sql import functions as F

    from comanda.functions.periods import between
    from comanda.operators.latest import latest_rows, latest_rows_where
    from comanda.sources.tables import read_raw
    from helpers import rows_of

    for name, cond in (
        ("pos_payments", (F.col("status") == "completed") & between("paid_at", "2024-03-01", "2024-03-02")),
        ("pos_orders", F.col("status").isin("open", "ready")),
        ("order_lines", between("created_at", "2023-06-01", "2023-07-01")),
    ):
        raw = read_raw(spark, data_dir(folder), name)
        assert rows_of(latest_rows_where(raw, cond)) == rows_of(latest_rows(raw).where(cond))


@pytest.mark.parametrize("period", ["today", "week", "month", "year"])
def test_summary_report_parts_match_the_single_reports(spark, period):
    from comanda.functions.periods import period_bounds
    from helpers import rows_of

    path = data_dir("odd")
    as_of = "2024-03-15 12:00:00"
    row = reports.summary_report_job(spark, path, period, as_of).collect()
    assert len(row) == 1
    start, end = period_bounds(period, as_of)
    assert rows_of(spark.createDataFrame([row[0].sales])) == rows_of(reports.sales_totals_job(spark, path, start, end))
    assert sorted((tuple(x) for x in row[0].orders_by_status), key=repr) == sorted(
        (tuple(x) for x in reports.orders_by_status_job(spark, path, start, end).collect()), key=repr
    )
    hours = [x.hour for x in row[0].orders_by_hour]
    assert hours == sorted(hours)


def test_menu_engineering_against_a_direct_computation(spark):
    import datetime as dt
    from decimal import ROUND_HALF_UP, Decimal

    from pyspark.sql import functions as F

    from comanda.plans.common import Tables

    t = Tables(spark, data_dir("odd"))
    got = {r.product_id: r for r in reports.menu_engineering(t.lines, t.products).collect()}
    lo, hi = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
    sums = {}
    for r in t.lines.where("status <> 'cancelled'").select("product_id", "quantity", "subtotal", "created_at").collect():
        if lo <= r.created_at <= hi:
            u, v = sums.get(r.product_id, (0, Decimal(0)))
            sums[r.product_id] = (u + r.quantity, v + r.subtotal)
    products = {p.id: p for p in t.products.collect()}
    items = {p: s for p, s in sums.items() if p in products and s[0] > 0}
    margin = {}
    for p, (u, v) in items.items():
        cost = products[p].cost
        margin[p] = None if cost is None else (v / u - cost).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    assert set(got) == set(items)
    for p, (u, v) in items.items():
        cat = products[p].category_id
        peers = [q for q in items if products[q].category_id == cat]
        cat_units = sum(items[q][0] for q in peers)
        known = [q for q in peers if margin[q] is not None]
        cat_margin = sum(float(margin[q]) * items[q][0] for q in known) / sum(items[q][0] for q in known) if known else None
        popular = u / cat_units >= 0.7 / len(peers)
        if margin[p] is None:
            want = None
        else:
            profitable = float(margin[p]) >= cat_margin - 1e-9
            want = {(True, True): "star", (True, False): "plowhorse", (False, True): "puzzle", (False, False): "dog"}[(popular, profitable)]
        assert got[p].menu_class == want, p
        assert got[p].units == u and got[p].unit_margin == margin[p]


PERIOD_REPORTS = (
    "sales_by_category", "sales_totals", "orders_by_status", "payments_by_method", "orders_by_hour",
    "orders_by_weekday_hour", "top_products", "table_performance", "product_margin",
)


@pytest.mark.parametrize("name", PERIOD_REPORTS)
def test_period_reaches_the_scan(spark, name):
    """One day's report reads in full only the rows of that day."""
    report = REPORTS[name](spark, data_dir("sf0.01"), start="2024-06-15 00:00:00", end="2024-06-16 00:00:00")
    plan = report._jdf.queryExecution().executedPlan().toString()
    day = "paid_at" if name in ("sales_totals", "payments_by_method") else "created_at"
    scans = [line for line in plan.splitlines() if "FileScan" in line and day in line]
    assert scans and all(f"GreaterThanOrEqual({day}," in line for line in scans)
