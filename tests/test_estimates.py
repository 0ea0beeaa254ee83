"""Estimates within their stated error against exact answers, and a held-out forecast check."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from comanda.plans import estimates
from comanda.plans.common import Tables
from helpers import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_meet_their_bounds(spark, folder):
    lines = Tables(spark, data_dir(folder)).lines
    live = lines.where(F.col("status") != "cancelled")
    exact = {r.product_id: r.u for r in live.groupBy("product_id").agg(F.sum("quantity").alias("u")).collect()}
    total = sum(exact.values())
    got = {r.product_id: r.est_units for r in estimates.approx_top_products(lines).collect()}
    for p, u in exact.items():
        if u >= 0.01 * total:
            assert p in got
    for p, est in got.items():
        assert exact[p] >= 0.005 * total
        assert abs(est - exact[p]) <= 0.001 * total


def test_heavy_hitters_with_tiny_summaries_stay_within_bound(spark):
    # Made-up skewed weights: a few heavy keys among many light ones.
    rows = [(i % 500 if i % 3 else i % 4, 1 + (i % 7)) for i in range(20000)]
    df = spark.createDataFrame(rows, "key long, w long").repartition(6)
    exact = {}
    for key, w in rows:
        exact[key] = exact.get(key, 0) + w
    total = sum(exact.values())
    k = 50
    got = {r.key: r.estimate for r in estimates.heavy_hitters(df, "key", "w", k).collect()}
    for key, est in got.items():
        assert 0 <= exact[key] - est <= 2 * total / (k + 1)
    for key, u in exact.items():
        if u > 2 * total / (k + 1):
            assert key in got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_two_percent(spark, folder):
    payments = Tables(spark, data_dir(folder)).payments
    done = payments.where((F.col("status") == "completed") & F.col("paid_at").isNotNull())
    per_day = {}
    for r in done.select(F.to_date("paid_at").alias("d"), "amount_paid").collect():
        per_day.setdefault(r.d, []).append(float(r.amount_paid))
    got = {r.sale_date: r for r in estimates.ticket_quantiles_by_day(payments).collect()}
    assert set(got) == set(per_day)
    for d, values in per_day.items():
        values.sort()
        n = len(values)
        assert got[d].transactions == n
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            exact = values[math.ceil(round(q * n, 9)) - 1]
            assert abs(getattr(got[d], name) - exact) <= 0.02 * abs(exact) + 1e-9


def test_forecast_beats_the_zero_baseline_on_a_held_out_week(spark):
    """Daily squared error and the error on each product's week total, the amount to restock."""
    t = Tables(spark, data_dir("sf0.01"))
    live = t.lines.where(F.col("status") != "cancelled")
    cutoff = dt.date(2024, 10, 31)
    past = t.lines.where(F.to_date("created_at") <= F.lit(cutoff))
    fc = estimates.forecast_product_demand(past, t.products, as_of=cutoff, horizon=7, weeks=8)
    actual = live.where(F.to_date("created_at").between(F.lit(cutoff + dt.timedelta(1)), F.lit(cutoff + dt.timedelta(7))))
    actual = actual.groupBy("product_id", F.to_date("created_at").alias("forecast_date")).agg(F.sum("quantity").alias("units"))
    joined = fc.join(actual, ["product_id", "forecast_date"], "left").fillna(0, ["units"])
    row = joined.agg(
        F.avg((F.col("forecast_units") - F.col("units")) ** 2).alias("mse"),
        F.avg(F.col("units") ** 2).alias("zero_mse"),
    ).first()
    assert row.mse < row.zero_mse
    weekly = joined.groupBy("product_id").agg(F.sum("forecast_units").alias("f"), F.sum("units").alias("u"))
    row = weekly.agg(F.avg(F.abs(F.col("f") - F.col("u"))).alias("mae"), F.avg(F.abs("u")).alias("zero_mae")).first()
    assert row.mae < row.zero_mae


def test_forecast_lists_every_active_product(spark):
    t = Tables(spark, data_dir("sf0.01"))
    got = estimates.forecast_product_demand(t.lines, t.products).groupBy("product_id").count().collect()
    assert {r.product_id: r["count"] for r in got} == {p.id: 7 for p in t.products.where("is_active").collect()}
    assert not estimates.forecast_product_demand(t.lines.where("false"), t.products).collect()


def test_days_of_cover_against_a_direct_count(spark):
    t = Tables(spark, data_dir("odd"))
    got = {r.product_id: r for r in estimates.days_of_cover(t.lines, t.products, as_of="2024-12-31").collect()}
    start = dt.date(2024, 12, 4)
    sold = {}
    for r in t.lines.where("status <> 'cancelled'").select("product_id", F.to_date("created_at").alias("d"), "quantity").collect():
        if start <= r.d <= dt.date(2024, 12, 31):
            sold[r.product_id] = sold.get(r.product_id, 0) + r.quantity
    for p in t.products.where("is_active and stock is not null").collect():
        rate = sold.get(p.id, 0) / 28
        want = None if rate <= 0 else max(p.stock, 0) / rate
        assert got[p.id].days_of_cover == pytest.approx(want) if want is not None else got[p.id].days_of_cover is None
    assert all(r.product_id in {p.id for p in t.products.where("is_active and stock is not null").collect()} for r in got.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_days_of_cover_matches_reference_sql(spark, folder):
    from comanda.plans.common import reference_sql
    from helpers import assert_same

    path = data_dir(folder)
    assert_same(estimates.days_of_cover_job(spark, path), path, reference_sql("days_of_cover"))
