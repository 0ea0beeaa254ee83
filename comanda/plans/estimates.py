"""Estimates: heavy-hitter products, ticket quantiles per day, demand forecast.

* Heavy hitters use a weighted Misra-Gries summary (Misra and Gries, 1982;
  mergeable as shown by Agarwal et al., 2012): each task keeps at most ``k``
  counters over its Arrow batches, the per-task summaries are merged with a
  grouped sum and one more reduction.  Counts are underestimated by at most
  ``2U/(k+1)`` for a total weight ``U``, whatever the number of products.
* Quantiles use logarithmic buckets with relative accuracy ``alpha``
  (the DDSketch scheme, Masson et al., 2019): a value's bucket is
  ``ceil(log_gamma(v))`` and the bucket's estimate is within ``alpha`` of any
  value in it.  Per day, bucket counts are a grouped count and the quantile
  bucket is found with a running count over that day's buckets only.
* The forecast is a same-weekday moving average over the last weeks of
  sales, a baseline suitable for restocking; it is checked on held-out weeks.
"""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comanda.functions.periods import ts_lit
from comanda.plans.common import Tables, is_true
from comanda.plans.reports import product_daily_sales
from comanda.session import materialize

# ---------------------------------------------------------------- heavy hitters


def _misra_gries(k: int):
    def summarize(batches):
        counts = pd.Series(dtype="int64")
        for pdf in batches:
            batch = pdf.groupby("key")["weight"].sum()
            counts = counts.add(batch, fill_value=0)
            if len(counts) > k:
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        yield pd.DataFrame({"key": counts.index.astype("int64"), "weight": counts.to_numpy().astype("int64")})

    return summarize


def heavy_hitters(items: DataFrame, key: str, weight: str, k: int = 4000) -> DataFrame:
    """Keys with a lower-bound estimate of their total (non-negative) weight.

    Each task summarises its rows in at most ``k`` counters; the summaries
    (``k`` rows per task) are summed per key and reduced once more.  The
    estimate of every key is below its true total by at most ``2U/(k+1)``.
    """
    rows = items.select(F.col(key).cast("long").alias("key"), F.col(weight).cast("long").alias("weight")).where(
        F.col("key").isNotNull() & (F.col("weight") > 0)
    )
    summaries = rows.mapInPandas(_misra_gries(k), "key long, weight long")
    merged = materialize(summaries.groupBy("key").agg(F.sum("weight").alias("weight")))
    cut_row = merged.orderBy(F.col("weight").desc()).limit(k + 1).agg(
        F.count(F.lit(1)).alias("n"), F.min("weight").alias("w")
    ).first()
    cut = cut_row["w"] if cut_row["n"] > k else 0
    return merged.where(F.col("weight") > F.lit(cut)).select("key", (F.col("weight") - F.lit(cut)).alias("estimate"))


def approx_top_products(lines: DataFrame, k: int = 4000, share: float = 0.0075) -> DataFrame:
    """Products whose estimated units exceed ``share`` of all units sold (non-cancelled lines).

    With ``k`` = 4000 the estimate is within 0.05% of all units, so every
    product with at least 1% of units is reported and none below 0.5%.
    Quantities below one (returns booked as negative lines) are estimated
    with a second summary and subtracted.  Without positive units in all
    there are no rows.
    """
    live = materialize(lines.where(F.col("status") != "cancelled").select("product_id", "quantity"))
    total = live.agg(F.sum("quantity")).first()[0] or 0
    sold = heavy_hitters(live, "product_id", "quantity", k)
    negative = heavy_hitters(live.select("product_id", (-F.col("quantity")).alias("q")), "product_id", "q", k)
    est = sold.join(negative.withColumnRenamed("estimate", "_neg"), "key", "left").select(
        F.col("key").alias("product_id"), (F.col("estimate") - F.coalesce("_neg", F.lit(0))).alias("est_units")
    )
    return est.where(F.lit(total > 0) & (F.col("est_units") >= F.lit(share * total))).select("product_id", F.col("est_units").cast("long"))


def approx_top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_products(Tables(spark, data_dir).lines)


# ---------------------------------------------------------------- quantiles


def daily_quantiles(
    values: DataFrame, day: str, value: str, quantiles: dict[str, tuple[int, int]], alpha: float = 0.005
) -> DataFrame:
    """Per day: the count and relative-accuracy estimates of the given quantiles.

    ``quantiles`` maps an output name to a fraction ``(num, den)``; the
    q-quantile is the value of rank ``ceil(q * n)``.  Positive values go to
    logarithmic buckets (estimate within ``alpha``); zero and negative values
    are kept exactly, to the cent.
    """
    gamma = (1 + alpha) / (1 - alpha)
    log_gamma = math.log(gamma)
    v = F.col(value).cast("double")
    positive = F.col(value) > 0
    bucket = F.struct(
        F.when(positive, F.lit(1)).otherwise(F.lit(0)).alias("kind"),
        F.when(positive, F.ceil(F.log(v) / F.lit(log_gamma))).otherwise(
            F.round(F.col(value) * 100).cast("long")
        ).alias("idx"),
    )
    counts = values.where(F.col(value).isNotNull()).groupBy(F.col(day).alias("day"), bucket.alias("b")).agg(
        F.count(F.lit(1)).alias("c")
    )
    w = Window.partitionBy("day").orderBy("b")
    ranked = counts.withColumn("cum", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "n", F.sum("c").over(Window.partitionBy("day"))
    )
    estimate = F.when(
        F.col("b.kind") == 1, F.lit(2.0) * F.pow(F.lit(gamma), F.col("b.idx")) / F.lit(gamma + 1)
    ).otherwise(F.col("b.idx") / F.lit(100.0))
    aggs = []
    for name, (num, den) in quantiles.items():
        rank = (F.col("n") * num + (den - 1)) / den
        target = F.floor(rank)
        aggs.append(F.min_by(estimate, F.when(F.col("cum") >= target, F.col("b"))).alias(name))
    return ranked.groupBy("day").agg(F.max("n").alias("n"), *aggs)


def ticket_quantiles_by_day(payments: DataFrame) -> DataFrame:
    """Exact count and approximate median and 90th-percentile ticket per day of completed payments."""
    done = payments.where((F.col("status") == "completed") & F.col("paid_at").isNotNull()).select(
        F.to_date("paid_at").alias("sale_date"), "amount_paid"
    )
    q = daily_quantiles(done, "sale_date", "amount_paid", {"p50": (1, 2), "p90": (9, 10)})
    return q.select(F.col("day").alias("sale_date"), F.col("n").alias("transactions"), "p50", "p90")


def ticket_quantiles_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticket_quantiles_by_day(Tables(spark, data_dir).payments)


# ---------------------------------------------------------------- forecast


def forecast_product_demand(
    lines: DataFrame, products: DataFrame, as_of=None, horizon: int = 7, weeks: int = 4
) -> DataFrame:
    """Forecast daily units per product for the ``horizon`` days after ``as_of``.

    Each forecast is the mean of the units sold on the same weekday over the
    last ``weeks`` weeks up to ``as_of`` (days without sales count as zero).
    ``as_of`` defaults to the last date with sales; without any sales there are
    no rows.  Every active product is listed, with zero where nothing sold.
    """
    daily = product_daily_sales(lines).select("product_id", "sale_date", "units")
    if as_of is None:
        as_of = daily.agg(F.max("sale_date")).first()[0]
        if as_of is None:
            return daily.sparkSession.createDataFrame([], "product_id long, forecast_date date, forecast_units double")
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)[:10])
    start = as_of - dt.timedelta(days=7 * weeks - 1)
    recent = daily.where(F.col("sale_date").between(F.lit(start), F.lit(as_of)))
    per_weekday = recent.groupBy("product_id", F.dayofweek("sale_date").alias("weekday")).agg(
        (F.sum("units") / F.lit(weeks)).alias("forecast_units")
    )
    days = F.array(*[F.lit(as_of + dt.timedelta(days=i)) for i in range(1, horizon + 1)])
    active = products.where(is_true("is_active")).select(F.col("id").alias("product_id"))
    plan = active.select("product_id", F.explode(days).alias("forecast_date")).withColumn(
        "weekday", F.dayofweek("forecast_date")
    )
    return plan.join(per_weekday, ["product_id", "weekday"], "left").select(
        "product_id", "forecast_date", F.coalesce("forecast_units", F.lit(0.0)).cast("double").alias("forecast_units")
    )


def recent_lines(t: Tables, days: int = 28) -> DataFrame:
    """The current order lines of the last ``days`` days with sales in them, found without reading older ones.

    Looks back from the newest line, further each time, until there is a sale.
    """
    bounds = t.raw("order_lines").agg(F.min(F.to_date("created_at")), F.max(F.to_date("created_at"))).first()
    if bounds[1] is None:
        return t.lines
    last, back = None, 1
    while last is None and back <= 2 * ((bounds[1] - bounds[0]).days + 1):
        since = F.col("created_at") >= ts_lit(bounds[1] - dt.timedelta(days=back - 1))
        last = t.current_where("order_lines", since & (F.col("status") != "cancelled")).agg(F.max(F.to_date("created_at"))).first()[0]
        back *= 2
    return t.current_where("order_lines", F.col("created_at") >= ts_lit((last or bounds[1]) - dt.timedelta(days=days - 1)))


def forecast_product_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return forecast_product_demand(recent_lines(t), t.products)


def days_of_cover(lines: DataFrame, products: DataFrame, as_of=None, days: int = 28) -> DataFrame:
    """Days of stock left per active tracked product at the recent daily sales rate.

    The rate is the units sold (non-cancelled lines) over the ``days`` days
    up to ``as_of`` (default: the last date with sales) divided by ``days``.
    ``days_of_cover`` is null when nothing sold in that window (no rate to
    run out at); stock at or below zero gives zero days.
    """
    daily = product_daily_sales(lines).select("product_id", "sale_date", "units")
    if as_of is None:
        as_of = daily.agg(F.max("sale_date")).first()[0]
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)[:10])
    start = as_of - dt.timedelta(days=days - 1)
    rate = (
        daily.where(F.col("sale_date").between(F.lit(start), F.lit(as_of)))
        .groupBy("product_id")
        .agg((F.sum("units") / F.lit(days)).alias("daily_units"))
    )
    tracked = products.where(F.col("is_active").eqNullSafe(F.lit(True)) & F.col("stock").isNotNull()).select(
        F.col("id").alias("product_id"), "name", "stock", "min_stock"
    )
    out = tracked.join(rate, "product_id", "left").withColumn("daily_units", F.coalesce("daily_units", F.lit(0.0)))
    cover = F.when(F.col("daily_units") > 0, F.greatest(F.col("stock"), F.lit(0)) / F.col("daily_units"))
    return out.select("product_id", "name", "stock", "min_stock", F.col("daily_units").cast("double"),
                      cover.cast("double").alias("days_of_cover"))


def days_of_cover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return days_of_cover(recent_lines(t), t.products)
