"""Running totals of events at any instants, so that sums over many overlapping periods need each event once.

The sum over a period is the total up to its end less the total before its start.  Totals within a UTC day run over that
day's distinct instants, and those of whole days over one row per day; neither grows with the number of events that share
an instant or of periods that share a bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def totals_at(events: DataFrame, time: str, values: dict[str, Column], instants: DataFrame) -> DataFrame:
    """``at`` and, per value, ``<name>_until`` (events up to that instant) and ``<name>_before`` (earlier ones).

    ``instants`` has one column of timestamps, repeats allowed; nulls in it and events without a time are left out.
    """
    known = events.where(F.col(time).isNotNull()).select(F.col(time).alias("at"), *[F.coalesce(v, F.lit(0)).alias(n) for n, v in values.items()])
    asked = instants.toDF("at").where("at is not null").distinct()
    empty = [F.lit(0).cast(known.schema[n].dataType).alias(n) for n in values]
    both = known.withColumn("asked", F.lit(False)).unionByName(asked.select("at", *empty, F.lit(True).alias("asked")))
    moments = both.groupBy("at").agg(F.bool_or("asked").alias("asked"), *[F.sum(n).alias(n) for n in values]).withColumn("day", F.to_date("at"))
    days = moments.groupBy("day").agg(*[F.sum(n).alias(n) for n in values])
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("day", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_days") for n in values])
    in_day = Window.partitionBy("day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = moments.select("day", "at", "asked", *values, *[F.sum(n).over(in_day).alias(f"{n}_day") for n in values]).where("asked")
    until = {n: F.col(f"{n}_days") + F.col(f"{n}_day") for n in values}
    return running.join(carried, "day").select(
        "at", *[until[n].alias(f"{n}_until") for n in values], *[(until[n] - F.col(n)).alias(f"{n}_before") for n in values]
    )
