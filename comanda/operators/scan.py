"""Ordered scans that do not gather a key into one task.

A window ``partitionBy(key).orderBy(seq)`` sorts every row of a key in a
single task, and a window without ``partitionBy`` sorts the whole table in
one task.  Both break when one key (or the whole log) is large.  These scans
split the order column into fixed ranges ("blocks"): each (key, block) is
scanned by its own window, each block is summarised by an aggregate, and the
block summaries of a key -- one row per block -- are scanned
to get what every block starts from.  The result is joined back on
(key, block).

Block boundaries are approximate quantiles of the order column, fixed when
the scan is planned, so blocks hold about equal numbers of rows however the
values are spread, and a recomputed task after an executor loss sees the
same blocks.  The order column must be unique within a key.

The number of blocks follows the number of rows.  Where all rows fit one block there is nothing
to carry, and the summaries and the join are left out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_block"


@dataclass(frozen=True)
class Blocks:
    splits: tuple[float, ...]

    @property
    def single(self) -> bool:
        return not self.splits

    def scaled(self, factor: int) -> "Blocks":
        """The same blocks for an order column multiplied by ``factor``."""
        return Blocks(tuple(s * factor for s in self.splits))


def plan_blocks(df: DataFrame, order: str, rows_per_block: int = 1_000_000) -> Blocks:
    """Ranges of ``order`` holding about ``rows_per_block`` rows each, from a count and approximate quantiles."""
    n = df.select(order).where(F.col(order).isNotNull()).count()
    blocks = max(1, -(-n // rows_per_block))
    probabilities = [i / blocks for i in range(1, blocks)]
    cuts = df.approxQuantile(order, probabilities, 1.0 / (4 * blocks)) if probabilities else []
    return Blocks(tuple(sorted(set(float(c) for c in cuts))))


def with_block(df: DataFrame, order: str, blocks: Blocks) -> DataFrame:
    """The block number of each row: how many boundaries lie at or below its order value."""
    splits = [float("-inf"), *blocks.splits, float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="_block_of", outputCol=BLOCK, handleInvalid="keep")
    staged = bucketizer.transform(df.withColumn("_block_of", F.col(order).cast("double")))
    return staged.withColumn(BLOCK, F.col(BLOCK).cast("long")).drop("_block_of")


def running_sums(
    df: DataFrame,
    keys: list[str],
    order: str,
    values: dict[str, Column],
    blocks: Blocks | None = None,
    how: str = "sum",
) -> DataFrame:
    """Add, per key and in ``order``, the inclusive running aggregate of each value.

    ``values`` maps output column names to expressions.  With ``how="sum"``
    nulls count as zero; with ``how="min"`` nulls are skipped and the running
    minimum is null until the first non-null value.
    """
    agg = {"sum": F.sum, "min": F.min}[how]
    blocks = blocks or plan_blocks(df, order)
    if blocks.single:
        w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        out = df
        for name, expr in values.items():
            out = out.withColumn(name, agg(F.coalesce(expr, F.lit(0)) if how == "sum" else expr).over(w))
        return out
    staged = with_block(df, order, blocks)
    for name, expr in values.items():
        staged = staged.withColumn(f"_v_{name}", F.coalesce(expr, F.lit(0)) if how == "sum" else expr)
    inner = Window.partitionBy(*keys, BLOCK).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    for name in values:
        staged = staged.withColumn(f"_in_{name}", agg(f"_v_{name}").over(inner))
    totals = staged.groupBy(*keys, BLOCK).agg(*[agg(f"_v_{n}").alias(f"_t_{n}") for n in values])
    before = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = [agg(f"_t_{n}").over(before) for n in values]
    if how == "sum":
        carried = [F.coalesce(c, F.lit(0)) for c in carried]
    offsets = totals.select(*keys, BLOCK, *[c.alias(f"_o_{n}") for c, n in zip(carried, values)])
    joined = staged.join(offsets, [*keys, BLOCK], "left") if keys else staged.join(F.broadcast(offsets), BLOCK, "left")
    for name in values:
        if how == "sum":
            joined = joined.withColumn(name, F.col(f"_in_{name}") + F.col(f"_o_{name}"))
        else:
            joined = joined.withColumn(name, F.least(F.col(f"_in_{name}"), F.col(f"_o_{name}")))
    helper = [c for c in joined.columns if c.startswith(("_v_", "_in_", "_o_"))] + [BLOCK]
    return joined.drop(*helper)


def gapless_rank(df: DataFrame, order: str, name: str = "rank", blocks: Blocks | None = None) -> DataFrame:
    """Number the rows 1..n by ``order`` (unique) across the whole frame, without gaps.

    The offsets of the blocks are broadcast: one row for about a million of the frame's.
    """
    return running_sums(df, [], order, {name: F.lit(1).cast("long")}, blocks)


def running_last(
    df: DataFrame,
    keys: list[str],
    order: str,
    value: str,
    name: str,
    inclusive: bool = True,
    blocks: Blocks | None = None,
) -> DataFrame:
    """Add, per key in ``order``, the last non-null ``value`` up to each row.

    With ``inclusive=False`` the row's own value is left out (the value just
    before the row).
    """
    blocks = blocks or plan_blocks(df, order)
    end = 0 if inclusive else -1
    if blocks.single:
        w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, end)
        return df.withColumn(name, F.last(value, ignorenulls=True).over(w))
    staged = with_block(df, order, blocks)
    inner = Window.partitionBy(*keys, BLOCK).orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    staged = staged.withColumn("_in_last", F.last(value, ignorenulls=True).over(inner))
    summary = (
        staged.where(F.col(value).isNotNull())
        .groupBy(*keys, BLOCK)
        .agg(F.max_by(value, order).alias("_block_last"))
    )
    before = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    # Every block present needs what earlier blocks carried, even one without a value.
    per_block = staged.select(*keys, BLOCK).distinct().join(summary, [*keys, BLOCK], "left")
    carry = per_block.select(*keys, BLOCK, F.last("_block_last", ignorenulls=True).over(before).alias("_carry"))
    joined = staged.join(carry, [*keys, BLOCK], "left")
    return joined.withColumn(name, F.coalesce("_in_last", "_carry")).drop("_in_last", "_carry", BLOCK)
