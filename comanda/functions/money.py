"""Exact decimal money arithmetic.

Money stays decimal end to end; rounding is half away from zero, which is
what Spark's ``round`` does on decimals.  Means are computed from an exact
sum and count with integral division, so they never round twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def rate_lit(rate: str | Decimal | float) -> Column:
    """A tax rate as an exact decimal literal (``0.12`` -> ``decimal(3,2)``)."""
    text = format(Decimal(str(rate)), "f")
    scale = len(text.split(".")[1]) if "." in text else 0
    return F.lit(text).cast(f"decimal({max(len(text.replace('-', '').replace('.', '')), scale + 1)},{scale})")


def tax(subtotal: Column, rate: str | Decimal | float) -> Column:
    """``round(subtotal * rate, 2)``, half away from zero, as ``decimal(20,2)``."""
    return F.round(subtotal * rate_lit(rate), 2).cast("decimal(20,2)")


def mean_half_up(total: str, count: str, src_scale: int, scale: int, precision: int) -> Column:
    """``total / count`` rounded half away from zero to ``scale`` decimals.

    ``total`` and ``count`` name columns: an exact sum with ``src_scale``
    decimals and a row count.  The quotient is formed in integers,
    ``(2 * |total| * 10^k + count) div (2 * count)``, so the result is exact
    at any count.  Null when the count is zero or the total is null.
    """
    shift = 10 ** (scale - src_scale)
    scaled = f"abs(cast({total} * {10 ** src_scale} as decimal(38,0)))"
    quotient = f"(({scaled} * {2 * shift} + {count}) div (2 * {count}))"
    result = (
        f"case when {count} > 0 and {total} is not null then "
        f"cast(case when {total} < 0 then -{quotient} else {quotient} end as decimal(38,0)) * "
        f"cast('1e-{scale}' as decimal({scale + 1},{scale})) end"
    )
    return F.expr(result).cast(f"decimal({precision},{scale})")
