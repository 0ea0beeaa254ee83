"""Report periods and time parameters.

Report parameters are scalars, so their bounds are computed once on the
driver and enter the plan as literals; Catalyst folds them and pushes the
range filter down to the Parquet scan.  All instants are UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def to_instant(value: str | dt.datetime | dt.date) -> dt.datetime:
    """A UTC-aware datetime from a string, a naive datetime (taken as UTC) or a date."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
    return dt.datetime(value.year, value.month, value.day, tzinfo=UTC)


def to_day(value: str | dt.datetime | dt.date) -> dt.date:
    if isinstance(value, str):
        return dt.date.fromisoformat(value.strip()[:10])
    if isinstance(value, dt.datetime):
        return to_instant(value).date()
    return value


def ts_lit(value: str | dt.datetime | dt.date) -> Column:
    """A timestamp literal for a UTC instant, independent of the session time zone."""
    return F.lit(to_instant(value).strftime("%Y-%m-%d %H:%M:%S.%fZ")).cast("timestamp")


def _add_months(day: dt.date, months: int) -> dt.date:
    total = day.year * 12 + (day.month - 1) + months
    return dt.date(total // 12, total % 12 + 1, 1)


def period_bounds(
    period: str = "today",
    as_of: str | dt.datetime = "2024-06-15 12:00:00",
    start_date: str | dt.date | None = None,
    end_date: str | dt.date | None = None,
) -> tuple[dt.datetime, dt.datetime]:
    """Bounds of a named report period, both meant to be included.

    ``today``, ``week`` (starting on Sunday), ``month`` and ``year`` start at
    midnight of the UTC date of ``as_of`` (or of its Sunday, first of month,
    1 January) and end at midnight one day, 7 days, one month or one year
    later.  Any other name means today.  Explicit dates given together
    override: from ``start_date`` 00:00 to the day after ``end_date`` 00:00.
    """
    if start_date not in (None, "") and end_date not in (None, ""):
        start = to_instant(to_day(start_date))
        end = to_instant(to_day(end_date) + dt.timedelta(days=1))
        return start, end
    day = to_instant(as_of).date()
    if period == "week":
        first = day - dt.timedelta(days=(day.weekday() + 1) % 7)
        last = first + dt.timedelta(days=7)
    elif period == "month":
        first = day.replace(day=1)
        last = _add_months(first, 1)
    elif period == "year":
        first = dt.date(day.year, 1, 1)
        last = dt.date(day.year + 1, 1, 1)
    else:
        first = day
        last = day + dt.timedelta(days=1)
    return to_instant(first), to_instant(last)


def between(col: str | Column, start, end) -> Column:
    """``start <= col <= end`` on instants; a null never matches."""
    c = F.col(col) if isinstance(col, str) else col
    return c.between(ts_lit(start), ts_lit(end))
