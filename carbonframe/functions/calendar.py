"""UTC calendar helpers. Sessions run in UTC (see ``carbonframe.session``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default reference time of the shipped data: one hour after the newest reading.
DEFAULT_AS_OF = dt.datetime(2026, 6, 14, 18, 0, 0)


def ts_lit(value: dt.datetime | str) -> Column:
    """A timestamp literal interpreted in UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.to_timestamp(F.lit(value.strftime("%Y-%m-%d %H:%M:%S")))


def date_lit(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.to_date(F.lit(value.isoformat()))


def as_date(value: dt.date | dt.datetime | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, str):
        return dt.datetime.fromisoformat(value).date()
    return value


def within_days(rows: DataFrame, ts_col: str, start: dt.date | str | None, end: dt.date | str | None) -> DataFrame:
    """Rows from ``start`` to the end of day ``end``; None leaves that side open.

    The bounds are literals on the bare column, so they reach the scan.
    """
    if start is not None:
        rows = rows.where(F.col(ts_col) >= ts_lit(as_date(start).isoformat()))
    if end is not None:
        rows = rows.where(F.col(ts_col) < ts_lit((as_date(end) + dt.timedelta(days=1)).isoformat()))
    return rows


def month_start(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp or date."""
    return F.trunc(F.to_date(ts), "month")


def period_start(ts: Column, grain: str) -> Column:
    grains = {"month": "month", "quarter": "quarter", "year": "year"}
    if grain not in grains:
        raise ValueError(f"grain must be month, quarter or year, not {grain!r}")
    return F.trunc(F.to_date(ts), grains[grain])


def month_index(month: Column) -> Column:
    """Months since year 0, so that range frames can step by calendar months."""
    return F.year(month) * 12 + F.month(month) - 1


def days_in_month(month: Column) -> Column:
    return F.dayofmonth(F.last_day(month))


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in hours as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 3.6e9
