"""Calendar arithmetic on date columns. Weeks start on Monday."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    expr,
    greatest,
    least,
    lit,
    month,
    sequence,
    trunc,
    when,
    year,
)

from marginloom.functions.columns import ColumnOrName, column
from marginloom.settings import Period

GRAINS = ("day", "week", "month", "year")

_DAYS_PER_GRAIN = {"day": 1, "week": 7}
_MONTHS_PER_GRAIN = {"month": 1, "quarter": 3, "year": 12}


def period_start(date_col: ColumnOrName, grain: str) -> Column:
    """Truncate a date to the start of its day, week, month, quarter or year."""
    if grain not in _DAYS_PER_GRAIN | _MONTHS_PER_GRAIN:
        raise ValueError(f"unknown grain {grain!r}")
    return column(date_col) if grain == "day" else trunc(date_col, grain)


def month_start(date_col: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return period_start(date_col, "month")


def week_start(date_col: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return period_start(date_col, "week")


def add_periods(start: ColumnOrName, grain: str, periods: int) -> Column:
    """Shift a period start date by the given number of periods."""
    if grain in _DAYS_PER_GRAIN:
        return date_add(start, _DAYS_PER_GRAIN[grain] * periods)
    return add_months(start, _MONTHS_PER_GRAIN[grain] * periods)


def period_starts(start: ColumnOrName, end: ColumnOrName, grain: str) -> Column:
    """Return an array of period start dates from `start` through `end`; null if the range is empty."""
    step = (
        f"{_DAYS_PER_GRAIN[grain]} days"
        if grain in _DAYS_PER_GRAIN
        else f"{_MONTHS_PER_GRAIN[grain]} months"
    )
    return when(
        column(start) <= column(end), sequence(start, end, expr(f"interval {step}"))
    )


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in calendar months. For example, 31 January to 1 February is 1."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def span(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of dates or integers from `start` through `end`; null if the range is empty."""
    return when(column(start) <= column(end), sequence(start, end))


def days_within(start: ColumnOrName, end: ColumnOrName, period: Period) -> Column:
    """Return the dates from `start` through `end`, clipped to `period`. A null `end` is open-ended."""
    return span(greatest(start, lit(period.start)), least(end, lit(period.end)))


def in_year_range(date_col: ColumnOrName, start_year: int, end_year: int) -> Column:
    """Check whether a date is in the inclusive year range. Uses date bounds for Parquet predicate pushdown."""
    return column(date_col).between(date(start_year, 1, 1), date(end_year, 12, 31))
