"""Calendar month helpers. Operators group by the month's start date and format it only for output."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return (F.year(date_col) * 12 + F.month(date_col)).cast("long")


def calendar_period(first_month: Column | str, month: Column | str) -> Column:
    """Count the calendar months from ``first_month`` to ``month``."""
    return month_index(month) - month_index(first_month)


def thirty_day_period(first_month: Column | str, month: Column | str) -> Column:
    """Count full 30-day periods between two month start dates. February and March can fall in the same period."""
    return F.floor(F.datediff(month, first_month) / 30)


def month_starts(end_date: date, num_months: int) -> list[date]:
    """Return the start dates of ``num_months`` consecutive months, ending with the month of ``end_date``."""
    starts = [end_date.replace(day=1)]
    while len(starts) < num_months:
        starts.insert(0, (starts[0] - timedelta(days=1)).replace(day=1))
    return starts
