"""Calendar attributes and month arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    date_format,
    dayofmonth,
    expr,
    lit,
    lpad,
    quarter,
)


def calendar_columns(date_col: str) -> dict[str, Column]:
    """Return the time dimension attributes for a date. ``month`` is the full English name."""
    return {
        "day": dayofmonth(date_col),
        "month": date_format(date_col, "MMMM"),
        "year": F.year(date_col),
        "number_month": F.month(date_col),
        "quarter": quarter(date_col),
    }


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index, so that months can be subtracted."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month with the given :func:`month_index`."""
    return add_months(expr("DATE '0001-01-01'"), index - 12)


def month_label(year: Column, month: Column) -> Column:
    """Format a year and month as ``2024-03``. The result is null if either is null."""
    return concat(year.cast("string"), lit("-"), lpad(month.cast("string"), 2, "0"))


def wall_clock_micros(timestamp_col: str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to microseconds since 1970-01-01, independent of the session time zone."""
    seconds_sql = (
        f"CAST({timestamp_col} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS decimal(18,6))"
    )
    return expr(f"bigint({seconds_sql} * 1000000)")
