"""Calendar fields of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_text(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")


def month_text(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM")


def iso_week(d: Column) -> Column:
    """ISO 8601 week number, 1 to 53."""
    return F.weekofyear(d)


def iso_year(d: Column) -> Column:
    """ISO 8601 week-based year: 2025-12-29 belongs to 2026, 2027-01-01 to 2026."""
    return F.extract(F.lit("YEAROFWEEK"), d).cast("int")


def iso_weekday(d: Column) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return ((F.dayofweek(d) + 5) % 7 + 1).cast("int")


def month_name(d: Column) -> Column:
    """Full English month name, e.g. 'January'."""
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    """Full English weekday name, e.g. 'Monday'."""
    return F.date_format(d, "EEEE")


def calendar_columns(d: Column) -> list[Column]:
    """The columns of a calendar row for date ``d``: calendar year, month, day and quarter,
    ISO week, full month and weekday names."""
    return [
        d.alias("date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        iso_week(d).alias("week"),
        F.dayofmonth(d).alias("day"),
        day_name(d).alias("day_name"),
        F.quarter(d).alias("quarter"),
    ]
