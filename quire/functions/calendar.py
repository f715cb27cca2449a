"""Calendar parts of a date, as the date dimension and the summaries key them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """The true YYYYMMDD integer of a date, so that no two dates share a key."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_week(d: Column) -> Column:
    """ISO-8601 week number, 1 to 53."""
    return F.weekofyear(d).cast("int")


def iso_weekday(d: Column) -> Column:
    """ISO weekday, Monday 1 to Sunday 7 (``dayofweek`` would give Monday 2)."""
    return (F.weekday(d) + 1).cast("int")


def to_text(d: Column) -> Column:
    """A date as ``YYYY-MM-DD`` text."""
    return F.date_format(d, "yyyy-MM-dd")


def cents(c: Column, precision: int = 14) -> Column:
    """Round money to cents, halves away from zero, as a NUMERIC(p, 2) column stores it."""
    return c.cast(f"decimal({precision},2)")
