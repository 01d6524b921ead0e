"""Calendar arithmetic as built-in Spark expressions.

All helpers return ``Column`` expressions, so they stay inside whole-stage
codegen. Date keys are ``yyyyMMdd`` integers; ``OPEN_KEY`` marks a version
that is still valid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN_KEY = 99991231

# Hours in a year of 365.25 days, the unit of ages and years of service.
HOURS_PER_YEAR = 8766


def date_key(d: Column) -> Column:
    """``yyyyMMdd`` integer of a date or timestamp, computed arithmetically."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_of(day: dt.date) -> int:
    """``yyyyMMdd`` integer of a Python date."""
    return day.year * 10000 + day.month * 100 + day.day


def day_of(key: int) -> dt.date:
    """Python date of a ``yyyyMMdd`` integer."""
    return dt.date(key // 10000, key // 100 % 100, key % 100)


def key_year(k: Column) -> Column:
    return (k / 10000).cast("int")


def key_month(k: Column) -> Column:
    return ((k / 100).cast("int") % 100).cast("int")


def key_quarter(k: Column) -> Column:
    return ((key_month(k) + 2) / 3).cast("int")


def key_to_date(k: Column) -> Column:
    """Date of a ``yyyyMMdd`` key; null for values that are not a calendar day."""
    return F.try_to_date(k.cast("string"), "yyyyMMdd")


def week_of_year(d: Column) -> Column:
    """Week number where 1 January is in week 1 and weeks start on Sunday (1..54)."""
    first_weekday = F.dayofweek(F.trunc(d, "year"))
    return (F.floor((F.dayofyear(d) + first_weekday - 2) / 7) + 1).cast("int")


def weekday_number(d: Column) -> Column:
    """Day of week with Sunday = 1."""
    return F.dayofweek(d)


def month_name(d: Column) -> Column:
    """Full English month name."""
    return F.date_format(d, "MMMM")


def weekday_name(d: Column) -> Column:
    """Full English weekday name."""
    return F.date_format(d, "EEEE")


def hours_between(start: Column, end: Column) -> Column:
    """Hour boundaries crossed from ``start`` to ``end``; 10:59 to 11:01 is 1."""
    return F.datediff(F.to_date(end), F.to_date(start)) * 24 + F.hour(end) - F.hour(start)


def elapsed_years(hours: Column) -> Column:
    """Whole 365.25-day years in ``hours``, truncated toward zero."""
    # Spark's % keeps the sign of the dividend, so subtracting it truncates
    # toward zero: -8767 hours give -1, not -2.
    return ((hours - hours % HOURS_PER_YEAR) / HOURS_PER_YEAR).cast("int")


def previous_day_key(day: dt.date) -> int:
    """Closing key for versions replaced on ``day``: the real day before."""
    return key_of(day - dt.timedelta(days=1))


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def ntz(value: dt.datetime | dt.date) -> Column:
    """A timestamp-without-zone literal.

    Built from text, so it means the same wall-clock time whatever the time
    zones of the Python process and the Spark session.
    """
    if not isinstance(value, dt.datetime):
        value = midnight(value)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
