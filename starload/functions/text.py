"""Text helpers for names and change detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column, last: Column) -> Column:
    """``first + ' ' + last`` with a null part taken as empty; the space stays."""
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))


def comparable(text: Column) -> Column:
    """Form of ``text`` under which letter case and trailing spaces do not count."""
    return F.lower(F.rtrim(text))


def stored_length(text: Column) -> Column:
    """Length in Unicode code points after trailing spaces; leading spaces count."""
    return F.char_length(F.rtrim(text))
