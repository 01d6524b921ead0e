"""Calendar dimension and the order-date key lookup."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions import dates


@dataclass(frozen=True)
class CalendarSpec:
    """Days from ``start`` through the same day ``years`` later, both included."""

    start: dt.date = dt.date(1996, 1, 1)
    years: int = 100

    @property
    def end(self) -> dt.date:
        try:
            return self.start.replace(year=self.start.year + self.years)
        except ValueError:  # 29 February into a common year ends on the 28th
            return self.start.replace(year=self.start.year + self.years, day=28)

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1


def calendar_dimension(spark: SparkSession, spec: CalendarSpec = CalendarSpec()) -> DataFrame:
    """One row per day with its ``yyyyMMdd`` key and calendar attributes.

    Generated from ``spark.range``: a projection with no shuffle. Weeks start
    on Sunday with 1 January in week 1, and weekdays count Sunday as 1.
    """
    partitions = max(1, min(spec.days // 100_000 + 1, 64))
    d = F.date_add(F.lit(spec.start), F.col("id").cast("int"))
    return (
        spark.range(0, spec.days, 1, partitions)
        .select(d.alias("_d"))
        .select(
            dates.date_key(F.col("_d")).alias("D_ID"),
            F.col("_d").cast("timestamp_ntz").alias("Date"),
            F.dayofmonth("_d").alias("Day"),
            F.month("_d").alias("Month"),
            dates.month_name(F.col("_d")).alias("MonthName"),
            dates.week_of_year(F.col("_d")).alias("Week"),
            F.quarter("_d").alias("Quarter"),
            F.year("_d").alias("Year"),
            dates.weekday_number(F.col("_d")).alias("DayofWeek"),
            dates.weekday_name(F.col("_d")).alias("WeekDayName"),
        )
    )


def calendar_key(ts: Column, spec: CalendarSpec = CalendarSpec()) -> Column:
    """``D_ID`` of the calendar row whose midnight ``Date`` equals ``ts``.

    The calendar is a gap-free run of midnights from ``spec.start`` to
    ``spec.end``, so an exact match exists exactly when ``ts`` is a midnight in
    that range, and its key is the date key of ``ts``. That makes the lookup a
    projection instead of a join. A time of day or a day outside the calendar
    gives null.
    """
    on_midnight = ts == F.to_date(ts).cast("timestamp_ntz")
    in_range = F.to_date(ts).between(F.lit(spec.start), F.lit(spec.end))
    return F.when(on_midnight & in_range, dates.date_key(ts))
