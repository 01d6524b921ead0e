"""Laying two type-2 histories side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.dates import OPEN_KEY, key_to_date

_FIRST, _END = "0001-01-01", "9999-12-31"


def one_version_a_day(history: DataFrame, on: list[str], prefer: str) -> DataFrame:
    """For every value of ``on``, which version applies when: all days are covered, each once.

    A sweep over the days on which any version of the value starts or has ended:
    from each of them to the next, the same versions are valid, and the one with
    the smallest ``prefer`` applies. Returns ``on``, ``version`` (a struct of the
    history's columns, null while there is none), and its days ``since`` and
    ``until``, the latter excluded. Versions of one value meet in one task, so a
    value should have few, as names of members do.
    """
    versions = history.select(*on, F.struct(prefer, *[c for c in history.columns if c != prefer]).alias("version"), key_to_date(F.col("ValidFrom")).alias("_from"), F.date_add(key_to_date(F.col("ValidTo")), 1).alias("_to"))
    ends = F.explode(F.array(F.lit(_FIRST).cast("date"), "_from", "_to")).alias("since")
    turns = versions.select(*on, ends).distinct()
    at = [turns[c] == versions[c] for c in on] + [turns["since"] >= versions["_from"], turns["since"] < versions["_to"]]
    valid = turns.join(versions, at, "left").groupBy(*[turns[c] for c in on], "since").agg(F.min("version").alias("version"))
    order = Window.partitionBy(*on).orderBy("since")
    # The first day of all starts a period although nothing comes before it.
    new = F.row_number().over(order).eqNullSafe(1) | ~F.col("version").eqNullSafe(F.lag("version").over(order))
    changes = valid.withColumn("_new", new).where("_new").drop("_new")
    return changes.withColumn("until", F.coalesce(F.lead("since").over(order), F.date_add(F.lit(_END).cast("date"), 1)))


def align_histories(left: DataFrame, right: DataFrame, on: list[str], prefer: str) -> DataFrame:
    """Periods in which both a version of ``left`` and the version of ``right`` that applies to it stay the same.

    ``right`` applies where the columns ``on`` agree; see :func:`one_version_a_day`
    for days with several versions. Returns the columns of ``left`` with
    ``version``, ``PeriodFrom`` and ``PeriodTo``, both as day keys and included.
    Every day of every left version lies in exactly one period.
    """
    since, until = key_to_date(F.col("ValidFrom")), F.date_add(key_to_date(F.col("ValidTo")), 1)
    spans = one_version_a_day(right, on, prefer).withColumnsRenamed({c: f"_{c}" for c in on})
    met = [F.col(c) == F.col(f"_{c}") for c in on] + [F.col("since") < until, F.col("until") > since]
    key = lambda day: F.year(day) * 10000 + F.month(day) * 100 + F.day(day)
    start = F.greatest(since, F.col("since"))
    end = F.least(until, F.col("until"))
    open_end = F.when(end > F.lit(_END).cast("date"), F.lit(OPEN_KEY)).otherwise(key(F.date_sub(end, 1)))
    return left.join(spans, met, "left").select(*left.columns, "version", key(start).alias("PeriodFrom"), open_end.alias("PeriodTo"))
