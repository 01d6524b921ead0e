"""Integrity checks that return the violating rows.

Parquet tables accept nulls in declared NOT NULL columns and have no CHECK or
key constraints, so each warehouse constraint is a query over the data. A
correct warehouse makes every check return no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.text import stored_length


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first check whose condition holds, or null."""
    reason = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return reason


def missing_columns(cols: list[str]) -> Column:
    """Comma-joined names of the null columns among ``cols``, null when none."""
    names = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
    return F.when(F.size(names) > 0, F.concat_ws(",", names))


def check_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with a null in any of ``cols``, with the null column names."""
    return df.withColumn("missing", missing_columns(cols)).where(F.col("missing").isNotNull())


def check_positive(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where any of ``cols`` is zero or negative; a null passes."""
    failed = reduce(lambda a, b: a | b, [F.coalesce(F.col(c) <= 0, F.lit(False)) for c in cols])
    return df.where(failed)


def check_foreign_keys(facts: DataFrame, fact_key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Fact rows whose non-null ``fact_key`` matches no ``dim_key`` of ``dim``."""
    keys = dim.select(F.col(dim_key).alias(fact_key)).distinct()
    return facts.where(F.col(fact_key).isNotNull()).join(keys, fact_key, "left_anti")


def check_unique_key(df: DataFrame, key: str) -> DataFrame:
    """Key values used by more than one row, with their row counts."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def check_max_length(df: DataFrame, limits: dict[str, int], key: str) -> DataFrame:
    """One row per (row, column) whose text is longer than its limit.

    Length counts code points after trailing spaces. All columns are checked
    in one scan by exploding only the violations.
    """
    candidates = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), stored_length(F.col(c)).alias("length"), F.lit(n).alias("limit"))
            for c, n in limits.items()
        ]
    )
    over = F.filter(candidates, lambda x: x["length"] > x["limit"])
    return (
        df.select(F.col(key).alias("key_value"), F.explode(over).alias("v"))
        .select("key_value", "v.column_name", F.col("v.length").cast("int").alias("length"))
    )
