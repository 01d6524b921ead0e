"""Surrogate keys that continue after the largest key already used.

A global ``row_number`` would funnel every row through one task, and
``monotonically_increasing_id`` leaves gaps that depend on the partitioning.
Instead rows are spread over hash buckets; the per-bucket row counts (one row
per bucket) give each bucket a starting offset, and ``row_number`` runs inside
each bucket in parallel. The keys are dense: ``after + 1 .. after + n``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def default_buckets(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def assign_surrogate_keys(
    df: DataFrame,
    key_col: str,
    order_cols: list[str],
    after: int = 0,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``key_col`` numbered ``after + 1 .. after + n`` over the rows of ``df``.

    ``order_cols`` pick the bucket (by hash) and the order inside it, so equal
    inputs get equal keys. ``df`` is read twice (counts, then numbering); pass
    a materialized input for large plans.
    """
    n_buckets = buckets or default_buckets(df)
    tagged = df.withColumn("_bucket", F.pmod(F.xxhash64(*order_cols), F.lit(n_buckets)))
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket: a single-partition window over at most n_buckets rows.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    in_bucket = Window.partitionBy("_bucket").orderBy(*order_cols)
    return (
        tagged.join(F.broadcast(offsets), "_bucket")
        .withColumn(
            key_col,
            (F.lit(after) + F.col("_offset") + F.row_number().over(in_bucket)).cast("bigint"),
        )
        .drop("_bucket", "_offset")
    )


def max_key(df: DataFrame, key_col: str) -> int:
    """Largest key in ``df``, 0 when empty (a single aggregated value)."""
    value = df.agg(F.max(key_col)).first()[0]
    return int(value) if value is not None else 0
