"""Business-key to surrogate-key lookups that never multiply facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.dates import OPEN_KEY

#: A value that so many of the rows hold is spread over tasks.
HOT_SHARE = 0.005
#: Values that a sketch keeps for each one that can be hot.
SKETCH = 20


def current_versions(dim: DataFrame) -> DataFrame:
    """Open versions of a type-2 dimension."""
    return dim.where(F.col("ValidTo") == F.lit(OPEN_KEY))


def one_row_per_key(
    dim: DataFrame,
    business_key: str,
    surrogate: str,
    prefer: Column | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Reduce ``dim`` to one row per business key.

    The winner is the row with ``prefer`` true, then the highest surrogate key.
    A ``max`` over a struct is a partial aggregate, so a business key with many
    rows is combined map-side before the shuffle.
    """
    rank = [prefer.alias("_prefer")] if prefer is not None else []
    best = F.max(F.struct(*rank, F.col(surrogate).alias("_key"), *[F.col(c) for c in carry]))
    return (
        dim.where(F.col(business_key).isNotNull())
        .groupBy(business_key)
        .agg(best.alias("_best"))
        .select(business_key, F.col("_best._key").alias(surrogate), *[F.col(f"_best.{c}").alias(c) for c in carry])
    )


def hot_values(rows: DataFrame, columns: list[str], share: float = HOT_SHARE) -> dict[str, list]:
    """For each column, the values that ``share`` of the rows or more hold.

    One pass with sketches of bounded size; there are at most ``1 / share``
    values for a column. A value just below the share may be listed as well.
    """
    most = int(1 / share)
    found = rows.agg(F.count(F.lit(1)).alias("_n"), *[F.call_function("approx_top_k", F.col(c), F.lit(most), F.lit(SKETCH * most)).alias(c) for c in columns]).first()
    return {c: [r["item"] for r in found[c] or [] if r["item"] is not None and r["count"] >= share * found["_n"]] for c in columns}


def spread_join(rows: DataFrame, table: DataFrame, on: list[str], hot: list, spread_by: str, how: str = "left") -> DataFrame:
    """Join ``table``, one row for each value of ``on``, without leaving a hot value to one task.

    Rows whose first column of ``on`` is among ``hot``, or null, are dealt to as
    many parts as a shuffle has, by the hash of ``spread_by``; the table's rows of
    hot values are copied to each part. All other rows meet as in a plain join.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = F.col(on[0]).isin(hot)
    part = F.when(is_hot | F.col(on[0]).isNull(), F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int")).otherwise(0)
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    return rows.withColumn("_part", part).join(table.withColumn("_part", F.explode(copies)), [*on, "_part"], how).drop("_part")


def key_lookup(
    facts: DataFrame, keys: DataFrame, business_key: str, hot: list = (), by: tuple[str, ...] = (), spread_by: str = "SalesOrderDetailID"
) -> DataFrame:
    """Left-join ``keys`` (one row per ``business_key`` and ``by``) onto ``facts``.

    Unmatched and null keys keep a null surrogate; the fact count never changes
    because ``keys`` holds one row per key. ``hot`` keys are spread over tasks.
    """
    return spread_join(facts, keys, [business_key, *by], list(hot), spread_by)
