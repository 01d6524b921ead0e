"""Places of rows in an order, and running totals along it, for groups of any size.

A window over a group is one task's work, which a hot group makes endless.
Here rows are dealt out by ranges of their order, so a large group lies in many
tasks; small tables of counts tell each task how many rows came before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.storage import stored

#: Neighbouring rows whose running totals one window adds up.
CHUNK = 4096
#: Bits that ``monotonically_increasing_id`` leaves for the row within its partition.
ROW_BITS = 33


def number_rows(rows: DataFrame, group: Sequence[Column], order: Sequence[Column]) -> DataFrame:
    """Count the rows of each group from 0, in the given order.

    Returns ``row`` (the input row as a struct), ``group`` (a struct of the group
    columns, nulls being a group of their own), ``place`` in the group, ``total``
    rows of the group, and ``number``, the place among all rows by group and
    order. Rows that tie are told apart by chance; add columns to the order
    where this matters.
    """
    keyed = rows.select(F.struct("*").alias("row"), F.struct(*group).alias("group"), F.struct(*order).alias("order"))
    laid = stored(
        keyed.repartitionByRange("group", "order").sortWithinPartitions("group", "order")
        .select("row", "group", F.monotonically_increasing_id().alias("at"))
        .withColumn("part", F.shiftright("at", ROW_BITS))
    )
    # One row for each partition and group in it; no group has more of them than there are partitions.
    runs = stored(laid.groupBy("part", "group").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")))
    in_group = Window.partitionBy("group")
    earlier = in_group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = runs.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")
    )
    known = runs.select(
        "part", "group", "first", F.sum("n").over(in_group).alias("total"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ahead")
    ).join(parts, "part")
    return laid.join(known, ["part", "group"]).select(
        "row", "group", (F.col("ahead") + F.col("at") - F.col("first")).alias("place"), "total",
        (F.col("before") + F.col("at").bitwiseAND((1 << ROW_BITS) - 1)).alias("number"),
    )


def running_totals(rows: DataFrame, group: str, place: str, values: Sequence[str]) -> DataFrame:
    """Replace each value by the total of it and all values before it in its group.

    ``place`` counts the rows of a group from 0, without gaps. ``rows`` is read
    more than once, so pass a stored table.
    """
    chunk = F.floor(F.col(place) / CHUNK).alias("chunk")
    within = Window.partitionBy(group, "chunk").orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.select("*", chunk).withColumns({v: F.sum(v).over(within) for v in values})
    if rows.where(F.col(place) >= CHUNK).isEmpty():
        return summed.drop("chunk")
    chunks = stored(rows.groupBy(F.col(group).alias("group"), chunk.alias("at")).agg(*[F.sum(v).alias(f"before_{v}") for v in values]))
    before = running_totals(chunks, "group", "at", [f"before_{v}" for v in values])
    following = before.withColumns({group: F.col("group"), "chunk": F.col("at") + 1}).drop(*{"group", "at"} - {group})
    return summed.join(following, [group, "chunk"], "left").select(
        *[(F.col(c) + F.coalesce(f"before_{c}", F.lit(0))).alias(c) if c in values else F.col(c) for c in rows.columns]
    )
