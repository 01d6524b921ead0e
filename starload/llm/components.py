"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has integer columns ``a`` and ``b``. Returns ``node`` and
    ``root`` for each node of a link between different nodes. Stars are merged
    in alternation towards larger and smaller neighbours, so long chains take a
    logarithmic number of rounds and no node's neighbours meet in one task.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (now := _digest(stars)) != before:
        before = now
        both = stars.union(stars.select(F.col("b"), F.col("a")))
        larger = _towards_least(both).where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a <> b").distinct()
        smaller = _towards_least(larger)
        stars = (
            smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(smaller.select("a", F.col("least").alias("b")))
            .where("a <> b").distinct().checkpoint()
        )
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _towards_least(links: DataFrame) -> DataFrame:
    """Each link with the least among its first node and all nodes that this one is linked to."""
    least = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return links.join(least, "a")


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(20,0)"))).first())
