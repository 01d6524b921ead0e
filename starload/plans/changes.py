"""Noticing that source tables have changed since they were loaded.

Two digests are kept for a warehouse. The digest of the files costs one listing
and no reading: if it is the same, so are the tables. Otherwise the rows are
digested for each table and load day, whatever their order and files, which
tells apart a table that was only written anew from one that was corrected, and
names the days that were loaded from other rows than there are now.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import key_of
from starload.plans.staging import covering_load, orders_of_loads
from starload.sources.extracts import Sources
from starload.sources.schemas import EXTRACT_TABLES, SOURCE_TABLES

#: Name under which headers and details of orders are digested together.
ORDER_LINES = "order_lines"


def row_hash(columns: list[str]) -> Column:
    """64-bit hash of a row in which nulls count with their place."""
    return F.xxhash64(*[x for c in columns for x in (F.col(c), F.col(c).isNull())])


def digest(columns: list[str]) -> Column:
    """Aggregate of rows that does not depend on their order; repeated rows count as often as they are there."""
    return F.concat_ws(":", F.count(F.lit(1)), F.sum(row_hash(columns).cast("decimal(20,0)")))


def table_files(spark: SparkSession, source_dir: str, tables: tuple[str, ...] = tuple(SOURCE_TABLES)) -> DataFrame:
    """Path, length and time of change of all files of some source tables. Their contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    return files.load([f"{source_dir}/{t}.parquet" for t in tables]).select("path", "length", "modificationTime")


def file_digest(src: Sources) -> str | None:
    """Digest of the names, sizes and times of all source files; None if rows stand in for a table's files."""
    if src.tables:
        return None
    files = table_files(src.spark, src.source_dir)
    return files.agg(digest(files.columns)).first()[0]


def row_digests(src: Sources, days: list[dt.date], lookback: bool = False) -> DataFrame:
    """``source``, ``day`` and ``digest`` of the rows that each load day is loaded from.

    Days without any row of a source are left out. With ``lookback`` an order
    line belongs to the load that picks it up late.
    """
    wanted = F.col("extract_date").isin(days)
    parts = []
    for table in EXTRACT_TABLES:
        rows = src.raw(table)
        by_day = rows.where(wanted).groupBy("extract_date").agg(digest(rows.columns).alias("digest"))
        parts.append(by_day.select(F.lit(table).alias("source"), _day_key("extract_date").alias("day"), "digest"))
    lines = _line_hashes(src, _load_day(days, lookback))
    parts.append(lines.groupBy("_load_day").agg(digest(["_order", "_line"]).alias("digest")).select(F.lit(ORDER_LINES).alias("source"), F.col("_load_day").alias("day"), "digest"))
    return reduce(DataFrame.unionByName, parts)


def _line_hashes(src: Sources, load_day: Column) -> DataFrame:
    """Each order line once, as a hash of its header and one of its own columns, which move in place of the rows."""
    headers, details = orders_of_loads(src, load_day), src.valid("sales_order_detail")
    hashed = headers.select("sales_order_id", "_load_day", row_hash(headers.columns).alias("_order"))
    return details.select("sales_order_id", row_hash(details.columns).alias("_line")).join(hashed, "sales_order_id").distinct()


def _day_key(column: str) -> Column:
    return F.date_format(column, "yyyyMMdd").cast("int")


def _load_day(days: list[dt.date], lookback: bool) -> Column:
    """Key of the day that loads an order, null if none does."""
    due = covering_load(F.col("order_date"), days)
    entered = covering_load(F.to_timestamp_ntz(F.to_date("modified_date")), days)
    # Without look-back, an order that is entered after its load is never loaded.
    return F.when(due.isNotNull() & entered.isNotNull(), F.greatest(due, entered)) if lookback else F.when(entered <= due, due)


def changed_days(known: dict[tuple[str, int], str], now: dict[tuple[str, int], str], days: list[dt.date]) -> list[dt.date]:
    """Load days for which any source has another digest than is known."""
    sources = {source for source, _ in [*known, *now]}
    return [d for d in days if any(known.get((s, key_of(d))) != now.get((s, key_of(d))) for s in sources)]
