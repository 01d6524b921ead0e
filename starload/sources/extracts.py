"""Reading and validating the order-entry source tables.

``Sources`` is the one entry point the load jobs use: it reads each table under
its declared schema, drops rows that miss a required column (those go to the
source quarantine) and hands out per-extract snapshots with exact copies merged.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.sources.schemas import (
    EXTRACT_TABLES,
    REQUIRED,
    SOURCE_SCHEMAS,
    SOURCE_TABLES,
)


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Scan one source table under its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(f"{source_dir}/{table}.parquet")


def missing_required(table: str) -> Column:
    """True when a row lacks any required column of ``table``."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED[table]])


class Sources:
    """Validated source tables of one source folder.

    Only the short list of extract days is kept; every accessor returns a
    lazy plan whose filters reach the parquet scan, so a per-extract read
    touches only that extract's row groups when the files are sorted or
    partitioned by ``extract_date``. ``tables`` stand in for files of the
    folder, for example a corrected extract.
    """

    def __init__(self, spark: SparkSession, source_dir: str, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.tables = tables or {}
        self._days: list[dt.date] | None = None

    def raw(self, table: str) -> DataFrame:
        return self.tables[table] if table in self.tables else read_source(self.spark, self.source_dir, table)

    def valid(self, table: str) -> DataFrame:
        """Rows with every required column filled."""
        return self.raw(table).where(~missing_required(table))

    def quarantined(self, table: str) -> DataFrame:
        """Rows missing a required column, tagged with their table name."""
        return (
            self.raw(table)
            .where(missing_required(table))
            .select(F.lit(table).alias("source_table"), F.to_json(F.struct("*")).alias("row"))
        )

    def extract(self, table: str, day: dt.date) -> DataFrame:
        """Valid rows of one extract with exact copies merged."""
        return self.valid(table).where(F.col("extract_date") == F.lit(day)).drop("extract_date").distinct()

    def extract_days(self) -> list[dt.date]:
        """Distinct extract days, oldest first.

        Read from the territory extract, which is tiny and present on every
        extract day; the result has one value per extract.
        """
        if self._days is None:
            rows = self.valid("sales_territory").select("extract_date").distinct().collect()
            self._days = sorted(r[0] for r in rows)
        return list(self._days)


def validation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read, distinct rows and quarantined rows per source table and extract.

    One aggregation per table: rows are first grouped on all their columns
    (merging exact copies, nulls equal), which gives the distinct count and
    carries the copy count forward, so each table is shuffled once.
    """
    parts = []
    for table in SOURCE_TABLES:
        df = read_source(spark, source_dir, table)
        cols = df.columns
        bad = missing_required(table)
        # Nearly all rows differ: merged where they are read, a task would hold all rows of its files. Dealt out first, it holds a share.
        grouped = df.repartition(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
        day = F.col("extract_date") if table in EXTRACT_TABLES else F.lit(None).cast("date")
        parts.append(
            grouped.groupBy(day.alias("extract_date"))
            .agg(
                F.sum("_copies").alias("rows_read"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.sum(F.when(bad, F.col("_copies")).otherwise(F.lit(0))).alias("rows_quarantined"),
            )
            .select(
                F.lit(table).alias("source_table"),
                "extract_date",
                F.col("rows_read").cast("bigint"),
                F.col("distinct_rows").cast("bigint"),
                F.col("rows_quarantined").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def source_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """All source rows that miss a required column, as table name plus JSON row."""
    src = Sources(spark, source_dir)
    return reduce(DataFrame.unionByName, [src.quarantined(t) for t in SOURCE_TABLES])
