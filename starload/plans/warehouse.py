"""Warehouse storage: write-once load units made visible by a load log.

Every write goes to a fresh folder ``<root>/<table>/<day>-<run id>``; nothing
is overwritten or deleted. A unit is written by one job and split into parts:
a dimension load writes ``part=open`` (versions open after it) and
``part=closed`` (versions it closed), a fact load ``part=kept``, and both
``part=quarantine`` for the rows their checks rejected. The stage input of
the same run sits under ``<root>/stage/<table>/<day>-<run id>``.

A unit becomes part of the warehouse only when a row naming it is appended to
the load log (``<root>/_meta/LogUpdate``, one folder per row):

* a dimension is the closed parts of all its logged loads plus the open part
  of the latest one;
* the fact table is the union of every logged ``FactSales`` unit, of the lines
  recovered by later loads and of facts that adjust earlier ones;
* quarantine and stage outputs are found through the same run ids.

A load that stops before its log row leaves an unreferenced folder that no
reader sees; running the day again writes a new unit and logs it. If two rows
ever name the same table and day, readers take the first one committed, so a
fact unit is never read twice.

To load a day again, :meth:`Warehouse.withdraw` logs that the units committed
so far for this and later days no longer count. Their steps are then open, and
the next cycle writes new units for them. :meth:`Warehouse.replace` exchanges the
later units of one table for new ones in a single log entry.

Many small fact units are slow to read. :meth:`Warehouse.merge_units` copies them
to one and logs it; readers then open that one in their place. The small units
stay in the log, which still says what was loaded.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions.dates import OPEN_KEY, day_of

# Names log rows that withdraw all units of a day and later ones.
WITHDRAWN = "withdrawn"
# Before a table's name: log rows of units that stand for several earlier ones.
MERGED = "merged "
# Units of fact lines that an earlier load had to leave out.
RECOVERED = "FactSalesRecovered"
# Begins the names of units whose facts adjust earlier ones.
ADJUSTING = "FactSalesAdjusted"

# Facts take about a quarter less space with it than with Spark's default.
COMPRESSION = "zstd"

_SOURCES_SCHEMA = T.StructType(
    [
        T.StructField("Days", T.ArrayType(T.IntegerType())),
        T.StructField("Files", T.StringType()),
        T.StructField("Digests", T.ArrayType(T.StructType([
            T.StructField("source", T.StringType()), T.StructField("day", T.IntegerType()), T.StructField("digest", T.StringType())
        ]))),
        T.StructField("NotedAt", T.TimestampNTZType()),
    ]
)

LOGGED_TABLES = ("DimCustomer", "DimEmployee", "DimProduct", "DimTerritory", "FactSales")

_REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("Table", T.StringType()),
        T.StructField("LastLoadDate", T.IntegerType()),
        T.StructField("RunID", T.StringType()),
        T.StructField("RowsWritten", T.LongType()),
        T.StructField("RowsQuarantined", T.LongType()),
        T.StructField("WatermarkBefore", T.IntegerType()),
        T.StructField("MaxKey", T.LongType()),
        T.StructField("RowsClosed", T.LongType()),
        T.StructField("CommittedAt", T.TimestampNTZType()),
    ]
)


@dataclass(frozen=True)
class Unit:
    table: str
    day_key: int
    run_id: str
    rows_written: int
    rows_quarantined: int
    watermark_before: int | None
    max_key: int | None = None
    rows_closed: int = 0


@dataclass(frozen=True)
class Written:
    path: str
    kept: int
    quarantined: int
    max_key: int | None
    closed: int = 0


class LoadInterrupted(RuntimeError):
    """Raised by a load that was asked to stop before logging its unit."""


class Warehouse:
    """A warehouse folder: calendar, dimension histories, facts, stage, quarantine, log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Registry rows read so far; a registry only changes through _register.
        self._cache: dict[str, list[tuple]] = {}
        # Appends to one registry folder must not overlap (they share a commit folder).
        self._lock = threading.RLock()

    # ---- paths -----------------------------------------------------------
    def unit_path(self, area: str, table: str, day_key: int, run_id: str) -> str:
        prefix = f"{self.root}/{area}/" if area else f"{self.root}/"
        return f"{prefix}{table}/{day_key}-{run_id}"

    def _registry_path(self, name: str) -> str:
        return f"{self.root}/_meta/{name}"

    # ---- registries ------------------------------------------------------
    def _rows(self, name: str) -> list[tuple]:
        with self._lock:
            return self._read_rows(name)

    def _read_rows(self, name: str) -> list[tuple]:
        if name not in self._cache:
            self._cache[name] = [tuple(r) for r in self._meta_table(name, _REGISTRY_SCHEMA).collect()]
        return self._cache[name]

    def _meta_table(self, name: str, schema: T.StructType) -> DataFrame:
        """A table that grows by one folder at a time; it starts with an empty one, so that it can always be read."""
        path = self._registry_path(name)
        self.spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/start")
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)

    def _registry(self, name: str) -> list[Unit]:
        first: dict[tuple[str, int], tuple] = {}
        rows = list(self._rows(name))
        withdrawn = [(r[0], r[1], r[-1]) for r in rows if r[0].startswith(WITHDRAWN)]

        def gone(r: tuple) -> bool:
            return any(r[1] >= day and r[-1] <= at and name in (WITHDRAWN, f"{WITHDRAWN} {r[0]}") for name, day, at in withdrawn)

        for r in sorted(rows, key=lambda r: r[-1]):
            if not r[0].startswith(WITHDRAWN) and not gone(r):
                first.setdefault((r[0], r[1]), r)
        return [Unit(*r[:7], r[7] or 0) for r in sorted(first.values(), key=lambda r: (r[0], r[1]))]

    def _register(self, name: str, *units: Unit) -> None:
        """Add rows to a registry; readers see all of them or none. Each counts as later than the one before."""
        now = dt.datetime.now()
        rows = [
            (
                unit.table,
                unit.day_key,
                unit.run_id,
                unit.rows_written,
                unit.rows_quarantined,
                unit.watermark_before,
                unit.max_key,
                unit.rows_closed,
                now + dt.timedelta(microseconds=i),
            )
            for i, unit in enumerate(units)
        ]
        with self._lock:
            self._read_rows(name)
            # Each row gets its own folder, so appends from separate jobs or
            # processes never share a commit folder.
            self.spark.createDataFrame(rows, _REGISTRY_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(
                f"{self._registry_path(name)}/{uuid.uuid4().hex}"
            )
            self._cache[name] += rows

    def units(self, table: str | None = None) -> list[Unit]:
        """Logged units, one per table and load day, oldest day first."""
        return [u for u in self._registry("LogUpdate") if (u.table == table if table else not u.table.startswith(MERGED))]

    def read_units(self, table: str) -> list[Unit]:
        """Units that readers of a whole fact table open: merged ones, and those that none of them stands for."""
        merged = self.units(MERGED + table)
        alone = [u for u in self.units(table) if not any(m.watermark_before <= u.day_key <= m.day_key for m in merged)]
        return [replace(m, table=table) for m in merged] + alone

    def unit(self, table: str, day_key: int) -> Unit | None:
        return next((u for u in self.units(table) if u.day_key == day_key), None)

    def is_logged(self, table: str, day_key: int) -> bool:
        return self.unit(table, day_key) is not None

    def last_unit(self, table: str, through: int | None = None) -> Unit | None:
        units = [u for u in self.units(table) if through is None or u.day_key <= through]
        return units[-1] if units else None

    def last_load(self, table: str) -> int | None:
        u = self.last_unit(table)
        return u.day_key if u else None

    def load_log(self) -> DataFrame:
        """The load log: one row per logged table and load day."""
        return self.spark.createDataFrame([(u.table, u.day_key) for u in self.units()], "Table string, LastLoadDate int")

    # ---- writing ---------------------------------------------------------
    @staticmethod
    def new_run_id() -> str:
        return uuid.uuid4().hex[:12]

    def write(self, area: str, table: str, day_key: int, run_id: str, df: DataFrame) -> tuple[str, int]:
        """Write ``df`` as a new folder; the row count is observed during the write."""
        path = self.unit_path(area, table, day_key, run_id)
        obs = Observation()
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").option("compression", COMPRESSION).parquet(path)
        return path, int(obs.get["rows"])

    def write_unit(
        self,
        table: str,
        day_key: int,
        run_id: str,
        df: DataFrame,
        part: Column,
        key: str | None = None,
    ) -> Written:
        """Write the rows of one load as a unit, split by ``part``, in one job.

        ``part`` is ``"quarantine"`` for rejected rows, ``"closed"`` for history
        closed by this load, and ``"open"`` or ``"kept"`` for the rest. Counts
        and the largest ``key`` of non-rejected rows are observed during the write.
        """
        path = self.unit_path("", table, day_key, run_id)
        obs = Observation()
        rejected = F.col("part") == "quarantine"
        metrics = [
            F.count_if(~rejected).alias("kept"),
            F.count_if(rejected).alias("quarantined"),
            F.count_if(F.col("part") == "closed").alias("closed"),
            (F.max(F.when(~rejected, F.col(key))) if key else F.lit(None).cast("bigint")).alias("max_key"),
        ]
        (
            df.withColumn("part", part).drop("_part")
            .observe(obs, *metrics)
            .write.mode("errorifexists")
            .option("compression", COMPRESSION)
            .partitionBy("part")
            .parquet(path)
        )
        m = obs.get
        return Written(path, int(m["kept"]), int(m["quarantined"]), m["max_key"], int(m["closed"]))

    def commit(self, unit: Unit) -> None:
        """Append the log row that makes ``unit`` visible."""
        self._register("LogUpdate", unit)

    def withdraw(self, day_key: int) -> None:
        """Take back every unit committed so far for ``day_key`` and later days."""
        self._register("LogUpdate", Unit(WITHDRAWN, day_key, self.new_run_id(), 0, 0, None))

    def note_sources(self, days: list[int], files: str | None, digests: dict[tuple[str, int], str]) -> None:
        """Keep what the sources are like from which the load days are about to be loaded."""
        row = (days, files, [(source, day, d) for (source, day), d in digests.items()], dt.datetime.now())
        self.spark.createDataFrame([row], _SOURCES_SCHEMA).coalesce(1).write.parquet(f"{self._registry_path('Sources')}/{uuid.uuid4().hex}")

    def noted_sources(self) -> tuple[list[int], str | None, dict[tuple[str, int], str]] | None:
        """The latest note of :meth:`note_sources`: load days, digest of the files, and of rows by source and day."""
        last = self._meta_table("Sources", _SOURCES_SCHEMA).orderBy(F.desc("NotedAt")).first()
        return last and (last["Days"], last["Files"], {(r["source"], r["day"]): r["digest"] for r in last["Digests"]})

    def register_stage(self, table: str, day_key: int, run_id: str, rows: int) -> None:
        self._register("Stage", Unit(table, day_key, run_id, rows, 0, None))

    def replace(self, table: str, day_key: int, units: list[Unit]) -> None:
        """Exchange the units of ``table`` from a day on for others, at once."""
        self._register("LogUpdate", Unit(f"{WITHDRAWN} {table}", day_key, self.new_run_id(), 0, 0, None), *units)

    def merge_units(self, table: str = "FactSales", after_write: Callable[[str, int], None] | None = None) -> Unit | None:
        """Copy the fact units that are not merged yet to one, which readers open from then on.

        Earlier merged units are not copied again. A merge that stops before its
        log row changes nothing; the next one starts anew. Returns None if there
        are fewer than two units to merge.
        """
        merged = self.units(MERGED + table)
        small = [u for u in self.read_units(table) if u.run_id not in {m.run_id for m in merged}]
        if len(small) < 2:
            return None
        first, last, run = small[0].day_key, small[-1].day_key, self.new_run_id()
        parts = []
        for part, rows in (("kept", "rows_written"), ("quarantine", "rows_quarantined")):
            filled = [u for u in small if getattr(u, rows)]
            if filled:
                parts.append(self._part(filled, part).withColumn("_part", F.lit(part)))
        whole = reduce(DataFrame.unionByName, parts) if parts else empty_like(self.load_input(table, last)).withColumn("_part", F.lit("kept"))
        written = self.write_unit(table, last, run, whole, F.col("_part"))
        if after_write:
            after_write(table, last)
        unit = Unit(MERGED + table, last, run, written.kept, written.quarantined, first)
        self.commit(unit)
        return unit

    def register_calendar(self, run_id: str, rows: int, spec_key: int) -> None:
        self._register("Calendar", Unit("DimDate", spec_key, run_id, rows, 0, None))

    # ---- reading ---------------------------------------------------------
    def _part_path(self, u: Unit, part: str) -> str:
        return f"{self.unit_path('', u.table, u.day_key, u.run_id)}/part={part}"

    def _part(self, units: list[Unit], part: str) -> DataFrame:
        return self.spark.read.parquet(*[self._part_path(u, part) for u in units])

    def calendar(self) -> DataFrame:
        units = self._registry("Calendar")
        if not units:
            raise LookupError(f"no calendar in {self.root}")
        u = units[-1]
        return self.spark.read.parquet(self.unit_path("", "DimDate", u.day_key, u.run_id))

    def has_calendar(self, spec_key: int) -> bool:
        return any(u.day_key == spec_key for u in self._registry("Calendar"))

    def dimension(self, table: str, through: int | None = None) -> DataFrame:
        """History of a dimension as of its latest logged load day (``<= through``).

        Each load writes the versions it closed and the versions open after
        it, so the history is every load's closed part plus the open part of
        the latest load.
        """
        units = [u for u in self.units(table) if through is None or u.day_key <= through]
        if not units:
            raise LookupError(f"{table} has no logged load in {self.root}")
        paths = [self._part_path(u, "closed") for u in units if u.rows_closed]
        if units[-1].rows_written > units[-1].rows_closed:
            paths.append(self._part_path(units[-1], "open"))
        return self.spark.read.parquet(*paths).drop("reason", "LoadDay")

    def open_versions(self, table: str, through: int | None = None) -> DataFrame:
        """Versions open after the latest logged load of ``table`` (``<= through``)."""
        u = self.last_unit(table, through)
        if u is None:
            raise LookupError(f"{table} has no logged load in {self.root}")
        if u.rows_written == u.rows_closed:  # every member closed: no open part was written
            return self.dimension(table, through).where(F.col("ValidTo") == F.lit(OPEN_KEY))
        return self.spark.read.parquet(self._part_path(u, "open")).drop("reason", "LoadDay")

    def facts(self) -> DataFrame:
        """All facts: those loaded and those that adjust them."""
        facts, adjusting = self.loaded_facts(), self.adjusting_facts()
        return facts if adjusting is None else facts.unionByName(adjusting.select(*facts.columns))

    def adjusting_units(self, table: str = ADJUSTING) -> list[Unit]:
        return [u for u in self.units() if u.table.startswith(table)]

    def adjusting_facts(self, table: str = ADJUSTING, before: int | None = None) -> DataFrame | None:
        """Facts appended to adjust earlier ones, with the kind of ``entry`` and the number of the ``correction``.

        With ``before``, only those of load days before that key.
        """
        units = [u for u in self.adjusting_units(table) if before is None or u.day_key < before]
        return self._part(units, "kept") if units else None

    def loaded_facts(self) -> DataFrame:
        """The facts of every logged load and those recovered later; loads without any are skipped."""
        units = self.units("FactSales")
        if not units:
            raise LookupError(f"FactSales has no logged load in {self.root}")
        filled = [u for u in self.read_units("FactSales") if u.rows_written]
        facts = self._part(filled, "kept") if filled else empty_like(self.load_input("FactSales", units[-1].day_key))
        recovered = self.recovered_facts()
        if recovered is not None:
            facts = facts.unionByName(recovered.select(*facts.columns))
        return facts.drop("reason")

    def recovered_facts(self) -> DataFrame | None:
        """Facts loaded after the day on which they were due, with that ``due_day``."""
        units = [u for u in self.units(RECOVERED) if u.rows_written]
        return self._part(units, "kept") if units else None

    def kept_by(self, table: str, day_key: int) -> DataFrame | None:
        """Fact lines that one logged load kept; None if there are none."""
        u = self.unit(table, day_key)
        return self._part([u], "kept") if u and u.rows_written else None

    def quarantine(self, table: str) -> DataFrame | None:
        """Rows rejected by the logged loads of ``table``, without fact lines recovered since."""
        units = [u for u in (self.read_units(table) if table == "FactSales" else self.units(table)) if u.rows_quarantined]
        if not units:
            return None
        rows = self._part(units, "quarantine")
        recovered = self.recovered_facts() if table == "FactSales" else None
        return rows if recovered is None else rows.join(recovered, "SalesOrderDetailID", "left_anti")

    def stage(self, table: str, day_key: int) -> DataFrame:
        """What was staged last for a day, by a load or on its own."""
        staged = [r for name in ("Stage", "LogUpdate") for r in self._rows(name) if r[0] == table and r[1] == day_key]
        if not staged:
            raise LookupError(f"no stage of {table} for {day_key}")
        run_id = max(staged, key=lambda r: r[-1])[2]
        return self.spark.read.parquet(self.unit_path("stage", table, day_key, run_id))

    def load_input(self, table: str, day_key: int) -> DataFrame:
        """The stage from which the logged load of a day was made, whatever was staged since."""
        u = self.unit(table, day_key)
        if u is None:
            raise LookupError(f"{table} has no logged load for {day_key} in {self.root}")
        return self.spark.read.parquet(self.unit_path("stage", table, day_key, u.run_id))

    def load_days(self, table: str) -> list[dt.date]:
        return [day_of(u.day_key) for u in self.units(table)]


def empty_like(df: DataFrame) -> DataFrame:
    """No rows, same columns."""
    return df.where(F.lit(False))
