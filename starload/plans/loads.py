"""Warehouse loads: first load, dimension refreshes, fact loads and the cycle.

Every step is idempotent through the load log. A step whose table and day are
already logged does nothing, so running the cycle again after a stop resumes
where it stopped, and running it on a finished warehouse only reads the log.
Within a step the order is always: stage, write the unit and its quarantine,
then append the log row.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.dates import OPEN_KEY, day_of, key_of, midnight, ntz
from starload.operators.calendar import CalendarSpec, calendar_dimension, calendar_key
from starload.operators.checks import first_failure
from starload.operators.lookup import hot_values, key_lookup, one_row_per_key
from starload.operators.scd2 import DimensionSpec, refused_identities, scd2_merge, split_snapshot
from starload.plans.changes import changed_days, file_digest, row_digests
from starload.plans.star import DIMENSIONS, REFRESH_ORDER, STAGERS
from starload.plans.staging import covering_load, id_range, lines_of, order_lines, orders_between, stage_fact_lines
from starload.plans.warehouse import LOGGED_TABLES, RECOVERED, Unit, Warehouse, empty_like
from starload.session import early_filter
from starload.sources.extracts import Sources

FACT_COLUMNS = [
    "SalesOrderDetailID",
    "C_ID",
    "P_ID",
    "E_ID",
    "T_ID",
    "D_ID",
    "Total",
    "Profit",
    "Quantity",
]

# Business identity carried next to the surrogate keys of each fact row.
FACT_IDENTITY = ["CustomerID", "CustomerType", "ProductID", "EmployeeID", "TerritoryID", "OrderDate"]

# Business keys that order headers hold, with their columns there, and what a lookup adds for them.
ORDER_KEYS = {"CustomerID": "customer_id", "EmployeeID": "sales_person_id", "TerritoryID": "territory_id"}
ORDER_KEY_COLUMNS = ("C_ID", "CustomerType", "E_ID", "T_ID")

# Quarantine reasons of fact lines, in the order they are tested.
FACT_REASONS = ("missing_customer", "missing_product", "missing_territory", "missing_date", "bad_quantity")


def fact_part() -> Column:
    """Unit part of a keyed fact line: rejected lines go to quarantine."""
    return F.when(F.col("reason").isNotNull(), F.lit("quarantine")).otherwise(F.lit("kept"))


def fact_checks() -> list[tuple[str, Column]]:
    """Conditions of :data:`FACT_REASONS`, in the same order."""
    return [
        ("missing_customer", F.col("C_ID").isNull()),
        ("missing_product", F.col("P_ID").isNull()),
        ("missing_territory", F.col("T_ID").isNull()),
        ("missing_date", F.col("D_ID").isNull()),
        ("bad_quantity", F.col("Quantity") <= 0),
    ]


class EmptyExtract(ValueError):
    """A dimension extract holds no rows although the dimension has members."""


@dataclass(frozen=True)
class LoadSettings:
    """Parameters of a warehouse.

    ``history_start`` opens the versions of the first load. With
    ``lookback`` a fact load also picks up lines dated on or before the
    watermark that were entered too late for every earlier load.
    ``after_write`` is called with (table, day key) between a unit's write
    and its log row; it lets callers stop a load at that point. With
    ``parallel_dimensions`` the four dimensions of a day load concurrently.
    """

    history_start: int = 20210101
    calendar: CalendarSpec = field(default_factory=CalendarSpec)
    lookback: bool = False
    after_write: Callable[[str, int], None] | None = None
    parallel_dimensions: bool = True
    #: Let an extract without any member close all members; else it is refused.
    allow_empty_snapshot: bool = False


def build_calendar(wh: Warehouse, settings: LoadSettings) -> None:
    spec_key = key_of(settings.calendar.start)
    if wh.has_calendar(spec_key):
        return
    run = wh.new_run_id()
    _, rows = wh.write("", "DimDate", spec_key, run, calendar_dimension(wh.spark, settings.calendar))
    wh.register_calendar(run, rows, spec_key)


def _empty_history(members: DataFrame, spec) -> DataFrame:
    return empty_like(members).select(
        F.lit(None).cast("bigint").alias(spec.surrogate),
        *spec.member_columns,
        F.lit(None).cast("int").alias("ValidFrom"),
        F.lit(None).cast("int").alias("ValidTo"),
    )


def next_history(
    opened: DataFrame | None, members: DataFrame, rejected: DataFrame, spec: DimensionSpec, day: dt.date, used: int, settings: LoadSettings
) -> DataFrame:
    """Versions after a snapshot is compared with those ``opened`` before, or after a first load if there are none.

    Closed versions of earlier loads take no part. New keys follow ``used``.
    """
    if opened is None:
        first = scd2_merge(_empty_history(members, spec), members, spec, day, after=used)
        return first.withColumn("ValidFrom", F.lit(settings.history_start).cast("int"))
    refused = refused_identities(rejected, spec)
    return scd2_merge(opened, members, spec, day, after=used, untouched=None if refused.isEmpty() else refused)


def dimension_part() -> Column:
    """Unit part of a dimension row: rejected, still open, or closed."""
    return (
        F.when(F.col("reason").isNotNull(), F.lit("quarantine"))
        .when(F.col("ValidTo") == F.lit(OPEN_KEY), F.lit("open"))
        .otherwise(F.lit("closed"))
    )


def load_dimension(
    wh: Warehouse, src: Sources, table: str, day: dt.date, settings: LoadSettings
) -> Unit | None:
    """Stage ``table`` from extract ``day`` and write its new history.

    The first load of a table opens every member from ``history_start``;
    later loads apply the type-2 refresh against the latest logged history.
    """
    spec = DIMENSIONS[table]
    dk = key_of(day)
    if wh.is_logged(table, dk):
        return None
    previous = wh.last_load(table)
    if previous is not None and previous > dk:
        raise ValueError(f"{table} is already loaded through {previous}; cannot load {dk}")
    run = wh.new_run_id()
    stage_path, staged_rows = wh.write("stage", table, dk, run, STAGERS[table](src, day))
    if not staged_rows and previous is not None and not settings.allow_empty_snapshot:
        raise EmptyExtract(f"the extract of {dk} has no rows for {table}; loading it would close every member")
    staged = wh.spark.read.parquet(stage_path)

    members, rejected = split_snapshot(staged, spec)
    last = wh.last_unit(table)
    opened = wh.open_versions(table) if last else None
    history = next_history(opened, members, rejected, spec, day, (last.max_key or 0) if last else 0, settings)
    rows = history.select(*spec.history_columns).unionByName(
        rejected.withColumn("LoadDay", F.lit(dk)), allowMissingColumns=True
    )
    written = wh.write_unit(table, dk, run, rows, dimension_part(), key=spec.surrogate)
    if settings.after_write:
        settings.after_write(table, dk)
    # A key stays used when the version that holds it is closed and left behind in an earlier unit.
    used = max(written.max_key or 0, (last.max_key or 0) if last else 0)
    unit = Unit(table, dk, run, written.kept, written.quarantined, previous, used, written.closed)
    wh.commit(unit)
    return unit


def watermark_timestamp(wh: Warehouse, day_key: int) -> dt.datetime | None:
    """Midnight of a logged day key, through the calendar; None if not a calendar day."""
    row = wh.calendar().where(F.col("D_ID") == F.lit(day_key)).select("Date").first()
    return row[0] if row else None


def dimension_keys(wh: Warehouse, day_key: int) -> dict[str, DataFrame]:
    """One row per business key of each dimension's open versions at ``day_key``."""
    cur = {t: wh.open_versions(t, day_key) for t in REFRESH_ORDER}
    return {
        "CustomerID": one_row_per_key(
            cur["DimCustomer"], "CustomerID", "C_ID", prefer=F.col("Type") == "ST", carry=("Type",)
        ).withColumnRenamed("Type", "CustomerType"),
        "ProductID": one_row_per_key(cur["DimProduct"], "ProductID", "P_ID"),
        "EmployeeID": one_row_per_key(cur["DimEmployee"], "EmployeeID", "E_ID"),
        "TerritoryID": one_row_per_key(cur["DimTerritory"], "TerritoryID", "T_ID"),
    }


def keyed_orders(
    headers: DataFrame, keys: dict[str, DataFrame], by: tuple[str, ...] = (), hot: dict[str, list] | None = None
) -> DataFrame:
    """Order headers with the keys of :data:`ORDER_KEYS`, which hold for all lines of an order.

    Headers are fewer and smaller than lines, so looking keys up here moves much
    less data. ``by`` and ``hot`` are as in :func:`resolve_fact_keys`.
    """
    for business_key, column in ORDER_KEYS.items():
        k = keys[business_key].withColumnRenamed(business_key, column)
        headers = key_lookup(headers, k, column, (hot or {}).get(business_key, ()), by, "sales_order_id")
    return headers


def resolve_fact_keys(
    staged: DataFrame,
    keys: dict[str, DataFrame],
    calendar: CalendarSpec,
    load_day_key: int | None,
    by: tuple[str, ...] = (),
    hot: dict[str, list] | None = None,
) -> DataFrame:
    """Surrogate keys, quarantine reason and load day of staged fact lines.

    Left joins against one row per business key keep the line count; keys that
    the lines have from :func:`keyed_orders` are not looked up again. The
    date key is a projection (see :func:`calendar_key`). An unmatched seller
    leaves ``E_ID`` and ``EmployeeID`` null without rejecting the line. With
    ``by`` columns, key tables of several load days are matched on them too.
    ``hot`` lists business keys with very many lines.
    """
    f = staged
    for business_key, k in keys.items():
        if business_key not in ORDER_KEYS or "C_ID" not in staged.columns:
            f = key_lookup(f, k, business_key, (hot or {}).get(business_key, ()), by)
    f = f.withColumns(
        {
            "D_ID": calendar_key(F.col("OrderDate"), calendar),
            "EmployeeID": F.when(F.col("E_ID").isNotNull(), F.col("EmployeeID")),
            "LoadDay": F.lit(load_day_key).cast("int"),
        }
    )
    return f.withColumn("reason", first_failure(fact_checks())).select(
        *FACT_COLUMNS, *FACT_IDENTITY, "LoadDay", "reason", *by
    )


def fact_orders(
    src: Sources, day: dt.date, watermark: dt.datetime | None, lookback: bool
) -> DataFrame:
    """Headers of the orders that the load on ``day`` takes.

    Orders dated in ``(watermark, day]`` and entered by the end of ``day``.
    With ``lookback``, also orders dated on or before the watermark that were
    entered after the end of the watermark day (so no earlier load could see
    them) and by the end of ``day``. One scan serves both.
    """
    end = midnight(day + dt.timedelta(days=1))
    if watermark is None or not lookback:
        return orders_between(src, day, watermark, end)
    previous_end = watermark + dt.timedelta(days=1)
    late = (F.col("order_date") <= ntz(watermark)) & (F.col("modified_date") >= ntz(previous_end))
    on_time = F.col("order_date") > ntz(watermark)
    return orders_between(src, day, None, end).where(on_time | late)


def hot_fact_keys(src: Sources, day: dt.date, watermark: dt.datetime | None) -> dict[str, list]:
    """Business keys that many orders or lines of a load window share, such as a large customer or a best-seller."""
    headers = src.valid("sales_order_header").where(F.col("order_date") <= ntz(day))
    details = src.valid("sales_order_detail")
    if watermark is not None:
        headers = headers.where(F.col("order_date") > ntz(watermark))
        details = details.where(id_range(headers))
    names = {"customer_id": "CustomerID", "sales_person_id": "EmployeeID", "territory_id": "TerritoryID"}
    found = hot_values(headers, list(names)) | hot_values(details, ["product_id"])
    return {names.get(c, "ProductID"): values for c, values in found.items()}


def load_facts(
    wh: Warehouse,
    src: Sources,
    day: dt.date,
    settings: LoadSettings,
    dims: Warehouse | None = None,
) -> Unit | None:
    """Append the facts of ``day`` after the logged watermark.

    Requires the four dimensions to be loaded for ``day`` in ``dims`` (default
    ``wh``; a separate fact table, such as a look-back variant, can share the
    dimensions of another warehouse). The watermark is the latest logged fact
    day of ``wh``; the first load has none. The log row is appended only after
    the facts and quarantine are written.
    """
    dims = dims or wh
    dk = key_of(day)
    if wh.is_logged("FactSales", dk):
        return None
    missing = [t for t in REFRESH_ORDER if not dims.is_logged(t, dk)]
    if missing:
        raise RuntimeError(f"load dimensions {missing} for {dk} before its facts")
    last = wh.last_load("FactSales")
    watermark = None
    if last is not None:
        if last > dk:
            raise ValueError(f"FactSales is already loaded through {last}; cannot load {dk}")
        watermark = watermark_timestamp(dims, last)
        if watermark is None:
            raise ValueError(f"watermark {last} is not a calendar day")

    run = wh.new_run_id()
    hot = hot_fact_keys(src, day, watermark)
    orders, keys = fact_orders(src, day, watermark, settings.lookback), dimension_keys(dims, dk)
    lines = lines_of(src, keyed_orders(orders, keys, hot=hot), None if watermark is None else id_range(orders))
    staged = stage_fact_lines(lines, src, day, hot=hot["ProductID"], carry=ORDER_KEY_COLUMNS)
    keyed = resolve_fact_keys(staged, keys, settings.calendar, dk, hot=hot)
    with early_filter(wh.spark, orders.count()):
        stage_path, _ = wh.write("stage", "FactSales", dk, run, keyed)
    stage = wh.spark.read.parquet(stage_path)
    written = wh.write_unit("FactSales", dk, run, stage, fact_part())
    if settings.after_write:
        settings.after_write("FactSales", dk)
    unit = Unit("FactSales", dk, run, written.kept, written.quarantined, last)
    wh.commit(unit)
    return unit


def recover_facts(
    wh: Warehouse, src: Sources, day: dt.date, settings: LoadSettings, dims: Warehouse | None = None
) -> Unit | None:
    """Try lines that earlier loads left out again, with the dimensions and costs of ``day``.

    Runs after the fact load of ``day``. Lines that now pass are appended to the
    facts with the day on which they were due; the others wait for the next
    load day. What waits is kept as the stage of this step, so each run reads
    only the order lines of the load before and those still waiting.
    """
    dims = dims or wh
    dk = key_of(day)
    earlier = [u for u in wh.units("FactSales") if u.day_key < dk]
    if not earlier or wh.is_logged(RECOVERED, dk):
        return None
    last = earlier[-1]
    watermark = watermark_timestamp(dims, last.watermark_before) if last.watermark_before else None
    waiting = _without(order_lines(src, day_of(last.day_key), watermark), wh.kept_by("FactSales", last.day_key))
    if wh.is_logged(RECOVERED, last.day_key):
        still = _without(wh.load_input(RECOVERED, last.day_key), wh.kept_by(RECOVERED, last.day_key))
        waiting = waiting.unionByName(still)
    run = wh.new_run_id()
    path, _ = wh.write("stage", RECOVERED, dk, run, waiting)
    staged = stage_fact_lines(wh.spark.read.parquet(path), src, day)
    keyed = resolve_fact_keys(staged, dimension_keys(dims, dk), settings.calendar, dk).where("reason is null")
    due = covering_load(F.col("OrderDate"), [day_of(u.day_key) for u in earlier])
    written = wh.write_unit(RECOVERED, dk, run, keyed.withColumn("due_day", due), F.lit("kept"))
    if settings.after_write:
        settings.after_write(RECOVERED, dk)
    unit = Unit(RECOVERED, dk, run, written.kept, 0, last.day_key)
    wh.commit(unit)
    return unit


def _without(lines: DataFrame, facts: DataFrame | None) -> DataFrame:
    """Order lines that are not among ``facts``."""
    if facts is None:
        return lines
    return lines.join(facts, lines["sales_order_detail_id"] == facts["SalesOrderDetailID"], "left_anti")


def load_dimensions(wh: Warehouse, src: Sources, day: dt.date, settings: LoadSettings) -> None:
    """Load the four dimensions of ``day`` as concurrent Spark jobs.

    The dimensions do not depend on each other, so their jobs share the
    cluster instead of queueing; any failure is raised after the others end,
    and only the finished dimensions are logged.
    """
    pending = [t for t in REFRESH_ORDER if not wh.is_logged(t, key_of(day))]
    if settings.parallel_dimensions and len(pending) > 1:
        with ThreadPoolExecutor(max_workers=len(pending)) as pool:
            futures = [pool.submit(load_dimension, wh, src, t, day, settings) for t in pending]
        for f in futures:
            f.result()
    else:
        for table in pending:
            load_dimension(wh, src, table, day, settings)


def initial_load(wh: Warehouse, src: Sources, day: dt.date, settings: LoadSettings) -> None:
    """Calendar, the four dimensions and the first facts of ``day``."""
    build_calendar(wh, settings)
    load_dimensions(wh, src, day, settings)
    load_facts(wh, src, day, settings)


def load_day(wh: Warehouse, src: Sources, day: dt.date, settings: LoadSettings) -> None:
    """Refresh the four dimensions for ``day``, then load its facts."""
    load_dimensions(wh, src, day, settings)
    load_facts(wh, src, day, settings)


def run_cycle(
    wh: Warehouse,
    src: Sources,
    days: list[dt.date] | None = None,
    settings: LoadSettings | None = None,
) -> Warehouse:
    """First load on the first extract day, then one load per later day.

    ``days`` defaults to the extract days found in the sources. Safe to call
    again after a stop: logged steps are skipped.
    """
    settings = settings or LoadSettings()
    days = days or src.extract_days()
    initial_load(wh, src, days[0], settings)
    for day in days[1:]:
        load_day(wh, src, day, settings)
    return wh


def reload_from(
    wh: Warehouse, src: Sources, day: dt.date, days: list[dt.date] | None = None, settings: LoadSettings | None = None
) -> Warehouse:
    """Load ``day`` again, for example after its extract was corrected, and every later day that builds on it.

    What these days wrote before no longer counts. If the reload stops, running
    the cycle again finishes it.
    """
    wh.withdraw(key_of(day))
    return run_cycle(wh, src, days, settings)


def withdraw_changed_days(
    wh: Warehouse, src: Sources, days: list[dt.date], lookback: bool = False
) -> dt.date | None:
    """Take back what was loaded from rows that have changed since; the next cycle loads these days again.

    That is the first load day with other source rows than before, or with steps
    missing before a loaded day, and every later one. Returns it, or None if all
    that is loaded still holds. Rows count, not their order or files; while no
    file has changed, none is read.
    """
    keys = [key_of(d) for d in days]
    noted = wh.noted_sources()
    files = file_digest(src)
    logged: dict[str, set[int]] = {}
    for u in wh.units():
        if u.table in LOGGED_TABLES:
            logged.setdefault(u.table, set()).add(u.day_key)
    stale = {k for done in logged.values() for k in [*keys, *done] if k < max(done) and k not in done or k in done and k not in keys}
    same_files = noted is not None and files is not None and noted[:2] == (keys, files)
    if not same_files:
        now = {(r["source"], r["day"]): r["digest"] for r in row_digests(src, days, lookback).collect()}
        loaded = set().union(*logged.values())
        stale |= loaded & {key_of(d) for d in changed_days(noted[2] if noted else {}, now, days)}
    first = min(stale, default=None)
    if first is not None:
        wh.withdraw(first)
    # Noted only after the withdrawal: if a run stops in between, the next one finds the change again.
    if not same_files:
        wh.note_sources(keys, files, now)
    return first and day_of(first)


def load_changes(
    wh: Warehouse, src: Sources, days: list[dt.date] | None = None, settings: LoadSettings | None = None
) -> list[dt.date]:
    """Bring the warehouse up to date with its sources: load missing and changed days, and those after them.

    Returns the days that were loaded.
    """
    days = days or src.extract_days()
    withdraw_changed_days(wh, src, days)
    due = [d for d in days if not all(wh.is_logged(t, key_of(d)) for t in LOGGED_TABLES)]
    run_cycle(wh, src, days, settings)
    return due


def timed_cycle(wh: Warehouse, src: Sources, settings: LoadSettings | None = None) -> list[tuple[int, str, int, float]]:
    """Run the cycle into an empty warehouse, one step after another.

    Returns load day, table, rows that the step took in and its seconds.
    """
    settings = settings or LoadSettings()
    steps = []

    def timed(day: dt.date, table: str, step: Callable[[], object], taken: Callable[[], DataFrame]) -> None:
        start = time.perf_counter()
        step()
        seconds = time.perf_counter() - start
        steps.append((key_of(day), table, taken().count(), seconds))

    days = src.extract_days()
    timed(days[0], "DimDate", lambda: build_calendar(wh, settings), wh.calendar)
    for day in days:
        for table in REFRESH_ORDER:
            timed(day, table, lambda: load_dimension(wh, src, table, day, settings), lambda: wh.stage(table, key_of(day)))
        timed(day, "FactSales", lambda: load_facts(wh, src, day, settings), lambda: wh.stage("FactSales", key_of(day)))
    return steps
