"""Runnable jobs: each takes a Spark session and a source folder.

The source folder holds one parquet file per order-entry table. Jobs that need
the loaded warehouse run the load cycle into a folder under the session's
``spark.checkpoint.dir`` (see :func:`starload.session.work_folder`). Loads are
logged and idempotent, so the first job builds the warehouse and later jobs
over the same sources reuse it; a stopped build resumes. Each job first looks
whether source tables have changed, and loads the days anew that this affects.

Load days are the extract days found in the sources: the first is the first
load, each later one a refresh followed by an incremental fact load.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import key_of, previous_day_key
from starload.operators import keys
from starload.operators.lookup import current_versions
from starload.operators.scd2 import enable_history, rejection_reason, scd2_merge_compat, snapshot_diff
from starload.plans import audits, orders, reports
from starload.plans.adjustments import adjust_for_returns
from starload.plans.loads import (
    FACT_COLUMNS,
    FACT_REASONS,
    ORDER_KEY_COLUMNS,
    LoadSettings,
    dimension_keys,
    initial_load,
    keyed_orders,
    load_changes,
    load_dimension,
    load_facts,
    recover_facts,
    resolve_fact_keys,
    run_cycle,
    timed_cycle,
    withdraw_changed_days,
)
from starload.plans import staging
from starload.plans.late_extracts import load_late_dimension
from starload.plans.star import DIMENSIONS, REFRESH_ORDER, STAGERS
from starload.plans.staging import stage_products
from starload.plans.warehouse import LoadInterrupted, Warehouse, empty_like
from starload.session import work_folder
from starload.sources.extracts import Sources, source_quarantine, validation_report

CYCLE_COLUMNS = [
    "SalesOrderDetailID",
    "CustomerID",
    "CustomerType",
    "ProductID",
    "EmployeeID",
    "TerritoryID",
    "D_ID",
    "Total",
    "Profit",
    "Quantity",
    "LoadDay",
]


# ---- shared set-up --------------------------------------------------------
def _days(src: Sources, at_least: int = 1) -> list[dt.date]:
    days = src.extract_days()
    if len(days) < at_least:
        raise ValueError(f"{src.source_dir} holds {len(days)} extracts; this job needs at least {at_least}")
    return days


def _warehouse(spark: SparkSession, source_dir: str, name: str = "warehouse") -> Warehouse:
    return Warehouse(spark, work_folder(spark, source_dir, name))


def loaded_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse after the full load cycle over every extract."""
    src = Sources(spark, source_dir)
    wh = _warehouse(spark, source_dir)
    load_changes(wh, src, _days(src))
    return wh


def first_loaded_warehouse(spark: SparkSession, source_dir: str) -> tuple[Warehouse, dt.date]:
    """The warehouse after (at least) the first load."""
    src = Sources(spark, source_dir)
    days = _days(src)
    wh = _warehouse(spark, source_dir)
    withdraw_changed_days(wh, src, days)
    initial_load(wh, src, days[0], LoadSettings())
    return wh, days[0]


def _write_stage(wh: Warehouse, table: str, day: dt.date, df: DataFrame) -> DataFrame:
    run = wh.new_run_id()
    path, rows = wh.write("stage", table, key_of(day), run, df)
    wh.register_stage(table, key_of(day), run, rows)
    return wh.spark.read.parquet(path)


def _stage_all_extracts(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    src = Sources(spark, source_dir)
    wh = _warehouse(spark, source_dir)
    parts = [
        _write_stage(wh, table, d, STAGERS[table](src, d)).select(F.lit(d).alias("ExtractDate"), "*")
        for d in _days(src)
    ]
    return reduce(DataFrame.unionByName, parts)


def _written(wh: Warehouse, table: str, day_key: int, df: DataFrame) -> DataFrame:
    """``df`` written as a table of its own beside the star, and read back."""
    path, _ = wh.write("derived", table, day_key, wh.new_run_id(), df)
    return wh.spark.read.parquet(path)


def _facts_with_identity(wh: Warehouse) -> DataFrame:
    return wh.facts().select(*CYCLE_COLUMNS)


# ---- sources and staging --------------------------------------------------
def read_source_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation report per source table and extract; quarantined rows are written."""
    wh = _warehouse(spark, source_dir, "source-checks")
    run = wh.new_run_id()
    wh.write("quarantine", "sources", 0, run, source_quarantine(spark, source_dir))
    path, _ = wh.write("", "validation_report", 0, run, validation_report(spark, source_dir))
    return spark.read.parquet(path)


def stage_dim_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stage_all_extracts(spark, source_dir, "DimTerritory")


def stage_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stage_all_extracts(spark, source_dir, "DimCustomer")


def stage_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stage_all_extracts(spark, source_dir, "DimProduct")


def stage_dim_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stage_all_extracts(spark, source_dir, "DimEmployee")


def stage_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact input of the first load day, without a lower bound."""
    src = Sources(spark, source_dir)
    day = _days(src)[0]
    wh = _warehouse(spark, source_dir)
    return _write_stage(wh, "FactSalesLines", day, staging.stage_fact_sales(src, day, None))


def assign_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys for products of the first extract, then for products new in the second."""
    src = Sources(spark, source_dir)
    days = _days(src, at_least=2)
    first = stage_products(src, days[0]).select("ProductID").distinct()
    second = stage_products(src, days[1]).select("ProductID").distinct().join(first, "ProductID", "left_anti")
    keyed_first = keys.assign_surrogate_keys(first, "P_ID", ["ProductID"]).checkpoint()
    n = keyed_first.count()
    keyed_second = keys.assign_surrogate_keys(second, "P_ID", ["ProductID"], after=n)
    return keyed_first.select("ProductID", F.lit(1).alias("Batch"), "P_ID").unionByName(
        keyed_second.select("ProductID", F.lit(2).alias("Batch"), "P_ID")
    )


# ---- first load -----------------------------------------------------------
def _initial_dimension(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    wh, day = first_loaded_warehouse(spark, source_dir)
    return wh.dimension(table, key_of(day)).select(*DIMENSIONS[table].columns)


def initial_load_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _initial_dimension(spark, source_dir, "DimCustomer")


def initial_load_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _initial_dimension(spark, source_dir, "DimProduct")


def initial_load_dim_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    return _initial_dimension(spark, source_dir, "DimEmployee")


def initial_load_dim_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    return _initial_dimension(spark, source_dir, "DimTerritory")


def initial_load_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    wh, day = first_loaded_warehouse(spark, source_dir)
    return wh.facts().where(F.col("LoadDay") == key_of(day)).select(*FACT_COLUMNS)


def initial_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows written and quarantined per warehouse table by the first load."""
    wh, day = first_loaded_warehouse(spark, source_dir)
    dk = key_of(day)
    rows = [("DimDate", wh.calendar().count(), 0)]
    for u in wh.units():
        if u.day_key == dk:
            rows.append((u.table, u.rows_written, u.rows_quarantined))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, rows_quarantined bigint")


def enable_dimension_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-loaded territories, written anew with validity columns opened from the history start."""
    wh, day = first_loaded_warehouse(spark, source_dir)
    loaded = wh.dimension("DimTerritory", key_of(day)).select(*DIMENSIONS["DimTerritory"].columns)
    return _written(wh, "DimTerritoryHistory", key_of(day), enable_history(loaded, LoadSettings().history_start))


# ---- history ----------------------------------------------------------------
def _history(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return loaded_warehouse(spark, source_dir).dimension(table).select(*DIMENSIONS[table].history_columns)


def refresh_dim_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    return _history(spark, source_dir, "DimTerritory")


def refresh_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _history(spark, source_dir, "DimProduct")


def refresh_dim_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    return _history(spark, source_dir, "DimEmployee")


def refresh_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _history(spark, source_dir, "DimCustomer")


def load_late_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer history if the second extract arrives only after all later ones were loaded."""
    src = Sources(spark, source_dir)
    days = _days(src, at_least=3)
    wh = _warehouse(spark, source_dir, f"late-extract-{Warehouse.new_run_id()}")
    for day in [days[0], *days[2:]]:
        load_dimension(wh, src, "DimCustomer", day, LoadSettings())
    load_late_dimension(wh, src, "DimCustomer", days[1])
    return wh.dimension("DimCustomer").select(*DIMENSIONS["DimCustomer"].history_columns)


def customer_territory_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Territory and sales group of every customer, period by period."""
    return reports.customer_territory_timeline(loaded_warehouse(spark, source_dir))


def versions_closed_on(spark: SparkSession, source_dir: str) -> DataFrame:
    """Territory versions closed by the first refresh (valid through the day before it)."""
    src = Sources(spark, source_dir)
    days = _days(src, at_least=2)
    history = loaded_warehouse(spark, source_dir).dimension("DimTerritory")
    closed_on = previous_day_key(days[1])
    return history.where(F.col("ValidTo") == closed_on).select(*DIMENSIONS["DimTerritory"].history_columns)


def current_dimension_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    history = loaded_warehouse(spark, source_dir).dimension("DimCustomer")
    return current_versions(history).select(
        "C_ID", "CustomerID", "Type", "Name", "CountryCode", "TerritoryName", "ValidFrom"
    )


def dimension_snapshot_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products new, changed or deleted between the first two extracts."""
    src = Sources(spark, source_dir)
    days = _days(src, at_least=2)
    spec = DIMENSIONS["DimProduct"]
    return snapshot_diff(stage_products(src, days[0]), stage_products(src, days[1]), spec)


def refresh_same_extract_twice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer versions that change when the first refresh runs again on the same extract."""
    src = Sources(spark, source_dir)
    days = _days(src, at_least=2)
    wh = loaded_warehouse(spark, source_dir)
    dk = key_of(days[1])
    history = wh.dimension("DimCustomer", dk)
    staged = wh.load_input("DimCustomer", dk)
    return audits.refresh_again_differences(
        history, staged, DIMENSIONS["DimCustomer"], days[1], ["CustomerID", "Type", "ValidFrom"]
    )


def refresh_history_compat_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Literal set-difference history of all four dimensions over the later extracts.

    Starts from the first-loaded dimensions and applies the compatible refresh
    to each later extract's stage. A new member staged more than once gets as many
    open versions. One row per version: dimension, surrogate
    key, business identity as text, validity.
    """
    src = Sources(spark, source_dir)
    days = _days(src)
    wh = loaded_warehouse(spark, source_dir)
    parts = []
    for table in REFRESH_ORDER:
        spec = DIMENSIONS[table]
        history = wh.dimension(table, key_of(days[0])).select(*spec.history_columns)
        for day in days[1:]:
            staged = wh.load_input(table, key_of(day)).where(rejection_reason(spec).isNull())
            history = scd2_merge_compat(history, staged, spec, day).checkpoint()
        ident = F.concat_ws("|", *[F.col(c).cast("string") for c in spec.identity])
        parts.append(
            history.select(
                F.lit(table).alias("dimension"),
                F.col(spec.surrogate).alias("key_value"),
                ident.alias("identity"),
                "ValidFrom",
                "ValidTo",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def point_in_time_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products as they stood the day before the first refresh and on each refresh day."""
    src = Sources(spark, source_dir)
    days = _days(src, at_least=2)
    wh = loaded_warehouse(spark, source_dir)
    keys = [previous_day_key(days[1])] + [key_of(d) for d in days[1:]]
    return audits.point_in_time(wh.dimension("DimProduct"), keys, DIMENSIONS["DimProduct"])


def dimension_change_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    days = _days(src)
    return reports.dimension_change_activity(loaded_warehouse(spark, source_dir), days[1:])


def dimension_history_depth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members per dimension by number of versions after the cycle."""
    return reports.dimension_history_depth(loaded_warehouse(spark, source_dir))


def customer_territory_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_territory_moves(loaded_warehouse(spark, source_dir))


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_price_history(loaded_warehouse(spark, source_dir))


# ---- fact loads ---------------------------------------------------------------
def incremental_fact_sales_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts appended by the first incremental load (the second extract day)."""
    src = Sources(spark, source_dir)
    days = _days(src, at_least=2)
    wh = loaded_warehouse(spark, source_dir)
    return wh.facts().where(F.col("LoadDay") == key_of(days[1])).select(*FACT_COLUMNS)


def warehouse_load_cycle(spark: SparkSession, source_dir: str) -> DataFrame:
    return _facts_with_identity(loaded_warehouse(spark, source_dir))


def resume_interrupted_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load log of a cycle stopped once between a fact write and its log row, then resumed."""
    src = Sources(spark, source_dir)
    days = _days(src, at_least=2)
    wh = Warehouse(spark, work_folder(spark, source_dir, f"resume-{Warehouse.new_run_id()}"))
    stop_at = ("FactSales", key_of(days[1]))
    stopped: list[tuple[str, int]] = []

    def stop_once(table: str, day_key: int) -> None:
        if (table, day_key) == stop_at and not stopped:
            stopped.append(stop_at)
            raise LoadInterrupted(f"stopped after writing {table} {day_key}")

    try:
        run_cycle(wh, src, days, LoadSettings(after_write=stop_once))
    except LoadInterrupted:
        pass
    run_cycle(Warehouse(spark, wh.root), src, days, LoadSettings())
    return Warehouse(spark, wh.root).load_log()


def last_load_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest logged day per table as of the first refresh day, as a timestamp."""
    src = Sources(spark, source_dir)
    days = _days(src)
    wh = loaded_warehouse(spark, source_dir)
    through = key_of(days[1]) if len(days) > 1 else key_of(days[0])
    latest = (
        wh.load_log()
        .where(F.col("LastLoadDate") <= through)
        .groupBy("Table")
        .agg(F.max("LastLoadDate").alias("LastLoadDate"))
    )
    calendar = wh.calendar().select(F.col("D_ID").alias("LastLoadDate"), F.col("Date").alias("Watermark"))
    return latest.join(F.broadcast(calendar), "LastLoadDate", "left").select("Table", "LastLoadDate", "Watermark")


def lookback_reload_late_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact loads that also pick up late-entered lines, each once.

    The dimensions do not depend on the facts, so this fact table shares the
    dimensions of the main warehouse and keeps only its own fact units and log.
    """
    src = Sources(spark, source_dir)
    dims = loaded_warehouse(spark, source_dir)
    wh = _warehouse(spark, source_dir, "lookback")
    settings = LoadSettings(lookback=True)
    withdraw_changed_days(wh, src, _days(src), lookback=True)
    for day in _days(src):
        load_facts(wh, src, day, settings, dims=dims)
    return _facts_with_identity(wh)


def load_voids_and_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts that take back void orders and returned goods, appended after the fact load of each day.

    The facts go to a table of their own that shares the dimensions of the cycle.
    """
    src = Sources(spark, source_dir)
    dims = loaded_warehouse(spark, source_dir)
    wh = _warehouse(spark, source_dir, "facts-net-of-returns")
    withdraw_changed_days(wh, src, _days(src))
    for day in _days(src):
        load_facts(wh, src, day, LoadSettings(), dims=dims)
        adjust_for_returns(wh, src, day)
    adjusting = wh.adjusting_facts()
    rows = empty_like(wh.facts()) if adjusting is None else adjusting
    return rows.select("SalesOrderDetailID", "LoadDay", "Quantity", "Total", "Profit")


def order_fulfilment_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order in one row, from entry to delivery, to watch backlog and delivery speed."""
    wh = _warehouse(spark, source_dir)
    return _written(wh, "order_fulfilment", 0, orders.fulfilment(Sources(spark, source_dir)))


def doubtful_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returns that can't be right, to look at before they reduce revenue."""
    return orders.doubtful_returns(Sources(spark, source_dir))


def retry_unresolved_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines loaded later than due, once their customer or product had reached the warehouse.

    The facts go to a table of their own that shares the dimensions of the cycle.
    """
    dims = loaded_warehouse(spark, source_dir)
    src = Sources(spark, source_dir)
    facts = _warehouse(spark, source_dir, "facts-recovered")
    withdraw_changed_days(facts, src, _days(src))
    for day in _days(src):
        load_facts(facts, src, day, LoadSettings(), dims=dims)
        recover_facts(facts, src, day, LoadSettings(), dims=dims)
    recovered = facts.recovered_facts()
    if recovered is None:
        recovered = empty_like(facts.facts()).withColumn("due_day", F.lit(None).cast("int"))
    return recovered.select(*CYCLE_COLUMNS[:-1], "due_day", "LoadDay")


def reconcile_incremental_with_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per load day: cycle facts against the same windows staged again in one pass."""
    src = Sources(spark, source_dir)
    days = _days(src)
    wh = loaded_warehouse(spark, source_dir)
    # One pass over the order lines for all windows; costs and keys of each
    # load day are tagged with the day and matched on it.
    per_day = [dimension_keys(wh, key_of(d)) for d in days]
    keys = {
        business_key: staging.tagged_by_day([(d, k[business_key]) for d, k in zip(days, per_day)])
        for business_key in per_day[0]
    }
    staged = staging.stage_fact_lines(
        staging.lines_of(src, keyed_orders(staging.windowed_orders(src, days), keys, by=("_load_day",))),
        src,
        days[0],
        costs=staging.tagged_by_day([(d, staging.product_costs(src, d)) for d in days]),
        by=("_load_day",),
        carry=ORDER_KEY_COLUMNS,
    )
    keyed = resolve_fact_keys(staged, keys, LoadSettings().calendar, None, by=("_load_day",))
    full = keyed.where(F.col("reason").isNull()).withColumn("LoadDay", F.col("_load_day"))

    def sums(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("LoadDay").agg(
            F.count(F.lit(1)).alias(f"{side}_rows"),
            F.sum("Total").alias(f"{side}_total"),
            F.sum("Profit").alias(f"{side}_profit"),
            F.sum("Quantity").cast("bigint").alias(f"{side}_quantity"),
        )

    days_df = spark.createDataFrame([(key_of(d),) for d in days], "LoadDay int")
    out = days_df.join(sums(wh.facts(), "cycle"), "LoadDay", "left").join(sums(full, "full"), "LoadDay", "left")
    out = out.select(
        "LoadDay",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("cycle_rows", "full_rows")],
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("cycle_total", "full_total", "cycle_profit", "full_profit")],
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("cycle_quantity", "full_quantity")],
    )

    def close(a: str, b: str):
        return F.abs(F.col(a) - F.col(b)) <= F.greatest(F.abs(F.col(a)), F.abs(F.col(b))) * 1e-6

    matches = (
        (F.col("cycle_rows") == F.col("full_rows"))
        & (F.col("cycle_quantity") == F.col("full_quantity"))
        & close("cycle_total", "full_total")
        & close("cycle_profit", "full_profit")
    )
    return out.withColumn("matches", matches).select(
        "LoadDay", "cycle_rows", "full_rows", "cycle_total", "full_total", "cycle_profit", "full_profit",
        "cycle_quantity", "full_quantity", "matches",
    )


def load_run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, source_dir)
    units = wh.units("FactSales")
    reasons = list(FACT_REASONS)
    base = spark.createDataFrame(
        [(u.day_key, u.watermark_before, u.rows_written) for u in units],
        "LoadDay int, watermark_before int, appended bigint",
    )
    quarantine = wh.quarantine("FactSales")
    if quarantine is None:
        counts = base.select("LoadDay", *[F.lit(0).cast("bigint").alias(r) for r in reasons])
    else:
        counts = quarantine.groupBy("LoadDay").agg(
            *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in reasons]
        )
    return base.join(counts, "LoadDay", "left").select(
        "LoadDay", "watermark_before", "appended", *[F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias(r) for r in reasons]
    )


# ---- audits and checks ----------------------------------------------------------
def check_fact_required_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    wh, day = first_loaded_warehouse(spark, source_dir)
    return audits.fact_required_keys(wh.stage("FactSales", key_of(day)))


def check_positive_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    days = _days(src)
    # Lines that pass are left out at the scan, so that the joins of the staging get few rows.
    failing = src.raw("sales_order_detail").where("order_qty <= 0")
    lines = staging.stage_fact_sales(Sources(spark, source_dir, {"sales_order_detail": failing}), days[0], None)
    return audits.positive_amounts(src, days, lines)


def check_fact_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.fact_foreign_keys(loaded_warehouse(spark, source_dir))


def check_dimension_key_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.dimension_key_unique(loaded_warehouse(spark, source_dir))


def check_text_max_length(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.text_max_length(loaded_warehouse(spark, source_dir))


def late_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return audits.late_order_lines(src, _days(src))


def orphan_source_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.orphan_source_references(Sources(spark, source_dir))


def customers_with_person_and_store(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return audits.customers_with_person_and_store(src, _days(src))


def conflicting_stage_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return audits.conflicting_stage_rows(src, _days(src))


def ambiguous_customer_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    wh, day = first_loaded_warehouse(spark, source_dir)
    dk = key_of(day)
    return audits.ambiguous_customer_lookups(wh.stage("FactSales", dk), wh.dimension("DimCustomer", dk))


def products_without_model_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return audits.products_without_model_sales(src, _days(src))


def deferred_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines dated after the latest fact load, per order day: the next load's backlog."""
    return audits.deferred_order_lines(Sources(spark, source_dir), loaded_warehouse(spark, source_dir))


def as_of_key_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.as_of_keys(loaded_warehouse(spark, source_dir))


# ---- reports over the star --------------------------------------------------------
def revenue_by_year_territory_group(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_year_territory_group(loaded_warehouse(spark, source_dir))


def monthly_sales_by_product_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_sales_by_product_model(loaded_warehouse(spark, source_dir))


def seller_performance_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.seller_performance_by_quarter(loaded_warehouse(spark, source_dir))


def top_products_by_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products_by_profit(loaded_warehouse(spark, source_dir))


def customer_type_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_type_revenue_share(loaded_warehouse(spark, source_dir))


def negative_profit_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.negative_profit_lines(loaded_warehouse(spark, source_dir))


def sales_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_weekday(loaded_warehouse(spark, source_dir))


def unassigned_seller_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.unassigned_seller_sales(loaded_warehouse(spark, source_dir))


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_lifetime_value(loaded_warehouse(spark, source_dir))


def territory_version_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.territory_version_sales(loaded_warehouse(spark, source_dir))


def employee_tenure_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.employee_tenure_bands(loaded_warehouse(spark, source_dir))


def rolling_30_day_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rolling_30_day_revenue(loaded_warehouse(spark, source_dir))


def year_over_year_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.year_over_year_growth(loaded_warehouse(spark, source_dir))


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_distinct_customers_by_month(loaded_warehouse(spark, source_dir))


def approx_line_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_line_total_quantiles(loaded_warehouse(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_top_products(loaded_warehouse(spark, source_dir))


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales cube for reporting tools, written as a table."""
    wh = loaded_warehouse(spark, source_dir)
    return _written(wh, "SalesCube", wh.last_load("FactSales"), reports.sales_cube(wh))


def customer_month_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly figures per customer for retention and churn reports, written as a table."""
    wh = loaded_warehouse(spark, source_dir)
    return _written(wh, "CustomerMonth", wh.last_load("FactSales"), reports.customer_month_snapshot(wh))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which products are bought on the same order, and how much more often than by chance."""
    lines = Sources(spark, source_dir).valid("sales_order_detail")
    orders = lines.select(F.col("sales_order_detail_id").alias("SalesOrderDetailID"), "sales_order_id")
    return reports.products_bought_together(loaded_warehouse(spark, source_dir), orders)


def account_for_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order line with the load that took it, or the reason why none did."""
    src = Sources(spark, source_dir)
    return audits.account_for_order_lines(src, loaded_warehouse(spark, source_dir), _days(src))


def load_step_timings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seconds and rows per second of every step of a load cycle into an empty warehouse."""
    wh = _warehouse(spark, source_dir, f"timed-{Warehouse.new_run_id()}")
    steps = timed_cycle(wh, Sources(spark, source_dir))
    rows = [(day, table, n, seconds, n / seconds) for day, table, n, seconds in steps]
    return spark.createDataFrame(rows, "LoadDay int, table_name string, rows bigint, seconds double, rows_per_second double")


# ---- streaming ----------------------------------------------------------------
def stream_order_lines_to_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines appended as facts by micro-batches of arriving order headers.

    Keys come from the dimension versions in force when each order was
    entered; progress is saved in a checkpoint, so running again continues
    the same stream instead of reloading it.
    """
    from starload.streaming.facts import StreamedFactLoad, run_fact_stream, stream_folder, table_stream

    src = Sources(spark, source_dir)
    days = _days(src)
    dims = loaded_warehouse(spark, source_dir)
    folder = stream_folder(spark, source_dir, "stream-facts")
    sink = Warehouse(spark, f"{folder}/sink")
    handler = StreamedFactLoad(dims, src, sink, days)
    run_fact_stream(table_stream(spark, source_dir, "sales_order_header"), handler, f"{folder}/checkpoint")
    return Warehouse(spark, sink.root).facts().select(*CYCLE_COLUMNS)


def stream_orders_and_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts from a stream of order headers and one of order lines, whichever arrives first.

    Lines whose header has not come are written to a table of their own.
    """
    from starload.streaming.facts import stream_folder, table_stream
    from starload.streaming.orders import JoinedLineLoad, run_order_streams, waiting_lines

    src = Sources(spark, source_dir)
    dims = loaded_warehouse(spark, source_dir)
    folder = stream_folder(spark, source_dir, "stream-orders-and-lines")
    sink = Warehouse(spark, f"{folder}/sink")
    headers, lines = (table_stream(spark, source_dir, t) for t in ("sales_order_header", "sales_order_detail"))
    run_order_streams(headers, lines, JoinedLineLoad(dims, src, sink, _days(src)), f"{folder}/checkpoint")
    sink.write("waiting", "FactSales", 0, sink.new_run_id(), waiting_lines(spark, f"{folder}/checkpoint"))
    return Warehouse(spark, sink.root).facts().select(*[c for c in CYCLE_COLUMNS if c != "LoadDay"])


def stream_late_order_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders entered after the load covering their date had run, flagged as they arrive.

    Written by an exactly-once file sink: a restart resumes from the
    checkpoint and never writes an alert twice.
    """
    from starload.streaming.facts import late_order_alerts, stream_folder, table_stream

    src = Sources(spark, source_dir)
    folder = stream_folder(spark, source_dir, "stream-alerts")
    alerts = late_order_alerts(table_stream(spark, source_dir, "sales_order_header"), _days(src))
    query = (
        alerts.writeStream.format("parquet")
        .option("path", f"{folder}/alerts")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/alerts")


def stream_dimension_upserts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer history after applying account and person edits as a stream of upserts.

    Starts from the first-loaded customer dimension; members are never closed
    by a micro-batch.
    """
    from starload.streaming.dimensions import CustomerUpserts, customer_edits
    from starload.streaming.facts import stream_folder, table_stream

    src = Sources(spark, source_dir)
    wh, day = first_loaded_warehouse(spark, source_dir)
    folder = stream_folder(spark, source_dir, "stream-upserts")
    handler = CustomerUpserts(src, Warehouse(spark, f"{folder}/history"))
    handler.seed(wh.dimension("DimCustomer", key_of(day)))
    edits = customer_edits(
        src, table_stream(spark, source_dir, "customer_account"), table_stream(spark, source_dir, "person")
    )
    query = (
        edits.writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    history = Warehouse(spark, handler.history.root)
    return history.dimension("DimCustomer").select(*DIMENSIONS["DimCustomer"].history_columns)
