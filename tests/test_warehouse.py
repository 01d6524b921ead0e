"""The load cycle on the smallest sample: invariants, retries and plans."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starload import jobs
from starload.plans import audits, reports
from starload.plans.loads import FACT_COLUMNS, LoadSettings, load_facts, run_cycle
from starload.plans.staging import order_lines
from starload.plans.warehouse import LoadInterrupted, Warehouse
from starload.session import shared_folder
from starload.sources.extracts import Sources


@pytest.fixture(scope="module")
def src(spark, data_dir):
    return Sources(spark, os.path.join(data_dir, "sf0.001"))


@pytest.fixture(scope="module")
def wh(spark, src):
    w = Warehouse(spark, f"{shared_folder(spark)}/test-cycle")
    return run_cycle(w, src)


def facts_set(w):
    return sorted(tuple(r) for r in w.facts().select(*FACT_COLUMNS, "LoadDay").collect())


def test_every_line_loads_once_and_checks_pass(wh):
    facts = wh.facts()
    assert facts.count() == facts.select("SalesOrderDetailID").distinct().count()
    assert audits.fact_foreign_keys(wh).count() == 0
    assert audits.dimension_key_unique(wh).count() == 0
    assert wh.facts().where(F.col("Quantity") <= 0).count() == 0
    assert wh.facts().where(F.col("C_ID").isNull() | F.col("P_ID").isNull() | F.col("T_ID").isNull()
                            | F.col("D_ID").isNull()).count() == 0


def test_log_has_one_row_per_table_and_day(wh, src):
    days = [int(d.strftime("%Y%m%d")) for d in src.extract_days()]
    log = sorted(tuple(r) for r in wh.load_log().collect())
    tables = ["DimCustomer", "DimEmployee", "DimProduct", "DimTerritory", "FactSales"]
    assert log == sorted((t, d) for t in tables for d in days)


def test_each_load_splits_its_lines_into_facts_and_quarantine(wh):
    for u in wh.units("FactSales"):
        staged = wh.stage("FactSales", u.day_key).count()
        assert staged == u.rows_written + u.rows_quarantined


def test_rerun_changes_nothing(spark, wh, src):
    before = facts_set(wh)
    again = run_cycle(Warehouse(spark, wh.root), src)
    assert facts_set(again) == before
    assert again.load_log().count() == wh.load_log().count()


def test_open_customers_equal_the_last_extract(wh, src):
    last = src.extract_days()[-1]
    from starload.operators.scd2 import split_snapshot
    from starload.plans.star import CUSTOMER, STAGERS

    members, _ = split_snapshot(STAGERS["DimCustomer"](src, last), CUSTOMER)
    current = wh.dimension("DimCustomer").where(F.col("ValidTo") == 99991231)

    def keyed(df):
        return sorted(
            (r["CustomerID"], r["Type"], (r["Name"] or "").rstrip().lower(), r["TerritoryName"].rstrip().lower())
            for r in df.collect()
        )

    assert keyed(current) == keyed(members)


@pytest.mark.parametrize("stop_table", ["DimProduct", "FactSales"])
def test_a_stopped_load_resumes_to_the_same_warehouse(spark, wh, src, stop_table):
    days = src.extract_days()
    w = Warehouse(spark, f"{shared_folder(spark)}/test-resume-{stop_table}")
    stop = (stop_table, int(days[1].strftime("%Y%m%d")))

    def stop_once(table, day_key, seen=[]):
        if (table, day_key) == stop and not seen:
            seen.append(1)
            raise LoadInterrupted(table)

    with pytest.raises(LoadInterrupted):
        run_cycle(w, src, days, LoadSettings(after_write=stop_once))
    assert not Warehouse(spark, w.root).is_logged(*stop)
    resumed = run_cycle(Warehouse(spark, w.root), src, days)
    assert facts_set(resumed) == facts_set(wh)
    for table in ("DimCustomer", "DimProduct"):
        cols = [c for c in wh.dimension(table).columns]
        assert sorted(map(tuple, resumed.dimension(table).select(*cols).collect())) == sorted(
            map(tuple, wh.dimension(table).select(*cols).collect())
        )


def test_incremental_loads_reconcile_with_one_pass(spark, wh, data_dir):
    out = jobs.reconcile_incremental_with_full_load(spark, os.path.join(data_dir, "sf0.001"))
    assert out.count() == 3
    assert out.where(~F.col("matches")).count() == 0


def test_lookback_adds_exactly_the_late_lines(spark, wh, src):
    days = src.extract_days()
    w = Warehouse(spark, f"{shared_folder(spark)}/test-lookback")
    run_cycle(w, src, days, LoadSettings(lookback=True))
    shared = Warehouse(spark, f"{shared_folder(spark)}/test-lookback-shared")
    for d in days:
        load_facts(shared, src, d, LoadSettings(lookback=True), dims=wh)
    assert sorted(map(tuple, shared.facts().select(*FACT_COLUMNS, "LoadDay").collect())) == sorted(
        map(tuple, w.facts().select(*FACT_COLUMNS, "LoadDay").collect())
    )
    base = {r[0] for r in wh.facts().select("SalesOrderDetailID").collect()}
    more = {r[0]: r[1] for r in w.facts().select("SalesOrderDetailID", "LoadDay").collect()}
    assert base <= set(more)
    extra = set(more) - base
    late = audits.late_order_lines(src, days).where(
        (F.col("missed_load") < int(days[-1].strftime("%Y%m%d")))
        & (F.col("EnteredAt") < dt.datetime.combine(days[-1] + dt.timedelta(days=1), dt.time()))
    )
    late_ids = {r[0] for r in late.select("SalesOrderDetailID").collect()}
    assert extra <= late_ids and extra
    assert w.facts().count() == len(more)


def test_watermark_filter_reaches_the_header_scan(src):
    day = src.extract_days()[1]
    plan = order_lines(src, day, dt.datetime(2023, 6, 30))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "order_date" in plan.split("PushedFilters")[1]


def test_plans_have_no_cartesian_product_or_python(wh):
    for df in (
        reports.rolling_30_day_revenue(wh),
        reports.revenue_by_year_territory_group(wh),
        reports.dimension_change_activity(wh, [dt.date(2023, 11, 9)]),
        audits.as_of_keys(wh),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert node not in plan


def test_approximate_reports_meet_their_bounds(wh):
    products = wh.dimension("DimProduct").select("P_ID", F.col("ProductID").alias("PID"))
    customers = wh.dimension("DimCustomer").select("C_ID", F.col("CustomerID").alias("CID"))
    groups = wh.dimension("DimTerritory").select("T_ID", "Group")
    f = (
        wh.facts()
        .join(products, "P_ID")
        .join(customers, "C_ID")
        .join(groups, "T_ID")
        .withColumn("Year", (F.col("D_ID") / 10000).cast("int"))
        .withColumn("Month", ((F.col("D_ID") / 100).cast("int") % 100).cast("int"))
    )

    exact = {
        (r["Year"], r["Month"], r["Group"]): r["c"]
        for r in f.groupBy("Year", "Month", "Group").agg(F.countDistinct("CID").alias("c")).collect()
    }
    for r in reports.approx_distinct_customers_by_month(wh).collect():
        true = exact[(r["Year"], r["Month"], r["Group"])]
        assert abs(r["customers"] - true) <= 0.05 * true
        if true < 100:
            assert r["customers"] == true

    totals = {}
    for r in f.select("Year", "Group", "Total").collect():
        totals.setdefault((r["Year"], r["Group"]), []).append(r["Total"])
    for r in reports.approx_line_total_quantiles(wh).collect():
        values = totals[(r["Year"], r["Group"])]
        n = len(values)
        assert r["lines"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            rank = sum(1 for x in values if x <= v)
            assert abs(rank - q * n) <= 0.01 * n + 1

    counts = {(r["Year"], r["PID"]): r["count"] for r in f.groupBy("Year", "PID").count().collect()}
    per_year = {}
    for (year, _), c in counts.items():
        per_year[year] = per_year.get(year, 0) + c
    got = {(r["Year"], r["ProductID"]): r["est_lines"] for r in reports.approx_top_products(wh).collect()}
    for (year, pid), c in counts.items():
        n = per_year[year]
        if c >= 0.01 * n:
            assert (year, pid) in got
        if c < 0.005 * n:
            assert (year, pid) not in got
        if (year, pid) in got:
            assert abs(got[(year, pid)] - c) <= 0.005 * n
