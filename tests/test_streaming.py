"""Streaming front ends on the smallest sample."""

import os

import pytest
from pyspark.sql import functions as F

from starload import jobs
from starload.plans import audits
from starload.sources.extracts import Sources


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_streamed_facts_load_each_line_once_and_resume_without_repeats(spark, source):
    first = jobs.stream_order_lines_to_facts(spark, source)
    ids = [r[0] for r in first.select("SalesOrderDetailID").collect()]
    assert ids and len(ids) == len(set(ids))
    assert first.where(F.col("LoadDay").isNotNull()).count() == 0
    assert first.where(F.col("Quantity") <= 0).count() == 0
    again = jobs.stream_order_lines_to_facts(spark, source)
    assert again.count() == len(ids)


def test_streamed_facts_point_to_existing_versions_and_order_days(spark, source):
    """Every streamed fact's identity matches a dimension version and its date key is the order day."""
    streamed = jobs.stream_order_lines_to_facts(spark, source)
    wh = jobs.loaded_warehouse(spark, source)
    customers = wh.dimension("DimCustomer").select(F.col("CustomerID"), F.col("Type").alias("CustomerType"))
    products = wh.dimension("DimProduct").select("ProductID")
    unmatched = streamed.join(customers.distinct(), ["CustomerID", "CustomerType"], "left_anti").count()
    assert unmatched == 0
    assert streamed.join(products.distinct(), "ProductID", "left_anti").count() == 0
    header = Sources(spark, source).valid("sales_order_header").select("sales_order_id", "order_date")
    detail = Sources(spark, source).valid("sales_order_detail").select(
        F.col("sales_order_detail_id").alias("SalesOrderDetailID"), "sales_order_id"
    ).distinct()
    dated = streamed.join(detail, "SalesOrderDetailID").join(header, "sales_order_id")
    day_key = (F.year("order_date") * 10000 + F.month("order_date") * 100 + F.dayofmonth("order_date"))
    assert dated.where(F.col("D_ID") != day_key).count() == 0
    assert dated.count() == streamed.count()


def test_late_alerts_flag_the_orders_of_late_lines(spark, source):
    src = Sources(spark, source)
    days = src.extract_days()
    alerts = jobs.stream_late_order_alerts(spark, source)
    assert alerts.where(F.col("hours_late") < 0).count() == 0
    alerted = {r[0] for r in alerts.select("SalesOrderID").collect()}
    late = {r[0] for r in audits.late_order_lines(src, days).select("SalesOrderID").distinct().collect()}
    assert late <= alerted
    assert len(alerted) == alerts.count()


def test_upserts_never_close_a_member(spark, source):
    history = jobs.stream_dimension_upserts(spark, source)
    rows = history.collect()
    assert len({r["C_ID"] for r in rows}) == len(rows)
    closed_ids = {(r["CustomerID"], r["Type"]) for r in rows if r["ValidTo"] != 99991231}
    open_ids = {(r["CustomerID"], r["Type"]) for r in rows if r["ValidTo"] == 99991231}
    assert closed_ids <= open_ids


def test_upserts_end_with_the_last_extract_values(spark, source):
    from starload.operators.scd2 import split_snapshot
    from starload.plans.star import CUSTOMER, STAGERS

    src = Sources(spark, source)
    last = src.extract_days()[-1]
    members, _ = split_snapshot(STAGERS["DimCustomer"](src, last), CUSTOMER)
    expected = {
        (r["CustomerID"], r["Type"]): (r["Name"].rstrip(" ").lower(), r["TerritoryName"].rstrip(" ").lower())
        for r in members.collect()
    }
    history = jobs.stream_dimension_upserts(spark, source).where(F.col("ValidTo") == 99991231)
    current = {
        (r["CustomerID"], r["Type"]): (r["Name"].rstrip(" ").lower(), r["TerritoryName"].rstrip(" ").lower())
        for r in history.collect()
    }
    for ident, values in expected.items():
        assert current[ident] == values
