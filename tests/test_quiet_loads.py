"""Loads over made-up extracts: a member leaves, nothing changes, a member joins, an extract is missing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starload.plans import reports
from starload.plans.loads import EmptyExtract, LoadSettings, load_dimension, run_cycle
from starload.plans.warehouse import Warehouse
from starload.session import shared_folder
from starload.sources.extracts import Sources

DAYS = [dt.date(2023, 6, 30), dt.date(2023, 11, 9), dt.date(2024, 3, 1), dt.date(2024, 4, 1), dt.date(2024, 5, 1)]


@pytest.fixture(scope="module")
def quiet(spark, data_dir):
    """The first extract again on later days; the highest territory leaves, and a new one joins on the fourth day."""
    folder = f"{shared_folder(spark)}/quiet-sources"
    for table in ("sales_territory", "product_model", "product", "person", "store", "customer_account", "employee"):
        first = spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").where(F.col("extract_date") == DAYS[0])
        copies = [first.withColumn("extract_date", F.lit(d)) for d in DAYS[:4]]
        if table == "sales_territory":
            top = first.agg(F.max("territory_id")).first()[0]
            copies[1:] = [c.where(F.col("territory_id") < top) for c in copies[1:]]
            joined = copies[3].limit(1).withColumns({"territory_id": F.lit(top + 1), "name": F.lit("Newland")})
            copies[3] = copies[3].union(joined.select(copies[3].columns))
        out = copies[0]
        for c in copies[1:]:
            out = out.union(c)
        out.write.parquet(f"{folder}/{table}.parquet")
    early = spark.read.parquet(f"{data_dir}/sf0.001/sales_order_header.parquet").where(F.col("order_date") <= F.lit(DAYS[0]))
    early.write.parquet(f"{folder}/sales_order_header.parquet")
    spark.read.parquet(f"{data_dir}/sf0.001/sales_order_detail.parquet").write.parquet(f"{folder}/sales_order_detail.parquet")
    return Sources(spark, folder)


@pytest.fixture(scope="module")
def loaded(spark, quiet):
    return run_cycle(Warehouse(spark, f"{shared_folder(spark)}/quiet-warehouse"), quiet, DAYS[:4])


def test_keys_of_members_that_left_are_not_given_again(loaded):
    history = loaded.dimension("DimTerritory")
    assert history.select("T_ID").distinct().count() == history.count()


def test_facts_stay_readable_after_loads_without_orders(loaded):
    empty = [u for u in loaded.units("FactSales") if not u.rows_written]
    assert empty and loaded.facts().count() == sum(u.rows_written for u in loaded.units("FactSales"))


def test_days_without_a_change_are_reported_with_zeros(loaded):
    rows = {(r["dimension"], r["LoadDay"]): r for r in reports.dimension_change_activity(loaded, DAYS[1:4]).collect()}
    assert len(rows) == 12
    quiet_day = rows["DimTerritory", 20240301]
    assert (quiet_day["opened"], quiet_day["changed"], quiet_day["removed"]) == (0, 0, 0)
    assert rows["DimTerritory", 20231109]["removed"] == 1 and rows["DimTerritory", 20240401]["opened"] == 1


def test_an_extract_without_rows_is_refused_unless_allowed(loaded, quiet):
    before = loaded.dimension("DimProduct").count()
    with pytest.raises(EmptyExtract):
        load_dimension(loaded, quiet, "DimProduct", DAYS[4], LoadSettings())
    assert loaded.dimension("DimProduct").count() == before and not loaded.is_logged("DimProduct", 20240501)
    load_dimension(loaded, quiet, "DimProduct", DAYS[4], LoadSettings(allow_empty_snapshot=True))
    assert loaded.open_versions("DimProduct").count() == 0
