"""Loading a day again after its extract was corrected."""

import datetime as dt

from pyspark.sql import functions as F

from starload.plans.loads import reload_from, run_cycle
from starload.plans.reports import fact_products
from starload.plans.star import DIMENSIONS
from starload.plans.warehouse import Warehouse
from starload.session import shared_folder
from starload.sources.extracts import Sources


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_reloaded_day_equals_a_fresh_load_of_the_corrected_extract(spark, data_dir):
    folder, root = f"{data_dir}/sf0.001", shared_folder(spark)
    src = Sources(spark, folder)
    day = src.extract_days()[1]
    wh = run_cycle(Warehouse(spark, f"{root}/reloaded"), src)
    before = rows(fact_products(wh))
    # The correction is made up: all costs of the second extract double.
    cost = F.when(F.col("extract_date") == F.lit(day), F.col("standard_cost") * 2).otherwise(F.col("standard_cost"))
    product = src.raw("product").withColumn("standard_cost", cost.cast("decimal(19,4)"))
    corrected = Sources(spark, folder, {"product": product})
    fresh = run_cycle(Warehouse(spark, f"{root}/fresh"), corrected)
    reload_from(wh, corrected, day)
    again = Warehouse(spark, wh.root)
    assert rows(fact_products(again)) == rows(fact_products(fresh)) != before
    columns = DIMENSIONS["DimProduct"].history_columns[1:]
    assert rows(again.dimension("DimProduct").select(*columns)) == rows(fresh.dimension("DimProduct").select(*columns))
    log = rows(again.load_log())
    assert log == rows(fresh.load_log()) and len(log) == len(set(log)) == 15
