"""A warehouse follows its sources: changed rows are noticed, and only the days that they affect are loaded again."""

from pyspark.sql import functions as F

from starload import jobs
from starload.functions.dates import key_of
from starload.plans.loads import LoadSettings, load_changes, load_dimension, run_cycle
from starload.plans.reports import fact_products
from starload.plans.warehouse import Warehouse
from starload.session import shared_folder
from starload.sources.extracts import Sources
from starload.sources.schemas import SOURCE_TABLES


def copy_tables(spark, source, target, **changed):
    for table in SOURCE_TABLES:
        df = changed.get(table, Sources(spark, source).raw(table))
        df.write.mode("overwrite").parquet(f"{target}/{table}.parquet")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_only_days_with_other_rows_are_loaded_again(spark, data_dir):
    given, root = f"{data_dir}/sf0.001", shared_folder(spark)
    folder = f"{root}/changing"
    copy_tables(spark, given, folder)
    src = Sources(spark, folder)
    days = src.extract_days()
    wh = Warehouse(spark, f"{root}/follows")
    assert load_changes(wh, src) == days
    assert load_changes(Warehouse(spark, wh.root), Sources(spark, folder)) == []
    shuffled = {t: src.raw(t).repartition(2, F.rand(1)) for t in ("sales_order_detail", "person")}
    copy_tables(spark, given, folder, **shuffled)
    assert load_changes(Warehouse(spark, wh.root), Sources(spark, folder)) == []
    # Made up: one order line of the last load window has another quantity.
    last = wh.facts().where(F.col("LoadDay") == key_of(days[-1])).agg(F.min("SalesOrderDetailID")).first()[0]
    lines = Sources(spark, given).raw("sales_order_detail")
    more = F.when(F.col("sales_order_detail_id") == last, F.col("order_qty") + 3).otherwise(F.col("order_qty"))
    copy_tables(spark, given, folder, sales_order_detail=lines.withColumn("order_qty", more.cast("smallint")))
    wh = Warehouse(spark, wh.root)
    assert load_changes(wh, Sources(spark, folder)) == days[-1:]
    fresh = run_cycle(Warehouse(spark, f"{root}/fresh-changed"), Sources(spark, folder))
    assert rows(fact_products(wh)) == rows(fact_products(fresh))
    # An order that no load has taken changes nothing.
    headers = Sources(spark, given).raw("sales_order_header")
    beyond = headers.limit(1).withColumns({"sales_order_id": F.lit(-1).cast("long"), "order_date": F.lit("2031-01-01").cast("timestamp_ntz")})
    copy_tables(spark, folder, f"{root}/later", sales_order_header=headers.union(beyond))
    assert load_changes(Warehouse(spark, wh.root), Sources(spark, f"{root}/later")) == []


def test_jobs_answer_from_corrected_tables(spark, data_dir):
    given, folder = f"{data_dir}/sf0.001", f"{shared_folder(spark)}/corrected-in-place"
    copy_tables(spark, given, folder)
    before = rows(jobs.current_dimension_versions(spark, folder))
    people = Sources(spark, given).raw("person")
    copy_tables(spark, given, folder, person=people.withColumn("last_name", F.lit("Corrected")))
    after = rows(jobs.current_dimension_versions(spark, folder))
    assert len(after) == len(before) and not any("Corrected" in str(r) for r in before)
    assert sum("Corrected" in str(r) for r in after) > len(after) / 2


def test_readers_see_the_newest_stage(spark, data_dir):
    src = Sources(spark, f"{data_dir}/sf0.001")
    wh = Warehouse(spark, f"{shared_folder(spark)}/restaged")
    day = load_dimension(wh, src, "DimTerritory", src.extract_days()[0], LoadSettings()).day_key
    loaded = rows(wh.stage("DimTerritory", day))
    one = wh.stage("DimTerritory", day).limit(1)
    run = wh.new_run_id()
    wh.write("stage", "DimTerritory", day, run, one)
    wh.register_stage("DimTerritory", day, run, 1)
    assert Warehouse(spark, wh.root).stage("DimTerritory", day).count() == 1
    assert rows(wh.load_input("DimTerritory", day)) == loaded
