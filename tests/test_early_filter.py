"""Rows without a partner are left out before a join moves them."""

from starload.jobs import check_positive_amounts
from starload.session import early_filter, shared_folder


def test_few_selected_keys_filter_a_large_side_before_its_shuffle(spark):
    folder, setting = f"{shared_folder(spark)}/early-filter", "spark.sql.autoBroadcastJoinThreshold"
    spark.range(50_000).selectExpr("id", "id % 100 as day").write.parquet(f"{folder}/few")
    spark.range(200_000).selectExpr("id % 50000 as id", "id as line").write.parquet(f"{folder}/many")
    names = [f"spark.sql.optimizer.runtime.bloomFilter.{n}" for n in ("numBits", "expectedNumItems", "creationSideThreshold")]
    before, threshold = [spark.conf.get(n) for n in names], spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        with early_filter(spark, 500):
            joined = spark.read.parquet(f"{folder}/many").join(spark.read.parquet(f"{folder}/few").where("day = 7"), "id")
            assert "might_contain" in joined._jdf.queryExecution().optimizedPlan().toString()
            assert {r["line"] for r in joined.collect()} == {i for i in range(200_000) if i % 50_000 % 100 == 7}
    finally:
        spark.conf.set(setting, threshold)
    assert [spark.conf.get(n) for n in names] == before


def test_passing_order_lines_are_left_out_at_the_scan(spark, data_dir):
    found = check_positive_amounts(spark, f"{data_dir}/sf0.001")
    assert "LessThanOrEqual(order_qty,0)" in found._jdf.queryExecution().executedPlan().toString()
