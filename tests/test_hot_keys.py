"""Joins on keys that a large part of all rows share."""

import datetime as dt

from pyspark.sql import functions as F

from starload.operators.lookup import hot_values, key_lookup
from starload.plans.audits import products_without_model_sales
from starload.plans.staging import lines_of_products
from starload.sources.extracts import Sources
from starload.sources.schemas import SOURCE_SCHEMAS


def test_hot_and_missing_keys_are_spread_over_tasks(spark):
    # Made up: a third of the lines belong to one customer, a quarter to none.
    customer = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 4 == 1, None).otherwise(F.col("id") % 5000 + 100)
    lines = spark.range(60_000).select(F.col("id").alias("SalesOrderDetailID"), customer.cast("long").alias("CustomerID"))
    keys = spark.range(4000).select(F.col("id").alias("CustomerID"), (F.col("id") * 10).alias("C_ID"))
    hot = hot_values(lines, ["CustomerID"])["CustomerID"]
    assert hot == [7]
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = key_lookup(lines, keys, "CustomerID", hot)
        sizes = sorted(r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect())
        plain = lines.join(keys, "CustomerID", "left")
        assert sizes[-1] < 2 * sizes[len(sizes) // 2]
        # A plain join leaves all 20,000 lines of the customer to one task.
        assert max(r["count"] for r in plain.groupBy(F.spark_partition_id()).count().collect()) >= 20_000
        columns = ["SalesOrderDetailID", "CustomerID", "C_ID"]
        assert joined.count() == 60_000 and joined.select(*columns).exceptAll(plain.select(*columns)).isEmpty()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_nothing_is_hot_in_an_empty_table(spark):
    assert hot_values(spark.range(0), ["id"]) == {"id": []}


def test_lines_of_a_best_seller_are_found_by_many_tasks(spark):
    # Made up: a third of the lines are for product 7, which has no model.
    day = dt.date(2023, 6, 30)

    def table(name, rows, **given):
        values = {f.name: F.lit("2023-06-30" if "date" in f.name else "1").cast(f.dataType) for f in SOURCE_SCHEMAS[name]}
        return spark.range(rows).select(*[c.alias(n) for n, c in (values | given).items()])

    number = F.col("id")
    src = Sources(spark, "", {
        "sales_order_header": table("sales_order_header", 10_000, sales_order_id=number),
        "sales_order_detail": table(
            "sales_order_detail", 60_000, sales_order_id=number % 10_000, sales_order_detail_id=number,
            product_id=F.when(number % 3 == 0, 7).otherwise(number % 3000 + 10).cast("long"),
        ),
        "product": table("product", 3010, product_id=number, product_model_id=F.when(number != 7, 1).cast("long")),
        "product_model": table("product_model", 1),
    })
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        lines = lines_of_products(src, spark.range(7, 8).toDF("product_id")).valid("sales_order_detail")
        sizes = sorted(r["count"] for r in lines.groupBy(F.spark_partition_id()).count().collect())
        # A plain join leaves all 20,000 to one task.
        assert sum(sizes) == 20_000 and sizes[-1] < 5_000
        assert [tuple(r) for r in products_without_model_sales(src, [day]).collect()] == [(20230630, 7, 20_000, 20_000.0)]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
