"""Frequent-item summaries against exact counts."""

import random

from pyspark.sql import functions as F

from starload.operators.frequent import frequent_items


def test_estimates_stay_within_the_bound_and_keep_heavy_items(spark):
    rnd = random.Random(3)
    rows = []
    for year in (2021, 2022):
        rows += [(year, 707)] * 900  # one hot item
        rows += [(year, rnd.randint(1, 3000)) for _ in range(6000)]
        rows += [(year, 5)] * 120
    rows.append((2022, None))  # a row without an item is ignored
    df = spark.createDataFrame(rows, "Year int, Item long").repartition(7)
    k = 50
    est = {(r["Year"], r["Item"]): r["est"] for r in frequent_items(df, "Year", "Item", k).collect()}
    exact = {(r["Year"], r["Item"]): r["count"] for r in df.groupBy("Year", "Item").count().collect()}
    totals = {r["Year"]: r["n"] for r in df.groupBy("Year").agg(F.count("Item").alias("n")).collect()}
    for (year, item), true in exact.items():
        if item is None:
            continue
        bound = totals[year] / (k + 1)
        got = est.get((year, item), 0.0)
        assert got <= true and true - got <= bound
        if true > bound:
            assert (year, item) in est
