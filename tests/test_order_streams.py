"""Order headers and lines as two streams, and merging the units that streams leave."""

import re

import pytest
from pyspark.sql import functions as F

from starload import jobs
from starload.plans.warehouse import LoadInterrupted, Unit, Warehouse
from starload.session import shared_folder

COLUMNS = [c for c in jobs.CYCLE_COLUMNS if c != "LoadDay"]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_merged_units_hold_the_same_facts(spark):
    root = f"{shared_folder(spark)}/merging"

    def add(day, ids):
        wh = Warehouse(spark, root)
        # Made-up fact rows; every third one counts as rejected.
        df = spark.createDataFrame([(i, "bad" if i % 3 == 0 else None, day) for i in ids], "SalesOrderDetailID long, reason string, LoadDay int")
        run = wh.new_run_id()
        w = wh.write_unit("FactSales", day, run, df, F.when(F.col("reason").isNotNull(), "quarantine").otherwise("kept"))
        wh.commit(Unit("FactSales", day, run, w.kept, w.quarantined, None))

    def state():
        wh = Warehouse(spark, root)
        return rows(wh.facts()), rows(wh.quarantine("FactSales")), len(wh.read_units("FactSales"))

    def stop(table, day):
        raise LoadInterrupted

    for day in range(6):
        add(day, range(10 * day, 10 * day + 4))
    before = state()
    with pytest.raises(LoadInterrupted):
        Warehouse(spark, root).merge_units(after_write=stop)
    assert state() == before and before[2] == 6
    Warehouse(spark, root).merge_units()
    assert state() == (*before[:2], 1)
    assert Warehouse(spark, root).merge_units() is None
    assert len(Warehouse(spark, root).load_log().collect()) == 6
    add(6, [60, 61])
    assert state()[2] == 2 and len(state()[0]) == len(before[0]) + 1
    Warehouse(spark, root).withdraw(3)  # the merged unit holds withdrawn days, so readers go back to the small ones
    assert {r[0] // 10 for r in state()[0]} == {0, 1, 2} and state()[2] == 3
