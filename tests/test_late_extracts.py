"""Extracts in any order of arrival give one history."""

import pytest
from pyspark.sql import functions as F

from starload.plans.late_extracts import load_late_dimension
from starload.plans.loads import LoadSettings, load_dimension
from starload.plans.star import DIMENSIONS
from starload.plans.warehouse import Warehouse
from starload.session import shared_folder
from starload.sources.extracts import Sources

SPEC = DIMENSIONS["DimCustomer"]


def history(wh):
    return sorted(map(tuple, wh.dimension("DimCustomer").select(*SPEC.history_columns).collect()), key=str)


@pytest.mark.parametrize("order", [(0, 2, 1), (2, 1, 0), (1, 0, 2)])
def test_order_of_arrival_does_not_matter(spark, data_dir, order):
    src, root = Sources(spark, f"{data_dir}/sf0.01"), shared_folder(spark)
    days = src.extract_days()
    on_time = Warehouse(spark, f"{root}/on-time-{order}")
    for day in days:
        load_dimension(on_time, src, "DimCustomer", day, LoadSettings())
    wh = Warehouse(spark, f"{root}/late-{order}")
    for i in order:
        before = {r[0]: r[1:3] for r in history(wh)} if wh.units("DimCustomer") else {}
        load_late_dimension(wh, src, "DimCustomer", days[i])
        after = history(wh)
        keys = {r[0]: r[1:3] for r in after}
        assert len(keys) == len(after)
        assert before.items() <= keys.items()  # every key stays with its member
    assert sorted((r[1:] for r in after), key=str) == sorted((r[1:] for r in history(on_time)), key=str)
    again = Warehouse(spark, wh.root)
    assert load_late_dimension(again, src, "DimCustomer", days[order[-1]]) is None
    assert history(again) == after and len(again.units("DimCustomer")) == 3


def test_timeline_day_by_day(spark):
    from starload.operators.timeline import align_histories

    # Made up: names and validity of a few members.
    left = [(1, "a", 20210101, 20210110), (1, "b", 20210111, 99991231), (2, "none", 20210105, 20210107), (3, "a", 20210103, 99991231)]
    right = [(7, "a", 20210104, 20210106, "x"), (5, "a", 20210106, 20210108, "y"), (7, "a", 20210109, 99991231, "x"), (9, "b", 20210101, 20210112, "z"), (9, "b", 20210113, 99991231, "w")]
    a = spark.createDataFrame(left, "id int, name string, ValidFrom int, ValidTo int")
    b = spark.createDataFrame(right, "place int, name string, ValidFrom int, ValidTo int, grp string")
    got = align_histories(a, b, ["name"], "place").select("id", "ValidFrom", "PeriodFrom", "PeriodTo", "version.place", F.col("version.ValidFrom").alias("v")).collect()
    for day in range(20210101, 20210120):
        for i, name, first, last in left:
            if first <= day <= last:
                want = min(((p, f) for p, n, f, t, _ in right if n == name and f <= day <= t), default=(None, None))
                assert [(r["place"], r["v"]) for r in got if r["id"] == i and r["ValidFrom"] == first and r["PeriodFrom"] <= day <= r["PeriodTo"]] == [want]
    periods = sorted((r["id"], r["PeriodFrom"], r["PeriodTo"], r["place"]) for r in got if r["id"] == 3)
    assert [p[1:3] for p in periods] == [(20210103, 20210103), (20210104, 20210105), (20210106, 20210108), (20210109, 99991231)]
