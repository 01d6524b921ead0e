"""Order lines that are loaded after the day on which they were due."""

from collections import Counter

from starload.functions.dates import key_of, midnight
from starload.plans.loads import LoadSettings, dimension_keys, load_facts, recover_facts, run_cycle
from starload.plans.staging import order_lines, windowed_lines
from starload.plans.warehouse import Warehouse
from starload.session import shared_folder
from starload.sources.extracts import Sources


def test_lines_are_recovered_on_the_first_day_that_knows_their_members(spark, data_dir):
    src, root = Sources(spark, f"{data_dir}/sf0.01"), shared_folder(spark)
    days = src.extract_days()
    cycle = run_cycle(Warehouse(spark, f"{root}/recovery-dims"), src)
    loaded = {r[0] for r in cycle.facts().select("SalesOrderDetailID").collect()}
    want = {}
    open_lines = [r for r in windowed_lines(src, days).collect() if r["sales_order_detail_id"] not in loaded]
    for day in days[1:]:
        known = {c: {r[c] for r in k.select(c).collect()} for c, k in dimension_keys(cycle, key_of(day)).items()}
        priced = {r[0] for r in src.extract("product", day).select("product_id").collect()}
        for r in open_lines:
            passes = (
                r["customer_id"] in known["CustomerID"] and r["product_id"] in known["ProductID"] & priced
                and r["territory_id"] in known["TerritoryID"] and r["order_qty"] > 0 and r["order_date"].time().isoformat() == "00:00:00"
            )
            if passes and r["_load_day"] < key_of(day):
                want.setdefault(r["sales_order_detail_id"], (r["_load_day"], key_of(day)))
    facts = Warehouse(spark, f"{root}/recovery-facts")
    for _ in range(2):  # a second run adds nothing
        for day in days:
            load_facts(facts, src, day, LoadSettings(), dims=cycle)
            recover_facts(facts, src, day, LoadSettings(), dims=cycle)
    got = {r["SalesOrderDetailID"]: (r["due_day"], r["LoadDay"]) for r in facts.recovered_facts().collect()}
    assert want and got == want
    ids = Counter(r[0] for r in facts.facts().select("SalesOrderDetailID").collect())
    assert set(ids) == loaded | set(want) and max(ids.values()) == 1
    left = {r[0] for r in facts.quarantine("FactSales").select("SalesOrderDetailID").collect()}
    assert not left & set(want)
    assert facts.quarantine("FactSales").count() == cycle.quarantine("FactSales").join(facts.recovered_facts(), "SalesOrderDetailID", "left_anti").count()


def test_a_load_window_reads_only_its_range_of_order_lines(spark, data_dir, capsys):
    src = Sources(spark, f"{data_dir}/sf0.001")
    days = src.extract_days()
    lines = order_lines(src, days[1], midnight(days[0]))
    lines.explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(sales_order_id" in plan and "LessThanOrEqual(sales_order_id" in plan
    want = windowed_lines(src, days).where(f"_load_day = {key_of(days[1])}")
    assert sorted(r["sales_order_detail_id"] for r in lines.collect()) == sorted(r["sales_order_detail_id"] for r in want.collect())
    assert order_lines(src, days[1], midnight(days[1])).count() == 0
