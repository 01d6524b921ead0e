"""Reports over the star against pandas computations over the same tables."""

import datetime as dt
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from starload.functions.dates import key_of
from starload.plans import audits, reports
from starload.plans.loads import run_cycle
from starload.plans.warehouse import Warehouse
from starload.session import shared_folder
from starload.sources.extracts import Sources


@pytest.fixture(scope="module")
def star(spark, data_dir):
    src = Sources(spark, os.path.join(data_dir, "sf0.001"))
    wh = run_cycle(Warehouse(spark, f"{shared_folder(spark)}/test-reports"), src)
    facts = wh.facts().toPandas()
    dims = {t: wh.dimension(t).toPandas() for t in ("DimCustomer", "DimProduct", "DimEmployee", "DimTerritory")}
    facts["Year"] = facts["D_ID"] // 10000
    facts["Month"] = facts["D_ID"] // 100 % 100
    facts["Quarter"] = (facts["Month"] + 2) // 3
    return src, wh, facts, dims


def same(got, expected, keys):
    """Equal frames up to row order and float rounding."""
    got = got.sort_values(keys).reset_index(drop=True)
    expected = expected[list(got.columns)].sort_values(keys).reset_index(drop=True)
    assert len(got) == len(expected)
    for c in got.columns:
        for a, b in zip(got[c], expected[c]):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
                    assert (a is None or math.isnan(a)) and (b is None or math.isnan(b)), c
                else:
                    assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6), c
            else:
                assert a == b, (c, a, b)


def with_group(facts, dims):
    return facts.merge(dims["DimTerritory"][["T_ID", "TerritoryID", "Group"]].rename(
        columns={"TerritoryID": "T_TerritoryID"}), on="T_ID")


def test_revenue_by_year_and_group(star):
    _, wh, facts, dims = star
    f = with_group(facts, dims)
    exp = f.groupby(["Year", "Group"]).agg(
        revenue=("Total", "sum"), profit=("Profit", "sum"), units=("Quantity", "sum"), lines=("Total", "size")
    ).reset_index()
    same(reports.revenue_by_year_territory_group(wh).toPandas(), exp, ["Year", "Group"])


def test_seller_ranks_and_top_products(star):
    _, wh, facts, dims = star
    f = facts[facts["E_ID"].notna()].merge(dims["DimEmployee"][["E_ID", "EmployeeID"]].rename(
        columns={"EmployeeID": "Seller"}), on="E_ID")
    g = f.groupby(["Seller", "Year", "Quarter"]).agg(
        revenue=("Total", "sum"), profit=("Profit", "sum"), lines=("Total", "size")).reset_index()
    g["rank"] = g.groupby(["Year", "Quarter"])["revenue"].rank(method="min", ascending=False).astype(int)
    g = g.rename(columns={"Seller": "EmployeeID"})
    same(reports.seller_performance_by_quarter(wh).toPandas(), g, ["EmployeeID", "Year", "Quarter"])

    p = facts.merge(dims["DimProduct"][["P_ID", "ProductID"]].rename(columns={"ProductID": "PID"}), on="P_ID")
    t = p.groupby(["Year", "PID"]).agg(profit=("Profit", "sum"), units=("Quantity", "sum")).reset_index()
    t = t.sort_values(["Year", "profit", "PID"], ascending=[True, False, True])
    t["rank"] = t.groupby("Year").cumcount() + 1
    t = t[t["rank"] <= 10].rename(columns={"PID": "ProductID"})
    same(reports.top_products_by_profit(wh).toPandas(), t, ["Year", "rank"])


def test_shares_weekdays_and_unassigned(star):
    _, wh, facts, dims = star
    f = with_group(facts, dims).merge(dims["DimCustomer"][["C_ID", "Type"]], on="C_ID")
    g = f.groupby(["Year", "Group", "Type"]).agg(revenue=("Total", "sum")).reset_index()
    g["share"] = g["revenue"] / g.groupby(["Year", "Group"])["revenue"].transform("sum")
    same(reports.customer_type_revenue_share(wh).toPandas(), g, ["Year", "Group", "Type"])

    days = pd.to_datetime(facts["D_ID"].astype(str), format="%Y%m%d")
    w = facts.assign(DayofWeek=(days.dt.dayofweek + 1) % 7 + 1, WeekDayName=days.dt.day_name())
    w = w.groupby(["Year", "DayofWeek", "WeekDayName"]).agg(revenue=("Total", "sum"), lines=("Total", "size"))
    same(reports.sales_by_weekday(wh).toPandas(), w.reset_index(), ["Year", "DayofWeek"])

    u = with_group(facts, dims)
    u["un"] = u["Total"].where(u["E_ID"].isna(), 0.0)
    u = u.groupby(["T_TerritoryID", "Year"]).agg(unassigned_revenue=("un", "sum"), total_revenue=("Total", "sum"))
    u = u.reset_index().rename(columns={"T_TerritoryID": "TerritoryID"})
    u["share"] = u["unassigned_revenue"] / u["total_revenue"]
    same(reports.unassigned_seller_sales(wh).toPandas(), u, ["TerritoryID", "Year"])


def test_lifetime_value_and_territory_versions(star):
    _, wh, facts, dims = star
    c = facts.merge(dims["DimCustomer"][["C_ID", "CustomerID"]].rename(columns={"CustomerID": "CID"}), on="C_ID")
    v = c.groupby("CID").agg(
        revenue=("Total", "sum"), profit=("Profit", "sum"), lines=("Total", "size"),
        first_day=("D_ID", "min"), last_day=("D_ID", "max"), active_days=("D_ID", "nunique"),
    ).reset_index().rename(columns={"CID": "CustomerID"})
    same(reports.customer_lifetime_value(wh).toPandas(), v, ["CustomerID"])

    per = facts.groupby("T_ID").agg(lines=("Total", "size"), revenue=("Total", "sum")).reset_index()
    t = dims["DimTerritory"].merge(per, on="T_ID", how="left").fillna({"lines": 0, "revenue": 0.0})
    t["lines"] = t["lines"].astype(int)
    same(reports.territory_version_sales(wh).toPandas(), t, ["TerritoryID", "ValidFrom"])


def test_rolling_and_growth(star):
    _, wh, facts, dims = star
    f = with_group(facts, dims)
    daily = f.groupby(["Group", "D_ID"])["Total"].sum()
    lo = dt.datetime.strptime(str(facts["D_ID"].min()), "%Y%m%d")
    hi = dt.datetime.strptime(str(facts["D_ID"].max()), "%Y%m%d")
    rows = []
    for group in sorted(f["Group"].unique()):
        day, window = lo, []
        while day <= hi:
            k = key_of(day.date())
            rev = float(daily.get((group, k), 0.0))
            window.append(rev)
            rows.append((group, k, rev, sum(window[-30:])))
            day += dt.timedelta(days=1)
    exp = pd.DataFrame(rows, columns=["Group", "D_ID", "day_revenue", "rolling_30"])
    same(reports.rolling_30_day_revenue(wh).toPandas(), exp, ["Group", "D_ID"])

    g = f.groupby(["Group", "Year", "Month"]).agg(revenue=("Total", "sum")).reset_index()
    prior = g.assign(Year=g["Year"] + 1).rename(columns={"revenue": "prior_revenue"})
    y = g.merge(prior, on=["Group", "Year", "Month"], how="left")
    y["growth"] = y["revenue"] / y["prior_revenue"] - 1
    same(reports.year_over_year_growth(wh).toPandas(), y, ["Group", "Year", "Month"])


def test_history_reports(star):
    src, wh, facts, dims = star
    h = dims["DimCustomer"].sort_values("ValidFrom")
    moves = []
    for (cid, typ), versions in h.groupby(["CustomerID", "Type"]):
        rows = versions.to_dict("records")
        for a, b in zip(rows, rows[1:]):
            if a["TerritoryName"].rstrip(" ").lower() != b["TerritoryName"].rstrip(" ").lower() or (
                a["CountryCode"] != b["CountryCode"]
            ):
                moves.append((cid, typ, b["ValidFrom"], a["TerritoryName"], b["TerritoryName"]))
    exp = pd.DataFrame(moves, columns=["CustomerID", "Type", "moved_on", "from_territory", "to_territory"])
    got = reports.customer_territory_moves(wh).toPandas()
    assert sorted(map(tuple, got.values.tolist())) == sorted(map(tuple, exp.values.tolist()))

    days = src.extract_days()[1:]
    activity = reports.dimension_change_activity(wh, days).toPandas()
    for name, df in dims.items():
        ident = ["CustomerID", "Type"] if name == "DimCustomer" else [df.columns[1]]
        for day in days:
            dk, closed_key = key_of(day), key_of(day - dt.timedelta(days=1))
            opened = df[df["ValidFrom"] == dk]
            opened_ids = set(map(tuple, opened[ident].values.tolist()))
            closed = df[df["ValidTo"] == closed_key]
            changed = sum(1 for r in closed[ident].values.tolist() if tuple(r) in opened_ids)
            open_after = ((df["ValidFrom"] <= dk) & (df["ValidTo"] >= dk)).sum()
            row = activity[(activity["dimension"] == name) & (activity["LoadDay"] == dk)].iloc[0]
            assert (row["opened"], row["changed"], row["removed"], row["open_after"]) == (
                len(opened), changed, len(closed) - changed, open_after
            )


def test_incremental_windows(star):
    src, wh, facts, dims = star
    days = src.extract_days()
    header = src.valid("sales_order_header").toPandas().set_index("sales_order_id")
    detail = src.valid("sales_order_detail").toPandas().drop_duplicates("sales_order_detail_id").set_index(
        "sales_order_detail_id"
    )
    previous = None
    for day in days:
        loaded = facts[facts["LoadDay"] == key_of(day)]
        for did in loaded["SalesOrderDetailID"]:
            h = header.loc[detail.loc[did, "sales_order_id"]]
            assert h["order_date"] <= dt.datetime.combine(day, dt.time())
            assert previous is None or h["order_date"] > previous
            assert h["modified_date"] < dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        previous = dt.datetime.combine(day, dt.time())
    late = audits.late_order_lines(src, days).toPandas()
    assert not set(late["SalesOrderDetailID"]) & set(facts["SalesOrderDetailID"])


def test_as_of_keys_match_a_scan_of_versions(star):
    _, wh, facts, dims = star
    got = audits.as_of_keys(wh).toPandas().set_index("SalesOrderDetailID")
    assert len(got) == len(facts)
    lookups = [
        ("DimCustomer", ["CustomerID", "CustomerType"], ["CustomerID", "Type"], "C_ID"),
        ("DimProduct", ["ProductID"], ["ProductID"], "P_ID"),
        ("DimTerritory", ["TerritoryID"], ["TerritoryID"], "T_ID"),
    ]
    for name, fact_ident, dim_ident, key in lookups:
        by_ident = {}
        for r in dims[name].to_dict("records"):
            by_ident.setdefault(tuple(r[c] for c in dim_ident), []).append(r)
        for line in facts.to_dict("records"):
            versions = by_ident[tuple(line[c] for c in fact_ident)]
            covering = [v[key] for v in versions if v["ValidFrom"] <= line["D_ID"] <= v["ValidTo"]]
            expected = covering[0] if covering else min(versions, key=lambda v: v["ValidFrom"])[key]
            row = got.loc[line["SalesOrderDetailID"]]
            assert row[f"{key}_as_of"] == expected
            moved = {"C_ID": "customer_moved", "P_ID": "product_moved", "T_ID": "territory_moved"}[key]
            assert bool(row[moved]) == (expected != line[key])


def test_foreign_key_check_finds_planted_orphans(spark):
    """A made-up fact table with unknown keys, checked against small dimensions."""
    from starload.operators.checks import check_foreign_keys

    facts = spark.createDataFrame(
        [(1, 10, 20), (2, 11, None), (3, None, 99), (4, 12, 20)], "SalesOrderDetailID long, C_ID long, P_ID long"
    )
    dim_c = spark.createDataFrame([(10,), (12,)], "C_ID long")
    dim_p = spark.createDataFrame([(20,)], "P_ID long")
    c = sorted(tuple(r) for r in check_foreign_keys(facts, "C_ID", dim_c, "C_ID").select("SalesOrderDetailID", "C_ID").collect())
    p = sorted(tuple(r) for r in check_foreign_keys(facts, "P_ID", dim_p, "P_ID").select("SalesOrderDetailID", "P_ID").collect())
    assert c == [(2, 11)]
    assert p == [(3, 99)]


def test_single_pass_foreign_key_check_matches_per_key_checks(star):
    from starload.operators.checks import check_foreign_keys

    _, wh, _, _ = star
    got = sorted(tuple(r) for r in audits.fact_foreign_keys(wh).collect())
    expected = []
    for key, dim in (("C_ID", "DimCustomer"), ("P_ID", "DimProduct"), ("E_ID", "DimEmployee"), ("T_ID", "DimTerritory")):
        for r in check_foreign_keys(wh.facts(), key, wh.dimension(dim), key).select("SalesOrderDetailID", key).collect():
            expected.append((r[0], key, r[1]))
    for r in check_foreign_keys(wh.facts(), "D_ID", wh.calendar(), "D_ID").select("SalesOrderDetailID", "D_ID").collect():
        expected.append((r[0], "D_ID", r[1]))
    assert got == sorted(expected)


def test_single_pass_foreign_key_check_reports_planted_orphans(spark):
    """A made-up warehouse whose facts point at missing dimension rows."""
    import datetime as dt

    from pyspark.sql import functions as F

    from starload.operators.calendar import CalendarSpec, calendar_dimension
    from starload.plans.warehouse import Unit

    w = Warehouse(spark, f"{shared_folder(spark)}/test-orphans")
    run = w.new_run_id()
    _, rows = w.write("", "DimDate", 20210101, run, calendar_dimension(spark, CalendarSpec(dt.date(2021, 1, 1), 1)))
    w.register_calendar(run, rows, 20210101)
    open_part = F.lit("open")
    dims = {
        "DimCustomer": spark.createDataFrame([(1, 5, "IN", 20210101, 99991231)], "C_ID long, CustomerID long, Type string, ValidFrom int, ValidTo int"),
        "DimProduct": spark.createDataFrame([(1, 7, 20210101, 99991231)], "P_ID long, ProductID long, ValidFrom int, ValidTo int"),
        "DimEmployee": spark.createDataFrame([(1, 9, 20210101, 99991231)], "E_ID long, EmployeeID long, ValidFrom int, ValidTo int"),
        "DimTerritory": spark.createDataFrame([(1, 3, 20210101, 99991231)], "T_ID long, TerritoryID long, ValidFrom int, ValidTo int"),
    }
    for name, df in dims.items():
        written = w.write_unit(name, 20210101, run, df, open_part)
        w.commit(Unit(name, 20210101, run, written.kept, 0, None, 1))
    facts = spark.createDataFrame(
        [(1, 1, 1, 1, 1, 20210105), (2, 2, 1, None, 1, 20210105), (3, 1, 3, 4, 1, 20230105), (4, 1, 1, 1, 2, 20210230)],
        "SalesOrderDetailID long, C_ID long, P_ID long, E_ID long, T_ID long, D_ID int",
    )
    written = w.write_unit("FactSales", 20210101, run, facts, F.lit("kept"))
    w.commit(Unit("FactSales", 20210101, run, written.kept, 0, None))
    got = sorted(tuple(r) for r in audits.fact_foreign_keys(Warehouse(spark, w.root)).collect())
    assert got == [
        (2, "C_ID", 2),
        (3, "D_ID", 20230105),
        (3, "E_ID", 4),
        (3, "P_ID", 3),
        (4, "D_ID", 20210230),
        (4, "T_ID", 2),
    ]


def test_history_depth_counts_members_by_versions(star):
    _, wh, _, dims = star
    got = {(r["dimension"], r["versions"]): r["members"] for r in reports.dimension_history_depth(wh).collect()}
    expected = {}
    for name, df in dims.items():
        ident = ["CustomerID", "Type"] if name == "DimCustomer" else [df.columns[1]]
        for versions, members in df.groupby(ident).size().value_counts().items():
            expected[(name, int(versions))] = int(members)
    assert got == expected


def test_sales_cube_has_every_level(star):
    _, wh, facts, dims = star
    f = with_group(facts, dims).rename(columns={"CustomerType": "Type"})
    got = reports.sales_cube(wh).toPandas()
    levels = ["Year", "Quarter", "Month", "Group", "TerritoryID", "Type"]
    seen = 0
    for date in ([], ["Year"], ["Year", "Quarter"], ["Year", "Quarter", "Month"]):
        for territory in ([], ["Group"], ["Group", "TerritoryID"]):
            for kind in ([], ["Type"]):
                by = [*date, *territory, *kind]
                part = got[got[by].notna().all(axis=1) & got[[c for c in levels if c not in by]].isna().all(axis=1)]
                exp = f.assign(all=0).groupby(by or ["all"]).agg(
                    revenue=("Total", "sum"), profit=("Profit", "sum"), units=("Quantity", "sum"), lines=("Total", "size"),
                    customers=("CustomerID", "nunique"), products=("ProductID", "nunique"),
                ).reset_index()
                same(part[[*by, "revenue", "profit", "units", "lines", "customers", "products"]], exp, by or ["lines"])
                seen += len(part)
    assert seen == len(got)


def test_distinct_members_of_the_cube_are_sums_over_its_finest_level(spark):
    levels = ["Year", "Quarter", "Month", "Group", "TerritoryID", "Type"]
    rows = [(2022, 1, 1, "A", 1, "IN", c) for c in range(50)] + [(2022, 1, 2, "A", 2, "IN", c) for c in range(60)] + [(2023, 1, 1, "B", 3, "ST", 7)]
    seen = reports._first_seen(spark.createDataFrame(rows * 2, [*levels, "CustomerID"]), levels, "CustomerID")
    # One row per finest level, however many members there are.
    assert seen.count() == 3
    total, by_year = seen.agg(F.sum("CustomerID0"), F.sum("CustomerID6")).first()
    assert (total, by_year) == (60, 61)


def test_customer_months_have_no_gaps(star):
    _, wh, facts, _ = star
    f = facts.assign(at=facts["Year"] * 12 + facts["Month"] - 1)
    rows, last = [], f["at"].max()
    for customer, own in f.groupby("CustomerID"):
        total, bought = 0.0, None
        for at in range(own["at"].min(), last + 1):
            month = own[own["at"] == at]
            total += month["Total"].sum()
            bought = at if len(month) else bought
            rows.append((customer, at // 12, at % 12 + 1, float(month["Total"].sum()), len(month), total, at - bought))
    columns = ["CustomerID", "Year", "Month", "revenue", "lines", "revenue_to_date", "months_since_purchase"]
    same(reports.customer_month_snapshot(wh).toPandas(), pd.DataFrame(rows, columns=columns), ["CustomerID", "Year", "Month"])


def test_product_pairs_match_a_count_by_order(star):
    from collections import Counter
    from itertools import combinations

    src, wh, facts, _ = star
    lines = src.valid("sales_order_detail").selectExpr("sales_order_detail_id SalesOrderDetailID", "sales_order_id")
    order = lines.toPandas().drop_duplicates().set_index("SalesOrderDetailID")["sales_order_id"]
    baskets = [sorted(set(b)) for _, b in facts.groupby(facts["SalesOrderDetailID"].map(order))["ProductID"]]
    single = Counter(p for b in baskets for p in b)
    pairs = Counter(pair for b in baskets for pair in combinations(b, 2))
    got = {(r["ProductA"], r["ProductB"]): r for r in reports.products_bought_together(wh, lines).collect()}
    assert {pair: r["orders_both"] for pair, r in got.items()} == dict(pairs)
    for (a, b), r in got.items():
        assert (r["orders_a"], r["orders_b"]) == (single[a], single[b])
        assert math.isclose(r["lift"], pairs[a, b] * len(baskets) / (single[a] * single[b]))
        assert math.isclose(r["support"], pairs[a, b] / len(baskets)) and math.isclose(r["confidence_ab"], pairs[a, b] / single[a])


def test_every_order_line_is_accounted_for(star):
    src, wh, facts, _ = star
    got = audits.account_for_order_lines(src, wh, src.extract_days()).toPandas()
    assert got["SalesOrderDetailID"].is_unique and "unaccounted" not in set(got["fate"])
    assert len(got) == src.valid("sales_order_detail").select("sales_order_detail_id").distinct().count()
    loaded = got[got["fate"] == "loaded"]
    assert set(zip(loaded["SalesOrderDetailID"], loaded["LoadDay"])) == set(zip(facts["SalesOrderDetailID"], facts["LoadDay"]))
    late = audits.late_order_lines(src, src.extract_days()).toPandas()
    assert set(got[got["fate"] == "late"]["SalesOrderDetailID"]) == set(late["SalesOrderDetailID"])
    rejected = wh.quarantine("FactSales").groupBy("reason").count().collect()
    assert {r["reason"]: r["count"] for r in rejected}.items() <= got["fate"].value_counts().to_dict().items()
