"""Reports over the loaded star.

Facts are joined to the dimension versions their surrogate keys point to.
Calendar attributes of a fact (year, quarter, month) are read from its
``D_ID``, which encodes the date; weekday names come from the calendar table.
Every aggregate is a ``groupBy`` with map-side partial aggregation, so a hot
customer or product is combined before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.dates import (
    OPEN_KEY,
    date_key,
    day_of,
    key_month,
    key_of,
    key_quarter,
    key_to_date,
    key_year,
)
from starload.functions.text import comparable
from starload.operators.frequent import frequent_items
from starload.operators.timeline import align_histories
from starload.plans.star import DIMENSIONS
from starload.plans.warehouse import Warehouse


def _with_calendar_parts(f: DataFrame) -> DataFrame:
    k = F.col("D_ID")
    return f.withColumns({"Year": key_year(k), "Month": key_month(k), "Quarter": key_quarter(k)})


def _territory_versions(wh: Warehouse) -> DataFrame:
    return wh.dimension("DimTerritory").select("T_ID", F.col("TerritoryID").alias("T_TerritoryID"), "Group")


def revenue_by_year_territory_group(wh: Warehouse) -> DataFrame:
    f = _with_calendar_parts(wh.facts()).join(_territory_versions(wh), "T_ID")
    return f.groupBy("Year", "Group").agg(
        F.sum("Total").alias("revenue"),
        F.sum("Profit").alias("profit"),
        F.sum("Quantity").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


def monthly_sales_by_product_model(wh: Warehouse) -> DataFrame:
    products = wh.dimension("DimProduct").select("P_ID", "Model")
    f = _with_calendar_parts(wh.facts()).join(products, "P_ID")
    g = f.groupBy("Year", "Month", "Model").agg(
        F.sum("Total").alias("revenue"),
        F.sum("Profit").alias("profit"),
        F.sum("Quantity").cast("bigint").alias("units"),
    )
    margin = F.when(F.col("revenue") != 0, F.col("profit") / F.col("revenue"))
    return g.select("Year", "Month", "Model", "revenue", "profit", margin.alias("margin"), "units")


def seller_performance_by_quarter(wh: Warehouse) -> DataFrame:
    employees = wh.dimension("DimEmployee").select("E_ID", F.col("EmployeeID").alias("E_EmployeeID"))
    f = _with_calendar_parts(wh.facts().where(F.col("E_ID").isNotNull())).join(employees, "E_ID")
    g = f.groupBy(F.col("E_EmployeeID").alias("EmployeeID"), "Year", "Quarter").agg(
        F.sum("Total").alias("revenue"),
        F.sum("Profit").alias("profit"),
        F.count(F.lit(1)).alias("lines"),
    )
    # One window partition per quarter holds one row per seller of that quarter.
    w = Window.partitionBy("Year", "Quarter").orderBy(F.col("revenue").desc())
    return g.withColumn("rank", F.rank().over(w).cast("int")).select(
        "EmployeeID", "Year", "Quarter", "revenue", "profit", "lines", "rank"
    )


def top_products_by_profit(wh: Warehouse, top: int = 10) -> DataFrame:
    products = wh.dimension("DimProduct").select("P_ID", F.col("ProductID").alias("P_ProductID"))
    f = _with_calendar_parts(wh.facts()).join(products, "P_ID")
    g = f.groupBy("Year", F.col("P_ProductID").alias("ProductID")).agg(
        F.sum("Profit").alias("profit"), F.sum("Quantity").cast("bigint").alias("units")
    )
    # A rank filter lets Spark keep only the top rows per year before the shuffle.
    w = Window.partitionBy("Year").orderBy(F.col("profit").desc(), F.col("ProductID").asc())
    return (
        g.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("Year", "rank", "ProductID", "profit", "units")
    )


def customer_type_revenue_share(wh: Warehouse) -> DataFrame:
    customers = wh.dimension("DimCustomer").select("C_ID", "Type")
    f = _with_calendar_parts(wh.facts()).join(_territory_versions(wh), "T_ID").join(customers, "C_ID")
    g = f.groupBy("Year", "Group", "Type").agg(F.sum("Total").alias("revenue"))
    # At most two types per (Year, Group): the window partition is tiny.
    total = F.sum("revenue").over(Window.partitionBy("Year", "Group"))
    return g.withColumn("share", F.try_divide("revenue", total)).select("Year", "Group", "Type", "revenue", "share")


def negative_profit_lines(wh: Warehouse) -> DataFrame:
    products = wh.dimension("DimProduct").select("P_ID", F.col("ProductID").alias("P_ProductID"))
    f = wh.facts().where(F.col("Profit") < 0).join(products, "P_ID")
    return f.select(
        "SalesOrderDetailID",
        F.col("P_ProductID").alias("ProductID"),
        "D_ID",
        "Total",
        "Profit",
        "Quantity",
        (-F.col("Profit")).alias("loss"),
    )


def sales_by_weekday(wh: Warehouse) -> DataFrame:
    calendar = wh.calendar().select("D_ID", "Year", "DayofWeek", "WeekDayName")
    # The calendar has one row per day of a bounded range; broadcast it.
    f = wh.facts().join(F.broadcast(calendar), "D_ID")
    return f.groupBy("Year", "DayofWeek", "WeekDayName").agg(
        F.sum("Total").alias("revenue"), F.count(F.lit(1)).alias("lines")
    ).select("Year", "DayofWeek", "WeekDayName", "revenue", "lines")


def unassigned_seller_sales(wh: Warehouse) -> DataFrame:
    f = _with_calendar_parts(wh.facts()).join(_territory_versions(wh), "T_ID")
    g = f.groupBy(F.col("T_TerritoryID").alias("TerritoryID"), "Year").agg(
        F.sum(F.when(F.col("E_ID").isNull(), F.col("Total")).otherwise(F.lit(0.0))).alias("unassigned_revenue"),
        F.sum("Total").alias("total_revenue"),
    )
    share = F.when(F.col("total_revenue") != 0, F.col("unassigned_revenue") / F.col("total_revenue"))
    return g.withColumn("share", share)


def customer_lifetime_value(wh: Warehouse) -> DataFrame:
    customers = wh.dimension("DimCustomer").select("C_ID", F.col("CustomerID").alias("C_CustomerID"))
    f = wh.facts().join(customers, "C_ID")
    return f.groupBy(F.col("C_CustomerID").alias("CustomerID")).agg(
        F.sum("Total").alias("revenue"),
        F.sum("Profit").alias("profit"),
        F.count(F.lit(1)).alias("lines"),
        F.min("D_ID").alias("first_day"),
        F.max("D_ID").alias("last_day"),
        F.countDistinct("D_ID").alias("active_days"),
    )


def territory_version_sales(wh: Warehouse) -> DataFrame:
    per_version = wh.facts().groupBy("T_ID").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("Total").alias("revenue")
    )
    versions = wh.dimension("DimTerritory")
    return versions.join(per_version, "T_ID", "left").select(
        "TerritoryID",
        "ValidFrom",
        "ValidTo",
        "Name",
        "Group",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
    )


def employee_tenure_bands(wh: Warehouse) -> DataFrame:
    employees = wh.dimension("DimEmployee").select(
        "E_ID", F.col("EmployeeID").alias("E_EmployeeID"), "Age", "YearsOfExperience"
    )
    f = wh.facts().where(F.col("E_ID").isNotNull()).join(employees, "E_ID")
    y = F.col("YearsOfExperience")
    band = F.when(y < 1, "<1").when(y <= 4, "1-4").when(y <= 9, "5-9").otherwise("10+")
    age = (F.floor(F.col("Age") / 10) * 10).cast("int")
    return f.groupBy(band.alias("tenure_band"), age.alias("age_band")).agg(
        F.sum("Total").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("E_EmployeeID").alias("sellers"),
    )


def rolling_30_day_revenue(wh: Warehouse, days: int = 30) -> DataFrame:
    """Daily revenue per group with a trailing ``days``-day sum, gaps filled.

    The fact day range is two aggregated values; each group's days are then
    generated with ``sequence``. The window per group spans at most the days
    of that range, never the fact rows.
    """
    facts = wh.facts()
    lo, hi = facts.agg(F.min("D_ID"), F.max("D_ID")).first()
    daily = facts.join(_territory_versions(wh), "T_ID").groupBy("Group", "D_ID").agg(
        F.sum("Total").alias("day_revenue")
    )
    if lo is None:
        return daily.select("Group", "D_ID", "day_revenue", F.col("day_revenue").alias("rolling_30"))
    day_range = F.sequence(F.lit(day_of(lo)), F.lit(day_of(hi)))
    grid = (
        daily.select("Group")
        .distinct()
        .select("Group", F.explode(day_range).alias("day"))
        .withColumn("D_ID", date_key(F.col("day")))
    )
    filled = grid.join(daily, ["Group", "D_ID"], "left").withColumn(
        "day_revenue", F.coalesce(F.col("day_revenue"), F.lit(0.0))
    )
    day_number = F.datediff(F.col("day"), F.lit(dt.date(1970, 1, 1)))
    w = Window.partitionBy("Group").orderBy(day_number).rangeBetween(-(days - 1), 0)
    return filled.select("Group", "D_ID", "day_revenue", F.sum("day_revenue").over(w).alias("rolling_30"))


def year_over_year_growth(wh: Warehouse) -> DataFrame:
    f = _with_calendar_parts(wh.facts()).join(_territory_versions(wh), "T_ID")
    g = f.groupBy("Group", "Year", "Month").agg(F.sum("Total").alias("revenue"))
    prior = g.select(
        "Group", (F.col("Year") + 1).alias("Year"), "Month", F.col("revenue").alias("prior_revenue")
    )
    out = g.join(prior, ["Group", "Year", "Month"], "left")
    growth = F.when(F.col("prior_revenue") != 0, F.col("revenue") / F.col("prior_revenue") - 1)
    return out.select("Group", "Year", "Month", "revenue", "prior_revenue", growth.alias("growth"))


def approx_distinct_customers_by_month(wh: Warehouse, lg_nom_entries: int = 14) -> DataFrame:
    """Theta-sketch distinct customers per month and group.

    A theta sketch keeps exact hashes up to 2**lg_nom_entries entries, so
    small counts are exact; above that the relative error is about
    1/sqrt(2**lg_nom_entries) (0.8% at 14). Sketches merge map-side.
    """
    customers = wh.dimension("DimCustomer").select("C_ID", F.col("CustomerID").alias("C_CustomerID"))
    f = _with_calendar_parts(wh.facts()).join(_territory_versions(wh), "T_ID").join(customers, "C_ID")
    g = f.groupBy("Year", "Month", "Group").agg(
        F.theta_sketch_agg("C_CustomerID", lg_nom_entries).alias("_sketch"),
        F.count(F.lit(1)).alias("lines"),
    )
    return g.select(
        "Year", "Month", "Group", F.theta_sketch_estimate("_sketch").cast("double").alias("customers"), "lines"
    )


def approx_line_total_quantiles(wh: Warehouse, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of line totals; rank error below 1/accuracy."""
    f = _with_calendar_parts(wh.facts()).join(_territory_versions(wh), "T_ID")
    g = f.groupBy("Year", "Group").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("Total", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return g.select(
        "Year", "Group", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def dimension_change_activity(wh: Warehouse, load_days: list[dt.date]) -> DataFrame:
    """Versions opened, closed as changed, closed as missing and open, per refresh day.

    Each version is an event on the day it opened and on the day after it
    closed (the refresh that closed it). Events are counted per day, a running
    sum over the few distinct days gives the open count, and the refresh days
    are kept. A closed version counts as changed when its identity has a
    version opening on that refresh day.
    """
    wanted = [key_of(d) for d in load_days]
    parts = []
    for name in ("DimCustomer", "DimEmployee", "DimProduct", "DimTerritory"):
        spec = DIMENSIONS[name]
        ident = list(spec.identity)
        h = wh.dimension(name)
        closed = h.where(F.col("ValidTo") != OPEN_KEY).withColumn(
            "day", date_key(F.date_add(key_to_date(F.col("ValidTo")), 1))
        )
        reopened = h.select(*ident, F.col("ValidFrom").alias("day")).distinct().withColumn("_reopened", F.lit(1))
        closes = closed.join(reopened, [*ident, "day"], "left").groupBy("day").agg(
            F.count(F.col("_reopened")).alias("changed"),
            F.count(F.when(F.col("_reopened").isNull(), 1)).alias("removed"),
        )
        opens = h.groupBy(F.col("ValidFrom").alias("day")).agg(F.count(F.lit(1)).alias("opened"))
        per_day = opens.join(closes, "day", "full_outer").select(
            "day",
            *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("opened", "changed", "removed")],
        )
        # Refreshes that changed nothing count too.
        quiet = wh.spark.createDataFrame([(d, 0, 0, 0) for d in wanted], "day int, opened long, changed long, removed long")
        per_day = per_day.unionByName(quiet).groupBy("day").agg(*[F.sum(c).alias(c) for c in ("opened", "changed", "removed")])
        # One row per distinct day: a single-partition running sum.
        running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
        open_after = F.sum(F.col("opened") - F.col("changed") - F.col("removed")).over(running)
        parts.append(
            per_day.withColumn("open_after", open_after)
            .where(F.col("day").isin(wanted))
            .select(
                F.lit(name).alias("dimension"),
                F.col("day").cast("int").alias("LoadDay"),
                *[F.col(c).cast("bigint") for c in ("opened", "changed", "removed", "open_after")],
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def customer_territory_moves(wh: Warehouse) -> DataFrame:
    h = wh.dimension("DimCustomer")
    w = Window.partitionBy("CustomerID", "Type").orderBy("ValidFrom")
    prev = h.withColumns(
        {"_prev_territory": F.lag("TerritoryName").over(w), "_prev_country": F.lag("CountryCode").over(w),
         "_has_prev": F.lag("C_ID").over(w).isNotNull()}
    )
    moved = ~comparable(F.col("TerritoryName")).eqNullSafe(comparable(F.col("_prev_territory"))) | ~F.col(
        "CountryCode"
    ).eqNullSafe(F.col("_prev_country"))
    return prev.where(F.col("_has_prev") & moved).select(
        "CustomerID",
        "Type",
        F.col("ValidFrom").alias("moved_on"),
        F.col("_prev_territory").alias("from_territory"),
        F.col("TerritoryName").alias("to_territory"),
    )


def product_price_history(wh: Warehouse) -> DataFrame:
    h = wh.dimension("DimProduct")
    w = Window.partitionBy("ProductID").orderBy("ValidFrom")
    return h.select(
        "ProductID",
        "ValidFrom",
        "ValidTo",
        "SaleCost",
        "ProductionCost",
        (F.col("SaleCost") - F.lag("SaleCost").over(w)).alias("price_change"),
    )


def approx_top_products(wh: Warehouse, min_share: float = 0.01, k: int = 999) -> DataFrame:
    """Products on at least ``min_share`` of a year's fact rows, with estimated counts.

    Counts come from mergeable frequent-item summaries with ``k`` counters, so
    each estimate undercounts by at most ``n / (k + 1)`` (0.1% of the year's
    rows at ``k = 999``). Products are kept when the estimate reaches
    ``0.75 * min_share``: every product at ``min_share`` or more is kept and
    none below half of it. Only the per-year row count is exact.
    """
    products = wh.dimension("DimProduct").select("P_ID", F.col("ProductID").alias("P_ProductID"))
    f = _with_calendar_parts(wh.facts()).join(products, "P_ID").select("Year", F.col("P_ProductID").alias("ProductID"))
    per_year = f.groupBy("Year").agg(F.count(F.lit(1)).alias("n"))
    estimates = frequent_items(f, "Year", "ProductID", k)
    return (
        estimates.join(per_year, "Year")
        .where(F.col("est") >= F.col("n") * (0.75 * min_share))
        .select("Year", "ProductID", F.col("est").alias("est_lines"), (F.col("est") / F.col("n")).alias("share"))
    )


def dimension_history_depth(wh: Warehouse) -> DataFrame:
    """Per dimension: how many members have 1, 2, 3, ... versions.

    Watches history growth: a member gaining versions on every refresh (for
    example ages recomputed per extract) shows up as a long tail. Two small
    aggregations per dimension, both combined map-side.
    """
    parts = []
    for name in ("DimCustomer", "DimEmployee", "DimProduct", "DimTerritory"):
        spec = DIMENSIONS[name]
        per_member = wh.dimension(name).groupBy(*spec.identity).agg(F.count(F.lit(1)).alias("versions"))
        parts.append(
            per_member.groupBy("versions")
            .agg(F.count(F.lit(1)).alias("members"))
            .select(F.lit(name).alias("dimension"), F.col("versions").cast("int"), "members")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Levels of the sales cube, coarse to fine: how many months a step of the date covers, and columns.
_DATES = ((None, []), (12, ["Year"]), (3, ["Year", "Quarter"]), (1, ["Year", "Quarter", "Month"]))
_TERRITORIES = ([], ["Group"], ["Group", "TerritoryID"])
_TYPES = ([], ["Type"])


def sales_cube(wh: Warehouse) -> DataFrame:
    """Measures at every level of date, territory and customer type, with subtotals and the grand total.

    Columns outside a row's levels are null. Facts are summed to the finest
    level once. Customers and products are marked where they first appear at
    each level, which turns distinct counts into sums as well. So the 24
    groupings start from one small table, whatever the number of facts.
    """
    facts = _with_calendar_parts(wh.facts()).join(F.broadcast(wh.dimension("DimTerritory").select("T_ID", "Group")), "T_ID")
    facts = facts.withColumnRenamed("CustomerType", "Type")
    levels = ["Year", "Quarter", "Month", "Group", "TerritoryID", "Type"]
    sums = facts.groupBy(*levels).agg(
        F.sum("Total").alias("revenue"), F.sum("Profit").alias("profit"),
        F.sum("Quantity").alias("units"), F.count(F.lit(1)).alias("lines"),
    )
    customers, products = _first_seen(facts, levels, "CustomerID"), _first_seen(facts, levels, "ProductID")
    fine = sums.unionByName(customers, allowMissingColumns=True).unionByName(products, allowMissingColumns=True)
    sets = [[*date, *territory, *kind] for _, date in _DATES for territory in _TERRITORIES for kind in _TYPES]
    # Bits of the grouping id are set for the columns that a grouping leaves out.
    ids = [sum(1 << i for i, c in enumerate(reversed(levels)) if c not in s) for s in sets]

    def distinct(member: str) -> Column:
        return F.coalesce(*[F.when(F.grouping_id() == g, F.sum(f"{member}{i}")) for i, g in enumerate(ids)], F.lit(0))

    return fine.groupingSets([[F.col(c) for c in s] for s in sets], *[F.col(c) for c in levels]).agg(
        F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"),
        F.sum("units").alias("units"), F.sum("lines").alias("lines"),
        distinct("CustomerID").alias("customers"), distinct("ProductID").alias("products"),
    )


def _first_seen(facts: DataFrame, levels: list[str], member: str) -> DataFrame:
    """Per finest level, how many members appear there for the first time within each of the cube's groupings.

    Column ``<member><i>`` belongs to the i-th grouping; its sum over a row of
    that grouping is the number of distinct members in it.
    """
    month = F.col("Year") * 12 + F.col("Month") - 1
    # All windows below share this one shuffle. A member has one row per finest level at most.
    seen = facts.where(F.col(member).isNotNull()).select(*levels, member).distinct().repartition(member)
    pairs = [(territory, kind) for territory in _TERRITORIES for kind in _TYPES]
    for n, (territory, kind) in enumerate(pairs):
        w = Window.partitionBy(member, *territory, *kind).orderBy(month)
        seen = seen.withColumn(f"_before{n}", F.lag(month).over(w))
    firsts = []
    for months, _ in _DATES:
        for n in range(len(pairs)):
            before = F.col(f"_before{n}")
            first = before.isNull() if months is None else before.isNull() | (F.floor(before / months) < F.floor(month / months))
            firsts.append(F.count_if(first).alias(f"{member}{len(firsts)}"))
    return seen.groupBy(*levels).agg(*firsts)


def customer_month_snapshot(wh: Warehouse) -> DataFrame:
    """One row per customer and month since the first purchase, months without one included.

    Each month with a purchase is repeated up to the customer's next one, so
    quiet months need no join with a calendar.
    """
    month = key_year(F.col("D_ID")) * 12 + key_month(F.col("D_ID")) - 1
    monthly = wh.facts().groupBy("CustomerID", month.alias("bought")).agg(
        F.sum("Total").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    last = monthly.agg(F.max("bought")).first()[0]
    # A window holds one row per month of one customer.
    w = Window.partitionBy("CustomerID").orderBy("bought")
    until = F.coalesce(F.lead("bought").over(w) - 1, F.lit(last))
    spread = monthly.withColumns({"to_date": F.sum("revenue").over(w), "until": until}).withColumn(
        "month", F.explode(F.sequence("bought", "until"))
    )
    since = F.col("month") - F.col("bought")
    return spread.select(
        "CustomerID",
        F.floor(F.col("month") / 12).cast("int").alias("Year"),
        (F.col("month") % 12 + 1).cast("int").alias("Month"),
        F.when(since == 0, F.col("revenue")).otherwise(F.lit(0.0)).alias("revenue"),
        F.when(since == 0, F.col("lines")).otherwise(F.lit(0)).cast("bigint").alias("lines"),
        F.col("to_date").alias("revenue_to_date"),
        since.cast("int").alias("months_since_purchase"),
    )


def products_bought_together(wh: Warehouse, order_of_line: DataFrame) -> DataFrame:
    """Pairs of products on the same order, with support, confidence both ways and lift.

    ``order_of_line`` names the ``sales_order_id`` of each ``SalesOrderDetailID``.
    A product counts once per order. An order's pairs are bounded by what one
    order holds, and pairs are counted before they are shuffled.
    """
    baskets = wh.facts().select("SalesOrderDetailID", "ProductID").join(order_of_line, "SalesOrderDetailID")
    baskets = baskets.select("sales_order_id", "ProductID").distinct()
    orders = baskets.select("sales_order_id").distinct().count()
    other = baskets.withColumnRenamed("ProductID", "ProductB")
    pairs = baskets.withColumnRenamed("ProductID", "ProductA").join(other, "sales_order_id").where("ProductA < ProductB")
    both = pairs.groupBy("ProductA", "ProductB").agg(F.count(F.lit(1)).alias("orders_both"))
    single = baskets.groupBy("ProductID").agg(F.count(F.lit(1)).alias("orders"))
    counted = both.join(single.toDF("ProductA", "orders_a"), "ProductA").join(single.toDF("ProductB", "orders_b"), "ProductB")
    share = F.col("orders_both").cast("double")
    return counted.select(
        "ProductA", "ProductB", "orders_both", "orders_a", "orders_b",
        (share / orders).alias("support"),
        (share / F.col("orders_a")).alias("confidence_ab"),
        (share / F.col("orders_b")).alias("confidence_ba"),
        (share * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )


def fact_products(wh: Warehouse) -> DataFrame:
    """Every fact with the product version and production cost behind its profit."""
    versions = wh.dimension("DimProduct").select("P_ID", F.col("ValidFrom").alias("ProductValidFrom"), "ProductionCost")
    return wh.facts().join(versions, "P_ID").select(
        "SalesOrderDetailID", "ProductID", "ProductValidFrom", "ProductionCost", "Profit", "LoadDay"
    )


def customer_territory_timeline(wh: Warehouse) -> DataFrame:
    """Which territory version, and so which sales group, applied to each customer version in which period.

    A customer names its territory by name and country. Letter case and trailing
    spaces are ignored; of several territories the one with the lowest id applies.
    """
    place = lambda df, name: df.withColumns({"_name": comparable(F.col(name)), "_country": comparable(F.col("CountryCode"))})
    periods = align_histories(
        place(wh.dimension("DimCustomer"), "TerritoryName"), place(wh.dimension("DimTerritory"), "Name"), ["_name", "_country"], "TerritoryID"
    )
    return periods.select(
        "CustomerID", "Type", "PeriodFrom", "PeriodTo", F.col("ValidFrom").alias("CustomerValidFrom"),
        "version.TerritoryID", F.col("version.ValidFrom").alias("TerritoryValidFrom"), "version.Group",
    )
