"""Staging: turn one source extract into dimension and fact input rows.

Each function returns a lazy plan over :class:`~starload.sources.Sources`;
the load jobs write the result as the stage table of the extract. Exact
copies in the sources count once. Text is kept exactly as stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql import types as T

from starload.functions import dates
from starload.functions.text import full_name
from starload.operators.conform import conform
from starload.operators.lookup import hot_values, spread_join
from starload.sources.extracts import Sources

# Columns of the customer stage table.
CUSTOMER_STAGE = T.StructType(
    [
        T.StructField("CustomerID", T.LongType()),
        T.StructField("Type", T.StringType()),
        T.StructField("FirstName", T.StringType()),
        T.StructField("LastName", T.StringType()),
        T.StructField("StoreName", T.StringType()),
        T.StructField("Name", T.StringType()),
        T.StructField("CountryCode", T.StringType()),
        T.StructField("TerritoryName", T.StringType()),
    ]
)


def stage_territories(src: Sources, day: dt.date) -> DataFrame:
    t = src.extract("sales_territory", day)
    return t.select(
        F.col("territory_id").alias("TerritoryID"),
        F.col("name").alias("Name"),
        F.col("country_region_code").alias("CountryCode"),
        F.col("group_name").alias("Group"),
    ).distinct()


def stage_customers(src: Sources, day: dt.date, accounts: DataFrame | None = None) -> DataFrame:
    """Person and store rows of each customer account.

    An account yields a person row when its person and territory exist in the
    extract, and a store row when its store and territory exist; an account
    with both yields two rows. A person with neither name becomes a store-type
    row without a name, which the load's required-column check rejects.
    ``accounts`` replaces the extract's accounts (for example a stream of edits).
    """
    if accounts is None:
        accounts = src.extract("customer_account", day)
    territories = src.extract("sales_territory", day).select(
        F.col("territory_id"),
        F.col("country_region_code").alias("CountryCode"),
        F.col("name").alias("TerritoryName"),
    )
    people = src.extract("person", day).select(
        F.col("business_entity_id").alias("person_id"),
        F.col("first_name").alias("FirstName"),
        F.col("last_name").alias("LastName"),
    )
    stores = src.extract("store", day).select(
        F.col("business_entity_id").alias("store_id"),
        F.col("name").alias("StoreName"),
    )
    located = accounts.join(territories, "territory_id")
    no_name = F.col("FirstName").isNull() & F.col("LastName").isNull()
    person_rows = located.join(people, "person_id").select(
        F.col("customer_id").alias("CustomerID"),
        F.when(no_name, F.lit("ST")).otherwise(F.lit("IN")).alias("Type"),
        "FirstName",
        "LastName",
        F.when(~no_name, full_name(F.col("FirstName"), F.col("LastName"))).alias("Name"),
        "CountryCode",
        "TerritoryName",
    )
    store_rows = located.join(stores, "store_id").select(
        F.col("customer_id").alias("CustomerID"),
        F.lit("ST").alias("Type"),
        "StoreName",
        F.col("StoreName").alias("Name"),
        "CountryCode",
        "TerritoryName",
    )
    # Two row shapes into one stage table: each is fitted to the stage schema,
    # the columns it lacks becoming nulls.
    return conform(person_rows, CUSTOMER_STAGE).unionByName(conform(store_rows, CUSTOMER_STAGE))


def stage_products(src: Sources, day: dt.date) -> DataFrame:
    """Products with a model in the same extract; list price and standard cost as doubles."""
    products = src.extract("product", day)
    models = src.extract("product_model", day).select(
        "product_model_id", F.col("name").alias("Model")
    )
    return (
        products.join(models, "product_model_id")
        .select(
            F.col("product_id").alias("ProductID"),
            F.col("name").alias("Name"),
            "Model",
            F.col("list_price").cast("double").alias("SaleCost"),
            F.col("standard_cost").cast("double").alias("ProductionCost"),
        )
        .distinct()
    )


def stage_employees(src: Sources, day: dt.date) -> DataFrame:
    """Employees with a person row; age and years of service as of ``day`` 00:00."""
    employees = src.extract("employee", day)
    # Copies of a person are merged with those of the result, so that not all people move.
    people = src.valid("person").where(F.col("extract_date") == F.lit(day)).select(
        "business_entity_id", "first_name", "last_name"
    )
    as_of = dates.ntz(day)

    def years_since(d: str):
        return dates.elapsed_years(dates.hours_between(F.col(d).cast("timestamp_ntz"), as_of))

    return (
        employees.join(people, "business_entity_id")
        .select(
            F.col("business_entity_id").alias("EmployeeID"),
            full_name(F.col("first_name"), F.col("last_name")).alias("Name"),
            years_since("birth_date").alias("Age"),
            years_since("hire_date").alias("YearsOfExperience"),
            F.col("gender").alias("Gender"),
        )
        .distinct()
    )


def order_lines(
    src: Sources,
    through: dt.date,
    after: dt.datetime | None = None,
    entered_before: dt.datetime | None = None,
) -> DataFrame:
    """Distinct order lines joined to their header, dated in ``(after, through 00:00]``.

    Only orders entered before ``entered_before`` (default: the day after
    ``through``) are visible. The header filters reach the scan.
    """
    header = orders_between(src, through, after, entered_before)
    return lines_of(src, header, None if after is None else id_range(header))


def orders_between(
    src: Sources, through: dt.date, after: dt.datetime | None = None, entered_before: dt.datetime | None = None
) -> DataFrame:
    """Order headers of :func:`order_lines`."""
    visible_until = entered_before or dates.midnight(through + dt.timedelta(days=1))
    header = src.valid("sales_order_header").where(
        (F.col("order_date") <= dates.ntz(through))
        & (F.col("modified_date") < dates.ntz(visible_until))
    )
    return header if after is None else header.where(F.col("order_date") > dates.ntz(after))


def id_range(headers: DataFrame) -> Column:
    """Condition on ``sales_order_id`` that holds for all of ``headers``; order lines outside it need not be read."""
    least, most = headers.agg(F.min("sales_order_id"), F.max("sales_order_id")).first()
    return F.lit(False) if least is None else F.col("sales_order_id").between(least, most)


def lines_of(src: Sources, headers: DataFrame, within: Column | None = None) -> DataFrame:
    """Order lines of ``headers``, with repeated detail rows counted once.

    The join comes before the deduplication, so only the lines of the chosen
    orders are deduplicated, never the whole detail table. When the join
    shuffles (large windows) both sides are hash-partitioned by order id,
    which the deduplication on (order id, detail id) reuses without another
    shuffle; when the header side is broadcast only the window's lines move.
    ``within`` is a condition that the scan of the detail table can apply.
    """
    detail = src.valid("sales_order_detail")
    if within is not None:
        detail = detail.where(within)
    return detail.join(headers, "sales_order_id").dropDuplicates(["sales_order_id", "sales_order_detail_id"])


def covering_load(ts: Column, load_days: list[dt.date]) -> Column:
    """Key of the first load day whose window ``(previous day, day]`` holds ``ts``."""
    out = F.lit(None).cast("int")
    for day in reversed(load_days):
        out = F.when(ts <= dates.ntz(day), F.lit(dates.key_of(day))).otherwise(out)
    return out


def windowed_orders(src: Sources, load_days: list[dt.date]) -> DataFrame:
    """Order headers of every load window, tagged with ``_load_day``.

    Each order belongs to the load whose window holds its date and is kept
    when it was entered by the end of that load day, the rule each load
    applies on its own. So the detail table can be joined once for all windows.
    """
    due = covering_load(F.col("order_date"), load_days)
    ran_at = F.to_timestamp_ntz(F.date_add(F.to_date(due.cast("string"), "yyyyMMdd"), 1))
    return orders_of_loads(src, F.when(F.col("modified_date") < ran_at, due))


def windowed_lines(src: Sources, load_days: list[dt.date]) -> DataFrame:
    """Lines of :func:`windowed_orders`."""
    return lines_of(src, windowed_orders(src, load_days))


def orders_of_loads(src: Sources, load_day: Column) -> DataFrame:
    """Headers of all orders for which ``load_day`` gives a day, tagged with it as ``_load_day``."""
    return src.valid("sales_order_header").withColumn("_load_day", load_day).where(F.col("_load_day").isNotNull())


def tagged_by_day(frames: list[tuple[dt.date, DataFrame]], column: str = "_load_day") -> DataFrame:
    """Per-day tables as one table with the day key in ``column``."""
    parts = [df.withColumn(column, F.lit(dates.key_of(d))) for d, df in frames]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def product_costs(src: Sources, day: dt.date) -> DataFrame:
    """Standard cost per product of extract ``day``, one row per product."""
    return src.extract("product", day).groupBy("product_id").agg(F.max("standard_cost").alias("standard_cost"))


def lines_of_products(src: Sources, products: DataFrame) -> Sources:
    """The same sources with the order lines of some products only, given as one ``product_id`` per row.

    Jobs about few products so join few lines to their orders. The lines of a best-seller are spread over tasks.
    """
    detail = src.raw("sales_order_detail")
    hot = hot_values(detail, ["product_id"])["product_id"]
    found = spread_join(detail, products, ["product_id"], hot, "sales_order_detail_id", "inner").select(*detail.columns)
    return Sources(src.spark, src.source_dir, src.tables | {"sales_order_detail": found})


def stage_fact_lines(
    lines: DataFrame, src: Sources, product_day: dt.date, costs: DataFrame | None = None, by: tuple[str, ...] = (),
    how: str = "inner", hot: list = (), carry: tuple[str, ...] = (),
) -> DataFrame:
    """Measures of order lines priced with the standard cost of extract ``product_day``.

    Profit is computed in decimals and only then turned into a double; it may
    be negative. Lines of products missing from the extract drop out, or stay
    without a profit if ``how`` is ``"left"``. Costs
    hold one row per product (and ``by`` columns), so a line never multiplies.
    ``costs`` may supply costs of several extracts tagged by the ``by``
    columns, which the lines carry too; the ``by`` columns are kept. ``hot``
    lists products with very many lines. Columns to ``carry`` are kept as well.
    """
    cost = costs if costs is not None else product_costs(src, product_day)
    profit = F.col("line_total") - F.col("order_qty").cast("decimal(10,0)") * F.col("standard_cost")
    return spread_join(lines, cost, ["product_id", *by], list(hot), "sales_order_detail_id", how).select(
        F.col("sales_order_detail_id").alias("SalesOrderDetailID"),
        F.col("customer_id").alias("CustomerID"),
        F.col("product_id").alias("ProductID"),
        F.col("sales_person_id").alias("EmployeeID"),
        F.col("territory_id").alias("TerritoryID"),
        F.col("order_date").alias("OrderDate"),
        F.col("line_total").cast("double").alias("Total"),
        profit.cast("double").alias("Profit"),
        F.col("order_qty").cast("int").alias("Quantity"),
        *by,
        *carry,
    )


def stage_fact_sales(
    src: Sources,
    day: dt.date,
    watermark: dt.datetime | None = None,
) -> DataFrame:
    """Fact input of the load on ``day``: lines in ``(watermark, day 00:00]``."""
    return stage_fact_lines(order_lines(src, day, watermark), src, day)
