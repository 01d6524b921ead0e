"""Audits and integrity checks over sources, stage and the loaded warehouse."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.dates import day_of, ntz
from starload.operators.checks import (
    check_foreign_keys,
    check_max_length,
    check_positive,
    check_unique_key,
    missing_columns,
)
from starload.operators.scd2 import DimensionSpec, accepted_members, scd2_merge
from starload.plans.star import DIMENSIONS, STAGERS
from starload.plans.staging import (
    covering_load,
    lines_of_products,
    product_costs,
    stage_fact_lines,
    stage_products,
    tagged_by_day,
    windowed_lines,
)
from starload.plans.warehouse import Warehouse
from starload.sources.extracts import Sources


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def fact_required_keys(stage: DataFrame) -> DataFrame:
    """Staged fact lines with an unresolved customer, product, territory or date key."""
    return stage.select(
        "SalesOrderDetailID", missing_columns(["C_ID", "P_ID", "T_ID", "D_ID"]).alias("missing")
    ).where(F.col("missing").isNotNull())


def positive_amounts(src: Sources, days: list[dt.date], first_lines: DataFrame) -> DataFrame:
    """Product rows with a cost <= 0 per extract, and fact lines with quantity <= 0."""
    products = _union(
        [
            check_positive(stage_products(src, d), ["SaleCost", "ProductionCost"]).select(
                F.lit("product").alias("kind"), F.col("ProductID").alias("id"), F.lit(d).alias("ExtractDate")
            )
            for d in days
        ]
    ).distinct()
    facts = check_positive(first_lines, ["Quantity"]).select(
        F.lit("fact").alias("kind"),
        F.col("SalesOrderDetailID").alias("id"),
        F.lit(None).cast("date").alias("ExtractDate"),
    )
    return products.unionByName(facts)


def fact_foreign_keys(wh: Warehouse) -> DataFrame:
    """Fact rows whose non-null surrogate keys match no dimension or calendar row.

    The facts are scanned once: each key's set of valid values is left-joined
    with a match flag, and the misses of all five keys are exploded into rows.
    """
    targets = [
        ("C_ID", wh.dimension("DimCustomer"), "C_ID"),
        ("P_ID", wh.dimension("DimProduct"), "P_ID"),
        ("E_ID", wh.dimension("DimEmployee"), "E_ID"),
        ("T_ID", wh.dimension("DimTerritory"), "T_ID"),
        ("D_ID", wh.calendar(), "D_ID"),
    ]
    f = wh.facts().select("SalesOrderDetailID", *[key for key, _, _ in targets])
    for key, dim, dim_key in targets:
        known = dim.select(F.col(dim_key).alias(key)).distinct().withColumn(f"_has_{key}", F.lit(True))
        f = f.join(known, key, "left")
    misses = F.array_compact(
        F.array(
            *[
                F.when(F.col(key).isNotNull() & F.col(f"_has_{key}").isNull(), F.struct(
                    F.lit(key).alias("key_name"), F.col(key).cast("bigint").alias("key_value")
                ))
                for key, _, _ in targets
            ]
        )
    )
    return f.select("SalesOrderDetailID", F.explode(misses).alias("m")).select(
        "SalesOrderDetailID", "m.key_name", "m.key_value"
    )


def dimension_key_unique(wh: Warehouse) -> DataFrame:
    tables = [("DimDate", wh.calendar(), "D_ID")] + [
        (name, wh.dimension(name), DIMENSIONS[name].surrogate)
        for name in ("DimCustomer", "DimEmployee", "DimProduct", "DimTerritory")
    ]
    return _union(
        [
            check_unique_key(df, key).select(
                F.lit(name).alias("dimension"), F.col(key).cast("bigint").alias("key_value"), F.col("rows")
            )
            for name, df, key in tables
        ]
    )


def text_max_length(wh: Warehouse) -> DataFrame:
    return _union(
        [
            check_max_length(wh.dimension(name), DIMENSIONS[name].max_length, DIMENSIONS[name].surrogate).select(
                F.lit(name).alias("dimension"), "key_value", "column_name", "length"
            )
            for name in ("DimCustomer", "DimEmployee", "DimProduct", "DimTerritory")
        ]
    )


def late_order_lines(src: Sources, load_days: list[dt.date]) -> DataFrame:
    """Lines whose order was entered after the load covering its date had run.

    Such lines are invisible to that load (entered after its day ended) and
    dated on or before the next watermark, so no later load picks them up.
    """
    header = src.valid("sales_order_header").withColumn(
        "missed_load", covering_load(F.col("order_date"), load_days)
    )
    ran_at = F.to_timestamp_ntz(F.date_add(F.to_date(F.col("missed_load").cast("string"), "yyyyMMdd"), 1))
    late = header.where(F.col("missed_load").isNotNull() & (F.col("modified_date") >= ran_at))
    detail = src.valid("sales_order_detail").select("sales_order_id", "sales_order_detail_id")
    return detail.join(late, "sales_order_id").distinct().select(
        F.col("sales_order_detail_id").alias("SalesOrderDetailID"),
        F.col("sales_order_id").alias("SalesOrderID"),
        F.col("order_date").alias("OrderDate"),
        F.col("modified_date").alias("EnteredAt"),
        "missed_load",
        F.datediff(
            F.to_date("modified_date"), F.to_date(F.col("missed_load").cast("string"), "yyyyMMdd")
        ).alias("days_late"),
    )


def orphan_source_references(src: Sources) -> DataFrame:
    """Source rows whose references match no row of any extract."""
    detail = src.valid("sales_order_detail").select("sales_order_detail_id", "sales_order_id", "product_id").distinct()
    header = src.valid("sales_order_header")

    def ids(table: str, col: str) -> DataFrame:
        return src.valid(table).select(F.col(col).alias("_ref")).distinct()

    def orphans(rows: DataFrame, name: str, row_id: str, ref: str, known: DataFrame) -> DataFrame:
        return (
            rows.where(F.col(ref).isNotNull())
            .join(known, F.col(ref) == F.col("_ref"), "left_anti")
            .select(F.lit(name).alias("check_name"), F.col(row_id).alias("row_id"), F.col(ref).alias("ref_id"))
        )

    return _union(
        [
            orphans(detail, "detail_order", "sales_order_detail_id", "sales_order_id", ids("sales_order_header", "sales_order_id")),
            orphans(detail, "detail_product", "sales_order_detail_id", "product_id", ids("product", "product_id")),
            orphans(header, "order_customer", "sales_order_id", "customer_id", ids("customer_account", "customer_id")),
            orphans(header, "order_seller", "sales_order_id", "sales_person_id", ids("employee", "business_entity_id")),
            orphans(header, "order_territory", "sales_order_id", "territory_id", ids("sales_territory", "territory_id")),
        ]
    ).distinct()


def customers_with_person_and_store(src: Sources, days: list[dt.date]) -> DataFrame:
    parts = []
    for d in days:
        staged = STAGERS["DimCustomer"](src, d).distinct()
        people = staged.where(F.col("Type") == "IN").select("CustomerID", F.col("Name").alias("person_name"))
        stores = staged.where((F.col("Type") == "ST") & F.col("StoreName").isNotNull()).select(
            "CustomerID", F.col("Name").alias("store_name")
        )
        parts.append(
            people.join(stores, "CustomerID").select(
                F.lit(d).alias("ExtractDate"), "CustomerID", "person_name", "store_name"
            )
        )
    return _union(parts)


def conflicting_stage_rows(src: Sources, days: list[dt.date]) -> DataFrame:
    """Identities with two or more distinct staged rows in one extract."""
    parts = []
    for name in ("DimCustomer", "DimEmployee", "DimProduct", "DimTerritory"):
        spec = DIMENSIONS[name]
        for d in days:
            rows = STAGERS[name](src, d).select(*spec.member_columns).distinct()
            kind = F.col("Type") if "Type" in spec.identity else F.lit(None).cast("string")
            parts.append(
                rows.groupBy(*spec.identity)
                .agg(F.count(F.lit(1)).alias("versions"))
                .where(F.col("versions") > 1)
                .select(
                    F.lit(name).alias("dimension"),
                    F.lit(d).alias("ExtractDate"),
                    F.col(spec.identity[0]).alias("identity_id"),
                    kind.alias("identity_type"),
                    "versions",
                )
            )
    return _union(parts)


def ambiguous_customer_lookups(first_stage: DataFrame, first_customers: DataFrame) -> DataFrame:
    matches = first_customers.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("matches")).where(
        F.col("matches") > 1
    )
    return first_stage.join(matches, "CustomerID").select(
        "SalesOrderDetailID", "CustomerID", "matches", F.col("CustomerType").alias("chosen_type")
    )


def products_without_model_sales(src: Sources, load_days: list[dt.date]) -> DataFrame:
    """Per load window: lines of products whose model is null or missing from that extract.

    All windows in one pass over the order lines; the products without a
    model of each extract are tagged with their day and matched on it.
    """
    no_model = tagged_by_day(
        [
            (
                d,
                src.extract("product", d)
                .join(src.extract("product_model", d).select("product_model_id").distinct(), "product_model_id", "left_anti")
                .select(F.col("product_id").alias("ProductID"))
                .distinct(),
            )
            for d in load_days
        ]
    )
    few = lines_of_products(src, no_model.select(F.col("ProductID").alias("product_id")).distinct())
    lines = stage_fact_lines(
        windowed_lines(few, load_days),
        src,
        load_days[0],
        costs=tagged_by_day([(d, product_costs(src, d)) for d in load_days]),
        by=("_load_day",),
    )
    return (
        lines.join(no_model, ["ProductID", "_load_day"])
        .groupBy(F.col("_load_day").alias("LoadDay"), "ProductID")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("Total").alias("revenue"))
    )


def refresh_again_differences(
    history: DataFrame, staged: DataFrame, spec: DimensionSpec, day: dt.date, key: list[str]
) -> DataFrame:
    """Rows of a history that change when the refresh of ``day`` runs a second time."""
    again = scd2_merge(history, accepted_members(staged, spec), spec, day)
    cols = spec.history_columns
    a = history.select(*[F.col(c).alias(f"a_{c}") for c in cols])
    b = again.select(*[F.col(c).alias(f"b_{c}") for c in cols])
    on = reduce(lambda x, y: x & y, [F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")) for c in key])
    j = a.join(b, on, "full_outer")
    first_diff = F.lit(None).cast("string")
    for c in reversed(cols):
        first_diff = F.when(~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")), F.lit(c)).otherwise(first_diff)
    return j.select(
        *[F.coalesce(F.col(f"a_{c}"), F.col(f"b_{c}")).alias(c) for c in key],
        first_diff.alias("changed_column"),
    ).where(F.col("changed_column").isNotNull())


def as_of_keys(wh: Warehouse) -> DataFrame:
    """Surrogate keys of the versions valid on each fact's order day.

    One chain of left joins over the fact rows: per dimension, an equi-join
    on the business identity with the validity range as join condition
    (versions of one identity never overlap, so at most one matches), then the
    identity's earliest version as fallback (one row per identity). The fact
    rows are read once and never re-joined to themselves.
    """
    f = wh.facts().select(
        "SalesOrderDetailID", "D_ID", "C_ID", "P_ID", "T_ID", "CustomerID", "CustomerType", "ProductID", "TerritoryID"
    )
    lookups = [
        ("DimCustomer", ["CustomerID", "CustomerType"], ["CustomerID", "Type"], "C_ID"),
        ("DimProduct", ["ProductID"], ["ProductID"], "P_ID"),
        ("DimTerritory", ["TerritoryID"], ["TerritoryID"], "T_ID"),
    ]
    for dim_name, fact_ident, dim_ident, key in lookups:
        versions = wh.dimension(dim_name).select(
            *[F.col(c).alias(f"v_{c}") for c in dim_ident],
            F.col(key).alias("_covering"),
            F.col("ValidFrom").alias("_from"),
            F.col("ValidTo").alias("_to"),
        )
        on = reduce(lambda a, b: a & b, [F.col(fc) == F.col(f"v_{dc}") for fc, dc in zip(fact_ident, dim_ident)])
        covering = on & (F.col("_from") <= F.col("D_ID")) & (F.col("D_ID") <= F.col("_to"))
        f = f.join(versions, covering, "left").drop(*[f"v_{c}" for c in dim_ident], "_from", "_to")
        earliest = (
            wh.dimension(dim_name)
            .groupBy(*[F.col(c).alias(f"e_{c}") for c in dim_ident])
            .agg(F.min_by(key, "ValidFrom").alias("_earliest"))
        )
        on = reduce(lambda a, b: a & b, [F.col(fc) == F.col(f"e_{dc}") for fc, dc in zip(fact_ident, dim_ident)])
        f = (
            f.join(earliest, on, "left")
            .withColumn(f"{key}_as_of", F.coalesce("_covering", "_earliest"))
            .drop(*[f"e_{c}" for c in dim_ident], "_covering", "_earliest")
        )
    return f.select(
        "SalesOrderDetailID",
        "C_ID_as_of",
        "P_ID_as_of",
        "T_ID_as_of",
        (~F.col("C_ID_as_of").eqNullSafe(F.col("C_ID"))).alias("customer_moved"),
        (~F.col("P_ID_as_of").eqNullSafe(F.col("P_ID"))).alias("product_moved"),
        (~F.col("T_ID_as_of").eqNullSafe(F.col("T_ID"))).alias("territory_moved"),
    )


def point_in_time(history: DataFrame, as_of_keys: list[int], spec: DimensionSpec) -> DataFrame:
    """Versions valid on each day key, one per identity."""
    return _union(
        [
            history.where((F.col("ValidFrom") <= k) & (F.col("ValidTo") >= k)).select(
                F.lit(k).alias("AsOf"), *spec.columns
            )
            for k in as_of_keys
        ]
    )


def deferred_order_lines(src: Sources, wh: Warehouse) -> DataFrame:
    """Lines dated after the latest fact load, waiting for the next load, per order day.

    They are already in the sources but outside every loaded window; the next
    incremental load picks up those entered by the end of its day.
    """
    last = wh.last_load("FactSales")
    header = src.valid("sales_order_header")
    if last is not None:
        header = header.where(F.col("order_date") > ntz(day_of(last)))
    lines = src.valid("sales_order_detail").select("sales_order_id", "sales_order_detail_id", "line_total")
    joined = lines.join(header, "sales_order_id").dropDuplicates(["sales_order_id", "sales_order_detail_id"])
    return joined.groupBy(F.to_date("order_date").alias("OrderDay")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("sales_order_id").alias("orders"),
        F.sum(F.col("line_total").cast("double")).alias("revenue"),
    )


def account_for_order_lines(src: Sources, wh: Warehouse, load_days: list[dt.date]) -> DataFrame:
    """What became of every order line: loaded, rejected for a reason, or never due in a load.

    The outcome is read from the facts and quarantine rows that the loads
    wrote; ``unaccounted`` marks lines that should be there and are not.
    """
    lines = src.valid("sales_order_detail").dropDuplicates(["sales_order_detail_id"]).select(
        F.col("sales_order_detail_id").alias("SalesOrderDetailID"), "sales_order_id", "product_id",
        F.col("line_total").cast("double").alias("Total"),
    )
    headers = src.valid("sales_order_header").select(
        "sales_order_id", "modified_date", covering_load(F.col("order_date"), load_days).alias("LoadDay"), F.lit(True).alias("_order")
    )
    products = tagged_by_day(
        [(d, src.extract("product", d).select("product_id").distinct()) for d in load_days], "LoadDay"
    ).withColumn("_product", F.lit(True))
    written = wh.facts().select("SalesOrderDetailID", F.lit("loaded").alias("_outcome"))
    rejected = wh.quarantine("FactSales")
    if rejected is not None:
        written = written.union(rejected.select("SalesOrderDetailID", "reason"))
    ran_at = F.to_timestamp_ntz(F.date_add(F.to_date(F.col("LoadDay").cast("string"), "yyyyMMdd"), 1))
    fate = (
        F.when(F.col("_order").isNull(), "no_order")
        .when(F.col("LoadDay").isNull(), "not_due")
        .when(F.col("modified_date") >= ran_at, "late")
        .when(F.col("_product").isNull(), "unknown_product")
        .otherwise(F.coalesce("_outcome", F.lit("unaccounted")))
    )
    joined = lines.join(headers, "sales_order_id", "left").join(products, ["product_id", "LoadDay"], "left")
    return joined.join(written, "SalesOrderDetailID", "left").select("SalesOrderDetailID", "LoadDay", fate.alias("fate"), "Total")
