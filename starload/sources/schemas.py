"""Declared schemas of the order-entry source tables.

Every source table is read under one of these schemas instead of trusting the
types stored in the files, so a drifting upstream type fails loudly at the scan.
``REQUIRED`` lists the columns that must be filled for a row to be staged; rows
with a null there are quarantined by :mod:`starload.sources.extracts`.
"""

from __future__ import annotations

from pyspark.sql import types as T

_ID = T.LongType()
_DATE = T.DateType()
_TEXT = T.StringType()
_MONEY = T.DecimalType(19, 4)
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "sales_territory": _schema(
        ("territory_id", _ID),
        ("name", _TEXT),
        ("country_region_code", _TEXT),
        ("group_name", _TEXT),
        ("extract_date", _DATE),
    ),
    "product_model": _schema(
        ("product_model_id", _ID),
        ("name", _TEXT),
        ("extract_date", _DATE),
    ),
    "product": _schema(
        ("product_id", _ID),
        ("name", _TEXT),
        ("product_model_id", _ID),
        ("list_price", _MONEY),
        ("standard_cost", _MONEY),
        ("extract_date", _DATE),
    ),
    "person": _schema(
        ("business_entity_id", _ID),
        ("first_name", _TEXT),
        ("last_name", _TEXT),
        ("extract_date", _DATE),
    ),
    "store": _schema(
        ("business_entity_id", _ID),
        ("name", _TEXT),
        ("extract_date", _DATE),
    ),
    "customer_account": _schema(
        ("customer_id", _ID),
        ("person_id", _ID),
        ("store_id", _ID),
        ("territory_id", _ID),
        ("extract_date", _DATE),
    ),
    "employee": _schema(
        ("business_entity_id", _ID),
        ("birth_date", _DATE),
        ("hire_date", _DATE),
        ("gender", _TEXT),
        ("extract_date", _DATE),
    ),
    "sales_order_header": _schema(
        ("sales_order_id", _ID),
        ("customer_id", _ID),
        ("sales_person_id", _ID),
        ("territory_id", _ID),
        ("order_date", _TS),
        ("modified_date", _TS),
    ),
    "sales_order_detail": _schema(
        ("sales_order_id", _ID),
        ("sales_order_detail_id", _ID),
        ("product_id", _ID),
        ("order_qty", T.ShortType()),
        ("unit_price", _MONEY),
        ("unit_price_discount", _MONEY),
        ("line_total", T.DecimalType(38, 6)),
    ),
    "sales_order_status": _schema(
        ("sales_order_status_id", _ID),
        ("sales_order_id", _ID),
        ("status", _TEXT),
        ("changed_at", _TS),
    ),
    "sales_return": _schema(
        ("sales_return_id", _ID),
        ("sales_order_detail_id", _ID),
        ("return_qty", T.ShortType()),
        ("return_date", _TS),
        ("reason", _TEXT),
    ),
}

# Columns that must be filled. Optional links (a customer's person, store and
# territory, a product's model, an order's seller and territory) and person
# names and gender may be null.
REQUIRED: dict[str, tuple[str, ...]] = {
    "sales_territory": ("territory_id", "name", "extract_date"),
    "product_model": ("product_model_id", "name", "extract_date"),
    "product": ("product_id", "name", "list_price", "standard_cost", "extract_date"),
    "person": ("business_entity_id", "extract_date"),
    "store": ("business_entity_id", "name", "extract_date"),
    "customer_account": ("customer_id", "extract_date"),
    "employee": ("business_entity_id", "birth_date", "hire_date", "extract_date"),
    "sales_order_header": ("sales_order_id", "customer_id", "order_date", "modified_date"),
    "sales_order_detail": (
        "sales_order_id",
        "sales_order_detail_id",
        "product_id",
        "order_qty",
        "unit_price",
        "unit_price_discount",
        "line_total",
    ),
    "sales_order_status": ("sales_order_status_id", "sales_order_id", "status", "changed_at"),
    "sales_return": ("sales_return_id", "sales_order_detail_id", "return_qty", "return_date"),
}

# Tables delivered as one snapshot per extract day; the two order tables hold
# every order ever entered instead.
EXTRACT_TABLES = (
    "sales_territory",
    "product_model",
    "product",
    "person",
    "store",
    "customer_account",
    "employee",
)
ORDER_TABLES = ("sales_order_header", "sales_order_detail")
# Tables that the warehouse loads from; order status and returns only adjust what was loaded.
SOURCE_TABLES = EXTRACT_TABLES + ORDER_TABLES
