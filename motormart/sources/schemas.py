"""Declared schemas: raw landing tables (all text), Silver tables and typed inputs.

Schemas are declared once here and applied on every read, never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
TOTAL = T.DecimalType(28, 2)
MARGIN = T.DecimalType(5, 4)


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


# Business columns of each extract, in file order. Every one is text as landed.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "orders": (
        "order_id", "customer_id", "store_id", "order_date", "status", "region",
        "delivery_days", "sla_status", "cancelled_flag", "processed_at",
    ),
    "order_items": ("order_item_id", "order_id", "product_id", "quantity", "unit_price"),
    "customers": (
        "customer_id", "first_name", "last_name", "email", "city", "derived_region",
        "processed_at",
    ),
    "products": (
        "product_id", "product_name", "brand", "category", "margin", "seasonality",
        "processed_at",
    ),
    "stores": ("store_id", "store_name", "region", "country", "opened_date"),
    "employees": ("employee_id", "store_id", "role", "salary", "effective_from", "effective_to", "is_current"),
}

# The build's sources; it takes employees from the typed table.
SOURCES = ("orders", "order_items", "customers", "products", "stores")

# Landing metadata carried on every Bronze row.
LANDING_FIELDS = [
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
]


def extract_schema(source: str) -> T.StructType:
    """All-text schema of one extract file, without landing metadata."""
    return T.StructType(_text(*RAW_COLUMNS[source]))


def bronze_schema(source: str) -> T.StructType:
    """All-text business columns plus ``file_name`` and ``landed_at``."""
    return T.StructType(_text(*RAW_COLUMNS[source]) + LANDING_FIELDS)


SILVER_SCHEMAS: dict[str, T.StructType] = {
    "orders": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("order_date", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("delivery_days", T.IntegerType()),
        T.StructField("sla_status", T.StringType()),
        T.StructField("cancelled_flag", T.IntegerType()),
        T.StructField("processed_at", T.TimestampType()),
    ]),
    "order_items": T.StructType([
        T.StructField("order_item_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
    ]),
    "customers": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("derived_region", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
    ]),
    "products": T.StructType([
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("margin", MARGIN),
        T.StructField("seasonality", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
    ]),
    "stores": T.StructType([
        T.StructField("store_id", T.StringType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("opened_date", T.DateType()),
    ]),
}

# Business key of each Silver table.
SILVER_KEYS: dict[str, tuple[str, ...]] = {
    "orders": ("order_id",),
    "order_items": ("order_item_id",),
    "customers": ("customer_id",),
    "products": ("product_id",),
    "stores": ("store_id",),
    "employees": ("employee_id", "effective_from"),
}

TYPED_SCHEMAS: dict[str, T.StructType] = {
    "employees": T.StructType([
        T.StructField("employee_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("salary", MONEY),
        T.StructField("effective_from", T.DateType()),
        T.StructField("effective_to", T.DateType()),
        T.StructField("is_current", T.BooleanType()),
    ]),
    "calendar_dates": T.StructType([
        T.StructField("date_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("day_name", T.StringType()),
        T.StructField("is_winter", T.BooleanType()),
        T.StructField("is_summer", T.BooleanType()),
    ]),
    "store_targets": T.StructType([
        T.StructField("store_id", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("target", T.DecimalType(14, 2)),
    ]),
    "customer_channels": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("attributed_at", T.TimestampType()),
    ]),
}

# Sent assignments have the columns of the typed table.
SILVER_SCHEMAS["employees"] = TYPED_SCHEMAS["employees"]
