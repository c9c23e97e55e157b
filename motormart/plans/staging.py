"""Staging models: column selection and light derivation over Silver and inputs.

Each is a list of SQL expressions over the table it reads. The functions apply them to a
DataFrame, which Catalyst inlines into every consumer and prunes to the columns they use;
a view in a namespace holds the same expressions (``motormart.plans.build.name_models``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# The table each model reads: a Silver table or a typed input.
READS = {
    "orders_stg": "silver_orders",
    "order_items_stg": "silver_order_items",
    "customers_stg": "silver_customers",
    "products_stg": "silver_products",
    "stores_stg": "silver_stores",
    "employees_stg": "employees",
    "dates_stg": "calendar_dates",
}

COLUMNS = {
    "orders_stg": (
        "order_id", "customer_id", "store_id", "date_format(to_date(order_date), 'yyyyMMdd') AS date_id",
        "status", "region", "delivery_days", "sla_status", "cancelled_flag", "processed_at",
    ),
    "order_items_stg": (
        "order_item_id", "order_id", "product_id", "quantity", "unit_price",
        "CAST(quantity * unit_price AS DECIMAL(28, 2)) AS line_revenue",
    ),
    "customers_stg": ("customer_id", "first_name", "last_name", "email", "city", "derived_region", "processed_at"),
    "products_stg": ("product_id", "product_name", "brand", "category", "margin", "seasonality", "processed_at"),
    "stores_stg": ("store_id", "store_name", "region", "country", "opened_date"),
    "employees_stg": ("employee_id", "store_id", "role", "salary", "effective_from", "effective_to", "is_current"),
    "dates_stg": (
        "date_id", "date", "year", "quarter", "month", "month_name", "week", "day", "day_name", "is_winter", "is_summer",
    ),
}


def columns(model: str, run_ts: str) -> tuple[str, ...]:
    """The model's expressions; stores carry the run instant."""
    return (*COLUMNS[model], f"CAST('{run_ts}' AS TIMESTAMP) AS loaded_at") if model == "stores_stg" else COLUMNS[model]


def orders_stg(silver_orders: DataFrame) -> DataFrame:
    """Silver orders with the text date key ``yyyyMMdd`` replacing the order timestamp."""
    return silver_orders.selectExpr(*COLUMNS["orders_stg"])


def order_items_stg(silver_items: DataFrame) -> DataFrame:
    """Silver order lines with ``line_revenue = quantity * unit_price`` (no discount or tax)."""
    return silver_items.selectExpr(*COLUMNS["order_items_stg"])


def customers_stg(silver_customers: DataFrame) -> DataFrame:
    return silver_customers.selectExpr(*COLUMNS["customers_stg"])


def products_stg(silver_products: DataFrame) -> DataFrame:
    return silver_products.selectExpr(*COLUMNS["products_stg"])


def stores_stg(silver_stores: DataFrame, run_ts: str) -> DataFrame:
    """Silver stores stamped with the run instant."""
    return silver_stores.selectExpr(*columns("stores_stg", run_ts))


def employees_stg(employees: DataFrame) -> DataFrame:
    return employees.selectExpr(*COLUMNS["employees_stg"])


def dates_stg(calendar: DataFrame) -> DataFrame:
    """The supplied calendar; it is an input, never generated."""
    return calendar.selectExpr(*COLUMNS["dates_stg"])
