"""Type 2 histories of customers, products and stores, and the Gold dimensions.

Histories:

* customers and products use the timestamp strategy on ``processed_at``,
  one run after each landed file (files landing at the same instant are one run).
* stores use the check strategy on store_name, region and country, one run per
  store list file at the instant it landed.

Each run reads Silver as the upsert leaves it after that file. ``*_snapshot``
compute the whole sequence of runs over the landed rows in one pass (see
``motormart.operators.history``); ``motormart.plans.kept_histories`` keeps
them between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motormart.functions.columns import ts_literal
from motormart.operators import history as H
from motormart.operators.dedupe import earliest_first
from motormart.plans.silver import value_columns

CUSTOMER_COLUMNS = value_columns("customers")
PRODUCT_COLUMNS = value_columns("products")
STORE_COLUMNS = value_columns("stores")
STORE_CHECK_COLUMNS = ("store_name", "region", "country")


def customers_snapshot(cleaned_customers: DataFrame) -> DataFrame:
    """Customer history over all landed customer files (cleaned Silver columns + landing)."""
    return H.replay_timestamp(
        cleaned_customers, "customer_id", "processed_at", CUSTOMER_COLUMNS, "landed_at",
        "customer_version_key", [earliest_first("landed_at")],
    )


def products_snapshot(cleaned_products: DataFrame) -> DataFrame:
    """Product history over all landed catalogue files."""
    return H.replay_timestamp(
        cleaned_products, "product_id", "processed_at", PRODUCT_COLUMNS, "landed_at",
        "product_version_key", [earliest_first("landed_at")],
    )


def stores_snapshot(cleaned_stores: DataFrame) -> DataFrame:
    """Store history over all landed store list files."""
    return H.replay_check(
        cleaned_stores, "store_id", STORE_CHECK_COLUMNS, STORE_COLUMNS, "landed_at",
        "store_version_key",
    )


def _versions(history: DataFrame, version_col: str, columns: list) -> DataFrame:
    return history.select(
        version_col,
        *columns,
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        F.col("updated_at").alias("snapshot_updated_at"),
    )


def dim_customers(history: DataFrame) -> DataFrame:
    """Every customer version, with ``full_name`` (NULL when either part is) and ``is_current``."""
    full_name = F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name")
    return _versions(
        history, "customer_version_key",
        ["customer_id", "first_name", "last_name", full_name, "email", "city", "derived_region"],
    )


def dim_products(history: DataFrame) -> DataFrame:
    return _versions(
        history, "product_version_key",
        ["product_id", "product_name", "brand", "category", "margin", "seasonality"],
    )


def dim_store(history: DataFrame) -> DataFrame:
    return _versions(
        history, "store_version_key",
        ["store_id", "store_name", "region", "country", "opened_date"],
    )


def dim_dates(dates: DataFrame, run_ts: str) -> DataFrame:
    """The calendar with renamed columns, a season label and a load stamp.

    Season is Winter when ``is_winter``, else Summer when ``is_summer``, else Other;
    a NULL flag counts as not true.
    """
    season = (
        F.when(F.col("is_winter"), F.lit("Winter"))
        .when(F.col("is_summer"), F.lit("Summer"))
        .otherwise(F.lit("Other"))
    )
    return dates.select(
        "date_id",
        F.col("date").alias("full_date"),
        "year", "quarter", "month", "month_name",
        F.col("week").alias("week_of_year"),
        "day", "day_name", "is_winter", "is_summer",
        season.alias("season"),
        ts_literal(run_ts).alias("loaded_at"),
    )


def dim_employees(employees: DataFrame) -> DataFrame:
    """Assignments flagged current; false or NULL flags are dropped."""
    return employees.where(F.col("is_current") == F.lit(True)).select(
        "employee_id", "store_id", "role", "salary"
    )
