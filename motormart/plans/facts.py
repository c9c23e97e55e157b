"""The four Gold facts.

* ``orders_fact`` (order grain): lines are summed per order *before* the join.
  That is exact because Silver holds one row per order, and it turns a
  one-to-many join into a one-to-one join: the lines are already partitioned by
  ``order_id`` then, and only the orders are shuffled for it. The calendar has one
  row per day, so Spark broadcasts it by itself.
* ``store_sales_fact`` and ``customer_revenue_fact`` aggregate the stored order
  fact. ``orders_fact`` is unique per ``order_id``, so its distinct order count is
  a plain count and needs no second shuffle.
* ``product_sales_fact`` aggregates order lines (joining order totals to lines
  would multiply revenue). Distinct orders per product-day are counted by the first
  line of each product in an order, where a line's rank in its order equals its number.
  Lines are numbered before the join, which needs them dealt out and sorted by
  ``order_id`` too: they are sorted once, and no task keeps a group for nearly each line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motormart.functions.columns import (
    cancelled_part,
    is_cancelled,
    mean,
    net_part,
    total,
    ts_literal,
)

ORDERS_FACT_COLUMNS = (
    "order_id", "date_id", "full_date", "store_id", "customer_id", "status", "sla_status",
    "delivery_days", "cancelled_flag", "gross_order_value", "net_order_revenue",
    "cancelled_order_value", "loaded_at",
)


def order_totals(items_stg: DataFrame) -> DataFrame:
    """Gross value per order: the sum of its lines' revenue, NULL if all are NULL."""
    return items_stg.groupBy("order_id").agg(F.sum("line_revenue").alias("gross_order_value"))


def orders_fact(orders_stg: DataFrame, items_stg: DataFrame, dates: DataFrame, run_ts: str) -> DataFrame:
    """One row per order with at least one line and a date in the calendar.

    Net revenue is the gross value when the cancellation flag is 0, cancelled
    value when it is 1; any other flag gives 0 to both.
    """
    calendar = dates.select("date_id", F.col("date").alias("full_date"))
    return build_orders_fact(orders_stg.join(order_totals(items_stg), "order_id", "inner"), calendar, run_ts)


def build_orders_fact(orders_with_totals: DataFrame, calendar: DataFrame, run_ts: str) -> DataFrame:
    """Order fact rows from orders already joined to their line totals."""
    gross = F.col("gross_order_value")
    return orders_with_totals.join(calendar, "date_id", "inner").select(
        "order_id",
        "date_id",
        "full_date",
        "store_id",
        "customer_id",
        "status",
        "sla_status",
        "delivery_days",
        "cancelled_flag",
        total(gross).alias("gross_order_value"),
        total(net_part(gross, "cancelled_flag")).alias("net_order_revenue"),
        total(cancelled_part(gross, "cancelled_flag")).alias("cancelled_order_value"),
        ts_literal(run_ts).alias("loaded_at"),
    )


def _order_group_measures() -> list:
    return [
        F.count("order_id").alias("order_count"),
        total(F.sum("net_order_revenue")).alias("net_revenue"),
        total(F.sum("cancelled_order_value")).alias("cancelled_revenue"),
        total(F.sum("gross_order_value")).alias("gross_revenue"),
        mean("net_order_revenue").alias("avg_order_value"),
        F.count_if(is_cancelled("cancelled_flag")).alias("cancelled_orders"),
    ]


def store_sales_fact(orders_fact_df: DataFrame, run_ts: str) -> DataFrame:
    """One row per store and calendar day with at least one order."""
    return (
        orders_fact_df.groupBy("store_id", "full_date")
        .agg(*_order_group_measures())
        .select(
            "store_id", "full_date", "order_count", "net_revenue", "cancelled_revenue",
            "gross_revenue", "avg_order_value", "cancelled_orders",
            ts_literal(run_ts).alias("loaded_at"),
        )
    )


def customer_revenue_fact(orders_fact_df: DataFrame, run_ts: str) -> DataFrame:
    """One row per customer and order day; there is no gross column."""
    return (
        orders_fact_df.groupBy("customer_id", "date_id")
        .agg(*_order_group_measures())
        .select(
            "customer_id", "date_id", "order_count", "net_revenue", "avg_order_value",
            "cancelled_revenue", "cancelled_orders", ts_literal(run_ts).alias("loaded_at"),
        )
    )


def product_sales_fact(items_stg: DataFrame, orders_stg: DataFrame, run_ts: str) -> DataFrame:
    """One row per product and order date from order lines of known orders.

    No calendar join: dates outside the calendar and NULL dates stay.
    Units include cancelled orders; net and cancelled revenue follow the flag.
    """
    in_order = Window.partitionBy("order_id").orderBy("product_id")
    first = F.rank().over(in_order) == F.row_number().over(in_order)
    lines = items_stg.where(F.col("order_id").isNotNull()).select(
        "order_id", "product_id", "quantity", "line_revenue", first.alias("first_of_product")
    )
    rev = F.col("line_revenue")
    return (
        lines.join(orders_stg.select("order_id", "date_id", "cancelled_flag"), "order_id", "inner")
        .groupBy("product_id", "date_id")
        .agg(
            F.sum("quantity").cast("bigint").alias("units_sold"),
            total(F.sum(net_part(rev, "cancelled_flag"))).alias("net_revenue"),
            total(F.sum(rev)).alias("gross_revenue"),
            total(F.sum(cancelled_part(rev, "cancelled_flag"))).alias("cancelled_revenue"),
            F.count_if("first_of_product").alias("order_count"),
        )
        .select(
            "product_id", "date_id", "units_sold", "net_revenue", "gross_revenue",
            "cancelled_revenue", "order_count", ts_literal(run_ts).alias("loaded_at"),
        )
    )
