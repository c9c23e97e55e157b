"""Analyses beyond plain measures: retention, returns, staffing over time, late files, baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motormart.functions.columns import date_from_key, date_literal, month_start, ratio, total


def customer_cohort_retention(customer_fact: DataFrame) -> DataFrame:
    """Customers by the month of their first order, and how many buy one, two and three months later.

    A month after the last one on record is unknown (NULL), not lost. A customer's
    months are collected as a set, which the calendar bounds, not the number of orders.
    """
    rows = customer_fact.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        month_start(date_from_key("date_id")).alias("month"),
        (F.col("order_count") > F.col("cancelled_orders")).alias("buys"),
    )
    customers = rows.groupBy("customer_id").agg(
        F.min("month").alias("cohort_month"), F.collect_set(F.when(F.col("buys"), F.col("month"))).alias("bought")
    )
    later = {k: F.add_months("cohort_month", k) for k in (1, 2, 3)}
    cohorts = customers.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.count_if(F.array_contains("bought", month)).alias(f"kept_{k}") for k, month in later.items()],
    )
    last = rows.agg(F.max("month")).scalar()
    retained = {f"retained_{k}": F.when(month <= last, F.col(f"kept_{k}")) for k, month in later.items()}
    return cohorts.withColumns(retained).select(
        "cohort_month", "customers", *retained,
        *[ratio(f"retained_{k}", "customers").alias(f"retention_{k}") for k in later],
    )


def returned_value_by_product(items_stg: DataFrame, orders_stg: DataFrame) -> DataFrame:
    """Net revenue per product, and how much of it was returned without being flagged as cancelled."""
    lines = items_stg.select("order_id", "product_id", "line_revenue").join(
        orders_stg.select("order_id", "status", "cancelled_flag"), "order_id"
    )
    net, returned = F.col("cancelled_flag") == 0, F.col("status") == "RETURNED"

    def value(lines_named: F.Column) -> F.Column:
        return total(F.sum(F.when(lines_named, F.col("line_revenue")).otherwise(0)))

    return lines.groupBy("product_id").agg(
        value(net).alias("net_revenue"),
        value(returned).alias("returned_value"),
        value(net & returned).alias("returned_in_net"),
    ).withColumn("net_after_returns", total(F.col("net_revenue") - F.col("returned_in_net")))


def store_headcount_monthly(employees: DataFrame, until: str = "2025-12-31") -> DataFrame:
    """Headcount and salary cost per store at each month end up to ``until``, from effective dates."""
    first = F.trunc("effective_from", "month")
    last = F.trunc(F.least("effective_to", date_literal(until)), "month")
    months = F.when(first <= last, F.sequence(first, last, F.expr("interval 1 month")))
    in_force = employees.withColumn("month", F.explode(months)).withColumn("month_end", F.last_day("month")).where(
        (F.col("month_end") <= date_literal(until))
        & (F.col("effective_to").isNull() | (F.col("effective_to") > F.col("month_end")))
    )
    return in_force.groupBy("store_id", "month_end").agg(
        F.count_distinct("employee_id").alias("headcount"), total(F.sum("salary")).alias("salary_cost")
    )


def late_arrival_impact(built: DataFrame, now: DataFrame, built_on: str) -> DataFrame:
    """Per day, what files landed since the store-day fact was ``built`` changed in it."""
    def side(fact: DataFrame, name: str) -> DataFrame:
        return fact.select("store_id", "full_date", F.struct("net_revenue").alias(name))

    # A grouping matches an unknown store with itself, which a plain join would not.
    both = side(built, "built").unionByName(side(now, "now"), allowMissingColumns=True)
    pairs = both.groupBy("store_id", "full_date").agg(F.max("built").alias("built"), F.max("now").alias("now"))
    days = pairs.groupBy("full_date").agg(
        total(F.coalesce(F.sum("built.net_revenue"), F.lit(0))).alias("net_revenue_built"),
        total(F.coalesce(F.sum("now.net_revenue"), F.lit(0))).alias("net_revenue_now"),
        F.count_if(~F.col("built").eqNullSafe(F.col("now"))).alias("changed_stores"),
    )
    return days.select(
        "full_date",
        F.date_diff(date_literal(built_on), "full_date").alias("age_days"),
        "net_revenue_built",
        "net_revenue_now",
        total(F.col("net_revenue_now") - F.col("net_revenue_built")).alias("late_net_revenue"),
        "changed_stores",
    )


def products_bought_together(items_stg: DataFrame, orders_stg: DataFrame) -> DataFrame:
    """Every pair of products that share an order, how often, and how much more often than by chance.

    Pairs form within an order, so their number follows the size of baskets, not of the catalogue.
    """
    kept = orders_stg.where(F.col("cancelled_flag") == 0).select("order_id")
    baskets = (
        items_stg.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
        .join(kept, "order_id", "left_semi")
    )
    pairs = (
        baskets.withColumnRenamed("product_id", "product_a")
        .join(baskets.withColumnRenamed("product_id", "product_b"), "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    all_baskets = baskets.agg(F.count_distinct("order_id")).scalar()
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        pairs.join(per_product.toDF("product_a", "orders_a"), "product_a")
        .join(per_product.toDF("product_b", "orders_b"), "product_b")
        .select(
            "product_a", "product_b", "orders_together", "orders_a", "orders_b",
            (F.col("orders_together").cast("double") * all_baskets / by_chance).alias("lift"),
        )
    )
