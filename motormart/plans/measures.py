"""Business measures over the Gold tables.

Every ratio is recomputed from sums (never a mean of ratios) and is NULL when
its denominator is 0 or NULL. Money sums stay decimal(28,2); means and ratios
are doubles computed as sum / count.

Point-in-time measures use half-open validity (at most one version per fact),
and the store region for store measures, the customer region for customer
measures. Measures first aggregate the fact to the grain they need, and only
then apply windows, so a window never sees more rows than there are groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motormart.functions.columns import (
    date_from_key,
    date_literal,
    is_cancelled,
    mean,
    midnight,
    month_start,
    net_part,
    ratio,
    total,
    ts_literal,
)
from motormart.operators.asof import as_of_join, current_rows
from motormart.operators.ranking import month_spine, top_k, top_k_per_group

# Reference instant that ends open validity intervals in inclusive joins.
AS_OF = "2026-01-01"


# Revenue ----------------------------------------------------------------------


def net_revenue_total(orders_fact: DataFrame) -> DataFrame:
    """Net, cancelled and gross revenue and order count over the whole order fact."""
    return orders_fact.agg(
        total(F.sum("net_order_revenue")).alias("net_revenue"),
        total(F.sum("cancelled_order_value")).alias("cancelled_revenue"),
        total(F.sum("gross_order_value")).alias("gross_revenue"),
        F.count(F.lit(1)).alias("order_count"),
    )


def net_revenue_by_store(store_fact: DataFrame) -> DataFrame:
    return store_fact.groupBy("store_id").agg(
        total(F.sum("net_revenue")).alias("net_revenue"),
        F.sum("order_count").cast("bigint").alias("order_count"),
        F.count(F.lit(1)).alias("active_days"),
    )


def net_revenue_by_product(product_fact: DataFrame) -> DataFrame:
    return product_fact.groupBy("product_id").agg(
        total(F.sum("net_revenue")).alias("net_revenue"),
        total(F.sum("gross_revenue")).alias("gross_revenue"),
        total(F.sum("cancelled_revenue")).alias("cancelled_revenue"),
        F.sum("units_sold").cast("bigint").alias("units_sold"),
        F.count(F.lit(1)).alias("selling_days"),
    )


def gross_and_lost_revenue_by_date(store_fact: DataFrame) -> DataFrame:
    return store_fact.groupBy("full_date").agg(
        total(F.sum("gross_revenue")).alias("gross_revenue"),
        total(F.sum("cancelled_revenue")).alias("lost_revenue"),
        total(F.sum("net_revenue")).alias("net_revenue"),
    )


def revenue_lost_by_customer(orders_fact: DataFrame) -> DataFrame:
    """What each customer ordered, lost to cancellation and kept, with the lost share by value.

    Orders whose cancellation flag says neither count as ordered only.
    """
    return (
        orders_fact.groupBy("customer_id")
        .agg(
            total(F.sum("gross_order_value")).alias("gross_revenue"),
            total(F.sum("cancelled_order_value")).alias("lost_revenue"),
            total(F.sum("net_order_revenue")).alias("net_revenue"),
        )
        .withColumn("cancellation_rate", ratio("lost_revenue", "gross_revenue"))
    )


def store_period_revenue(store_fact: DataFrame, store_id: str, start: str, end: str) -> DataFrame:
    """Daily net revenue of one store over an inclusive date range.

    Both predicates reach the Parquet scan as pushed filters.
    """
    return store_fact.where(
        (F.col("store_id") == F.lit(store_id))
        & F.col("full_date").between(date_literal(start), date_literal(end))
    ).select("store_id", "full_date", "net_revenue")


# Rates ------------------------------------------------------------------------


def cancellation_rate_by_store(store_fact: DataFrame) -> DataFrame:
    """Cancelled share of gross value, by value."""
    return (
        store_fact.groupBy("store_id")
        .agg(
            total(F.sum("cancelled_revenue")).alias("cancelled_revenue"),
            total(F.sum("gross_revenue")).alias("gross_revenue"),
        )
        .withColumn("cancellation_rate", ratio("cancelled_revenue", "gross_revenue"))
    )


def order_cancellation_rate_by_customer(customer_fact: DataFrame) -> DataFrame:
    """Cancelled share of orders, by count."""
    return (
        customer_fact.groupBy("customer_id")
        .agg(
            F.sum("order_count").cast("bigint").alias("order_count"),
            F.sum("cancelled_orders").cast("bigint").alias("cancelled_orders"),
        )
        .withColumn("cancellation_rate", ratio("cancelled_orders", "order_count"))
    )


def sla_on_time_rate_by_store(orders_fact: DataFrame) -> DataFrame:
    """On-time orders over all orders, those without delivery status included."""
    return (
        orders_fact.groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("sla_status") == "on_time").alias("on_time"),
        )
        .withColumn("on_time_rate", ratio("on_time", "orders"))
    )


def delivery_days_stats_by_store(orders_fact: DataFrame) -> DataFrame:
    return orders_fact.groupBy("store_id").agg(
        F.count("delivery_days").alias("delivered"),
        mean("delivery_days").alias("mean_delivery_days"),
        F.max("delivery_days").alias("max_delivery_days"),
    )


def completed_order_value_by_store(orders_fact: DataFrame) -> DataFrame:
    """Orders not cancelled (flag 0): count and mean value, cancelled orders excluded."""
    return (
        orders_fact.where(F.col("cancelled_flag") == 0)
        .groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("completed_orders"),
            total(F.sum("net_order_revenue")).alias("completed_value"),
            mean("net_order_revenue").alias("avg_completed_value"),
        )
    )


def _sla_counts(df: DataFrame, group: list[str], orders: str = "orders") -> DataFrame:
    return (
        df.groupBy(*group)
        .agg(
            F.count(F.lit(1)).alias(orders),
            F.count_if(F.col("sla_status") == "on_time").alias("on_time"),
            F.count_if(F.col("sla_status") == "breached").alias("breached"),
        )
        .withColumn("on_time_rate", ratio("on_time", orders))
        .withColumn("breach_rate", ratio("breached", orders))
    )


def sla_breakdown_by_store_region(orders_fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """SLA rates by the store's region on the order date (half-open validity)."""
    matched = as_of_join(
        orders_fact.select("order_id", "store_id", "full_date", "sla_status"),
        dim_store.select("store_id", "region", "valid_from", "valid_to"),
        "store_id", midnight("full_date"), "half_open",
    )
    return _sla_counts(matched, ["region"])


def sla_breakdown_by_store(orders_fact: DataFrame) -> DataFrame:
    """SLA rates per store over all its orders."""
    return _sla_counts(orders_fact, ["store_id"])


def sla_breakdown_by_product(items_stg: DataFrame, orders_fact: DataFrame) -> DataFrame:
    """SLA rates per product, each order counted once per product it contains."""
    pairs = items_stg.select("order_id", "product_id").distinct()
    joined = pairs.join(orders_fact.select("order_id", "sla_status"), "order_id", "inner")
    return _sla_counts(joined, ["product_id"])


# Customers ----------------------------------------------------------------------


def customer_ltv(customer_fact: DataFrame) -> DataFrame:
    """Lifetime net revenue, orders, and first and last order day per customer."""
    return customer_fact.groupBy("customer_id").agg(
        total(F.sum("net_revenue")).alias("lifetime_net_revenue"),
        F.sum("order_count").cast("bigint").alias("order_count"),
        F.min("date_id").alias("first_date_id"),
        F.max("date_id").alias("last_date_id"),
    )


def _active(customer_fact: DataFrame) -> DataFrame:
    """Customer rows with an order that was not cancelled."""
    return customer_fact.where(
        F.col("customer_id").isNotNull() & (F.col("order_count") > F.col("cancelled_orders"))
    )


def churn_indicators(customer_fact: DataFrame, as_of: str = AS_OF, days: int = 90) -> DataFrame:
    """Last active day, days since it at ``as_of``, and a lapsed flag beyond ``days``."""
    active_day = F.when(
        F.col("order_count") > F.col("cancelled_orders"), date_from_key("date_id")
    )
    per_customer = (
        customer_fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max(active_day).alias("last_active_date"))
    )
    days_since = F.datediff(date_literal(as_of), F.col("last_active_date"))
    return per_customer.select(
        "customer_id",
        "last_active_date",
        days_since.alias("days_since"),
        (F.col("last_active_date").isNull() | (days_since > days)).alias("lapsed"),
    )


def churn_rate_monthly(customer_fact: DataFrame) -> DataFrame:
    """Share of last month's active customers who are not active this month.

    Active customer-months are distinct; each is marked with whether the same
    customer is active the next calendar month (a ``lead`` per customer over at
    most one row per month), and churn is counted at the month after.
    """
    active = (
        _active(customer_fact)
        .select("customer_id", month_start(date_from_key("date_id")).alias("month"))
        .where(F.col("month").isNotNull())
        .distinct()
    )
    by_customer = Window.partitionBy("customer_id").orderBy("month")
    flagged = active.withColumn(
        "stays", F.lead("month").over(by_customer) == F.add_months(F.col("month"), 1)
    )
    per_month = flagged.groupBy(F.add_months(F.col("month"), 1).alias("month")).agg(
        F.count(F.lit(1)).alias("prev_active"),
        F.count_if(~F.coalesce(F.col("stays"), F.lit(False))).alias("churned"),
    )
    months = month_spine(active.select("month"), skip_first=True)
    return (
        months.join(per_month, "month", "left")
        .select(
            "month",
            F.coalesce("prev_active", F.lit(0)).cast("bigint").alias("prev_active"),
            F.coalesce("churned", F.lit(0)).cast("bigint").alias("churned"),
        )
        .withColumn("churn_rate", ratio("churned", "prev_active"))
    )


def revenue_by_channel(customer_fact: DataFrame, channels: DataFrame) -> DataFrame:
    """Customers and net revenue per acquisition channel; no channel is the NULL group.

    The fact is reduced to one row per customer before the join, so the join
    moves customers, not customer-days.
    """
    per_customer = (
        customer_fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("net_revenue").alias("net"), F.sum("order_count").alias("orders"))
    )
    joined = per_customer.join(channels.select("customer_id", "channel"), "customer_id", "left")
    return joined.groupBy("channel").agg(
        F.count(F.lit(1)).alias("customers"),
        total(F.sum("net")).alias("net_revenue"),
        F.sum("orders").cast("bigint").alias("order_count"),
    )


def revenue_by_region_as_of(orders_fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Net revenue by the customer's region at purchase, not the current region."""
    matched = as_of_join(
        orders_fact.select("order_id", "customer_id", "full_date", "net_order_revenue"),
        dim_customers.select("customer_id", "derived_region", "valid_from", "valid_to"),
        "customer_id", midnight("full_date"), "half_open",
    )
    return matched.groupBy("derived_region").agg(
        total(F.sum("net_order_revenue")).alias("net_revenue"),
        F.count(F.lit(1)).alias("order_count"),
    )


# Products -----------------------------------------------------------------------


def net_units_sold_by_product(items_stg: DataFrame, orders_stg: DataFrame) -> DataFrame:
    """All units and units of orders not cancelled (flag 0), per product."""
    lines = items_stg.join(orders_stg.select("order_id", "cancelled_flag"), "order_id", "inner")
    return lines.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("total_units"),
        F.sum(net_part("quantity", "cancelled_flag")).cast("bigint").alias("net_units"),
    )


def _product_days_as_of(product_fact: DataFrame, dim_products: DataFrame, cols: list[str]) -> DataFrame:
    fact = product_fact.select(
        "product_id", "date_id", "net_revenue", date_from_key("date_id").alias("_day")
    ).where(F.col("_day").isNotNull())
    return as_of_join(
        fact, dim_products.select("product_id", *cols, "valid_from", "valid_to"),
        "product_id", midnight("_day"), "half_open",
    )


def margin_as_of_by_category(product_fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Margin earned per category, each day's net revenue valued at the margin then in force."""
    matched = _product_days_as_of(product_fact, dim_products, ["category", "margin"])
    return (
        matched.groupBy("category")
        .agg(
            total(F.sum("net_revenue")).alias("net_revenue"),
            F.sum(F.col("net_revenue") * F.col("margin")).cast("decimal(38,6)").alias("margin_value"),
        )
        .withColumn("margin_rate", ratio("margin_value", "net_revenue"))
    )


def category_mix_monthly(product_fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Each category's share of the month's net revenue, by the category on the sale date."""
    matched = _product_days_as_of(product_fact, dim_products, ["category"])
    per = matched.groupBy(month_start("_day").alias("month"), "category").agg(
        total(F.sum("net_revenue")).alias("net_revenue")
    )
    month_total = F.sum("net_revenue").over(Window.partitionBy("month"))
    return per.withColumn("month_share", ratio("net_revenue", month_total))


def product_performance_monthly(product_fact: DataFrame) -> DataFrame:
    """Monthly units, distinct orders and revenue per product."""
    day = date_from_key("date_id")
    return (
        product_fact.where(day.isNotNull())
        .groupBy(month_start(day).alias("month"), "product_id")
        .agg(
            F.sum("units_sold").cast("bigint").alias("units_sold"),
            total(F.sum("net_revenue")).alias("net_revenue"),
            total(F.sum("cancelled_revenue")).alias("cancelled_revenue"),
            F.sum("order_count").cast("bigint").alias("order_count"),
        )
    )


def seasonal_peaks(product_fact: DataFrame, dim_dates: DataFrame, k: int = 5) -> DataFrame:
    """The top k products by net revenue in each calendar year and season."""
    calendar = dim_dates.select("date_id", "year", "season")
    per = (
        product_fact.join(calendar, "date_id", "inner")
        .groupBy("year", "season", "product_id")
        .agg(total(F.sum("net_revenue")).alias("net_revenue"))
    )
    ranked = top_k_per_group(
        per, k, ["year", "season"],
        [F.col("net_revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last()],
    )
    return ranked.select("year", "season", F.col("rank").cast("int"), "product_id", "net_revenue")


# Stores -------------------------------------------------------------------------


def regional_comparison(store_fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Store net revenue with rank in and share of the region the store had each day."""
    matched = as_of_join(
        store_fact.select("store_id", "full_date", "net_revenue"),
        dim_store.select("store_id", "region", "valid_from", "valid_to"),
        "store_id", midnight("full_date"), "half_open",
    )
    per = matched.groupBy("region", "store_id").agg(total(F.sum("net_revenue")).alias("net_revenue"))
    region = Window.partitionBy("region")
    return per.select(
        "region",
        "store_id",
        "net_revenue",
        F.rank().over(region.orderBy(F.col("net_revenue").desc_nulls_last())).cast("int").alias("region_rank"),
        ratio("net_revenue", F.sum("net_revenue").over(region)).alias("region_share"),
    )


def target_attainment(store_fact: DataFrame, targets: DataFrame) -> DataFrame:
    """Store-month net revenue against the supplied target, months without sales included.

    Revenue is 0 in a month without sales, and NULL where sales have no known value.
    """
    sales = store_fact.groupBy("store_id", month_start("full_date").alias("month")).agg(
        F.sum("net_revenue").alias("net"), F.lit(True).alias("sold")
    )
    joined = sales.join(targets.select("store_id", "month", "target"), ["store_id", "month"], "full_outer")
    net = total(F.when(F.col("sold"), F.col("net")).otherwise(0))
    return joined.select(
        "store_id",
        "month",
        net.alias("net_revenue"),
        "target",
        total(net - F.col("target")).alias("variance"),
        ratio(net, "target").alias("attainment"),
    )


def store_revenue_per_employee(dim_employees: DataFrame, store_fact: DataFrame, year: int = 2025) -> DataFrame:
    """Current headcount and salary cost beside the year's net revenue per store."""
    staff = dim_employees.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("headcount"), total(F.sum("salary")).alias("salary_cost")
    )
    revenue = (
        store_fact.where(
            F.col("store_id").isNotNull()
            & F.col("full_date").between(date_literal(f"{year}-01-01"), date_literal(f"{year}-12-31"))
        )
        .groupBy("store_id")
        .agg(total(F.sum("net_revenue")).alias(f"net_revenue_{year}"))
    )
    joined = staff.join(revenue, "store_id", "full_outer")
    headcount = F.coalesce(F.col("headcount"), F.lit(0)).cast("bigint")
    return joined.select(
        "store_id",
        headcount.alias("headcount"),
        "salary_cost",
        f"net_revenue_{year}",
        ratio(f"net_revenue_{year}", headcount).alias("revenue_per_employee"),
    )


def store_daily_scorecard(orders_fact: DataFrame) -> DataFrame:
    """Revenue, cancellations, delivery speed and on-time rate per store and day."""
    return (
        orders_fact.groupBy("store_id", "full_date")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            total(F.sum("net_order_revenue")).alias("net_revenue"),
            F.count_if(is_cancelled("cancelled_flag")).alias("cancelled_orders"),
            F.count_if(F.col("sla_status") == "on_time").alias("on_time"),
            F.count_if(F.col("sla_status") == "breached").alias("breached"),
            mean("delivery_days").alias("mean_delivery_days"),
        )
        .select(
            "store_id", "full_date", "orders", "net_revenue", "cancelled_orders", "on_time",
            "breached", ratio("on_time", "orders").alias("on_time_rate"), "mean_delivery_days",
        )
    )


# Trends -------------------------------------------------------------------------


def revenue_trend_monthly(orders_fact: DataFrame) -> DataFrame:
    """Monthly net revenue, change from the previous calendar month, and two rates.

    Months without orders are filled from a spine between the first and last month.
    """
    per = orders_fact.groupBy(month_start("full_date").alias("month")).agg(
        F.sum("net_order_revenue").alias("net"),
        F.sum("cancelled_order_value").alias("cancelled"),
        F.sum("gross_order_value").alias("gross"),
        F.count_if(F.col("sla_status") == "on_time").alias("on_time"),
        F.count(F.lit(1)).alias("orders"),
    )
    months = month_spine(per.select("month")).join(per, "month", "left")
    # A month without orders earned nothing; orders without a known value leave it unknown.
    net = total(F.when(F.col("orders").isNull(), 0).otherwise(F.col("net")))
    # One row per month of the span: a single ordered window over it is bounded.
    prev = F.lag(net).over(Window.orderBy("month"))
    return months.select(
        "month",
        net.alias("net_revenue"),
        total(prev).alias("prev_net_revenue"),
        total(net - prev).alias("net_change"),
        ratio("cancelled", "gross").alias("cancellation_rate"),
        ratio("on_time", "orders").alias("on_time_rate"),
    )


def order_status_mix_monthly(silver_orders: DataFrame) -> DataFrame:
    """Current status mix of the orders placed each month."""
    per = (
        silver_orders.where(F.col("order_date").isNotNull())
        .groupBy(month_start(F.to_date("order_date")).alias("month"), "status")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return per.withColumn("share", ratio("orders", F.sum("orders").over(Window.partitionBy("month"))))


def approx_distinct_customers_by_store_month(orders_fact: DataFrame, log_entries: int = 14) -> DataFrame:
    """Approximate distinct buying customers per store-month.

    Each group keeps one theta sketch of at most ``2 ** log_entries`` hashes, which
    is exact until it is full and about 1% off beyond. The order count is exact.
    """
    return (
        orders_fact.where(F.col("customer_id").isNotNull())
        .groupBy("store_id", month_start("full_date").alias("month"))
        .agg(
            F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", log_entries)).cast("bigint").alias("customers_estimate"),
            F.count(F.lit(1)).alias("orders"),
        )
    )


def delivery_days_quantiles_by_region(orders_fact: DataFrame, dim_store: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile delivery days per current store region.

    ``percentile_approx`` keeps a bounded sketch per group; with accuracy 10000
    the rank error is at most 1/10000 of the group's count.
    """
    current = current_rows(dim_store).select("store_id", "region")
    joined = orders_fact.where(F.col("delivery_days").isNotNull()).select(
        "store_id", "delivery_days"
    ).join(current, "store_id", "inner")
    return joined.groupBy("region").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.percentile_approx("delivery_days", 0.5, accuracy).cast("int").alias("p50_days"),
        F.percentile_approx("delivery_days", 0.9, accuracy).cast("int").alias("p90_days"),
    )


# Top-k ---------------------------------------------------------------------------


def _ranked(df: DataFrame, key: str, value: str, k: int, extra: list[str]) -> DataFrame:
    best = top_k(df, k, [F.col(value).desc_nulls_last(), F.col(key).asc_nulls_last()])
    return best.select(F.col("rank").cast("int"), key, value, *extra)


def top_stores(store_fact: DataFrame, k: int = 10) -> DataFrame:
    per = store_fact.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(
        total(F.sum("net_revenue")).alias("net_revenue")
    )
    return _ranked(per, "store_id", "net_revenue", k, [])


def top_products(product_fact: DataFrame, k: int = 10) -> DataFrame:
    per = product_fact.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        total(F.sum("net_revenue")).alias("net_revenue"),
        F.sum("units_sold").cast("bigint").alias("units_sold"),
    )
    return _ranked(per, "product_id", "net_revenue", k, ["units_sold"])


def top_customers(ltv: DataFrame, k: int = 10) -> DataFrame:
    per = ltv.where(F.col("customer_id").isNotNull())
    return _ranked(per, "customer_id", "lifetime_net_revenue", k, ["order_count"])


# Profiles ------------------------------------------------------------------------


def customer_profile_current(
    dim_customers: DataFrame, channels: DataFrame, ltv: DataFrame, indicators: DataFrame
) -> DataFrame:
    """One profile per current customer: attributes, channel, lifetime value, lapse."""
    current = current_rows(dim_customers).select("customer_id", "full_name", "email", "derived_region")
    joined = (
        current.join(channels.select("customer_id", "channel"), "customer_id", "left")
        .join(ltv.select("customer_id", "lifetime_net_revenue", "order_count"), "customer_id", "left")
        .join(indicators.select("customer_id", "last_active_date", "lapsed"), "customer_id", "left")
    )
    return joined.select(
        "customer_id", "full_name", "email", "derived_region", "channel", "lifetime_net_revenue",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        "last_active_date",
        F.coalesce("lapsed", F.lit(True)).alias("lapsed"),
    )


# Point-in-time attachments -------------------------------------------------------


def order_customer_as_of(orders_fact: DataFrame, dim_customers: DataFrame, as_of: str = AS_OF) -> DataFrame:
    matched = as_of_join(
        orders_fact.select("order_id", "full_date", "customer_id", "net_order_revenue"),
        dim_customers.select("customer_id", "customer_version_key", "city", "derived_region", "valid_from", "valid_to"),
        "customer_id", midnight("full_date"), "inclusive", ts_literal(f"{as_of} 00:00:00"),
    )
    return matched.select(
        "order_id", "full_date", "customer_id", "customer_version_key", "city", "derived_region",
        "net_order_revenue",
    )


def orders_store_as_of(orders_fact: DataFrame, dim_store: DataFrame, as_of: str = AS_OF) -> DataFrame:
    matched = as_of_join(
        orders_fact.select("order_id", "full_date", "store_id", "net_order_revenue"),
        dim_store.select("store_id", "store_version_key", "store_name", "region", "valid_from", "valid_to"),
        "store_id", midnight("full_date"), "inclusive", ts_literal(f"{as_of} 00:00:00"),
    )
    return matched.select(
        "order_id", "full_date", "store_id", "store_version_key", "store_name", "region",
        "net_order_revenue",
    )


def product_sales_margin_as_of(product_fact: DataFrame, dim_products: DataFrame, as_of: str = AS_OF) -> DataFrame:
    fact = product_fact.select(
        "product_id", "date_id", "net_revenue", date_from_key("date_id").alias("_day")
    ).where(F.col("_day").isNotNull())
    matched = as_of_join(
        fact,
        dim_products.select("product_id", "product_version_key", "category", "margin", "valid_from", "valid_to"),
        "product_id", midnight("_day"), "inclusive", ts_literal(f"{as_of} 00:00:00"),
    )
    return matched.select("product_id", "date_id", "product_version_key", "category", "margin", "net_revenue")


def orders_star_current(
    orders_fact: DataFrame, dim_store: DataFrame, dim_customers: DataFrame, dim_dates: DataFrame
) -> DataFrame:
    """The order fact with today's store and customer attributes and calendar labels.

    Left joins keep every order. Current dimension rows are unique per key, so
    no order is multiplied.
    """
    stores = current_rows(dim_store).select(
        "store_id", "store_name", F.col("region").alias("store_region")
    )
    customers = current_rows(dim_customers).select(
        "customer_id", "full_name", F.col("derived_region").alias("customer_region")
    )
    calendar = dim_dates.select("date_id", "year", "month", "season")
    joined = (
        orders_fact.join(stores, "store_id", "left")
        .join(customers, "customer_id", "left")
        .join(calendar, "date_id", "left")
    )
    return joined.select(
        "order_id", "full_date", "store_id", "store_name", "store_region", "customer_id",
        "full_name", "customer_region", "year", "month", "season", "net_order_revenue",
        "cancelled_order_value",
    )
