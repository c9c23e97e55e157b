"""Runnable jobs: each takes a Spark session and the folder of landed tables.

A job returns its result as a DataFrame; tables it depends on are built once
per session by ``motormart.plans.warehouse`` and read back from Parquet.
Parameters that replace the clock (``run_ts``, ``as_of``) are fixed per job so
that results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motormart.plans import analysis as A
from motormart.plans import build as B
from motormart.plans import checks as Q
from motormart.plans import measures as M
from motormart.plans import reports as R
from motormart.plans.scheduled import ScheduledBuild
from motormart.plans.trial import TrialBuild
from motormart.plans.warehouse import RUN_TS, Warehouse, warehouse
from motormart.sources.schemas import SOURCES, TOTAL
from motormart.sources.serving import refresh_recent
from motormart.sources.workspace import new_folder

# Staging -------------------------------------------------------------------------


def orders_stg(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).orders_stg()


def order_items_stg(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).order_items_stg()


# Silver ---------------------------------------------------------------------------


def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).table("silver_orders")


def silver_order_items(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).table("silver_order_items")


def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).table("silver_customers")


def silver_products(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).table("silver_products")


def silver_stores(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).table("silver_stores")


def silver_employees(spark: SparkSession, root: str) -> DataFrame:
    """Employee assignments as last sent."""
    return warehouse(spark, root).table("silver_employees")


# Facts ----------------------------------------------------------------------------


def orders_fact(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).table("orders_fact")


def store_sales_fact(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).table("store_sales_fact")


def product_sales_fact(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).table("product_sales_fact")


def customer_revenue_fact(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).table("customer_revenue_fact")


# Histories and dimensions ---------------------------------------------------------


def customers_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).table("customers_snapshot")


def products_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).table("products_snapshot")


def stores_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).table("stores_snapshot")


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).table("dim_customers")


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).table("dim_products")


def dim_store(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).table("dim_store")


def dim_dates(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).table("dim_dates")


def dim_employees(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).table("dim_employees")


def check_history_integrity(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return R.check_history_integrity({
        "customers": (w.table("customers_snapshot"), "customer_id"),
        "products": (w.table("products_snapshot"), "product_id"),
        "stores": (w.table("stores_snapshot"), "store_id"),
    })


def customer_region_changes(spark: SparkSession, root: str) -> DataFrame:
    return R.customer_region_changes(warehouse(spark, root).table("customers_snapshot"))


def margin_change_log(spark: SparkSession, root: str) -> DataFrame:
    return R.margin_change_log(warehouse(spark, root).table("products_snapshot"))


# Point-in-time joins --------------------------------------------------------------


def order_customer_as_of(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return M.order_customer_as_of(w.table("orders_fact"), w.table("dim_customers"))


def product_sales_margin_as_of(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return M.product_sales_margin_as_of(w.table("product_sales_fact"), w.table("dim_products"))


def orders_store_as_of(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return M.orders_store_as_of(w.table("orders_fact"), w.table("dim_store"))


def orders_star_current(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return M.orders_star_current(
        w.table("orders_fact"), w.table("dim_store"), w.table("dim_customers"), w.table("dim_dates")
    )


def revenue_by_region_as_of(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return M.revenue_by_region_as_of(w.table("orders_fact"), w.table("dim_customers"))


def margin_as_of_by_category(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return M.margin_as_of_by_category(w.table("product_sales_fact"), w.table("dim_products"))


def sla_breakdown_by_store_region(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return M.sla_breakdown_by_store_region(w.table("orders_fact"), w.table("dim_store"))


def sla_breakdown_by_store(spark: SparkSession, root: str) -> DataFrame:
    return M.sla_breakdown_by_store(warehouse(spark, root).table("orders_fact"))


def sla_breakdown_by_product(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return M.sla_breakdown_by_product(w.order_items_stg(), w.table("orders_fact"))


def regional_comparison(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return M.regional_comparison(w.table("store_sales_fact"), w.table("dim_store"))


def category_mix_monthly(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return M.category_mix_monthly(w.table("product_sales_fact"), w.table("dim_products"))


# Measures ---------------------------------------------------------------------------


def net_revenue_total(spark: SparkSession, root: str) -> DataFrame:
    return M.net_revenue_total(warehouse(spark, root).table("orders_fact"))


def net_revenue_by_store(spark: SparkSession, root: str) -> DataFrame:
    return M.net_revenue_by_store(warehouse(spark, root).table("store_sales_fact"))


def net_revenue_by_product(spark: SparkSession, root: str) -> DataFrame:
    return M.net_revenue_by_product(warehouse(spark, root).table("product_sales_fact"))


def gross_and_lost_revenue_by_date(spark: SparkSession, root: str) -> DataFrame:
    return M.gross_and_lost_revenue_by_date(warehouse(spark, root).table("store_sales_fact"))


def revenue_lost_by_customer(spark: SparkSession, root: str) -> DataFrame:
    return M.revenue_lost_by_customer(warehouse(spark, root).table("orders_fact"))


def cancellation_rate_by_store(spark: SparkSession, root: str) -> DataFrame:
    return M.cancellation_rate_by_store(warehouse(spark, root).table("store_sales_fact"))


def order_cancellation_rate_by_customer(spark: SparkSession, root: str) -> DataFrame:
    return M.order_cancellation_rate_by_customer(warehouse(spark, root).table("customer_revenue_fact"))


def sla_on_time_rate_by_store(spark: SparkSession, root: str) -> DataFrame:
    return M.sla_on_time_rate_by_store(warehouse(spark, root).table("orders_fact"))


def delivery_days_stats_by_store(spark: SparkSession, root: str) -> DataFrame:
    return M.delivery_days_stats_by_store(warehouse(spark, root).table("orders_fact"))


def customer_ltv(spark: SparkSession, root: str) -> DataFrame:
    return M.customer_ltv(warehouse(spark, root).table("customer_revenue_fact"))


def completed_order_value_by_store(spark: SparkSession, root: str) -> DataFrame:
    return M.completed_order_value_by_store(warehouse(spark, root).table("orders_fact"))


def net_units_sold_by_product(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return M.net_units_sold_by_product(w.order_items_stg(), w.orders_stg())


def revenue_trend_monthly(spark: SparkSession, root: str) -> DataFrame:
    return M.revenue_trend_monthly(warehouse(spark, root).table("orders_fact"))


def seasonal_peaks(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return M.seasonal_peaks(w.table("product_sales_fact"), w.table("dim_dates"), k=5)


def target_attainment(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return M.target_attainment(w.table("store_sales_fact"), w.typed("store_targets"))


def churn_rate_monthly(spark: SparkSession, root: str) -> DataFrame:
    return M.churn_rate_monthly(warehouse(spark, root).table("customer_revenue_fact"))


def churn_indicators(spark: SparkSession, root: str) -> DataFrame:
    return M.churn_indicators(warehouse(spark, root).table("customer_revenue_fact"), "2026-01-01", 90)


def revenue_by_channel(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return M.revenue_by_channel(w.table("customer_revenue_fact"), w.typed("customer_channels"))


def top_stores(spark: SparkSession, root: str) -> DataFrame:
    return M.top_stores(warehouse(spark, root).table("store_sales_fact"), k=10)


def top_products(spark: SparkSession, root: str) -> DataFrame:
    return M.top_products(warehouse(spark, root).table("product_sales_fact"), k=10)


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    ltv = M.customer_ltv(warehouse(spark, root).table("customer_revenue_fact"))
    return M.top_customers(ltv, k=10)


def store_period_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's worked question: store ST101's daily net revenue in January 2025."""
    return M.store_period_revenue(
        warehouse(spark, root).table("store_sales_fact"), "ST101", "2025-01-01", "2025-01-31"
    )


def store_daily_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return M.store_daily_scorecard(warehouse(spark, root).table("orders_fact"))


def customer_profile_current(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    facts = w.table("customer_revenue_fact")
    return M.customer_profile_current(
        w.table("dim_customers"), w.typed("customer_channels"), M.customer_ltv(facts),
        M.churn_indicators(facts, "2026-01-01", 90),
    )


def product_performance_monthly(spark: SparkSession, root: str) -> DataFrame:
    return M.product_performance_monthly(warehouse(spark, root).table("product_sales_fact"))


def store_revenue_per_employee(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return M.store_revenue_per_employee(w.table("dim_employees"), w.table("store_sales_fact"), 2025)


def order_status_mix_monthly(spark: SparkSession, root: str) -> DataFrame:
    return M.order_status_mix_monthly(warehouse(spark, root).table("silver_orders"))


def approx_distinct_customers_by_store_month(spark: SparkSession, root: str) -> DataFrame:
    return M.approx_distinct_customers_by_store_month(warehouse(spark, root).table("orders_fact"))


def delivery_days_quantiles_by_region(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return M.delivery_days_quantiles_by_region(w.table("orders_fact"), w.table("dim_store"))


# Data quality ----------------------------------------------------------------------


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return Q.not_null_counts(warehouse(spark, root).model)


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_keys(warehouse(spark, root).model)


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    return Q.orphans(warehouse(spark, root).model)


def check_order_status_values(spark: SparkSession, root: str) -> DataFrame:
    return Q.status_violations(warehouse(spark, root).table("orders_fact"))


def check_no_empty_orders(spark: SparkSession, root: str) -> DataFrame:
    return Q.empty_orders(warehouse(spark, root).table("orders_fact"))


def check_order_revenue_non_negative(spark: SparkSession, root: str) -> DataFrame:
    return Q.negative_orders(warehouse(spark, root).table("orders_fact"))


def check_store_revenue_non_negative(spark: SparkSession, root: str) -> DataFrame:
    return Q.negative_store_days(warehouse(spark, root).table("store_sales_fact"))


def check_revenue_identity(spark: SparkSession, root: str) -> DataFrame:
    return Q.revenue_identity(warehouse(spark, root).table("orders_fact"))


def reconcile_facts(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return R.reconcile_facts(
        w.table("orders_fact"), w.table("store_sales_fact"), w.table("product_sales_fact"),
        w.table("customer_revenue_fact"),
    )


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    return B.quality_report(warehouse(spark, root))


# Landing and lake operations ---------------------------------------------------------


def _raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    w = warehouse(spark, root)
    return {s: w.raw(s) for s in SOURCES}


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    return R.source_freshness(_raw(spark, root), "2025-12-15 00:00:00")


def landing_lag_by_source(spark: SparkSession, root: str) -> DataFrame:
    return R.landing_lag_by_source(_raw(spark, root))


def bronze_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    return R.bronze_duplicate_report(_raw(spark, root))


def cast_failure_report(spark: SparkSession, root: str) -> DataFrame:
    return R.cast_failure_report(_raw(spark, root))


def stale_updates_ignored(spark: SparkSession, root: str) -> DataFrame:
    return R.stale_updates_ignored(warehouse(spark, root).cleaned("orders"))


def orders_dropped_from_fact(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return R.orders_dropped_from_fact(w.orders_stg(), w.order_items_stg(), w.dates_stg())


# Serving -------------------------------------------------------------------------------


def refresh_recent_serving(spark: SparkSession, root: str) -> DataFrame:
    """Serving copy of the store-day fact, last 30 days to 2026-01-01 reloaded.

    The copy is first published from the build of 2025-12-15 (files landed
    before then), then refreshed from the current build.
    """
    previous = warehouse(spark, root, run_ts="2025-12-15 00:00:00", landed_before="2025-12-15 00:00:00")
    current = warehouse(spark, root, run_ts=RUN_TS, earlier=previous)
    return refresh_recent(
        spark,
        previous.table("store_sales_fact"),
        current.table("store_sales_fact"),
        as_of="2026-01-01",
        days=30,
        folder=f"{current.folder}/serving_store_sales_fact",
    )


# Analyses -------------------------------------------------------------------------------


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return A.customer_cohort_retention(warehouse(spark, root).table("customer_revenue_fact"))


def returned_value_by_product(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return A.returned_value_by_product(w.order_items_stg(), w.orders_stg())


def store_headcount_monthly(spark: SparkSession, root: str) -> DataFrame:
    return A.store_headcount_monthly(warehouse(spark, root).typed("employees"))


def late_arrival_impact(spark: SparkSession, root: str) -> DataFrame:
    """What files landed since the build of 2025-12-15 changed in the store-day fact."""
    previous = warehouse(spark, root, run_ts="2025-12-15 00:00:00", landed_before="2025-12-15 00:00:00")
    return A.late_arrival_impact(
        previous.table("store_sales_fact"), warehouse(spark, root).table("store_sales_fact"), "2025-12-15"
    )


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return A.products_bought_together(w.order_items_stg(), w.orders_stg())


# Scheduled build ------------------------------------------------------------------------


def gold_build(spark: SparkSession, root: str) -> DataFrame:
    """Build, test and publish every model; one manifest row per model."""
    return B.gold_build(warehouse(spark, root))


def build_on_new_data(spark: SparkSession, root: str) -> DataFrame:
    """Three scheduled runs, each over what had landed by then: what each did with every served table."""
    lakes: list[Warehouse] = []

    def lake(run_at: str) -> Warehouse:
        lakes.append(warehouse(spark, root, run_at, run_at, earlier=lakes[-1] if lakes else None))
        return lakes[-1]

    builds = ScheduledBuild(spark, new_folder(spark, "scheduled"), lake)
    for run_at in ("2025-12-15 00:00:00", "2026-02-01 00:00:00", "2026-02-02 00:00:00"):
        builds.run(run_at)
    return builds.log().select("run_at", "table_name", "new_files", "action", "served_run")


def trial_build(spark: SparkSession, root: str) -> DataFrame:
    """What it would change if returned orders earned nothing, tried beside the live tables."""
    earned = F.when(F.col("status") == "RETURNED", F.lit(0)).otherwise(F.col("net_order_revenue")).cast(TOTAL)
    changes = {"orders_fact": lambda orders: orders.withColumn("net_order_revenue", earned)}
    return TrialBuild(warehouse(spark, root), "returns_trial", changes).report()
