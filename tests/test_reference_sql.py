"""Silver tables and facts agree with independent DuckDB statements of them."""

from __future__ import annotations

import duckdb
import pytest

from motormart import jobs
from motormart.plans.sql import NAMES, reference_sql
from tests.frames import assert_same_rows, rows_of, spark_rows

TABLES = (
    "raw_orders", "raw_order_items", "raw_customers", "raw_products", "raw_stores", "raw_employees",
    "calendar_dates", "employees", "store_targets", "customer_channels",
)

JOBS = {
    "silver_orders": jobs.silver_orders,
    "silver_order_items": jobs.silver_order_items,
    "silver_customers": jobs.silver_customers,
    "silver_products": jobs.silver_products,
    "silver_stores": jobs.silver_stores,
    "silver_employees": jobs.silver_employees,
    "orders_stg": jobs.orders_stg,
    "order_items_stg": jobs.order_items_stg,
    "orders_fact": jobs.orders_fact,
    "store_sales_fact": jobs.store_sales_fact,
    "customer_revenue_fact": jobs.customer_revenue_fact,
    "product_sales_fact": jobs.product_sales_fact,
    "net_revenue_total": jobs.net_revenue_total,
    "net_units_sold_by_product": jobs.net_units_sold_by_product,
    "orders_dropped_from_fact": jobs.orders_dropped_from_fact,
    "net_revenue_by_store": jobs.net_revenue_by_store,
    "net_revenue_by_product": jobs.net_revenue_by_product,
    "gross_and_lost_revenue_by_date": jobs.gross_and_lost_revenue_by_date,
    "cancellation_rate_by_store": jobs.cancellation_rate_by_store,
    "revenue_lost_by_customer": jobs.revenue_lost_by_customer,
    "order_cancellation_rate_by_customer": jobs.order_cancellation_rate_by_customer,
    "sla_on_time_rate_by_store": jobs.sla_on_time_rate_by_store,
    "delivery_days_stats_by_store": jobs.delivery_days_stats_by_store,
    "customer_ltv": jobs.customer_ltv,
    "completed_order_value_by_store": jobs.completed_order_value_by_store,
    "store_period_revenue": jobs.store_period_revenue,
    "top_stores": jobs.top_stores,
    "revenue_trend_monthly": jobs.revenue_trend_monthly,
    "target_attainment": jobs.target_attainment,
    "churn_rate_monthly": jobs.churn_rate_monthly,
    "churn_indicators": jobs.churn_indicators,
    "revenue_by_channel": jobs.revenue_by_channel,
    "product_performance_monthly": jobs.product_performance_monthly,
    "order_status_mix_monthly": jobs.order_status_mix_monthly,
    "dim_employees": jobs.dim_employees,
    "dim_dates": jobs.dim_dates,
    "top_products": jobs.top_products,
    "top_customers": jobs.top_customers,
    "seasonal_peaks": jobs.seasonal_peaks,
    "store_revenue_per_employee": jobs.store_revenue_per_employee,
    "store_daily_scorecard": jobs.store_daily_scorecard,
    "customers_snapshot": jobs.customers_snapshot,
    "products_snapshot": jobs.products_snapshot,
    "dim_customers": jobs.dim_customers,
    "order_customer_as_of": jobs.order_customer_as_of,
    "revenue_by_region_as_of": jobs.revenue_by_region_as_of,
    "customer_region_changes": jobs.customer_region_changes,
    "stores_snapshot": jobs.stores_snapshot,
    "dim_store": jobs.dim_store,
    "dim_products": jobs.dim_products,
    "margin_change_log": jobs.margin_change_log,
    "orders_store_as_of": jobs.orders_store_as_of,
    "product_sales_margin_as_of": jobs.product_sales_margin_as_of,
    "margin_as_of_by_category": jobs.margin_as_of_by_category,
    "regional_comparison": jobs.regional_comparison,
    "check_order_status_values": jobs.check_order_status_values,
    "check_no_empty_orders": jobs.check_no_empty_orders,
    "check_order_revenue_non_negative": jobs.check_order_revenue_non_negative,
    "check_store_revenue_non_negative": jobs.check_store_revenue_non_negative,
    "check_revenue_identity": jobs.check_revenue_identity,
    "sla_breakdown_by_store_region": jobs.sla_breakdown_by_store_region,
    "category_mix_monthly": jobs.category_mix_monthly,
}


@pytest.fixture(scope="module")
def duck(odd_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_dir}/{t}.parquet')")
    yield con
    con.close()


def test_every_statement_has_a_job():
    assert set(NAMES) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, odd_dir, duck, name):
    actual = JOBS[name](spark, odd_dir)
    result = duck.execute(reference_sql(name))
    columns = [d[0] for d in result.description]
    expected = [dict(zip(columns, r)) for r in result.fetchall()]
    assert columns == actual.columns
    assert_same_rows(spark_rows(actual), rows_of(expected, columns))
