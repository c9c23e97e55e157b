"""Reference SQL (DuckDB dialect) stating what some tables hold, used as independent tests.

Each ``.sql`` file computes one table from the raw tables and inputs, registered
as views under their names; ``reference_sql`` prefixes the tables a file reads
as common table expressions.
"""

from __future__ import annotations

from importlib import resources

# Tables each statement reads that are themselves defined by a statement here.
READS: dict[str, tuple[str, ...]] = {
    "orders_stg": ("silver_orders",),
    "order_items_stg": ("silver_order_items",),
    "orders_fact": ("orders_stg", "order_items_stg"),
    "store_sales_fact": ("orders_fact",),
    "customer_revenue_fact": ("orders_fact",),
    "product_sales_fact": ("orders_stg", "order_items_stg"),
    "net_revenue_total": ("orders_fact",),
    "net_units_sold_by_product": ("orders_stg", "order_items_stg"),
    "orders_dropped_from_fact": ("orders_stg", "order_items_stg"),
    "net_revenue_by_store": ("store_sales_fact",),
    "net_revenue_by_product": ("product_sales_fact",),
    "gross_and_lost_revenue_by_date": ("store_sales_fact",),
    "cancellation_rate_by_store": ("store_sales_fact",),
    "order_cancellation_rate_by_customer": ("customer_revenue_fact",),
    "revenue_lost_by_customer": ("orders_fact",),
    "sla_on_time_rate_by_store": ("orders_fact",),
    "delivery_days_stats_by_store": ("orders_fact",),
    "customer_ltv": ("customer_revenue_fact",),
    "completed_order_value_by_store": ("orders_fact",),
    "store_period_revenue": ("store_sales_fact",),
    "top_stores": ('store_sales_fact',),
    "revenue_trend_monthly": ('orders_fact',),
    "target_attainment": ('store_sales_fact',),
    "churn_rate_monthly": ('customer_revenue_fact',),
    "churn_indicators": ('customer_revenue_fact',),
    "revenue_by_channel": ('customer_revenue_fact',),
    "product_performance_monthly": ('product_sales_fact',),
    "order_status_mix_monthly": ('silver_orders',),
    "dim_employees": (),
    "dim_dates": (),
    "top_products": ('product_sales_fact',),
    "top_customers": ('customer_ltv',),
    "seasonal_peaks": ('product_sales_fact', 'dim_dates'),
    "store_revenue_per_employee": ('dim_employees', 'store_sales_fact'),
    "store_daily_scorecard": ('orders_fact',),
    "customers_snapshot": (),
    "products_snapshot": (),
    "dim_customers": ('customers_snapshot',),
    "order_customer_as_of": ('orders_fact', 'dim_customers'),
    "revenue_by_region_as_of": ('orders_fact', 'dim_customers'),
    "customer_region_changes": ('customers_snapshot',),
    "stores_snapshot": (),
    "dim_store": ('stores_snapshot',),
    "dim_products": ('products_snapshot',),
    "margin_change_log": ('products_snapshot',),
    "orders_store_as_of": ('orders_fact', 'dim_store'),
    "product_sales_margin_as_of": ('product_sales_fact', 'dim_products'),
    "margin_as_of_by_category": ('product_sales_fact', 'dim_products'),
    "regional_comparison": ('store_sales_fact', 'dim_store'),
    "check_order_status_values": ('orders_fact',),
    "check_no_empty_orders": ('orders_fact',),
    "check_order_revenue_non_negative": ('orders_fact',),
    "check_store_revenue_non_negative": ('store_sales_fact',),
    "check_revenue_identity": ('orders_fact',),
    "sla_breakdown_by_store_region": ('orders_fact', 'dim_store'),
    "category_mix_monthly": ('product_sales_fact', 'dim_products'),
}

NAMES = (
    "silver_orders", "silver_order_items", "silver_customers", "silver_products", "silver_stores",
    "silver_employees",
    *READS,
)


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text().strip()


def _closure(name: str, seen: list[str]) -> None:
    for dep in READS.get(name, ()):
        _closure(dep, seen)
        if dep not in seen:
            seen.append(dep)


def reference_sql(name: str) -> str:
    """Self-contained DuckDB SQL for ``name`` over the raw tables and inputs."""
    deps: list[str] = []
    _closure(name, deps)
    if not deps:
        return _text(name)
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{_text(name)}\n)"
