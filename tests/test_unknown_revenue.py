"""Months with unknown revenue stay unknown, months without sales earn nothing, and sketches count small groups exactly."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from motormart.plans.measures import (
    approx_distinct_customers_by_store_month,
    revenue_trend_monthly,
    target_attainment,
)

JAN, FEB, MAR = date(2025, 1, 1), date(2025, 2, 1), date(2025, 3, 1)


def test_target_attainment_keeps_unknown_revenue_unknown(spark):
    sales = spark.createDataFrame(
        [("S1", date(2025, 1, 9), None), ("S3", date(2025, 1, 9), Decimal("50.00"))],
        "store_id string, full_date date, net_revenue decimal(18,2)",
    )
    targets = spark.createDataFrame(
        [("S1", JAN, Decimal("100.00")), ("S2", JAN, Decimal("100.00"))], "store_id string, month date, target decimal(14,2)"
    )
    found = {r.store_id: (r.net_revenue, r.variance, r.attainment) for r in target_attainment(sales, targets).collect()}
    assert found == {"S1": (None, None, None), "S2": (0, -100, 0.0), "S3": (50, None, None)}


def test_revenue_trend_keeps_unknown_revenue_unknown(spark):
    orders = spark.createDataFrame(
        [(JAN, None, None, None, "on_time"), (MAR, Decimal("5.00"), Decimal("0.00"), Decimal("5.00"), None)],
        "full_date date, net_order_revenue decimal(18,2), cancelled_order_value decimal(18,2), gross_order_value decimal(18,2), sla_status string",
    )
    found = {r.month: (r.net_revenue, r.net_change) for r in revenue_trend_monthly(orders).collect()}
    assert found == {JAN: (None, None), FEB: (0, None), MAR: (5, 5)}


def test_distinct_customers_by_one_sketch(spark):
    rows = [("S1", JAN, "C1")] * 3 + [("S2", JAN, f"C{i % 100}") for i in range(300)] + [("S3", JAN, f"C{i}") for i in range(4000)]
    found = approx_distinct_customers_by_store_month(
        spark.createDataFrame(rows, "store_id string, full_date date, customer_id string")
    ).collect()
    assert {r.store_id: (r.customers_estimate, r.orders) for r in found} == {"S1": (1, 3), "S2": (100, 300), "S3": (4000, 4000)}
