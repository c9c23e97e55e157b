"""Analyses over small tables with expected rows worked out by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from motormart.plans import analysis as A
from motormart.streaming.changelog import write_batch
from motormart.streaming.open_orders import merge_open_orders_batch, read_open_orders
from motormart.streaming.silver import log_schema


def test_retention_is_unknown_after_the_last_month(spark):
    rows = [
        ("a", "20250105", 1, 0), ("a", "20250210", 2, 1), ("a", "20250402", 1, 1),
        # A cancelled first order still starts the cohort, but isn't a purchase.
        ("b", "20250120", 1, 1), ("b", "20250301", 1, 0),
        ("c", "20250315", 1, 0), ("c", "20250316", 1, 0), (None, "20250601", 1, 0),
    ]
    fact = spark.createDataFrame(rows, "customer_id string, date_id string, order_count long, cancelled_orders long")
    assert {tuple(r) for r in A.customer_cohort_retention(fact).collect()} == {
        (date(2025, 1, 1), 2, 1, 1, 0, 0.5, 0.5, 0.0),
        (date(2025, 3, 1), 1, 0, None, None, 0.0, None, None),
    }


def test_returns_count_as_net_unless_flagged(spark):
    orders = spark.createDataFrame(
        [("o1", "RETURNED", 0), ("o2", "RETURNED", 1), ("o3", "DELIVERED", 0), ("o4", None, None)],
        "order_id string, status string, cancelled_flag int",
    )
    lines = [("o1", "p", 5), ("o2", "p", 7), ("o3", "p", 11), ("o4", "p", 13), ("gone", "p", 17), ("o1", "q", None), ("o3", None, 1)]
    items = spark.createDataFrame(
        [(o, p, None if v is None else Decimal(v)) for o, p, v in lines], "order_id string, product_id string, line_revenue decimal(18,2)"
    )
    assert {tuple(r) for r in A.returned_value_by_product(items, orders).collect()} == {
        ("p", 16, 12, 5, 11), ("q", None, None, None, None), (None, 1, 0, 0, 1),
    }


def test_headcount_follows_effective_dates(spark):
    rows = [
        ("e1", "s", 100, date(2025, 9, 15), date(2025, 10, 31)),
        ("e1", "s", 120, date(2025, 10, 31), None),
        ("e2", "s", None, date(2025, 11, 30), date(2025, 12, 1)),
        ("e3", "s", 50, date(2025, 12, 2), date(2025, 12, 20)),
        ("e4", "s", 50, date(2026, 1, 1), None),
        ("e5", "s", 50, None, None),
    ]
    employees = spark.createDataFrame(
        [(e, s, None if v is None else Decimal(v), a, b) for e, s, v, a, b in rows],
        "employee_id string, store_id string, salary decimal(12,2), effective_from date, effective_to date",
    )
    assert {tuple(r)[1:] for r in A.store_headcount_monthly(employees).collect()} == {
        (date(2025, 9, 30), 1, 100), (date(2025, 10, 31), 1, 120), (date(2025, 11, 30), 2, 120), (date(2025, 12, 31), 1, 120),
    }


def test_late_files_change_stores_of_a_day(spark):
    day, other = date(2025, 12, 1), date(2025, 12, 20)
    schema = "store_id string, full_date date, net_revenue decimal(28,2)"
    built = spark.createDataFrame([("a", day, Decimal(5)), (None, day, Decimal(1)), ("b", day, None)], schema)
    now = spark.createDataFrame(
        [("a", day, Decimal(3)), (None, day, Decimal(1)), ("b", day, Decimal(0)), ("c", day, None), ("a", other, Decimal(2))], schema
    )
    assert {tuple(r) for r in A.late_arrival_impact(built, now, "2025-12-15").collect()} == {
        (day, 14, 6, 4, -2, 3), (other, -5, 0, 2, 2, 1),
    }


def test_pairs_of_products_and_their_lift(spark):
    orders = spark.createDataFrame([("1", 0), ("2", 0), ("3", 0), ("4", 1), ("5", None)], "order_id string, cancelled_flag int")
    lines = [("1", "x"), ("1", "y"), ("1", "y"), ("2", "y"), ("2", "x"), ("2", "z"), ("3", "x"), ("3", None), ("4", "x"), ("4", "z"), ("5", "y")]
    found = A.products_bought_together(spark.createDataFrame(lines, "order_id string, product_id string"), orders)
    assert {tuple(r)[:5]: r.lift for r in found.collect()} == pytest.approx({
        ("x", "y", 2, 3, 2): 1.0, ("x", "z", 1, 3, 1): 1.0, ("y", "z", 1, 2, 1): 1.5,
    })


def test_closed_orders_leave_the_list_and_late_events_change_nothing(spark, scratch):
    schema = log_schema("orders")
    event = {"order_date": datetime(2025, 12, 26, 23), "cancelled_flag": 0}
    batches = [
        [("a", "SHIPPED", 3), ("b", "CREATED", 3), ("c", None, 3)],
        [("a", "DELIVERED", 5), ("b", "DELIVERED", 1), ("c", "ON HOLD", 4)],
        [("a", "CREATED", 2)],
    ]
    for number, events in enumerate(batches):
        rows = [event | {"order_id": o, "status": s, "processed_at": datetime(2025, 12, d), "landed_at": datetime(2026, 1, 1 + number)} for o, s, d in events]
        changes = spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)
        write_batch(changes, f"{scratch}/silver", number)
        merge_open_orders_batch(changes, number, f"{scratch}/silver", f"{scratch}/open")
    for as_of, waiting, overdue in (("2025-12-31", 5, False), ("2026-01-01", 6, True)):
        found = read_open_orders(spark, f"{scratch}/open", as_of).collect()
        assert {(r.order_id, r.status, r.waiting_days, r.overdue) for r in found} == {("b", "CREATED", waiting, overdue), ("c", "ON HOLD", waiting, overdue)}
