"""The product-day fact counts orders without a group for each of them. All rows are made up."""

from __future__ import annotations

from decimal import Decimal

from motormart.plans.facts import product_sales_fact

ORDERS = [("o1", "20250101", 0), ("o2", "20250101", 1), ("o3", None, 0)]
LINES = [
    ("o1", "p1", 1, 10), ("o1", "p1", 2, 20), ("o1", None, 1, 5), ("o1", None, 1, 5),
    ("o2", "p1", 3, 30), ("o3", "p1", None, None), (None, "p1", 9, 90),
]


def test_orders_are_counted_once_and_not_grouped(spark, capsys):
    orders = spark.createDataFrame(ORDERS, "order_id string, date_id string, cancelled_flag int")
    lines = spark.createDataFrame([(*line, v and Decimal(v)) for *line, v in LINES], "order_id string, product_id string, quantity int, line_revenue decimal(23,2)")
    fact = product_sales_fact(lines, orders, "2026-01-01 00:00:00").drop("loaded_at")
    numbers = [tuple(None if v is None else int(v) for v in r[2:]) for r in fact.orderBy("product_id", "date_id").collect()]
    # Units, net, gross and cancelled revenue, orders.
    assert numbers == [(2, 10, 10, 0, 1), (None, None, None, 0, 1), (6, 30, 60, 30, 2)]
    fact.explain("formatted")
    keys = [line for line in capsys.readouterr().out.splitlines() if line.startswith("Keys")]
    assert keys and not any("order_id" in line for line in keys)


def test_lines_are_sorted_once(spark, capsys):
    orders = spark.createDataFrame(ORDERS, "order_id string, date_id string, cancelled_flag int")
    lines = spark.createDataFrame([(*line, v and Decimal(v)) for *line, v in LINES], "order_id string, product_id string, quantity int, line_revenue decimal(23,2)")
    product_sales_fact(lines.hint("merge"), orders, "2026-01-01 00:00:00").explain()
    sorts = [line for line in capsys.readouterr().out.splitlines() if "- Sort [" in line]
    # One of the lines and one of the orders they are joined to.
    assert len(sorts) == 2
