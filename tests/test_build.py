"""The scheduled build's graph and publishing rule, over one-row stand-in tables."""

from __future__ import annotations

import datetime as dt

import pytest

from motormart.functions.columns import ACCEPTED_STATUSES
from motormart.plans import build as B

DAY = dt.date(2025, 1, 2)

# One valid row per model, holding every column its data tests look at.
VALID = {
    "orders_stg": {"order_id": "o1", "customer_id": "c1", "store_id": "s1"},
    "order_items_stg": {"order_item_id": "i1", "order_id": "o1", "product_id": "p1",
                        "quantity": 1, "unit_price": 2.0, "line_revenue": 2.0},
    "products_stg": {"product_id": "p1", "product_name": "wheel", "brand": "b"},
    "customers_stg": {"customer_id": "c1", "email": "c1@example.com"},
    "employees_stg": {"employee_id": "e1", "store_id": "s1"},
    "orders_fact": {"order_id": "o1", "status": ACCEPTED_STATUSES[0],
                    "net_order_revenue": 2.0, "gross_order_value": 2.0},
    "dim_dates": {"date_id": "20250102", "full_date": DAY, "year": 2025, "month": 1},
    "dim_store": {"store_id": "s1", "store_name": "one", "region": "north", "valid_to": None},
    "customer_revenue_fact": {"customer_id": "c1", "net_revenue": 2.0},
    "store_sales_fact": {"store_id": "s1", "full_date": DAY, "net_revenue": 2.0,
                         "order_count": 1, "cancelled_orders": 0},
    "product_sales_fact": {"product_id": "p1", "units_sold": 1},
    "dim_customers": {"customer_id": "c1"},
    "dim_products": {"product_id": "p1"},
}
TYPES = {str: "string", int: "int", float: "double", dt.date: "date"}


class StandIn:
    """A warehouse whose models are given one-row DataFrames."""

    def __init__(self, spark, folder, rows):
        self.spark = spark
        self.folder = folder
        self.rows = rows

    def model(self, name):
        row = self.rows.get(name, {"id": "x"})
        schema = ", ".join(
            f"{c} {TYPES.get(type(v), 'timestamp')}" for c, v in row.items()
        )
        return self.spark.createDataFrame([tuple(row.values())], schema)


def _statuses(spark, scratch, rows):
    out = B.manifest(StandIn(spark, scratch, rows)).collect()
    assert [r.model for r in sorted(out, key=lambda r: r.build_order)] == [m for m, _, _ in B.MODELS]
    return {r.model: r for r in out}


def test_ancestors_are_transitive_and_ordered():
    up = B.ancestors()
    assert up["store_sales_fact"] == ("silver_orders", "silver_order_items", "orders_stg",
                                      "order_items_stg", "dates_stg", "orders_fact")
    assert up["dim_store"] == ("silver_stores", "stores_snapshot")
    assert up["silver_orders"] == ()


def test_a_model_read_before_it_is_built_is_refused():
    with pytest.raises(ValueError):
        B.ancestors((("fact", "fact", ("dim",)), ("dim", "dimension", ())))


def test_all_tests_pass_publishes_every_model(spark, scratch):
    got = _statuses(spark, scratch, VALID)
    assert {r.status for r in got.values()} == {"published"}
    assert sum(r.tests for r in got.values()) == 54
    assert got["orders_stg"].location is None
    assert got["orders_fact"].location == f"{scratch}/orders_fact"
    assert all(r.row_count == 1 for r in got.values())


def test_a_failing_test_holds_back_the_model_and_what_is_built_from_it(spark, scratch):
    rows = dict(VALID)
    rows["orders_stg"] = {**VALID["orders_stg"], "customer_id": None}
    got = _statuses(spark, scratch, rows)
    assert got["orders_stg"].status == "tests_failed"
    assert got["orders_stg"].tests_failed == 1
    for name in ("orders_fact", "store_sales_fact", "customer_revenue_fact", "product_sales_fact"):
        assert got[name].status == "upstream_failed"
        assert got[name].failing_upstream == ["orders_stg"]
        assert got[name].location is None
    for name in ("dim_customers", "dim_store", "dim_dates", "dim_employees", "order_items_stg"):
        assert got[name].status == "published"


def test_readers_get_published_tables_only(spark, scratch):
    w = StandIn(spark, scratch, {**VALID, "store_sales_fact": {**VALID["store_sales_fact"], "net_revenue": -2.0}})
    for name in ("orders_fact", "store_sales_fact"):
        w.model(name).write.parquet(f"{scratch}/{name}")
    B.publish(w)
    assert B.read_published(spark, scratch, "orders_fact").first().order_id == "o1"
    for name in ("store_sales_fact", "orders_stg", "no_such_model"):
        with pytest.raises(LookupError):
            B.read_published(spark, scratch, name)
    kept = spark.read.parquet(f"{scratch}/_quality_report/*")
    assert kept.count() == 54
    assert [r.check_name for r in kept.where("not passed").collect()] == ["non_negative_revenue"]
