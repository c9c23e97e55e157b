"""Incremental facts: moved lines, orders that leave a store-day, and batches that run twice."""

from __future__ import annotations

import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from motormart.sources.schemas import TYPED_SCHEMAS
from motormart.streaming import incremental as I
from motormart.streaming.changelog import write_batch
from motormart.streaming.silver import log_schema, read_lines_of_orders, read_silver

FIRST, SECOND = date(2025, 1, 1), date(2025, 1, 2)


class Lake:
    """Silver logs and both facts in one folder; ``change`` runs a batch of each stream."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.batch = spark, folder, -1
        days = [{"date_id": f"{d:%Y%m%d}", "date": d} for d in (FIRST, SECOND)]
        schema = TYPED_SCHEMAS["calendar_dates"]
        self.calendar = spark.createDataFrame([tuple(d.get(c) for c in schema.fieldNames()) for d in days], schema)

    def path(self, name):
        return f"{self.folder}/{name}"

    def log(self, source, rows):
        schema = log_schema(source)
        landed = datetime(2025, 2, 1 + self.batch)
        rows = [{"landed_at": landed, "processed_at": landed} | r for r in rows]
        df = self.spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)
        write_batch(df, self.path(source), self.batch)
        return df

    def change(self, orders=(), lines=()):
        self.batch += 1
        headers, items = self.log("orders", orders), self.log("order_items", lines)
        self.changes = (
            headers.select("order_id", F.lit(None).cast("string").alias("order_item_id"), F.lit(None).cast("long").alias("batch_id"))
            .union(items.select("order_id", "order_item_id", F.lit(self.batch)))
            .withColumn("batch_ts", F.lit(datetime(2025, 3, 1 + self.batch)))
        )
        self.merge()

    def merge(self):
        I.merge_orders_batch(
            self.changes, self.batch, self.path("orders"), self.path("order_items"), self.calendar, self.path("fact")
        )
        logged = self.spark.read.schema(I.ORDERS_FACT_LOG).parquet(f"{self.path('fact')}/batch_id={self.batch}")
        days = logged.withColumn("batch_ts", F.lit(datetime(2025, 3, 1 + self.batch)))
        I.merge_store_days_batch(days, self.batch, self.path("fact"), self.path("days"))

    def orders(self):
        return {r.order_id: (r.full_date, r.net_order_revenue) for r in I.read_orders_fact(self.spark, self.path("fact")).collect()}

    def days(self):
        found = I.read_store_sales_fact(self.spark, self.path("days")).collect()
        return {(r.store_id, r.full_date): (r.order_count, r.net_revenue) for r in found}


def order(order_id, day, store="S1"):
    return {"order_id": order_id, "store_id": store, "order_date": datetime(day.year, day.month, day.day), "status": "COMPLETED", "cancelled_flag": 0}


def line(line_id, order_id, price):
    return {"order_item_id": line_id, "order_id": order_id, "product_id": "P", "quantity": 1, "unit_price": Decimal(price)}


@pytest.fixture
def lake(spark, scratch):
    lake = Lake(spark, scratch)
    lake.change(
        [order("A", FIRST), order("B", FIRST), order("C", SECOND)],
        [line("1", "A", 10), line("2", "A", 5), line("3", "B", 1), line("4", "C", 7)],
    )
    return lake


def test_a_line_that_moves_changes_both_orders(lake):
    assert lake.orders() == {"A": (FIRST, 15), "B": (FIRST, 1), "C": (SECOND, 7)}
    lake.change(lines=[line("2", "B", 5)])
    assert lake.orders() == {"A": (FIRST, 10), "B": (FIRST, 6), "C": (SECOND, 7)}
    # Moved away again: B's old version of the line must not count.
    lake.change(lines=[line("2", "C", 5)])
    assert lake.orders() == {"A": (FIRST, 10), "B": (FIRST, 1), "C": (SECOND, 12)}
    assert lake.days() == {("S1", FIRST): (2, 11), ("S1", SECOND): (1, 12)}


def test_an_order_that_loses_its_lines_or_day_leaves_the_facts(lake):
    lake.change([order("C", FIRST)])
    assert lake.days() == {("S1", FIRST): (3, 23)}
    lake.change(lines=[line("3", "A", 1)])
    assert lake.orders() == {"A": (FIRST, 16), "C": (FIRST, 7)}
    assert lake.days() == {("S1", FIRST): (2, 23)}


def test_a_batch_that_runs_again_changes_nothing(lake):
    lake.change([order("A", SECOND, store=None)], [line("3", "A", 2)])
    before = lake.orders(), lake.days()
    lake.merge()
    assert (lake.orders(), lake.days()) == before == (
        {"A": (SECOND, 17), "C": (SECOND, 7)}, {(None, SECOND): (1, 17), ("S1", SECOND): (1, 7)}
    )


def test_the_log_is_filtered_before_latest_rows_are_taken(lake, spark):
    keys = spark.createDataFrame([("A",)], "order_id string")
    plan = read_silver(spark, lake.path("orders"), "orders", keys)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate.*Join LeftSemi", plan, re.DOTALL)


def test_many_orders_get_the_same_rows_as_few(lake, monkeypatch):
    monkeypatch.setattr(I, "FEW_ORDERS", 0)
    made_room_for = []
    monkeypatch.setattr(I, "make_room", lambda spark, rows: made_room_for.append(rows))
    lake.change([order("A", SECOND)], [line("2", "B", 5)])
    lake.change(lines=[line("2", "C", 5)])
    assert lake.orders() == {"A": (SECOND, 10), "B": (FIRST, 1), "C": (SECOND, 12)}
    assert lake.days() == {("S1", FIRST): (1, 1), ("S1", SECOND): (2, 22)}
    # Every logged line: four at first, then one in each batch.
    assert made_room_for == [5, 6]


def test_the_lines_of_many_orders_are_not_looked_up_first(lake, spark):
    keys = spark.createDataFrame([("A",)], "order_id string")
    joins = [
        read_lines_of_orders(spark, lake.path("order_items"), keys, few)._jdf.queryExecution().optimizedPlan().toString().count("Join LeftSemi")
        for few in (True, False)
    ]
    assert joins == [3, 1]
