"""Builds that start from an earlier one equal builds from scratch. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from motormart import jobs
from motormart.plans import silver as S
from motormart.plans.warehouse import BEHIND, Warehouse
from motormart.sources.schemas import TYPED_SCHEMAS, bronze_schema
from tests.frames import assert_same_rows, spark_rows

FIRST, SECOND, THIRD = "2025-01-10 00:00:00", "2025-01-20 00:00:00", "2025-01-30 00:00:00"
OLD, NEW = dt.datetime(2025, 1, 5), dt.datetime(2025, 1, 10)

# Key, store, processed_at and landing of orders: ties, an older version that lands later, missing keys and times.
ORDERS = [
    ("A", "S1", "2025-01-02", OLD), ("A", "S2", "2025-01-02", NEW), ("B", "S1", "2025-01-03", OLD), ("B", "S2", "2025-01-01", NEW),
    ("C", "S1", "2025-01-02", OLD), ("C", "S2", "2025-01-04", NEW), ("D", "S1", None, OLD), ("D", "S2", None, NEW),
    (" ", "S1", "2025-01-02", OLD), (" ", "S2", "2025-01-03", NEW), ("E", "S1", "2025-01-04", NEW), ("F", "S1", "2025-01-04", OLD),
]
LINES = [("1", "A", "2", OLD), ("1", "A", "3", NEW), ("2", "B", "4", OLD), ("3", "C", "5", NEW), ("3", "C", "1", NEW), ("4", "F", "x", OLD)]


@pytest.fixture
def root(spark, scratch):
    tables = {
        "orders": [
            {"order_id": k, "store_id": s, "order_date": "2025-01-02", "cancelled_flag": "0", "processed_at": p, "landed_at": at}
            for k, s, p, at in ORDERS
        ],
        "order_items": [
            {"order_item_id": k, "order_id": o, "product_id": "P", "quantity": q, "unit_price": "1.50", "landed_at": at} for k, o, q, at in LINES
        ],
        "customers": [{"customer_id": "K", "email": "k@example.com", "processed_at": "2025-01-02", "landed_at": OLD}],
        "products": [{"product_id": "P", "processed_at": "2025-01-02", "landed_at": OLD}],
        "stores": [{"store_id": "S1", "region": r, "landed_at": at} for r, at in (("North", OLD), ("South", NEW))],
        "employees": [{"employee_id": "W", "effective_from": "2025-01-02", "landed_at": OLD}],
    }
    for source, rows in tables.items():
        schema = bronze_schema(source)
        rows = [tuple({"file_name": "made-up.csv", **r}.get(c) for c in schema.fieldNames()) for r in rows]
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/raw_{source}.parquet")
    day = {"date_id": "20250102", "date": dt.date(2025, 1, 2)}
    schema = TYPED_SCHEMAS["calendar_dates"]
    spark.createDataFrame([tuple(day.get(c) for c in schema.fieldNames())], schema).write.parquet(f"{scratch}/calendar_dates.parquet")
    return scratch


def test_later_builds_equal_builds_from_scratch(spark, root, monkeypatch):
    first = Warehouse(spark, root, FIRST, FIRST)
    for name in BEHIND:
        first.table(name)
    whole = {at: Warehouse(spark, root, at, at) for at in (SECOND, THIRD)}
    expected = {(at, name): spark_rows(lake.table(name)) for at, lake in whole.items() for name in BEHIND}

    # From here on no source is read from its beginning.
    monkeypatch.setattr(S, "silver", None)
    second = Warehouse(spark, root, SECOND, SECOND, earlier=first)
    third = Warehouse(spark, root, THIRD, THIRD, earlier=second)
    for name in BEHIND:
        assert_same_rows(spark_rows(second.table(name)), expected[SECOND, name])
    # Nothing landed after the second build, so the third works nothing out again.
    third._builders.clear()
    for name in BEHIND:
        assert_same_rows(spark_rows(third.table(name)), expected[THIRD, name])
        assert third.table(name).columns == whole[THIRD].table(name).columns


def test_a_refreshed_copy_comes_from_one_pass_over_old_files(spark, root, monkeypatch):
    read = []
    whole = S.silver
    monkeypatch.setattr(S, "silver", lambda bronze, source: read.append(source) or whole(bronze, source))
    copy = jobs.refresh_recent_serving(spark, root)
    assert sorted(read) == ["order_items", "orders"]
    assert copy.agg({"order_count": "sum"}).first()[0] == 4
