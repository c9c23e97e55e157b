"""Data tests and landing reports over small tables with expected rows worked out by hand."""

from __future__ import annotations

import re
from datetime import date, datetime
from decimal import Decimal

from motormart.plans import checks as Q
from motormart.plans import reports as R
from motormart.sources.schemas import RAW_COLUMNS

EARLY, NOON, LATE = (datetime(2025, 1, 2, h) for h in (6, 12, 18))


def stored(spark, scratch, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}")
    return spark.read.parquet(f"{scratch}/{name}")


def scans(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"FileScan parquet", plan))


def test_not_null_rules_scan_each_table_once(spark, scratch):
    tables = {
        name: stored(spark, scratch, name, [("a",) * len(columns), (None,) * len(columns)], ", ".join(f"{c} string" for c in columns))
        for name, columns in Q.NOT_NULL_RULES
    }
    tables["dim_store"] = tables["dim_store"].drop("region")
    found = Q.not_null_counts(tables.__getitem__)
    assert scans(found) == len(Q.NOT_NULL_RULES)
    assert {(r.table_name, r.column_name): r.failures for r in found.collect()} == {
        (name, c): None if (name, c) == ("dim_store", "region") else 1 for name, columns in Q.NOT_NULL_RULES for c in columns
    }


def landed(source, **values):
    """A landed row of ``source`` with these values and NULL elsewhere."""
    return tuple(values.get(c) for c in [*RAW_COLUMNS[source], "file_name", "landed_at"])


def raw_schema(source):
    return ", ".join([f"{c} string" for c in [*RAW_COLUMNS[source], "file_name"]] + ["landed_at timestamp"])


def test_cast_failures_are_counted_in_one_scan_per_source(spark, scratch):
    # Deliberately corrupted numbers and dates, made up for the test.
    rows = {
        "orders": [
            landed("orders", delivery_days="soon", cancelled_flag="0", file_name="a"),
            landed("orders", delivery_days=" soon ", cancelled_flag="no", file_name="b"),
            landed("orders", delivery_days="3", cancelled_flag="", file_name="b"),
        ],
        "order_items": [landed("order_items", quantity="2", unit_price="free", file_name="c")] * 2,
    }
    raw = {s: stored(spark, scratch, s, r, raw_schema(s)) for s, r in rows.items()}
    found = R.cast_failure_report(raw)
    assert scans(found) == 2
    assert {tuple(r) for r in found.collect()} == {
        ("orders", "delivery_days", "soon", 2, 2),
        ("orders", "cancelled_flag", "no", 1, 1),
        ("order_items", "unit_price", "free", 2, 1),
    }


def test_stale_updates_are_rows_landed_after_a_newer_one(spark):
    rows = [
        ("o1", "f1", EARLY, NOON, "NEW"),
        ("o1", "f2", NOON, EARLY, "LATE"),
        ("o1", "f2", NOON, EARLY, "LATE"),
        ("o1", "f3", LATE, LATE, "DONE"),
        # Landed together, so neither was there before the other.
        ("o2", "f1", EARLY, NOON, "NEW"),
        ("o2", "f1", EARLY, EARLY, "OLD"),
        ("o3", "f1", EARLY, NOON, "NEW"),
        ("o3", "f2", NOON, None, "UNDATED"),
    ]
    found = R.stale_updates_ignored(
        spark.createDataFrame(rows, "order_id string, file_name string, landed_at timestamp, processed_at timestamp, status string")
    )
    assert [tuple(r) for r in found.collect()] == [("o1", "f2", NOON, EARLY, "LATE", NOON)] * 2


def test_reconcile_lists_only_days_on_which_facts_differ(spark):
    fine, off, lone = date(2025, 1, 1), date(2025, 1, 2), date(2025, 1, 3)
    one, two, none = Decimal("1.00"), Decimal("2.00"), Decimal("0.00")
    orders = spark.createDataFrame(
        [(fine, one, none), (fine, one, none), (off, two, none), (lone, one, none)],
        "full_date date, net_order_revenue decimal(18,2), cancelled_order_value decimal(18,2)",
    )
    stores = spark.createDataFrame(
        [(fine, two, none), (off, one, none)], "full_date date, net_revenue decimal(18,2), cancelled_revenue decimal(18,2)"
    )
    by_id = spark.createDataFrame(
        [("20250101", two, none), ("20250102", two, none), ("not a day", one, one), (None, one, one)],
        "date_id string, net_revenue decimal(18,2), cancelled_revenue decimal(18,2)",
    )
    found = R.reconcile_facts(orders, stores, by_id, by_id)
    assert {r.day: (r.orders_net, r.store_net, r.product_net, r.customer_net) for r in found.collect()} == {
        off: (2, 1, 2, 2),
        lone: (1, None, None, None),
    }


def test_history_integrity_names_each_defect(spark):
    first, second, third = datetime(2025, 1, 1), datetime(2025, 2, 1), datetime(2025, 3, 1)
    good = [("good", first, second), ("good", second, None)]
    bad = [
        ("open", first, None), ("open", second, None),
        ("overlap", first, third), ("overlap", second, third), ("overlap", third, None),
        ("gap", first, second), ("gap", third, None),
        ("empty", first, first), ("empty", first, None),
    ]
    history = spark.createDataFrame(good + bad, "customer_id string, valid_from timestamp, valid_to timestamp")
    found = R.check_history_integrity({"customers": (history, "customer_id")})
    assert {(r.business_key, r.check_name): r.violations for r in found.collect()} == {
        ("open", "multiple_open"): 2, ("open", "overlap"): 1, ("overlap", "overlap"): 1, ("gap", "gap"): 1, ("empty", "empty"): 1,
    }
