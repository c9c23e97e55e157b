"""Snapshots of change logs: the same tables with and without them, also for a reader that is behind."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from motormart.plans import silver as S
from motormart.sources.tables import read_raw, read_typed
from motormart.streaming.changelog import keep_snapshot, last_snapshot, read_batches, read_log, write_batch
from motormart.streaming.incremental import ORDERS_FACT_LOG, read_orders_fact, read_store_sales_fact
from motormart.streaming.lake import StreamingLake
from motormart.streaming.silver import KEPT, log_schema, read_silver
from tests.frames import assert_same_rows, spark_rows
from tests.test_incremental import FIRST, SECOND, Lake, line, order

SOURCES = ("orders", "order_items")


def snapshot_lines(lake):
    """Write a snapshot of the lines as they stand, whatever the facts have taken in."""
    keep_snapshot(
        lake.spark, lake.path("order_items"), log_schema("order_items"), lambda log: S.latest(log, "order_items", keep=KEPT), 1
    )


@pytest.fixture(scope="module")
def tables(spark, odd_dir, tmp_path_factory):
    """The tables of two lakes that take in the same files in three waves, with a snapshot after each or none."""
    found = []
    for name, batches in (("often", 1), ("never", 1000)):
        lake = StreamingLake(spark, str(tmp_path_factory.mktemp(name)), read_typed(spark, odd_dir, "calendar_dates"), batches)
        for wave in range(3):
            for source in SOURCES:
                rows = read_raw(spark, odd_dir, source).where(F.pmod(F.crc32("file_name"), F.lit(3)) == wave)
                rows.coalesce(1).write.mode("append").parquet(lake.path("landing", source))
            lake.update(SOURCES, "facts")
        found.append(lake)
    return found


def test_tables_are_the_same_with_snapshots(spark, tables):
    often, never = tables
    assert last_snapshot(spark, never.path("orders_fact")) is None
    for name in ("silver/orders", "silver/order_items", "orders_fact", "store_sales_fact"):
        assert last_snapshot(spark, often.path(name)).through == 2
    for source in SOURCES:
        with_, without = (read_silver(spark, lake.path("silver", source), source) for lake in tables)
        assert_same_rows(spark_rows(with_), spark_rows(without))
    for read, name in ((read_orders_fact, "orders_fact"), (read_store_sales_fact, "store_sales_fact")):
        with_, without = (read(spark, lake.path(name)).drop("loaded_at") for lake in tables)
        assert_same_rows(spark_rows(with_), spark_rows(without))


def test_readers_take_the_snapshot_and_later_batches_only(spark, tables):
    path = tables[0].path("orders_fact")
    read = read_log(spark, path, ORDERS_FACT_LOG)
    assert read.count() == read_orders_fact(spark, path).count() < read_batches(spark, path, ORDERS_FACT_LOG).count()


def test_a_fact_that_is_behind_a_snapshot_still_finds_where_a_line_was(spark, scratch):
    lake = Lake(spark, scratch)
    lake.change([order("A", FIRST), order("B", SECOND)], [line("1", "A", 10), line("2", "A", 5), line("3", "B", 1)])
    snapshot_lines(lake)
    merge, lake.merge = lake.merge, lambda: snapshot_lines(lake)
    lake.change(lines=[line("2", "B", 5)])
    assert last_snapshot(spark, lake.path("order_items")).through == 1
    merge()
    assert lake.orders() == {"A": (FIRST, 10), "B": (SECOND, 6)}


def test_a_snapshot_waits_for_enough_batches(spark, scratch):
    schema = log_schema("stores")
    latest = lambda log: S.latest(log, "stores", keep=KEPT)
    for batch in range(5):
        row = ("S1", f"name {batch}", None, None, None, datetime(2025, 1, 1 + batch))
        write_batch(spark.createDataFrame([row], schema), scratch, batch)
        keep_snapshot(spark, scratch, schema, latest, 2)
        snapshot = last_snapshot(spark, scratch)
        assert (snapshot and snapshot.through) == (None, 1, 1, 3, 3)[batch]
        assert [r.store_name for r in read_silver(spark, scratch, "stores").collect()] == [f"name {batch}"]
    assert last_snapshot(spark, scratch, before=3).through == 1
