"""The change feed of orders: the same rows for any batching, restarts and replays. All events are made up."""

from __future__ import annotations

import os
import time
from datetime import datetime

import pytest

from motormart.sources.schemas import bronze_schema
from motormart.streaming import order_changes
from motormart.streaming.order_changes import finish, keep_order_changes, read_order_changes


def event(order, landed, processed, status, flag="0", customer="c1"):
    processed = processed and f"2025-01-{processed:02d} 00:00:00"
    return order, customer, "s1", "2025-01-01", status, "north", None, None, flag, processed, f"f{landed}", datetime(2025, 2, landed)


# Each list landed at one instant.
STEPS = [
    [event("o1", 1, 5, "created"), event("o1", 1, 5, "created"), event("o2", 1, None, " ")],
    [event("o1", 2, 4, "late"), event("o2", 2, None, "pending"), event("o3", 2, 6, "created"), event("o3", 2, 7, "shipped", "x")],
    [event("o1", 3, 5, "created"), event("o1", 3, 8, "shipped"), event("o1", 3, 9, "cancelled", "1"), event("o2", 3, 1, "created")],
    [event("o1", 4, 9, "returned"), event("o3", 4, 9, "shipped")],
]
EXPECTED = [
    ("o1", 1, "insert", None, "CREATED", 0, 5),
    ("o1", 3, "update", "CREATED", "CANCELLED", 1, 9),
    ("o2", 1, "insert", None, None, 0, None),
    ("o2", 3, "update", None, "CREATED", 0, 1),
    ("o3", 2, "insert", None, "SHIPPED", None, 7),
    ("o3", 4, "update", "SHIPPED", "SHIPPED", 0, 9),
]


class Feed:
    def __init__(self, spark, folder):
        self.spark, self.folder, self.files = spark, folder, 0

    def path(self, name):
        return f"{self.folder}/{name}"

    def land(self, rows):
        self.spark.createDataFrame(rows, bronze_schema("orders")).coalesce(1).write.mode("append").parquet(self.path("bronze"))

    def run(self, **options):
        return keep_order_changes(self.spark, self.path("bronze"), self.path("feed"), self.path("checkpoint"), **options)

    def rows(self):
        found = read_order_changes(self.spark, self.path("feed")).orderBy("order_id", "changed_at").collect()
        return [(r.order_id, r.changed_at.day, r.change, r.previous_status, r.status, r.cancelled_flag, r.processed_at and r.processed_at.day) for r in found]

    def written(self):
        return self.spark.read.parquet(self.path("feed")).count()


@pytest.fixture
def feed(spark, scratch) -> Feed:
    return Feed(spark, scratch)


def test_all_steps_in_one_batch(feed):
    feed.land([row for step in reversed(STEPS) for row in step])
    feed.run()
    assert feed.rows() == EXPECTED


def test_one_run_for_each_step_and_one_without_files(feed):
    for step in STEPS:
        feed.land(step)
        feed.run()
    feed.run()
    assert feed.rows() == EXPECTED
    assert feed.written() == len(EXPECTED)


def test_a_step_split_over_batches_ends_in_the_same_rows(feed):
    for step in STEPS:
        for row in step:
            feed.land([row])
            time.sleep(0.01)
    feed.run(max_files_per_trigger=1)
    assert feed.rows() == EXPECTED


def test_a_replayed_batch_hands_nothing_on_twice(feed):
    feed.land(STEPS[0])
    feed.run()
    feed.land(STEPS[1])
    feed.run()
    # As after a crash between the sink's commit and the stream's own: the batch runs again.
    last = max(int(name) for name in os.listdir(feed.path("checkpoint/commits")) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.unlink(feed.path(f"checkpoint/commits/{name}"))
    for step in STEPS[2:]:
        feed.land(step)
    feed.run()
    assert feed.rows() == EXPECTED
    assert feed.written() == len(EXPECTED)


def test_scheduled_runs_take_new_files_until_stopped(feed):
    feed.land(STEPS[0])
    query = feed.run(every="1 second")
    query.processAllAvailable()
    first = feed.written()
    for step in STEPS[1:]:
        feed.land(step)
    query.processAllAvailable()
    finish(query)
    assert not query.isActive and query.exception() is None
    assert first == 2 and feed.rows() == EXPECTED
    # A later run goes on from the same checkpoint.
    feed.run()
    assert feed.written() == len(EXPECTED)


def test_orders_share_state_in_groups(feed, monkeypatch):
    monkeypatch.setattr(order_changes, "GROUPS", 1)
    for step in STEPS:
        feed.land([*step, event(" ", 1, 5, "created")])
        query = feed.run()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
    assert feed.rows() == [(None, 1, "insert", None, "CREATED", 0, 5), *EXPECTED]
    assert feed.written() == len(EXPECTED) + 1
