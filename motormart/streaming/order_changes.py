"""Every change of a Silver order, handed on once, at a cost that follows the changes.

Bronze order events stream through a state store that holds the Silver row of each
order: a keyed lookup tells whether an event replaces it, without a look at the
history. Handing one order's state to Python costs far more than comparing its events, so
orders share state in small groups by a hash of their id. What is replaced becomes a row of the change feed, written by Spark's file
sink. Its commit log counts each micro-batch once, so a replayed batch hands
nothing on twice, and readers that stream the feed go on where they stopped.

A step is what landed at one instant; an order has at most one change in each. Steps
must arrive in order. Where one is split over micro-batches, an order's change can
come again with the better row and a higher ``revision``; ``read_order_changes``
takes the last one, so the batching doesn't show.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from motormart.operators.dedupe import earliest_first, latest_per_key
from motormart.plans import silver as S
from motormart.sources.schemas import SILVER_SCHEMAS, bronze_schema
from motormart.sources.sinks import read_if_written

FEED = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("change", T.StringType()),
    T.StructField("previous_status", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("cancelled_flag", T.IntegerType()),
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("revision", T.IntegerType()),
])

# The state of large streams belongs on disk, and a batch should write only what it changed.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Stands for NULL among numbers: lower than all of them, as the latest-wins rule wants it.
NONE = -(1 << 63)
DEFAULT_FILES_PER_TRIGGER = 500

# Groups that orders are dealt to; a changed order rewrites its group's state, about 100 bytes for each order in it.
# A checkpoint holds for one number of groups.
GROUPS = 1 << 16

SILVER_TYPES = {f.name: f.dataType for f in SILVER_SCHEMAS["orders"].fields}
TIES = S.tie_columns("orders")
# An order's row as a list without NULLs that compares as the latest-wins rule does.
RANKED = ["processed_at", "landed_at", *TIES]


def _json(column: str) -> Column:
    """A Silver value as JSON for comparison; cleaned text is never empty, so empty text can stand for NULL."""
    kind = SILVER_TYPES.get(column)
    if isinstance(kind, T.StringType):
        # An array of one text gives its quoted form between the brackets.
        quoted = F.to_json(F.array(F.coalesce(column, F.lit(""))))
        return F.substring(quoted, F.lit(2), F.length(quoted) - 2)
    if column == "landed_at":
        return earliest_first("landed_at").cast("string")
    number = F.unix_micros(column) if isinstance(kind, T.TimestampType) else F.col(column).cast("long")
    return F.coalesce(number, F.lit(NONE)).cast("string")


# Rows travel to and from Python as one JSON value each: every column of a small group costs as much as its rows.
STATE = "held string"
CHANGES = "order_id string, step long, change string, before string, status string, cancelled_flag long, processed_at long, revision int"
NAMES = [field.split()[0] for field in CHANGES.split(", ")]
STATUS, CANCELLED = RANKED.index("status"), RANKED.index("cancelled_flag")


def _changes_of_order(order_id: str, best: dict[int, list], held: str | None) -> tuple[list[str], str | None]:
    """Compare an order's best new row of each step with the row it has; returns its changes and what to hold from now on."""
    step, revision, had_row, before, current = json.loads(held) if held else (NONE, 0, False, "", [])
    changes = []
    for landed, row in sorted(best.items()):
        if current and row <= current:
            continue
        if landed == step:
            revision += 1
        else:
            step, revision, had_row, before = landed, 0, bool(current), current[STATUS] if current else ""
        current = row
        values = order_id, step, "update" if had_row else "insert", before, row[STATUS], row[CANCELLED], row[0], revision
        changes.append(json.dumps(dict(zip(NAMES, values, strict=True))))
    return changes, json.dumps((step, revision, had_row, before, current)) if changes else held


def _changes_of_group(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The changes that new events bring to the orders of a group."""
    best: dict[str, dict[int, list]] = {}
    for frame in frames:
        for order_id, *row in map(json.loads, frame["event"]):
            steps = best.setdefault(order_id, {})
            steps[-row[1]] = max(steps.get(-row[1], row), row)
    held = json.loads(state.get[0]) if state.exists else {}
    changes = []
    for order_id, steps in best.items():
        found, held[order_id] = _changes_of_order(order_id, steps, held.get(order_id))
        changes += found
    if changes:
        state.update((json.dumps(held),))
        yield pd.DataFrame({"change": changes})


def order_changes(bronze: DataFrame) -> DataFrame:
    """The change feed of a stream of Bronze order events."""
    event = F.concat(F.lit("["), F.concat_ws(",", *[_json(c) for c in ["order_id", *RANKED]]), F.lit("]"))
    group = F.pmod(F.xxhash64("order_id"), F.lit(GROUPS)).alias("group")
    rows = S.clean(bronze, "orders").select(group, event.alias("event"))
    found = rows.groupBy("group").applyInPandasWithState(_changes_of_group, "change string", STATE, "append", GroupStateTimeout.NoTimeout)
    return found.select(F.inline(F.array(F.from_json("change", CHANGES)))).select(
        F.nullif("order_id", F.lit("")).alias("order_id"),
        F.timestamp_micros("step").alias("changed_at"),
        "change",
        F.nullif("before", F.lit("")).alias("previous_status"),
        F.nullif("status", F.lit("")).alias("status"),
        F.nullif("cancelled_flag", F.lit(NONE)).cast("int").alias("cancelled_flag"),
        F.timestamp_micros(F.nullif("processed_at", F.lit(NONE))).alias("processed_at"),
        "revision",
    )


def keep_order_changes(
    spark: SparkSession,
    bronze_dir: str,
    feed_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
    max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Append the changes that new Bronze files bring to the feed.

    Takes in what is there and stops; with ``every`` (such as ``5 minutes``) it looks for new
    files at that interval until ``finish`` stops it. Either way the checkpoint makes the next run
    go on where this one ended, and an interval without new files writes nothing.
    """
    bronze = (
        spark.readStream.schema(bronze_schema("orders")).option("maxFilesPerTrigger", max_files_per_trigger).parquet(bronze_dir)
    )
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        query = (
            order_changes(bronze)
            .writeStream.format("parquet")
            .outputMode("append")
            .option("path", feed_dir)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    if every is None:
        query.awaitTermination()
    return query


def finish(query: StreamingQuery) -> None:
    """Stop a scheduled stream between two micro-batches, so that none has to be run again."""
    while query.isActive and query.status["isTriggerActive"]:
        time.sleep(0.1)
    query.stop()


def read_order_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The feed as a table: one row for each order and step in which its Silver row changed."""
    columns = [c for c in FEED.fieldNames() if c != "revision"]
    keys = ["order_id", "changed_at"]
    feed = read_if_written(spark, feed_dir, FEED)
    return latest_per_key(feed, keys, [F.col("revision")], [c for c in columns if c not in keys])
