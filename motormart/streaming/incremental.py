"""Keep the order fact and the store-day fact current from Silver changes.

Instead of rebuilding a fact, each micro-batch recomputes only the rows that
the batch's changes can affect and logs them (``motormart.streaming.changelog``);
rows no change reaches are never rewritten.

Order fact. The stream reads the Silver order and order-line logs. The orders
touched by a batch are the orders whose header changed, the orders its changed
lines now belong to, and every order those lines belonged to before (a line
can move), so a line landing before or after its order is handled either way.
Where a batch touches few orders, the Silver logs are filtered to them before their latest
rows are taken, so that it shuffles what it touches and not all history. Each touched
order is recomputed with the same plan as the full build (``motormart.plans.facts``); an order that no longer
qualifies (no lines, a date outside the calendar) is logged as deleted. Each
row records the store and day it had before the batch, so the store-day fact
knows which store-days an order left.

Store-day fact. The stream reads the order fact's log. A batch recomputes
exactly the (store, day) pairs its orders enter or leave from the current
order fact, and logs pairs left without orders as deleted.

``loaded_at`` is the batch's timestamp, which Structured Streaming records in
the offset log and reuses when it replays the batch, so a replay writes the
same rows again. Recomputing from current state makes every batch idempotent,
and the result after the last batch does not depend on batching or order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motormart.operators.dealing import make_room
from motormart.plans import facts as FX
from motormart.plans import staging as STG
from motormart.sources.schemas import TOTAL
from motormart.streaming.changelog import (
    BATCH,
    BATCHES_PER_SNAPSHOT,
    change_stream,
    current_rows,
    keep_snapshot,
    read_log,
    write_batch,
)
from motormart.streaming.silver import log_schema, read_lines_of_orders, read_silver

DEFAULT_FILES_PER_TRIGGER = 500

# So many order ids are still sent to every task rather than shuffled.
FEW_ORDERS = 100_000

ORDERS_FACT_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("date_id", T.StringType()),
    T.StructField("full_date", T.DateType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("sla_status", T.StringType()),
    T.StructField("delivery_days", T.IntegerType()),
    T.StructField("cancelled_flag", T.IntegerType()),
    T.StructField("gross_order_value", TOTAL),
    T.StructField("net_order_revenue", TOTAL),
    T.StructField("cancelled_order_value", TOTAL),
    T.StructField("loaded_at", T.TimestampType()),
])

STORE_SALES_FACT_SCHEMA = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("full_date", T.DateType()),
    T.StructField("order_count", T.LongType()),
    T.StructField("net_revenue", TOTAL),
    T.StructField("cancelled_revenue", TOTAL),
    T.StructField("gross_revenue", TOTAL),
    T.StructField("avg_order_value", T.DoubleType()),
    T.StructField("cancelled_orders", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

DELETED = T.StructField("deleted", T.BooleanType())

# Order fact log: the fact's columns, a deletion mark and the store-day held before.
ORDERS_FACT_LOG = T.StructType([
    *ORDERS_FACT_SCHEMA.fields,
    DELETED,
    T.StructField("prev_store_id", T.StringType()),
    T.StructField("prev_full_date", T.DateType()),
])

STORE_SALES_FACT_LOG = T.StructType([*STORE_SALES_FACT_SCHEMA.fields, DELETED])

MEASURES = tuple(
    c for c in STORE_SALES_FACT_SCHEMA.fieldNames() if c not in ("store_id", "full_date", "loaded_at")
)


def read_orders_fact(
    spark: SparkSession, fact_dir: str, before_batch: int | None = None, keys: DataFrame | None = None
) -> DataFrame:
    """The incrementally kept order fact; with ``before_batch``, as it stood before that batch.

    ``keys`` (one column, order_id) limits it to these orders before their latest rows are taken.
    """
    log = read_log(spark, fact_dir, ORDERS_FACT_LOG, before_batch)
    if before_batch is not None:
        log = log.where(F.col(BATCH) < before_batch)
    if keys is not None:
        log = log.join(keys, "order_id", "left_semi")
    return current_rows(log, ["order_id"], ORDERS_FACT_SCHEMA)


def read_store_sales_fact(spark: SparkSession, fact_dir: str) -> DataFrame:
    """The incrementally kept store-day fact."""
    return current_rows(
        read_log(spark, fact_dir, STORE_SALES_FACT_LOG), ["store_id", "full_date"], STORE_SALES_FACT_SCHEMA
    )


# Order fact ---------------------------------------------------------------------------


def order_changes(
    spark: SparkSession, orders_dir: str, items_dir: str, max_files_per_trigger: int
) -> DataFrame:
    """Changed order ids and line ids from both Silver logs, stamped with the batch time.

    ``batch_id`` is the Silver batch that changed a line, and NULL for orders.
    """
    headers = change_stream(spark, orders_dir, log_schema("orders"), max_files_per_trigger).select(
        "order_id", F.lit(None).cast("string").alias("order_item_id"), F.lit(None).cast("long").alias(BATCH)
    )
    lines = change_stream(spark, items_dir, log_schema("order_items"), max_files_per_trigger).select(
        "order_id", "order_item_id", BATCH
    )
    return headers.unionByName(lines).withColumn("batch_ts", F.current_timestamp())


def batch_time(changes: DataFrame) -> Column | None:
    """The batch's timestamp as a literal, or None when the batch has no rows.

    It travels as epoch microseconds, so no time zone is involved.
    """
    micros = changes.agg(F.max(F.unix_micros("batch_ts"))).first()[0]
    return None if micros is None else F.timestamp_micros(F.lit(micros))


def touched_orders(spark: SparkSession, changes: DataFrame, items_dir: str) -> DataFrame:
    """Distinct order ids a batch can affect: changed headers, and changed lines' current
    and former orders.

    The order fact may be batches behind the lines, so former orders are looked for in
    the lines as they stood before the earliest of these changes, and in all since.
    """
    items = changes.where(F.col("order_item_id").isNotNull()).select("order_item_id")
    changed = changes.agg(F.min(BATCH).alias("since"), F.max(BATCH).alias("until")).first()
    log = read_log(spark, items_dir, log_schema("order_items"), before=changed.since)
    if changed.since == changed.until:
        # A batch logs a line once, so that row is among the changes already.
        log = log.where(F.col(BATCH) != changed.until)
    former = log.join(items, "order_item_id", "left_semi").select("order_id")
    ids = changes.select("order_id").unionByName(former).where(F.col("order_id").isNotNull())
    return ids.distinct()


def merge_orders_batch(
    changes: DataFrame,
    batch_id: int,
    orders_dir: str,
    items_dir: str,
    calendar: DataFrame,
    fact_dir: str,
) -> None:
    """Recompute and log the order fact rows of the orders one batch touches."""
    loaded_at = batch_time(changes)
    if loaded_at is None:
        return
    spark = changes.sparkSession
    keys = touched_orders(spark, changes, items_dir).persist()
    orders = read_silver(spark, orders_dir, "orders", keys)
    few = keys.count() <= FEW_ORDERS
    if not few:
        make_room(spark, read_log(spark, items_dir, log_schema("order_items")).count())
    items = read_lines_of_orders(spark, items_dir, keys, few)
    fresh = FX.orders_fact(
        STG.orders_stg(orders), STG.order_items_stg(items), STG.dates_stg(calendar), "1970-01-01"
    ).drop("loaded_at")
    before = read_orders_fact(spark, fact_dir, before_batch=batch_id, keys=keys)
    rows = (
        keys.join(fresh, "order_id", "left")
        .join(
            before.select(
                "order_id",
                F.col("store_id").alias("prev_store_id"),
                F.col("full_date").alias("prev_full_date"),
            ),
            "order_id",
            "left",
        )
        .withColumn("deleted", F.col("full_date").isNull())
        .withColumn("loaded_at", loaded_at)
    )
    write_batch(rows.select(*ORDERS_FACT_LOG.fieldNames()), fact_dir, batch_id)
    keys.unpersist()


def keep_orders_fact(
    spark: SparkSession,
    orders_dir: str,
    items_dir: str,
    calendar: DataFrame,
    fact_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
) -> None:
    """Merge every Silver order and line change not yet consumed into the order fact."""
    query = (
        order_changes(spark, orders_dir, items_dir, max_files_per_trigger)
        .writeStream.foreachBatch(
            lambda batch, batch_id: merge_orders_batch(
                batch, batch_id, orders_dir, items_dir, calendar, fact_dir
            )
        )
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    keep_snapshot(
        spark, fact_dir, ORDERS_FACT_LOG, lambda log: current_rows(log, ["order_id"], ORDERS_FACT_LOG), batches_per_snapshot
    )


# Store-day fact -----------------------------------------------------------------------


def _same_store_day(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on (store_id, full_date); a NULL store matches a NULL store."""
    return left["store_id"].eqNullSafe(right["store_id"]) & (left["full_date"] == right["full_date"])


def merge_store_days_batch(
    changes: DataFrame, batch_id: int, orders_fact_dir: str, fact_dir: str
) -> None:
    """Recompute and log the store-days that one batch of order changes enters or leaves."""
    loaded_at = batch_time(changes)
    if loaded_at is None:
        return
    spark = changes.sparkSession
    entered = changes.select("store_id", "full_date")
    left_ = changes.select(
        F.col("prev_store_id").alias("store_id"), F.col("prev_full_date").alias("full_date")
    )
    pairs = entered.unionByName(left_).where(F.col("full_date").isNotNull()).distinct()
    # An order now in a touched store-day was logged there at some time.
    log = read_log(spark, orders_fact_dir, ORDERS_FACT_LOG)
    ever = log.join(pairs, _same_store_day(log, pairs), "left_semi").select("order_id").distinct()
    orders = read_orders_fact(spark, orders_fact_dir, keys=ever)
    orders = orders.join(pairs, _same_store_day(orders, pairs), "left_semi")
    fresh = FX.store_sales_fact(orders, "1970-01-01").drop("loaded_at")
    p, f = pairs.alias("p"), fresh.alias("f")
    rows = p.join(f, _same_store_day(p, f), "left").select(
        F.col("p.store_id").alias("store_id"),
        F.col("p.full_date").alias("full_date"),
        *[F.col(f"f.{c}") for c in MEASURES],
        loaded_at.alias("loaded_at"),
        F.col("f.full_date").isNull().alias("deleted"),
    )
    write_batch(rows, fact_dir, batch_id)


def keep_store_sales_fact(
    spark: SparkSession,
    orders_fact_dir: str,
    fact_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
) -> None:
    """Merge every order fact change not yet consumed into the store-day fact."""
    changes = (
        change_stream(spark, orders_fact_dir, ORDERS_FACT_LOG, max_files_per_trigger)
        .select("store_id", "full_date", "prev_store_id", "prev_full_date")
        .withColumn("batch_ts", F.current_timestamp())
    )
    query = (
        changes.writeStream.foreachBatch(
            lambda batch, batch_id: merge_store_days_batch(batch, batch_id, orders_fact_dir, fact_dir)
        )
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    keep_snapshot(
        spark, fact_dir, STORE_SALES_FACT_LOG, lambda log: current_rows(log, ["store_id", "full_date"], STORE_SALES_FACT_LOG), batches_per_snapshot
    )
