"""A live list of open orders, kept current as order events land.

Each micro-batch of Silver changes looks up the current row of the orders it
touches and logs it, marked as deleted once the order is closed. The current row
is the same whatever order events arrive in, so a late event neither reopens nor
closes an order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motormart.functions.columns import date_literal
from motormart.streaming.changelog import change_stream, current_rows, read_log, write_batch
from motormart.streaming.silver import DEFAULT_FILES_PER_TRIGGER, log_schema, read_silver

CLOSED = ("DELIVERED", "CANCELLED", "RETURNED")
#: Deliveries within so many days are on time.
PROMISED_DAYS = 5

OPEN_ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("order_date", T.TimestampType()),
])
OPEN_ORDERS_LOG = T.StructType([*OPEN_ORDERS.fields, T.StructField("deleted", T.BooleanType())])


def merge_open_orders_batch(changes: DataFrame, batch_id: int, orders_dir: str, list_dir: str) -> None:
    """Log the current state of the orders that one batch touches."""
    orders = read_silver(changes.sparkSession, orders_dir, "orders", changes.select("order_id").distinct())
    closed = F.col("status").isin(*CLOSED) | (F.col("cancelled_flag") == 1)
    rows = orders.select(*OPEN_ORDERS.fieldNames(), F.coalesce(closed, F.lit(False)).alias("deleted"))
    write_batch(rows, list_dir, batch_id)


def keep_open_orders(
    spark: SparkSession,
    orders_dir: str,
    list_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
) -> None:
    """Take every Silver order change not yet consumed into the list."""
    query = (
        change_stream(spark, orders_dir, log_schema("orders"), max_files_per_trigger)
        .writeStream.foreachBatch(
            lambda batch, batch_id: merge_open_orders_batch(batch, batch_id, orders_dir, list_dir)
        )
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_open_orders(spark: SparkSession, list_dir: str, as_of: str) -> DataFrame:
    """Open orders with the days they have waited by ``as_of``, and whether that is past the promise."""
    orders = current_rows(read_log(spark, list_dir, OPEN_ORDERS_LOG), ["order_id"], OPEN_ORDERS)
    waiting = F.date_diff(date_literal(as_of), F.to_date("order_date"))
    return orders.withColumn("waiting_days", waiting).withColumn("overdue", F.col("waiting_days") > PROMISED_DAYS)
