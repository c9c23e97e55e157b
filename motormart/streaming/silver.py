"""Bronze to Silver as a stream: clean each micro-batch and upsert the latest version per key.

The stream reads the Bronze table's committed files (file by file, oldest
first), cleans and types the batch with the Silver rules
(``motormart.plans.silver``) and keeps the batch's own winner per key. The
winners go to the Silver change log (``motormart.streaming.changelog``) with
their ``landed_at``, which the latest-wins rule needs to break ties between
batches. ``read_silver`` applies the same rule across the log.

The rule is a total order on rows, so the winner over all batches equals the
winner over all rows at once: the table is the same whatever the batching,
file order, stops or replays. A batch with no rows writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from motormart.plans import silver as S
from motormart.sources.schemas import SILVER_KEYS, SILVER_SCHEMAS, bronze_schema
from motormart.streaming.changelog import BATCHES_PER_SNAPSHOT, keep_snapshot, read_log, write_batch

DEFAULT_FILES_PER_TRIGGER = 500

# Ranking columns kept in the change log beside the Silver columns.
KEPT = ("landed_at",)


def log_schema(source: str) -> T.StructType:
    """Silver columns of ``source`` plus the ranking columns kept in its log."""
    return T.StructType([*SILVER_SCHEMAS[source].fields, T.StructField("landed_at", T.TimestampType())])


def upsert_batch(batch: DataFrame, batch_id: int, source: str, silver_dir: str) -> None:
    """Clean one micro-batch of Bronze rows and log its latest row per key."""
    rows = batch.count()
    if not rows:
        return
    winners = S.latest(S.clean(batch, source), source, keep=KEPT, rows=rows)
    write_batch(winners, silver_dir, batch_id)


def upsert_silver(
    spark: SparkSession,
    bronze_dir: str,
    source: str,
    silver_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
) -> None:
    """Consume the Bronze changes not yet consumed and upsert them into Silver.

    Stops once the Bronze files present at the start are consumed; the
    checkpoint makes the next run start after the last committed batch.
    """
    changes = (
        spark.readStream.schema(bronze_schema(source))
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(bronze_dir)
    )
    query = (
        changes.writeStream.foreachBatch(
            lambda batch, batch_id: upsert_batch(batch, batch_id, source, silver_dir)
        )
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    keep_snapshot(
        spark, silver_dir, log_schema(source), lambda log: S.latest(log, source, keep=KEPT), batches_per_snapshot
    )


def read_silver(spark: SparkSession, silver_dir: str, source: str, keys: DataFrame | None = None) -> DataFrame:
    """The Silver table of ``source`` as of the last committed batch.

    ``keys`` (the source's key columns) limits it to these rows; the log is
    filtered before its latest rows are taken, so only their versions are shuffled.
    """
    log = read_log(spark, silver_dir, log_schema(source))
    if keys is not None:
        log = log.join(keys, list(SILVER_KEYS[source]), "left_semi")
    return S.latest(log, source)


def read_lines_of_orders(spark: SparkSession, silver_dir: str, orders: DataFrame, few: bool = True) -> DataFrame:
    """Silver order lines that now belong to ``orders`` (one column, order_id).

    A line can move between orders, so its latest version is looked for among all
    logged versions of every line that one of them has had since the last snapshot.
    Unless the orders are ``few``, finding those lines would shuffle the whole log once more
    than taking the latest version of every line does.
    """
    lines_ever = None
    if few:
        ever = read_log(spark, silver_dir, log_schema("order_items")).join(orders, "order_id", "left_semi")
        lines_ever = ever.select("order_item_id").distinct()
    lines = read_silver(spark, silver_dir, "order_items", lines_ever)
    return lines.join(orders, "order_id", "left_semi")
