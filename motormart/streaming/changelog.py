"""Tables kept as a log of micro-batch changes and read through a latest-per-key view.

A streaming upsert writes the rows each micro-batch changes to that batch's own
folder, ``<table>/batch_id=<n>``, replacing the folder. Structured Streaming
replays a batch after a failure with exactly the same input, so the replay
writes the same rows to the same folder again: a replayed batch changes
nothing, and no batch rewrites rows it did not touch. That is the upsert Spark
can make exactly-once on plain Parquet, without a transactional table format.

Readers see the table as of now through a view that keeps, per key, the winning
row of the log (see ``motormart.operators.dedupe``). The view costs one scan of
the log, a shuffle and a sort of its rows.

So that this scan doesn't grow with every batch ever written, ``keep_snapshot``
writes the winners to a snapshot once enough batches have come since the last one,
and readers take that and the batches after it. The batches themselves stay, as
streams may have yet to read them. A snapshot counts once it is listed in
``_snapshots/taken``, which is written last; Spark passes over folders that begin
with an underscore when it reads the log.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motormart.operators.dedupe import latest_per_key
from motormart.sources.sinks import read_if_written

BATCH = "batch_id"
BATCHES_PER_SNAPSHOT = 50
TAKEN = "through long, name string"
# Logs are written once and read by every later batch, so they are worth the closer packing.
COMPRESSION = "zstd"


def with_batch(schema: T.StructType) -> T.StructType:
    """A log's schema: the table's columns plus the batch that wrote each row."""
    return T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])


def write_batch(changes: DataFrame, table_dir: str, batch_id: int) -> None:
    """Replace the folder of micro-batch ``batch_id`` with ``changes``."""
    changes.write.mode("overwrite").option("compression", COMPRESSION).parquet(f"{table_dir.rstrip('/')}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """Every logged row with its ``batch_id``; empty before the first batch is written."""
    return read_if_written(spark, table_dir, with_batch(schema))


def last_snapshot(spark: SparkSession, table_dir: str, before: int | None = None) -> Row | None:
    """The last snapshot (``through`` its last batch, and its ``name``), or the last one from before a batch."""
    taken = read_if_written(spark, f"{table_dir}/_snapshots/taken", TAKEN)
    if before is not None:
        taken = taken.where(F.col("through") < before)
    return taken.orderBy(F.desc("through")).first()


def read_log(spark: SparkSession, table_dir: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The last snapshot's rows and all rows logged after it, with their ``batch_id``.

    They hold the latest row of each key, but not every earlier one. ``before`` names a
    batch since which all versions are needed, along with the rows as they stood before it.
    """
    log, snapshot = read_batches(spark, table_dir, schema), last_snapshot(spark, table_dir, before)
    if snapshot is None:
        return log
    rows = spark.read.schema(with_batch(schema)).parquet(f"{table_dir}/_snapshots/{snapshot.name}")
    return rows.unionByName(log.where(F.col(BATCH) > snapshot.through))


def keep_snapshot(
    spark: SparkSession,
    table_dir: str,
    schema: T.StructType,
    latest: Callable[[DataFrame], DataFrame],
    batches: int = BATCHES_PER_SNAPSHOT,
) -> None:
    """Write the ``latest`` rows of the log as a snapshot if ``batches`` or more came since the last one.

    To be called between runs of the stream that writes the log, when all its batches are whole.
    """
    snapshot = last_snapshot(spark, table_dir)
    later = read_batches(spark, table_dir, schema).where(F.col(BATCH) > (snapshot.through if snapshot else -1))
    new = later.agg(F.count_distinct(BATCH).alias("batches"), F.max(BATCH).alias("last")).first()
    if new.batches < max(batches, 1):
        return
    name = f"through-{new.last}-{uuid.uuid4().hex[:12]}"
    rows = latest(read_log(spark, table_dir, schema)).withColumn(BATCH, F.lit(new.last).cast("long"))
    rows.write.option("compression", COMPRESSION).parquet(f"{table_dir}/_snapshots/{name}")
    spark.createDataFrame([(new.last, name)], TAKEN).coalesce(1).write.mode("append").parquet(f"{table_dir}/_snapshots/taken")


def current_rows(log: DataFrame, keys: list[str], schema: T.StructType) -> DataFrame:
    """Rows of the latest batch per key that are not deletions, in ``schema`` order."""
    payload = [c for c in log.columns if c not in keys and c != BATCH]
    newest = latest_per_key(log, keys, [F.col(BATCH)], payload)
    return newest.where(~F.col("deleted")).select(*schema.fieldNames())


def change_stream(
    spark: SparkSession, table_dir: str, schema: T.StructType, max_files_per_trigger: int
) -> DataFrame:
    """The log as a stream: each new file's rows once, in file arrival order."""
    return (
        spark.readStream.schema(with_batch(schema))
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(table_dir)
    )
