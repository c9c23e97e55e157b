"""Dealing rows out by key into tasks of a bounded size.

Adaptive execution merges small shuffle partitions but can't split one whose keys must
stay together. So with a fixed number of partitions, what a task sorts grows with the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# About 0.3 GB while sorted, for rows as wide as an order.
ROWS_PER_TASK = 1_000_000


def make_room(spark: SparkSession, rows: int) -> None:
    """Let the session's groupings and joins of a table of ``rows`` rows have ``ROWS_PER_TASK`` in a task.

    Spark shuffles them into as many partitions as the session sets, whatever the size of the
    table. The setting is raised if that is too few, and never lowered.
    """
    needed = -(-rows // ROWS_PER_TASK)
    if needed > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", needed)


def deal_out(df: DataFrame, keys: Sequence[str], rows: int | None = None) -> DataFrame:
    """``df`` with the rows of each key in one partition.

    ``rows`` is the number of rows in ``df``, if known. A large table gets enough partitions for
    ``ROWS_PER_TASK`` each, and no fewer than the session's, so that joins keep them; a small one
    gets the session's, which adaptive execution merges.
    """
    spark = df.sparkSession
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    needed = -(-(rows or 0) // ROWS_PER_TASK)
    if needed > min(usual, spark.sparkContext.defaultParallelism):
        return df.repartition(max(needed, usual), *keys)
    return df.repartition(*keys)
