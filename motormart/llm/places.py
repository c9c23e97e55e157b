"""Places of rows in an order over the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motormart.sources.workspace import new_folder


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """The rows with their place in the order (from 0) as ``place``, without sorting them in one task.

    Rows are written in sorted parts, so that places stay the same for every use.
    """
    spark, folder = rows.sparkSession, new_folder(rows.sparkSession, "sorted")
    rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id()).write.parquet(folder)
    # The upper bits of the id are the part's number, the lower 33 count its rows.
    written = spark.read.parquet(folder).withColumn("_part", F.shiftright("_id", 33))
    parts = {r["_part"]: r["n"] for r in written.groupBy("_part").agg(F.count("*").alias("n")).collect()}
    before, total = [], 0
    for part in sorted(parts):
        before.append((part, total))
        total += parts[part]
    starts = spark.createDataFrame(before, "_part long, _before long")
    place = F.col("_before") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return written.join(F.broadcast(starts), "_part").withColumn("place", place).drop("_id", "_part", "_before")
