"""Type 2 histories kept between runs, so that a run replays only the files landed since the last one.

A run starts from the open versions, replays the new rows over them, and writes
the versions it closed and all that are open now to a folder of its own. One row
appended to the table of runs then makes that folder count. Until that row is
there, readers see the history as the run before left it, and a run that was cut
off is simply done again. Closed versions are never rewritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motormart.plans import dimensions as D
from motormart.plans.silver import value_columns
from motormart.sources.schemas import SILVER_KEYS, SILVER_SCHEMAS
from motormart.sources.sinks import read_if_written

RUNS = "number long, run string, landed_micros long"

REPLAYS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "customers": D.customers_snapshot,
    "products": D.products_snapshot,
    "stores": D.stores_snapshot,
}


class KeptHistory:
    """The history of ``source`` (customers, products or stores) under ``folder``; one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str, source: str) -> None:
        self.spark, self.folder, self.replay = spark, folder.rstrip("/"), REPLAYS[source]
        self.columns = [*SILVER_KEYS[source], *value_columns(source)]
        landed = self.spark.createDataFrame([], SILVER_SCHEMAS[source]).withColumn("landed_at", F.lit(None).cast("timestamp"))
        self.schema = self.replay(landed).schema

    def runs(self) -> DataFrame:
        return read_if_written(self.spark, f"{self.folder}/runs", RUNS)

    def last_run(self) -> Row | None:
        return self.runs().orderBy(F.desc("number")).first()

    def read(self) -> DataFrame:
        """All versions as of the last finished run."""
        last = self.last_run()
        layout = T.StructType([*self.schema.fields, T.StructField("run", T.StringType()), T.StructField("open", T.BooleanType())])
        stored = read_if_written(self.spark, f"{self.folder}/versions", layout)
        closed = stored.where(~F.col("open")).join(self.runs(), "run", "left_semi")
        opened = stored.where(F.col("open") & (F.col("run") == F.lit(last and last.run)))
        return closed.unionByName(opened).select(*self.schema.fieldNames())

    def update(self, cleaned: DataFrame) -> bool:
        """Take in the rows of ``cleaned`` that landed after the last run; False if there are none.

        ``cleaned`` holds Silver columns and ``landed_at``, which is never NULL.
        """
        last = self.last_run()
        rows = cleaned.select(*self.columns, "landed_at")
        if last:
            rows = rows.where(F.col("landed_at") > F.timestamp_micros(F.lit(last.landed_micros)))
        landed = rows.agg(F.max(F.unix_micros("landed_at"))).first()[0]
        if landed is None:
            return False
        if last:
            # An open version stands for all earlier rows of its key.
            before = F.least("valid_from", F.timestamp_micros(F.lit(last.landed_micros)))
            rows = rows.unionByName(
                self.read().where("valid_to is null").select(*self.columns, before.alias("landed_at"))
            )
        run = f"run-{uuid.uuid4().hex}"
        versions = self.replay(rows).withColumn("open", F.col("valid_to").isNull())
        versions.write.partitionBy("open").parquet(f"{self.folder}/versions/run={run}")
        done = self.spark.createDataFrame([(last.number + 1 if last else 0, run, landed)], RUNS)
        done.coalesce(1).write.mode("append").parquet(f"{self.folder}/runs")
        return True
