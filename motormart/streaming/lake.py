"""One folder with the landing, Bronze, Silver and incremental fact tables, and the order in which its streams run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motormart.sources.workspace import use_utc
from motormart.streaming.bronze import ingest_bronze
from motormart.streaming.changelog import BATCHES_PER_SNAPSHOT
from motormart.streaming.incremental import keep_orders_fact, keep_store_sales_fact
from motormart.streaming.silver import upsert_silver

STAGES = ("bronze", "silver", "facts")


class StreamingLake:
    """A streaming lake under ``folder``; extract files of a source land in ``landing/<source>``."""

    def __init__(
        self, spark: SparkSession, folder: str, calendar: DataFrame, batches_per_snapshot: int = BATCHES_PER_SNAPSHOT
    ) -> None:
        use_utc(spark)
        self.batches_per_snapshot = batches_per_snapshot
        self.spark, self.folder, self.calendar = spark, folder, calendar

    def path(self, *parts: str) -> str:
        return "/".join([self.folder, *parts])

    def update(self, sources: tuple[str, ...], stage: str) -> None:
        """Take in what has landed for ``sources`` since the last update, up to ``stage``.

        ``facts`` keeps the order fact and the store-day fact and needs orders and order_items.
        """
        for source in sources:
            ingest_bronze(
                self.spark, self.path("landing", source), source, self.path("bronze", source),
                self.path("checkpoints", "bronze", source),
            )
            if STAGES.index(stage) > 0:
                upsert_silver(
                    self.spark, self.path("bronze", source), source, self.path("silver", source),
                    self.path("checkpoints", "silver", source), batches_per_snapshot=self.batches_per_snapshot,
                )
        if stage == "facts":
            keep_orders_fact(
                self.spark, self.path("silver", "orders"), self.path("silver", "order_items"), self.calendar,
                self.path("orders_fact"), self.path("checkpoints", "orders_fact"),
                batches_per_snapshot=self.batches_per_snapshot,
            )
            keep_store_sales_fact(
                self.spark, self.path("orders_fact"), self.path("store_sales_fact"),
                self.path("checkpoints", "store_sales_fact"), batches_per_snapshot=self.batches_per_snapshot,
            )
