"""Try changed rules in a namespace of their own, beside the live build.

A trial builds the models whose rule changes and those that read them, directly or
through others. Everything else it reads from the live build, which it never writes to.
What it built is open to queries by name: staging models as views, the rest as tables.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motormart.plans import build as B
from motormart.plans.warehouse import Warehouse
from motormart.sources.namespace import Namespace
from motormart.sources.schemas import TOTAL

# Key and revenue column by which a trial's tables are compared with the live ones.
COMPARED: dict[str, tuple[tuple[str, ...], str]] = {
    "orders_fact": (("order_id",), "net_order_revenue"),
    "store_sales_fact": (("store_id", "full_date"), "net_revenue"),
    "customer_revenue_fact": (("customer_id", "date_id"), "net_revenue"),
    "product_sales_fact": (("product_id", "date_id"), "net_revenue"),
}


class TrialBuild(Warehouse):
    """A build of what ``changes`` affects: for each changed model, a function from its rows by the live rule to its rows on trial.

    Only written models can change, not staging views.
    """

    def __init__(self, live: Warehouse, namespace: str, changes: Mapping[str, Callable[[DataFrame], DataFrame]]) -> None:
        super().__init__(live.spark, live.root, live.run_ts, live.landed_before)
        self.live = live
        for model, change in changes.items():
            self._builders[model] = self.changed(self._builders[model], change)
        self.upstream = B.ancestors()
        self.rebuilt = tuple(m for m, above in self.upstream.items() if changes.keys() & {m, *above})
        self.namespace = Namespace(self.spark, namespace, f"{self.folder}/namespace")

    @staticmethod
    def changed(build: Callable[[], DataFrame], change: Callable[[DataFrame], DataFrame]) -> Callable[[], DataFrame]:
        return lambda: change(build())

    def path(self, name: str) -> str:
        return super().path(name) if name in self.rebuilt else self.live.path(name)

    def table(self, name: str) -> DataFrame:
        return super().table(name) if name in self.rebuilt else self.live.table(name)

    def build(self) -> None:
        """Write what the changes affect and name it, with the staging models that it reads."""
        read = {above for model in self.rebuilt for above in self.upstream[model]}
        B.name_models(self, self.namespace, [m for m in self.upstream if m in self.rebuilt or (m in self.STAGING and m in read)])

    def compare(self, model: str) -> DataFrame:
        """One row: rows of the trial's table, revenue of both tables, and trial rows whose revenue isn't the live row's."""
        keys, value = COMPARED[model]
        live, trial = (
            rows.select(*keys, F.col(value).alias("value"), F.lit(True).alias("found")).alias(side)
            for rows, side in ((self.live.table(model), "live"), (self.namespace.read(model), "trial"))
        )
        same_key = reduce(lambda a, b: a & b, [F.col(f"live.{k}").eqNullSafe(F.col(f"trial.{k}")) for k in keys])
        same = F.col("live.found").isNotNull() & F.col("live.value").eqNullSafe(F.col("trial.value"))
        return live.join(trial, same_key, "full").agg(
            F.count("trial.found").alias("row_count"),
            F.sum("live.value").cast(TOTAL).alias("live_net_revenue"),
            F.sum("trial.value").cast(TOTAL).alias("trial_net_revenue"),
            F.count_if(F.col("trial.found").isNotNull() & ~same).alias("changed_rows"),
        ).select(F.lit(model).alias("table_name"), "*")

    def report(self) -> DataFrame:
        """Build, test and compare: one row for each fact built, with the number of data tests that it fails."""
        self.build()
        failed = B.quality_report(self, self.rebuilt).groupBy("table_name").agg(F.count_if(~F.col("passed")).alias("failed_rules"))
        compared = reduce(DataFrame.unionByName, [self.compare(m) for m in self.rebuilt if m in COMPARED])
        return compared.join(failed, "table_name", "left").fillna(0, "failed_rules")


def passed(report: DataFrame) -> bool:
    """Whether a trial counts as good: no table of its report fails a data test."""
    return report.where(F.col("failed_rules") > 0).isEmpty()
