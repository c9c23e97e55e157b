"""The scheduled build: every model in dependency order, then the data tests,
then publishing.

Models form a fixed graph (``MODELS``): staging views over the Silver tables,
Type 2 histories, dimensions and the four facts. The build writes each
materialised model in graph order, runs all 54 data tests over the result,
and publishes a model only when every test declared on it passes and every
model upstream of it was published. A test failure therefore holds back the
failing model and everything built from it, while unrelated models still ship.

Publishing copies no data. The build writes a manifest table beside the built
tables naming, per model, where its published rows live (or NULL when held
back, with the reason); readers get tables through ``read_published``, which
refuses those held back. At scale
this keeps publishing a metadata write, not a second pass over every fact.

Everything here runs as Spark jobs: the test report and the row counts are
DataFrames joined with the small, fixed model graph, never collected.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motormart.plans import checks as Q
from motormart.plans import staging as STG
from motormart.plans.warehouse import PARTITIONED, Warehouse
from motormart.sources.namespace import Namespace
from motormart.sources.sinks import read_table
from motormart.sources.tables import table_path

# (model, layer, models it reads) in dependency order. Silver tables are the
# build's sources; the streaming Silver layer keeps them current.
MODELS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("silver_orders", "source", ()),
    ("silver_order_items", "source", ()),
    ("silver_customers", "source", ()),
    ("silver_products", "source", ()),
    ("silver_stores", "source", ()),
    ("orders_stg", "staging", ("silver_orders",)),
    ("order_items_stg", "staging", ("silver_order_items",)),
    ("customers_stg", "staging", ("silver_customers",)),
    ("products_stg", "staging", ("silver_products",)),
    ("stores_stg", "staging", ("silver_stores",)),
    ("employees_stg", "staging", ()),
    ("dates_stg", "staging", ()),
    ("customers_snapshot", "history", ("silver_customers",)),
    ("products_snapshot", "history", ("silver_products",)),
    ("stores_snapshot", "history", ("silver_stores",)),
    ("dim_customers", "dimension", ("customers_snapshot",)),
    ("dim_products", "dimension", ("products_snapshot",)),
    ("dim_store", "dimension", ("stores_snapshot",)),
    ("dim_dates", "dimension", ("dates_stg",)),
    ("dim_employees", "dimension", ("employees_stg",)),
    ("orders_fact", "fact", ("orders_stg", "order_items_stg", "dates_stg")),
    ("store_sales_fact", "fact", ("orders_fact",)),
    ("customer_revenue_fact", "fact", ("orders_fact",)),
    ("product_sales_fact", "fact", ("order_items_stg", "orders_stg")),
)

MANIFEST_SCHEMA = T.StructType([
    T.StructField("build_order", T.IntegerType(), False),
    T.StructField("model", T.StringType(), False),
    T.StructField("layer", T.StringType(), False),
    T.StructField("upstream", T.ArrayType(T.StringType(), False), False),
    T.StructField("row_count", T.LongType(), True),
    T.StructField("tests", T.LongType(), False),
    T.StructField("tests_failed", T.LongType(), False),
    T.StructField("failing_upstream", T.ArrayType(T.StringType(), False), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("location", T.StringType(), True),
])


def ancestors(models=MODELS) -> dict[str, tuple[str, ...]]:
    """Every model upstream of each model, directly or through others, in build order."""
    upstream = {name: reads for name, _, reads in models}
    order = {name: i for i, (name, _, _) in enumerate(models)}
    found: dict[str, tuple[str, ...]] = {}
    for name, _, reads in models:
        seen = set(reads)
        for parent in reads:
            if parent not in found:
                raise ValueError(f"{name} reads {parent}, which is not built before it")
            seen.update(found[parent])
        found[name] = tuple(sorted(seen, key=order.__getitem__))
    return found


def build_models(w: Warehouse) -> None:
    """Write every materialised model in dependency order; staging views stay lazy."""
    for name, layer, _ in MODELS:
        if layer != "staging":
            w.table(name)


def _graph(w: Warehouse) -> DataFrame:
    up = ancestors()
    rows = [
        (i, name, layer, list(reads), list(up[name]))
        for i, (name, layer, reads) in enumerate(MODELS)
    ]
    schema = "build_order int, model string, layer string, upstream array<string>, ancestors array<string>"
    return w.spark.createDataFrame(rows, schema)


def _row_counts(w: Warehouse) -> DataFrame:
    parts = [
        w.model(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("model"), "row_count"
        )
        for name, _, _ in MODELS
    ]
    return reduce(DataFrame.unionByName, parts)


def quality_report(w: Warehouse, only: Collection[str] | None = None) -> DataFrame:
    """Run the data tests over a build, or those of some tables, and keep their report beside its tables; returns it as kept."""
    report = Q.quality_report(w.model, only)
    path = f"{w.folder}/_quality_report/run-{uuid.uuid4().hex}"
    report.coalesce(1).write.parquet(path)
    return read_table(w.spark, path, report.schema)


def _test_results(w: Warehouse) -> DataFrame:
    """Tests and failed tests per model; a rule that could not run counts as failed."""
    return (
        quality_report(w)
        .groupBy(F.col("table_name").alias("model"))
        .agg(
            F.count(F.lit(1)).alias("tests"),
            F.count_if(~F.col("passed")).alias("tests_failed"),
        )
    )


def manifest(w: Warehouse) -> DataFrame:
    """One row per model: size, test outcome, held-back upstream models and publish status."""
    graph = _graph(w)
    tests = _test_results(w)
    own = graph.join(tests, "model", "left").select(
        "build_order", "model", "layer", "upstream", "ancestors",
        F.coalesce("tests", F.lit(0)).alias("tests"),
        F.coalesce("tests_failed", F.lit(0)).alias("tests_failed"),
    )
    failed = own.where(F.col("tests_failed") > 0).select(F.col("model").alias("ancestor"))
    blocked = (
        own.select("model", F.explode("ancestors").alias("ancestor"))
        .join(failed, "ancestor")
        .groupBy("model")
        .agg(F.sort_array(F.collect_set("ancestor")).alias("failing_upstream"))
    )
    empty = F.array().cast("array<string>")
    out = (
        own.join(blocked, "model", "left")
        .join(_row_counts(w), "model", "left")
        .withColumn("failing_upstream", F.coalesce("failing_upstream", empty))
        .withColumn(
            "status",
            F.when(F.col("tests_failed") > 0, "tests_failed")
            .when(F.size("failing_upstream") > 0, "upstream_failed")
            .otherwise("published"),
        )
    )
    location = F.when(
        (F.col("status") == "published") & (F.col("layer") != "staging"),
        F.concat(F.lit(f"{w.folder}/"), F.col("model")),
    )
    return out.select(
        "build_order", "model", "layer", "upstream", "row_count", "tests", "tests_failed",
        "failing_upstream", "status", location.alias("location"),
    )


def gold_build(w: Warehouse) -> DataFrame:
    """Build every model, test it, and write the publishing manifest; returns the manifest.

    Staging models are views: when published they have no location, as the
    tables built from them hold their rows.
    """
    build_models(w)
    return publish(w).orderBy("build_order")


def publish(w: Warehouse) -> DataFrame:
    """Test the built models and write the manifest, which decides what ``read_published`` gives out."""
    path = f"{w.folder}/_manifest"
    manifest(w).coalesce(1).write.mode("overwrite").parquet(path)
    return read_table(w.spark, path, MANIFEST_SCHEMA)


def read_published(spark: SparkSession, folder: str, model: str) -> DataFrame:
    """A table of the build in ``folder``; raises LookupError if the build holds it back or has no such table."""
    row = spark.read.parquet(f"{folder}/_manifest").where(F.col("model") == model).first()
    if row is None or row.location is None:
        raise LookupError(f"{model} has no published table: {row.status if row else 'unknown model'}")
    return spark.read.parquet(row.location)


def name_models(w: Warehouse, namespace: Namespace, models: Iterable[str]) -> None:
    """Name models of a build in a namespace: staging models as views, the others as tables, building those not built yet."""
    for model in models:
        if model in w.STAGING:
            source = STG.READS[model]
            if source in w.names:
                w.table(source)
            path = w.path(source) if source in w.names else table_path(w.root, source)
            namespace.sink_view(model, STG.columns(model, w.run_ts), path)
        else:
            namespace.sink_table(model, w.table(model).schema, w.path(model), PARTITIONED.get(model, ()))
