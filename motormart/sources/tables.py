"""Readers for the landed raw tables and the typed reference tables.

Every read applies a declared schema; nothing is inferred. Raw tables hold the
rows exactly as the extract files arrived (all business columns text) plus the
file they came in and when it landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motormart.functions.columns import ts_literal
from motormart.sources.schemas import TYPED_SCHEMAS, bronze_schema


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, source: str, landed_before: str | None = None) -> DataFrame:
    """Landed rows of one source (``orders``, ``order_items``, ``customers``,
    ``products``, ``stores``) from ``<root>/raw_<source>.parquet``.

    ``landed_before`` keeps only rows whose file landed strictly before that
    instant, which rebuilds what the lake held at an earlier time; the filter
    is pushed into the Parquet scan.
    """
    df = spark.read.schema(bronze_schema(source)).parquet(table_path(root, f"raw_{source}"))
    if landed_before is not None:
        df = df.where(F.col("landed_at") < ts_literal(landed_before))
    return df


def read_typed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the typed inputs: employees, calendar_dates, store_targets, customer_channels."""
    return spark.read.schema(TYPED_SCHEMAS[name]).parquet(table_path(root, name))
