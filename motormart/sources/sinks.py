"""Sinks: full-rebuild tables, written partitioned where asked, and reading them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def cluster_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster rows by the partition columns before a partitioned write.

    A rebalance, unlike ``repartition``, lets adaptive execution split a
    partition value that holds a large share of the rows over several tasks
    (several files in its folder) and merge small ones, so one hot day never
    becomes a single straggling writer.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def sink_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Rebuild a table in full as Parquet.

    With ``partition_by``, rows are first clustered by the partition columns so
    each partition value is written by few tasks: few files per value instead
    of one per task and value.
    """
    writer = cluster_for_write(df, partition_by).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table back with its declared schema and column order.

    Declaring the schema keeps partition values such as ``20240101`` as text
    instead of letting discovery turn them into numbers.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a table back, or none of its rows before anything was written to ``path``."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
