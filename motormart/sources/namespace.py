"""Named views and tables in a namespace of Spark's catalog.

Tables are external: a name points at files a build has written, so naming copies
no data, and giving a name to newer files leaves the older ones as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Namespace:
    """The namespace of this name, without surrounding spaces and with nothing put before it.

    It is created if need be, with ``folder`` as its place for tables that name none.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str) -> None:
        self.spark, self.name = spark, name.strip()
        if not self.name:
            raise ValueError("a namespace needs a name")
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quoted(self.name)} LOCATION {literal(folder)}")

    def full_name(self, name: str) -> str:
        return f"{quoted(self.name)}.{quoted(name)}"

    def sink_view(self, name: str, columns: Sequence[str], path: str) -> None:
        """Name a view: SQL expressions over the Parquet files in ``path``."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(name)} AS SELECT {', '.join(columns)} FROM parquet.{quoted(path)}")

    def sink_table(self, name: str, schema: T.StructType, path: str, partition_by: Sequence[str] = ()) -> None:
        """Name the Parquet files in ``path`` as a table; a name in use moves to them.

        Partition columns stand last, as in all of Spark's tables.

        Raises ValueError if the name is that of a view or of a table that owns its files.
        """
        full_name = self.full_name(name)
        if self.spark.catalog.tableExists(full_name):
            if self.spark.catalog.getTable(full_name).tableType != "EXTERNAL":
                raise ValueError(f"{full_name} is in use by a view or a table with files of its own")
            self.spark.sql(f"DROP TABLE {full_name}")
        fields = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
        partitions = f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})" if partition_by else ""
        self.spark.sql(f"CREATE TABLE {full_name} ({fields}) USING parquet {partitions} LOCATION {literal(path)}")
        if partition_by:
            self.spark.catalog.recoverPartitions(full_name)

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.full_name(name))
