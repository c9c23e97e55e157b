"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motormart.sources.workspace import new_folder


def _written(frame: DataFrame) -> DataFrame:
    folder = new_folder(frame.sparkSession, "components")
    frame.write.parquet(folder)
    return frame.sparkSession.read.parquet(folder)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id is connected with.

    ``links`` has the columns a and b. In each step an id takes the smallest label
    among its neighbours, and then that label's own label, so the number of steps
    grows with the logarithm of a component's width. Returns id and component.
    """
    both = _written(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = _written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")).withColumnRenamed("a", "id"))
    while True:
        nearest = (
            both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("label").alias("near"))
        )
        closer = labels.join(nearest, F.col("id") == F.col("a")).select("id", F.least("label", "near").alias("label"), F.col("label").alias("old"))
        own = closer.select(F.col("id").alias("of"), F.col("label").alias("further"))
        stepped = _written(
            closer.join(own, F.col("label") == F.col("of"), "left").select("id", F.least("label", "further").alias("label"), "old")
        )
        labels = stepped.select("id", "label")
        if stepped.where("label <> old").isEmpty():
            return labels.withColumnRenamed("label", "component")
