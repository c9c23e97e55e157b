"""Top-k and calendar helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first k rows by ``order``, numbered 1..k in ``rank_col``.

    The sort and limit plan as a single take-ordered step: each partition keeps
    its own k best rows, so only k rows per partition reach the final merge.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    # At most k rows remain, so numbering them in one partition is bounded.
    return best.withColumn(rank_col, F.row_number().over(w))


def top_k_per_group(
    df: DataFrame, k: int, groups: Sequence[str], order: Sequence[Column], rank_col: str = "rank"
) -> DataFrame:
    """The first k rows of each group by ``order``, numbered 1..k."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def month_spine(months: DataFrame, month_col: str = "month", skip_first: bool = False) -> DataFrame:
    """Every month from the earliest to the latest in ``months``, consecutive.

    One row is produced per month of the span, which is bounded by the calendar,
    not by the data volume. ``skip_first`` starts at the second month.
    """
    bounds = months.agg(F.min(month_col).alias("lo"), F.max(month_col).alias("hi"))
    lo = F.add_months(F.col("lo"), 1) if skip_first else F.col("lo")
    return bounds.where(F.col("lo").isNotNull() & (lo <= F.col("hi"))).select(
        F.explode(F.sequence(lo, F.col("hi"), F.expr("INTERVAL 1 MONTH"))).alias(month_col)
    )
