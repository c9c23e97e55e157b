"""Point-in-time joins of facts to Type 2 dimensions.

A fact row matches the dimension versions of its key whose validity covers the
fact's instant ``d``:

* ``inclusive`` (the documented rule): ``valid_from <= d <= coalesce(valid_to, as_of)``,
  so a fact dated exactly on a change instant matches both versions.
* ``half_open`` (for measures, at most one match): ``valid_from <= d`` and
  ``(valid_to IS NULL OR d < valid_to)``.

The join is an equi-join on the key with a range residual, so Spark plans it as a
hash or sort-merge join rather than a nested loop. Versions per key are few; a
hot fact key is split by adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def covers(valid_from: Column, valid_to: Column, d: Column, bounds: str, as_of: Column | None) -> Column:
    if bounds == "inclusive":
        if as_of is None:
            raise ValueError("inclusive bounds need an as_of instant to end open versions")
        return (valid_from <= d) & (d <= F.coalesce(valid_to, as_of))
    if bounds == "half_open":
        return (valid_from <= d) & (valid_to.isNull() | (d < valid_to))
    raise ValueError(f"unknown bounds {bounds!r}")


def as_of_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    instant: Column,
    bounds: str = "inclusive",
    as_of: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``fact`` to the versions of ``dim`` in force at ``instant``.

    ``instant`` is an expression over ``fact``. The result has the fact's
    columns, then the dimension's columns other than the key.
    """
    f = fact.withColumn("_instant", instant).alias("f")
    d = dim.alias("d")
    cond = (F.col(f"f.{key}") == F.col(f"d.{key}")) & covers(
        F.col("d.valid_from"), F.col("d.valid_to"), F.col("f._instant"), bounds, as_of
    )
    dim_cols = [F.col(f"d.{c}") for c in dim.columns if c != key]
    return f.join(d, cond, how).select(
        *[F.col(f"f.{c}") for c in fact.columns], *dim_cols
    )


def current_rows(dim: DataFrame) -> DataFrame:
    """The open version of each key."""
    return dim.where(F.col("valid_to").isNull())
