"""Type 2 dimension history (slowly changing dimensions).

Two strategies are supported:

* **timestamp**: a new version opens whenever the source's ``updated_at``
  advances past the open version's; equal or older timestamps change nothing,
  even when other values differ.
* **check**: a new version opens, at the run instant, whenever any checked
  column differs from the open version (NULL-safe); other columns keep the
  value stored when the version opened.

History rows carry ``valid_from``, ``valid_to`` (NULL while open), ``updated_at``
and an md5 version key.

``replay_*`` compute the history a sequence of runs produces, one run per
arrival instant, in a single pass: rows are first reduced to one per
(key, run), which bounds each key's group by the number of runs that carried it,
then windows per key decide which runs open versions. ``merge_*`` apply one run
to a stored history incrementally; replaying runs one by one through them gives
the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motormart.functions.columns import version_key
from motormart.operators.dedupe import latest_per_key

HISTORY_COLUMNS = ("valid_from", "valid_to", "updated_at")


def _close_versions(versions: DataFrame, key: str) -> DataFrame:
    by_key = Window.partitionBy(key).orderBy("valid_from")
    return versions.withColumn("valid_to", F.lead("valid_from").over(by_key))


def _history_layout(df: DataFrame, key: str, columns: Sequence[str], version_col: str) -> DataFrame:
    return df.select(
        version_key(F.col(key), F.col("valid_from")).alias(version_col),
        key,
        *columns,
        "valid_from",
        "valid_to",
        "updated_at",
    )


def replay_timestamp(
    source: DataFrame,
    key: str,
    updated_at: str,
    columns: Sequence[str],
    run_col: str,
    version_col: str,
    rank_extra: Sequence[Column] = (),
) -> DataFrame:
    """History of timestamp-strategy runs over every row of ``source``.

    ``source`` holds cleaned rows with a ``run_col`` instant; the run at instant r
    sees, per key, the latest-wins row (greatest ``updated_at``, ties to earlier
    arrival, then the greater row) among rows with ``run_col`` <= r. ``columns``
    lists the value columns in output order and must include ``updated_at``.
    """
    others = [c for c in columns if c != updated_at]
    # Best row of each (key, run): within a run all rows share the arrival instant.
    per_run = latest_per_key(
        source, [key, run_col], [F.col(updated_at), *rank_extra], [updated_at, *others]
    )
    earlier = Window.partitionBy(key).orderBy(run_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prev_best = F.max(updated_at).over(earlier)
    opened = per_run.withColumn("_prev", prev_best).where(
        F.col(updated_at).isNotNull()
        & (F.col("_prev").isNull() | (F.col(updated_at) > F.col("_prev")))
    )
    versions = opened.withColumn("valid_from", F.col(updated_at)).withColumn(
        "updated_at", F.col(updated_at)
    )
    return _history_layout(_close_versions(versions, key), key, columns, version_col)


def replay_check(
    source: DataFrame,
    key: str,
    check_cols: Sequence[str],
    columns: Sequence[str],
    run_col: str,
    version_col: str,
) -> DataFrame:
    """History of check-strategy runs, one run per distinct ``run_col`` instant.

    Per key and run the greater row wins (the source keeps the latest arrival);
    a key absent from a run keeps its open version. A run opens a version when
    a checked column differs, NULL-safe, from the key's previous appearance,
    which is what the open version holds because unchanged runs open nothing.
    """
    per_run = latest_per_key(source, [key, run_col], [], list(columns))
    by_run = Window.partitionBy(key).orderBy(run_col)
    changed = F.lit(False)
    for c in check_cols:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(by_run))
    first = F.row_number().over(by_run) == 1
    opened = per_run.withColumn("_opens", first | changed).where("_opens")
    versions = opened.withColumn("valid_from", F.col(run_col)).withColumn(
        "updated_at", F.col(run_col)
    )
    return _history_layout(_close_versions(versions, key), key, columns, version_col)


def merge_timestamp(
    history: DataFrame | None,
    current: DataFrame,
    key: str,
    updated_at: str,
    columns: Sequence[str],
    version_col: str,
) -> DataFrame:
    """Apply one timestamp-strategy run: ``current`` is the source, one row per key.

    Keys whose ``updated_at`` is greater than the open version's get the open
    version closed and a new one opened at that instant; everything else is
    kept as stored. Rerunning with the same source changes nothing.
    """
    src = current.where(F.col(key).isNotNull() & F.col(updated_at).isNotNull()).select(
        key, *columns
    )
    if history is None:
        opened = src.withColumn("valid_from", F.col(updated_at)).withColumn(
            "valid_to", F.lit(None).cast("timestamp")
        ).withColumn("updated_at", F.col(updated_at))
        return _history_layout(opened, key, columns, version_col)
    open_rows = history.where(F.col("valid_to").isNull()).select(
        F.col(key), F.col("valid_from").alias("_open_from")
    )
    advancing = (
        src.join(open_rows, key, "left")
        .where(F.col("_open_from").isNull() | (F.col(updated_at) > F.col("_open_from")))
    )
    new_versions = advancing.withColumn("valid_from", F.col(updated_at)).withColumn(
        "valid_to", F.lit(None).cast("timestamp")
    ).withColumn("updated_at", F.col(updated_at))
    closing = advancing.select(key, F.col(updated_at).alias("_close_at"))
    kept = (
        history.join(closing, key, "left")
        .withColumn(
            "valid_to",
            F.when(
                F.col("valid_to").isNull() & F.col("_close_at").isNotNull(), F.col("_close_at")
            ).otherwise(F.col("valid_to")),
        )
        .drop("_close_at")
    )
    return kept.select(*history.columns).unionByName(
        _history_layout(new_versions, key, columns, version_col)
    )


def merge_check(
    history: DataFrame | None,
    current: DataFrame,
    key: str,
    check_cols: Sequence[str],
    columns: Sequence[str],
    run_ts: Column,
    version_col: str,
) -> DataFrame:
    """Apply one check-strategy run at instant ``run_ts``; ``current`` is one row per key."""
    src = current.where(F.col(key).isNotNull()).select(key, *columns)
    if history is None:
        opened = src.withColumn("valid_from", run_ts).withColumn(
            "valid_to", F.lit(None).cast("timestamp")
        ).withColumn("updated_at", run_ts)
        return _history_layout(opened, key, columns, version_col)
    open_rows = history.where(F.col("valid_to").isNull()).select(
        key, *[F.col(c).alias(f"_open_{c}") for c in check_cols], F.lit(True).alias("_has_open")
    )
    joined = src.join(open_rows, key, "left")
    differs = F.lit(False)
    for c in check_cols:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_open_{c}"))
    changed = joined.where(F.col("_has_open").isNull() | differs)
    new_versions = changed.withColumn("valid_from", run_ts).withColumn(
        "valid_to", F.lit(None).cast("timestamp")
    ).withColumn("updated_at", run_ts)
    closing = changed.where(F.col("_has_open")).select(key, F.lit(True).alias("_closing"))
    kept = (
        history.join(closing, key, "left")
        .withColumn(
            "valid_to",
            F.when(F.col("valid_to").isNull() & F.col("_closing"), run_ts).otherwise(
                F.col("valid_to")
            ),
        )
        .drop("_closing")
    )
    return kept.select(*history.columns).unionByName(
        _history_layout(new_versions, key, columns, version_col)
    )
