"""Operational reports over the landed files, the histories and the facts.

Each report aggregates before it compares: per-file, per-(key, arrival) or
per-day rows are formed first, so windows and joins work on rows bounded by
files, versions or days rather than on raw rows of a hot key.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motormart.functions import cleaning as C
from motormart.functions.columns import date_from_key, month_start, ts_literal
from motormart.plans import silver as S
from motormart.sources.schemas import RAW_COLUMNS, TOTAL

# Last scheduled build, the reference point of freshness.
SINCE = "2025-12-15 00:00:00"


def source_freshness(raw: Mapping[str, DataFrame], since: str = SINCE) -> DataFrame:
    """Per source: latest landing and source timestamps, rows and files landed since ``since``."""
    parts = []
    for source, df in raw.items():
        processed = (
            C.parse_timestamp("processed_at") if "processed_at" in RAW_COLUMNS[source]
            else F.lit(None).cast(T.TimestampType())
        )
        late = F.col("landed_at") > ts_literal(since)
        parts.append(
            df.agg(
                F.max("landed_at").cast(T.TimestampType()).alias("latest_landed_at"),
                F.max(processed).alias("latest_processed_at"),
                F.count_if(late).alias("rows_since"),
                F.count_distinct(F.when(late, F.col("file_name"))).alias("files_since"),
            ).select(F.lit(source).alias("source"), "*")
        )
    return reduce(DataFrame.unionByName, parts)


def landed_values(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """What Bronze took in, per source and month of landing, to hold against what the sources say they sent.

    CSV extracts lie in one folder per month (``2025-01``) below their source's; the
    month is read from ``file_name``, since a copied file's own time says nothing. Counts
    rows, fields that are NULL, fields of empty text, and characters in all fields together.
    """
    parts = []
    for source, df in bronze.items():
        fields = [F.col(c) for c in RAW_COLUMNS[source]]

        def total(per_field: Callable[[Column], Column], fields: list[Column] = fields) -> Column:
            return F.sum(reduce(operator.add, [F.coalesce(per_field(f).cast("bigint"), F.lit(0)) for f in fields]))

        month = F.to_date(F.concat(F.regexp_extract("file_name", r"(\d{4}-\d{2})/[^/]*$", 1), F.lit("-01")))
        parts.append(
            df.groupBy(F.lit(source).alias("source"), month.alias("landing_month")).agg(
                F.count(F.lit(1)).alias("row_count"),
                total(F.isnull).alias("null_values"),
                total(lambda f: f == "").alias("empty_values"),
                total(F.char_length).alias("characters"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def landing_lag_by_source(raw: Mapping[str, DataFrame]) -> DataFrame:
    """How late events land, per source and landing month (UTC).

    Lag is landing time minus the parsed source timestamp, in hours; rows whose
    timestamp does not parse are left out.
    """
    parts = []
    for source in ("orders", "customers", "products"):
        df = raw[source]
        processed = C.parse_timestamp("processed_at")
        lag = (F.unix_micros(F.col("landed_at").cast("timestamp")) - F.unix_micros(processed)) / 3.6e9
        parts.append(
            df.select(
                F.lit(source).alias("source"),
                month_start(F.to_date(F.col("landed_at").cast("timestamp"))).alias("month"),
                "file_name",
                lag.alias("lag"),
            ).where(F.col("lag").isNotNull())
        )
    rows = reduce(DataFrame.unionByName, parts)
    return rows.groupBy("source", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("file_name").alias("files"),
        F.avg("lag").alias("mean_lag_hours"),
        F.max("lag").alias("max_lag_hours"),
        F.count_if(F.col("lag") > 24).alias("late_rows"),
    )


def bronze_duplicate_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Landed files holding exact repeated rows (every column equal, NULL equal to NULL).

    Identical rows are counted by grouping on the full row, which treats NULLs as
    equal and is combined map-side, then per file.
    """
    parts = []
    for source, df in raw.items():
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        per_file = per_row.groupBy("file_name").agg(
            F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        )
        parts.append(per_file.select(F.lit(source).alias("source"), "*"))
    files = reduce(DataFrame.unionByName, parts)
    return files.withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows")).where(
        F.col("duplicate_rows") > 0
    )


def cast_failure_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Every distinct non-empty raw value that cleaning turns into NULL, with counts.

    Each source is scanned once: a row gives one entry per parsed column.
    """
    parts = []
    for source, df in raw.items():
        columns = [
            F.struct(
                F.lit(column).alias("column_name"),
                C.clean_text(column).alias("raw_value"),
                S.parsed(source, column).isNull().alias("_failed"),
            )
            for column in S.PARSED_COLUMNS[source]
        ]
        parts.append(
            df.select(F.lit(source).alias("source"), "file_name", F.inline(F.array(*columns))).where(
                F.col("raw_value").isNotNull() & F.col("_failed")
            )
        )
    failures = reduce(DataFrame.unionByName, parts)
    return failures.groupBy("source", "column_name", "raw_value").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("file_name").alias("files")
    )


def stale_updates_ignored(cleaned_orders: DataFrame) -> DataFrame:
    """Order events that landed after a newer event of the same order had landed.

    The newest source timestamp per (order, landing instant) is computed first;
    a running maximum over strictly earlier landings per order then needs only
    one row per landing, whatever the order's row count.
    """
    rows = cleaned_orders.where(F.col("processed_at").isNotNull())
    per_landing = rows.groupBy("order_id", "landed_at").agg(F.max("processed_at").alias("_newest"))
    earlier = Window.partitionBy("order_id").orderBy("landed_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior = per_landing.select(
        "order_id", "landed_at", F.max("_newest").over(earlier).alias("newer_processed_at")
    ).where(F.col("newer_processed_at").isNotNull())
    return (
        rows.join(prior, ["order_id", "landed_at"], "inner")
        .where(F.col("newer_processed_at") > F.col("processed_at"))
        .select("order_id", "file_name", "landed_at", "processed_at", "status", "newer_processed_at")
    )


def orders_dropped_from_fact(orders_stg: DataFrame, items_stg: DataFrame, calendar: DataFrame) -> DataFrame:
    """Orders the order fact leaves out: no lines, or a date missing from the calendar."""
    cols = ["order_id", "store_id", "status", "date_id"]
    with_lines = items_stg.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    no_lines = orders_stg.join(with_lines, "order_id", "left_anti").select(
        "order_id", F.lit("no_lines").alias("reason"), *cols[1:]
    )
    days = calendar.select("date_id").distinct()
    no_date = orders_stg.join(days, "date_id", "left_anti").select(
        "order_id", F.lit("no_calendar_date").alias("reason"), *cols[1:]
    )
    return no_lines.unionByName(no_date)


def _changes(history: DataFrame, key: str, column: str, extra: tuple[str, ...] = ()) -> DataFrame:
    by_version = Window.partitionBy(key).orderBy("valid_from")
    prev = {c: F.lag(c).over(by_version) for c in (column, *extra)}
    return history.select(
        key, "valid_from", column, *extra,
        *[v.alias(f"_old_{c}") for c, v in prev.items()],
        (F.row_number().over(by_version) > 1).alias("_later"),
    ).where(F.col("_later") & ~F.col(column).eqNullSafe(F.col(f"_old_{column}")))


def customer_region_changes(customers_history: DataFrame) -> DataFrame:
    """Every move of a customer between derived regions, with old and new city."""
    moves = _changes(customers_history, "customer_id", "derived_region", ("city",))
    return moves.select(
        "customer_id",
        F.col("valid_from").alias("changed_at"),
        F.col("_old_derived_region").alias("old_region"),
        F.col("derived_region").alias("new_region"),
        F.col("_old_city").alias("old_city"),
        F.col("city").alias("new_city"),
    )


def margin_change_log(products_history: DataFrame) -> DataFrame:
    """Every change of a product's margin, with old and new values and the difference."""
    moves = _changes(products_history, "product_id", "margin")
    return moves.select(
        "product_id",
        F.col("valid_from").alias("changed_at"),
        F.col("_old_margin").alias("old_margin"),
        F.col("margin").alias("new_margin"),
        (F.col("margin") - F.col("_old_margin")).cast(T.DecimalType(6, 4)).alias("delta"),
    )


def history_defects(history: DataFrame, name: str, key: str) -> DataFrame:
    """Defects of one Type 2 history, one row per (key, check) with violations.

    * ``multiple_open``: more than one version with NULL ``valid_to``.
    * ``overlap``: pairs of versions whose half-open intervals intersect. They are
      counted without forming pairs: ordering versions by start, a non-empty
      version overlaps exactly the earlier-ordered versions that have not ended
      by its start, i.e. (its position - 1) minus the versions ending at or
      before its start. Empty intervals intersect nothing.
    * ``gap``: closed versions whose ``valid_to`` is no other version's ``valid_from``.
    * ``empty``: versions whose ``valid_to`` is not after ``valid_from``.
    """
    v = history.select(
        F.col(key).alias("business_key"), "valid_from", "valid_to",
        F.monotonically_increasing_id().alias("_vid"),
    )
    multiple_open = (
        v.where(F.col("valid_to").isNull()).groupBy("business_key")
        .agg(F.count(F.lit(1)).alias("violations")).where(F.col("violations") > 1)
        .withColumn("check_name", F.lit("multiple_open"))
    )
    empty_flag = F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from"))
    empty = (
        v.where(empty_flag).groupBy("business_key").agg(F.count(F.lit(1)).alias("violations"))
        .withColumn("check_name", F.lit("empty"))
    )
    # Overlaps by a sweep over start and end events per key.
    live = v.where(~empty_flag)
    starts = live.select("business_key", F.col("valid_from").alias("t"), F.lit(1).alias("kind"), "_vid")
    ends = live.where(F.col("valid_to").isNotNull()).select(
        "business_key", F.col("valid_to").alias("t"), F.lit(0).alias("kind"), "_vid"
    )
    events = starts.unionByName(ends)
    # Ends sort before starts at the same instant, since [a, b) and [b, c) do not meet.
    sweep = Window.partitionBy("business_key").orderBy("t", "kind", "_vid").rowsBetween(
        Window.unboundedPreceding, 0
    )
    swept = events.select(
        "business_key", "kind",
        F.sum(F.when(F.col("kind") == 1, 1).otherwise(0)).over(sweep).alias("started"),
        F.sum(F.when(F.col("kind") == 0, 1).otherwise(0)).over(sweep).alias("ended"),
    ).where(F.col("kind") == 1)
    overlap = (
        swept.groupBy("business_key")
        .agg(F.sum(F.col("started") - 1 - F.col("ended")).cast("bigint").alias("violations"))
        .where(F.col("violations") > 0)
        .withColumn("check_name", F.lit("overlap"))
    )
    # Gaps: starts per (key, instant) against each closed version's end.
    starts_at = v.groupBy("business_key", F.col("valid_from").alias("valid_to")).agg(
        F.count(F.lit(1)).alias("_starting")
    )
    closed = v.where(F.col("valid_to").isNotNull())
    gap = (
        closed.join(starts_at, ["business_key", "valid_to"], "left")
        .withColumn(
            "_others",
            F.coalesce("_starting", F.lit(0))
            - F.when(F.col("valid_from") == F.col("valid_to"), 1).otherwise(0),
        )
        .where(F.col("_others") <= 0)
        .groupBy("business_key")
        .agg(F.count(F.lit(1)).alias("violations"))
        .withColumn("check_name", F.lit("gap"))
    )
    found = reduce(DataFrame.unionByName, [multiple_open, overlap, gap, empty])
    return found.select(
        F.lit(name).alias("history"), "business_key", "check_name",
        F.col("violations").cast("bigint"),
    )


def check_history_integrity(histories: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Defects of every history: name -> (history, business key column)."""
    return reduce(
        DataFrame.unionByName,
        [history_defects(h, name, key) for name, (h, key) in histories.items()],
    )


def reconcile_facts(
    orders_fact: DataFrame, store_fact: DataFrame, product_fact: DataFrame, customer_fact: DataFrame
) -> DataFrame:
    """Days on which the four facts disagree on daily net or cancelled revenue.

    Each fact is first summed per day, so the full outer joins move one row per
    day and fact.
    """
    def daily(df: DataFrame, day, net: str, cancelled: str, name: str) -> DataFrame:
        return (
            df.select(day.alias("day"), net, cancelled).where(F.col("day").isNotNull())
            .groupBy("day")
            .agg(
                F.sum(net).cast(TOTAL).alias(f"{name}_net"),
                F.sum(cancelled).cast(TOTAL).alias(f"{name}_cancelled"),
            )
        )

    o = daily(orders_fact, F.col("full_date"), "net_order_revenue", "cancelled_order_value", "orders")
    s = daily(store_fact, F.col("full_date"), "net_revenue", "cancelled_revenue", "store")
    p = daily(product_fact, date_from_key("date_id"), "net_revenue", "cancelled_revenue", "product")
    c = daily(customer_fact, date_from_key("date_id"), "net_revenue", "cancelled_revenue", "customer")
    days = o.join(s, "day", "full_outer").join(p, "day", "full_outer").join(c, "day", "full_outer")

    def all_equal(kind: str) -> F.Column:
        cols = [F.col(f"{n}_{kind}") for n in ("orders", "store", "product", "customer")]
        return cols[0].eqNullSafe(cols[1]) & cols[0].eqNullSafe(cols[2]) & cols[0].eqNullSafe(cols[3])

    return days.where(~(all_equal("net") & all_equal("cancelled"))).select(
        "day", "orders_net", "store_net", "product_net", "customer_net",
        "orders_cancelled", "store_cancelled", "product_cancelled", "customer_cancelled",
    )
