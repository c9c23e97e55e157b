"""The project's data tests and the report that gates publishing.

Rules are data: 35 not-null, 8 unique, 7 relationship rules, the accepted
status values of the order fact and three table tests (54 in all). Each is
evaluated over the built tables:

* not-null rules of one table share a single scan (one ``count_if`` per column);
* uniqueness groups by the key and keeps values seen more than once;
* relationships count child values first, then anti-join parent keys.

A missing column makes its rule's failure count NULL instead of raising.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motormart.functions.columns import ACCEPTED_STATUSES
from motormart.operators import quality as Q
from motormart.operators.asof import current_rows

NOT_NULL_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("orders_stg", ("order_id", "customer_id", "store_id")),
    ("order_items_stg", ("order_item_id", "order_id", "product_id", "quantity", "unit_price", "line_revenue")),
    ("products_stg", ("product_id", "product_name", "brand")),
    ("customers_stg", ("customer_id", "email")),
    ("employees_stg", ("employee_id", "store_id")),
    ("orders_fact", ("order_id", "status", "net_order_revenue")),
    ("dim_dates", ("date_id", "full_date", "year", "month")),
    ("dim_store", ("store_id", "store_name", "region")),
    ("customer_revenue_fact", ("customer_id", "net_revenue")),
    ("store_sales_fact", ("store_id", "full_date", "net_revenue", "order_count", "cancelled_orders")),
    ("product_sales_fact", ("product_id", "units_sold")),
)

UNIQUE_RULES: tuple[tuple[str, str], ...] = (
    ("orders_stg", "order_id"),
    ("order_items_stg", "order_item_id"),
    ("products_stg", "product_id"),
    ("customers_stg", "customer_id"),
    ("employees_stg", "employee_id"),
    ("orders_fact", "order_id"),
    ("dim_dates", "date_id"),
    ("dim_store", "store_id"),
)

RELATIONSHIP_RULES: tuple[tuple[str, str, str, str], ...] = (
    ("order_items_stg", "order_id", "orders_stg", "order_id"),
    ("order_items_stg", "product_id", "products_stg", "product_id"),
    ("orders_fact", "order_id", "orders_stg", "order_id"),
    ("customer_revenue_fact", "customer_id", "dim_customers", "customer_id"),
    ("store_sales_fact", "store_id", "dim_store", "store_id"),
    ("store_sales_fact", "full_date", "dim_dates", "full_date"),
    ("product_sales_fact", "product_id", "dim_products", "product_id"),
)

ACCEPTED_VALUES_RULES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("orders_fact", "status", ACCEPTED_STATUSES),
)

TABLE_TESTS = (
    ("orders_fact", "no_empty_orders"),
    ("orders_fact", "order_revenue_non_negative"),
    ("store_sales_fact", "non_negative_revenue"),
)

TableLookup = Callable[[str], DataFrame]


def _text(c: str) -> F.Column:
    """A key value as text; dates print as yyyy-MM-dd."""
    return F.col(c).cast(T.StringType())


def unique_table(table: str, df: DataFrame) -> DataFrame:
    """The dimension keeps every store version; store ids must be unique among current rows."""
    return current_rows(df) if table == "dim_store" else df


# Violation listings ---------------------------------------------------------------


def rules_of(rules: Iterable[tuple], only: Collection[str] | None) -> list[tuple]:
    """The rules of the tables in ``only``, or all; a rule names its table first."""
    return [rule for rule in rules if only is None or rule[0] in only]


def not_null_counts(tables: TableLookup, only: Collection[str] | None = None) -> DataFrame:
    """One row per not-null rule: table_name, column_name, failures; one scan per table."""
    parts = []
    for table, columns in rules_of(NOT_NULL_RULES, only):
        df = tables(table)
        counts = Q.null_counts(df, [c for c in columns if c in df.columns])
        rules = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(c).alias("column_name"),
                (F.col(c) if c in df.columns else F.lit(None)).cast("bigint").alias("failures"),
            )
            for c in columns
        ]
        # Rows made from the one aggregated row; a union of its columns would scan the table once per column.
        parts.append(counts.select(F.inline(F.array(*rules))))
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(tables: TableLookup) -> DataFrame:
    """Every duplicated key value of the uniqueness rules, with its count."""
    parts = []
    for table, column in UNIQUE_RULES:
        df = unique_table(table, tables(table))
        dupes = Q.check_unique(df, [column])
        parts.append(
            dupes.select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                _text(column).alias("value"),
                F.col("occurrences").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def orphans(tables: TableLookup) -> DataFrame:
    """Child values with no parent under the relationship rules, with child row counts."""
    parts = []
    for child, column, parent, field in RELATIONSHIP_RULES:
        missing = Q.check_relationships(tables(child), column, tables(parent), field)
        parts.append(
            missing.select(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                F.col("_value").cast(T.StringType()).alias("value"),
                F.col("child_rows").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def status_violations(orders_fact: DataFrame) -> DataFrame:
    return Q.check_accepted_values(orders_fact, "status", ACCEPTED_STATUSES).select("order_id", "status")


def empty_orders(orders_fact: DataFrame) -> DataFrame:
    """Orders whose gross value and net revenue are both exactly zero."""
    return orders_fact.where(
        (F.col("gross_order_value") == 0) & (F.col("net_order_revenue") == 0)
    ).select("order_id", "gross_order_value", "net_order_revenue")


def negative_orders(orders_fact: DataFrame) -> DataFrame:
    return orders_fact.where(F.col("gross_order_value") < 0).select("order_id", "gross_order_value")


def negative_store_days(store_fact: DataFrame) -> DataFrame:
    return store_fact.where(F.col("net_revenue") < 0).select("store_id", "full_date", "net_revenue")


def revenue_identity(orders_fact: DataFrame) -> DataFrame:
    """Orders breaking gross = net + cancelled (NULL-safe), else having both parts non-zero."""
    gross, net, cancelled = (
        F.col("gross_order_value"), F.col("net_order_revenue"), F.col("cancelled_order_value")
    )
    identity = ~gross.eqNullSafe(net + cancelled)
    both = (net != 0) & (cancelled != 0)
    reason = F.when(identity, F.lit("identity")).when(both, F.lit("both_parts"))
    return orders_fact.select(
        "order_id", "gross_order_value", "net_order_revenue", "cancelled_order_value",
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


# The report -----------------------------------------------------------------------


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))


def _missing(spark: SparkSession) -> DataFrame:
    return spark.range(1).select(F.lit(None).cast("bigint").alias("failures"))


def _rule(table: str, column: str | None, check: str, failures: DataFrame) -> DataFrame:
    """A rule's row of the report from its one-row ``failures``."""
    return failures.select(
        F.lit(table).alias("table_name"),
        F.lit(column).cast(T.StringType()).alias("column_name"),
        F.lit(check).alias("check_name"),
        "failures",
    )


def quality_report(tables: TableLookup, only: Collection[str] | None = None) -> DataFrame:
    """One row per rule: table_name, column_name, check_name, failures, passed.

    ``only`` limits it to the rules of some tables, of which one must have a not-null rule.
    """
    counts = not_null_counts(tables, only)
    rules = [counts.select("table_name", "column_name", F.lit("not_null").alias("check_name"), "failures")]
    for table, column in rules_of(UNIQUE_RULES, only):
        df = unique_table(table, tables(table))
        if column in df.columns:
            failures = Q.check_unique(df, [column]).agg(
                F.coalesce(F.sum("occurrences"), F.lit(0)).cast("bigint").alias("failures")
            )
        else:
            failures = _missing(df.sparkSession)
        rules.append(_rule(table, column, "unique", failures))
    for child, column, parent, field in rules_of(RELATIONSHIP_RULES, only):
        c_df, p_df = tables(child), tables(parent)
        if column in c_df.columns and field in p_df.columns:
            failures = Q.check_relationships(c_df, column, p_df, field).agg(
                F.coalesce(F.sum("child_rows"), F.lit(0)).cast("bigint").alias("failures")
            )
        else:
            failures = _missing(c_df.sparkSession)
        rules.append(_rule(child, column, "relationships", failures))
    for table, column, values in rules_of(ACCEPTED_VALUES_RULES, only):
        df = tables(table)
        failures = (
            _count(Q.check_accepted_values(df, column, values)) if column in df.columns
            else _missing(df.sparkSession)
        )
        rules.append(_rule(table, column, "accepted_values", failures))
    table_tests: Mapping[str, Callable[[DataFrame], DataFrame]] = {
        "no_empty_orders": empty_orders,
        "order_revenue_non_negative": negative_orders,
        "non_negative_revenue": negative_store_days,
    }
    for table, name in rules_of(TABLE_TESTS, only):
        df = tables(table)
        try:
            failures = _count(table_tests[name](df))
        except AnalysisException:
            failures = _missing(df.sparkSession)
        rules.append(_rule(table, None, name, failures))
    report = reduce(DataFrame.unionByName, rules)
    return report.withColumn("passed", F.coalesce(F.col("failures") == 0, F.lit(False)))
