"""Bronze to Silver: clean and type landed rows, then keep the latest version per key.

Cleaning (every source): trim all text and turn empty text into NULL. Then:

* orders: ``status`` upper-cased, ``sla_status`` lower-cased (off-list values
  stay); ``order_date`` and ``processed_at`` parse as ``yyyy-MM-dd HH:mm:ss`` or
  ``yyyy-MM-dd``; ``delivery_days`` and ``cancelled_flag`` as signed integers.
* order lines: ``quantity`` a signed integer, ``unit_price`` a signed decimal
  with at most two places (``N/A``, ``TBC`` or a currency sign become NULL).
* customers: ``email`` lower-cased; names, city and region keep their case and
  exact code points; ``processed_at`` as for orders.
* products: ``margin`` a plain fraction with at most four places, so a
  percentage such as ``23.5%`` is NULL; ``processed_at`` as for orders.
* stores: ``opened_date`` as ``yyyy-MM-dd``.
* employees: ``salary`` as ``unit_price``, ``effective_from`` and ``effective_to`` as
  ``yyyy-MM-dd``, ``is_current`` as true or false.

Latest wins per key. Sources with a source timestamp (orders, customers,
products) keep the greatest ``processed_at`` (NULL lowest), ties to the earlier
landing, then to the greater remaining row. Lines, stores and employees carry no source
timestamp, so the latest landing wins, ties to the greater row. An employee has a row for
each assignment, known by its first day; a missing day counts as a value. Because the rule
is a total order, applying it to all rows at once equals applying it file by
file in any batching, which is what the streaming upsert relies on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motormart.functions import cleaning as C
from motormart.functions.columns import ts_literal
from motormart.operators.dealing import make_room
from motormart.operators.dedupe import earliest_first, latest_per_key
from motormart.sources.schemas import SILVER_KEYS, SILVER_SCHEMAS


def _cleaners(source: str) -> dict[str, Column]:
    if source == "orders":
        return {
            "order_id": C.clean_text("order_id"),
            "customer_id": C.clean_text("customer_id"),
            "store_id": C.clean_text("store_id"),
            "order_date": C.parse_timestamp("order_date"),
            "status": C.upper_text("status"),
            "region": C.clean_text("region"),
            "delivery_days": C.parse_integer("delivery_days"),
            "sla_status": C.lower_text("sla_status"),
            "cancelled_flag": C.parse_integer("cancelled_flag"),
            "processed_at": C.parse_timestamp("processed_at"),
        }
    if source == "order_items":
        return {
            "order_item_id": C.clean_text("order_item_id"),
            "order_id": C.clean_text("order_id"),
            "product_id": C.clean_text("product_id"),
            "quantity": C.parse_integer("quantity"),
            "unit_price": C.parse_decimal("unit_price", 12, 2),
        }
    if source == "customers":
        return {
            "customer_id": C.clean_text("customer_id"),
            "first_name": C.clean_text("first_name"),
            "last_name": C.clean_text("last_name"),
            "email": C.lower_text("email"),
            "city": C.clean_text("city"),
            "derived_region": C.clean_text("derived_region"),
            "processed_at": C.parse_timestamp("processed_at"),
        }
    if source == "products":
        return {
            "product_id": C.clean_text("product_id"),
            "product_name": C.clean_text("product_name"),
            "brand": C.clean_text("brand"),
            "category": C.clean_text("category"),
            "margin": C.parse_decimal("margin", 5, 4),
            "seasonality": C.clean_text("seasonality"),
            "processed_at": C.parse_timestamp("processed_at"),
        }
    if source == "stores":
        return {
            "store_id": C.clean_text("store_id"),
            "store_name": C.clean_text("store_name"),
            "region": C.clean_text("region"),
            "country": C.clean_text("country"),
            "opened_date": C.parse_date("opened_date"),
        }
    if source == "employees":
        return {
            "employee_id": C.clean_text("employee_id"),
            "store_id": C.clean_text("store_id"),
            "role": C.clean_text("role"),
            "salary": C.parse_decimal("salary", 12, 2),
            "effective_from": C.parse_date("effective_from"),
            "effective_to": C.parse_date("effective_to"),
            "is_current": C.parse_boolean("is_current"),
        }
    raise ValueError(f"unknown source {source!r}")


# Text columns that the cleaning parses, per source, for the cast-failure report.
PARSED_COLUMNS: dict[str, tuple[str, ...]] = {
    "orders": ("order_date", "processed_at", "delivery_days", "cancelled_flag"),
    "order_items": ("quantity", "unit_price"),
    "customers": ("processed_at",),
    "products": ("margin", "processed_at"),
    "stores": ("opened_date",),
}

HAS_SOURCE_TIMESTAMP = {"orders", "customers", "products"}


def parsed(source: str, column: str) -> Column:
    """The cleaning rule of one column, as an expression over the landed text."""
    return _cleaners(source)[column]


def clean(bronze: DataFrame, source: str) -> DataFrame:
    """Typed Silver columns plus ``file_name`` and ``landed_at`` of each landed row."""
    rules = _cleaners(source)
    return bronze.select(
        *[rule.alias(name) for name, rule in rules.items()],
        F.col("file_name"),
        F.col("landed_at").cast("timestamp").alias("landed_at"),
    )


def ranking(source: str) -> list[Column]:
    """Leading terms of the latest-wins order of a source."""
    if source in HAS_SOURCE_TIMESTAMP:
        return [F.col("processed_at"), earliest_first("landed_at")]
    return [F.col("landed_at")]


def value_columns(source: str) -> list[str]:
    """Silver columns other than the key, in output order."""
    return [c for c in SILVER_SCHEMAS[source].fieldNames() if c not in SILVER_KEYS[source]]


def tie_columns(source: str) -> list[str]:
    """Remaining columns that break ties, in output order."""
    return [c for c in value_columns(source) if c != "processed_at"]


def latest(cleaned: DataFrame, source: str, keep: tuple[str, ...] = (), rows: int | None = None) -> DataFrame:
    """Latest-wins rows of cleaned input, one per key, in Silver column order.

    Ranking columns that are also output columns (``processed_at``) are carried
    in the ranking prefix, so the payload only holds the tie-break columns.
    ``keep`` names further input columns (such as ``landed_at``) to carry after
    the Silver columns; they come last in the payload, so they never decide a tie.
    ``rows`` is the number of input rows, if known.
    """
    rank = ranking(source)
    ties = tie_columns(source)
    payload = [*ties, "processed_at"] if source in HAS_SOURCE_TIMESTAMP else ties
    winner = latest_per_key(cleaned, SILVER_KEYS[source], rank, [*payload, *keep], rows)
    return winner.select(*SILVER_SCHEMAS[source].fieldNames(), *keep)


def silver(bronze: DataFrame, source: str) -> DataFrame:
    """Silver table of a source from its landed rows: clean, then latest per key.

    Facts and tests group and join about as many rows later, so the session makes room for them.
    """
    rows = bronze.count()
    make_room(bronze.sparkSession, rows)
    return latest(clean(bronze, source), source, rows=rows)


def silver_since(stored: DataFrame, bronze: DataFrame, source: str, instant: str) -> DataFrame:
    """Silver table of a source from the one ``stored`` as of ``instant`` and the rows landed from then on.

    A stored row has won over all that landed before ``instant``, so it stands for them: it
    ranks as if it had landed just before.
    """
    just_before = ts_literal(instant) - F.expr("INTERVAL 1 MICROSECOND")
    rows = stored.count() + bronze.count()
    make_room(bronze.sparkSession, rows)
    versions = stored.withColumn("landed_at", just_before).unionByName(clean(bronze, source).drop("file_name"))
    return latest(versions, source, rows=rows)
