"""Latest row per business key.

The winner is chosen with ``max`` over a struct whose leading fields are the
ranking columns and whose trailing fields are the payload. Spark compares
structs field by field with NULL lowest, so the struct maximum is exactly the
"greatest ranking value, NULL lowest, ties to the greater remaining row" rule.

Spark aggregates such structs by sorting. Rows are dealt out by key first, so they
are sorted once, in tasks as large as a shuffle partition. Combining them before the
shuffle as well would sort every input split whole, which for a large file takes
gigabytes in one task, and merges little: versions of a key mostly land in other files.
However many rows a key has, a task keeps only its winner besides the sort, which can spill.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motormart.operators.dealing import deal_out


def earliest_first(c: Column | str) -> Column:
    """Ranking term that prefers the earlier timestamp (negated epoch microseconds)."""
    col = F.col(c) if isinstance(c, str) else c
    return -F.unix_micros(col)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    rank_by: Sequence[Column],
    columns: Sequence[str],
    rows: int | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``rank_by`` values, NULL lowest,
    ties broken by the greater ``columns`` in order, NULL lowest.

    Returns ``keys`` followed by ``columns``. ``rows``, the number of rows in ``df`` if known,
    bounds what a task sorts.
    """
    rank_fields = [r.alias(f"_rank{i}") for i, r in enumerate(rank_by)]
    ranked = df.select(*keys, F.struct(*rank_fields, *[F.col(c) for c in columns]).alias("_row"))
    return deal_out(ranked, keys, rows).groupBy(*keys).agg(F.max("_row").alias("_winner")).select(
        *keys, *[F.col(f"_winner.{c}").alias(c) for c in columns]
    )
