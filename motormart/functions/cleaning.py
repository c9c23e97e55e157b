"""Column rules that turn landed text into typed Silver values.

Every rule trims, turns empty text into NULL, and parses strictly: anything that
does not match the declared format becomes NULL instead of failing the batch.
All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted text formats of the extracts.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"

# An optionally signed run of ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim surrounding spaces; empty text becomes NULL. Case is kept."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def parse_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` (midnight), read in the session zone (UTC)."""
    t = clean_text(c)
    return F.coalesce(
        F.try_to_timestamp(t, F.lit(TIMESTAMP_FORMAT)),
        F.try_to_timestamp(t, F.lit(DATE_FORMAT)),
    ).cast(T.TimestampType())


def parse_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` only; anything else is NULL."""
    return F.try_to_date(clean_text(c), DATE_FORMAT)


def parse_integer(c: Column | str) -> Column:
    """Optionally signed integer text; out-of-range or other text is NULL."""
    t = clean_text(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(T.IntegerType()))


def parse_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Optionally signed plain decimal with at most ``scale`` places.

    Percentages, currency signs, words and values too large for the type
    become NULL.
    """
    t = clean_text(c)
    pattern = rf"^[+-]?[0-9]+(\.[0-9]{{1,{scale}}})?$"
    return F.when(t.rlike(pattern), t.try_cast(T.DecimalType(precision, scale)))


def parse_boolean(c: Column | str) -> Column:
    """``true`` or ``false`` in any case; anything else is NULL."""
    t = lower_text(c)
    return F.when(t.isin("true", "false"), t == "true")


def upper_text(c: Column | str) -> Column:
    return F.upper(clean_text(c))


def lower_text(c: Column | str) -> Column:
    return F.lower(clean_text(c))
