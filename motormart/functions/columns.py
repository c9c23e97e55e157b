"""Shared column expressions: revenue split, safe ratios, keys and dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motormart.sources.schemas import TOTAL

# Statuses an order event may carry.
ACCEPTED_STATUSES = ("CREATED", "SHIPPED", "DELIVERED", "CANCELLED", "RETURNED")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_part(amount: Column | str, flag: Column | str) -> Column:
    """The amount when the cancellation flag is 0, else 0 (NULL or odd flags give 0).

    Revenue follows the flag, never the status: a returned order with flag 0 is net.
    """
    return F.when(_col(flag) == 0, _col(amount)).otherwise(F.lit(0))


def cancelled_part(amount: Column | str, flag: Column | str) -> Column:
    """The amount when the cancellation flag is 1, else 0."""
    return F.when(_col(flag) == 1, _col(amount)).otherwise(F.lit(0))


def is_cancelled(flag: Column | str) -> Column:
    """True for flag 1; NULL flags count as not cancelled."""
    return F.coalesce(_col(flag) == 1, F.lit(False))


def total(c: Column | str) -> Column:
    """Cast to the money type of every summed amount, decimal(28,2)."""
    return _col(c).cast(TOTAL)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    d = _col(denominator).cast(T.DoubleType())
    return F.when(d != 0, _col(numerator).cast(T.DoubleType()) / d)


def mean(c: Column | str) -> Column:
    """Mean of non-NULL values as a double, computed as sum / count so no rounding
    of an intermediate decimal average creeps in."""
    return ratio(F.sum(_col(c)), F.count(_col(c)))


def date_key(ts: Column | str) -> Column:
    """Calendar date of a timestamp as the text key ``yyyyMMdd``."""
    return F.date_format(F.to_date(_col(ts)), "yyyyMMdd")


def date_from_key(key: Column | str) -> Column:
    """``yyyyMMdd`` text back to a date; malformed keys are NULL."""
    k = _col(key)
    return F.when(k.rlike(r"^[0-9]{8}$"), F.try_to_date(k, "yyyyMMdd"))


def midnight(d: Column | str) -> Column:
    """A date as the timestamp of its midnight (UTC session)."""
    return _col(d).cast(T.TimestampType())


def month_start(d: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")


def version_key(key: Column | str, valid_from: Column | str) -> Column:
    """Lower-case hex md5 of the key, ``|`` and the validity start in epoch microseconds."""
    return F.md5(F.concat(_col(key), F.lit("|"), F.unix_micros(_col(valid_from)).cast("string")))


def ts_literal(value: dt.datetime | str) -> Column:
    """A timestamp parameter (UTC) as a literal column."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    # Text cast in the session zone, so the instant does not depend on the Python process zone.
    return F.lit(value).cast(T.TimestampType())


def date_literal(value: dt.date | str) -> Column:
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast(T.DateType())
