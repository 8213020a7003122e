"""Time keys and display formats used by the dashboard tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_KEY_FORMAT = "yyyyMMdd-HH:mm:ss"


def second_key(ts: Column, lag_ms: int = 0) -> Column:
    """Sortable per-second key ``yyyyMMdd-HH:mm:ss`` of ``ts`` minus a lag."""
    if lag_ms:
        ts = F.timestamp_micros(F.unix_micros(ts) - F.lit(lag_ms * 1000))
    return F.date_format(F.date_trunc("second", ts), SECOND_KEY_FORMAT)


def money_text(amount: Column) -> Column:
    """Thousands separators and two decimals; a negative gives
    ``invalid value``.  The amount is rounded before formatting because
    ``format_number`` rounds half-even."""
    return F.when(amount >= 0, F.format_number(F.round(amount.cast("decimal(38,2)"), 2), 2)) \
        .when(amount < 0, F.lit("invalid value"))


def chart_value(amount: Column) -> Column:
    """Amount in units of ten thousand, rounded half away from zero to two
    decimals."""
    return F.round(amount.cast("decimal(20,0)") / F.lit(10000), 2).cast("decimal(22,2)")


def stamp_text(ts: Column) -> Column:
    """Message stamp ``yyyy.MM.dd_HH:mm:ss.`` plus the milliseconds of ``ts``
    left-padded to nine digits (a zero-padded millisecond count, not a
    fraction of a second)."""
    millis = F.floor((F.unix_micros(ts) % F.lit(1_000_000)) / F.lit(1000)).cast("string")
    return F.concat(F.date_format(ts, "yyyy.MM.dd_HH:mm:ss."), F.lpad(millis, 9, "0"))
