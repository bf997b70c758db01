"""Arithmetic on ``TIMESTAMP_NTZ`` columns. Results are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, dayofmonth, expr, floor, when

# Units of time, in microseconds.
SECOND = 1_000_000
HOUR = 3_600 * SECOND
DAY = 24 * HOUR

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. ``lit`` would interpret the value in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``.

    ``timestampdiff`` would convert through the session time zone and shift results around DST transitions.
    """
    start, end = (F.col(col) if isinstance(col, str) else col for col in (start, end))
    return call_function("div", end - start, expr("INTERVAL '0.000001' SECOND"))


def elapsed_whole(unit: int, start: Column | str, end: Column | str) -> Column:
    """Return the floored number of units from ``start`` to ``end``, e.g. -1 hour counts as -1 day."""
    return floor(elapsed_micros(start, end) / unit)


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return elapsed_micros(start, end) / HOUR


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch, preserving sort order."""
    return elapsed_micros(timestamp_ntz_literal(datetime(1970, 1, 1)), timestamp)


def parse_time(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` string, returning null for other formats and invalid timestamps."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def month_key(timestamp: Column | str) -> Column:
    """Return the month as a yyyymm integer."""
    return F.year(timestamp) * 100 + F.month(timestamp)


def in_month(timestamp: Column, key: int) -> Column:
    """Check whether ``timestamp`` is in month ``key`` (yyyymm), using a range to allow Parquet predicate pushdown."""
    year, month = divmod(key, 100)
    start = datetime(year, month, 1)
    end = datetime(year + month // 12, month % 12 + 1, 1)
    return (timestamp >= timestamp_ntz_literal(start)) & (
        timestamp < timestamp_ntz_literal(end)
    )


def date_key(timestamp: Column | str) -> Column:
    """Return the date as a yyyymmdd integer."""
    return month_key(timestamp) * 100 + dayofmonth(timestamp)
