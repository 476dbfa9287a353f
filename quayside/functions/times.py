"""Helpers for UTC ``timestamp_ntz`` values, independent of the session and system time zones.

``timestamp_diff`` and ``date_trunc`` are avoided because they convert through the session time zone,
which shifts timestamps that fall in a daylight saving time gap.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod, trunc

_EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_sql(timestamp: datetime) -> str:
    """Format ``timestamp`` as a SQL literal."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def timestamp_lit(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a literal column. ``lit`` would interpret it in the system time zone."""
    return expr(timestamp_sql(timestamp))


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_lit(_EPOCH) + micros * expr("INTERVAL 1 MICROSECOND")


def epoch_micros(timestamp: Column) -> Column:
    """Convert ``timestamp`` to microseconds since the Unix epoch."""
    seconds = (timestamp - timestamp_lit(_EPOCH)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def start_of_month(timestamp: Column) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return trunc(timestamp.cast("date"), "month")


def start_of_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return _truncate_timestamp(timestamp, 3_600_000_000)


def start_of_second(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the second."""
    return _truncate_timestamp(timestamp, 1_000_000)


def _truncate_timestamp(timestamp: Column, interval_micros: int) -> Column:
    micros = epoch_micros(timestamp)
    return from_epoch_micros(micros - pmod(micros, lit(interval_micros)))
