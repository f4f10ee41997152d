"""Conversions between timezone-naive timestamps, epoch values and calendar periods.

Epoch values are interpreted as UTC. Conversions use interval arithmetic on ``timestamp_ntz``
because Spark's ``unix_millis`` and ``date_trunc`` would apply the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeferry.functions.columns import ColumnOrName, column

HOUR_MILLIS = 3_600_000
DAY_MILLIS = 24 * HOUR_MILLIS

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def floor_multiple(value: ColumnOrName, step: int | Column) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return column(value) - F.pmod(column(value), F.lit(step))


def floor_divide(value: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", floor_multiple(value, divisor), F.lit(divisor))


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return F.call_function(
        "div", column(timestamp) - F.expr(_EPOCH), F.expr(_MICROSECOND)
    )


def epoch_millis(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    return floor_divide(epoch_micros(timestamp), 1000)


def truncated_millis_sql(timestamp: str) -> str:
    """Return SQL for a numeric sort key of ``timestamp`` truncated to milliseconds."""
    return f"({timestamp} - TIMESTAMP_NTZ '0001-01-01 00:00:00') div INTERVAL '0.001' SECOND"


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp or timestamp string to epoch seconds, rounding down."""
    return floor_divide(
        epoch_micros(column(timestamp).try_cast("timestamp_ntz")), 1_000_000
    )


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * column(micros)


def from_epoch_millis(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a ``timestamp_ntz``."""
    return from_epoch_micros(column(millis) * 1000)


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timezone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return from_epoch_micros(F.unix_micros(column(timestamp)))


def utc_now() -> Column:
    """Return the current query's start time as a ``timestamp_ntz`` in UTC."""
    return to_utc_ntz(F.current_timestamp())


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return from_epoch_micros(
        floor_multiple(epoch_micros(timestamp), HOUR_MILLIS * 1000)
    )


def day_of(timestamp: ColumnOrName) -> Column:
    """Extract the date from a timestamp or timestamp string."""
    return column(timestamp).cast("date")


def month_of(timestamp: ColumnOrName) -> Column:
    """Extract the month from a timestamp or timestamp string as ``yyyy-MM``."""
    return F.substring(column(timestamp).cast("string"), 1, 7)


def start_of_day_millis(day: date) -> int:
    """Return the start of ``day`` in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MILLIS
