"""CDC envelope: the metadata columns that change data capture adds to every row image."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeferry.functions.columns import ColumnOrName, column
from lakeferry.functions.times import (
    epoch_millis,
    from_epoch_millis,
    start_of_day_millis,
)

EVENT_COLUMN = "sysevent"
CAPTURE_TIME_COLUMN = "record_timemillis"
DELETE = "DELETE"

# Default envelope values for rows read directly from the source table rather than through CDC.
ENVELOPE_DEFAULTS = {"hrowkey": "'0'", CAPTURE_TIME_COLUMN: "0L", EVENT_COLUMN: "'0'"}


def is_tombstone() -> Column:
    """Check whether the row is a delete event. The result is never null."""
    return F.col(EVENT_COLUMN).eqNullSafe(DELETE)


def is_live() -> Column:
    """Check whether the row is not a tombstone. Rows with a null event type count as live."""
    return ~is_tombstone()


def capture_time() -> Column:
    """Return the timestamp at which the change was captured."""
    return from_epoch_millis(CAPTURE_TIME_COLUMN)


def capture_lag(changed_at: ColumnOrName) -> Column:
    """Return the lag between a change and its capture, in milliseconds."""
    return F.col(CAPTURE_TIME_COLUMN) - epoch_millis(changed_at)


def captured_before(day: date) -> Column:
    """Check whether the change was captured before the start of ``day``."""
    return F.col(CAPTURE_TIME_COLUMN) < start_of_day_millis(day)


def version_number(row_version: ColumnOrName) -> Column:
    """Decode a binary row version as a big-endian integer."""
    return F.conv(F.hex(column(row_version)), 16, 10).cast("bigint")
