"""Normalize cursor columns to integers so all sources share one cursor and high-water mark format.

Integers are used as is, and binary row versions are decoded as big-endian integers. Dates and
timestamps become epoch microseconds, preserving precision that the millisecond timestamps in
change messages lose.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from lakeferry.functions.columns import column, fill_null, get_column_type
from lakeferry.functions.envelope import version_number
from lakeferry.functions.times import epoch_micros, from_epoch_micros

_ROW_VERSION_BYTES = 8
_CHECKSUM_MODULUS = 2**24


def is_time_column(df: DataFrame, name: str) -> bool:
    """Check whether the column is a date or timestamp.

    Unlike a row version, the same time value can also be assigned to a row written later.
    """
    return isinstance(
        get_column_type(df, name), TimestampType | TimestampNTZType | DateType
    )


def cursor_number(df: DataFrame, name: str) -> Column:
    """Convert the column to integer cursor values, parsing strings as numbers or timestamps."""
    value = column(name)
    match get_column_type(df, name):
        case BinaryType():
            return version_number(value)
        case TimestampType():
            return F.unix_micros(value)
        case TimestampNTZType() | DateType():
            return epoch_micros(value.cast("timestamp_ntz"))
        case StringType():
            return F.coalesce(
                value.try_cast("bigint"), epoch_micros(value.cast("timestamp_ntz"))
            )
    return value.cast("bigint")


def cursor_comparison_operands(
    df: DataFrame, name: str, cursor: int
) -> tuple[Column, Column]:
    """Return the left and right operands for comparing the column with ``cursor``.

    Where possible, the cursor is converted to the column's type so that the predicate can be
    pushed down to the source.
    """
    match get_column_type(df, name):
        case BinaryType() if cursor >= 0:
            return column(name), F.lit(cursor.to_bytes(_ROW_VERSION_BYTES, "big"))
        case TimestampType():
            return column(name), F.timestamp_micros(F.lit(cursor))
        case TimestampNTZType() | DateType():
            return column(name), from_epoch_micros(F.lit(cursor))
        case NumericType():
            return column(name), F.lit(cursor)
    return cursor_number(df, name), F.lit(cursor)


def highest_cursor(df: DataFrame, name: str) -> int | None:
    """Return the column's maximum cursor value, or ``None`` if it has no non-null values."""
    return df.agg(F.max(cursor_number(df, name))).first()[0]


def checksum(row: Column, condition: Column) -> Column:
    """Build an aggregate checksum for detecting changes in the rows that match ``condition``."""
    return fill_null(
        F.sum(F.when(condition, F.pmod(F.xxhash64(row), _CHECKSUM_MODULUS) + 1)), 0
    )
