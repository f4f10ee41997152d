"""String expressions for normalizing join keys and formatting rows as delimited text."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DecimalType, StructField

from lakeferry.functions.columns import ColumnOrName, column, fill_null


def normalize_name(name: ColumnOrName) -> Column:
    """Trim and uppercase a manually entered name for use as a join key."""
    return F.upper(F.trim(column(name)))


def format_as_string(field: StructField) -> Column:
    """Format a column as a string: decimals without scientific notation, binary values as hex."""
    value = column(field.name)
    if isinstance(field.dataType, DecimalType):
        text = value.cast("string")
        fixed_point = F.format_string(f"%.{field.dataType.scale}f", value)
        return F.when(text.contains("E"), fixed_point).otherwise(text)
    if isinstance(field.dataType, BinaryType):
        return F.hex(value)
    return value.cast("string")


def delimited_line(fields: Iterable[StructField], separator: str) -> Column:
    """Concatenate the fields with ``separator``, unquoted, writing nulls as the string ``null``."""
    return F.concat_ws(
        separator, *(fill_null(format_as_string(field), "null") for field in fields)
    )
