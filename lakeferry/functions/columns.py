"""Helpers for referencing, comparing and matching columns."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Convert a literal column name to a ``Column``; return expressions unchanged."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def struct_of(names: Iterable[str]) -> Column:
    """Build a struct from the named columns."""
    return F.expr(f"struct({', '.join(map(quoted, names))})")


def sort_key(cols: Iterable[ColumnOrName]) -> Column:
    """Build a composite sort key from ``cols`` in order, with nulls sorting first."""
    return F.struct(*(column(col).alias(f"_{index}") for index, col in enumerate(cols)))


def key_hash(key_schema: StructType) -> Column:
    """Hash the key columns, casting to ``key_schema`` so hashes match on both sides of a join."""
    return F.xxhash64(
        *(column(field.name).try_cast(field.dataType) for field in key_schema)
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND; the result is true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def map_code(code: ColumnOrName, mapping: Mapping, default: object) -> Column:
    """Map ``code`` to its value or column in ``mapping``, falling back to ``default``."""
    code = column(code)
    (first_code, first_value), *remaining = mapping.items()
    case_expr = F.when(code == first_code, first_value)
    for other_code, value in remaining:
        case_expr = case_expr.when(code == other_code, value)
    return case_expr.otherwise(default)


def fill_null(value: ColumnOrName, default: object) -> Column:
    """Replace nulls in ``value`` with the literal ``default``."""
    return F.coalesce(column(value), F.lit(default))


def bucket_index(value: Column, boundaries: Column, max_boundaries: int) -> Column:
    """Count the elements below ``value`` in the sorted array ``boundaries`` by binary search."""

    def advance(acc: Column, step: Column) -> Column:
        return F.when(
            F.try_element_at(boundaries, acc + step) < value, acc + step
        ).otherwise(acc)

    steps = [1 << bit for bit in reversed(range(max(max_boundaries, 1).bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


def get_column_type(df: DataFrame, name: str) -> DataType:
    """Return the data type of the named column (case-insensitive)."""
    return df.select(quoted(name)).schema[0].dataType


def has_column(df: DataFrame, name: str) -> bool:
    """Check whether ``df`` has the named column (case-insensitive)."""
    return name.lower() in map(str.lower, df.columns)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if ``df`` is missing any of the named columns (case-insensitive)."""
    missing = [name for name in names if not has_column(df, name)]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
