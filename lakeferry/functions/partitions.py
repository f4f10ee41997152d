"""Partition name helpers for listing, retaining and overwriting partitions."""

import re
from collections.abc import Collection
from datetime import date
from functools import reduce
from operator import ge, lt, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import ColumnOrName, column, fill_null
from lakeferry.functions.cursors import cursor_comparison_operands, is_time_column
from lakeferry.functions.times import start_of_day_millis

# Capped because every commit lists the table's partitions and jobs hold their names in memory.
MAX_PARTITIONS = 100_000


def partition_name(partition_col: ColumnOrName) -> Column:
    """Cast a partition value to its string name; null and the empty string both map to ``''``."""
    return fill_null(column(partition_col).cast("string"), "")


def in_partitions(partition_col: ColumnOrName, names: Collection[str]) -> Column:
    """Check whether the row belongs to one of the named partitions."""
    return partition_name(partition_col).isin(sorted(names))


def partition_names(df: DataFrame, partition_col: ColumnOrName) -> set[str]:
    """Return the distinct partition names in ``df``, collecting only one row per partition."""
    rows = (
        df.select(partition_name(partition_col))
        .distinct()
        .limit(MAX_PARTITIONS + 1)
        .collect()
    )
    check_partition_count(len(rows))
    return {name for (name,) in rows}


def filter_by_months(df: DataFrame, time_col: str, names: Collection[str]) -> DataFrame:
    """Filter ``df`` to the named months using ``time_col`` ranges that allow predicate pushdown.

    Returns ``df`` unfiltered if the column is not a date or timestamp, or if any name is neither
    ``yyyy-MM`` nor ``''``.
    """
    matches = [re.fullmatch(r"(\d{4})-(0[1-9]|1[0-2])", name) for name in names if name]
    if not is_time_column(df, time_col) or not all(
        match and 0 < int(match[1]) < 9999 for match in matches
    ):
        return df

    def month_start_operands(index: int) -> tuple[Column, Column]:
        return cursor_comparison_operands(
            df,
            time_col,
            1000 * start_of_day_millis(date(index // 12, index % 12 + 1, 1)),
        )

    month_indices = {12 * int(match[1]) + int(match[2]) - 1 for match in matches}
    starts = sorted(index for index in month_indices if index - 1 not in month_indices)
    ends = sorted(index for index in month_indices if index + 1 not in month_indices)
    predicates = (
        ge(*month_start_operands(start)) & lt(*month_start_operands(end + 1))
        for start, end in zip(starts, ends)
    )
    return df.filter(
        reduce(
            or_, predicates, column(time_col).isNull() if "" in names else F.lit(False)
        )
    )


def check_partition_count(count: int) -> None:
    """Raise ``ValueError`` if the partition count exceeds ``MAX_PARTITIONS``."""
    if count > MAX_PARTITIONS:
        raise ValueError(
            f"over {MAX_PARTITIONS} partitions: partition by a coarser column"
        )
