"""Paginate a table by an increasing cursor column: a row version, log number or timestamp."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.columns import column, bucket_index
from lakeferry.functions.cursors import cursor_comparison_operands, highest_cursor
from lakeferry.functions.times import floor_divide
from lakeferry.operators.joins import lookup_join
from lakeferry.operators.sliced_window import SlicedWindow, previous_row, row_number
from lakeferry.workspace import checkpoint_eagerly

MAX_PAGES = 1_000_000


def rows_after(
    df: DataFrame, cursor_column: str, cursor: int | None, *, inclusive: bool = False
) -> DataFrame:
    """Return rows after ``cursor``, or also at it if ``inclusive``; ``None`` means no bound."""
    if cursor is None:
        return df.filter(column(cursor_column).isNotNull())
    value, bound = cursor_comparison_operands(df, cursor_column, cursor)
    return df.filter(value >= bound if inclusive else value > bound)


def filter_up_to_cursor(
    df: DataFrame, cursor_column: str, cursor: int | None
) -> DataFrame:
    """Return the rows at or before ``cursor``."""
    if cursor is None:
        return df.limit(0)
    value, bound = cursor_comparison_operands(df, cursor_column, cursor)
    return df.filter(value <= bound)


def get_next_page(
    df: DataFrame, cursor_column: str, cursor: int | None, page_size: int
) -> DataFrame:
    """Return the distinct rows for the next ``page_size`` values after ``cursor``, in order.

    The page boundary is computed from the cursor column alone; full rows are read only for the
    page's range.
    """
    _check_page_size(page_size)
    remaining_df = rows_after(df, cursor_column, cursor)
    values_df = (
        remaining_df.select(cursor_column)
        .distinct()
        .orderBy(cursor_column)
        .limit(page_size)
    )
    end_cursor = highest_cursor(values_df, cursor_column)
    return (
        filter_up_to_cursor(remaining_df, cursor_column, end_cursor)
        .distinct()
        .orderBy(cursor_column)
    )


def add_page_columns(
    df: DataFrame, cursor_column: str, page_size: int, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``row_no``, and the ``last_row_no`` and ``last_value`` of each row's page.

    ``row_no`` is numbered separately for each group of the ``within`` columns, which must be
    non-null and low-cardinality. ``last_row_no`` counts across all rows.

    Rows with the same integer cursor value stay on one page, since a cursor cannot separate them.
    Page boundaries are computed from that column alone, and full rows are shuffled once. Only a
    page's last value can be skewed; its rows are numbered in one slice per input partition. ``df``
    must therefore be partitioned identically on every evaluation, as a checkpoint is.
    """
    boundaries = _get_page_boundaries(df, cursor_column, page_size)
    splits = F.from_json(F.lit(json.dumps(boundaries)), "array<bigint>")
    value = column(cursor_column)
    sliced_df = df.withColumn(
        "_page", bucket_index(value, splits, len(boundaries))
    ).withColumn(
        "_slice",
        F.when(value == F.get(splits, "_page"), F.spark_partition_id()).otherwise(-1),
    )
    slice_key = ["_page", "_slice", *within]
    sizes_df = sliced_df.groupBy(slice_key).agg(
        F.count("*").alias("n"), F.max(value).alias("top")
    )
    slice_window = Window.partitionBy(*within).orderBy("_page", "_slice")
    page_window = Window.orderBy("_page")
    offsets_df = sizes_df.select(
        *slice_key,
        (F.sum("n").over(slice_window) - F.col("n")).alias("_before"),
        F.sum("n").over(page_window).alias("last_row_no"),
        F.max("top").over(page_window).alias("last_value"),
    )
    # With no page boundaries there is only one slice.
    offsets_df, is_small = (
        (checkpoint_eagerly(offsets_df), None) if boundaries else (offsets_df, True)
    )
    slice_row_no = F.row_number().over(Window.partitionBy(slice_key).orderBy(value))
    return (
        lookup_join(sliced_df, offsets_df, slice_key, "inner", small=is_small)
        # Keep each slice in one task so that it is written as one file.
        .repartition("_page", "_slice")
        .withColumn("row_no", F.col("_before") + slice_row_no)
        .drop("_page", "_slice", "_before")
    )


def page_bounds(
    df: DataFrame,
    cursor_column: str,
    time_column: str,
    cursor: int | None,
    page_size: int,
) -> DataFrame:
    """Return the cursor range, size and time span per page of distinct values after ``cursor``."""
    _check_page_size(page_size)
    remaining_df = rows_after(df, cursor_column, cursor)
    values_df = remaining_df.groupBy(cursor_column).agg(
        F.min(time_column).alias("first_time"), F.max(time_column).alias("last_time")
    )
    numbered_df = SlicedWindow(remaining_df, [], [cursor_column]).with_columns(
        values_df, place=row_number(), before=previous_row(cursor_column)
    )
    previous_value = F.coalesce(F.col("before")[cursor_column], F.lit(cursor))
    return numbered_df.groupBy(_page_number("place", page_size).alias("page_no")).agg(
        F.min_by(previous_value, "place").alias("after_offset"),
        F.min(cursor_column).alias("first_offset"),
        F.max(cursor_column).alias("last_offset"),
        F.count("*").alias("row_count"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )


def _get_page_boundaries(
    df: DataFrame, cursor_column: str, page_size: int
) -> list[int]:
    """Return the distinct cursor values of every ``page_size``-th row, in order."""
    _check_page_size(page_size)
    row_count = df.count()
    if row_count > MAX_PAGES * page_size:
        raise ValueError(
            f"{row_count} rows make over {MAX_PAGES} pages: choose a larger page size"
        )
    if row_count <= page_size:
        return []
    values_df = df.select(
        column(cursor_column).alias("value"), F.spark_partition_id().alias("task")
    )
    numbered_df = SlicedWindow(values_df, [], values_df.columns).with_columns(
        values_df, place=row_number()
    )
    boundaries_df = numbered_df.filter(F.col("place") % page_size == 0).select("value")
    return sorted({value for (value,) in boundaries_df.collect()})


def _page_number(row_no_column: str, page_size: int) -> Column:
    return floor_divide(F.col(row_no_column) - 1, page_size) + 1


def _check_page_size(page_size: int) -> None:
    if page_size < 1:
        raise ValueError(f"a page holds at least one row, not {page_size}")
