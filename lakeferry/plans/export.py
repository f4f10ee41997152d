"""Export SQL query results as delimited lines, staged in a scratch table that can be reread."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeferry.operators.preview import (
    format_as_lines,
    check_positions,
    format_columns_as_lines,
)
from lakeferry.sources.sql import run_query, save_scratch_table


def export_query(
    spark: SparkSession, query: str, keep: Sequence[str] = (), **tables: DataFrame
) -> DataFrame:
    """Store the result of ``query`` and return it as tab-separated lines."""
    staged_df = spark.table(save_scratch_table(run_query(spark, query, **tables)))
    return format_as_lines(staged_df, keep)


def export_columns(
    spark: SparkSession,
    query: str,
    positions: Sequence[int],
    keep: Sequence[str] = (),
    **tables: DataFrame,
) -> DataFrame:
    """Store the result of ``query`` and return the columns at ``positions``, comma-separated.

    Out-of-range positions are rejected before anything is written.
    """
    result_df = run_query(spark, query, **tables)
    check_positions(result_df, positions)
    return format_columns_as_lines(
        spark.table(save_scratch_table(result_df)), positions, keep
    )
