"""Deduplicate rows by key, keeping the latest version.

Both operators reduce within each input task before the shuffle, so even a heavily skewed key
reaches its reducer as one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.columns import ColumnOrName, column, quoted


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key; nulls rank lowest.

    Spark plans the filter on the row number as a partial group limit before the shuffle.
    """
    window = Window.partitionBy(*map(quoted, key)).orderBy(
        *(column(col).desc_nulls_last() for col in order_by)
    )
    numbered_df = df.withColumn("_place", F.row_number().over(window))
    return numbered_df.filter("_place = 1").drop("_place")


def get_latest_with_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Like :func:`get_latest_per_key`, but append named aggregates over all rows of each key.

    The remaining columns break ties in ``order_by``, so they must be sortable.
    """
    order_names = [col for col in order_by if isinstance(col, str)]
    order_cols = [
        column(col) if isinstance(col, str) else col.alias(f"_rank_{index}")
        for index, col in enumerate(order_by)
    ]
    other_cols = [
        quoted(name) for name in df.columns if name not in (*key, *order_names)
    ]
    grouped_df = df.groupBy(*map(quoted, key)).agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("_latest"),
        *(agg.alias(name) for name, agg in aggregates.items()),
    )
    select_exprs = [
        quoted(name) if name in key else f"_latest.{quoted(name)}"
        for name in df.columns
    ]
    return grouped_df.selectExpr(*select_exprs, *aggregates)
