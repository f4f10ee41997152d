"""Table previews: key lookups, samples, and rows formatted as delimited lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.text import delimited_line


def filter_by_key(df: DataFrame, key: str, values: object) -> DataFrame:
    """Return the rows matching one or more key values, across all partitions."""
    key_values = list(values) if isinstance(values, list | tuple | set) else [values]
    return df.filter(F.col(key).isin(key_values))


def format_as_lines(df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``keep_cols`` and a tab-delimited ``line`` of all columns."""
    return df.select(*keep_cols, delimited_line(df.schema, "\t").alias("line"))


def format_columns_as_lines(
    df: DataFrame, positions: Sequence[int], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``keep_cols`` and a comma-delimited ``line`` of the columns at ``positions``."""
    check_positions(df, positions)
    fields = [df.schema[position - 1] for position in positions]
    return df.select(*keep_cols, delimited_line(fields, ",").alias("line"))


def check_positions(df: DataFrame, positions: Sequence[int]) -> None:
    """Raise ``ValueError`` if the 1-based column ``positions`` are empty or out of range."""
    num_cols = len(df.columns)
    if not positions or not all(1 <= position <= num_cols for position in positions):
        raise ValueError(
            f"positions must lie between 1 and {num_cols}, got {list(positions)}"
        )


def first_rows(df: DataFrame, count: int, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``count`` arbitrary rows as lines, scanning only as much of the table as needed."""
    return format_as_lines(df.limit(count), keep_cols)


def sample_by_percent(
    df: DataFrame, percent: float, seed: int, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Sample each row with probability ``percent / 100`` and return the sample as lines."""
    if not 0 <= percent <= 100:
        raise ValueError(f"a percentage lies between 0 and 100, got {percent}")
    return format_as_lines(df.sample(fraction=percent / 100, seed=seed), keep_cols)


def sample_by_count(
    df: DataFrame, count: int, seed: int, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return a uniform sample of exactly ``count`` rows as lines, using a per-task top-N."""
    sampled_df = df.withColumn("_draw", F.rand(seed)).orderBy("_draw").limit(count)
    return format_as_lines(sampled_df.drop("_draw"), keep_cols)
