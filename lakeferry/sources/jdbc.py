"""Parallel reads of a source database table over JDBC."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession


def build_range_predicates(key: str, split_points: Sequence[int]) -> list[str]:
    """Build predicates that split a table after each split point and match every row exactly once.

    The outer ranges are unbounded, so rows added after the split points were chosen are also read.
    """
    split_points = sorted({int(point) for point in split_points})
    if not split_points:
        return ["1 = 1"]
    inner = [
        f"{key} > {low} AND {key} <= {high}" for low, high in pairwise(split_points)
    ]
    return [
        f"{key} <= {split_points[0]} OR {key} IS NULL",
        *inner,
        f"{key} > {split_points[-1]}",
    ]


def compute_equal_width_bounds(
    low: int | None, high: int | None, num_ranges: int
) -> list[int]:
    """Return split points that divide the keys from ``low`` to ``high`` into equal-width ranges."""
    if low is None or high is None:
        return []
    return [
        int(low) + (int(high) - int(low)) * i // num_ranges
        for i in range(1, num_ranges)
    ]


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str | None = None,
    *,
    connections: int = 80,
    split_points: Sequence[int] | None = None,
    predicates: Sequence[str] | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` with one connection per range of its integer ``key``.

    Ranges are of equal width unless ``split_points`` are given; for skewed keys, pass the
    ``last_key`` values from running :func:`lakeferry.operators.profile.split_key_ranges` on an
    earlier snapshot. A table without an integer key needs ``predicates`` that together match every
    row exactly once.
    """
    if (key is None) == (predicates is None):
        raise ValueError(f"{table} is split either by a key or by predicates")
    properties = {
        "preferTimestampNTZ": "true",
        "fetchsize": "10000",
        **(properties or {}),
    }
    if key and split_points is None:
        bounds_query = f"(SELECT min({key}) AS low_key, max({key}) AS high_key FROM {table}) key_bounds"
        split_points = compute_equal_width_bounds(
            *spark.read.jdbc(url, bounds_query, properties=properties).first(),
            connections,
        )
    partition_predicates = (
        build_range_predicates(key, split_points) if key else list(predicates)
    )
    return spark.read.jdbc(
        url, table, predicates=partition_predicates, properties=properties
    )
