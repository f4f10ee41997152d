"""Profile a table to help choose its key, ordering and partition columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from lakeferry.functions.columns import (
    ColumnOrName,
    all_of,
    column,
    fill_null,
    quoted,
    bucket_index,
)
from lakeferry.functions.cursors import cursor_number
from lakeferry.functions.envelope import capture_lag, capture_time
from lakeferry.functions.times import HOUR_MILLIS, day_of
from lakeferry.operators.report import build_aggregate_report

# 2^14 registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate the non-null values of any type into a mergeable HyperLogLog sketch."""
    value = column(value)
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count, max string length and distinct estimate."""
    metrics = {}
    for field in df.schema:
        value = column(field.name)
        is_string = isinstance(field.dataType, StringType)
        metrics[field.name] = {
            "row_count": F.count("*"),
            "null_count": F.count("*") - F.count(value),
            "max_length": (
                F.max(F.length(value)) if is_string else F.lit(None).cast("int")
            ),
            "distinct_estimate": F.hll_sketch_estimate(distinct_sketch(value)),
        }
    return build_aggregate_report(df, "column_name", metrics)


def check_column_roles(
    df: DataFrame, key: Sequence[str], ordering: str, partition: str
) -> DataFrame:
    """Return a one-row summary of how well the key, ordering and partition columns suit ``df``.

    ``ambiguous_versions`` counts (key, ordering) pairs shared by differing rows, which need a
    tiebreaker. ``moving_keys`` counts keys that span partitions, for which it matters whether a
    merge moves rows between partitions.
    """

    def has_multiple_values(fingerprint: Column) -> Column:
        return F.min(fingerprint) != F.max(fingerprint)

    partition_hash = _hash_columns([partition])
    versions_df = df.groupBy(*key, column(ordering).alias("_version")).agg(
        F.count("*").alias("_rows"),
        has_multiple_values(_hash_columns(df.columns)).alias("_ambiguous"),
        has_multiple_values(partition_hash).alias("_moves"),
        F.min(partition_hash).alias("_home"),
    )
    key_stats_df = versions_df.groupBy(*key).agg(
        F.sum("_rows").alias("_rows"),
        F.sum(F.when(F.isnull("_version"), F.col("_rows"))).alias("_unordered"),
        F.count_if("_ambiguous").alias("_ambiguous"),
        (F.max("_moves") | has_multiple_values(F.col("_home"))).alias("_moves"),
    )
    has_null_key = ~all_of(column(name).isNotNull() for name in key)
    aggregates = {
        "row_count": F.sum("_rows"),
        "key_count": F.count("*"),
        "null_key_rows": F.sum(F.when(has_null_key, F.col("_rows"))),
        "null_ordering_rows": F.sum("_unordered"),
        "ambiguous_versions": F.sum("_ambiguous"),
        "moving_keys": F.count_if("_moves"),
        "largest_key_rows": F.max("_rows"),
    }
    return key_stats_df.agg(
        *(fill_null(agg, 0).alias(name) for name, agg in aggregates.items())
    )


def _hash_columns(names: Sequence[str]) -> Column:
    """Hash the named columns with their null flags, so the position of nulls affects the hash."""
    hash_args = (f"{quoted(name)}, isnull({quoted(name)})" for name in names)
    return F.expr(f"xxhash64({', '.join(hash_args)})")


def find_frequent_values(
    df: DataFrame, keys: Mapping[str, Column], min_support: float
) -> DataFrame:
    """Return each named key's non-null values with a relative frequency of ``min_support`` or more.

    The first pass keeps ``2 / min_support`` candidates per key, which bounds the broadcast size,
    and the second counts only those. Other values are never shuffled.
    """
    values_df = df.select(
        *(key.cast("string").alias(name) for name, key in keys.items())
    )
    candidates_df = (
        values_df.freqItems(list(keys), min_support / 2)
        .toDF(*keys)
        .unpivot([], list(keys), "key_kind", "items")
        .select("key_kind", F.explode("items").alias("value"))
        .withColumn("key_value", F.col("value"))
    )
    counts_df = (
        values_df.unpivot([], list(keys), "key_kind", "value")
        .join(F.broadcast(candidates_df), ["key_kind", "value"], "left")
        .groupBy("key_kind", "key_value")
        .agg(F.count("*").alias("row_count"))
        .withColumn("all_rows", F.sum("row_count").over(Window.partitionBy("key_kind")))
    )
    is_frequent = F.col("key_value").isNotNull() & (
        F.col("row_count") / F.col("all_rows") >= min_support
    )
    return counts_df.filter(is_frequent).drop("all_rows")


def approx_quantiles(value: ColumnOrName, probabilities: list[float]) -> Column:
    """Aggregate into an array of approximate quantiles, each an actual value from the data."""
    return F.percentile_approx(column(value), probabilities, _QUANTILE_ACCURACY)


def profile_capture_lag(
    changes_df: DataFrame, time_column: str, log_number_column: str
) -> DataFrame:
    """Summarize each capture day: distinct changes, those over an hour late and lag percentiles."""
    percentiles = approx_quantiles("lag", [0.5, 0.95, 0.99])
    day = day_of(capture_time()).alias("capture_day")
    return (
        changes_df.select(log_number_column, day, capture_lag(time_column).alias("lag"))
        .distinct()
        .groupBy("capture_day")
        .agg(
            F.count("*").alias("changes"),
            F.count_if(F.col("lag") > HOUR_MILLIS).alias("over_one_hour"),
            F.max("lag").alias("max_ms"),
            *(
                percentiles[i].alias(name)
                for i, name in enumerate(["p50_ms", "p95_ms", "p99_ms"])
            ),
        )
    )


def split_key_ranges(df: DataFrame, key: str, num_ranges: int) -> DataFrame:
    """Split a numeric key into at most ``num_ranges`` ranges with roughly equal row counts.

    Splits are approximate; each range's ``first_key``, ``last_key`` and ``row_count`` are exact.
    """
    keys_df = df.select(key).dropna()
    probabilities = [i / num_ranges for i in range(1, num_ranges + 1)]
    (quantiles,) = keys_df.agg(approx_quantiles(key, probabilities)).first()
    splits = F.lit((quantiles or [])[:-1]).cast(ArrayType(keys_df.schema[0].dataType))
    bounds_df = keys_df.groupBy(
        bucket_index(F.col(key), splits, num_ranges).alias("range_no")
    ).agg(
        F.min(key).alias("first_key"),
        F.max(key).alias("last_key"),
        F.count("*").alias("row_count"),
    )
    # Renumber to skip empty ranges. At most ``num_ranges`` rows remain, so one task is enough.
    return bounds_df.withColumn(
        "range_no", F.row_number().over(Window.orderBy("range_no"))
    )


def compute_high_water_mark(
    df: DataFrame, version_column: str, time_column: str | None = None
) -> DataFrame:
    """Return one row with the table's ``row_count``, numeric ``max_version`` and ``max_time``."""
    return df.agg(
        F.count("*").alias("row_count"),
        F.max(cursor_number(df, version_column)).alias("max_version"),
        (F.max(time_column) if time_column else F.lit(None))
        .cast("timestamp_ntz")
        .alias("max_time"),
    )
