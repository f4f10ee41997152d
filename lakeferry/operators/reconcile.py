"""Integrity checks for a table, and reconciliation against its source."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import has_column, fill_null, struct_of
from lakeferry.functions.envelope import DELETE, EVENT_COLUMN, is_tombstone
from lakeferry.functions.times import epoch_seconds, floor_multiple
from lakeferry.operators.report import build_aggregate_report

VersionWindow = tuple[int, int]

RANGE_WIDTHS = (65536, 4096, 256, 16)


def repeated_keys(df: DataFrame, key: Sequence[str], version_column: str) -> DataFrame:
    """Return the duplicate keys, with the count and range of their versions."""
    return (
        df.groupBy(*key)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(version_column).alias("version_count"),
            F.min(version_column).alias("min_version"),
            F.max(version_column).alias("max_version"),
        )
        .filter("row_count > 1")
    )


def require_unique_keys(df: DataFrame, key: Sequence[str]) -> None:
    """Raise ``ValueError``, with an example, if any key is duplicated."""
    counts_df = df.groupBy(*key).agg(F.count("*").alias("row_count"))
    duplicate = counts_df.filter("row_count > 1").first()
    if duplicate:
        raise ValueError(f"a key is not unique: {duplicate.asDict()}")


def compute_table_health(
    df: DataFrame, key: Sequence[str], version_column: str, window: VersionWindow
) -> DataFrame:
    """Count rows, rows in the inclusive version ``window``, keys, duplicate keys and tombstones."""
    is_deleted = is_tombstone() if has_column(df, EVENT_COLUMN) else F.lit(False)
    key_stats_df = df.groupBy(*key).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col(version_column).between(*window)).alias("window_count"),
        F.count_if(is_deleted).alias("deleted_count"),
    )
    return key_stats_df.agg(
        fill_null(F.sum("row_count"), 0).alias("row_count"),
        fill_null(F.sum("window_count"), 0).alias("window_count"),
        F.count("*").alias("key_count"),
        F.count_if(F.col("row_count") > 1).alias("repeated_keys"),
        fill_null(F.sum("deleted_count"), 0).alias("deleted_count"),
    )


def compare_row_counts(
    tables: Mapping[str, DataFrame],
    baseline: str,
    version_column: str,
    window: VersionWindow,
) -> DataFrame:
    """Count rows per table, overall and in the version ``window``, with deltas from ``baseline``."""
    tagged_dfs = [
        df.select(F.lit(name).alias("side"), version_column)
        for name, df in tables.items()
    ]
    in_window = F.col(version_column).between(*window)
    row_counts = {name: F.count_if(F.col("side") == name) for name in tables}
    window_counts = {
        name: F.count_if((F.col("side") == name) & in_window) for name in tables
    }
    metrics = {
        name: {
            "row_count": row_counts[name],
            "window_count": window_counts[name],
            "row_delta": row_counts[name] - row_counts[baseline],
            "window_delta": window_counts[name] - window_counts[baseline],
        }
        for name in tables
    }
    return build_aggregate_report(
        reduce(DataFrame.unionByName, tagged_dfs), "side", metrics
    )


def compare_keys(
    lake: DataFrame, source: DataFrame, key: Sequence[str], version_column: str
) -> DataFrame:
    """Return every key in either table with both versions and a ``finding``; keys must be unique.

    ``finding`` is ``only_lake``, ``only_source``, ``lake_behind``, ``lake_ahead``, or null if the
    versions match.
    """

    def select_versions(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            *key,
            F.col(version_column).alias(f"{side}_version"),
            F.lit(True).alias(f"in_{side}"),
        )

    lake_version = F.col("lake_version")
    source_version = F.col("source_version")
    finding = (
        F.when(F.col("in_source").isNull(), "only_lake")
        .when(F.col("in_lake").isNull(), "only_source")
        .when(lake_version.eqNullSafe(source_version), None)
        .when(lake_version.isNull() | (lake_version < source_version), "lake_behind")
        .otherwise("lake_ahead")
    )
    joined_df = select_versions(lake, "lake").join(
        select_versions(source, "source"), list(key), "full"
    )
    return joined_df.select(
        *key, finding.alias("finding"), lake_version, source_version
    )


def find_key_mismatches(
    lake: DataFrame, source: DataFrame, key: Sequence[str], version_column: str
) -> DataFrame:
    """Return the rows of :func:`compare_keys` where the tables differ."""
    return compare_keys(lake, source, key, version_column).filter("finding IS NOT NULL")


def find_mismatched_ranges(
    lake: DataFrame,
    source: DataFrame,
    key: str,
    version_column: str,
    widths: Sequence[int] = RANGE_WIDTHS,
) -> DataFrame:
    """Return the aligned ranges of an integer key where the tables differ, for each of ``widths``.

    Each width must be a multiple of the narrowest. Keys are compared once and the result is rolled
    up to each width, so there are no checksum collisions that could mask a difference.
    """
    finding = F.col("finding")
    base_ranges_df = (
        compare_keys(lake, source, [key], version_column)
        .groupBy(floor_multiple(key, min(widths)).alias("start"))
        .agg(
            F.count_if(~finding.eqNullSafe("only_source")).alias("lake_keys"),
            F.count_if(~finding.eqNullSafe("only_lake")).alias("source_keys"),
            F.count(finding).alias("findings"),
        )
    )
    return (
        base_ranges_df.withColumn(
            "range_width", F.explode(F.lit(list(widths)).cast("array<bigint>"))
        )
        .groupBy(
            "range_width",
            floor_multiple("start", F.col("range_width")).alias("range_start"),
        )
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("lake_keys", "source_keys", "findings")
            )
        )
        .filter("findings > 0")
        .drop("findings")
    )


def compare_columns(
    target: DataFrame, source: DataFrame, key: str, version_column: str
) -> DataFrame:
    """Count mismatches per ``source`` column between rows with the same key and version.

    These rows should be identical, so any difference was introduced during replication.
    """
    value_cols = [name for name in source.columns if name not in (key, version_column)]
    deduplicated_df = target.select(*source.columns).distinct()
    joined_df = deduplicated_df.select(
        key, version_column, struct_of(value_cols).alias("copy")
    ).join(
        source.select(key, version_column, struct_of(value_cols).alias("source")),
        [key, version_column],
    )
    metrics = {}
    for name in value_cols:
        target_value = F.col("copy")[name]
        source_value = F.col("source")[name]
        metrics[name] = {
            "compared": F.count("*"),
            "null_in_copy": F.count_if(
                target_value.isNull() & source_value.isNotNull()
            ),
            "null_in_source": F.count_if(
                target_value.isNotNull() & source_value.isNull()
            ),
            "different": F.count_if(target_value != source_value),
            f"first_{key}": F.min(
                F.when(~target_value.eqNullSafe(source_value), F.col(key))
            ),
        }
    return build_aggregate_report(joined_df, "column_name", metrics)


def compare_timestamps(
    lake: DataFrame, source: DataFrame, key: Sequence[str], time_column: str
) -> DataFrame:
    """Return the stored timestamp, both sides' epoch seconds and the drift for each shared key.

    A time zone offset introduced when the lake formatted timestamps appears as a constant drift.
    """
    lake_times_df = lake.select(
        *key, time_column, epoch_seconds(time_column).alias("lake_seconds")
    )
    source_times_df = source.select(
        *key, epoch_seconds(time_column).alias("source_seconds")
    )
    drift = F.col("lake_seconds") - F.col("source_seconds")
    return lake_times_df.join(source_times_df, list(key)).withColumn(
        "drift_seconds", drift
    )


def compare_partitions(
    target: DataFrame,
    source: DataFrame,
    partition: str,
    identity: Sequence[str],
    amount: str,
) -> DataFrame:
    """Compare row counts and ``amount`` sums per partition and count unmatched ``identity`` keys."""
    cols = [partition, *identity, amount]
    is_target = F.col("copied")
    combined_df = target.select(*cols, F.lit(True).alias("copied")).unionByName(
        source.select(*cols, F.lit(False).alias("copied"))
    )
    aggregates = {
        "copy_rows": F.count_if(is_target),
        "source_rows": F.count_if(~is_target),
        "copy_amount": F.sum(F.when(is_target, F.col(amount))),
        "source_amount": F.sum(F.when(~is_target, F.col(amount))),
    }
    return (
        combined_df.groupBy(partition, *identity)
        .agg(*(agg.alias(name) for name, agg in aggregates.items()))
        .groupBy(partition)
        .agg(
            *(F.sum(name).alias(name) for name in aggregates),
            F.count_if(F.col("source_rows") == 0).alias("only_copy"),
            F.count_if(F.col("copy_rows") == 0).alias("only_source"),
        )
        .withColumn(
            "in_step", F.expr("only_copy + only_source = 0 AND copy_rows = source_rows")
        )
    )


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the change records from ``old_df`` to ``new_df``, comparing all ``new_df`` columns.

    Both must have unique keys. Each record holds the after image, or the before image for a delete.
    """
    value_cols = [name for name in new_df.columns if name not in key]
    before, after = F.col("before"), F.col("after")
    joined_df = old_df.select(*key, struct_of(value_cols).alias("before")).join(
        new_df.select(*key, struct_of(value_cols).alias("after")), list(key), "full"
    )
    event = (
        F.when(before.isNull(), "INSERT")
        .when(after.isNull(), DELETE)
        .otherwise("UPDATE")
    )
    return (
        joined_df.filter(~before.eqNullSafe(after))
        .select(
            *key, F.coalesce(after, before).alias("image"), event.alias(EVENT_COLUMN)
        )
        .select(*key, "image.*", EVENT_COLUMN)
    )
