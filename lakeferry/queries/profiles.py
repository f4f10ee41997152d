"""Data profiling queries for sizing, partitioning and monitoring the retail loads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.text import normalize_name
from lakeferry.functions.times import month_of
from lakeferry.lake.table import to_lake_rows
from lakeferry.models.volume import forecast_volume, hourly_volume
from lakeferry.operators import profile
from lakeferry.queries.retail import COPY_DATE, ORDERS, RUN_DATE
from lakeferry.sources.parquet import read_table


def approx_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile nulls, string length and cardinality for each label column.

    The profile helps choose the table's key, ordering and partition columns.
    """
    return profile.profile_columns(read_table(spark, sf_dir, "label_copy"))


def check_table_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate id, row version and import month as the order changes' key, ordering and partition."""
    changes_df = to_lake_rows(read_table(spark, sf_dir, "order_changes"), ORDERS)
    return profile.check_column_roles(
        changes_df, ORDERS.key, ORDERS.ordering, ORDERS.partition
    )


CHECK_TABLE_ROLES_SQL = """
WITH ids AS (
    SELECT count(*) AS id_rows,
           count(DISTINCT coalesce(strftime(importdatetime, '%Y-%m'), '')) AS months
    FROM order_changes GROUP BY id
), versions AS (
    SELECT count(*) AS images FROM (SELECT DISTINCT * FROM order_changes)
    GROUP BY id, modifytimestamp
)
SELECT count(*) AS row_count, count(DISTINCT id) AS key_count,
       count(*) - count(id) AS null_key_rows,
       count(*) - count(modifytimestamp) AS null_ordering_rows,
       (SELECT count(*) FROM versions WHERE images > 1) AS ambiguous_versions,
       (SELECT count(*) FROM ids WHERE months > 1) AS moving_keys,
       (SELECT coalesce(max(id_rows), 0) FROM ids) AS largest_key_rows
FROM order_changes
"""


def approx_copy_split_points(
    spark: SparkSession, sf_dir: str, num_ranges: int = 80
) -> DataFrame:
    """Split the source labels into roughly equal-sized key ranges for parallel extraction."""
    return profile.split_key_ranges(
        read_table(spark, sf_dir, "label_source"), "labelid", num_ranges
    )


def approx_capture_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily percentiles of the lag between an order change and its capture."""
    changes_df = read_table(spark, sf_dir, "order_changes")
    return profile.profile_capture_lag(changes_df, "updatetime", "primaryid")


SORTED_CAPTURE_LAGS_SQL = """
SELECT CAST(epoch_ms(record_timemillis) AS DATE) AS capture_day,
       list_sort(list(record_timemillis - epoch_ms(date_trunc('millisecond', updatetime)))) AS lags
FROM (SELECT DISTINCT * FROM order_changes) GROUP BY ALL
"""


def approx_hot_keys(
    spark: SparkSession, sf_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find hot order, shop and month keys in the change log that would cause join skew."""
    key_exprs = {
        "id": F.col("id"),
        "shop": normalize_name("detailshop"),
        "partition": month_of("importdatetime"),
    }
    hot_keys_df = profile.find_frequent_values(
        read_table(spark, sf_dir, "order_changes"), key_exprs, min_share
    )
    return hot_keys_df.withColumnRenamed("row_count", "estimated_rows")


APPROX_HOT_KEYS_SQL = """
WITH keys(key_kind, key_value) AS (
    SELECT 'id', id FROM order_changes
    UNION ALL SELECT 'shop', upper(trim(detailshop, ' ')) FROM order_changes
    UNION ALL SELECT 'partition', strftime(importdatetime, '%Y-%m') FROM order_changes
)
SELECT *, count(*) AS estimated_rows FROM keys WHERE key_value IS NOT NULL
GROUP BY ALL HAVING 100 * count(*) >= (SELECT count(*) FROM order_changes)
"""


def forecast_hourly_volume(
    spark: SparkSession, sf_dir: str, start: date = date(2024, 6, 24)
) -> DataFrame:
    """Return forecast and actual hourly order change counts from ``start`` onward."""
    changes_df = read_table(spark, sf_dir, "order_changes")
    return forecast_volume(
        hourly_volume(changes_df, "primaryid", COPY_DATE, RUN_DATE), start
    )


# Baseline forecast for the same hours: the historical mean for each hour of the day.
MEAN_HOURLY_VOLUME_SQL = """
WITH volume AS (
    SELECT hour_start, count(DISTINCT primaryid) AS actual
    FROM range(TIMESTAMP '2024-05-01', TIMESTAMP '2024-07-01', INTERVAL 1 HOUR) hours(hour_start)
    LEFT JOIN order_changes ON date_trunc('hour', epoch_ms(record_timemillis)) = hour_start
    GROUP BY hour_start
)
SELECT *, avg(actual) FILTER (hour_start < '2024-06-24')
          OVER (PARTITION BY hour(hour_start)) AS forecast
FROM volume QUALIFY hour_start >= '2024-06-24'
"""
