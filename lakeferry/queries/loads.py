"""Jobs that ingest the retail tables into the lake."""

import json
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry import commands
from lakeferry.lake.layout import Lake
from lakeferry.lake.table import to_lake_rows
from lakeferry.operators.profile import compute_high_water_mark
from lakeferry.operators.projection import convert_version_to_numeric
from lakeferry.plans.bootstrap import bootstrap, full_sync
from lakeferry.plans.extract import read_high_water_mark
from lakeferry.plans.many_tables import (
    TableConfig,
    bootstrap_tables,
    summarize_partitions,
    sync_tables,
)
from lakeferry.plans.onboard import onboard
from lakeferry.queries.retail import (
    JUNE_START,
    LABELS,
    ORDER_LOG,
    ORDERS,
    VERSION_COLUMN,
    split_by_capture_time,
)
from lakeferry.queries.shared_sql import (
    ORDER_STATES_SQL,
    SOURCE_LABELS_SQL,
    build_timestamps_as_text_sql,
)
from lakeferry.sources.catalog import CatalogTable
from lakeferry.sources.parquet import read_table, table_path
from lakeferry.spec import DEFAULT_DATABASE, DEFAULT_PARTITION, TableSpec, month_rule
from lakeferry.workspace import checkpoint_eagerly

_LABEL_TIMES_SQL = build_timestamps_as_text_sql("adddatetime", "deletedtime")
_ORDER_TIMES_SQL = build_timestamps_as_text_sql(
    *("importdatetime", "saletime", "paytime", "checkouttime", "sortgentime"),
    *("jjdate", "senddate", "receivetime", "changestatetime"),
)


def bootstrap_order_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bulk-load every row of the order snapshot by import month, with timestamps as strings."""
    parameters = {
        "lake": {"root": Lake.temporary(spark).root, "disposable": True},
        "source": {"parquet": table_path(sf_dir, "order_headers")},
        "table": replace(ORDERS, name="order_copy", times_as_text=True).to_dict(),
    }
    return commands.run(spark, "bootstrap", json.dumps(parameters)).read()


BOOTSTRAP_ORDER_TABLE_SQL = f"""
SELECT * {_ORDER_TIMES_SQL}, strftime(importdatetime, '%Y-%m') AS lake_pt FROM order_headers
"""


def bootstrap_by_existing_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bulk-load the labels partitioned by ``lang``; an empty partition value is stored as null."""
    spec = replace(
        LABELS,
        name="label_by_lang",
        partition="lang",
        derived_partition="",
        times_as_text=True,
    )
    return bootstrap(
        Lake.temporary(spark), spec, read_table(spark, sf_dir, "label_copy")
    ).read()


BOOTSTRAP_BY_EXISTING_COLUMN_SQL = f"""
SELECT * REPLACE (nullif(lang, '') AS lang) FROM (SELECT * {_LABEL_TIMES_SQL} FROM label_copy)
"""


def full_sync_from_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fully sync the source labels; ``sync_mark`` is where incremental extraction will start."""
    lake = Lake.temporary(spark)
    spec = replace(LABELS, name="label_synced", times_as_text=True)
    table = full_sync(
        lake, spec, read_table(spark, sf_dir, "label_source"), time="adddatetime"
    )
    return table.read().withColumn(
        "sync_mark", F.lit(read_high_water_mark(lake, spec)).cast("bigint")
    )


FULL_SYNC_FROM_SOURCE_SQL = f"""
WITH {SOURCE_LABELS_SQL}
SELECT * {_LABEL_TIMES_SQL}, strftime(adddatetime, '%Y-%m') AS lake_pt,
       max(modifytimestamp) OVER () AS sync_mark
FROM source_labels
"""

# Unrelated tables, mapped to their key and the time column used for ordering and partitioning.
_BULK_LOAD_TABLES = {
    "orders": ("o_orderkey", "o_orderdate"),
    "lineitem": ("l_orderkey, l_linenumber", "l_shipdate"),
    "events": ("event_id", "ts"),
}


def bootstrap_many_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bulk-load three unrelated tables and return each partition's row count and time range."""
    configs = [
        TableConfig(
            TableSpec(
                name,
                key,
                time_column,
                DEFAULT_PARTITION,
                month_rule(time_column),
                times_as_text=True,
            ),
            load=name,
        )
        for name, (key, time_column) in _BULK_LOAD_TABLES.items()
    ]

    def build_time_range_aggregates(spec: TableSpec) -> list[Column]:
        return [
            F.min(spec.ordering).alias("first_time"),
            F.max(spec.ordering).alias("last_time"),
        ]

    tables = bootstrap_tables(
        Lake.temporary(spark), configs, partial(read_table, spark, sf_dir)
    )
    return summarize_partitions(tables, build_time_range_aggregates)


BOOTSTRAP_MANY_TABLES_SQL = """
WITH times AS (
    SELECT 'orders' AS table_name, CAST(o_orderdate AS VARCHAR) AS time FROM orders
    UNION ALL SELECT 'lineitem', CAST(l_shipdate AS VARCHAR) FROM lineitem
    UNION ALL SELECT 'events', CAST(ts AS VARCHAR) FROM events
)
SELECT table_name, time[1:7] AS lake_pt, count(*) AS row_count,
       min(time) AS first_time, max(time) AS last_time
FROM times GROUP BY ALL
"""

_DAILY_SYNC_CONFIGS = (
    TableConfig(ORDERS, "order_headers", "order_changes", position="record_timemillis"),
    TableConfig(ORDER_LOG, None, "order_changes", position="record_timemillis"),
    TableConfig(LABELS, "label_copy", "label_source"),
)


def sync_many_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily sync of the orders, order log and labels.

    Return the row count and maximum ordering value of each monthly partition.
    """
    tables = sync_tables(
        Lake.temporary(spark), _DAILY_SYNC_CONFIGS, partial(read_table, spark, sf_dir)
    )
    return summarize_partitions(
        tables, lambda spec: [F.max(spec.ordering).alias("max_ordering")]
    )


SYNC_MANY_TABLES_SQL = f"""
WITH {ORDER_STATES_SQL}, {SOURCE_LABELS_SQL}, newest_labels AS (
    SELECT * FROM (
        SELECT *, 0 AS is_increment FROM label_copy
        UNION ALL BY NAME SELECT *, 1 AS is_increment FROM source_labels
    ) QUALIFY row_number() OVER (
        PARTITION BY labelid ORDER BY modifytimestamp DESC, is_increment DESC
    ) = 1
), kept(table_name, time, ordering) AS (
    SELECT 'order_parent', importdatetime, modifytimestamp FROM current_orders
    UNION ALL SELECT DISTINCT 'order_log', updatetime, primaryid FROM order_changes
    UNION ALL SELECT 'product_label', adddatetime, modifytimestamp FROM newest_labels
)
SELECT table_name, strftime(time, '%Y-%m') AS lake_pt, count(*) AS row_count,
       max(ordering) AS max_ordering
FROM kept GROUP BY ALL
"""


def onboard_table_end_to_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Onboard the labels in one call: load the snapshot, then extract and apply newer changes."""
    return onboard(
        Lake.temporary(spark),
        replace(LABELS, name="label_onboarded", times_as_text=True),
        source=read_table(spark, sf_dir, "label_source"),
        full_copy=read_table(spark, sf_dir, "label_copy"),
    ).read()


ONBOARD_TABLE_END_TO_END_SQL = f"""
WITH {SOURCE_LABELS_SQL}, extracted AS (
    SELECT * REPLACE (date_trunc('millisecond', adddatetime) AS adddatetime,
                      date_trunc('millisecond', deletedtime) AS deletedtime),
           '0' AS hrowkey, CAST(0 AS BIGINT) AS record_timemillis, '0' AS sysevent
    FROM source_labels WHERE modifytimestamp > ALL (SELECT modifytimestamp FROM label_copy)
)
SELECT * {_LABEL_TIMES_SQL}, strftime(adddatetime, '%Y-%m') AS lake_pt
FROM (FROM label_copy ANTI JOIN extracted USING (labelid) UNION ALL FROM extracted)
"""


def catalog_partition_sync(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the order log in two batches and count catalog rows per partition after each sync."""
    table_name = "order_log_raw"
    table = Lake.temporary(spark).plain_table(table_name, ORDER_LOG.partition)
    catalog_table = CatalogTable(spark, DEFAULT_DATABASE, table_name)
    log_df = to_lake_rows(read_table(spark, sf_dir, "order_changes"), ORDER_LOG)

    def append_and_count(batch_df: DataFrame, count_column: str) -> DataFrame:
        table.append(batch_df)
        catalog_table.sync(table, appended=True)
        return checkpoint_eagerly(
            catalog_table.read()
            .groupBy("lake_pt")
            .agg(F.count("*").alias(count_column))
        )

    before_june_df, from_june_df = split_by_capture_time(log_df, JUNE_START)
    first_counts_df = append_and_count(before_june_df, "rows_first")
    final_counts_df = append_and_count(from_june_df, "rows_now")
    joined_df = first_counts_df.join(final_counts_df, "lake_pt", "right")
    return joined_df.withColumn("added", F.isnull("rows_first")).fillna(0, "rows_first")


CATALOG_PARTITION_SYNC_SQL = """
SELECT strftime(updatetime, '%Y-%m') AS lake_pt,
       count(*) FILTER (epoch_ms(record_timemillis) < '2024-06-01') AS rows_first,
       count(*) AS rows_now, rows_first = 0 AS added
FROM order_changes GROUP BY lake_pt
"""

# Version and time columns that define each table's high-water mark.
_SYNC_COLUMNS = {
    "order_headers": (VERSION_COLUMN, "importdatetime"),
    "order_changes": ("primaryid", "updatetime"),
    "label_copy": (VERSION_COLUMN, "adddatetime"),
    "label_source": (VERSION_COLUMN, "adddatetime"),
}


def high_water_marks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store and return each table's max version and time, where incremental extraction starts."""
    mark_store = Lake.temporary(spark).marks
    marks_by_table = {}
    for name, (version_column, time_column) in _SYNC_COLUMNS.items():
        df = convert_version_to_numeric(read_table(spark, sf_dir, name), version_column)
        marks_by_table[name] = compute_high_water_mark(df, version_column, time_column)
    mark_store.store(marks_by_table)
    return mark_store.read()


HIGH_WATER_MARKS_SQL = f"""
WITH {SOURCE_LABELS_SQL}
SELECT 'order_headers' AS table_name, count(*) AS row_count, max(modifytimestamp) AS max_version,
       max(importdatetime) AS max_time
FROM order_headers
UNION ALL SELECT 'order_changes', count(*), max(primaryid), max(updatetime) FROM order_changes
UNION ALL SELECT 'label_copy', count(*), max(modifytimestamp), max(adddatetime) FROM label_copy
UNION ALL SELECT 'label_source', count(*), max(modifytimestamp), max(adddatetime) FROM source_labels
"""
