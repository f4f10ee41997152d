"""Queries that read, validate and maintain the retailer's existing lake tables."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.columns import fill_null
from lakeferry.functions.envelope import captured_before
from lakeferry.functions.partitions import partition_names
from lakeferry.functions.times import day_of
from lakeferry.lake.bookkeeping import COMMIT_COLUMN, POSITION_COLUMNS, REPAIR_COLUMN
from lakeferry.lake.changes import change_feed
from lakeferry.lake.layout import Lake
from lakeferry.lake.maintenance import (
    consolidate,
    purge_tombstones,
    reload_partitions,
    remove_repeats,
    repair_from_source,
)
from lakeferry.lake.summaries import SOURCE_COMMIT, refresh_partitions
from lakeferry.lake.table import to_lake_rows
from lakeferry.marts.orders import state_summary
from lakeferry.operators.joins import lookup_join
from lakeferry.operators.preview import filter_by_key
from lakeferry.operators.reconcile import VersionWindow, compare_partitions
from lakeferry.plans.verify import verify_table
from lakeferry.queries.merges import MERGE_ARRIVAL_WINS_SQL
from lakeferry.queries.reconciliation import RECONCILE_PARTITIONS_SQL
from lakeferry.queries.retail import (
    CHECKED_VERSION_WINDOW,
    JUNE_START,
    LABELS,
    LOG_COLUMNS,
    MID_MAY,
    ORDER_LOG,
    ORDER_SUMMARY_COLUMNS,
    ORDERS,
    RUN_DATE,
    VERSION_COLUMN,
    split_by_capture_time,
    current_orders,
    read_label_versions,
    load_order_table,
)
from lakeferry.queries.shared_sql import (
    LAKE_LABELS_SQL,
    LIVE_SQL,
    ORDER_STATES_SQL,
    ORDER_SUMMARY_SQL,
    SOURCE_LABELS_SQL,
)
from lakeferry.sources.parquet import read_table
from lakeferry.spec import MergeRule, TableType


def verify_lake_table(
    spark: SparkSession, sf_dir: str, window: VersionWindow = CHECKED_VERSION_WINDOW
) -> DataFrame:
    """Load and upsert the orders, then count stored rows, keys, duplicate keys and tombstones."""
    table = Lake.temporary(spark).table(replace(ORDERS, rule=MergeRule.ARRIVAL_WINS))
    table.load(read_table(spark, sf_dir, "order_headers"))
    table.upsert(read_table(spark, sf_dir, "order_changes"))
    return verify_table(spark, table.storage.folder.uri, window)


VERIFY_LAKE_TABLE_SQL = f"""
WITH merged AS (SELECT *, count(*) OVER (PARTITION BY id) AS copies FROM ({MERGE_ARRIVAL_WINS_SQL}))
SELECT count(*) AS row_count,
       count(*) FILTER (modifytimestamp BETWEEN 68392367968 AND 68457603576) AS window_count,
       count(DISTINCT id) AS key_count, count(DISTINCT id) FILTER (copies > 1) AS repeated_keys,
       count(*) FILTER (sysevent = 'DELETE') AS deleted_count
FROM merged
"""

_SPOT_CHECK_KEYS = (
    "SO009E3779B1",
    "SO013C6EF362",
    "SO04538453D7",
    "SO013C6EF362",
    "SO0000000000",
)


def lookup_orders_by_key(
    spark: SparkSession, sf_dir: str, keys: str | Sequence[str] = _SPOT_CHECK_KEYS
) -> DataFrame:
    """Return the current orders for ``keys``; predicate pushdown limits the merge to those keys."""
    matched_df = filter_by_key(current_orders(spark, sf_dir), "id", keys)
    return to_lake_rows(matched_df.drop(*LOG_COLUMNS), ORDERS)


LOOKUP_ORDERS_BY_KEY_SQL = f"""
WITH {ORDER_STATES_SQL}
SELECT * EXCLUDE (primaryid, updatetime, captured) FROM current_orders WHERE id IN {_SPOT_CHECK_KEYS}
"""


def snapshot_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert three batches of order changes, then time travel to the second batch's commit."""
    table = load_order_table(spark, sf_dir)
    batches = split_by_capture_time(
        read_table(spark, sf_dir, "order_changes"), MID_MAY, JUNE_START
    )
    _, end_of_may_commit, _ = [table.upsert(batch_df) for batch_df in batches]
    return table.read(end_of_may_commit.number).select(*ORDER_SUMMARY_COLUMNS)


SNAPSHOT_AS_OF_SQL = (
    f"WITH {ORDER_STATES_SQL} SELECT {ORDER_SUMMARY_SQL} FROM orders_before_june"
)


def read_order_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the changes, then derive the added and removed row versions from the lake table."""
    table = load_order_table(spark, sf_dir)
    load_commit = table.storage.commit()
    upsert_commit = table.upsert(read_table(spark, sf_dir, "order_changes"))
    return change_feed(table, load_commit.number, upsert_commit.number).select(
        *ORDER_SUMMARY_COLUMNS, "change"
    )


READ_ORDER_CHANGE_FEED_SQL = f"""
WITH {ORDER_STATES_SQL}, added AS (SELECT * FROM current_orders WHERE primaryid IS NOT NULL)
SELECT {ORDER_SUMMARY_SQL}, 'added' AS change FROM added
UNION ALL SELECT {ORDER_SUMMARY_SQL}, 'removed' FROM copied_orders SEMI JOIN added USING (id)
"""


def consolidate_order_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the order log in two batches, then compact each monthly partition's directories.

    ``appends`` is the number of batches that contributed rows to the partition.
    """
    table = Lake.temporary(spark).table(ORDER_LOG)
    for batch_df in split_by_capture_time(
        read_table(spark, sf_dir, "order_changes"), JUNE_START
    ):
        table.upsert(batch_df)
    consolidate(table)
    return (
        table.read(bookkeeping=True)
        .groupBy(ORDER_LOG.partition)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(COMMIT_COLUMN).alias("appends"),
        )
    )


CONSOLIDATE_ORDER_LOG_SQL = """
SELECT strftime(updatetime, '%Y-%m') AS lake_pt, count(DISTINCT primaryid) AS row_count,
       count(DISTINCT epoch_ms(record_timemillis) < '2024-06-01') AS appends
FROM order_changes GROUP BY lake_pt
"""


def compact_pending_changes(
    spark: SparkSession, sf_dir: str, cutoff: date = JUNE_START
) -> DataFrame:
    """Compact changes captured before ``cutoff`` into base files and count those still pending."""
    table = load_order_table(
        spark, sf_dir, replace(ORDERS, table_type=TableType.MERGE_ON_READ)
    )
    table.upsert(read_table(spark, sf_dir, "order_changes"))
    compaction_commit = table.compact(captured_before(cutoff))
    pending_df = table.pending(compaction_commit).read()
    pending_counts_df = pending_df.groupBy("id").agg(
        F.count_distinct("primaryid").alias("still_pending")
    )
    base_df = compaction_commit.rows.read().select(*ORDER_SUMMARY_COLUMNS)
    return base_df.join(pending_counts_df, "id", "left").fillna(0, "still_pending")


COMPACT_PENDING_CHANGES_SQL = f"""
WITH {ORDER_STATES_SQL}
SELECT {ORDER_SUMMARY_SQL}, (
    SELECT count(DISTINCT primaryid) FROM changes WHERE id = base.id AND captured >= '2024-06-01'
) AS still_pending
FROM orders_before_june base
"""


def purge_old_tombstones(
    spark: SparkSession,
    sf_dir: str,
    run_date: date = RUN_DATE,
    retention_days: int = 30,
) -> DataFrame:
    """Purge order tombstones older than the retention period and return the remaining rows."""
    table = Lake.temporary(spark).table(ORDERS)
    table.load(current_orders(spark, sf_dir))
    purge_tombstones(table, run_date, retention_days)
    return table.read().select(
        *ORDER_SUMMARY_COLUMNS[:-1], "record_timemillis", "lake_pt"
    )


PURGE_OLD_TOMBSTONES_SQL = f"""
WITH {ORDER_STATES_SQL}
SELECT id, modifytimestamp, sysevent, stateid, totalprice, importdatetime, record_timemillis,
       lake_pt
FROM current_orders
WHERE (sysevent = 'DELETE' AND record_timemillis > 0
       AND epoch_ms(record_timemillis) < '2024-06-01') IS NOT TRUE
"""


def dedupe_lake_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bulk-load the labels including duplicates, then deduplicate to one row per label."""
    table = Lake.temporary(spark).table(LABELS)
    table.load(read_table(spark, sf_dir, "label_copy"))
    removed_counts_df = remove_repeats(table)
    return lookup_join(table.read(), removed_counts_df, LABELS.key).fillna(
        0, "rows_removed"
    )


DEDUPE_LAKE_TABLE_SQL = """
SELECT *, strftime(adddatetime, '%Y-%m') AS lake_pt,
       count(*) OVER (PARTITION BY labelid) - 1 AS rows_removed
FROM label_copy QUALIFY row_number() OVER (PARTITION BY labelid ORDER BY modifytimestamp DESC) = 1
"""


def repair_lake_from_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair the labels from the source after message loss and report each row's repair type."""
    table = Lake.temporary(spark).table(LABELS)
    table.load(
        read_label_versions(spark, sf_dir).withColumnsRenamed(POSITION_COLUMNS),
        precombine=True,
    )
    repair_from_source(table, read_table(spark, sf_dir, "label_source"))
    repair_type = fill_null(REPAIR_COLUMN, "none").alias("repair")
    return table.read(bookkeeping=True).select(
        "labelid",
        VERSION_COLUMN,
        "title",
        "marketprice",
        "isdeleted",
        "sysevent",
        repair_type,
    )


REPAIR_LAKE_FROM_SOURCE_SQL = f"""
WITH {LAKE_LABELS_SQL}, {SOURCE_LABELS_SQL}, fetched AS (
    SELECT s.labelid, s.modifytimestamp, s.title, s.marketprice, s.isdeleted, '0' AS sysevent,
           if(l.labelid IS NULL, 'added', 'refreshed') AS repair
    FROM source_labels s LEFT JOIN lake_labels l ON l.labelid = s.labelid
    WHERE l.modifytimestamp IS NULL OR l.modifytimestamp < s.modifytimestamp
), others AS (
    SELECT *, {LIVE_SQL} AND labelid NOT IN (SELECT labelid FROM source_labels) AS erased
    FROM lake_labels ANTI JOIN fetched USING (labelid)
)
SELECT * FROM fetched
UNION ALL
SELECT labelid, modifytimestamp, title, marketprice, isdeleted, if(erased, 'DELETE', sysevent),
       if(erased, 'deleted', 'none')
FROM others
"""


def reload_stale_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the label snapshot, then reload only monthly partitions that differ from the source."""
    table = Lake.temporary(spark).table(LABELS)
    load_commit = table.load(read_table(spark, sf_dir, "label_copy"))
    source_df = read_table(spark, sf_dir, "label_source")
    identity_columns = ["labelid", VERSION_COLUMN]
    expected_df = to_lake_rows(source_df, LABELS)
    comparison_df = compare_partitions(
        table.read(), expected_df, LABELS.partition, identity_columns, "marketprice"
    )
    reload_partitions(
        table,
        source_df,
        partition_names(comparison_df.filter("NOT in_step"), LABELS.partition),
    )
    is_reloaded = (F.col(COMMIT_COLUMN) > load_commit.number).alias("reloaded")
    return table.read(bookkeeping=True).select(
        *identity_columns, "title", LABELS.partition, is_reloaded
    )


RELOAD_STALE_PARTITIONS_SQL = f"""
WITH {SOURCE_LABELS_SQL}, sides AS (
    SELECT *, false AS reloaded FROM label_copy
    UNION ALL BY NAME SELECT *, true AS reloaded FROM source_labels
)
SELECT labelid, modifytimestamp, title, lake_pt, reloaded
FROM sides JOIN ({RECONCILE_PARTITIONS_SQL})
ON lake_pt IS NOT DISTINCT FROM strftime(adddatetime, '%Y-%m') AND reloaded != in_step
"""


def refresh_changed_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the orders by day, upsert the changes, and refresh only the affected partitions."""
    lake = Lake.temporary(spark)
    orders = lake.table(ORDERS)
    summary = lake.plain_table("order_state_summary", "part_dt")
    required_columns = [
        "id",
        VERSION_COLUMN,
        "importdatetime",
        "sysevent",
        "stateid",
        "totalprice",
    ]

    snapshot_df = read_table(spark, sf_dir, "order_headers")
    load_commit = orders.load(snapshot_df.select(*required_columns), precombine=True)
    refresh_partitions(
        orders, summary, day_of("importdatetime"), state_summary, nested=True
    )
    orders.upsert(
        read_table(spark, sf_dir, "order_changes").select(
            *required_columns, "primaryid"
        )
    )
    refresh_partitions(
        orders, summary, day_of("importdatetime"), state_summary, nested=True
    )

    is_refreshed = F.col(SOURCE_COMMIT) > load_commit.number
    return summary.read().withColumn("refreshed", is_refreshed).drop(SOURCE_COMMIT)


REFRESH_CHANGED_DAYS_SQL = f"""
WITH {ORDER_STATES_SQL}, changed_days AS (
    SELECT CAST(importdatetime AS DATE) AS day
    FROM (SELECT * FROM current_orders UNION ALL BY NAME SELECT * FROM copied_orders)
    WHERE id IN (SELECT id FROM current_orders WHERE primaryid IS NOT NULL)
), summary AS (
    SELECT CAST(importdatetime AS DATE) AS part_dt, stateid, count(*) AS order_count,
           sum(totalprice) AS amount
    FROM current_orders WHERE {LIVE_SQL} GROUP BY ALL
)
SELECT *, EXISTS (FROM changed_days WHERE day IS NOT DISTINCT FROM part_dt) AS refreshed
FROM summary
"""
