"""Jobs that merge order changes into the order table using each supported merge strategy."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.envelope import is_live
from lakeferry.functions.times import day_of, month_of
from lakeferry.lake.bookkeeping import COMMIT_COLUMN
from lakeferry.lake.changes import partition_report
from lakeferry.operators.latest import get_latest_per_key
from lakeferry.operators.merge import merge_by_arrival, merge_by_ordering
from lakeferry.queries.retail import (
    LOG_COLUMNS,
    ORDER_RANK_COLUMNS,
    ORDER_SUMMARY_COLUMNS,
    ORDERS,
    split_by_capture_time,
    load_order_table,
)
from lakeferry.queries.shared_sql import (
    LIVE_SQL,
    ORDER_RANK_SQL,
    ORDER_STATES_SQL,
    ORDER_SUMMARY_SQL,
)
from lakeferry.sources.parquet import read_table
from lakeferry.spec import TableType


def precombine_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the change log, keeping the latest full row for each order."""
    return get_latest_per_key(
        read_table(spark, sf_dir, "order_changes"), ORDERS.key, ORDER_RANK_COLUMNS
    )


PRECOMBINE_LATEST_SQL = f"""
SELECT * FROM order_changes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {ORDER_RANK_SQL}) = 1
"""


def merge_arrival_wins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the changes as one batch that overwrites existing rows even if those are newer."""
    target_df = read_table(spark, sf_dir, "order_headers")
    batch_df = read_table(spark, sf_dir, "order_changes")
    return merge_by_arrival(target_df, batch_df, ORDERS.key, ORDER_RANK_COLUMNS).drop(
        *LOG_COLUMNS
    )


MERGE_ARRIVAL_WINS_SQL = f"""
SELECT *, 'untouched' AS outcome FROM order_headers WHERE id NOT IN (SELECT id FROM order_changes)
UNION ALL
SELECT * EXCLUDE (primaryid, updatetime),
       CASE WHEN id IN (SELECT id FROM order_headers) THEN 'updated' ELSE 'inserted' END
FROM ({PRECOMBINE_LATEST_SQL})
"""


def merge_ordering_wins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the changes as one batch in which a stale change never overwrites a newer row."""
    target_df = read_table(spark, sf_dir, "order_headers")
    batch_df = read_table(spark, sf_dir, "order_changes")
    return merge_by_ordering(target_df, batch_df, ORDERS.key, ORDER_RANK_COLUMNS).drop(
        *LOG_COLUMNS
    )


MERGE_ORDERING_WINS_SQL = f"""
WITH {ORDER_STATES_SQL}
SELECT * EXCLUDE (lake_pt, primaryid, updatetime, captured),
       CASE WHEN id NOT IN (SELECT id FROM headers) THEN 'inserted'
            WHEN id NOT IN (SELECT id FROM changes) THEN 'untouched'
            WHEN primaryid IS NULL THEN 'stale' ELSE 'updated' END AS outcome
FROM current_orders
"""


def merge_composite_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge line items shipped since 1999 into the earlier ones, keyed by order and line number.

    The latest ship date takes precedence, with the remaining columns as tie-breakers in order.
    """
    line_items_df = read_table(spark, sf_dir, "lineitem")
    rank_columns = [
        "l_shipdate",
        *(name for name in line_items_df.columns if name != "l_shipdate"),
    ]
    line_items_df = line_items_df.withColumn("lake_pt", month_of("l_shipdate"))
    is_recent = (day_of("l_shipdate") >= date(1999, 1, 1)).eqNullSafe(True)
    key_columns = ["l_orderkey", "l_linenumber"]
    return merge_by_ordering(
        line_items_df.filter(~is_recent),
        line_items_df.filter(is_recent),
        key_columns,
        rank_columns,
    )


MERGE_COMPOSITE_KEY_SQL = """
WITH marked AS (SELECT *, coalesce(l_shipdate >= '1999-01-01', false) AS in_batch FROM lineitem)
SELECT * EXCLUDE (in_batch), strftime(l_shipdate, '%Y-%m') AS lake_pt,
       CASE WHEN bool_and(in_batch) OVER line THEN 'inserted'
            WHEN bool_or(in_batch) OVER line THEN 'updated' ELSE 'untouched' END AS outcome
FROM marked WINDOW line AS (PARTITION BY l_orderkey, l_linenumber)
QUALIFY row_number() OVER (
    PARTITION BY l_orderkey, l_linenumber
    ORDER BY l_shipdate DESC, l_partkey DESC, l_suppkey DESC, l_quantity DESC, l_extendedprice DESC,
             l_discount DESC, l_tax DESC, l_returnflag DESC, l_linestatus DESC
) = 1
"""


def merge_partition_stay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert orders in their existing partitions; ``misplaced`` flags those whose month changed."""
    table = load_order_table(spark, sf_dir, replace(ORDERS, move_partition=False))
    table.upsert(read_table(spark, sf_dir, "order_changes"))
    is_misplaced = ~F.col("lake_pt").eqNullSafe(month_of("importdatetime"))
    return table.read().select(*ORDER_SUMMARY_COLUMNS, is_misplaced.alias("misplaced"))


MERGE_PARTITION_STAY_SQL = f"""
WITH {ORDER_STATES_SQL}, placed AS (
    SELECT now.* REPLACE (if(was.id IS NULL, now.lake_pt, was.lake_pt) AS lake_pt),
           now.lake_pt AS own_pt
    FROM current_orders now LEFT JOIN copied_orders was ON was.id = now.id
)
SELECT {ORDER_SUMMARY_SQL}, lake_pt IS DISTINCT FROM own_pt AS misplaced FROM placed
"""


def merge_partition_move(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert orders, moving each to its import month partition, and report the previous one."""
    table = load_order_table(spark, sf_dir)
    before_df = table.read().selectExpr(
        "id", "lake_pt AS previous_pt", "true AS was_stored"
    )
    table.upsert(read_table(spark, sf_dir, "order_changes"))
    partition_changed = F.isnotnull("was_stored") & ~F.col("lake_pt").eqNullSafe(
        F.col("previous_pt")
    )
    joined_df = table.read().join(before_df, "id", "left")
    return joined_df.select(
        *ORDER_SUMMARY_COLUMNS, "previous_pt", partition_changed.alias("moved")
    )


MERGE_PARTITION_MOVE_SQL = f"""
WITH {ORDER_STATES_SQL}, was AS (SELECT id AS stored_id, lake_pt AS previous_pt FROM copied_orders)
SELECT {ORDER_SUMMARY_SQL}, previous_pt,
       stored_id IS NOT NULL AND lake_pt IS DISTINCT FROM previous_pt AS moved
FROM current_orders LEFT JOIN was ON stored_id = id
"""


def merge_hard_delete(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert three batches with hard deletes; late, stale updates never restore deleted orders."""
    table = load_order_table(spark, sf_dir, replace(ORDERS, hard_delete=True))
    changes_df = read_table(spark, sf_dir, "order_changes")
    for batch_df in split_by_capture_time(
        changes_df, date(2024, 5, 21), date(2024, 6, 10)
    ):
        table.upsert(batch_df)
    return table.read().select(*ORDER_SUMMARY_COLUMNS)


MERGE_HARD_DELETE_SQL = f"""
WITH {ORDER_STATES_SQL} SELECT {ORDER_SUMMARY_SQL} FROM current_orders WHERE {LIVE_SQL}
"""


def merge_on_read_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert into a merge-on-read table and expose its live rows as the ``live_orders`` view."""
    table = load_order_table(
        spark, sf_dir, replace(ORDERS, table_type=TableType.MERGE_ON_READ)
    )
    delta_commit = table.upsert(read_table(spark, sf_dir, "order_changes"))
    live_df = table.read(bookkeeping=True).filter(is_live())
    view_df = live_df.withColumn("pending", F.col(COMMIT_COLUMN) == delta_commit.number)
    view_df.createOrReplaceTempView("live_orders")
    return spark.table("live_orders").select(*ORDER_SUMMARY_COLUMNS, "pending")


MERGE_ON_READ_VIEW_SQL = f"""
WITH {ORDER_STATES_SQL}
SELECT {ORDER_SUMMARY_SQL}, primaryid IS NOT NULL AS pending FROM current_orders WHERE {LIVE_SQL}
"""


def merge_touched_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the changes and report which partitions were created, dropped, rewritten or kept."""
    table = load_order_table(spark, sf_dir)
    load_commit = table.storage.commit()
    upsert_commit = table.upsert(read_table(spark, sf_dir, "order_changes"))
    return partition_report(table, load_commit.number, upsert_commit.number)


MERGE_TOUCHED_PARTITIONS_SQL = f"""
WITH {ORDER_STATES_SQL}, both_states AS (
    SELECT id, lake_pt, false AS is_new FROM copied_orders
    UNION ALL SELECT id, lake_pt, true FROM current_orders
)
SELECT lake_pt, count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_after,
       CASE WHEN rows_before = 0 THEN 'created' WHEN rows_after = 0 THEN 'dropped'
            WHEN count(primaryid) > 0 THEN 'rewritten' ELSE 'kept' END AS outcome
FROM both_states JOIN (SELECT id, primaryid FROM current_orders) USING (id) GROUP BY lake_pt
"""
