"""Order history queries derived from the order change log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.envelope import (
    capture_time,
    captured_before,
    is_live,
    is_tombstone,
)
from lakeferry.functions.times import day_of, truncate_to_hour
from lakeferry.lake.table import to_lake_rows
from lakeferry.operators import history
from lakeferry.operators.latest import get_latest_per_key
from lakeferry.queries.retail import (
    JUNE_START,
    ORDER_RANK_COLUMNS,
    ORDER_SUMMARY_COLUMNS,
    ORDERS,
    VERSION_COLUMN,
    current_orders,
    read_order_versions,
)
from lakeferry.queries.shared_sql import LIVE_SQL, ORDER_RANK_SQL, ORDER_STATES_SQL
from lakeferry.sources.parquet import read_table


def changes_between_commits(
    spark: SparkSession, sf_dir: str, since: date = JUNE_START
) -> DataFrame:
    """Return the net inserts, updates and deletes from changes captured on or after ``since``."""
    baseline_df = read_order_versions(spark, sf_dir).filter(
        F.isnull("primaryid") | captured_before(since)
    )
    return history.net_changes(
        get_latest_per_key(baseline_df, ORDERS.key, ORDER_RANK_COLUMNS),
        current_orders(spark, sf_dir),
        ORDERS.key,
        identity=ORDER_RANK_COLUMNS,
        values=[VERSION_COLUMN, "stateid", "totalprice"],
    )


CHANGES_BETWEEN_COMMITS_SQL = f"""
WITH {ORDER_STATES_SQL}
SELECT coalesce(a.id, b.id) AS id,
       CASE WHEN a.id IS NULL THEN 'insert' WHEN b.id IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       a.modifytimestamp AS old_modifytimestamp, b.modifytimestamp AS new_modifytimestamp,
       a.stateid AS old_stateid, b.stateid AS new_stateid,
       a.totalprice AS old_totalprice, b.totalprice AS new_totalprice
FROM (FROM orders_before_june WHERE {LIVE_SQL}) a
FULL JOIN (FROM current_orders WHERE {LIVE_SQL}) b ON a.id = b.id
WHERE a.id IS NULL OR b.id IS NULL OR a.primaryid IS DISTINCT FROM b.primaryid
"""


def order_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return SCD Type 2 validity intervals for each order's state, price and deletion flag."""
    changes_df = read_table(spark, sf_dir, "order_changes").withColumn(
        "deleted", is_tombstone()
    )
    tracked_columns = ["stateid", "totalprice", "deleted"]
    return history.validity_intervals(
        changes_df, ORDERS.key, "updatetime", "primaryid", tracked_columns
    )


ORDER_VERSION_HISTORY_SQL = f"""
WITH log AS (
    SELECT DISTINCT id, updatetime, primaryid, stateid, totalprice, NOT {LIVE_SQL} AS deleted
    FROM order_changes
), marked AS (
    SELECT *, (stateid, totalprice, deleted) IS DISTINCT FROM lag((stateid, totalprice, deleted))
              OVER (PARTITION BY id ORDER BY updatetime, primaryid) AS opens
    FROM log
), numbered AS (
    SELECT *, count(*) FILTER (opens)
              OVER (PARTITION BY id ORDER BY updatetime, primaryid) AS version_no
    FROM marked
)
SELECT id, version_no, stateid, totalprice, deleted, min(updatetime) AS valid_from,
       lead(min(updatetime)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
       count(*) AS changes
FROM numbered GROUP BY id, version_no, stateid, totalprice, deleted
"""


def order_state_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return order state transition counts and the time spent in the previous state."""
    changes_df = read_table(spark, sf_dir, "order_changes").filter(is_live())
    transitions_df = history.state_transitions(
        changes_df, ORDERS.key, "updatetime", "primaryid", "stateid"
    )
    return transitions_df.withColumnRenamed("key_count", "order_count")


ORDER_STATE_TRANSITIONS_SQL = f"""
WITH stays AS (
    SELECT * FROM (SELECT DISTINCT * FROM order_changes WHERE stateid IS NOT NULL AND {LIVE_SQL})
    QUALIFY stateid IS DISTINCT FROM lag(stateid)
            OVER (PARTITION BY id ORDER BY updatetime, primaryid)
), moves AS (
    SELECT id, stateid AS from_state, lead(stateid) OVER life AS to_state,
           (epoch_us(lead(updatetime) OVER life) - epoch_us(updatetime)) // 1000000 AS duration
    FROM stays WINDOW life AS (PARTITION BY id ORDER BY updatetime, primaryid)
)
SELECT from_state, to_state, count(*) AS transitions, count(DISTINCT id) AS order_count,
       CAST(sum(duration) AS BIGINT) AS total_seconds, max(duration) AS max_seconds
FROM moves WHERE to_state IS NOT NULL GROUP BY ALL
"""


def late_change_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return late-arriving changes that would overwrite a newer version of the same order."""
    changes_df = read_table(spark, sf_dir, "order_changes")
    return history.find_out_of_order_changes(
        changes_df, ORDERS.key, VERSION_COLUMN, "updatetime", "primaryid"
    )


LATE_CHANGE_REPORT_SQL = """
SELECT primaryid, id, modifytimestamp, max(modifytimestamp) OVER earlier AS newest_seen,
       record_timemillis - epoch_ms(date_trunc('millisecond', updatetime)) AS delay_ms,
       coalesce(max(modifytimestamp) FILTER (sysevent = 'DELETE') OVER earlier > modifytimestamp,
                false) AS after_delete
FROM (SELECT DISTINCT * FROM order_changes WHERE modifytimestamp IS NOT NULL)
WINDOW earlier AS (PARTITION BY id ORDER BY record_timemillis, primaryid
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY newest_seen > modifytimestamp
"""


def daily_merge_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count received, inserted, updated, stale and deleted rows for one upsert per capture day."""
    return history.merge_statistics(
        read_table(spark, sf_dir, "order_headers"),
        read_table(spark, sf_dir, "order_changes"),
        ORDERS.key,
        ORDER_RANK_COLUMNS,
        batch=day_of(capture_time()),
    ).withColumnRenamed("batch", "batch_day")


DAILY_MERGE_STATISTICS_SQL = f"""
WITH {ORDER_STATES_SQL}, ranked AS (
    SELECT id, sysevent, CAST(captured AS DATE) AS batch_day,
           dense_rank() OVER (PARTITION BY id ORDER BY {ORDER_RANK_SQL}) AS place
    FROM versions
), candidates AS (
    SELECT batch_day, count(*) AS deliveries, min(place) AS offered,
           arg_min(NOT {LIVE_SQL}, place) AS deletes,
           min(min(place)) OVER (PARTITION BY id ORDER BY batch_day NULLS FIRST
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held
    FROM ranked GROUP BY id, batch_day
)
SELECT batch_day, CAST(sum(deliveries) AS BIGINT) AS received, count(*) AS key_count,
       count(*) FILTER (held IS NULL) AS inserted, count(*) FILTER (offered < held) AS updated,
       count(*) FILTER (offered >= held) AS stale,
       count(*) FILTER (deletes AND (held IS NULL OR offered < held)) AS deleted
FROM candidates WHERE batch_day IS NOT NULL GROUP BY ALL
"""


def replay_hourly_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the changes as hourly last-write-wins upserts and flag orders that end up outdated."""
    return history.replay_by_arrival(
        to_lake_rows(read_table(spark, sf_dir, "order_headers"), ORDERS),
        to_lake_rows(read_table(spark, sf_dir, "order_changes"), ORDERS),
        ORDERS.key,
        ORDER_RANK_COLUMNS,
        batch=truncate_to_hour(capture_time()),
        partition=ORDERS.partition,
        columns=ORDER_SUMMARY_COLUMNS,
    )


REPLAY_HOURLY_BATCHES_SQL = f"""
WITH {ORDER_STATES_SQL}, written AS (
    SELECT *, date_trunc('hour', captured) AS batch FROM versions
    QUALIFY row_number() OVER (PARTITION BY id, batch ORDER BY {ORDER_RANK_SQL}) = 1
)
SELECT id, modifytimestamp, sysevent, stateid, totalprice, importdatetime,
       first_value(lake_pt) OVER (PARTITION BY id ORDER BY batch NULLS FIRST) AS lake_pt,
       count(batch) OVER (PARTITION BY id) AS batches,
       modifytimestamp IS DISTINCT FROM max(modifytimestamp) OVER (PARTITION BY id) AS outdated
FROM written QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch DESC NULLS LAST) = 1
"""
