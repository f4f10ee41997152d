"""Streaming queries over the retailer's CDC feeds."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.times import day_of
from lakeferry.lake.layout import Lake
from lakeferry.lake.table import LakeTable, to_lake_rows
from lakeferry.plans.bootstrap import bootstrap
from lakeferry.plans.schemas import register_schema
from lakeferry.queries.retail import (
    JUNE_START,
    LABELS,
    LOG_COLUMNS,
    ORDER_LOG,
    STREAMED_ORDERS,
    VERSION_COLUMN,
    label_topic,
)
from lakeferry.queries.shared_sql import (
    LAKE_LABELS_SQL,
    LIVE_SQL,
    ORDER_STATES_SQL,
    build_lake_labels_sql,
)
from lakeferry.sources.parquet import read_table, table_path
from lakeferry.sources.topic import MESSAGE_SCHEMA
from lakeferry.spec import TableSpec
from lakeferry.streaming.archive import archive_topic
from lakeferry.streaming.orders import (
    CHANGES_ENRICHED,
    CHANGES_SEEN,
    TOTALS_CHANGE_COLUMNS,
    TOTALS_INPUT,
    count_changes_hourly,
    enrich_changes,
    maintain_live_totals,
)
from lakeferry.streaming.quarantine import reprocess_quarantined
from lakeferry.streaming.replay import replay_table
from lakeferry.streaming.runner import RUN_ONCE, StreamOptions
from lakeferry.streaming.upsert import apply_topic, upsert_stream

_NUM_BATCHES = 3
_FIRST_BATCH_ONLY = StreamOptions(max_batches=1)

# First date on which label messages include the brand field.
_BRAND_ADDED_DATE = date(2024, 6, 10)

# Label fields whose invalid values should not block a change from being applied.
_NON_CRITICAL_FIELDS = ("enabled", "marketprice")


def load_and_stream_labels(lake: Lake, sf_dir: str, spec: TableSpec) -> LakeTable:
    """Bootstrap the label table for ``spec`` from the full snapshot, then apply its topic."""
    snapshot_df = read_table(lake.spark, sf_dir, "label_copy")
    bootstrap(lake, spec, snapshot_df, precombine=True)
    register_schema(lake, spec.qualified_name, to_lake_rows(snapshot_df, LABELS))
    return apply_topic(lake, spec, label_topic(lake.spark, sf_dir).stream())


def apply_topic_to_lake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the labels, then decode their topic with the registered schema and upsert it."""
    spec = replace(LABELS, name="label_streamed")
    return load_and_stream_labels(Lake.temporary(spark), sf_dir, spec).read()


APPLY_TOPIC_TO_LAKE_SQL = f"""
WITH {LAKE_LABELS_SQL}
SELECT * EXCLUDE (topic_partition, topic_offset, sent_at, payload, object, bad_fields)
FROM lake_labels
"""


def replay_quarantined_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the label topic, then reprocess quarantined messages with only non-critical errors.

    An up-to-date label that lacks a non-critical value is preferable to a stale one.
    """
    lake = Lake.temporary(spark)
    table = load_and_stream_labels(lake, sf_dir, replace(LABELS, name="label_replayed"))
    updated_table = reprocess_quarantined(lake, table.spec, _NON_CRITICAL_FIELDS)
    return updated_table.read().select(
        "labelid", VERSION_COLUMN, "title", *_NON_CRITICAL_FIELDS, "sysevent"
    )


_RELEASABLE_SQL = f"""(
    FROM messages WHERE labelid IS NOT NULL
    AND (bad_fields IS NULL OR list_has_all({list(_NON_CRITICAL_FIELDS)}, string_split(bad_fields, ',')))
)"""

REPLAY_QUARANTINED_MESSAGES_SQL = f"""
WITH {build_lake_labels_sql(_RELEASABLE_SQL)}
SELECT labelid, modifytimestamp, title, {", ".join(_NON_CRITICAL_FIELDS)}, sysevent FROM lake_labels
"""


def upsert_with_added_field(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the label topic in two runs, evolving the schema to add ``brand`` in between."""
    lake = Lake.temporary(spark)
    spec = replace(LABELS, name="label_branded")
    table = bootstrap(
        lake, spec, read_table(spark, sf_dir, "label_copy"), precombine=True
    )
    messages_df = label_topic(spark, sf_dir).read()

    def ingest_batch(schema_df: DataFrame, batch_df: DataFrame) -> None:
        register_schema(lake, spec.qualified_name, schema_df)
        lake.topic(spec.qualified_name).append(batch_df)
        apply_topic(lake, spec)

    predates_brand = day_of("sent_at") < _BRAND_ADDED_DATE
    ingest_batch(table.read(), messages_df.filter(predates_brand))
    ingest_batch(
        table.read().withColumn("brand", F.lit(None).cast("string")),
        messages_df.filter(~predates_brand),
    )
    return table.read().select(
        "labelid", VERSION_COLUMN, "title", "marketprice", "sysevent", "brand"
    )


UPSERT_WITH_ADDED_FIELD_SQL = f"""
WITH {LAKE_LABELS_SQL}
SELECT labelid, modifytimestamp, title, marketprice, sysevent,
       CASE WHEN sent_at >= '2024-06-10' THEN json_extract_string(object, 'brand') END AS brand
FROM lake_labels
"""


def stream_upsert_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the orders and upsert their change stream, restarting after the first micro-batch.

    Batches are appended as pending changes. A monthly partition is compacted only once enough
    of them accumulate.
    """
    lake = Lake.temporary(spark)
    spec = replace(STREAMED_ORDERS, name="order_streamed")
    bootstrap(lake, spec, read_table(spark, sf_dir, "order_headers"), precombine=True)
    for options in (_FIRST_BATCH_ONLY, RUN_ONCE):
        table = lake.open(spec.name)
        changes_df = replay_table(
            table_path(sf_dir, "order_changes"), table.storage, _NUM_BATCHES
        )
        upsert_stream(changes_df, table, options)
    table.sync_catalog()
    return table.read().drop(*LOG_COLUMNS)


STREAM_UPSERT_ORDERS_SQL = f"""
WITH {ORDER_STATES_SQL} SELECT * EXCLUDE (primaryid, updatetime, captured) FROM current_orders
"""


def ingest_change_log_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bulk-load the order log through May, then stream the full log without storing duplicates."""
    backfill_df = read_table(spark, sf_dir, "order_changes").filter(
        day_of("updatetime") < JUNE_START
    )
    spec = replace(ORDER_LOG, name="order_log_streamed")
    table = bootstrap(Lake.temporary(spark), spec, backfill_df, precombine=True)
    upsert_stream(
        replay_table(table_path(sf_dir, "order_changes"), table.storage), table
    )
    table.sync_catalog()
    return table.read()


INGEST_CHANGE_LOG_TABLE_SQL = """
SELECT DISTINCT *, strftime(updatetime, '%Y-%m') AS lake_pt FROM order_changes
"""


def stream_land_topic_exactly_once(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the label topic exactly once across several micro-batches and a restart.

    The job stops after the first batch is written but before Spark commits it to the checkpoint.
    The next run recreates the stream and must not append that batch again.
    """
    lake = Lake.temporary(spark)
    table_name = "label_topic_archive"
    path = table_path(sf_dir, "label_topic")
    for options in (_FIRST_BATCH_ONLY, RUN_ONCE):
        messages_df = replay_table(
            path, lake.storage(table_name), _NUM_BATCHES, MESSAGE_SCHEMA.names
        )
        archive = archive_topic(lake, table_name, messages_df, options)
    return archive.read()


STREAM_LAND_TOPIC_EXACTLY_ONCE_SQL = """
SELECT topic_partition, topic_offset, sent_at, payload, CAST(sent_at AS DATE) AS sent_day
FROM label_topic
"""


def stream_hourly_change_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count deduplicated inserts, updates and deletes per hour of event time."""
    lake = Lake.temporary(spark)
    changes_df = replay_table(
        table_path(sf_dir, "order_changes"), lake.storage(CHANGES_SEEN)
    )
    return count_changes_hourly(lake, changes_df)


STREAM_HOURLY_CHANGE_COUNTS_SQL = """
SELECT date_trunc('hour', updatetime) AS hour_start, count(*) AS changes,
       count(*) FILTER (sysevent = 'INSERT') AS inserts,
       count(*) FILTER (sysevent = 'UPDATE') AS updates,
       count(*) FILTER (sysevent = 'DELETE') AS deletes,
       changes - inserts - updates - deletes AS unmarked, max(modifytimestamp) AS max_version
FROM (SELECT DISTINCT * FROM order_changes) GROUP BY hour_start
"""


def stream_live_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish non-deleted order counts and amounts per country and state after each batch."""
    lake = Lake.temporary(spark)
    path = table_path(sf_dir, "order_changes")
    changes_df = replay_table(
        path, lake.storage(TOTALS_INPUT), _NUM_BATCHES, TOTALS_CHANGE_COLUMNS
    )
    return maintain_live_totals(
        lake, read_table(spark, sf_dir, "order_headers"), changes_df
    )


STREAM_LIVE_TOTALS_SQL = f"""
WITH {ORDER_STATES_SQL}
SELECT countryid, stateid, count(*) AS order_count, sum(totalprice) AS amount
FROM current_orders WHERE {LIVE_SQL} GROUP BY ALL
"""


def stream_enrich_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish deduplicated order changes enriched with shop, platform name and state name."""
    lake = Lake.temporary(spark)
    enriched_table = enrich_changes(
        lake,
        replay_table(
            table_path(sf_dir, "order_changes"), lake.storage(CHANGES_ENRICHED)
        ),
        read_table(spark, sf_dir, "shops"),
        read_table(spark, sf_dir, "code_names"),
    )
    return enriched_table.read().drop(enriched_table.spec.partition)


STREAM_ENRICH_CHANGES_SQL = """
WITH shop AS (
    SELECT upper(trim(shop_name, ' ')) AS shop_key, shop_id, category FROM shops
    WHERE companyid = 6 AND shop_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shop_key ORDER BY shop_id, category NULLS LAST) = 1
)
SELECT DISTINCT primaryid, id, updatetime, sysevent, totalprice, shop_id, category AS platform_id,
       platform.code_name AS platform_name, state.code_name AS state_name
FROM order_changes LEFT JOIN shop ON shop_key = upper(trim(detailshop, ' '))
LEFT JOIN code_names platform ON platform.kind = 'platform' AND platform.code_id = category
LEFT JOIN code_names state ON state.kind = 'state' AND state.code_id = stateid
"""
