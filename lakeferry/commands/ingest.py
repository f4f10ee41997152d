"""Commands that ingest tables into the lake and keep them in sync with their sources."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from lakeferry.functions.cursors import cursor_number
from lakeferry.lake.layout import Lake
from lakeferry.lake.table import LakeTable
from lakeferry.operators.paging import page_bounds, rows_after
from lakeferry.plans import many_tables
from lakeferry.plans.bootstrap import TOPIC_START, bootstrap, full_sync
from lakeferry.plans.configured import (
    Source,
    Table,
    read_messages,
    read_source,
    resolve_table_spec,
)
from lakeferry.plans.extract import (
    PAGE_SIZE,
    TEST_PAGE_SIZE,
    TOPIC_PARTITIONS,
    Cursor,
    extract_changes,
    trial_page,
)
from lakeferry.plans.onboard import onboard, onboard_tables
from lakeferry.plans.positions import store_positions, read_stored_offsets
from lakeferry.plans.schemas import register_query_schema
from lakeferry.sources.versioned import Commit
from lakeferry.spec import split_table_name
from lakeferry.streaming.archive import archive_topic
from lakeferry.streaming.runner import StreamOptions
from lakeferry.streaming.upsert import apply_topic, stream_start


def bootstrap_table(
    lake: Lake,
    source: Source,
    table: Table,
    precombine: bool = False,
    from_stored_positions: bool = False,
) -> LakeTable:
    """Overwrite a lake table with a full snapshot of its source."""
    spec = resolve_table_spec(lake, table)
    source_df = read_source(lake.spark, source)
    start_offsets = (
        read_stored_offsets(lake, spec.qualified_name)
        if from_stored_positions
        else TOPIC_START
    )
    return bootstrap(
        lake, spec, source_df, precombine=precombine, stream_start=start_offsets
    )


def copy_from_source(
    lake: Lake, source: Source, table: Table, time: str | None = None
) -> LakeTable:
    """Run a full load of a database table and store its wire schema and high-water mark."""
    return full_sync(
        lake, resolve_table_spec(lake, table), read_source(lake.spark, source), time
    )


def register_schema(lake: Lake, query: str, name: str) -> DataFrame:
    """Register the schema of a query's result as a table's wire schema."""
    database, table = split_table_name(name)
    return register_query_schema(lake, query, table, database)


def store_topic_positions(
    lake: Lake, name: str, messages: Source, loaded_until: str
) -> DataFrame:
    """Store the topic offsets to resume from after loading all data sent before a given date."""
    topic = ".".join(split_table_name(name))
    cutoff_date = date.fromisoformat(loaded_until)
    return store_positions(lake, topic, read_source(lake.spark, messages), cutoff_date)


def show_trial_page(
    lake: Lake,
    source: Source,
    table: Table,
    offset: int,
    page_size: int = TEST_PAGE_SIZE,
) -> DataFrame:
    """Preview the page that the extractor would publish after an offset."""
    return trial_page(
        read_source(lake.spark, source),
        resolve_table_spec(lake, table),
        offset,
        page_size,
    )


def plan_pages(
    lake: Lake,
    source: Source,
    cursor: str,
    time: str,
    offset: int,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """List the cursor range and time span of every page after an offset."""
    incremental_df = rows_after(read_source(lake.spark, source), cursor, offset)
    with_cursor_df = incremental_df.withColumn(
        "_cursor", cursor_number(incremental_df, cursor)
    )
    return page_bounds(with_cursor_df, "_cursor", time, offset, page_size)


def extract(
    lake: Lake,
    source: Source,
    table: Table,
    page_size: int = PAGE_SIZE,
    partitions: int = TOPIC_PARTITIONS,
) -> Cursor:
    """Publish a source's changed rows to the table's topic folder."""
    source_df = read_source(lake.spark, source)
    return extract_changes(
        lake, resolve_table_spec(lake, table), source_df, page_size, partitions
    )


def apply(
    lake: Lake,
    table: Table,
    topic: Mapping | None = None,
    interval: str | None = None,
    max_batches: int | None = None,
) -> LakeTable:
    """Upsert new messages from a table's topic."""
    spec = resolve_table_spec(lake, table)
    messages = (
        read_messages(lake.spark, topic, stream_start(lake.table(spec)))
        if topic
        else None
    )
    options = StreamOptions(interval=interval, max_batches=max_batches)
    return apply_topic(lake, spec, messages, options)


def archive(
    lake: Lake, name: str, topic: Mapping, interval: str | None = None
) -> Commit:
    """Append new raw messages from a topic to a date-partitioned table."""
    messages = read_messages(lake.spark, topic)
    return archive_topic(
        lake, name, messages, StreamOptions(interval=interval)
    ).commit()


def onboard_table(
    lake: Lake, source: Source, table: Table, full_copy: Source | None = None
) -> LakeTable:
    """Load a table, register its schema, then extract and apply its changes."""
    snapshot_df = read_source(lake.spark, full_copy) if full_copy else None
    return onboard(
        lake,
        resolve_table_spec(lake, table),
        read_source(lake.spark, source),
        snapshot_df,
    )


def onboard_many(lake: Lake, tables: Sequence[Mapping]) -> list[LakeTable]:
    """Onboard each configured table from its incremental source and optional full snapshot."""
    configs = [many_tables.TableConfig.from_dict(entry) for entry in tables]
    return onboard_tables(lake, configs, partial(read_source, lake.spark))


def bootstrap_tables(lake: Lake, tables: Sequence[Mapping]) -> list[LakeTable]:
    """Overwrite each configured table with its full snapshot."""
    configs = [many_tables.TableConfig.from_dict(entry) for entry in tables]
    return many_tables.bootstrap_tables(lake, configs, partial(read_source, lake.spark))


def sync_tables(lake: Lake, tables: Sequence[Mapping]) -> list[LakeTable]:
    """Upsert new rows into each configured table."""
    configs = [many_tables.TableConfig.from_dict(entry) for entry in tables]
    return many_tables.sync_tables(lake, configs, partial(read_source, lake.spark))
