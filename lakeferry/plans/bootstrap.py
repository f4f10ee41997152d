"""Full loads that initialize or rebuild a lake table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.cursors import highest_cursor
from lakeferry.lake.layout import Lake
from lakeferry.lake.table import LOADED_AT, LakeTable, to_lake_rows
from lakeferry.operators.profile import compute_high_water_mark
from lakeferry.plans.extract import to_change_records
from lakeferry.plans.schemas import register_schema
from lakeferry.spec import TableSpec
from lakeferry.streaming.upsert import STREAM_START

TOPIC_START = {0: 0}

# Commit property: the maximum version in a live source before the load started.
COMPLETE_UNTIL = "complete_until"


def bootstrap(
    lake: Lake,
    spec: TableSpec,
    df: DataFrame,
    *,
    precombine: bool = False,
    stream_start: Mapping[int, int] = TOPIC_START,
    live: bool = False,
) -> LakeTable:
    """Overwrite the table defined by ``spec`` with ``df`` and register it in the catalog.

    ``stream_start`` holds the starting offset for each topic partition and is stored in the same
    commit. The default replays the whole topic, which is safe as long as the ordering column
    resolves conflicts.

    A ``live`` source may change during the read, so its maximum version is recorded first: the
    load is only complete up to that version.
    """
    table = lake.table(spec)
    start_offsets = {
        str(partition): offset for partition, offset in stream_start.items()
    }
    properties = {STREAM_START: start_offsets}
    if live:
        properties[COMPLETE_UNTIL] = highest_cursor(
            to_lake_rows(df, spec), spec.ordering
        )
    table.load(df, properties, precombine=precombine)
    table.sync_catalog()
    return table


def store_high_water_mark(
    lake: Lake, table: LakeTable, time: str | None = None
) -> None:
    """Store the last full load's maximum ordering value as the starting point for extraction.

    The value comes from the loaded snapshot because the source may have changed since the load.
    """
    properties = table.storage.existing_commit().properties
    mark_df = compute_high_water_mark(
        table.read(properties[LOADED_AT]), table.spec.ordering, time
    )
    if COMPLETE_UNTIL in properties:
        mark_df = mark_df.withColumn(
            "max_version", F.lit(properties[COMPLETE_UNTIL]).cast("bigint")
        )
    lake.marks.store({table.spec.qualified_name: mark_df})


def full_sync(
    lake: Lake, spec: TableSpec, source: DataFrame, time: str | None = None
) -> LakeTable:
    """Copy a source database table into the lake, with its wire schema and high-water mark.

    The source stays available to SQL as the temporary view ``<table>_source``.
    """
    view_name = f"{spec.name}_source"
    source.createOrReplaceTempView(view_name)
    register_schema(lake, spec.qualified_name, to_change_records(source, spec))
    table = bootstrap(lake, spec, lake.spark.table(view_name), live=True)
    store_high_water_mark(lake, table, time)
    return table
