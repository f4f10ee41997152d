"""Keep a lake table in sync with a stream of typed changes or a topic of change messages."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import map_code
from lakeferry.lake.bookkeeping import POSITION_COLUMNS
from lakeferry.lake.layout import Lake
from lakeferry.lake.table import LOADED_AT, LakeTable
from lakeferry.operators.wire import (
    get_invalid_messages,
    get_valid_records,
    decode_and_validate,
)
from lakeferry.sources.files import Folder
from lakeferry.spec import TableSpec
from lakeferry.streaming.quarantine import get_quarantine_table
from lakeferry.streaming.runner import RUN_ONCE, Receipt, StreamOptions, run_stream
from lakeferry.workspace import checkpoint_eagerly

# Commit property: the first offset not covered by the last full load, per topic partition.
STREAM_START = "stream_start"


def upsert_stream(
    changes: DataFrame,
    table: LakeTable,
    options: StreamOptions = RUN_ONCE,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Upsert a stream of full row images into ``table``, resuming where the last run stopped.

    ``transform`` is applied to each batch first. The table is created if it does not exist.
    """

    def write_batch(batch_df: DataFrame, receipt: Receipt) -> None:
        table.upsert(transform(batch_df), receipt)

    run_stream(
        changes,
        table.storage,
        _get_checkpoint_folder(table, "changes"),
        write_batch,
        options,
    )


def apply_topic(
    lake: Lake,
    spec: TableSpec,
    messages: DataFrame | None = None,
    options: StreamOptions = RUN_ONCE,
) -> LakeTable:
    """Decode a stream of ``messages`` with the table's latest registered schema and upsert it.

    If ``messages`` is omitted, the table's topic folder is read. The first run starts at the offsets
    recorded by the table's full load, or else at the earliest message. Invalid messages are
    quarantined, and the catalog is synced after every batch.
    """
    table = lake.table(spec)
    quarantine = get_quarantine_table(lake, spec)
    if messages is None:
        messages = lake.topic(spec.qualified_name).stream()
    messages = _filter_from_offsets(messages, stream_start(table))

    def write_batch(batch_df: DataFrame, receipt: Receipt) -> None:
        schema = lake.registry.columns(spec.qualified_name)
        invalid_payload = F.when(F.isnotnull("reason"), F.col("payload"))
        decoded_df = checkpoint_eagerly(
            decode_and_validate(batch_df, schema, spec.key).withColumn(
                "payload", invalid_payload
            )
        )
        # The quarantine write is idempotent and runs first, so a failure between the writes is safe.
        if get_invalid_messages(decoded_df).count():
            quarantine.upsert(get_invalid_messages(decoded_df))
        changes = get_valid_records(decoded_df).withColumnsRenamed(POSITION_COLUMNS)
        table.upsert(changes, receipt, stable=True)

    options = options.preceded_by(table.sync_catalog)
    run_stream(
        messages,
        table.storage,
        _get_checkpoint_folder(table, "topic"),
        write_batch,
        options,
    )
    return table


def stream_start(table: LakeTable) -> dict[int, int]:
    """Return the first offset not covered by the table's last full load, per topic partition."""
    start_offsets = table.storage.commit().properties.get(STREAM_START, {})
    return {int(partition): offset for partition, offset in start_offsets.items()}


def _filter_from_offsets(
    messages: DataFrame, start_offsets: Mapping[int, int]
) -> DataFrame:
    """Skip messages before ``start_offsets``; unlisted partitions are read in full."""
    positive_offsets = {
        partition: offset for partition, offset in start_offsets.items() if offset > 0
    }
    if not positive_offsets:
        return messages
    return messages.filter(
        F.col("topic_offset") >= map_code("topic_partition", positive_offsets, 0)
    )


def _get_checkpoint_folder(table: LakeTable, stream_name: str) -> Folder:
    """Return a separate checkpoint folder per full load, since a load discards all streamed changes."""
    loaded_at = table.storage.commit().properties.get(LOADED_AT, "none")
    return table.storage.folder / f"checkpoints/{stream_name}_after_load_{loaded_at}"
