"""Incremental extraction: publish a source table's changed rows to its topic, page by page.

One Spark job encodes all pending pages in parallel. They are then published in order, each with a
rename followed by a cursor entry, so the cost of a run does not multiply with the page count.

Messages are partitioned by key, which preserves the order of changes to each row.
"""

import logging
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import quoted, struct_of
from lakeferry.functions.cursors import (
    checksum,
    cursor_number,
    highest_cursor,
    is_time_column,
)
from lakeferry.functions.times import utc_now
from lakeferry.lake.layout import Lake
from lakeferry.lake.table import to_lake_rows
from lakeferry.operators.paging import (
    get_next_page,
    add_page_columns,
    rows_after,
    filter_up_to_cursor,
)
from lakeferry.operators.projection import fill_envelope_defaults
from lakeferry.operators.wire import encode_wire_columns
from lakeferry.sources.files import Folder, Journal
from lakeferry.sources.topic import FolderTopic
from lakeferry.spec import TableSpec
from lakeferry.workspace import checkpoint_eagerly

PAGE_SIZE = 100_000
TEST_PAGE_SIZE = 100
TOPIC_PARTITIONS = 8

_LAYOUT = "_layout.json"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Cursor:
    """Extraction progress: the published page and message counts, and the last published version.

    For time-based versions, ``last_rows`` is a checksum of the rows at the last version.
    After the last page of a run, ``offsets`` holds the next offset of each topic partition.
    """

    pages: int
    messages: int
    version: int | None
    last_rows: int | None = field(default=None, compare=False, repr=False)
    offsets: list[int] | None = field(default=None, compare=False, repr=False)


def to_change_records(source: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert rows to change records: partition column first, numeric version, default envelope."""
    records_df = to_lake_rows(
        fill_envelope_defaults(source), replace(spec, times_as_text=False)
    )
    data_cols = [
        name for name in records_df.columns if name.lower() != spec.partition.lower()
    ]
    return records_df.selectExpr(*map(quoted, [spec.partition, *data_cols]))


def trial_page(
    source: DataFrame,
    spec: TableSpec,
    offset: int | None,
    page_size: int = TEST_PAGE_SIZE,
) -> DataFrame:
    """Return the page of records after ``offset`` in the ordering column, without publishing it."""
    records_df = to_change_records(rows_after(source, spec.ordering, offset), spec)
    return get_next_page(records_df, spec.ordering, offset, page_size)


def extract_changes(
    lake: Lake,
    spec: TableSpec,
    source: DataFrame,
    page_size: int = PAGE_SIZE,
    partitions: int = TOPIC_PARTITIONS,
) -> Cursor:
    """Publish all rows of ``source`` after the current cursor and return the new cursor.

    The first run starts at the table's stored high-water mark, or at the beginning without one.
    It also pins the topic's number of ``partitions``, so that keys never change partition.

    Unlike a row version, a timestamp can be shared with a later row. Rows at a time-based cursor
    are therefore republished, unless they exactly match the rows that ended the last page.
    """
    page_log = _PageLog(lake.topic(spec.qualified_name))
    cursor = get_current_cursor(lake, spec)
    is_time_cursor, offsets = is_time_column(
        source, spec.ordering
    ), page_log.next_offsets(cursor, partitions)
    # The database can change while its ranges are read. All versions up to the maximum taken
    # beforehand are seen; higher versions may have gaps, so defer them to the next run.
    upper_bound = highest_cursor(source, spec.ordering)
    changes_df = rows_after(
        source, spec.ordering, cursor.version, inclusive=is_time_cursor
    )
    changes_df = filter_up_to_cursor(changes_df, spec.ordering, upper_bound)
    payloads_df = checkpoint_eagerly(_build_payloads(changes_df, spec, len(offsets)))

    bound_checksum = None
    if is_time_cursor:
        cursor_checksum, bound_checksum = payloads_df.agg(
            _checksum_at_version(cursor.version), _checksum_at_version(upper_bound)
        ).first()
        if cursor_checksum == cursor.last_rows:
            payloads_df = rows_after(payloads_df, "version", cursor.version)
    partition_counts = dict(payloads_df.groupBy("topic_partition").count().collect())
    if not partition_counts:
        return cursor
    staging_dir = page_log.topic.new_draft()
    paged_df = _build_paged_messages(payloads_df, cursor, offsets, page_size)
    paged_df.write.partitionBy("until").parquet(staging_dir.uri)

    page_ends = [
        name.removeprefix("until=")
        for name in staging_dir.names()
        if name.startswith("until=")
    ]
    total_messages = cursor.messages + sum(partition_counts.values())
    offsets = [
        offset + partition_counts.get(partition, 0)
        for partition, offset in enumerate(offsets)
    ]
    for message_count, version in sorted(
        tuple(map(int, end.split("_"))) for end in page_ends
    ):
        cursor = Cursor(
            cursor.pages + 1,
            message_count,
            version,
            last_rows=bound_checksum if version == upper_bound else None,
            offsets=offsets if message_count == total_messages else None,
        )
        page_log.publish(staging_dir / f"until={message_count}_{version}", cursor)
    _log.info("%s is extracted up to %s", spec.qualified_name, cursor)
    return cursor


def get_current_cursor(lake: Lake, spec: TableSpec) -> Cursor:
    """Return the cursor that the table's next extraction starts from."""
    stored_cursor = _PageLog(lake.topic(spec.qualified_name)).recover()
    return stored_cursor or Cursor(0, 0, read_high_water_mark(lake, spec))


def read_high_water_mark(lake: Lake, spec: TableSpec) -> int | None:
    """Return the table's stored high-water mark, or ``None`` if there is none."""
    if not lake.marks.has(spec.qualified_name):
        return None
    return lake.marks.read(spec.qualified_name).first()["max_version"]


def read_published_pages(topic: FolderTopic) -> DataFrame:
    """Read the messages that extraction has published to ``topic``, adding their ``page_no``."""
    page_no = F.regexp_extract(F.input_file_name(), r"/page_([0-9]+)/[^/]+/[^/]+$", 1)
    return topic.spread(topic.read().withColumn("page_no", page_no.try_cast("bigint")))


def _build_payloads(df: DataFrame, spec: TableSpec, partitions: int) -> DataFrame:
    """Build each row's ``payload``, ``topic_partition`` and ``version``.

    The version is computed before wire encoding truncates timestamps.
    """
    records_df = to_change_records(df, spec)
    encoded_df = encode_wire_columns(
        records_df.withColumn("_version", cursor_number(records_df, spec.ordering))
    )
    payload = F.to_json(
        struct_of(name for name in encoded_df.columns if name != "_version")
    )
    # Hash the key as a string so that widening its type does not change its partition.
    partition = F.pmod(F.hash(struct_of(spec.key).cast("string")), F.lit(partitions))
    return encoded_df.select(
        F.col("_version").alias("version"),
        partition.alias("topic_partition"),
        payload.alias("payload"),
    )


def _checksum_at_version(version: int | None) -> Column:
    return checksum(F.col("payload"), F.col("version") == version)


def _build_paged_messages(
    payloads_df: DataFrame, cursor: Cursor, offsets: list[int], page_size: int
) -> DataFrame:
    """Build messages starting at ``offsets``.

    ``until`` holds the cumulative message count and the version at the end of each page.
    """
    first_offset = F.lit(offsets).cast("array<bigint>")[F.col("topic_partition")]
    return add_page_columns(
        payloads_df, "version", page_size, within=["topic_partition"]
    ).select(
        "topic_partition",
        (first_offset + F.col("row_no") - 1).alias("topic_offset"),
        utc_now().alias("sent_at"),
        "payload",
        F.concat_ws("_", F.col("last_row_no") + cursor.messages, "last_value").alias(
            "until"
        ),
    )


class _PageLog:
    """A topic's pages, in folders ``page_<number>/<messages>_<version>``, and their cursors."""

    def __init__(self, topic: FolderTopic) -> None:
        self.topic = topic
        self._cursors = Journal(topic.folder / "_cursors")

    def publish(self, staging_dir: Folder, cursor: Cursor) -> None:
        """Move a staged page into the topic, then commit its cursor."""
        staging_dir.move_to(
            self._page(cursor.pages) / f"{cursor.messages}_{cursor.version}"
        )
        self._cursors.write(cursor.pages - 1, asdict(cursor))

    def recover(self) -> Cursor | None:
        """Return the latest cursor, first recovering any page published but not yet committed."""
        page_count = len(self._cursors)
        for end in self._page(page_count + 1).names():
            self._cursors.write(
                page_count, asdict(Cursor(page_count + 1, *map(int, end.split("_"))))
            )
            page_count += 1
        return Cursor(**self._cursors.read(page_count - 1)) if page_count else None

    def next_offsets(self, cursor: Cursor, partitions: int) -> list[int]:
        """Return each partition's next offset, scanning the topic only after an interrupted run."""
        if partitions < 1:
            raise ValueError(f"a topic has at least one partition, not {partitions}")
        if cursor.offsets:
            return cursor.offsets
        end_offsets = dict(self.topic.ends().collect()) if cursor.messages else {}
        if not self.topic.folder.has(_LAYOUT):
            self.topic.folder.create_json(
                _LAYOUT, {"partitions": len(end_offsets) or partitions}
            )
        num_partitions = self.topic.folder.read_json(_LAYOUT)["partitions"]
        return [end_offsets.get(partition, 0) for partition in range(num_partitions)]

    def _page(self, number: int) -> Folder:
        return self.topic.folder / f"page_{number:010d}"
