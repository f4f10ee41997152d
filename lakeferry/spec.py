"""Key, ordering, partition and merge configuration for a keyed lake table."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, fields, replace
from enum import StrEnum

DEFAULT_DATABASE = "ods"
DEFAULT_PARTITION = "lake_pt"
MART_DATABASE = "mart"

_REQUIRED = ("name", "key", "ordering", "partition")


class TableType(StrEnum):
    """When changes are merged: on write, or on every read until compaction."""

    COPY_ON_WRITE = "COPY_ON_WRITE"
    MERGE_ON_READ = "MERGE_ON_READ"


class MergeRule(StrEnum):
    """Which row is kept when a change has the same key as an existing row.

    ``ORDERING_WINS`` keeps the highest ordering value, regardless of how changes were batched.
    ``ARRIVAL_WINS`` keeps the row from the later batch, even if it is older. ``INSERT_ONLY`` is for
    append-only logs: an existing key is treated as a redelivery, and no file is ever rewritten.
    """

    ORDERING_WINS = "ORDERING_WINS"
    ARRIVAL_WINS = "ARRIVAL_WINS"
    INSERT_ONLY = "INSERT_ONLY"


@dataclass(frozen=True)
class TableSpec:
    """How a lake table is keyed, ordered, partitioned and merged.

    Attributes:
        name: The table's name in ``database``.
        key: The columns that identify a record across all partitions.
        ordering: The column that orders versions of a record; null is the oldest.
        partition: The column that the files are partitioned by.
        derived_partition: SQL expression that computes ``partition`` for input that lacks it.
        tie_breakers: Columns of the change records that break ties between equal ordering values.
        table_type: See :class:`TableType`.
        max_pending_batches: Maximum number of pending batches per merge-on-read partition. Beyond
            that they are compacted or, with ``max_pending_share``, only combined into one batch.
        max_pending_share: Compact a partition once its pending changes exceed this fraction of its
            rows, which bounds write amplification.
        min_pending_rows: Minimum number of pending changes to trigger that compaction. None of
            these three limits affects query results.
        rule: See :class:`MergeRule`.
        move_partition: Whether a row moves when its partition value changes, or stays in its
            original partition.
        hard_delete: Whether a deletion removes the row, or stays in the table as a tombstone.
        times_as_text: Whether timestamps are stored as strings.
        database: The catalog database.
    """

    name: str
    key: Sequence[str]
    ordering: str
    partition: str
    derived_partition: str | None = None
    tie_breakers: Sequence[str] = ()
    table_type: TableType = TableType.COPY_ON_WRITE
    max_pending_batches: int = 24
    max_pending_share: float | None = None
    min_pending_rows: int = 0
    rule: MergeRule = MergeRule.ORDERING_WINS
    move_partition: bool = True
    hard_delete: bool = False
    times_as_text: bool = False
    database: str = DEFAULT_DATABASE

    def __post_init__(self) -> None:
        normalized = {
            "name": (self.name or "").strip(),
            "key": _parse_column_list(self.key),
            "ordering": (self.ordering or "").strip(),
            "partition": (self.partition or "").strip(),
            "derived_partition": (self.derived_partition or "").strip() or None,
            "tie_breakers": _parse_column_list(self.tie_breakers),
            "table_type": TableType(self.table_type.upper()),
            "rule": MergeRule(self.rule.upper()),
        }
        for name, value in normalized.items():
            object.__setattr__(self, name, value)
        missing = [
            field_name for field_name in _REQUIRED if not getattr(self, field_name)
        ]
        if missing:
            raise ValueError(f"a lake table needs: {', '.join(missing)}")

    @classmethod
    def from_dict(cls, parameters: Mapping) -> "TableSpec":
        """Build a spec from parsed JSON, rejecting unknown or missing parameters."""
        unknown = parameters.keys() - {field.name for field in fields(cls)}
        if unknown:
            raise ValueError(f"unknown table parameters: {', '.join(sorted(unknown))}")
        return cls(**{**dict.fromkeys(_REQUIRED), **parameters})

    def to_dict(self) -> dict:
        """Return the spec as a JSON-serializable dict."""
        return asdict(self)

    def for_small_batches(self) -> "TableSpec":
        """Return a merge-on-read copy of the spec that rewrites at most two rows per change."""
        limits = {"max_pending_share": 0.5, "min_pending_rows": 100_000}
        return replace(self, table_type=TableType.MERGE_ON_READ, **limits)

    @property
    def roles(self) -> tuple[str, ...]:
        """The required columns: key, ordering and partition."""
        return (*self.key, self.ordering, self.partition)

    @property
    def month_column(self) -> str | None:
        """The source column of the monthly partition, if the table uses :func:`month_rule`."""
        match = re.search(r"cast\((\w+) AS", self.derived_partition or "")
        return (
            match[1]
            if match and self.derived_partition == month_rule(match[1])
            else None
        )

    @property
    def qualified_name(self) -> str:
        """The table's catalog name, also used as its topic name and schema subject."""
        return f"{self.database}.{self.name}"


def _parse_column_list(names: str | Sequence[str] | None) -> tuple[str, ...]:
    """Parse column names from a list or a comma-separated string."""
    raw_names = names.split(",") if isinstance(names, str) else names or ()
    return tuple(name.strip() for name in raw_names if name.strip())


def split_table_name(name: str) -> tuple[str, str]:
    """Split ``database.table`` into its parts, using the default database if it is omitted."""
    database, _, table = name.rpartition(".")
    return database or DEFAULT_DATABASE, table


def month_rule(time_col: str) -> str:
    """Return a ``derived_partition`` expression that partitions by the month of ``time_col``."""
    return f"substr(cast({time_col} AS string), 1, 7)"


def bucket_rule(partition_expr: str, key: str, num_buckets: int) -> str:
    """Return a ``derived_partition`` expression that hash-buckets ``partition_expr`` by ``key``.

    A few late-arriving changes then rewrite a few buckets rather than a whole month. Names such as
    ``2024-05_17`` still sort by month, so range filters still prune partitions.
    """
    return f"concat_ws('_', nvl({partition_expr}, ''), pmod(xxhash64(cast({key} AS string)), {num_buckets}))"
