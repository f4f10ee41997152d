"""Backlog statistics and read-time merging for a merge-on-read table's pending changes."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import functions as F

from lakeferry.functions.columns import all_of, quoted
from lakeferry.functions.envelope import DELETE, EVENT_COLUMN
from lakeferry.functions.partitions import partition_name
from lakeferry.lake.bookkeeping import COMMIT_COLUMN
from lakeferry.operators.joins import broadcast_bytes
from lakeferry.sources.dataset import Dataset
from lakeferry.spec import TableSpec


@dataclass(frozen=True)
class Backlog:
    """Statistics for the pending changes of one partition.

    Attributes:
        stored_rows: Row count of the partition when the first pending change arrived.
        rows: Number of pending changes.
        key_bytes: Estimated broadcast size of the pending keys.
        null_keys: Whether any pending key contains a null.
    """

    stored_rows: int
    rows: int = 0
    key_bytes: int = 0
    null_keys: bool = False


def update_backlogs(
    backlogs: dict[str, Backlog], added: Dataset, stored: Dataset, key: Sequence[str]
) -> dict[str, Backlog]:
    """Return ``backlogs`` updated with the ``added`` changes; ``stored`` is only counted."""
    if not added.folders:
        return backlogs
    partition_col = partition_name(added.partition)
    uncounted = stored.only(added.partitions().keys() - backlogs.keys())
    counts = (
        dict(uncounted.read().groupBy(partition_col).count().collect())
        if uncounted.folders
        else {}
    )

    changes = added.read()
    key_not_null = all_of(F.isnotnull(quoted(name)) for name in key)
    stats = changes.groupBy(partition_col).agg(
        F.count("*"),
        broadcast_bytes(changes.select(*map(quoted, key))),
        F.bool_or(~key_not_null),
    )
    updated = dict(backlogs)
    for partition, num_rows, key_bytes, null_keys in stats.collect():
        old = backlogs.get(partition) or Backlog(counts.get(partition, 0))
        updated[partition] = Backlog(
            old.stored_rows,
            old.rows + num_rows,
            old.key_bytes + key_bytes,
            old.null_keys or null_keys,
        )
    return updated


def merge_on_read_sql(
    spec: TableSpec,
    columns: Sequence[str],
    rank: Sequence[str],
    backlogs: Collection[Backlog],
    broadcast_limit: int,
    *,
    rows: str,
    pending: str,
    deleted: str | None = None,
) -> str:
    """Build a query that merges the relation ``pending`` into ``rows`` and selects ``columns``.

    Returning SQL text lets catalog views and path-based reads share the same plan. Evaluation is
    lazy, and key filters are pushed down to the scans of both relations. When the pending keys fit
    within ``broadcast_limit``, they are broadcast and no stored rows are shuffled.
    """
    key_cols = ", ".join(map(quoted, spec.key))
    partition_col = quoted(spec.partition)
    # Spark propagates filters across "=" joins, but not across null-safe equality ("<=>").
    equals = "<=>" if any(backlog.null_keys for backlog in backlogs) else "="
    join_condition = " AND ".join(
        f"own.{col} {equals} other.{col}" for col in map(quoted, spec.key)
    )
    can_broadcast = sum(backlog.key_bytes for backlog in backlogs) <= broadcast_limit
    hint = "/*+ BROADCAST(other) */" if can_broadcast else ""

    order = (
        f"struct({', '.join(f'{expr} AS _{index}' for index, expr in enumerate(rank))})"
    )
    version = f"struct({order} AS rank, {partition_col} AS home)"
    version_queries = (
        f"SELECT {key_cols}, {version} AS _held FROM {name}"
        for name in (rows, deleted)
        if name
    )
    projection = {name: f"own.{quoted(name)}" for name in columns}
    partition_override = {
        name: "other._goes_to"
        for name in columns
        if not spec.move_partition and name.lower() == spec.partition.lower()
    }
    return f"""
        WITH winners AS (
            SELECT {key_cols}, if(max(_held) IS NULL, max(_first).home, max(_held).home) AS _goes_to
            FROM (
                SELECT {key_cols}, {order} AS _offered, {initial_partition_sql(spec, rank)} AS _first,
                       NULL AS _held
                FROM {pending}
                UNION ALL
                SELECT {hint} {key_cols}, NULL, NULL, _held
                FROM ({" UNION ALL ".join(version_queries)}) own LEFT SEMI JOIN {pending} other ON {join_condition}
            )
            GROUP BY {key_cols} HAVING max(_held) IS NULL OR max(_offered) > max(_held).rank
        ), changes AS (
            SELECT *, row_number() OVER (PARTITION BY {key_cols} ORDER BY {version} DESC) AS _place
            FROM {pending}
        )
        SELECT {hint} {", ".join(projection.values())}
        FROM {rows} own LEFT ANTI JOIN winners other ON {join_condition}
        UNION ALL
        SELECT {", ".join((projection | partition_override).values())}
        FROM changes own JOIN winners other ON {join_condition}
        WHERE _place = 1 {f"AND NOT own.{EVENT_COLUMN} <=> '{DELETE}'" if spec.hard_delete else ""}
    """


def initial_partition_sql(spec: TableSpec, rank: Sequence[str]) -> str:
    """Build a struct whose per-key maximum holds the key's first-batch partition in ``home``."""
    fields = (
        f"{expr} AS _{index}" for index, expr in enumerate([f"-{COMMIT_COLUMN}", *rank])
    )
    return f"struct({', '.join(fields)}, {quoted(spec.partition)} AS home)"
