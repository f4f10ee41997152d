"""Incremental refresh of summary tables from the changes to a lake table.

Each summary records the source commit it reflects atomically with its rows, so a refresh is
idempotent and can be retried or skipped at any time without double counting.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import column
from lakeferry.functions.partitions import in_partitions
from lakeferry.lake.changes import changed_partitions, diff_commits
from lakeferry.lake.table import LakeTable
from lakeferry.sources.versioned import Commit, VersionedTable

SOURCE_COMMIT = "source_commit"
SIGN = "sign"

Transform = Callable[[DataFrame], DataFrame]


def refresh_totals(
    table: LakeTable, totals: VersionedTable, to_deltas: Transform, aggregate: Transform
) -> Commit:
    """Update ``totals`` with the rows added to and removed from ``table`` since the last refresh.

    ``to_deltas`` maps table rows, with a ``sign`` of 1 (added) or -1 (removed), to the schema of
    ``totals``. ``aggregate`` reduces rows of that schema to one per group.
    """
    since, until = _unprocessed_commit_range(table, totals)
    if since == until:
        return totals.commit()
    removed, added = diff_commits(table, since, until)
    signed = added.withColumn(SIGN, F.lit(1)).unionByName(
        removed.withColumn(SIGN, F.lit(-1))
    )
    df = to_deltas(signed)
    if totals.exists():
        df = df.unionByName(totals.read())
    return totals.overwrite(aggregate(df), {SOURCE_COMMIT: until})


def refresh_partitions(
    table: LakeTable,
    summary: VersionedTable,
    partition: Column,
    summarise: Transform,
    *,
    nested: bool = False,
) -> Commit:
    """Rebuild the ``summary`` partitions affected by rows added to or removed from ``table``.

    ``partition`` gives the summary partition of a table row, and ``summarise`` builds summary rows
    from table rows. Each row records the ``source_commit`` it was built from. Set ``nested`` if
    each summary partition falls within one table partition (e.g. a day within a month) to prune
    the unchanged table partitions.
    """
    since, until = _unprocessed_commit_range(table, summary)
    if since == until:
        return summary.commit()
    df, changed = table.read(until), set()
    if since != -1:
        source_partition = column(table.spec.partition)
        changed, changed_in_source = changed_partitions(
            table, since, until, partition, source_partition
        )
        df = df.filter(in_partitions(partition, changed))
        if nested:
            df = df.filter(in_partitions(source_partition, changed_in_source))
    rebuilt = summarise(df).withColumn(SOURCE_COMMIT, F.lit(until))
    return summary.overwrite_partitions(rebuilt, {SOURCE_COMMIT: until}, clear=changed)


def _unprocessed_commit_range(
    table: LakeTable, summary: VersionedTable
) -> tuple[int, int]:
    since = summary.commit().properties.get(SOURCE_COMMIT, -1)
    return since, table.storage.existing_commit().number
