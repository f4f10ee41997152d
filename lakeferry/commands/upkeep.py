"""Maintenance and repair commands for existing lake tables."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from lakeferry.lake import maintenance
from lakeferry.lake.layout import Lake
from lakeferry.lake.table import LakeTable
from lakeferry.plans.configured import Source, parse_date_or_today, read_source
from lakeferry.sources.versioned import Commit
from lakeferry.streaming.quarantine import reprocess_quarantined


def release(lake: Lake, name: str, expendable: Sequence[str] = ()) -> LakeTable:
    """Upsert quarantined messages that now decode, either fully or without expendable fields."""
    return reprocess_quarantined(lake, lake.open(name).spec, expendable)


def compact(lake: Lake, name: str) -> Commit:
    """Merge pending changes into a table and compact the folders created by appends."""
    with _open_for_maintenance(lake, name) as table:
        return maintenance.consolidate(table)


def dedupe(lake: Lake, name: str) -> DataFrame:
    """Deduplicate a table, keeping the latest row for each key."""
    with _open_for_maintenance(lake, name) as table:
        return maintenance.remove_repeats(table)


def purge(
    lake: Lake, name: str, retention_days: int, run_date: str | None = None
) -> Commit:
    """Remove tombstones older than the retention period."""
    with _open_for_maintenance(lake, name) as table:
        return maintenance.purge_tombstones(
            table, parse_date_or_today(run_date), retention_days
        )


def repair(lake: Lake, name: str, source: Source) -> Commit:
    """Resync a table with its source to recover missed changes."""
    with _open_for_maintenance(lake, name) as table:
        return maintenance.repair_from_source(table, read_source(lake.spark, source))


def restore(lake: Lake, name: str, commit: int) -> Commit:
    """Restore a table to its state at the given commit."""
    with _open_for_maintenance(lake, name) as table:
        return maintenance.restore(table, commit)


def retired_folders(
    lake: Lake, name: str, keep_commits: int, since: int = 0
) -> list[str]:
    """List the folders no longer referenced by any of a table's latest commits."""
    return lake.storage(name).retired_folders(keep_commits, since)


@contextmanager
def _open_for_maintenance(lake: Lake, name: str) -> Iterator[LakeTable]:
    """Open a table and sync it to the catalog once the ``with`` block succeeds."""
    table = lake.open(name)
    yield table
    table.sync_catalog()
