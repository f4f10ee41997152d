"""Read-only commands for inspecting tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakeferry.lake.changes import change_feed
from lakeferry.lake.layout import Lake
from lakeferry.operators.preview import (
    first_rows,
    sample_by_percent,
    sample_by_count,
    filter_by_key,
)
from lakeferry.plans.configured import Source, read_source
from lakeferry.plans.export import export_columns, export_query
from lakeferry.sources.versioned import Commit


def history(lake: Lake, name: str, count: int = 20) -> list[Commit]:
    """List a table's latest commits."""
    return lake.storage(name).latest_commits(count)


def changes(lake: Lake, name: str, since: int, until: int) -> DataFrame:
    """List the row versions added to or removed from a table between two commits."""
    return change_feed(lake.open(name), since, until)


def lookup(lake: Lake, name: str, keys: object) -> DataFrame:
    """Fetch a table's rows by the values of its first key column."""
    table = lake.open(name)
    return filter_by_key(table.read(), table.spec.key[0], keys)


def preview(lake: Lake, source: Source, count: int = 10) -> DataFrame:
    """Show the first rows of a source as text lines."""
    return first_rows(read_source(lake.spark, source), count)


def sample(
    lake: Lake,
    source: Source,
    seed: int,
    count: int = 100,
    percent: float | None = None,
) -> DataFrame:
    """Randomly sample rows by count or percentage and return them as text lines."""
    source_df = read_source(lake.spark, source)
    if percent is None:
        return sample_by_count(source_df, count, seed)
    return sample_by_percent(source_df, percent, seed)


def export(lake: Lake, query: str, positions: Sequence[int] | None = None) -> DataFrame:
    """Export a SQL query's result as text lines, optionally selecting columns by position."""
    if positions is None:
        return export_query(lake.spark, query)
    return export_columns(lake.spark, query, positions)
