"""Commands that validate a source before onboarding, and a table or its topic afterwards."""

from pyspark.sql import DataFrame

from lakeferry.lake.layout import Lake
from lakeferry.lake.table import to_lake_rows
from lakeferry.operators import topic_checks
from lakeferry.operators.profile import (
    profile_columns,
    split_key_ranges,
    check_column_roles,
)
from lakeferry.operators.reconcile import (
    VersionWindow,
    compare_row_counts,
    find_key_mismatches,
)
from lakeferry.plans.configured import Source, Table, read_source, resolve_table_spec
from lakeferry.plans.verify import verify_table


def verify(lake: Lake, name: str, window: VersionWindow) -> DataFrame:
    """Count a table's rows, keys, duplicates and tombstones."""
    return verify_table(lake.spark, lake.storage(name).folder.uri, window)


def reconcile_keys(lake: Lake, name: str, source: Source) -> DataFrame:
    """List the keys with mismatches between a table and its source."""
    table = lake.open(name)
    source_df = to_lake_rows(read_source(lake.spark, source), table.spec)
    return find_key_mismatches(
        table.read(), source_df, table.spec.key, table.spec.ordering
    )


def reconcile_counts(
    lake: Lake,
    name: str,
    source: Source,
    window: VersionWindow,
    full_copy: Source | None = None,
) -> DataFrame:
    """Compare row counts against the source, in total and within a version window."""
    table = lake.open(name)
    datasets = {"lake": table.read()}
    for label, source_config in {"source": source, "copy": full_copy}.items():
        if source_config is not None:
            datasets[label] = to_lake_rows(
                read_source(lake.spark, source_config), table.spec
            )
    return compare_row_counts(datasets, "source", table.spec.ordering, window)


def offset_gaps(lake: Lake, messages: Source) -> DataFrame:
    """List the offset ranges missing from a topic."""
    return topic_checks.offset_gaps(read_source(lake.spark, messages))


def field_violations(lake: Lake, subject: str, messages: Source) -> DataFrame:
    """Count messages with a missing value or type mismatch for each registered field."""
    schema = lake.registry.columns(subject)
    return topic_checks.field_violations(read_source(lake.spark, messages), schema)


def unknown_fields(lake: Lake, subject: str, messages: Source) -> DataFrame:
    """List message fields that are not in the registered schema."""
    schema = lake.registry.columns(subject)
    return topic_checks.unknown_fields(read_source(lake.spark, messages), schema)


def profile(lake: Lake, source: Source) -> DataFrame:
    """Compute the null count and approximate distinct count of each source column."""
    return profile_columns(read_source(lake.spark, source))


def check_roles(lake: Lake, source: Source, table: Table) -> DataFrame:
    """Validate the configured key, ordering and partition columns against the source data."""
    spec = resolve_table_spec(lake, table)
    source_df = to_lake_rows(read_source(lake.spark, source), spec)
    return check_column_roles(source_df, spec.key, spec.ordering, spec.partition)


def split_points(lake: Lake, source: Source, key: str, ranges: int) -> DataFrame:
    """Split a numeric key into ranges with roughly equal row counts for a parallel copy."""
    return split_key_ranges(read_source(lake.spark, source), key, ranges)
