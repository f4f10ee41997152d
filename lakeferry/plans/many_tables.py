"""Load or sync a configured list of tables concurrently and independently of each other."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import column, struct_of
from lakeferry.functions.cursors import (
    cursor_comparison_operands,
    checksum,
    highest_cursor,
)
from lakeferry.lake.layout import Lake
from lakeferry.lake.table import LakeTable
from lakeferry.operators.key_set import KeySet
from lakeferry.operators.projection import convert_version_to_numeric
from lakeferry.plans.bootstrap import bootstrap
from lakeferry.plans.configured import Source
from lakeferry.session import tune_for_many_partitions
from lakeferry.spec import MergeRule, TableSpec
from lakeferry.workspace import checkpoint_eagerly

# Commit properties: the highest cursor value upserted so far, and a checksum of the rows whose
# cursor equals that value or is null.
SYNCED_UNTIL = "synced_until"
OPEN_ROWS = "open_rows"
MAX_CONCURRENT_TABLES = 8

Reader = Callable[[Source], DataFrame]


@dataclass(frozen=True)
class TableConfig:
    """Ingestion configuration for one table.

    Attributes:
        spec: The target lake table.
        load: The source for the full load; if omitted, the table starts empty.
        increment: The source for incremental changes.
        position: The cursor column of the incremental source: a number, row version or time that
            never decreases as rows arrive. Defaults to the ordering column.
    """

    spec: TableSpec
    load: Source | None = None
    increment: Source | None = None
    position: str | None = None

    @classmethod
    def from_dict(cls, entry: Mapping) -> "TableConfig":
        """Build the configuration of a table from parsed JSON; ``table`` holds its spec."""
        sources = {name: value for name, value in entry.items() if name != "table"}
        return cls(TableSpec.from_dict(entry["table"]), **sources)


def bootstrap_tables(
    lake: Lake, configs: Iterable[TableConfig], reader: Reader
) -> list[LakeTable]:
    """Overwrite each table with a full load, using ``reader`` to read its configured source."""
    return for_each_table(
        lake, configs, lambda config: bootstrap(lake, config.spec, reader(config.load))
    )


def sync_tables(
    lake: Lake, configs: Iterable[TableConfig], reader: Reader
) -> list[LakeTable]:
    """Run :func:`sync_table` for each table. A rerun after a failure skips completed work."""
    return for_each_table(
        lake, configs, lambda config: sync_table(lake, config, reader)
    )


def sync_table(lake: Lake, config: TableConfig, reader: Reader) -> LakeTable:
    """Load the table if it is new, then upsert incremental changes starting at the stored cursor.

    Late rows may arrive at the stored cursor or with a null cursor. Such rows are therefore reread
    on every run, and upserted unless a checksum shows that nothing has changed.
    """
    table = lake.table(config.spec)
    if config.load is not None and not table.storage.exists():
        table.load(reader(config.load), precombine=True)

    cursor_col = config.position or config.spec.ordering
    changes_df = reader(config.increment)
    stored_properties = table.storage.commit().properties
    start = stored_properties.get(SYNCED_UNTIL)
    changes_df = _filter_incremental_rows(changes_df, cursor_col, start)
    end = highest_cursor(changes_df, cursor_col)
    end = start if end is None else end
    checksum_expr = checksum(struct_of(changes_df.columns).cast("string"), F.lit(True))
    (boundary_checksum,) = (
        _filter_incremental_rows(changes_df, cursor_col, end).agg(checksum_expr).first()
    )

    new_properties = {SYNCED_UNTIL: end, OPEN_ROWS: boundary_checksum}
    if not new_properties.items() <= stored_properties.items():
        if (
            OPEN_ROWS in stored_properties
            and config.spec.rule is MergeRule.ARRIVAL_WINS
        ):
            changes_df = _drop_superseded_rows(changes_df, cursor_col, table)
        table.upsert(convert_version_to_numeric(changes_df, cursor_col), new_properties)
    table.sync_catalog()
    return table


def summarize_partitions(
    tables: Iterable[LakeTable], measures: Callable[[TableSpec], list[Column]]
) -> DataFrame:
    """Compute ``row_count`` and additional ``measures`` per ``table_name`` and partition."""
    summaries = [
        table.read()
        .groupBy(F.lit(table.spec.name).alias("table_name"), table.spec.partition)
        .agg(F.count("*").alias("row_count"), *measures(table.spec))
        for table in tables
    ]
    return reduce(DataFrame.union, summaries)


def for_each_table(
    lake: Lake, configs: Iterable[TableConfig], job: Callable[[TableConfig], LakeTable]
) -> list[LakeTable]:
    """Run ``job`` for all tables, then raise any failures together as an ``ExceptionGroup``."""
    with tune_for_many_partitions(lake.spark), ThreadPoolExecutor(
        MAX_CONCURRENT_TABLES
    ) as pool:
        futures = [
            (
                config.spec,
                pool.submit(inheritable_thread_target(lake.spark)(job), config),
            )
            for config in configs
        ]
    failures = {
        spec.qualified_name: future.exception()
        for spec, future in futures
        if future.exception()
    }
    if failures:
        raise ExceptionGroup(
            f"failed tables: {', '.join(failures)}", list(failures.values())
        )
    return [future.result() for _, future in futures]


def _filter_incremental_rows(
    df: DataFrame, cursor_col: str, start: int | None
) -> DataFrame:
    """Return the rows whose cursor is null or at least ``start``."""
    if start is None:
        return df
    value, lower_bound = cursor_comparison_operands(df, cursor_col, start)
    return df.filter(value.isNull() | (value >= lower_bound))


def _drop_superseded_rows(
    df: DataFrame, cursor_col: str, table: LakeTable
) -> DataFrame:
    """Drop null-cursor rows that would overwrite a row with a cursor under ``ARRIVAL_WINS``."""
    key = table.spec.key
    is_null_cursor = column(cursor_col).isNull()
    null_cursor_df = df.filter(is_null_cursor)
    existing_df = KeySet.measure(null_cursor_df.select(*key)).candidates(
        table.read().filter(~is_null_cursor)
    )
    superseded_keys = KeySet.measure(
        checkpoint_eagerly(existing_df.select(*key).distinct())
    )
    return df.filter(~is_null_cursor).unionByName(
        superseded_keys.others(null_cursor_df)
    )
