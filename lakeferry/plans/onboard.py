"""End-to-end ingestion of database tables into the lake; rerun it to keep them up to date."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from lakeferry.lake.layout import Lake
from lakeferry.lake.table import LakeTable
from lakeferry.operators.projection import fill_envelope_defaults
from lakeferry.plans.bootstrap import bootstrap, store_high_water_mark
from lakeferry.plans.extract import PAGE_SIZE, to_change_records, extract_changes
from lakeferry.plans.many_tables import Reader, TableConfig, for_each_table
from lakeferry.plans.schemas import register_schema
from lakeferry.spec import TableSpec
from lakeferry.streaming.upsert import apply_topic


def onboard(
    lake: Lake,
    spec: TableSpec,
    source: DataFrame,
    full_copy: DataFrame | None = None,
    page_size: int = PAGE_SIZE,
) -> LakeTable:
    """Bulk-load a table, register its schema, then extract and apply newer rows from ``source``.

    The load uses ``full_copy`` if provided, avoiding a full scan of the source table. Every step
    resumes from its stored state, so later calls only process new changes.
    """
    table = lake.table(spec)
    if not table.storage.exists():
        is_live = full_copy is None
        bootstrap(
            lake,
            spec,
            fill_envelope_defaults(source) if is_live else full_copy,
            live=is_live,
        )
    if not lake.marks.has(spec.qualified_name):
        store_high_water_mark(lake, table)
    register_schema(lake, spec.qualified_name, to_change_records(source, spec))
    extract_changes(lake, spec, source, page_size)
    return apply_topic(lake, spec)


def onboard_tables(
    lake: Lake, configs: Iterable[TableConfig], reader: Reader
) -> list[LakeTable]:
    """Run :func:`onboard` for each table, with its ``increment`` as the source.

    A failure in one table does not affect the others, and a rerun skips completed work.
    """

    def onboard_table(config: TableConfig) -> LakeTable:
        full_copy = None if config.load is None else reader(config.load)
        return onboard(lake, config.spec, reader(config.increment), full_copy)

    return for_each_table(lake, configs, onboard_table)
