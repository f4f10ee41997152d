"""Lake table maintenance. Each operation rewrites only the affected partitions, in one commit."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.columns import has_column, sort_key
from lakeferry.functions.envelope import (
    CAPTURE_TIME_COLUMN,
    DELETE,
    EVENT_COLUMN,
    captured_before,
    is_live,
    is_tombstone,
)
from lakeferry.functions.partitions import (
    in_partitions,
    partition_names,
    filter_by_months,
)
from lakeferry.lake.bookkeeping import REPAIR_COLUMN
from lakeferry.lake.table import BACKLOGS, DELETED, LOADED_AT, LakeTable, to_lake_rows
from lakeferry.operators.joins import fits_in_broadcast, lookup_join
from lakeferry.operators.key_set import KeySet
from lakeferry.operators.latest import get_latest_per_key
from lakeferry.operators.projection import fill_envelope_defaults
from lakeferry.operators.reconcile import compare_keys
from lakeferry.sources.versioned import ROWS, Commit
from lakeferry.workspace import checkpoint_eagerly


def delete_where(table: LakeTable, condition: Column, dataset: str = ROWS) -> Commit:
    """Physically remove the rows for which ``condition`` is true."""
    base = table.compact()
    stored = base.datasets.get(dataset)
    if stored is None:
        return base
    affected = partition_names(
        stored.read().filter(condition), stored.partition or F.lit(None)
    )
    if not affected:
        return base
    should_keep = ~condition.eqNullSafe(True)
    filtered = stored.rewriting(
        affected, lambda df: df.filter(should_keep), sort_by=table.spec.key
    )
    return table.publish(base, "delete", {dataset: filtered})


def purge_tombstones(table: LakeTable, run_date: date, retention_days: int) -> Commit:
    """Remove the tombstones captured more than ``retention_days`` before ``run_date``.

    Tombstones prevent late-arriving updates from reinserting deleted keys, so the retention should
    exceed the longest capture delay. Tombstones with an unknown capture time are retained. For a
    table with hard deletes, the same retention applies to its deleted-keys dataset.
    """
    expired = (F.col(CAPTURE_TIME_COLUMN) > 0) & captured_before(
        run_date - timedelta(days=retention_days)
    )
    if table.spec.hard_delete:
        return delete_where(table, expired, DELETED)
    return delete_where(table, is_tombstone() & expired)


def consolidate(table: LakeTable) -> Commit:
    """Compact pending changes and merge each partition's appended folders into one."""
    base, merged = table.compact(), {}
    for name, dataset in base.datasets.items():
        fragmented = {
            part for part, folders in dataset.partitions().items() if len(folders) > 1
        }
        if fragmented:
            merged[name] = dataset.rewriting(
                fragmented, lambda df: df, sort_by=table.spec.key
            )
    return table.publish(base, "consolidate", merged)


def restore(table: LakeTable, number: int) -> Commit:
    """Roll back to commit ``number`` with a metadata-only commit that references its folders.

    Stream and sync positions are not reset, so the reverted changes are not reprocessed.
    """
    base = table.storage.existing_commit()
    target = table.storage.existing_commit(number)
    if target.properties.get(LOADED_AT) != base.properties.get(LOADED_AT):
        raise ValueError(
            f"commit {number} lies before the last full load of {table.spec.name}"
        )
    restored = {
        name: target.datasets.get(name, dataset.only(())).widened(dataset.schema)
        for name, dataset in base.datasets.items()
    }
    for dataset in restored.values():
        # Reading triggers a file listing, which fails if a folder has since been cleaned up.
        dataset.read()
    backlogs = {BACKLOGS: target.properties.get(BACKLOGS, {})}
    return table.publish(base, "restore", restored, backlogs)


def reload_partitions(
    table: LakeTable, source: DataFrame, partitions: Collection[str]
) -> Commit:
    """Overwrite ``partitions`` with their rows from ``source``; ``''`` is the null partition.

    If a row changed partition, both the old and the new one must be reloaded, as reported by
    reconciliation. Month partitions are pushed down to the source as range filters on their time
    column, so no other rows are fetched.
    """
    base = table.compact()
    if not partitions:
        return base
    if table.spec.month_column and not has_column(source, table.spec.partition):
        source = filter_by_months(source, table.spec.month_column, partitions)
    prepared_df = table.prepared(fill_envelope_defaults(source), base)
    replacement_df = prepared_df.filter(in_partitions(table.spec.partition, partitions))
    reloaded = base.rows.without(partitions).plus(replacement_df, table.spec.key)
    return table.publish(base, "reload", {ROWS: reloaded})


def remove_repeats(table: LakeTable) -> DataFrame:
    """Deduplicate to the latest row per key; return the duplicate keys with ``rows_removed``."""
    base = table.compact()
    key = table.spec.key
    partition = table.spec.partition
    duplicates = checkpoint_eagerly(_duplicates_by_partition(table, base.rows.read()))
    targets = duplicates.filter("_keeps").select(*key, "_place")
    duplicate_keys = KeySet.measure(targets.select(*key))

    def deduplicate_candidates(df: DataFrame) -> DataFrame:
        joined = lookup_join(
            duplicate_keys.candidates(df), targets, key, "inner", nulls_match=True
        )
        target_rows = joined.filter(F.col(partition).eqNullSafe(F.col("_place"))).drop(
            "_place"
        )
        latest = get_latest_per_key(target_rows, key, table.rank(df))
        return duplicate_keys.rechecked(df).unionByName(latest)

    affected = partition_names(duplicates.filter("_copies > 1 OR NOT _keeps"), "_place")
    if affected:
        deduplicated = base.rows.rewriting(
            affected,
            keep=duplicate_keys.cleared,
            add=deduplicate_candidates,
            sort_by=key,
        )
        table.publish(base, "remove_repeats", {ROWS: deduplicated})
    return duplicates.filter("_keeps").select(*key, "rows_removed")


def _duplicates_by_partition(table: LakeTable, stored: DataFrame) -> DataFrame:
    """Count ``_copies`` per duplicate key and partition; ``_keeps`` marks the retaining partition.

    Aggregating first limits the window to one row per key and partition, even for skewed keys.
    """
    key_window = Window.partitionBy(*table.spec.key)
    rank_window = key_window.orderBy(F.desc("_best"), "_place")
    return (
        stored.groupBy(*table.spec.key, F.col(table.spec.partition).alias("_place"))
        .agg(
            F.count("*").alias("_copies"),
            F.max(sort_key(table.rank(stored))).alias("_best"),
        )
        .withColumn("_keeps", F.row_number().over(rank_window) == 1)
        .withColumn("rows_removed", F.sum("_copies").over(key_window) - 1)
        .filter("rows_removed > 0")
    )


def repair_from_source(table: LakeTable, source: DataFrame) -> Commit:
    """Reconcile a table that missed changes with its source. The table's keys must be unique.

    Missing rows are ``added`` and stale rows are ``refreshed`` from ``source``. Rows that are no
    longer in the source are marked ``deleted``. Only keys and versions are compared across the
    whole table; full rows are shuffled and written only for the repaired keys.
    """
    spec = table.spec
    base = table.compact()
    stored = table.read(base.number, bookkeeping=True).drop(REPAIR_COLUMN)
    source = to_lake_rows(fill_envelope_defaults(source), spec)

    repair_action = F.expr(
        "CASE finding WHEN 'only_source' THEN 'added' WHEN 'lake_behind' THEN 'refreshed'"
        " WHEN 'only_lake' THEN 'deleted' END"
    )
    findings = compare_keys(stored, source, spec.key, spec.ordering)
    repairs = checkpoint_eagerly(
        findings.select(*spec.key, repair_action.alias(REPAIR_COLUMN)).dropna(
            subset=REPAIR_COLUMN
        )
    )
    keys = KeySet.measure(repairs.select(*spec.key))
    can_broadcast = fits_in_broadcast(repairs)

    def join_repairs(df: DataFrame, actions_df: DataFrame) -> DataFrame:
        return lookup_join(
            keys.candidates(df), actions_df, spec.key, "inner", small=can_broadcast
        )

    upserts = join_repairs(source, repairs)
    deletes = join_repairs(
        stored.filter(is_live()), repairs.filter(F.col(REPAIR_COLUMN) == "deleted")
    )
    tombstones = deletes.withColumn(EVENT_COLUMN, F.lit(DELETE))
    return table.overwrite_keys(
        upserts.unionByName(tombstones, allowMissingColumns=True)
    )
