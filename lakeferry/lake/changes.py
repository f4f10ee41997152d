"""Compute the changes between two commits of a lake table by reading the folders that differ."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.partitions import (
    in_partitions,
    partition_name,
    partition_names,
)
from lakeferry.lake.bookkeeping import COMMIT_COLUMN
from lakeferry.lake.table import LakeTable
from lakeferry.operators.key_set import KeySet
from lakeferry.sources.versioned import Commit
from lakeferry.workspace import checkpoint_eagerly

# Operations that can only change a key by writing a newer row for it.
_UPSERT_OPERATIONS = {"upsert", "overwrite_keys", "compact", "consolidate"}


def diff_commits(
    table: LakeTable, since: int, until: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows to remove from and add to commit ``since`` to produce commit ``until``.

    If the range contains only upserts and compactions, the results are limited to changed keys.
    Otherwise, unchanged rows copied into a rewritten partition appear in both DataFrames. Pass -1
    as ``since`` to diff against an empty table.
    """
    old_commit = table.storage.commit(since)
    new_commit = table.storage.existing_commit(until)
    if table.pending(old_commit).folders or table.pending(new_commit).folders:
        after_df = table.read(until, bookkeeping=True)
        before_df = (
            after_df.limit(0) if since == -1 else table.read(since, bookkeeping=True)
        )
        before_df = before_df.unionByName(after_df.limit(0), allowMissingColumns=True)
    else:
        removed_dataset = old_commit.rows.minus(new_commit.rows).widened(
            new_commit.rows.schema
        )
        before_df = removed_dataset.read()
        after_df = new_commit.rows.minus(old_commit.rows).read()
        if not removed_dataset.folders:
            return before_df, after_df

    commits = map(table.storage.commit, range(since + 1, until + 1))
    if not -1 < since < until or any(
        commit.operation not in _UPSERT_OPERATIONS for commit in commits
    ):
        return before_df, after_df
    changed_keys = KeySet.measure(
        checkpoint_eagerly(_changed_keys(table, old_commit, new_commit))
    )
    return changed_keys.matching(before_df), changed_keys.matching(after_df)


def change_feed(table: LakeTable, since: int, until: int) -> DataFrame:
    """Return the row versions added or removed in the commit range ``(since, until]``.

    The ``change`` column is ``added`` or ``removed``; an update produces one row of each. For
    unchanged rows, only the key and version columns are shuffled.
    """
    before_df, after_df = diff_commits(table, since, until)
    id_cols = _row_identity_columns(table)
    diff_df = checkpoint_eagerly(
        _symmetric_difference(before_df.select(id_cols), after_df.select(id_cols))
    )

    def select_changes(df: DataFrame, change_type: str) -> DataFrame:
        versions = KeySet.measure(
            diff_df.filter(F.col("_change") == change_type).select(id_cols)
        )
        return versions.matching(df).withColumn("change", F.lit(change_type))

    added_df = select_changes(after_df, "added")
    removed_df = select_changes(before_df, "removed")
    return added_df.unionByName(removed_df, allowMissingColumns=True)


def changed_partitions(
    table: LakeTable, since: int, until: int, *partition_exprs: Column
) -> list[set[str]]:
    """Return the partitions affected by the change feed, one set per partition expression."""
    name_cols = {
        f"_name_{index}": partition_name(expr)
        for index, expr in enumerate(partition_exprs)
    }
    before_df, after_df = (
        df.withColumns(name_cols).select(*_row_identity_columns(table), *name_cols)
        for df in diff_commits(table, since, until)
    )
    partitions_df = checkpoint_eagerly(
        _symmetric_difference(before_df, after_df).select(*name_cols).distinct()
    )
    return [partition_names(partitions_df, name) for name in name_cols]


def partition_report(table: LakeTable, since: int, until: int) -> DataFrame:
    """Compare row counts per partition between two commits.

    The ``outcome`` column is ``created``, ``dropped``, ``rewritten`` or ``kept``.
    """
    old_dataset = table.storage.commit(since).rows
    new_dataset = table.storage.commit(until).rows
    partition_col = table.spec.partition
    rewritten_partitions = new_dataset.minus(old_dataset).partitions()
    before_df = old_dataset.read().select(partition_col, F.lit(False).alias("is_new"))
    after_df = new_dataset.read().select(partition_col, F.lit(True).alias("is_new"))
    outcome = (
        F.when(F.col("rows_before") == 0, "created")
        .when(F.col("rows_after") == 0, "dropped")
        .when(in_partitions(partition_col, rewritten_partitions), "rewritten")
        .otherwise("kept")
    )
    return (
        before_df.unionByName(after_df)
        .groupBy(partition_col)
        .agg(
            F.count_if(~F.col("is_new")).alias("rows_before"),
            F.count_if("is_new").alias("rows_after"),
        )
        .withColumn("outcome", outcome)
    )


def _changed_keys(
    table: LakeTable, old_commit: Commit, new_commit: Commit
) -> DataFrame:
    """Return the distinct keys of rows, pending changes and deletes added after ``old_commit``."""
    written_dfs = (
        dataset.minus(old_commit.datasets.get(name, dataset.only(())))
        .widened(new_commit.rows.schema)
        .read()
        for name, dataset in new_commit.datasets.items()
    )
    is_new = F.col(COMMIT_COLUMN) > old_commit.number
    key_dfs = (df.filter(is_new).select(*table.spec.key) for df in written_dfs)
    return reduce(DataFrame.union, key_dfs).distinct()


def _row_identity_columns(table: LakeTable) -> list[str]:
    """Return the columns that uniquely identify a row version."""
    return list(dict.fromkeys([*table.spec.key, table.spec.ordering, COMMIT_COLUMN]))


def _symmetric_difference(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the distinct rows in only one input, with ``_change`` as ``removed`` or ``added``."""
    change_type = F.when(F.bool_and("_is_new"), "added").when(
        ~F.bool_or("_is_new"), "removed"
    )
    return (
        before_df.withColumn("_is_new", F.lit(False))
        .unionByName(after_df.withColumn("_is_new", F.lit(True)))
        .groupBy(before_df.columns)
        .agg(change_type.alias("_change"))
        .dropna(subset="_change")
    )
