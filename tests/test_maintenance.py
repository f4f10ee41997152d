"""Tests for lake table maintenance and incremental summary refreshes."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry import MergeRule
from lakeferry.functions.envelope import is_live
from lakeferry.functions.times import start_of_day_millis
from lakeferry.lake import maintenance
from lakeferry.lake.changes import change_feed
from lakeferry.lake.summaries import refresh_partitions
from lakeferry.sources.versioned import ROWS
from tests.support import ITEM_SCHEMA, ITEMS_SPEC, to_multiset, collect_multiset

SOURCE_SCHEMA = "id string, version long, shelf string"


def test_purge_removes_only_expired_tombstones_with_valid_timestamps(make, lake):
    cutoff = start_of_day_millis(date(2024, 6, 1))
    table = lake.table(ITEMS_SPEC)
    retained_rows = [
        *[
            (f"at {millis}", 1, "kept", "DELETE", millis)
            for millis in (cutoff, 0, -1, None)
        ],
        ("live", 1, "thinned", "delete", cutoff - 1),
    ]
    expired_rows = [
        (shelf, 1, shelf, "DELETE", cutoff - 1) for shelf in ("thinned", "emptied")
    ]
    load_commit = table.load(
        make(f"{ITEM_SCHEMA}, record_timemillis long", *retained_rows, *expired_rows)
    )
    purge_commit = maintenance.purge_tombstones(table, date(2024, 7, 1), 30)
    assert collect_multiset(table.read()) == to_multiset(*retained_rows)
    assert purge_commit.rows.partitions().keys() == {"kept", "thinned"}
    assert (
        purge_commit.rows.partitions()["kept"] == load_commit.rows.partitions()["kept"]
    )
    assert (
        maintenance.purge_tombstones(table, date(2024, 7, 1), 30).number
        == purge_commit.number
    )


def test_hard_deletes_block_stale_upserts_until_purged(make, lake):
    cutoff = start_of_day_millis(date(2024, 6, 1))
    table = lake.table(replace(ITEMS_SPEC, hard_delete=True))
    tombstones = [
        ("old", 2, "x", "DELETE", cutoff - 1),
        ("new", 2, "x", "DELETE", cutoff),
    ]
    table.load(make(f"{ITEM_SCHEMA}, record_timemillis long", *tombstones))
    maintenance.purge_tombstones(table, date(2024, 7, 1), 30)
    table.upsert(make(ITEM_SCHEMA, ("old", 1, "x", None), ("new", 1, "x", None)))
    assert collect_multiset(table.read(), "id") == to_multiset(("old",))


def test_removes_duplicates_across_partitions(make, lake, any_scale):
    table = lake.table(ITEMS_SPEC)
    unique_rows = [
        ("moved", 2, "kept", None),
        ("copied", 1, None, None),
        ("single", 1, None, None),
    ]
    load_commit = table.load(
        make(
            ITEM_SCHEMA, *unique_rows, ("moved", 1, "old", None), *[unique_rows[1]] * 5
        )
    )
    assert collect_multiset(maintenance.remove_repeats(table)) == to_multiset(
        ("moved", 1), ("copied", 5)
    )
    assert collect_multiset(table.read()) == to_multiset(*unique_rows)
    assert (
        table.storage.commit().rows.partitions()["kept"]
        == load_commit.rows.partitions()["kept"]
    )
    assert maintenance.remove_repeats(table).isEmpty()


def test_repair_writes_one_commit_and_is_idempotent(make, lake, any_scale):
    table = lake.table(ITEMS_SPEC)
    stored_rows = [
        ("ahead", 9, "x", None),
        ("behind", None, "x", None),
        ("erased", 1, "x", None),
    ]
    load_commit = table.load(
        make(ITEM_SCHEMA, *stored_rows, ("buried", 1, "x", "DELETE"))
    )
    source_df = make(
        SOURCE_SCHEMA, ("ahead", 5, "x"), ("behind", 5, "y"), ("missed", 5, "x")
    )
    for _ in range(2):
        assert (
            maintenance.repair_from_source(table, source_df).number
            == load_commit.number + 1
        )
    repaired_df = table.read(bookkeeping=True)
    assert collect_multiset(
        repaired_df, "id", "version", "sysevent", maintenance.REPAIR_COLUMN
    ) == to_multiset(
        ("ahead", 9, None, None),
        ("behind", 5, "0", "refreshed"),
        ("erased", 1, "DELETE", "deleted"),
        ("buried", 1, "DELETE", None),
        ("missed", 5, "0", "added"),
    )


def test_restore_reverts_updates_and_deletes_and_appears_in_change_feed(make, lake):
    table = lake.table(replace(ITEMS_SPEC, hard_delete=True))
    stored_rows = [("a", 1), ("b", 1), ("c", 1)]
    load_commit = table.load(
        make(ITEM_SCHEMA, *[(*row, "x", None) for row in stored_rows])
    )
    bad_commit = table.upsert(
        make(ITEM_SCHEMA, ("a", 9, "y", None), ("b", 9, "x", "DELETE"))
    )
    restore_commit = maintenance.restore(table, load_commit.number)
    assert restore_commit.rows.folders == load_commit.rows.folders
    feed_df = change_feed(table, bad_commit.number, restore_commit.number)
    assert collect_multiset(feed_df, "id", "version", "change") == to_multiset(
        ("a", 9, "removed"), ("a", 1, "added"), ("b", 1, "added")
    )
    table.upsert(make(ITEM_SCHEMA, ("b", 2, "x", None)))
    assert collect_multiset(table.read(), "id", "version") == to_multiset(
        ("a", 1), ("b", 2), ("c", 1)
    )
    table.load(make(ITEM_SCHEMA))
    with pytest.raises(ValueError, match="full load"):
        maintenance.restore(table, load_commit.number)


def test_restore_fails_when_commit_folders_are_missing(make, lake):
    table = lake.table(ITEMS_SPEC)
    load_commit = table.load(make(ITEM_SCHEMA, ("a", 1, "x", None)))
    missing_dataset = replace(load_commit.rows, folders=("_lake_write=gone/shelf=x",))
    broken_commit = table.publish(load_commit, "upsert", {ROWS: missing_dataset})
    table.publish(broken_commit, "upsert", load_commit.datasets)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        maintenance.restore(table, broken_commit.number)
    assert table.read().count() == 1


def test_reload_overwrites_only_specified_partitions(make, lake):
    table = lake.table(ITEMS_SPEC)
    table.load(
        make(
            ITEM_SCHEMA,
            ("a", 1, "kept", None),
            ("b", 1, None, None),
            ("c", 1, "gone", None),
        )
    )
    source_df = make(SOURCE_SCHEMA, ("a", 2, "kept"), ("b", 2, None))
    maintenance.reload_partitions(table, source_df, ["", "gone"])
    assert collect_multiset(table.read(), "id", "version") == to_multiset(
        ("a", 1), ("b", 2)
    )


def test_consolidation_leaves_one_folder_per_partition(make, lake):
    table = lake.table(replace(ITEMS_SPEC, rule=MergeRule.INSERT_ONLY))
    table.upsert(make(ITEM_SCHEMA, ("a", 1, "x", None), ("b", 1, "y", None)))
    upsert_commit = table.upsert(make(ITEM_SCHEMA, ("c", 1, "x", None)))
    consolidation_commit = maintenance.consolidate(table)
    assert len(consolidation_commit.rows.folders) == len(table.read().inputFiles()) == 2
    assert (
        consolidation_commit.rows.partitions()["y"]
        == upsert_commit.rows.partitions()["y"]
    )
    assert collect_multiset(table.read()) == collect_multiset(
        table.read(upsert_commit.number)
    )
    assert maintenance.consolidate(table).number == consolidation_commit.number


@pytest.mark.parametrize("nested", [False, True])
def test_summary_refresh_rebuilds_changed_partitions_and_drops_empty_ones(
    make, lake, nested
):
    table = lake.table(ITEMS_SPEC)
    summary = lake.plain_table("per_shelf", "shelf")

    def count_by_shelf(df: DataFrame) -> DataFrame:
        return df.filter(is_live()).groupBy("shelf").count()

    table.load(
        make(
            ITEM_SCHEMA,
            ("a", 1, "kept", None),
            ("b", 1, "emptied", None),
            ("c", 1, None, None),
        )
    )
    refresh_partitions(table, summary, F.col("shelf"), count_by_shelf)
    table.upsert(make(ITEM_SCHEMA, ("b", 2, "emptied", "DELETE"), ("d", 1, None, None)))
    for _ in range(2):
        refresh_commit = refresh_partitions(
            table, summary, F.col("shelf"), count_by_shelf, nested=nested
        )
        assert refresh_commit.number == 1
    assert collect_multiset(summary.read()) == to_multiset(("kept", 1, 0), (None, 2, 1))
