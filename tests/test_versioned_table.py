"""Tests for versioned table commits, partition folders and catalog sync."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from lakeferry.session import changed_settings
from lakeferry.sources.catalog import CatalogTable
from lakeferry.sources.files import Folder, Journal
from lakeferry.sources.versioned import ConcurrentCommitError, VersionedTable
from tests.support import to_multiset, collect_multiset

ROW_SCHEMA = "id long, shelf string"
EDGE_CASE_PARTITION_VALUES = [
    *["007", "en", "EN", "en/gb", "a b ", "中文", "null", None],
    *["%41+", "a=b", "{x}*", "it's\\", "${x}", "..", "a\nb"],
]


@pytest.fixture
def table(lake) -> VersionedTable:
    return lake.plain_table("shelves", "shelf")


@pytest.fixture
def entry(spark) -> CatalogTable:
    return CatalogTable(spark, "ods", "shelves")


def test_earlier_commits_stay_readable(make, table):
    with pytest.raises(LookupError):
        table.read()
    table.append(make(ROW_SCHEMA, (1, "a")))
    snapshot_df = table.read()
    table.overwrite(make(ROW_SCHEMA, (2, "b")))
    assert collect_multiset(table.read()) == to_multiset((2, "b"))
    assert (
        collect_multiset(table.read(0))
        == collect_multiset(snapshot_df)
        == to_multiset((1, "a"))
    )


def test_partition_overwrite_replaces_only_written_and_cleared_partitions(make, table):
    table.overwrite(
        make(ROW_SCHEMA, (1, "kept"), (2, "replaced"), (3, "cleared"), (4, None))
    )
    table.overwrite_partitions(
        make(ROW_SCHEMA, (5, "replaced"), (6, "")), clear=["cleared"]
    )
    assert collect_multiset(table.read()) == to_multiset(
        (1, "kept"), (5, "replaced"), (6, None)
    )


def test_rejects_concurrent_commit_from_stale_base(make, table):
    base_commit = table.append(make(ROW_SCHEMA, (1, "a")))
    table.append(make(ROW_SCHEMA, (2, "a")))
    with pytest.raises(ConcurrentCommitError):
        table.publish(base_commit, "overwrite", {})
    assert table.read().count() == 2


def test_rejects_column_type_change(make, table):
    table.append(make(ROW_SCHEMA, (1, "a")))
    with pytest.raises(ValueError, match="stored as bigint"):
        table.append(make("id string, shelf string", ("x", "a")))


def test_retired_folders_are_listed_but_not_deleted(make, table):
    table.overwrite(make(ROW_SCHEMA, (1, "kept"), (2, "old")))
    table.overwrite_partitions(make(ROW_SCHEMA, (3, "old")))
    (retired_folder,) = table.retired_folders(keep_commits=1)
    assert (
        retired_folder.endswith("shelf=old")
        and Path(urlparse(retired_folder).path).exists()
    )
    assert not any(
        urlparse(retired_folder).path in path for path in table.read().inputFiles()
    )
    assert table.retired_folders(keep_commits=2) == []


def test_skewed_partition_is_written_by_multiple_tasks(spark, table):
    shelf_expr = "if(id % 100 = 0, 'cold', 'hot') AS shelf"
    with changed_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    ):
        table.overwrite(
            spark.range(0, 60_000, 1, 8).selectExpr("xxhash64(id) AS id", shelf_expr)
        )
    files = table.read().inputFiles()
    assert sum("shelf=hot" in path for path in files) >= 4
    assert sum("shelf=cold" in path for path in files) == 1


def test_journal_tracks_length_and_rejects_overwrites(spark, tmp_path):
    journal = Journal(Folder(spark, str(tmp_path)))
    for number in range(10):
        assert len(journal) == number
        journal.write(number, {"number": number})
    with pytest.raises(FileExistsError):
        journal.write(3, {})
    assert journal.read(3) == {"number": 3}


def test_store_replaces_only_rows_of_given_owner(make, lake):
    lake.marks.store({"a": make("mark long", (1,)), "b": make("mark long", (2,))})
    lake.marks.store({"a": make("mark long", (3,))})
    assert collect_multiset(lake.marks.read()) == to_multiset(("a", 3), ("b", 2))
    assert lake.marks.has("b") and not lake.marks.has("c")


def test_edge_case_partition_values_round_trip_via_path_and_catalog(make, table, entry):
    for first_id in (0, 100):
        rows = list(enumerate(EDGE_CASE_PARTITION_VALUES, first_id))
        table.overwrite_partitions(make(ROW_SCHEMA, *rows))
        entry.sync(table)
        assert collect_multiset(table.read()) == to_multiset(*rows)
        assert collect_multiset(entry.read()) == to_multiset(*rows)


def test_sync_applies_added_moved_and_dropped_partitions(make, table, entry):
    schema = "id long, shelf date"
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    table.overwrite(make(schema, (1, days[0]), (2, days[1]), (3, None)))
    entry.sync(table)
    evolved_df = make(
        f"{schema}, note string", (4, days[1], "new"), (5, days[2], "new")
    )
    table.overwrite_partitions(evolved_df, clear=[""])
    for _ in range(2):
        entry.sync(table)
        assert entry.partitions() == {(day.isoformat(),) for day in days}
        assert collect_multiset(entry.read(), "id", "note") == to_multiset(
            (1, None), (4, "new"), (5, "new")
        )
    assert table.read(0).count() == 3


def test_interrupted_sync_leaves_no_stale_partition_location(
    make, table, entry, monkeypatch
):
    first_commit = table.overwrite(make(ROW_SCHEMA, (1, "a")))
    entry.sync(table)
    second_commit = table.overwrite(make(ROW_SCHEMA, (2, "a")))
    original_sync_partitions = CatalogTable._sync_partitions

    def sync_then_fail(*args) -> None:
        original_sync_partitions(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CatalogTable, "_sync_partitions", sync_then_fail)
        entry.sync(table)
    table.publish(second_commit, "restore", first_commit.datasets)
    entry.sync(table)
    assert collect_multiset(entry.read()) == to_multiset((1, "a"))


def test_sync_does_not_overwrite_non_lake_table(spark, make, table, tmp_path):
    make(ROW_SCHEMA, (9, "z")).write.option(
        "path", str(tmp_path / "other")
    ).saveAsTable("foreign_table")
    table.overwrite(make(ROW_SCHEMA, (1, "a")))
    with pytest.raises(ValueError, match="not a lake table"):
        CatalogTable(spark, "default", "foreign_table").sync(table)
    assert collect_multiset(spark.table("foreign_table")) == to_multiset((9, "z"))


def test_sync_rejects_name_registered_to_persistent_lake_table(
    spark, make, table, tmp_path
):
    persistent_table = VersionedTable(spark, str(tmp_path / "lasting"), "shelf")
    persistent_table.overwrite(make(ROW_SCHEMA, (9, "z")))
    catalog_table = CatalogTable(spark, "ods", "lasting")
    catalog_table.sync(persistent_table)
    table.overwrite(make(ROW_SCHEMA, (1, "a")))
    with pytest.raises(ValueError, match="already names"):
        catalog_table.sync(table)
    assert collect_multiset(catalog_table.read()) == to_multiset((9, "z"))
