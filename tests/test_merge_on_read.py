"""Tests for merge-on-read tables: path and catalog reads, and write amplification of small batches."""

import re
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from lakeferry import Lake, TableType
from lakeferry.functions.envelope import CAPTURE_TIME_COLUMN
from lakeferry.functions.times import HOUR_MILLIS, start_of_day_millis
from lakeferry.lake.changes import diff_commits
from lakeferry.lake.maintenance import restore
from lakeferry.queries.retail import (
    ORDER_RANK_COLUMNS,
    STREAMED_ORDERS,
    load_order_table,
)
from lakeferry.sources.catalog import CatalogTable
from lakeferry.sources.parquet import read_table
from tests.support import (
    ITEM_SCHEMA,
    ITEMS_SPEC,
    to_multiset,
    get_query_plan,
    collect_multiset,
    count_shuffles,
)
from tests.test_lake_table import expected_rows, generate_random_batches

MERGE_ON_READ_SPEC = replace(ITEMS_SPEC, table_type=TableType.MERGE_ON_READ)
POLICIES = {
    "on_write": ITEMS_SPEC,
    "never_compacted": replace(MERGE_ON_READ_SPEC, hard_delete=True),
    "compacted_by_count": replace(MERGE_ON_READ_SPEC, max_pending_batches=1),
    "compacted_by_share": replace(
        MERGE_ON_READ_SPEC, max_pending_share=3, max_pending_batches=1
    ),
    "staying": replace(MERGE_ON_READ_SPEC, move_partition=False, max_pending_batches=2),
}


@pytest.mark.parametrize("policy", POLICIES)
def test_catalog_reads_return_current_rows_after_each_batch(spark, make, lake, policy):
    table = lake.table(POLICIES[policy])
    batches = generate_random_batches(4)
    table.load(make(ITEM_SCHEMA, *batches[0]), precombine=True)
    for batch_count in range(2, 5):
        table.upsert(make(ITEM_SCHEMA, *batches[batch_count - 1]))
        table.sync_catalog()
        path_df = table.read()
        catalog_df = spark.sql("SELECT * FROM ods.items")
        assert sorted(catalog_df.columns) == sorted(path_df.columns)
        expected = to_multiset(*expected_rows(table.spec, batches[:batch_count]))
        assert (
            collect_multiset(path_df)
            == collect_multiset(catalog_df, *path_df.columns)
            == expected
        )


def test_read_is_lazy_and_pushes_key_filter_to_base_and_pending_scans(
    spark, make, lake
):
    table = lake.table(MERGE_ON_READ_SPEC)
    table.load(make(ITEM_SCHEMA, ("a", 1, "x", None)))
    table.upsert(make(ITEM_SCHEMA, ("a", 2, "y", None)))
    table.sync_catalog()
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    last_job_id = max(get_job_ids())
    path_df = table.read()
    assert max(get_job_ids()) == last_job_id

    for df in (path_df, spark.table("ods.items")):
        plan = get_query_plan(df.filter("id = 'a'"))
        scans = re.findall(r"(PushedFilters: .*)\nReadSchema: (.*)", plan)
        data_scan_filters = [
            filters for filters, columns in scans if "version" in columns
        ]
        assert len(data_scan_filters) >= 4 and all(
            "EqualTo(id,a)" in filters for filters in data_scan_filters
        )


def test_restore_is_atomic_for_catalog_readers(spark, make, lake, monkeypatch):
    table = lake.table(replace(MERGE_ON_READ_SPEC, max_pending_share=1))
    table.load(make(ITEM_SCHEMA, ("a", 1, "x", None), ("b", 1, "y", None)))
    good_commit = table.upsert(make(ITEM_SCHEMA, (None, 1, "x", None)))
    table.upsert(
        make(
            ITEM_SCHEMA, ("a", 9, "z", None), ("b", 9, "y", None), (None, 9, "x", None)
        )
    )
    table.sync_catalog()
    bad_rows = collect_multiset(table.read())
    restored_rows = collect_multiset(table.read(good_commit.number))
    restore(table, good_commit.number)

    in_flight_df = spark.table("ods.items")
    snapshots = []
    original_add_partitions = CatalogTable._add_partitions

    def add_partitions_and_read(*args) -> None:
        original_add_partitions(*args)
        snapshots.append(collect_multiset(spark.table("ods.items")))

    monkeypatch.setattr(CatalogTable, "_add_partitions", add_partitions_and_read)
    table.sync_catalog()
    assert (
        snapshots == [bad_rows, bad_rows] and collect_multiset(in_flight_df) == bad_rows
    )
    assert collect_multiset(spark.table("ods.items")) == restored_rows != bad_rows


def test_hourly_batches_have_low_write_amplification(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    table = load_order_table(
        spark, folder, replace(STREAMED_ORDERS, min_pending_rows=0)
    )
    hour_col = F.floor(
        (F.col(CAPTURE_TIME_COLUMN) - start_of_day_millis(date(2024, 6, 15)))
        / HOUR_MILLIS
    )
    changes_df = read_table(spark, folder, "order_changes")
    last_commit, received_count, written_count = (
        table.upsert(changes_df.filter(hour_col < 0)),
        0,
        0,
    )
    for hour in range(6):
        commit = table.upsert(changes_df.filter(hour_col == hour))
        received_count += changes_df.filter(hour_col == hour).count()
        new_datasets = (
            dataset.minus(last_commit.datasets[name])
            for name, dataset in commit.datasets.items()
        )
        written_count += sum(dataset.read().count() for dataset in new_datasets)
        last_commit = commit
    assert 50 < received_count <= written_count <= 3 * received_count

    removed_df, added_df = diff_commits(
        table, last_commit.number - 6, last_commit.number
    )
    assert removed_df.count() <= added_df.count() <= received_count
    reference_table = load_order_table(spark, folder)
    reference_table.upsert(changes_df.filter(hour_col < 6))
    assert collect_multiset(
        table.read(), "id", *ORDER_RANK_COLUMNS
    ) == collect_multiset(reference_table.read(), "id", *ORDER_RANK_COLUMNS)


@pytest.mark.parametrize(
    "bulk", ["'a/b'", "if(id % 2 = 0, '', NULL)"], ids=["named", "blank"]
)
def test_dominant_partition_is_appended_without_shuffle_or_sort(
    spark, make, lake, tmp_path, written_plans, bulk
):
    bulk_df = spark.range(0, 25_000, 1, 1).selectExpr(
        "string(id)", "2L", bulk, "'UPDATE'"
    )
    edge_case_rows = [
        (None, 2, "y", None),
        ("0", 3, "y", "DELETE"),
        ("0", 3, "y", "DELETE"),
    ]
    make(ITEM_SCHEMA, *edge_case_rows, ("1", None, "z", None)).union(
        bulk_df
    ).write.parquet(str(tmp_path / "batch"))
    table = lake.table(MERGE_ON_READ_SPEC)
    batch_df = spark.read.parquet(str(tmp_path / "batch"))
    load_commit = table.load(
        make(ITEM_SCHEMA, (None, 1, "x", None), ("1", 9, "x", None))
    )
    upsert_commit = table.upsert(batch_df)

    _, remainder_plan, bulk_plan = written_plans
    assert count_shuffles(remainder_plan, "sysevent") == 1
    assert "Exchange" not in bulk_plan and "Sort" not in bulk_plan
    assert upsert_commit.rows.folders == load_commit.rows.folders
    pending = table.pending(upsert_commit)
    expected_df = batch_df.replace("", None, "shelf")
    assert len(pending.folders) == 3
    assert collect_multiset(pending.read(), *expected_df.columns) == collect_multiset(
        expected_df
    )
    other_rows = collect_multiset(expected_df.filter("id NOT IN ('0', '1')"))
    assert collect_multiset(table.read()) == other_rows + to_multiset(
        *edge_case_rows[:2], ("1", 9, "x", None)
    )


def test_batch_of_small_files_is_written_as_one_file(spark, lake, tmp_path):
    batch_df = spark.range(0, 400, 1, 4).selectExpr(
        "string(id) id", "1L version", "'x' shelf"
    )
    batch_df.write.parquet(str(tmp_path / "batch"))
    table = lake.table(MERGE_ON_READ_SPEC)
    upsert_commit = table.upsert(spark.read.parquet(str(tmp_path / "batch")))
    assert len(table.pending(upsert_commit).read().inputFiles()) == 1


def test_compacts_only_partitions_above_pending_threshold(make, lake):
    table = lake.table(
        replace(MERGE_ON_READ_SPEC, max_pending_share=0.5, max_pending_batches=2)
    )
    load_commit = table.load(
        make(
            ITEM_SCHEMA,
            *[(f"{shelf}{n}", 0, shelf, None) for shelf in "xy" for n in range(10)],
        )
    )
    for version in (1, 2, 3):
        changes = [
            ("x0", version, "x", None),
            *((f"y{n}", version, "y", None) for n in range(2)),
        ]
        commit = table.upsert(make(ITEM_SCHEMA, *changes))
    assert commit.rows.minus(load_commit.rows).partitions().keys() == {"y"}
    assert [
        table.pending(commit).partition_of(folder)
        for folder in table.pending(commit).folders
    ] == ["x"]


def test_user_column_with_lake_prefix_is_not_hidden(make, lake):
    table = lake.table(ITEMS_SPEC)
    table.load(make(f"{ITEM_SCHEMA}, _lakeside int", ("a", 1, "x", None, 7)))
    assert collect_multiset(table.read()) == to_multiset(("a", 1, "x", None, 7))


def test_catalog_name_conflict_depends_on_registration_not_path(spark, make, lake):
    spec = replace(MERGE_ON_READ_SPEC, name="kept_name")
    df = make(ITEM_SCHEMA, ("a", 1, "x", None))
    registered_table = Lake(spark, f"{lake.root}/lasting").table(spec)
    conflicting_table = lake.table(spec)
    registered_table.load(df)
    registered_table.sync_catalog()
    conflicting_table.load(df)
    with pytest.raises(ValueError, match="already names"):
        conflicting_table.sync_catalog()
