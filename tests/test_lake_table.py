"""Tests for keyed table loads and upserts, using explicit cases and a Python reference model."""

import random
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry import MergeRule, TableSpec, TableType, bucket_rule
from lakeferry.lake.changes import change_feed, partition_report
from lakeferry.operators.joins import BROADCAST_SETTING
from lakeferry.session import changed_settings
from lakeferry.sources.versioned import VersionedTable
from tests.support import ITEM_SCHEMA, ITEMS_SPEC, to_multiset, collect_multiset

VARIANTS = {
    "ordering_wins": {},
    "arrival_wins_and_stays": {"rule": MergeRule.ARRIVAL_WINS, "move_partition": False},
    "hard_delete": {"hard_delete": True},
    "on_read": {"table_type": TableType.MERGE_ON_READ, "hard_delete": True},
    "on_read_by_arrival": {
        "table_type": TableType.MERGE_ON_READ,
        "rule": MergeRule.ARRIVAL_WINS,
    },
}


def generate_random_batches(num_batches: int) -> list[list[tuple]]:
    """Generate out-of-order changes with null keys and partitions; about a third share a hot key."""
    rng = random.Random(7)
    keys = ["hot"] * 10 + [None, *map(str, range(19))]
    changes = [
        (rng.choice(keys), version, rng.choice(["a", "b", "c", None]), event)
        for version, event in enumerate(
            rng.choices(["UPDATE", None, "DELETE"], k=25 * num_batches)
        )
    ]
    changes += rng.sample(changes, 10)
    rng.shuffle(changes)
    return [changes[start::num_batches] for start in range(num_batches)]


def expected_rows(spec: TableSpec, batches: list[list[tuple]]) -> list[tuple]:
    rows_by_key = {}
    for batch in batches:
        latest_by_key = {row[0]: row for row in sorted(batch, key=lambda row: row[1])}
        for key, version, shelf, event in latest_by_key.values():
            existing_row = rows_by_key.get(key)
            if (
                existing_row
                and spec.rule is MergeRule.ORDERING_WINS
                and version < existing_row[1]
            ):
                continue
            keep_partition = existing_row and not spec.move_partition
            rows_by_key[key] = (
                key,
                version,
                existing_row[2] if keep_partition else shelf,
                event,
            )
    return [
        row
        for row in rows_by_key.values()
        if not (spec.hard_delete and row[3] == "DELETE")
    ]


@pytest.mark.parametrize("variant", VARIANTS)
def test_random_batches_match_reference_model(make, lake, any_scale, variant):
    table = lake.table(replace(ITEMS_SPEC, **VARIANTS[variant]))
    batches = generate_random_batches(3)
    table.load(make(ITEM_SCHEMA, *batches[0]), precombine=True)
    for batch in batches[1:]:
        table.upsert(make(ITEM_SCHEMA, *batch))
    expected = to_multiset(*expected_rows(table.spec, batches))
    assert collect_multiset(table.read()) == expected
    assert (
        collect_multiset(table.compact().rows.read(), *table.read().columns) == expected
    )
    assert collect_multiset(table.read(1)) == to_multiset(
        *expected_rows(table.spec, batches[:2])
    )


def test_load_keeps_duplicates_and_overwrites_existing_data(make, lake):
    table = lake.table(replace(ITEMS_SPEC, table_type=TableType.MERGE_ON_READ))
    table.upsert(make(f"{ITEM_SCHEMA}, extra int", ("pending", 1, "x", None, 1)))
    rows = [("a", 1, "y", "DELETE")] * 2
    table.load(make(ITEM_SCHEMA, *rows))
    assert collect_multiset(lake.open("items").read()) == to_multiset(*rows)


def test_load_rejects_missing_required_columns_before_writing(make, lake):
    table = lake.table(ITEMS_SPEC)
    with pytest.raises(ValueError, match="version, shelf"):
        table.load(make("id string", ("a",)))
    assert not table.storage.folder.exists()


def test_upsert_applies_timestamp_format_and_derived_partition(make, lake):
    spec = replace(
        ITEMS_SPEC, derived_partition="substr(added,1,7) as shelf", times_as_text=True
    )
    table = lake.table(spec)
    schema = "id string, version long, added timestamp_ntz"
    table.load(make(schema, ("a", 1, datetime(2024, 1, 31, 23, 59))))
    table.upsert(
        make(schema, ("b", 1, datetime(2024, 2, 1))).select("added", "version", "id")
    )
    assert collect_multiset(table.read()) == to_multiset(
        ("a", 1, "2024-01-31 23:59:00", "2024-01"),
        ("b", 1, "2024-02-01 00:00:00", "2024-02"),
    )


@pytest.mark.parametrize(
    "stored, fitting, lossy",
    [
        ("7", "7.00", "7.99"),
        ("7.25", "'07.250'", "'7.251'"),
        (
            "DATE '2024-05-01'",
            "TIMESTAMP_NTZ '2024-05-01'",
            "TIMESTAMP_NTZ '2024-05-01 09:00'",
        ),
    ],
)
def test_upsert_rejects_lossy_casts(make, lake, stored, fitting, lossy):
    table = lake.table(ITEMS_SPEC)
    df = make(ITEM_SCHEMA, ("a", 1, "x", None))
    table.load(df.withColumn("value", F.expr(stored)))
    lossless_commit = table.upsert(df.withColumn("value", F.expr(fitting)))
    with pytest.raises(SparkRuntimeException, match="does not fit"):
        table.upsert(df.withColumn("value", F.expr(lossy)))
    assert table.storage.commit().number == lossless_commit.number == 1
    assert collect_multiset(table.read()) == collect_multiset(table.read(0))


def test_upsert_rewrites_only_affected_partitions(make, lake):
    table = lake.table(ITEMS_SPEC)
    existing_rows = [
        ("a", 5, "stale", None),
        ("b", 1, "left", None),
        ("c", 1, None, None),
    ]
    load_commit = table.load(
        make(ITEM_SCHEMA, *existing_rows, ("bystander", 1, None, None))
    )
    changes = [
        ("a", 4, "unused", None),
        ("b", 2, "entered", None),
        ("c", 2, None, "DELETE"),
    ]
    upsert_commit = table.upsert(make(ITEM_SCHEMA, *changes))
    assert (
        upsert_commit.rows.partitions()["stale"]
        == load_commit.rows.partitions()["stale"]
    )
    assert collect_multiset(
        partition_report(table, load_commit.number, upsert_commit.number)
    ) == to_multiset(
        ("stale", 1, 1, "kept"),
        ("left", 1, 0, "dropped"),
        ("entered", 0, 1, "created"),
        (None, 2, 2, "rewritten"),
    )
    feed_df = change_feed(table, load_commit.number, upsert_commit.number)
    assert collect_multiset(feed_df, "id", "version", "change") == to_multiset(
        ("b", 1, "removed"), ("b", 2, "added"), ("c", 1, "removed"), ("c", 2, "added")
    )


def test_stale_and_empty_batches_commit_nothing(make, lake):
    table = lake.table(ITEMS_SPEC)
    load_commit = table.load(make(ITEM_SCHEMA, ("a", 5, "x", None)))
    assert (
        table.upsert(make(ITEM_SCHEMA, ("a", None, "x", None))).number
        == load_commit.number
    )
    assert table.upsert(make(ITEM_SCHEMA)).number == load_commit.number


def test_failure_before_publish_leaves_table_unchanged(make, lake, monkeypatch):
    table = lake.table(ITEMS_SPEC)
    changes_df = make(ITEM_SCHEMA, ("a", 2, "y", None))
    table.load(make(ITEM_SCHEMA, ("a", 1, "x", None)))

    def fail_publish(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(VersionedTable, "publish", fail_publish)
        table.upsert(changes_df)
    assert collect_multiset(table.read()) == to_multiset(("a", 1, "x", None))
    table.upsert(changes_df)
    assert collect_multiset(table.read()) == collect_multiset(changes_df)


def test_tie_breakers_apply_across_batches(make, lake):
    table = lake.table(replace(ITEMS_SPEC, tie_breakers="number"))
    log_schema = f"{ITEM_SCHEMA}, number long"
    table.load(make(ITEM_SCHEMA, ("a", 1, "x", "0"), ("b", 1, "y", "0")))
    table.upsert(make(log_schema, ("a", 1, "x", "DELETE", 8)))
    table.upsert(make(log_schema, ("a", 1, "x", "UPDATE", 7)))
    assert collect_multiset(table.read()) == to_multiset(
        ("a", 1, "x", "DELETE", 8), ("b", 1, "y", "0", None)
    )
    table.upsert(make(ITEM_SCHEMA, ("a", 1, "x", "later"), ("b", 1, "y", "later")))
    assert collect_multiset(table.read(), "id", "sysevent") == to_multiset(
        ("a", "DELETE"), ("b", "later")
    )


def test_insert_only_table_ignores_redeliveries_without_rewriting_files(
    spark, make, lake
):
    table = lake.table(replace(ITEMS_SPEC, rule=MergeRule.INSERT_ONLY))
    first_commit = table.upsert(
        make(ITEM_SCHEMA, ("a", 1, "x", None), ("a", 1, "x", None))
    )
    second_commit = table.upsert(
        make(ITEM_SCHEMA, ("a", 1, "x", None), ("b", 2, "x", None))
    )
    table.sync_catalog()
    assert set(first_commit.rows.folders) < set(second_commit.rows.folders)
    assert collect_multiset(spark.table("ods.items"), "id") == to_multiset(
        ("a",), ("b",)
    )


def test_partial_compaction_preserves_query_results(make, lake):
    table = lake.table(replace(ITEMS_SPEC, table_type=TableType.MERGE_ON_READ))
    load_commit = table.load(make(ITEM_SCHEMA, ("a", 1, "x", None)))
    changes = [("a", 2, "y", None), ("a", 9, "z", None), ("b", None, "x", None)]
    assert (
        table.upsert(make(ITEM_SCHEMA, *changes)).rows.folders
        == load_commit.rows.folders
    )
    compaction_commit = table.compact(F.col("version") < 5)
    assert collect_multiset(
        compaction_commit.rows.read(), "id", "version"
    ) == to_multiset(("a", 2))
    assert (
        collect_multiset(table.read())
        == collect_multiset(table.read(1))
        == to_multiset(*changes[1:])
    )


@pytest.fixture
def large_file(spark) -> DataFrame:
    """Return 5000 rows in one table partition whose total size exceeds the small-file threshold."""
    padding_expr = "concat_ws('', transform(sequence(1, 40), n -> md5(concat(id, '-', n)))) AS sysevent"
    return spark.range(5000).selectExpr(
        "string(id) AS id", "1L AS version", "'x' shelf", padding_expr
    )


def test_upsert_is_exact_when_only_key_filter_can_be_broadcast(spark, lake, large_file):
    table = lake.table(ITEMS_SPEC)
    table.load(large_file)
    changes_df = spark.range(0, 5000, 5).selectExpr(
        "string(id) id", "id % 2 * 2 version", "'y' shelf"
    )
    with changed_settings(spark, {BROADCAST_SETTING: 1300}):
        table.upsert(changes_df)
    expected = [
        (str(key), 2, "y") if key % 10 == 5 else (str(key), 1, "x")
        for key in range(5000)
    ]
    assert collect_multiset(table.read().drop("sysevent")) == to_multiset(*expected)


def test_upsert_reuses_large_files_and_compacts_small_files(make, lake, large_file):
    table = lake.table(ITEMS_SPEC)
    table.load(large_file)
    for key in "123":
        table.upsert(make(ITEM_SCHEMA, (key, 2, "x", None)))
    assert len(table.read().inputFiles()) == 2
    assert collect_multiset(table.read(), "version") == to_multiset(
        *[(1,)] * 4997, *[(2,)] * 3
    )


def test_exceeding_max_pending_batches_triggers_compaction(make, lake):
    table = lake.table(
        replace(ITEMS_SPEC, table_type=TableType.MERGE_ON_READ, max_pending_batches=2)
    )
    commits = [
        table.upsert(make(ITEM_SCHEMA, ("a", version, "x", None)))
        for version in (1, 3, 2)
    ]
    assert [len(table.pending(commit).folders) for commit in commits] == [1, 2, 0]
    assert collect_multiset(commits[-1].rows.read(), "id", "version") == to_multiset(
        ("a", 3)
    )


@pytest.mark.parametrize("keys", [[3, 5], [None], [None, -(2**63), 2**63 - 1]], ids=len)
def test_key_range_pruning_does_not_miss_existing_rows(make, lake, any_scale, keys):
    table = lake.table(ITEMS_SPEC)
    schema = "id long, version long, shelf string"
    existing_keys = [None, -(2**63), 3, 4, 5, 2**63 - 1]
    table.load(make(schema, *[(key, 1, "x") for key in existing_keys]))
    table.upsert(make(schema, *[(key, 2, "x") for key in keys]))
    assert collect_multiset(table.read()) == to_multiset(
        *[(key, 2 if key in keys else 1, "x") for key in existing_keys]
    )


def test_changing_column_roles_requires_full_load(make, lake):
    df = make(ITEM_SCHEMA, ("a", 1, "x", "0"))
    lake.table(ITEMS_SPEC).load(df)
    repartitioned = lake.table(replace(ITEMS_SPEC, partition="sysevent"))
    with pytest.raises(ValueError, match="roles"):
        repartitioned.upsert(df)
    assert repartitioned.load(df).rows.partitions().keys() == {"0"}


def test_column_roles_resolve_case_insensitively(make, lake):
    table = lake.table(TableSpec("items", "ID", "Version", "SHELF", hard_delete=True))
    table.load(make(ITEM_SCHEMA, ("a", 1, "x", None), ("b", 1, "x", None)))
    table.upsert(make(ITEM_SCHEMA, ("a", 3, "x", "DELETE")))
    table.upsert(make(ITEM_SCHEMA, ("a", 2, "x", None), ("b", 2, "y", None)))
    assert collect_multiset(table.read()) == to_multiset(("b", 2, "y", None))


def test_late_update_rewrites_only_one_bucket_in_partition(make, lake):
    spec = replace(
        ITEMS_SPEC, partition="bucket", derived_partition=bucket_rule("shelf", "id", 4)
    )
    table = lake.table(spec)
    load_commit = table.load(
        make(ITEM_SCHEMA, *[(str(key), 1, "x", None) for key in range(40)])
    )
    upsert_commit = table.upsert(make(ITEM_SCHEMA, ("7", 2, "x", None)))
    assert upsert_commit.rows.partitions().keys() == {"x_0", "x_1", "x_2", "x_3"}
    assert len(upsert_commit.rows.minus(load_commit.rows).folders) == 1
    assert collect_multiset(table.read(), "version") == to_multiset(*[(1,)] * 39, (2,))
