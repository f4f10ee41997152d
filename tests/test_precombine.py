"""Tests that loading a table from files deduplicates by key with a single full-row shuffle."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry import MergeRule
from lakeferry.operators.precombine import Precombiner
from lakeferry.plans.many_tables import TableConfig, sync_table
from lakeferry.session import changed_settings
from lakeferry.sources.parquet import is_file_scan
from tests.support import (
    ITEM_SCHEMA,
    ITEMS_SPEC,
    to_multiset,
    collect_multiset,
    count_shuffles,
)

UNIQUE_KEY_ROWS = [(f"single{i}", 1, "xy"[i % 2], None) for i in range(1000)]
EDGE_CASES = {
    "none": ([], []),
    "repeated": (
        [("a", 2, "x", "DELETE"), (None, 2, None, None), ("", None, "y", None)],
        [("a", 2, "x", "DELETE"), ("a", None, "x", None), (None, 1, "", None)],
    ),
    "moved": (
        [("a", 2, "x", None), (None, 2, None, None), ("tied", 1, "y", None)],
        [
            ("a", 1, "left", None),
            ("a", 0, None, None),
            (None, 1, "x", None),
            ("tied", 1, "x", "0"),
        ],
    ),
    "hot": (
        [(None, 300, "x", None)],
        [(None, i // 2, "xyz"[i % 3], None) for i in range(300)],
    ),
}


@pytest.fixture
def from_file(spark, make, tmp_path):
    def create_parquet_df(*rows: tuple) -> DataFrame:
        make(ITEM_SCHEMA, *rows).write.parquet(str(tmp_path / "items"))
        return spark.read.parquet(str(tmp_path / "items"))

    return create_parquet_df


@pytest.mark.parametrize("case", EDGE_CASES)
def test_load_from_files_keeps_latest_row_per_key(lake, from_file, written_plans, case):
    (latest_rows, superseded_rows), table = EDGE_CASES[case], lake.table(ITEMS_SPEC)
    table.load(
        from_file(*superseded_rows, *UNIQUE_KEY_ROWS, *latest_rows), precombine=True
    )
    assert collect_multiset(table.read()) == to_multiset(*UNIQUE_KEY_ROWS, *latest_rows)
    # Hot keys are deduplicated separately, which adds a second shuffle.
    assert count_shuffles(written_plans[0], "sysevent") == (2 if case == "hot" else 1)


def test_load_from_empty_file_creates_empty_table(lake, from_file):
    table = lake.table(ITEMS_SPEC)
    empty_df = from_file()
    table.load(empty_df, precombine=True)
    assert table.read().isEmpty() and table.read().columns == empty_df.columns


def test_initial_log_sync_shuffles_and_sorts_once(lake, from_file, written_plans):
    config = TableConfig(
        replace(ITEMS_SPEC, rule=MergeRule.INSERT_ONLY), increment="log"
    )
    table = sync_table(
        lake, config, lambda _: from_file(*UNIQUE_KEY_ROWS, *UNIQUE_KEY_ROWS[:9])
    )
    assert collect_multiset(table.read()) == to_multiset(*UNIQUE_KEY_ROWS)
    (plan,) = written_plans
    assert (
        count_shuffles(plan, "sysevent")
        == len(re.findall(r"\(\d+\) Sort\n", plan))
        == 1
    )
    assert "Broadcast" not in plan


def test_hot_keys_and_partitions_do_not_cause_task_skew(spark):
    skewed_df = spark.range(0, 8000, 1, 4).selectExpr(
        "if(id % 3 = 0, 0, id) AS id",
        "1 AS version",
        "if(id < 50, 'cold', 'hot') AS shelf",
    )
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        deduplicated_df = Precombiner(
            skewed_df, ["id"], ["version"], "shelf"
        ).sorted_rows()
        rows_per_file = collect_multiset(
            deduplicated_df.select("shelf", F.spark_partition_id().alias("task"))
        )
    assert (
        len({task for _, task in rows_per_file}) == 8
        and max(rows_per_file.values()) < 900
    )
    assert sum(shelf == "cold" for shelf, _ in rows_per_file) == 1


def test_is_file_scan_accepts_only_simple_deterministic_scans(make, from_file):
    file_df = from_file(*UNIQUE_KEY_ROWS[:2])
    assert is_file_scan(file_df.filter("version > 0").withColumn("more", F.lit(1)))
    ineligible_dfs = [
        make(ITEM_SCHEMA),
        file_df.limit(1),
        file_df.filter("rand() < 0.5"),
        file_df.distinct(),
    ]
    assert not any(map(is_file_scan, ineligible_dfs))
