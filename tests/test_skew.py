"""Tests that joins and windows stay correct and balanced when one key has a third of the rows."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.operators import sliced_window
from lakeferry.operators.joins import (
    BROADCAST_SETTING,
    fits_in_broadcast,
    join_on,
    lookup_join,
)
from lakeferry.operators.sliced_window import SlicedWindow
from lakeferry.session import changed_settings
from tests.support import get_query_plan, collect_multiset

ROW_COUNT = 6000
PLAIN_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return rows where a third have key 0, a sixth have a null key, and many timestamps tie."""
    return spark.range(0, ROW_COUNT, 1, 16).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN 1 + id % 499 END AS key",
        "TIMESTAMP_NTZ '2024-01-01' + INTERVAL '0.0003' SECOND * (id * 7 % 11) AS time",
        "nullif(id * 31 % 977, 0) AS value",
    )


def max_group_size(df: DataFrame, *group_cols) -> int:
    return df.groupBy(*group_cols).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(make, skewed, how, nulls_match):
    lookup_df = make(
        "key long, name string", (0, "hot"), (0, "twice"), (2, "cold"), (None, "none")
    )
    salted_df = lookup_join(
        skewed, lookup_df, ["key"], how, small=False, nulls_match=nulls_match
    )
    assert collect_multiset(salted_df) == collect_multiset(
        join_on(skewed, lookup_df, ["key"], how, nulls_match=nulls_match)
    )


def test_salted_join_handles_mixed_integer_key_types_and_empty_input(make, skewed):
    lookup_df = make("key int, name string", (0, "hot"))
    assert (
        lookup_join(skewed, lookup_df, ["key"], "inner", small=False).count()
        == ROW_COUNT // 3
    )
    assert lookup_join(skewed.limit(0), lookup_df, ["key"], small=False).isEmpty()


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(500).selectExpr("id AS key", "hex(id) AS name")
    with changed_settings(spark, PLAIN_SHUFFLE_CONF):
        joined_df = lookup_join(skewed, lookup_df, ["key"], small=False)
        row_counts = collect_multiset(
            joined_df.withColumn("task", F.spark_partition_id()), "key", "task"
        )
    assert max(row_counts.values()) < ROW_COUNT / 4


def test_broadcast_size_check_includes_string_length_and_selects_join_strategy(
    spark, make, skewed
):
    small_df, large_df = (
        make("key long, name string", (0, "x" * size)) for size in (10, 2000)
    )
    with changed_settings(spark, {BROADCAST_SETTING: 1000, **PLAIN_SHUFFLE_CONF}):
        assert fits_in_broadcast(small_df) and not fits_in_broadcast(large_df)
        assert "SortMergeJoin" not in get_query_plan(
            lookup_join(skewed, small_df, ["key"])
        )
        assert "SortMergeJoin" in get_query_plan(lookup_join(skewed, large_df, ["key"]))


@pytest.mark.parametrize("key", [["key"], []], ids=["by_key", "whole_table"])
def test_sliced_window_matches_native_window(skewed, any_scale, key):
    native_window = Window.partitionBy(*key).orderBy("time", "id")
    expected_df = skewed.withColumns(
        {
            "place": F.row_number().over(native_window),
            "places": F.count("*").over(Window.partitionBy(*key)),
            "before": F.lag("value").over(native_window),
            "after": F.lead("value").over(native_window),
            "highest": F.max("value").over(
                native_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    sliced_df = SlicedWindow(skewed, key, ["time", "id"]).with_columns(
        skewed,
        place=sliced_window.row_number(),
        places=sliced_window.row_count(),
        before=sliced_window.previous_row("value"),
        after=sliced_window.next_row("value"),
        highest=sliced_window.max_before("value"),
    )
    assert dict(sliced_df.dtypes)["place"] == "bigint"
    unpacked_df = sliced_df.withColumns(
        {name: F.col(name)["value"] for name in ("before", "after")}
    )
    assert collect_multiset(unpacked_df) == collect_multiset(expected_df)


def test_tied_rows_share_rank_across_slices(skewed, at_scale):
    window = SlicedWindow(skewed, [], ["value"])
    expected_df = skewed.withColumn("place", F.rank().over(Window.orderBy("value")))
    assert collect_multiset(
        window.with_columns(skewed, place=sliced_window.rank())
    ) == collect_multiset(expected_df)


def test_sliced_window_spreads_hot_key_across_slices(skewed, at_scale):
    sliced_df = SlicedWindow(skewed, ["key"], ["time", "id"]).sliced(skewed)
    assert max_group_size(skewed, "key") == ROW_COUNT / 3
    assert max_group_size(sliced_df, "key", "_slice") < ROW_COUNT / 16
