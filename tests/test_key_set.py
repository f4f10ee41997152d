"""Tests that KeySet is exact at any size and avoids shuffling most rows if its filter can be broadcast."""

import pytest
from pyspark.sql import DataFrame

from lakeferry.operators.joins import BROADCAST_SETTING, join_on
from lakeferry.operators.key_set import KeySet
from lakeferry.session import changed_settings
from tests.support import get_query_plan, collect_multiset

ROW_COUNT = 30_000

# Maximum fraction of unmatched rows that may be shuffled at each broadcast threshold.
SHUFFLED_FRACTIONS = {1_000_000: 0, 10_000: 0.005, 1_300: 0.25, 100: 1}


@pytest.fixture
def rows(spark) -> DataFrame:
    return spark.range(ROW_COUNT).selectExpr(
        "nullif(id, 0) AS number", "nullif(hex(id % 7), '2') name"
    )


@pytest.mark.parametrize("limit", SHUFFLED_FRACTIONS)
def test_splits_matched_and_unmatched_rows_exactly(spark, rows, limit):
    keys_df = rows.filter("coalesce(number, 0) % 30 = 0")
    unmatched_rows = collect_multiset(
        join_on(rows, keys_df, rows.columns, "anti", nulls_match=True)
    )
    with changed_settings(spark, {BROADCAST_SETTING: limit}):
        key_set = KeySet.measure(keys_df)
        true_negatives = collect_multiset(key_set.cleared(rows))
        false_positives = collect_multiset(key_set.rechecked(rows))
        assert collect_multiset(key_set.matching(rows)) == collect_multiset(keys_df)
    assert true_negatives + false_positives == unmatched_rows
    assert false_positives.total() <= SHUFFLED_FRACTIONS[limit] * unmatched_rows.total()


def test_empty_key_set_leaves_all_rows_unmatched(rows, any_scale):
    key_set = KeySet.measure(rows.limit(0))
    assert key_set.others(rows).count() == ROW_COUNT


def test_filter_matches_keys_of_narrower_integer_type(spark):
    int_df = spark.range(ROW_COUNT).selectExpr("int(id) AS id")
    with changed_settings(spark, {BROADCAST_SETTING: 10_000}):
        assert KeySet.measure(spark.range(1000)).matching(int_df).count() == 1000


@pytest.mark.parametrize("key, pushed", [("'c'", True), ("string(X'FF')", False)])
def test_string_key_range_pushdown_preserves_matching_rows(
    spark, tmp_path, key, pushed
):
    spark.sql(f"SELECT explode(array('a', 'b', {key})) id").write.parquet(
        str(tmp_path / "stored")
    )
    key_set = KeySet.measure(spark.sql(f"SELECT explode(array('b', {key})) id"))
    matched_df = key_set.matching(spark.read.parquet(str(tmp_path / "stored")))
    assert (
        matched_df.count(),
        "GreaterThanOrEqual(id,b)" in get_query_plan(matched_df),
    ) == (2, pushed)
