"""Tests for the physical plan optimizations that jobs rely on to scale."""

import re

import pytest

from lakeferry.marts.orders import order_mart, recent_orders
from lakeferry.operators.joins import BROADCAST_SETTING
from lakeferry.operators.merge import PartitionedMerge
from lakeferry.operators.paging import rows_after
from lakeferry.queries import merges, order_marts, previews, upkeep
from lakeferry.queries.retail import RUN_DATE, label_topic, load_order_table
from lakeferry.session import changed_settings
from lakeferry.sources.parquet import read_table
from tests.support import get_query_plan, collect_multiset


@pytest.fixture
def folder(data_dir) -> str:
    return str(data_dir / "sf0.001")


def steps(plan: str) -> list[str]:
    """Return the plan's operator names in bottom-up order, starting at the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_precombine_applies_window_group_limit_before_single_shuffle(spark, folder):
    operators = steps(get_query_plan(merges.precombine_latest(spark, folder)))
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_key_lookup_filter_is_pushed_down_to_every_scan(spark, folder):
    pushed_filters = re.findall(
        r"PushedFilters: .*", get_query_plan(upkeep.lookup_orders_by_key(spark, folder))
    )
    assert len(pushed_filters) == 2 and all(
        "In(id" in filters for filters in pushed_filters
    )


def test_cursor_filter_on_binary_row_version_is_pushed_down(spark, folder):
    changes_df = rows_after(
        read_table(spark, folder, "label_source"), "modifytimestamp", 5
    )
    assert "GreaterThan(modifytimestamp" in get_query_plan(changes_df)


def test_current_order_count_prunes_unused_columns(spark, folder):
    plan = get_query_plan(order_marts.orders_per_import_date(spark, folder))
    scanned_columns = re.findall(
        r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))
    )
    assert set(scanned_columns) == {
        "id",
        "modifytimestamp",
        "primaryid",
        "importdate",
        "sysevent",
    }


def test_order_mart_pushes_down_filter_and_broadcasts_small_lookups(spark, folder):
    table_names = [
        "order_headers",
        "shops",
        "code_names",
        "exchange_rates",
        "order_lines",
        "products",
    ]
    headers_df, *lookup_dfs = (read_table(spark, folder, name) for name in table_names)
    plan = get_query_plan(order_mart(recent_orders(headers_df, RUN_DATE), *lookup_dfs))
    assert "GreaterThanOrEqual(importdatetime" in plan
    assert {operator for operator in steps(plan) if "Join" in operator} == {
        "BroadcastHashJoin"
    }


def test_lookback_window_prunes_monthly_partitions(spark, folder):
    recent_df = recent_orders(
        load_order_table(spark, folder).read(), RUN_DATE, 250, "lake_pt"
    )
    assert re.search(
        r"PartitionFilters: .*lake_pt#\d+ >= 2023-10", get_query_plan(recent_df)
    )


def test_large_batch_of_mostly_new_keys_avoids_full_row_shuffle(spark):
    stored_df = spark.range(1000).selectExpr("id", "1 AS version", "'x' AS shelf")
    changes_df = spark.range(995, 2000).selectExpr("id", "2 AS version", "'x' AS shelf")
    broadcast_settings = {
        BROADCAST_SETTING: 1000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with changed_settings(spark, broadcast_settings):
        merge = PartitionedMerge(
            stored_df, changes_df, ["id"], ["version"], "shelf", move=True
        )
        merged_df = (
            merge.replaced_keys()
            .others(stored_df)
            .unionByName(merge.incoming(changes_df))
        )
        assert "Exchange" not in steps(get_query_plan(merged_df))
    assert collect_multiset(merged_df) == collect_multiset(
        stored_df.filter("id < 995").union(changes_df)
    )


def test_topic_is_repartitioned_for_parsing_only_when_it_has_few_files(
    spark, folder, lake
):
    single_file_topic = label_topic(spark, folder)
    multi_file_topic = lake.topic("ods.labels")
    multi_file_topic.append(
        single_file_topic.read().repartition(spark.sparkContext.defaultParallelism)
    )
    assert "Exchange" in steps(get_query_plan(single_file_topic.read_for_parsing()))
    assert "Exchange" not in steps(get_query_plan(multi_file_topic.read_for_parsing()))


def test_random_sample_avoids_global_sort(spark, folder):
    operators = steps(get_query_plan(previews.sample_random_rows(spark, folder)))
    assert "TakeOrderedAndProject" in operators and "Exchange" not in operators
