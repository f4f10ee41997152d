"""Tests that insert-only tables store each key once and drop redeliveries with no extra shuffle."""

import re
from dataclasses import replace

import pytest

from lakeferry import MergeRule
from lakeferry.session import changed_settings
from tests.support import (
    ITEM_SCHEMA,
    ITEMS_SPEC,
    to_multiset,
    collect_multiset,
    count_shuffles,
)

LOG_SPEC = replace(ITEMS_SPEC, rule=MergeRule.INSERT_ONLY)
OLD = ("a", 1, "x", None)
NEW = ("b", 2, "x", "DELETE")


@pytest.mark.parametrize("stable", [False, True])
def test_null_and_duplicate_keys_keep_latest_row_from_first_batch(
    make, lake, any_scale, stable
):
    table = lake.table(LOG_SPEC)
    existing_rows = [OLD, (None, 1, None, None)]
    table.load(make(ITEM_SCHEMA, *existing_rows))
    duplicate_key_rows = [
        *existing_rows,
        ("a", 9, "y", "later"),
        (None, 9, None, "later"),
    ]
    upsert_commit = table.upsert(
        make(ITEM_SCHEMA, *duplicate_key_rows, NEW, NEW, ("b", None, "z", None)),
        stable=stable,
    )
    assert collect_multiset(table.read()) == to_multiset(*existing_rows, NEW)
    assert table.upsert(make(ITEM_SCHEMA), stable=stable).number == upsert_commit.number


def test_broadcast_join_drops_redeliveries_before_shuffle(make, lake, written_plans):
    table = lake.table(LOG_SPEC)
    table.load(make(ITEM_SCHEMA, OLD))
    table.upsert(make(ITEM_SCHEMA, OLD, NEW))
    plan_nodes = re.findall(
        r"^\(\d+\) (BroadcastHashJoin|Exchange)", written_plans[-1], re.MULTILINE
    )
    assert plan_nodes == ["BroadcastHashJoin", "Exchange"]


def test_redelivery_detection_reuses_deduplication_shuffle_at_scale(
    spark, make, lake, at_scale, written_plans
):
    table = lake.table(LOG_SPEC)
    table.load(make(ITEM_SCHEMA, OLD))
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        table.upsert(make(ITEM_SCHEMA, OLD, NEW, NEW, (None, 1, "x", None)))
    assert collect_multiset(table.read()) == to_multiset(OLD, NEW, (None, 1, "x", None))
    plan = written_plans[-1]
    assert "WindowGroupLimit" in plan and "Broadcast" not in plan
    assert count_shuffles(plan, "sysevent") == 2
