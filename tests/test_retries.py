"""Tests that retrying partially completed tasks neither loses nor duplicates rows."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lakeferry.operators.wire import decode, encode
from tests.support import ITEMS_SPEC, collect_multiset


@pytest.fixture
def rows(spark) -> DataFrame:
    return spark.range(0, 100, 1, 2).selectExpr(
        "string(id) id", "2L version", "'x' shelf"
    )


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it emits its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    return df.mapInArrow(yield_then_fail, df.schema)


def test_upsert_survives_task_retries(lake, rows):
    table = lake.table(ITEMS_SPEC)
    table.load(fail_first_attempt(rows.selectExpr("id", "1L version", "'old' shelf")))
    table.upsert(fail_first_attempt(rows))
    assert collect_multiset(table.read()) == collect_multiset(rows)


def test_failed_task_attempt_publishes_no_messages(lake, rows):
    topic = lake.topic("ods.items")
    topic.publish(encode(fail_first_attempt(rows)))
    decoded_df = decode(topic.read(), rows.schema, ["id"])
    assert collect_multiset(decoded_df, *rows.columns) == collect_multiset(rows)
    assert len(collect_multiset(decoded_df, "topic_partition", "topic_offset")) == 100
