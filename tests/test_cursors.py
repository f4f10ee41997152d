"""Tests for incremental extraction and sync: cursor ties, null cursors and inconsistent reads."""

import re
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lakeferry import MergeRule
from lakeferry.operators.paging import add_page_columns, rows_after
from lakeferry.plans import bootstrap, extract
from lakeferry.plans.many_tables import TableConfig, sync_table
from lakeferry.plans.onboard import onboard
from lakeferry.session import changed_settings
from lakeferry.workspace import checkpoint_eagerly
from tests.support import ITEMS_SPEC, to_multiset, get_query_plan, collect_multiset

NUMERIC_VERSION_SCHEMA = "id string, version long, shelf string"
TIMESTAMP_VERSION_SCHEMA = "id string, version timestamp_ntz, shelf string"
NOON = datetime(2024, 5, 1, 12)
NOON_MICROS = 1_714_564_800_000_000


def at(micros: int) -> datetime:
    return NOON + timedelta(microseconds=micros)


@pytest.fixture
def sync(make, lake):
    """Return a function that syncs the items table with the given rows as its incremental source."""

    def run_sync(schema: str, *rows: tuple, spec=ITEMS_SPEC):
        return sync_table(
            lake, TableConfig(spec, None, "log"), lambda _: make(schema, *rows)
        )

    return run_sync


@pytest.mark.parametrize(
    "schema, last", [(NUMERIC_VERSION_SCHEMA, 5), (TIMESTAMP_VERSION_SCHEMA, at(123))]
)
def test_sync_ingests_late_rows_with_equal_or_null_cursor(sync, schema, last):
    change_log = [("a", last, "x")]
    for late_rows in (
        [],
        [("at the position", last, "x")],
        [("without one", None, "x")],
    ):
        change_log += late_rows
        table = sync(schema, *change_log)
        assert collect_multiset(table.read()) == to_multiset(*change_log)
    assert sync(schema, *change_log).storage.commit().number == 2


def test_sync_does_not_reapply_old_row_with_null_cursor(sync):
    arrival_wins_spec = replace(ITEMS_SPEC, rule=MergeRule.ARRIVAL_WINS)
    change_log = [("a", None, "old"), ("a", 1, "new"), ("b", 2, "x")]
    sync(NUMERIC_VERSION_SCHEMA, *change_log, spec=arrival_wins_spec)
    table = sync(
        NUMERIC_VERSION_SCHEMA, *change_log, ("c", None, "x"), spec=arrival_wins_spec
    )
    assert collect_multiset(table.read()) == to_multiset(
        *change_log[1:], ("c", None, "x")
    )


@pytest.mark.parametrize("torn_in", [bootstrap, extract])
def test_next_run_captures_update_missed_by_inconsistent_read(
    make, lake, monkeypatch, torn_in
):
    before_df = make(NUMERIC_VERSION_SCHEMA, ("a", 1, "x"), ("z", 2, "x"))
    # Key a was updated to version 10 after its range was read; key z to 11 before its range was read.
    inconsistent_df = make(NUMERIC_VERSION_SCHEMA, ("a", 1, "x"), ("z", 11, "x"))
    after_df = make(NUMERIC_VERSION_SCHEMA, ("a", 10, "x"), ("z", 11, "x"))
    if torn_in is extract:
        onboard(lake, ITEMS_SPEC, before_df)
    with monkeypatch.context() as patched:
        original_highest_cursor = torn_in.highest_cursor
        patched.setattr(
            torn_in,
            "highest_cursor",
            lambda _, name: original_highest_cursor(before_df, name),
        )
        (onboard if torn_in is extract else bootstrap.full_sync)(
            lake, ITEMS_SPEC, inconsistent_df
        )
    assert collect_multiset(
        onboard(lake, ITEMS_SPEC, after_df).read(), *after_df.columns
    ) == collect_multiset(after_df)


def test_timestamp_cursor_preserves_microseconds_and_boundary_rows(make, lake):
    def onboard_and_verify(*rows: tuple) -> tuple:
        table = onboard(lake, ITEMS_SPEC, make(TIMESTAMP_VERSION_SCHEMA, *rows))
        assert collect_multiset(table.read(), "id", "shelf") == to_multiset(
            *((row[0], row[2]) for row in rows)
        )
        cursor = extract.get_current_cursor(lake, ITEMS_SPEC)
        return cursor.messages, cursor.version - NOON_MICROS

    assert onboard_and_verify(("a", at(100), "loaded"), ("b", at(200), "loaded")) == (
        1,
        200,
    )
    updated_rows = [("a", at(900), "within the millisecond"), ("b", at(200), "loaded")]
    assert (
        onboard_and_verify(*updated_rows)
        == onboard_and_verify(*updated_rows)
        == (2, 900)
    )
    assert onboard_and_verify(*updated_rows, ("c", at(900), "at the cursor")) == (
        4,
        900,
    )


@pytest.mark.parametrize("as_text", [False, True])
def test_full_sync_records_timestamp_high_water_mark(make, lake, as_text):
    spec = replace(ITEMS_SPEC, times_as_text=as_text)
    bootstrap.full_sync(
        lake, spec, make(TIMESTAMP_VERSION_SCHEMA, ("a", at(7), "x"), ("b", None, "x"))
    )
    assert extract.read_high_water_mark(lake, spec) == NOON_MICROS + 7


@pytest.mark.parametrize(
    "kind, values",
    [
        ("timestamp_ntz", [at(0), at(1)]),
        ("timestamp", [at(0).replace(tzinfo=UTC), at(1).replace(tzinfo=UTC)]),
        ("date", [date(2024, 5, 1), date(2024, 5, 2)]),
    ],
)
def test_temporal_cursor_filter_is_pushed_down(spark, make, tmp_path, kind, values):
    make(f"id int, changed {kind}", *enumerate(values)).write.parquet(
        str(tmp_path / "source")
    )
    incremental_df = rows_after(
        spark.read.parquet(str(tmp_path / "source")), "changed", NOON_MICROS
    )
    assert "GreaterThan(changed" in get_query_plan(incremental_df)
    assert collect_multiset(incremental_df, "id") == to_multiset([1])


def test_pagination_shuffles_payloads_once_and_splits_skewed_version(spark):
    version_expr = "if(id % 3 = 0, 100, id) AS version"
    df = checkpoint_eagerly(
        spark.range(0, 300, 1, 6).selectExpr(version_expr, "string(id) AS payload")
    )
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        paged_df = add_page_columns(df, "version", 40)
        result_pdf = (
            paged_df.withColumn("task", F.spark_partition_id())
            .toPandas()
            .sort_values("row_no")
        )
    assert len(re.findall(r"\) Exchange", get_query_plan(paged_df))) == 1
    assert (
        list(result_pdf.row_no) == [*range(1, 301)]
        and result_pdf.version.is_monotonic_increasing
    )
    assert sorted(set(result_pdf.last_row_no)) == [40, 167, 200, 240, 280, 300]
    assert result_pdf[result_pdf.version == 100].task.nunique() > 1
