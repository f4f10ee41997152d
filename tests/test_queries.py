"""Tests that compare each deterministic built-in job with its reference SQL."""

import importlib
import inspect
import pkgutil
import re

import pytest

import lakeferry.queries
from lakeferry.queries import (
    extracts,
    history,
    order_marts,
    reconciliation,
    refund_marts,
    topics,
    upkeep,
)
from lakeferry.sources.dataset import Dataset
from tests.support import assert_matches_sql, get_query_plan

MODULES = [
    importlib.import_module(module_info.name)
    for module_info in pkgutil.iter_modules(
        lakeferry.queries.__path__, "lakeferry.queries."
    )
]
REFERENCE_SQL = {
    job: getattr(module, f"{name.upper()}_SQL")
    for module in MODULES
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__
    and getattr(module, f"{name.upper()}_SQL", "")
    .lstrip()
    .startswith(("SELECT", "WITH"))
}
SIZE_DEPENDENT_JOBS = [
    extracts.extract_changes_to_topic,
    extracts.extract_page_bounds,
    history.late_change_report,
    history.order_state_transitions,
    history.order_version_history,
    order_marts.convert_orders_as_of_rate,
    order_marts.route_order_managers,
    topics.check_time_encoding,
    topics.topic_offset_gaps,
]


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, data_dir, job):
    folder = str(data_dir / "sf0.01")
    assert_matches_sql(job(spark, folder), folder, REFERENCE_SQL[job])


@pytest.mark.parametrize("job", SIZE_DEPENDENT_JOBS)
def test_large_table_plan_matches_reference_sql(spark, data_dir, at_scale, job):
    folder = str(data_dir / "sf0.01")
    assert_matches_sql(job(spark, folder), folder, REFERENCE_SQL[job])


def test_refund_mart_matches_reference_sql_and_has_one_load_time(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    mart_df = refund_marts.build_refund_mart(spark, folder)
    assert_matches_sql(
        mart_df.drop("ins_date"), folder, refund_marts.REFUND_MART_COUNTS_SQL
    )
    ((load_time,),) = mart_df.select("ins_date").distinct().collect()
    assert re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", load_time)


def test_message_time_zone_mismatch_is_reported_as_drift_in_stored_table(
    spark, data_dir
):
    comparison_df = reconciliation.compare_stored_times(spark, str(data_dir / "sf0.1"))
    drift_counts = dict(comparison_df.groupBy("drift_seconds").count().collect())
    assert (
        0
        < drift_counts.get(8 * 3600, 0) + drift_counts.get(-8 * 3600, 0)
        < drift_counts[0]
    )


def test_reload_pushes_stale_month_filter_down_to_source(spark, data_dir, monkeypatch):
    folder = str(data_dir / "sf0.001")
    plans = []
    original_plus = Dataset.plus

    def capture_plan(dataset: Dataset, df, *args) -> Dataset:
        plans.append(get_query_plan(df))
        return original_plus(dataset, df, *args)

    monkeypatch.setattr(Dataset, "plus", capture_plan)
    result_df = upkeep.reload_stale_partitions(spark, folder)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(adddatetime", plans[-1])
    assert {reloaded for (reloaded,) in result_df.select("reloaded").collect()} == {
        True,
        False,
    }
    assert_matches_sql(result_df, folder, upkeep.RELOAD_STALE_PARTITIONS_SQL)
