"""Tests comparing sketches and samples with exact results, and models with simple baselines."""

from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta
from itertools import pairwise

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakeferry.models.refund_risk import RefundRiskModel, labelled_lines
from lakeferry.models.volume import forecast_volume
from lakeferry.operators.profile import (
    profile_columns,
    find_frequent_values,
    split_key_ranges,
    check_column_roles,
)
from lakeferry.queries import previews, profiles, refund_marts
from tests.support import to_multiset, collect_multiset, run_sql

LINE_SCHEMA = "product_id long, self_sent boolean, refunded boolean"


@pytest.fixture
def folder(data_dir) -> str:
    return str(data_dir / "sf0.1")


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=3)


def area_under_curve(scored_pdf: pd.DataFrame) -> float:
    positives = scored_pdf.refunded.sum()
    negatives = (~scored_pdf.refunded).sum()
    rank_sum = scored_pdf.risk.rank()[scored_pdf.refunded].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def test_column_profile_is_exact_except_for_distinct_counts(spark, folder):
    table = run_sql(folder, "FROM label_copy")
    profile = profiles.approx_column_profile(spark, folder).collect()
    assert [stats.column_name for stats in profile] == table.column_names
    for stats in profile:
        values = table.column(stats.column_name).drop_null().to_pylist()
        max_length = max(
            (len(value) for value in values if isinstance(value, str)), default=None
        )
        assert (stats.row_count, stats.null_count) == (
            len(table),
            len(table) - len(values),
        )
        assert stats.max_length == max_length
        assert stats.distinct_estimate == approx_count(len(set(values)))


def test_column_profile_handles_edge_cases(make):
    df = make(
        "`a.b` string, blank string",
        ("", None),
        ("😀😀", None),
        (None, None),
        ("", None),
    )
    assert collect_multiset(profile_columns(df)) == to_multiset(
        ("a.b", 4, 1, 2, 2), ("blank", 4, 4, None, 0)
    )


def test_capture_lag_percentiles_are_within_rank_tolerance(spark, folder):
    exact_rows = run_sql(folder, profiles.SORTED_CAPTURE_LAGS_SQL).to_pylist()
    stats_by_day = {
        stats.capture_day: stats
        for stats in profiles.approx_capture_lag(spark, folder).collect()
    }
    assert len(stats_by_day) == len(exact_rows)
    for exact_row in exact_rows:
        stats, lags = stats_by_day[exact_row["capture_day"]], exact_row["lags"]
        assert (stats.changes, stats.max_ms) == (len(lags), lags[-1])
        assert stats.over_one_hour == sum(lag > 3_600_000 for lag in lags)
        tolerance = 0.005 * len(lags) + 1
        for quantile, value in {
            0.5: stats.p50_ms,
            0.95: stats.p95_ms,
            0.99: stats.p99_ms,
        }.items():
            min_rank = bisect_left(lags, value) + 1
            max_rank = bisect_right(lags, value)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * len(lags) <= max_rank + tolerance


def test_refund_overview_approximates_exact_counts(spark, folder):
    exact_rows = run_sql(folder, refund_marts.EXACT_REFUND_OVERVIEW_SQL).to_pylist()
    estimates_by_date = {
        row.stat_date: row
        for row in refund_marts.approx_refund_mart(spark, folder).collect()
    }
    assert len(estimates_by_date) == len(exact_rows)
    for counts in exact_rows:
        estimates = estimates_by_date[counts.pop("stat_date")]
        for name, count in counts.items():
            assert estimates[name] == approx_count(count)


def assert_balanced_ranges(ranges: list, keys: list[int], max_ranges: int) -> None:
    assert [key_range.range_no for key_range in ranges] == list(
        range(1, len(ranges) + 1)
    )
    assert len(ranges) <= max_ranges
    assert all(lower.last_key < upper.first_key for lower, upper in pairwise(ranges))
    assert sum(key_range.row_count for key_range in ranges) == len(keys)
    for key_range in ranges:
        assert key_range.row_count == sum(
            key_range.first_key <= key <= key_range.last_key for key in keys
        )
        assert key_range.row_count <= 1.25 * len(keys) / max_ranges + 2


def test_split_points_partition_source_evenly(spark, folder):
    keys = run_sql(folder, "SELECT labelid FROM label_source").column(0).to_pylist()
    assert_balanced_ranges(
        sorted(profiles.approx_copy_split_points(spark, folder).collect()), keys, 80
    )


@pytest.mark.parametrize("keys", [[], [7], [n**5 for n in range(-100, 300)]], ids=len)
def test_key_ranges_handle_small_or_skewed_inputs(make, keys):
    df = make("id long", (None,), *[(key,) for key in keys])
    assert_balanced_ranges(sorted(split_key_ranges(df, "id", 16).collect()), keys, 16)


def test_frequent_values_count_nulls_in_total_only(spark):
    shop = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, F.hex("id"))
    frequent_df = find_frequent_values(spark.range(3000), {"shop": shop}, 0.3)
    assert collect_multiset(frequent_df) == to_multiset(("shop", "hot", 1000))
    assert find_frequent_values(spark.range(3000), {"shop": shop}, 0.4).isEmpty()


def test_column_role_check_reports_each_data_quality_issue(make):
    df = make(
        "id string, version long, shelf string, left string, right string",
        *[("copied", 1, "x", None, None)] * 3,
        ("ambiguous", 1, "x", "same", None),
        ("ambiguous", 1, "x", None, "same"),
        ("moving", 1, "x", None, None),
        ("moving", None, None, None, None),
        (None, 1, "x", None, None),
    )
    assert check_column_roles(df, ["id"], "version", "shelf").first().asDict() == {
        "row_count": 8,
        "key_count": 4,
        "null_key_rows": 1,
        "null_ordering_rows": 1,
        "ambiguous_versions": 1,
        "moving_keys": 1,
        "largest_key_rows": 3,
    }


def test_previews_and_samples_draw_rendered_rows_without_replacement(spark, folder):
    all_rows = collect_multiset(run_sql(folder, previews.RENDERED_ORDER_LINES_SQL))
    total = all_rows.total()
    expected_sizes = {
        previews.preview_first_rows: 10,
        previews.sample_random_rows: 100,
        previews.sample_percent: pytest.approx(total / 10, abs=1.5 * total**0.5 + 3),
    }
    for job, expected_size in expected_sizes.items():
        sample = collect_multiset(job(spark, folder))
        assert sample.total() == expected_size
        assert sample <= all_rows


@pytest.mark.parametrize("job", [previews.sample_percent, previews.sample_random_rows])
def test_samples_are_deterministic_per_seed_and_evenly_distributed(spark, folder, job):
    sample = collect_multiset(job(spark, folder, seed=1), "line_id")
    assert sample == collect_multiset(job(spark, folder, seed=1), "line_id")
    assert sample != collect_multiset(job(spark, folder, seed=2), "line_id")
    median_id = (
        run_sql(folder, "SELECT median(line_id) FROM order_lines").column(0)[0].as_py()
    )
    assert (
        0.25 <= sum(line_id < median_id for (line_id,) in sample) / len(sample) <= 0.75
    )


def test_refund_risk_holdout_auc_meets_product_refund_rate_baseline(spark, folder):
    scored = refund_marts.refund_risk_model(spark, folder).toArrow()
    baseline = run_sql(folder, refund_marts.PRODUCT_SHARE_RISK_SQL)
    key_and_label_cols = ["order_id", "product_id", "property_id", "refunded"]
    assert collect_multiset(scored, *key_and_label_cols) == collect_multiset(
        baseline, *key_and_label_cols
    )
    assert scored.to_pandas().risk.between(0, 1).all()
    assert area_under_curve(scored.to_pandas()) >= area_under_curve(
        baseline.to_pandas()
    )


def test_refund_risk_smooths_product_rate_by_sample_size(make, lake):
    counts_by_product = {1: (30, 40), 2: (1, 1), 3: (0, 100)}
    training_rows = [
        (product_id, True, line_index < refund_count)
        for product_id, (refund_count, line_count) in counts_by_product.items()
        for line_index in range(line_count)
    ]
    model_table = lake.plain_table("model")
    RefundRiskModel.fit(make(LINE_SCHEMA, *training_rows)).save(model_table)
    lines_df = make(
        LINE_SCHEMA, *[(product_id, True, None) for product_id in (1, 2, 3, 4)]
    )
    risk = dict(
        RefundRiskModel.load(model_table)
        .score(lines_df)
        .select("product_id", "risk")
        .collect()
    )
    assert 1 > risk[1] > risk[2] > risk[4] > risk[3] > 0


def test_refund_risk_returns_prior_without_training_data(make):
    scored_df = RefundRiskModel.fit(make(LINE_SCHEMA)).score(
        make(LINE_SCHEMA, (1, False, None))
    )
    assert scored_df.first().risk == 0.5


def test_order_line_is_assigned_to_earliest_period(make):
    march, april = date(2024, 3, 1), date(2024, 4, 1)
    shipped_df = make(
        "s_order_id string, i_order_id string, product_id long, property_id long,"
        " is_selfsend string, stat_date date",
        ("", "own", 1, 1, "是", april),
        ("own", "other", 1, 1, None, march),
        (None, "no store number", 1, 1, "是", march),
        ("", "", 1, 1, "是", march),
    )
    refunds_df = make(
        "order_id string, product_id long, property_id long, is_delivery string",
        ("own", 1, 1, "是"),
        ("never shipped", 1, 1, "是"),
    )
    assert collect_multiset(labelled_lines(shipped_df, refunds_df)) == to_multiset(
        ("own", 1, 1, march, True, True)
    )


def test_forecast_mae_is_comparable_to_hourly_mean_baseline(spark, folder):
    forecast = profiles.forecast_hourly_volume(spark, folder).toArrow()
    baseline = run_sql(folder, profiles.MEAN_HOURLY_VOLUME_SQL)
    assert len(forecast) == 168
    assert collect_multiset(forecast, "hour_start", "actual") == collect_multiset(
        baseline, "hour_start", "actual"
    )
    forecast_mae, baseline_mae = (
        predictions.to_pandas().eval("abs(forecast - actual)").mean()
        for predictions in (forecast, baseline)
    )
    assert forecast_mae <= 1.05 * baseline_mae


def test_forecast_ignores_future_data_and_outage_outliers(make):
    history = [10] * 19 + [0, 500]
    hours = [
        datetime(2024, 5, 1, 9) + timedelta(days=day) for day in range(len(history) + 1)
    ]
    volume_df = make(
        "hour_start timestamp_ntz, actual long",
        *zip(hours, [*history, 9999], strict=True),
    )
    assert collect_multiset(
        forecast_volume(volume_df, hours[-1].date())
    ) == to_multiset((hours[-1], 9999, 10.0))
