"""Edge case tests for table reconciliation."""

from lakeferry.operators import reconcile
from tests.support import to_multiset, collect_multiset

ROW_SCHEMA = "id long, version long"


def test_classifies_each_key_mismatch_type(make):
    lake_df = make(ROW_SCHEMA, (1, 1), (2, None), (3, 9), (4, None))
    source_df = make(ROW_SCHEMA, (1, 1), (2, 1), (3, 1), (5, 1))
    mismatches_df = reconcile.find_key_mismatches(lake_df, source_df, ["id"], "version")
    assert collect_multiset(mismatches_df, "id", "finding") == to_multiset(
        (2, "lake_behind"), (3, "lake_ahead"), (4, "only_lake"), (5, "only_source")
    )


def test_range_comparison_detects_swapped_versions_and_handles_negative_keys(make):
    lake_df = make(ROW_SCHEMA, (1, 1), (2, 2), (9, 1), (-1, 1))
    source_df = make(ROW_SCHEMA, (1, 2), (2, 1), (9, 1))
    assert collect_multiset(
        reconcile.find_mismatched_ranges(lake_df, source_df, "id", "version", [16, 4])
    ) == to_multiset((16, 0, 3, 3), (4, 0, 2, 2), (16, -16, 1, 0), (4, -4, 1, 0))


def test_empty_table_reports_zero_counts(make):
    tables = {
        "lake": make(ROW_SCHEMA),
        "source": make(ROW_SCHEMA, (1, 5), (2, 6), (3, None)),
    }
    assert collect_multiset(
        reconcile.compare_row_counts(tables, "source", "version", (1, 5))
    ) == to_multiset(("lake", 0, 0, -3, -1), ("source", 3, 1, 0, 0))
    health_df = reconcile.compute_table_health(
        tables["lake"], ["id"], "version", (1, 5)
    )
    assert collect_multiset(health_df) == to_multiset((0, 0, 0, 0, 0))


def test_snapshot_diff_includes_deleted_rows(make):
    old_df = make(ROW_SCHEMA, (1, None), (2, 1), (3, None))
    new_df = make(ROW_SCHEMA, (1, None), (2, None), (4, None))
    assert collect_multiset(
        reconcile.diff_snapshots(old_df, new_df, ["id"])
    ) == to_multiset((2, None, "UPDATE"), (3, None, "DELETE"), (4, None, "INSERT"))


def test_time_zone_shift_is_reported_as_drift(make):
    lake_df = make(
        "id long, added string", (1, "1970-01-01 08:00:01.5"), (2, "not a time")
    )
    source_df = make(
        "id long, added string", (1, "1970-01-01 00:00:01"), (2, "1970-01-01")
    )
    comparison_df = reconcile.compare_timestamps(lake_df, source_df, ["id"], "added")
    assert collect_multiset(comparison_df, "id", "drift_seconds") == to_multiset(
        (1, 8 * 3600), (2, None)
    )
