"""Edge case tests for merges and change log reports as pure DataFrame transformations."""

from datetime import datetime

from pyspark.sql import functions as F

from lakeferry.operators import history
from lakeferry.operators.latest import get_latest_per_key
from lakeferry.operators.merge import merge_by_arrival, merge_by_ordering
from tests.support import to_multiset, collect_multiset

ROW_SCHEMA = "id string, version long, note string"
STORED_ROWS = [
    ("stale", 5, "stored"),
    ("tied", 5, "stored"),
    ("repeated", 1, "stored"),
    ("repeated", 1, "stored"),
    (None, 1, "stored"),
]
BATCH_ROWS = [
    ("stale", 3, "batch"),
    ("stale", None, "batch"),
    ("tied", 5, None),
    ("new", None, "batch"),
    (None, 2, "batch"),
]
LOG_SCHEMA = "id string, time timestamp_ntz, number long, state long"


def at_minute(minute: int) -> datetime:
    return datetime(2024, 1, 1, 0, minute)


def test_latest_per_key_returns_full_row_and_ranks_nulls_lowest(make):
    df = make(
        ROW_SCHEMA, ("a", 2, None), ("a", 1, "x"), ("a", None, "y"), ("A", None, "z")
    )
    latest_df = get_latest_per_key(df, ["id"], ["version"])
    assert collect_multiset(latest_df) == to_multiset(("a", 2, None), ("A", None, "z"))


def test_merge_by_ordering(make):
    merged_df = merge_by_ordering(
        make(ROW_SCHEMA, *STORED_ROWS),
        make(ROW_SCHEMA, *BATCH_ROWS),
        ["id"],
        ["version"],
    )
    assert collect_multiset(merged_df) == to_multiset(
        ("stale", 5, "stored", "stale"),
        ("tied", 5, None, "updated"),
        ("repeated", 1, "stored", "untouched"),
        ("new", None, "batch", "inserted"),
        (None, 2, "batch", "updated"),
    )


def test_merge_by_arrival(make, any_scale):
    merged_df = merge_by_arrival(
        make(ROW_SCHEMA, *STORED_ROWS),
        make(ROW_SCHEMA, *BATCH_ROWS),
        ["id"],
        ["version"],
    )
    assert collect_multiset(merged_df) == to_multiset(
        ("stale", 3, "batch", "updated"),
        ("tied", 5, None, "updated"),
        *[("repeated", 1, "stored", "untouched")] * 2,
        ("new", None, "batch", "inserted"),
        (None, 2, "batch", "updated"),
    )


def test_validity_intervals_are_null_safe_and_deduplicate_events(make, any_scale):
    states = [None, None, 1, 2, 2]
    events = [("a", at_minute(min(n, 2)), n, state) for n, state in enumerate(states)]
    intervals_df = history.validity_intervals(
        make(LOG_SCHEMA, *events, *events), ["id"], "time", "number", ["state"]
    )
    assert collect_multiset(intervals_df) == to_multiset(
        ("a", 1, None, at_minute(0), at_minute(2), 2),
        ("a", 2, 1, at_minute(2), at_minute(2), 1),
        ("a", 3, 2, at_minute(2), None, 2),
    )


def test_state_duration_spans_first_event_to_next_transition(make):
    events = [
        ("a", at_minute(n), n, state) for n, state in enumerate([1, None, 1, 2, 1, 2])
    ]
    transitions_df = history.state_transitions(
        make(LOG_SCHEMA, *events), ["id"], "time", "number", "state"
    )
    assert collect_multiset(transitions_df) == to_multiset(
        (1, 2, 2, 1, 240, 180), (2, 1, 1, 1, 60, 60)
    )


def test_replay_keeps_latest_batch_and_original_partition(make):
    stored_df = make(ROW_SCHEMA, ("a", 5, None))
    changes_df = make(
        f"{ROW_SCHEMA}, hour int", ("a", 9, "x", 1), ("a", 7, "y", 2), ("a", 6, "z", 2)
    )
    replayed_df = history.replay_by_arrival(
        stored_df,
        changes_df,
        ["id"],
        ["version"],
        F.col("hour"),
        "note",
        stored_df.columns,
    )
    assert collect_multiset(
        replayed_df, "version", "note", "batches", "outdated"
    ) == to_multiset((7, None, 2, True))
