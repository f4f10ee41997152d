"""Tests for paginated extraction and the jobs that ingest source tables into the lake."""

from collections import defaultdict
from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.operators.paging import get_next_page, page_bounds
from lakeferry.operators.wire import POSITION
from lakeferry.plans.bootstrap import full_sync
from lakeferry.plans.extract import Cursor, extract_changes, read_published_pages
from lakeferry.plans.many_tables import TableConfig, sync_tables
from lakeferry.plans.onboard import onboard
from lakeferry.sources.files import Journal
from tests.support import ITEMS_SPEC, to_multiset, collect_multiset


@pytest.fixture
def source(make):
    """Return a function that builds a source DataFrame from keys and their row versions."""

    def build_source(**versions: int) -> DataFrame:
        rows = [
            (key, version.to_bytes(8, "big"), "x") for key, version in versions.items()
        ]
        return make("id string, version binary, shelf string", *rows)

    return build_source


def read_published_messages(lake) -> list[tuple]:
    """Return sorted (offset, page number, key) tuples for all published messages."""
    key = F.get_json_object("payload", "$.id")
    messages_df = read_published_pages(lake.topic(ITEMS_SPEC.qualified_name))
    return sorted(
        map(tuple, messages_df.select("topic_offset", "page_no", key).collect())
    )


def test_pagination_skips_gaps_and_counts_duplicates_once(make):
    df = make(
        "number long, time long",
        *[(n, -n) for n in (1, 5, 5, 9, 20, 21, 40)],
        (None, 0),
    )
    assert [row.number for row in get_next_page(df, "number", 1, 2).collect()] == [5, 9]
    assert get_next_page(df, "number", 40, 2).isEmpty()
    assert collect_multiset(page_bounds(df, "number", "time", 1, 2)) == to_multiset(
        (1, 1, 5, 9, 2, -9, -5),
        (2, 9, 20, 21, 2, -21, -20),
        (3, 21, 40, 40, 1, -40, -40),
    )


def test_extraction_starts_at_high_water_mark_and_resumes_from_cursor(lake, source):
    full_sync(lake, ITEMS_SPEC, source(a=100, b=127))
    updated_df = source(a=300, b=127, c=128, d=256)
    for _ in range(2):
        assert extract_changes(
            lake, ITEMS_SPEC, updated_df, page_size=2, partitions=1
        ) == Cursor(2, 3, 300)
    extract_changes(lake, ITEMS_SPEC, source(a=300, b=301), page_size=2)
    assert read_published_messages(lake) == [
        (0, 1, "c"),
        (1, 1, "d"),
        (2, 2, "a"),
        (3, 3, "b"),
    ]
    assert len((lake.topic(ITEMS_SPEC.qualified_name).folder / "_drafts").names()) == 2


def test_rows_with_same_version_are_not_split_across_pages(lake, source):
    extract_changes(lake, ITEMS_SPEC, source(a=1, b=2, c=2, d=3), page_size=2)
    assert {key: page for _, page, key in read_published_messages(lake)} == {
        "a": 1,
        "b": 1,
        "c": 1,
        "d": 2,
    }


def test_extraction_is_exactly_once_after_failure_before_cursor_commit(
    lake, source, monkeypatch
):
    source_df = source(a=1, b=2, c=3)
    original_write = Journal.write

    def fail_second_cursor_write(journal: Journal, number: int, document: dict) -> None:
        if number == 1:
            raise InterruptedError
        original_write(journal, number, document)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Journal, "write", fail_second_cursor_write)
        extract_changes(lake, ITEMS_SPEC, source_df, page_size=1, partitions=1)
    assert read_published_messages(lake) == [(0, 1, "a"), (1, 2, "b")]
    extract_changes(lake, ITEMS_SPEC, source_df, page_size=1)
    assert read_published_messages(lake) == [(0, 1, "a"), (1, 2, "b"), (2, 3, "c")]


def test_key_partitioning_is_stable_and_offsets_are_contiguous(
    lake, source, monkeypatch, any_scale
):
    snapshots = [
        source(**{f"k{n}": 100 * run + n for n in range(40)}) for run in range(3)
    ]
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Journal, "write", Mock(side_effect=InterruptedError))
        extract_changes(lake, ITEMS_SPEC, snapshots[0], page_size=25, partitions=4)
    for snapshot_df in snapshots:
        cursor = extract_changes(lake, ITEMS_SPEC, snapshot_df, page_size=25)

    payload_fields = F.json_tuple("payload", "id", "version")
    messages_df = (
        lake.topic(ITEMS_SPEC.qualified_name).read().select(*POSITION, payload_fields)
    )
    versions_by_partition = defaultdict(list)
    key_partition_pairs = set()
    for partition, offset, key, version in sorted(messages_df.collect()):
        assert offset == len(versions_by_partition[partition])
        versions_by_partition[partition].append(int(version))
        key_partition_pairs.add((key, partition))
    assert (list(versions_by_partition), len(key_partition_pairs), cursor.messages) == (
        [0, 1, 2, 3],
        40,
        120,
    )
    assert cursor.offsets == [
        len(versions) for versions in versions_by_partition.values()
    ]
    assert all(
        versions == sorted(set(versions)) for versions in versions_by_partition.values()
    )


def test_repeated_onboarding_ingests_only_new_changes(spark, lake, source):
    assert onboard(lake, ITEMS_SPEC, source(a=1, b=2)).storage.commit().number == 0
    for _ in range(2):
        assert (
            onboard(lake, ITEMS_SPEC, source(a=3, b=2, c=4)).storage.commit().number
            == 1
        )
    assert [key for _, _, key in read_published_messages(lake)] == ["a", "c"]
    assert collect_multiset(spark.table("ods.items"), "id", "version") == to_multiset(
        ("a", 3), ("b", 2), ("c", 4)
    )


def test_sync_tables_isolates_failures_and_completes_on_retry(lake, source):
    sources = {"copy": source(a=1), "good": source(a=2, b=3)}
    configs = [
        TableConfig(replace(ITEMS_SPEC, name=name), "copy", name)
        for name in ("late", "good")
    ]
    with pytest.raises(ExceptionGroup, match="ods.late"):
        sync_tables(lake, configs, sources.__getitem__)
    commit_before_retry = lake.open("good").storage.commit().number

    sources["late"] = source(c=5)
    late_table, good_table = sync_tables(lake, configs, sources.__getitem__)
    assert good_table.storage.commit().number == commit_before_retry
    assert collect_multiset(good_table.read(), "id", "version") == to_multiset(
        ("a", 2), ("b", 3)
    )
    assert collect_multiset(late_table.read(), "id", "version") == to_multiset(
        ("a", 1), ("c", 5)
    )
