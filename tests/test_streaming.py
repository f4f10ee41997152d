"""Tests for stream interruption, restart and micro-batch redelivery."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest

from lakeferry import MergeRule
from lakeferry.lake.maintenance import consolidate, restore
from lakeferry.plans.bootstrap import bootstrap
from lakeferry.plans.schemas import register_schema
from lakeferry.session import changed_settings
from lakeferry.sources.parquet import MAX_BATCH_BYTES_CONF, read_stream
from lakeferry.sources.topic import format_starting_offsets
from lakeferry.streaming.archive import archive_topic
from lakeferry.streaming.orders import (
    CHANGES_SEEN,
    TOTALS_INPUT,
    count_changes_hourly,
    enrich_changes,
    maintain_live_totals,
)
from lakeferry.streaming.quarantine import get_quarantine_table, reprocess_quarantined
from lakeferry.streaming.replay import replay_table
from lakeferry.streaming.runner import RUN_ONCE, StreamOptions
from lakeferry.streaming.upsert import apply_topic, upsert_stream
from tests.support import (
    ITEM_SCHEMA,
    ITEMS_SPEC,
    to_multiset,
    build_messages,
    collect_multiset,
)


def crash(_batch: int) -> None:
    raise InterruptedError


CRASH_OPTIONS = StreamOptions(after_batch=crash)


def change(key: str, version: int, **extra_fields) -> dict:
    return {"id": key, "version": version, "shelf": "x", **extra_fields}


@pytest.fixture
def topic(lake, make):
    register_schema(lake, ITEMS_SPEC.qualified_name, make(ITEM_SCHEMA))
    return lake.topic(ITEMS_SPEC.qualified_name)


@pytest.fixture
def deliver(spark, make, tmp_path):
    """Return a function that appends rows to a landing folder and reads the folder as a stream."""

    def append_and_stream(schema: str, *rows: tuple):
        make(schema, *rows).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "landing")
        )
        return read_stream(spark, str(tmp_path / "landing"), schema)

    return append_and_stream


def test_redelivered_batch_is_archived_exactly_once(spark, lake, topic):
    topic.append(build_messages(spark, ["same", "same", None]))
    with pytest.raises(InterruptedError):
        archive_topic(lake, "archive", topic.stream(), CRASH_OPTIONS)
    topic.append(build_messages(spark, ["later"], first_offset=3))
    batch_ids = []
    recording_options = StreamOptions(after_batch=batch_ids.append)
    archive = archive_topic(lake, "archive", topic.stream(), recording_options)
    assert batch_ids == [0, 1]
    assert collect_multiset(archive.read().drop("sent_day")) == collect_multiset(
        topic.read()
    )


@pytest.mark.parametrize("files", [1, 4])
def test_replay_can_be_processed_one_batch_at_a_time(make, lake, tmp_path, files):
    source_df = make(ITEM_SCHEMA, *[(str(key), 1, "x", None) for key in range(12)])
    source_df.repartitionByRange(files, "id").write.parquet(str(tmp_path / "log"))
    table = lake.table(ITEMS_SPEC)
    change_stream = replay_table(str(tmp_path / "log"), table.storage, batches=3)
    for commit_number in range(2):
        upsert_stream(change_stream, table, StreamOptions(max_batches=1))
        assert table.storage.commit().number == commit_number
    assert table.read().count() < source_df.count()
    upsert_stream(change_stream, table)
    last_commit_number = table.storage.commit().number
    upsert_stream(change_stream, table)
    assert table.storage.commit().number == last_commit_number
    assert collect_multiset(table.read()) == collect_multiset(source_df)


@pytest.mark.parametrize("files", [1, 4])
def test_restart_with_recreated_stream_archives_each_message_exactly_once(
    spark, lake, tmp_path, files
):
    path = str(tmp_path / "topic")
    messages_df = build_messages(spark, [str(number) for number in range(12)])
    messages_df.repartitionByRange(files, "topic_offset").write.parquet(path)

    def run_archive(options: StreamOptions = RUN_ONCE):
        stream = replay_table(path, lake.storage("archive"), batches=3)
        return archive_topic(lake, "archive", stream, options)

    with pytest.raises(InterruptedError):
        run_archive(CRASH_OPTIONS)
    assert run_archive(StreamOptions(max_batches=1)).commit().number == 1
    last_commit_number = run_archive().commit().number
    assert run_archive().commit().number == last_commit_number
    assert collect_multiset(
        lake.storage("archive").read().drop("sent_day")
    ) == collect_multiset(messages_df)

    build_messages(spark, ["x", "y", "z"], first_offset=12).write.mode(
        "append"
    ).parquet(path)
    assert collect_multiset(run_archive().read().drop("sent_day")) == collect_multiset(
        spark.read.parquet(path)
    )


def test_backlog_is_drained_in_bounded_batches_without_creating_quarantine_table(
    spark, lake, topic
):
    for offset in range(3):
        topic.append(
            build_messages(spark, [change(str(offset), 1)], offset).coalesce(1)
        )
    with changed_settings(spark, {MAX_BATCH_BYTES_CONF: 1}):
        table = apply_topic(lake, ITEMS_SPEC)
    assert (table.storage.commit().number, table.read().count()) == (2, 3)
    assert not get_quarantine_table(lake, ITEMS_SPEC).storage.exists()
    assert reprocess_quarantined(lake, ITEMS_SPEC).storage.commit().number == 2


def test_formats_kafka_starting_offsets_from_last_load():
    assert (
        format_starting_offsets("t", 3, {0: 0, 1: 7})
        == '{"t": {"0": -2, "1": 7, "2": -2}}'
    )
    assert format_starting_offsets("t", None, {1: 7}) == "earliest"


def test_invalid_messages_are_quarantined_once_and_catalog_syncs_after_restart(
    spark, lake, topic
):
    # The last payload is synthetic and deliberately truncated.
    topic.append(
        build_messages(
            spark, [change("a", 1), change("a", 1, sysevent="DELETE"), '{"i']
        )
    )
    with pytest.raises(InterruptedError):
        apply_topic(lake, ITEMS_SPEC, options=CRASH_OPTIONS)
    assert apply_topic(lake, ITEMS_SPEC).storage.commit().number == 0
    assert collect_multiset(spark.table("ods.items"), "id", "sysevent") == to_multiset(
        ("a", "DELETE")
    )
    quarantined_df = get_quarantine_table(lake, ITEMS_SPEC).read()
    assert collect_multiset(quarantined_df, "topic_offset", "reason") == to_multiset(
        (2, "malformed")
    )


def test_reprocessed_messages_are_merged_by_version_and_removed_from_quarantine(
    spark, make, lake, topic
):
    register_schema(
        lake, ITEMS_SPEC.qualified_name, make(f"{ITEM_SCHEMA}, price int, weight int")
    )
    # The invalid price and weight values are synthetic.
    payloads = [
        change("outdated", 1, price="?"),
        change("outdated", 2, price=5),
        change("new", 1, price="?"),
        change("worse", 1, price="?", weight="?"),
    ]
    topic.append(build_messages(spark, payloads))
    apply_topic(lake, ITEMS_SPEC)
    for _ in range(2):
        reprocess_quarantined(lake, ITEMS_SPEC, expendable=["price"])
        stored_df = spark.table("ods.items")
        quarantined_df = get_quarantine_table(lake, ITEMS_SPEC).read()
        assert collect_multiset(stored_df, "id", "price") == to_multiset(
            ("outdated", 5), ("new", None)
        )
        assert collect_multiset(
            quarantined_df, "topic_offset", "bad_fields"
        ) == to_multiset((3, "weight"))


def test_rejects_reprocessing_that_could_corrupt_table(lake):
    with pytest.raises(ValueError, match="version"):
        reprocess_quarantined(lake, ITEMS_SPEC, expendable=["version"])
    with pytest.raises(ValueError, match="overwrite"):
        reprocess_quarantined(lake, replace(ITEMS_SPEC, rule=MergeRule.ARRIVAL_WINS))


def test_bootstrap_restarts_stream_from_stored_offsets(spark, make, lake, topic):
    topic.append(build_messages(spark, [change("covered", 1), change("later", 2)]))
    apply_topic(lake, ITEMS_SPEC)
    bootstrap(
        lake,
        ITEMS_SPEC,
        make(ITEM_SCHEMA, ("loaded", 1, "x", None)),
        stream_start={0: 1},
    )
    assert collect_multiset(apply_topic(lake, ITEMS_SPEC).read(), "id") == to_multiset(
        ("loaded",), ("later",)
    )


def test_newly_registered_field_takes_effect_on_next_run(spark, make, lake, topic):
    topic.append(build_messages(spark, [change("a", 1, shelf="old", brand="early")]))
    apply_topic(lake, ITEMS_SPEC)
    register_schema(
        lake, ITEMS_SPEC.qualified_name, make(f"{ITEM_SCHEMA}, brand string")
    )
    topic.append(build_messages(spark, [change("b", 1, brand="new")], first_offset=1))
    for df in (apply_topic(lake, ITEMS_SPEC).read(), spark.table("ods.items")):
        assert collect_multiset(df, "id", "brand") == to_multiset(
            ("a", None), ("b", "new")
        )


def test_first_run_without_messages_creates_empty_table(lake, topic):
    df = apply_topic(lake, ITEMS_SPEC).read()
    assert (df.columns, df.count()) == (["id", "version", "shelf", "sysevent"], 0)


def test_hourly_counts_include_late_changes_and_ignore_redeliveries(lake, deliver):
    change_schema = "primaryid long, updatetime timestamp_ntz, modifytimestamp long, sysevent string"
    january = datetime(2024, 1, 1, 9)
    june = datetime(2024, 6, 1, 9)
    first_batch = [(1, january, 5, "INSERT"), (3, june, None, "delete")]
    with pytest.raises(InterruptedError):
        count_changes_hourly(lake, deliver(change_schema, *first_batch), CRASH_OPTIONS)
    counts_df = count_changes_hourly(
        lake, deliver(change_schema, *first_batch, (2, january, 4, "DELETE"))
    )
    assert collect_multiset(counts_df) == to_multiset(
        (january, 2, 1, 0, 1, 0, 5), (june, 1, 0, 0, 0, 1, None)
    )

    consolidate(lake.open(CHANGES_SEEN))
    assert collect_multiset(
        count_changes_hourly(lake, deliver(change_schema))
    ) == collect_multiset(counts_df)
    restore(lake.open(CHANGES_SEEN), 1)
    assert collect_multiset(
        count_changes_hourly(lake, deliver(change_schema))
    ) == collect_multiset(counts_df)


def test_enrichment_resumes_and_emits_each_change_exactly_once(make, lake, deliver):
    change_schema = (
        "primaryid long, detailshop string, stateid long, updatetime timestamp_ntz, id string,"
        " sysevent string, totalprice int"
    )
    shops_df = make(
        "shop_id long, shop_name string, category long, companyid int", (3, "A", 1, 6)
    )
    code_names_df = make(
        "code_id long, kind string, code_name string", (1, "platform", "web")
    )
    first_change = (1, " a", 1, *[None] * 4)
    second_change = (2, "unknown", 1, *[None] * 4)
    with pytest.raises(InterruptedError):
        enrich_changes(
            lake,
            deliver(change_schema, first_change),
            shops_df,
            code_names_df,
            CRASH_OPTIONS,
        )
    enriched_df = enrich_changes(
        lake,
        deliver(change_schema, first_change, second_change),
        shops_df,
        code_names_df,
    ).read()
    assert collect_multiset(
        enriched_df, "primaryid", "shop_id", "platform_name", "state_name"
    ) == to_multiset((1, 3, "web", None), (2, None, None, None))


def test_live_totals_retract_superseded_values(make, lake, deliver):
    order_schema = (
        "id string, modifytimestamp long, sysevent string, stateid long,"
        " totalprice decimal(30,10), countryid long, importdatetime timestamp_ntz"
    )
    change_schema = f"{order_schema}, primaryid long"
    price = Decimal("0.0000000001")
    snapshot_df = make(
        order_schema,
        ("a", 1, "0", 1, price, None, None),
        ("b", 1, "0", 1, None, None, None),
    )
    state_update_stream = deliver(
        change_schema, ("a", 3, "UPDATE", 2, price, None, None, 1)
    )
    with pytest.raises(InterruptedError):
        maintain_live_totals(lake, snapshot_df, state_update_stream, CRASH_OPTIONS)
    totals_df = maintain_live_totals(lake, snapshot_df, state_update_stream)
    assert collect_multiset(totals_df) == to_multiset(
        (None, 1, 1, None), (None, 2, 1, price)
    )

    late_changes = [
        ("a", 4, "DELETE", 2, price, None, None, 2),
        ("b", 0, "UPDATE", 9, price, 9, None, 3),
    ]
    assert collect_multiset(
        maintain_live_totals(lake, snapshot_df, deliver(change_schema, *late_changes))
    ) == to_multiset((None, 1, 1, None))

    price_update_stream = deliver(
        change_schema, ("b", 5, "UPDATE", 1, price, None, None, 4)
    )
    assert collect_multiset(
        maintain_live_totals(lake, snapshot_df, price_update_stream)
    ) == to_multiset((None, 1, 1, price))
    assert consolidate(lake.open(TOTALS_INPUT)).operation == "compact"
    assert collect_multiset(
        maintain_live_totals(lake, snapshot_df, price_update_stream)
    ) == to_multiset((None, 1, 1, price))
