"""Tests for commands invoked by name with JSON parameters."""

import json
from functools import partial
from pathlib import Path

import pytest

from lakeferry import cli, commands
from lakeferry.sources.parquet import table_path
from tests.support import ITEM_SCHEMA, to_multiset, build_messages, collect_multiset

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"
TABLE = {"name": "stock", "key": "id", "ordering": "version", "partition": "shelf"}


@pytest.fixture
def run(spark, lake):
    def run_command(command: str, **parameters):
        parameters["lake"] = {"root": lake.root, "disposable": True}
        return commands.run(spark, command, json.dumps(parameters))

    return run_command


@pytest.fixture
def main(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return lambda *arguments: cli.main([str(argument) for argument in arguments])


@pytest.mark.parametrize(
    ("parameters", "complaint"),
    [
        ({"table": TABLE}, "source"),
        ({"table": TABLE, "source": "x", "sorce": "x"}, "sorce"),
        ({"table": {**TABLE, "key": ""}, "source": "x"}, "key"),
        ({"table": TABLE, "source": {"csv": "x"}}, "parquet"),
    ],
)
def test_rejects_invalid_parameters(run, parameters, complaint):
    with pytest.raises(ValueError, match=complaint):
        run("bootstrap", **parameters)


def test_table_ingestion_and_maintenance_commands(spark, make, run):
    make(ITEM_SCHEMA, ("a", 1, "x", "0"), ("b", 2, "x", "0")).createOrReplaceTempView(
        "stock_copy"
    )
    make(ITEM_SCHEMA, ("a", 3, "y", "0"), ("c", 4, "x", "0")).createOrReplaceTempView(
        "stock_now"
    )
    run(
        "bootstrap", source="stock_copy", table={**TABLE, "table_type": "MERGE_ON_READ"}
    )
    run("register-schema", query="SELECT * FROM ods.stock", name="stock")
    page_df = run("trial-page", source="stock_now", table=TABLE, offset=3)
    assert collect_multiset(page_df, "id") == to_multiset(("c",))
    assert run("extract", source="stock_now", table=TABLE).messages == 2
    run("apply", table={**TABLE, "table_type": "MERGE_ON_READ"})

    run_on_stock = partial(run, name="ods.stock")
    assert collect_multiset(run_on_stock("lookup", keys="a"), "version") == to_multiset(
        (3,)
    )
    assert collect_multiset(
        run_on_stock("changes", since=0, until=1), "id", "change"
    ) == to_multiset(("a", "removed"), ("a", "added"), ("c", "added"))
    run_on_stock("compact")
    assert collect_multiset(spark.table("ods.stock"), "id", "version") == to_multiset(
        ("a", 3), ("b", 2), ("c", 4)
    )
    assert collect_multiset(
        run_on_stock("reconcile", source="stock_now")
    ) == to_multiset(("b", "only_lake", 2, None))
    run_on_stock("repair", source="stock_now")
    run_on_stock("purge", run_date="2024-07-01", retention_days=30)
    assert run_on_stock("dedupe").isEmpty()
    assert collect_multiset(run_on_stock("verify", window=[3, 4])) == to_multiset(
        (3, 2, 3, 0, 1)
    )
    assert run_on_stock("retired-folders", keep_commits=1)
    run_on_stock("restore", commit=0)
    assert collect_multiset(spark.table("ods.stock"), "id", "version") == to_multiset(
        ("a", 1), ("b", 2)
    )


def test_topic_validation_archival_and_resume_after_bootstrap(spark, make, lake, run):
    make(ITEM_SCHEMA, ("a", 1, "x", "0")).createOrReplaceTempView("stock_copy")
    topic = lake.topic("ods.stock")
    topic_source = {"folder": topic.folder.uri}
    topic.append(
        build_messages(spark, [{"id": "covered", "colour": "red"}], first_offset=1)
    )
    run(
        "store-positions",
        name="stock",
        messages=topic_source,
        loaded_until="2024-06-01",
    )
    run("bootstrap", source="stock_copy", table=TABLE, from_stored_positions=True)
    run("register-schema", query="SELECT *, 0 AS price FROM ods.stock", name="stock")
    # The invalid price is synthetic test data.
    topic.append(
        build_messages(spark, [{"id": "b", "version": 2, "price": "?"}], first_offset=2)
    )

    run_on_topic = partial(run, subject="ods.stock", messages=topic_source)
    assert collect_multiset(
        run("offset-gaps", messages=topic_source), "missing_count"
    ) == to_multiset((1,))
    assert collect_multiset(
        run_on_topic("unknown-fields"), "field_name"
    ) == to_multiset(("colour",))
    violations_df = run_on_topic("field-violations").filter("bad_count > 0")
    assert collect_multiset(violations_df, "field_name") == to_multiset(("price",))
    assert (
        run("archive", name="stock_messages", topic=topic_source).rows.read().count()
        == 2
    )
    assert collect_multiset(run("apply", table="stock").read(), "id") == to_multiset(
        ("a",)
    )
    released = run("release", name="stock", expendable=["price"])
    assert collect_multiset(released.read(), "id") == to_multiset(("a",), ("b",))

    assert [commit.number for commit in run("history", name="stock", count=2)] == [1, 2]
    initial_snapshot = {"snapshot": lake.path("stock"), "commit": 0}
    counts_df = run(
        "reconcile-counts", name="stock", source=initial_snapshot, window=[1, 1]
    )
    assert collect_multiset(counts_df) == to_multiset(
        ("lake", 2, 1, 1, 0), ("source", 1, 1, 0, 0)
    )


def test_source_profiling_and_full_sync_commands(run):
    source = {"sql": "SELECT id, id AS version, 'x' AS shelf FROM range(10)"}
    run_on_source = partial(run, source=source)
    assert run_on_source("profile").count() == 3
    assert run_on_source("check-roles", table=TABLE).first().key_count == 10
    assert collect_multiset(
        run_on_source("split-points", key="id", ranges=2), "row_count"
    ) == to_multiset((5,), (5,))
    pages_df = run_on_source(
        "page-bounds", cursor="version", time="id", offset=2, page_size=4
    )
    assert collect_multiset(pages_df, "first_offset", "last_offset") == to_multiset(
        (3, 6), (7, 9)
    )
    assert run_on_source("sample", seed=1, count=3).count() == 3
    assert run_on_source("full-sync", table=TABLE).read().count() == 10
    assert run_on_source("onboard", table="stock").storage.commit().number == 0


def test_bootstraps_and_syncs_tables_from_config(spark, run):
    query = "SELECT 'a' AS id, CAST(? AS BIGINT) AS version, 'x' AS shelf"
    sources = {
        "load": {"sql": query, "values": [1]},
        "increment": {"sql": query, "values": [2]},
    }
    tables = [{"table": {**TABLE, "database": "raw"}, **sources}]
    for command, version in {"bootstrap-tables": 1, "sync-tables": 2}.items():
        run(command, tables=tables)
        assert collect_multiset(spark.table("raw.stock"), "version") == to_multiset(
            (version,)
        )


def test_marts_can_be_queried_by_name(spark, data_dir, lake, run):
    def build_parquet_source(name: str) -> dict:
        return {"parquet": table_path(data_dir / "sf0.001", name)}

    lookup_names = ["shops", "code_names", "exchange_rates", "order_lines", "products"]
    horizon = {"run_date": "2024-05-01", "horizon_days": 20}
    lookups = {name: build_parquet_source(name) for name in lookup_names}
    run(
        "order-mart",
        orders=build_parquet_source("order_headers"),
        lookups=lookups,
        **horizon,
    )
    run(
        "refund-mart",
        shipped=build_parquet_source("shipped_orders"),
        refunds=build_parquet_source("refunds"),
    )
    for name, partition_col in {
        "order_mart": "part_dt",
        "refund_mart": "stat_date",
    }.items():
        stored_rows = collect_multiset(lake.mart(name, partition_col).read())
        assert (
            stored_rows and collect_multiset(spark.table(f"mart.{name}")) == stored_rows
        )


def test_examples_build_mart_from_source_tables(spark, data_dir, lake, run):
    def run_example(command: str, **overrides):
        parameters = json.loads((EXAMPLES_DIR / f"{command}.json").read_text())
        return run(command, **{**parameters, **overrides})

    for path in (data_dir / "sf0.001").glob("*.parquet"):
        spark.read.parquet(str(path)).createOrReplaceTempView(path.stem)
    labels = run_example("onboard", source="label_source")
    assert labels.read().count() == spark.table("label_source").count()
    run_example("sync-tables")
    run_example("order-mart")
    assert spark.table(
        "mart.order_mart"
    ).isEmpty(), "no order lies within a month of today"
    run_example("order-mart", run_date="2024-07-01")
    assert not spark.table("mart.order_mart").isEmpty()


def test_onboard_tables_isolates_failures_and_completes_on_retry(
    spark, make, lake, run
):
    tables = [
        {"table": {**TABLE, "name": name}, "increment": f"{name}_db"} for name in "pq"
    ]
    make(ITEM_SCHEMA, ("a", 1, "x", "0")).createOrReplaceTempView("q_db")
    with pytest.raises(ExceptionGroup, match="ods.p"):
        run("onboard-tables", tables=tables)
    commit_before_retry = lake.open("q").storage.commit().number

    make(ITEM_SCHEMA, ("b", 1, "x", "0")).createOrReplaceTempView("p_db")
    assert (
        run("onboard-tables", tables=tables)[1].storage.commit().number
        == commit_before_retry
    )
    assert [spark.table(f"ods.{name}").first().id for name in "pq"] == ["b", "a"]


def test_cli_prints_result(lake, main, capsys):
    main(
        "preview", json.dumps({"lake": lake.root, "source": {"sql": "SELECT 'shown'"}})
    )
    assert "shown" in capsys.readouterr().out


def test_cli_reads_parameter_file_and_writes_all_rows(spark, lake, main, tmp_path):
    parameters = {
        "lake": lake.root,
        "query": "SELECT id, -id b FROM range(500)",
        "positions": [2],
    }
    (tmp_path / "export.json").write_text(json.dumps(parameters))
    main("export", tmp_path / "export.json", "--output", tmp_path / "lines")
    exported_df = spark.read.parquet(str(tmp_path / "lines"))
    assert collect_multiset(exported_df) == to_multiset(
        *[(str(-number),) for number in range(500)]
    )
