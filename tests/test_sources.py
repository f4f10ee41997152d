"""Tests for SQL queries, range-partitioned JDBC reads and the shared folder."""

from datetime import date, datetime
from decimal import Decimal
from unittest.mock import Mock

import pytest

from lakeferry.plans.configured import read_source
from lakeferry.plans.export import export_columns
from lakeferry.sources.files import Folder
from lakeferry.sources.jdbc import compute_equal_width_bounds, build_range_predicates
from lakeferry.sources.parquet import read_repartitioned
from lakeferry.sources.sql import run_query, save_scratch_table
from lakeferry.workspace import get_shared_folder
from tests.support import to_multiset, collect_multiset


def test_run_query_binds_mixed_type_parameters_in_order_as_literals(spark, make):
    # The first value simulates a SQL injection attempt.
    params = [
        "x' or '1'='1",
        7,
        Decimal("5.50"),
        date(2024, 1, 2),
        datetime(2024, 3, 10, 2),
        True,
    ]
    query = "SELECT ? a, ? b, ? c, ? d, ? e, ? f, 'why?' g, id FROM {items}"
    result_df = run_query(spark, query, params, items=make("id long", (1,)))
    assert collect_multiset(result_df) == to_multiset((*params, "why?", 1))


@pytest.mark.parametrize("values", [[], [1]], ids=len)
def test_run_query_rejects_too_few_parameters(spark, values):
    with pytest.raises(ValueError, match="parameters"):
        run_query(spark, "SELECT ?, ?", values)


def test_scratch_table_names_are_unique(spark):
    first_name = save_scratch_table(spark.range(1))
    second_name = save_scratch_table(spark.range(2))
    assert (spark.table(first_name).count(), spark.table(second_name).count()) == (1, 2)


def test_export_rejects_invalid_column_position_before_running_query(spark):
    with pytest.raises(ValueError, match="positions"):
        export_columns(spark, "SELECT raise_error('ran') AS failure", [2])


@pytest.mark.parametrize(
    "cuts", [[], [3], [8, 2, 2, -5], compute_equal_width_bounds(0, 9, 80)], ids=len
)
def test_range_predicates_match_every_row_once(make, cuts):
    df = make("id long", (None,), *[(key,) for key in range(-10, 20)])
    match_count_expr = " + ".join(
        f"if({predicate}, 1, 0)" for predicate in build_range_predicates("id", cuts)
    )
    assert set(collect_multiset(df.selectExpr(match_count_expr))) == {(1,)}


def test_jdbc_read_is_range_partitioned_between_key_bounds():
    session = Mock()
    session.read.jdbc.return_value.first.return_value = (0, 100)
    read_source(
        session,
        {"jdbc": "jdbc:made-up", "table": "items", "key": "id", "connections": 2},
    )
    assert session.read.jdbc.call_args.args == ("jdbc:made-up", "items")
    assert session.read.jdbc.call_args.kwargs["predicates"] == [
        "id <= 50 OR id IS NULL",
        "id > 50",
    ]


def test_jdbc_read_without_integer_key_requires_predicates():
    session = Mock()
    source = {"jdbc": "jdbc:made-up", "table": "items"}
    with pytest.raises(ValueError, match="predicates"):
        read_source(session, source)
    read_source(session, {**source, "predicates": ["id < 'M'", "id >= 'M'"]})
    assert session.read.jdbc.call_args.kwargs["predicates"] == ["id < 'M'", "id >= 'M'"]


def test_cluster_requires_configured_shared_folder():
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
    session.conf.get.return_value = "hdfs:///shared/"
    assert get_shared_folder(session) == "hdfs:///shared"


def test_only_small_tables_are_repartitioned_to_default_parallelism(spark, tmp_path):
    spark.range(0, 1000, 1, 1).write.parquet(str(tmp_path / "small.parquet"))
    partition_ids_df = read_repartitioned(spark, str(tmp_path), "small").selectExpr(
        "spark_partition_id()"
    )
    assert partition_ids_df.distinct().count() == spark.sparkContext.defaultParallelism
    assert not Folder(spark, str(tmp_path)).is_smaller_than(100)
