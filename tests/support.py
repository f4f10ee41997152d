"""Test helpers for building small DataFrames and comparing results regardless of row order."""

import io
import json
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from lakeferry import TableSpec
from lakeferry.sources.topic import MESSAGE_SCHEMA

# Minimal lake table definition for tests.
ITEM_SCHEMA = "id string, version long, shelf string, sysevent string"
ITEMS_SPEC = TableSpec(name="items", key="id", ordering="version", partition="shelf")

SENT_AT = datetime(2024, 5, 1, 12)


def build_rows(
    spark: SparkSession, schema: StructType | str, *rows: Sequence
) -> DataFrame:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def build_messages(
    spark: SparkSession, payloads: Iterable, first_offset: int = 0
) -> DataFrame:
    """Build a DataFrame of messages for topic partition 0, encoding dict payloads as JSON."""
    values = [
        json.dumps(payload) if isinstance(payload, dict) else payload
        for payload in payloads
    ]
    rows = [
        (0, offset, SENT_AT, value) for offset, value in enumerate(values, first_offset)
    ]
    return build_rows(spark, MESSAGE_SCHEMA, *rows)


def to_multiset(*rows: Sequence) -> Counter:
    """Convert rows to a multiset, rounding floats so that summation order does not matter."""
    return Counter(
        tuple(
            f"{value + 0.0:.10g}" if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def collect_multiset(rows: DataFrame | pa.Table, *column_names: str) -> Counter:
    """Collect the given columns (all by default) into a multiset of rows."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    columns = [
        rows.column(name).to_pylist() for name in column_names or rows.column_names
    ]
    return to_multiset(*zip(*columns, strict=True))


def get_query_plan(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def count_shuffles(plan: str, name: str) -> int:
    """Count the shuffle exchanges in a query plan whose input includes the named column."""
    return len(re.findall(rf"\(\d+\) Exchange\nInput .*\b{name}#", plan))


def run_sql(data_dir: Path | str, query: str) -> pa.Table:
    """Run a DuckDB query against a directory of Parquet tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame, data_dir: Path | str, query: str) -> None:
    expected = run_sql(data_dir, query)
    assert sorted(result.columns) == sorted(expected.column_names)
    actual_rows = collect_multiset(result)
    expected_rows = collect_multiset(expected, *result.columns)
    unexpected = list(actual_rows - expected_rows)[:3]
    missing = list(expected_rows - actual_rows)[:3]
    assert (unexpected, missing) == ([], [])
