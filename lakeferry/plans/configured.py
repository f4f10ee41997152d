"""Resolve tables, sources and topics from a job's JSON parameters."""

from collections.abc import Mapping
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from lakeferry.lake.layout import Lake
from lakeferry.lake.table import LakeTable
from lakeferry.sources.jdbc import read_database_table
from lakeferry.sources.sql import run_query
from lakeferry.sources.topic import FolderTopic, read_kafka_stream
from lakeferry.spec import TableSpec

Source = str | Mapping
Table = str | Mapping


def resolve_table_spec(lake: Lake, table: Table) -> TableSpec:
    """Build a spec from a mapping, or look up an existing table's spec by name."""
    return (
        lake.open(table).spec if isinstance(table, str) else TableSpec.from_dict(table)
    )


def read_source(spark: SparkSession, source: Source) -> DataFrame:
    """Read a source given as a catalog table name or a configuration mapping."""
    match source:
        case str():
            return spark.table(source)
        case {"parquet": path}:
            return spark.read.parquet(path)
        case {"sql": query}:
            return run_query(spark, query, source.get("values", ()))
        case {"jdbc": url, **options}:
            return read_database_table(spark, url, **options)
        case {"snapshot": path}:
            return LakeTable.open(spark, path).read(source.get("commit"))
        case {"folder": path}:
            return FolderTopic(spark, path).read()
    raise ValueError(
        "a source is a name, or has one of: parquet, sql, jdbc, snapshot, folder"
    )


def parse_date_or_today(date_str: str | None) -> date:
    """Parse a ``yyyy-MM-dd`` date, defaulting to today in UTC."""
    return date.fromisoformat(date_str) if date_str else datetime.now(UTC).date()


def read_messages(
    spark: SparkSession, topic: Mapping, start_offsets: Mapping[int, int] | None = None
) -> DataFrame:
    """Stream messages from a topic configured with a ``folder`` path or ``kafka`` servers.

    Messages before ``start_offsets`` may or may not be delivered.
    """
    match topic:
        case {"folder": path, **options}:
            return FolderTopic(spark, path).stream(**options)
        case {"kafka": servers, **options}:
            return read_kafka_stream(spark, servers, **options, start=start_offsets)
    raise ValueError("a topic has one of: folder, kafka")
