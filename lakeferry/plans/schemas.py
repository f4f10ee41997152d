"""Register the wire schema of a table or query, and describe registered schemas."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.lake.layout import Lake
from lakeferry.sources.registry import to_avro_schema
from lakeferry.sources.sql import run_query
from lakeferry.spec import DEFAULT_DATABASE

# Avro field attributes to report. Each type is read as a string: its name or its JSON definition.
_FIELDS_SCHEMA = "array<struct<name: string, type: array<string>>>"
_TYPE_DETAILS_SCHEMA = "type string, logicalType string, precision int, scale int"


def register_schema(lake: Lake, subject: str, df: DataFrame) -> int:
    """Register and verify the wire schema of ``df`` under ``subject``; return its version."""
    record_name = subject.rpartition(".")[2]
    return lake.registry.register(subject, to_avro_schema(df.schema, record_name))


def register_query_schema(
    lake: Lake,
    query: str,
    table: str,
    database: str = DEFAULT_DATABASE,
    **tables: DataFrame,
) -> DataFrame:
    """Register the schema of a query's result for ``table`` and describe the stored version."""
    subject = f"{database}.{table}"
    register_schema(lake, subject, run_query(lake.spark, query, **tables))
    return describe_schema(lake, subject)


def describe_schema(lake: Lake, subject: str) -> DataFrame:
    """Return one row per field in the latest schema version of ``subject``."""
    fields = F.from_json(
        F.lit(json.dumps(lake.registry.latest(subject)["fields"])), _FIELDS_SCHEMA
    )
    fields_df = lake.spark.range(1, numPartitions=1).select(
        F.posexplode(fields).alias("at", "field")
    )
    first_type = F.col("field.type")[0]
    second_type = F.col("field.type")[1]
    type_details = F.from_json(second_type, _TYPE_DETAILS_SCHEMA)
    return fields_df.select(
        F.lit(subject).alias("subject"),
        (F.col("at") + 1).alias("field_no"),
        F.col("field.name").alias("field_name"),
        first_type.alias("first_type"),
        F.coalesce(type_details["type"], second_type).alias("second_type"),
        type_details["logicalType"].alias("logical_type"),
        type_details["precision"].alias("decimal_precision"),
        type_details["scale"].alias("decimal_scale"),
    )
