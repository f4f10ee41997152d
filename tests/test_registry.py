"""Tests for Avro schema registration and versioning."""

import pytest
from pyspark.sql.types import ArrayType, StringType, StructType

from lakeferry.plans.schemas import register_query_schema, register_schema
from lakeferry.sources.registry import (
    SchemaError,
    SchemaRegistry,
    to_spark_schema,
    to_avro_schema,
)
from tests.support import to_multiset, collect_multiset


def test_query_schema_is_registered_without_metadata_columns(lake):
    query = "SELECT 'x' AS _lake_commit, 1L AS id, now() AS added, CAST(1 AS DECIMAL(30,10)) price"
    assert collect_multiset(register_query_schema(lake, query, "items")) == to_multiset(
        ("ods.items", 1, "id", "null", "long", None, None, None),
        ("ods.items", 2, "added", "null", "long", "timestamp-millis", None, None),
        ("ods.items", 3, "price", "null", "fixed", "decimal", 30, 10),
    )


def test_registered_schema_is_valid_avro_and_round_trips(spark, lake, make):
    df = make(
        "a string, b int, c double, d boolean, e binary, f date, g decimal(30,10)"
    )
    register_schema(lake, "ods.items", df)
    assert to_spark_schema(lake.registry.latest("ods.items")) == df.schema
    schema_json = spark.read.text(f"{lake.root}/schemas/ods.items").first().value
    avro_schema = spark._jvm.org.apache.avro.Schema.Parser().parse(schema_json)
    assert avro_schema.getField("g").schema().getTypes().get(1).getFixedSize() == 13


def test_version_increments_only_when_schema_changes(lake, make):
    schemas = ["id long", "id long", "id long, brand string"]
    assert [register_schema(lake, "ods.items", make(schema)) for schema in schemas] == [
        1,
        1,
        2,
    ]
    with pytest.raises(SchemaError, match="cannot change its type"):
        register_schema(lake, "ods.items", make("id string"))


def test_registration_fails_on_read_back_mismatch(lake, make, monkeypatch):
    monkeypatch.setattr(SchemaRegistry, "latest", lambda *_: {"fields": []})
    with pytest.raises(SchemaError, match="not the one just registered"):
        register_schema(lake, "ods.items", make("id long"))


def test_rejects_nested_columns_and_invalid_subjects(lake):
    with pytest.raises(SchemaError):
        to_avro_schema(StructType().add("tags", ArrayType(StringType())), "items")
    with pytest.raises(LookupError):
        lake.registry.latest("ods.unknown")
    with pytest.raises(ValueError):
        lake.registry.latest("../items")
