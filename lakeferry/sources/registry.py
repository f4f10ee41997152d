"""A file-based registry of versioned Avro schemas, with one subfolder per subject."""

import re

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakeferry.operators.projection import METADATA_PREFIX
from lakeferry.sources.files import Folder, Journal

# Spark-to-Avro type mapping, excluding decimals. Reverse lookups use the first matching Spark type.
_AVRO_TYPES = [
    (StringType(), "string"),
    (IntegerType(), "int"),
    (ShortType(), "int"),
    (ByteType(), "int"),
    (LongType(), "long"),
    (FloatType(), "float"),
    (DoubleType(), "double"),
    (BooleanType(), "boolean"),
    (BinaryType(), "bytes"),
    (DateType(), {"type": "int", "logicalType": "date"}),
    (TimestampNTZType(), {"type": "long", "logicalType": "timestamp-millis"}),
    (TimestampType(), {"type": "long", "logicalType": "timestamp-millis"}),
]


class SchemaError(ValueError):
    """A schema has an unsupported type, conflicts with its subject, or was stored incorrectly."""


def to_avro_schema(
    schema: StructType, name: str, metadata_prefix: str = METADATA_PREFIX
) -> dict:
    """Convert a flat ``schema`` to an Avro record schema, excluding metadata columns.

    Every field is a union with null first and a null default, so that messages may omit it.
    """
    fields = [
        {
            "name": field.name,
            "type": ["null", _to_avro_type(field, name)],
            "default": None,
        }
        for field in schema
        if not field.name.startswith(metadata_prefix)
    ]
    return {"type": "record", "name": name, "fields": fields}


def to_spark_schema(avro_schema: dict) -> StructType:
    """Convert an Avro record schema to the Spark schema of its decoded messages."""
    return StructType(
        [
            StructField(f["name"], _to_spark_type(f["type"][1]))
            for f in avro_schema["fields"]
        ]
    )


def _to_avro_type(field: StructField, record_name: str) -> str | dict:
    if isinstance(field.dataType, DecimalType):
        return {
            "type": "fixed",
            "name": f"{record_name}_{field.name}",
            "size": (10**field.dataType.precision).bit_length() // 8 + 1,
            "logicalType": "decimal",
            "precision": field.dataType.precision,
            "scale": field.dataType.scale,
        }
    for spark_type, avro_type in _AVRO_TYPES:
        if spark_type == field.dataType:
            return avro_type
    raise SchemaError(f"no wire type for column {field.simpleString()}")


def _to_spark_type(avro_type: str | dict) -> DataType:
    if isinstance(avro_type, dict) and avro_type.get("logicalType") == "decimal":
        return DecimalType(avro_type["precision"], avro_type["scale"])
    for spark_type, mapped_type in _AVRO_TYPES:
        if mapped_type == avro_type:
            return spark_type
    raise SchemaError(f"no column type for {avro_type}")


class SchemaRegistry:
    """A schema registry stored under ``path``. Each subject's versions start at 1."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def register(self, subject: str, avro_schema: dict) -> int:
        """Register and verify ``avro_schema`` as the latest for ``subject``; return its version.

        Re-registering the latest schema is a no-op. Fields may be added or removed, but type
        changes are rejected because stored rows and unconsumed messages still use the old type.
        """
        journal = self._journal(subject)
        num_versions = len(journal)
        previous_schema = (
            journal.read(num_versions - 1) if num_versions else {"fields": []}
        )
        if previous_schema == avro_schema:
            return num_versions
        previous_types = {
            field["name"]: field["type"] for field in previous_schema["fields"]
        }
        for field in avro_schema["fields"]:
            if previous_types.get(field["name"], field["type"]) != field["type"]:
                raise SchemaError(
                    f"field {field['name']} of {subject} cannot change its type"
                )
        journal.write(num_versions, avro_schema)
        if self.latest(subject) != avro_schema:
            raise SchemaError(
                f"the latest version of {subject} is not the one just registered"
            )
        return num_versions + 1

    def latest(self, subject: str) -> dict:
        """Return the latest schema of ``subject``; raise ``LookupError`` if it has none."""
        journal = self._journal(subject)
        num_versions = len(journal)
        if not num_versions:
            raise LookupError(f"no schema is registered for {subject}")
        return journal.read(num_versions - 1)

    def columns(self, subject: str) -> StructType:
        """Return the latest schema of ``subject`` as a Spark schema."""
        return to_spark_schema(self.latest(subject))

    def _journal(self, subject: str) -> Journal:
        if not re.fullmatch(r"\w[\w.-]*", subject):
            raise ValueError(f"not a subject name: {subject!r}")
        return Journal(self._folder / subject)
