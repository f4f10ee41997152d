"""Schema-driven projections applied when writing to and reading from the lake."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakeferry.functions.columns import column
from lakeferry.functions.envelope import ENVELOPE_DEFAULTS, version_number
from lakeferry.functions.times import to_utc_ntz

METADATA_PREFIX = "_lake"

_HIGHEST_PRECISION_TYPES = {DecimalType: "decimal(38, 18)", DateType: "timestamp_ntz"}


def _get_columns_of_type(df: DataFrame, data_type: type) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with ``schema`` that the optimizer recognizes as empty."""
    return spark.range(0).limit(0).select().to(schema.toNullable())


def convert_timestamps_to_ntz(df: DataFrame) -> DataFrame:
    """Convert zoned timestamps to UTC ``timestamp_ntz``, so the session time zone has no effect."""
    ltz_cols = _get_columns_of_type(df, TimestampType)
    return (
        df.withColumns({name: to_utc_ntz(name) for name in ltz_cols})
        if ltz_cols
        else df
    )


def times_as_text(df: DataFrame) -> DataFrame:
    """Format every timestamp as ``yyyy-MM-dd HH:mm:ss``, with fractional seconds if non-zero."""
    df = convert_timestamps_to_ntz(df)
    ntz_cols = _get_columns_of_type(df, TimestampNTZType)
    return df.withColumns({name: column(name).cast("string") for name in ntz_cols})


def convert_version_to_numeric(df: DataFrame, version_column: str) -> DataFrame:
    """Convert ``version_column`` to a number if it is a binary row version."""
    for name in _get_columns_of_type(df, BinaryType):
        if name.lower() == version_column.lower():
            return df.withColumn(name, version_number(name))
    return df


def fill_envelope_defaults(df: DataFrame) -> DataFrame:
    """Set envelope columns to their defaults, matching case-insensitively; add any missing ones."""
    return df.withColumns(
        {name: F.expr(value) for name, value in ENVELOPE_DEFAULTS.items()}
    )


def drop_metadata_columns(df: DataFrame, prefix: str = METADATA_PREFIX) -> DataFrame:
    """Drop the columns whose name starts with ``prefix``."""
    return df.drop(*(name for name in df.columns if name.startswith(prefix)))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to ``schema`` by name, adding missing ones as null and keeping extra ones.

    A lossy cast, such as 7.99 to an integer, fails the job.
    """
    source_types = {
        field.name.lower(): field.dataType for field in df.schema.toNullable()
    }
    casts = {}
    for field in schema.toNullable():
        source_type = source_types.get(field.name.lower(), NullType())
        if source_type == NullType():
            casts[field.name] = F.lit(None).cast(field.dataType)
        elif source_type != field.dataType:
            casts[field.name] = _cast_lossless(field, source_type)
    return df.withColumns(casts) if casts else df


def _cast_lossless(field: StructField, source_type: DataType) -> Column:
    value = column(field.name)
    converted = value.cast(field.dataType)
    if field.dataType == StringType():
        return converted
    is_lossless = converted.try_cast(source_type).eqNullSafe(value)
    if source_type == StringType():
        # A value has many string representations, so compare in the most precise related type.
        precise_type = _HIGHEST_PRECISION_TYPES.get(
            type(field.dataType), field.dataType
        )
        is_lossless = converted.try_cast(precise_type).eqNullSafe(
            value.try_cast(precise_type)
        )
    error_suffix = (
        f" does not fit the {field.dataType.simpleString()} column {field.name}"
    )
    return F.when(is_lossless, converted).otherwise(
        F.raise_error(F.concat(value.cast("string"), F.lit(error_suffix)))
    )
