"""Serialize and deserialize rows as JSON change messages with a flat schema.

In the wire format, integers and decimals are plain digits, optionally quoted; timestamps are epoch
milliseconds, dates are epoch days and binary values are base64. A missing or null field decodes to
null. Any other value is a type violation, and the message is rejected rather than coerced.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from lakeferry.functions.columns import all_of, column
from lakeferry.functions.text import format_as_string
from lakeferry.functions.times import (
    DAY_MILLIS,
    epoch_millis,
    from_epoch_millis,
    start_of_day_millis,
)
from lakeferry.operators.projection import (
    METADATA_PREFIX,
    drop_metadata_columns,
    convert_timestamps_to_ntz,
)

POSITION = ("topic_partition", "topic_offset")

_CORRUPT_RECORD_COLUMN = "corrupt"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_FLOAT_PATTERN = r"\A(-?([0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|Infinity)|NaN)\z"
_BASE64_PATTERN = r"\A([A-Za-z0-9+/]{4})*+([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
_MIN_EPOCH_MILLIS = start_of_day_millis(date.min)
_MAX_EPOCH_MILLIS = start_of_day_millis(date.max) + DAY_MILLIS - 1

# Match an unquoted field value with a fraction or an exponent. The last pattern also captures the
# preceding text, skipping entire strings so that their contents are never mistaken for a number.
_FRACTIONAL_PRECHECK_PATTERN = r":\s*-?[0-9]++[.eE]"
_FRACTIONAL_NUMBER_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
)
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_FRACTIONAL_NUMBER_PATTERN = rf'\G((?:[^":]++|{_JSON_STRING_PATTERN}|:(?!\s*+{_FRACTIONAL_NUMBER_PATTERN}))*+:\s*+)({_FRACTIONAL_NUMBER_PATTERN})'


def encode_wire_columns(
    df: DataFrame, metadata_prefix: str = METADATA_PREFIX
) -> DataFrame:
    """Drop metadata columns and convert the remaining columns to the wire format."""
    df = convert_timestamps_to_ntz(drop_metadata_columns(df, metadata_prefix))
    encoded_cols = {field.name: _encode_wire_value(field) for field in df.schema}
    return df.withColumns(
        {name: expr for name, expr in encoded_cols.items() if expr is not None}
    )


def encode(df: DataFrame, metadata_prefix: str = METADATA_PREFIX) -> DataFrame:
    """Serialize each row to a JSON ``payload``, omitting null fields."""
    return encode_wire_columns(df, metadata_prefix).select(
        F.to_json(F.struct("*")).alias("payload")
    )


def parse_payload_fields(
    messages: DataFrame, field_names: Sequence[str] | None = None
) -> DataFrame:
    """Add ``fields``, the payload's values as strings; null unless it is exactly one JSON object.

    The column is a struct of ``field_names`` if given, otherwise a map of all payload fields.
    """
    if field_names is None:
        payload_type = MapType(StringType(), StringType())
    else:
        payload_type = StructType(
            [StructField(name, StringType()) for name in [*field_names, ""]]
        )
    # The parser stops after the first value and ignores trailing text. To detect it, wrap the
    # payload in an array that must end with a sentinel object holding the payload length.
    length = F.octet_length("payload").cast("string")
    wrapped_payload = F.concat(
        F.lit('{"all":['),
        _quote_fractional_numbers(),
        F.lit(',{"":'),
        length,
        F.lit("}]}"),
    )
    # The parser also continues past a malformed string, flagging it only in the corrupt column.
    wrapper_schema = (
        StructType()
        .add("all", ArrayType(payload_type))
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )
    parsed_df = _add_column_without_inlining(
        messages,
        "fields",
        F.from_json(wrapped_payload, wrapper_schema, _STRICT_JSON_OPTIONS),
    )
    elements = F.col("fields.all")
    corrupt_record = F.col("fields")[_CORRUPT_RECORD_COLUMN]
    is_well_formed = (
        corrupt_record.isNull()
        & (F.size(elements) == 2)
        & (F.get(elements, 1)[""] == length)
    )
    return parsed_df.withColumn("fields", F.when(is_well_formed, F.get(elements, 0)))


def decode_wire_value(text: Column, data_type: DataType) -> Column:
    """Decode ``text`` as ``data_type``, returning null if it is null or invalid for that type."""
    match data_type:
        case StringType():
            return text
        case IntegralType():
            return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
        case DecimalType(precision=precision, scale=scale):
            fraction_pattern = rf"(\.[0-9]{{1,{scale}}})?" if scale else ""
            decimal_pattern = (
                rf"\A-?[0-9]{{1,{max(precision - scale, 1)}}}{fraction_pattern}\z"
            )
            return F.when(text.rlike(decimal_pattern), text.try_cast(data_type))
        case FloatType() | DoubleType():
            return F.when(text.rlike(_FLOAT_PATTERN), text.try_cast(data_type))
        case BooleanType():
            return F.when(text.isin("true", "false"), text == "true")
        case BinaryType():
            return F.when(text.rlike(_BASE64_PATTERN), F.unbase64(text))
        case TimestampNTZType():
            millis = text.try_cast("bigint")
            in_range = millis.between(_MIN_EPOCH_MILLIS, _MAX_EPOCH_MILLIS)
            return from_epoch_millis(
                F.when(text.rlike(_INTEGER_PATTERN) & in_range, millis)
            )
        case DateType():
            days = text.try_cast("int")
            in_range = days.between(
                _MIN_EPOCH_MILLIS // DAY_MILLIS, _MAX_EPOCH_MILLIS // DAY_MILLIS
            )
            return F.date_from_unix_date(
                F.when(text.rlike(_INTEGER_PATTERN) & in_range, days)
            )
    raise ValueError(f"no wire type for {data_type.simpleString()}")


def decode_and_validate(
    messages: DataFrame,
    schema: StructType,
    key: Sequence[str],
    lenient_fields: Collection[str] = (),
) -> DataFrame:
    """Add each message's decoded ``record`` and, if it is invalid, the rejection ``reason``.

    Reasons are ``empty``, ``malformed``, ``bad_value`` (see ``bad_fields``) and ``no_key``. Invalid
    values in ``lenient_fields`` are read as null instead of being reported as ``bad_value``.
    """
    fields, record = F.col("fields"), F.col("record")
    decoded_cols = [
        decode_wire_value(fields[field.name], field.dataType).alias(field.name)
        for field in schema
    ]
    decoded_df = parse_payload_fields(messages, schema.names).withColumn(
        "record", F.struct(*decoded_cols)
    )

    non_string_fields = {
        field.name for field in schema if field.dataType != StringType()
    }
    invalid_fields = [
        F.when(fields[name].isNotNull() & record[name].isNull(), name)
        for name in sorted(non_string_fields.difference(lenient_fields))
    ]
    reason = (
        F.when(F.col("payload").isNull() | (F.col("payload") == ""), "empty")
        .when(fields.isNull(), "malformed")
        .when(F.col("bad_fields") != "", "bad_value")
        .when(all_of(record[name].isNull() for name in key), "no_key")
    )
    validated_df = _add_column_without_inlining(
        decoded_df, "bad_fields", F.concat_ws(",", *invalid_fields)
    )
    return validated_df.withColumn("reason", reason).drop("fields")


def get_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the partition, offset and typed fields of the messages that passed validation."""
    return validated_df.filter("reason IS NULL").select(*POSITION, "record.*")


def get_invalid_messages(validated_df: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with the reason and the original payload."""
    return validated_df.filter("reason IS NOT NULL").selectExpr(
        *POSITION,
        "sent_at",
        "reason",
        "nullif(bad_fields, '') AS bad_fields",
        "payload",
    )


def decode(messages: DataFrame, schema: StructType, key: Sequence[str]) -> DataFrame:
    """Decode messages and return the partition, offset and typed fields of the valid ones."""
    return get_valid_records(decode_and_validate(messages, schema, key))


def _encode_wire_value(field: StructField) -> Column | None:
    """Return a column's wire encoding, or ``None`` if the default JSON encoding already matches."""
    match field.dataType:
        case TimestampNTZType():
            return epoch_millis(field.name)
        case DateType():
            return F.unix_date(column(field.name))
        case DecimalType():
            return format_as_string(field)
    return None


def _quote_fractional_numbers() -> Column:
    """Quote fractional numbers in the payload so that the parser does not read them as doubles."""
    payload = F.col("payload")
    quoted_payload = F.regexp_replace(
        payload, _NEXT_FRACTIONAL_NUMBER_PATTERN, '$1"$2"'
    )
    return F.when(
        payload.rlike(_FRACTIONAL_PRECHECK_PATTERN), quoted_payload
    ).otherwise(payload)


def _add_column_without_inlining(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column through a generator so that it is not inlined into later filters.

    Inlining would recompute the expression, and the number of constraints the optimiser infers
    from it would double with every field.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
