"""Tests for message encoding, decoding and validation. The invalid payloads are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from lakeferry.operators import topic_checks
from lakeferry.operators.wire import (
    get_invalid_messages,
    decode,
    encode,
    decode_and_validate,
)
from lakeferry.sources.topic import MESSAGE_SCHEMA, from_kafka
from tests.support import (
    SENT_AT,
    to_multiset,
    build_messages,
    get_query_plan,
    collect_multiset,
)

SCHEMA = (
    StructType()
    .add("id", LongType())
    .add("flag", IntegerType())
    .add("price", DecimalType(30, 10))
    .add("added", TimestampNTZType())
    .add("title", StringType())
)

INVALID_PAYLOADS = {
    ("empty", None): [None, ""],
    ("malformed", None): [
        *[
            " ",
            "null",
            "5",
            '"id"',
            "[]",
            '[{"id":1}]',
            '{"id":1',
            "{'id':1}",
            '{"id":01}',
        ],
        *[
            '{"id":1} x',
            '{"id":1},{"id":2}',
            '{"id":1}]',
            '{"id":1,}',
            '{"id":1,"flag":NaN}',
        ],
    ],
    ("no_key", None): ["{}", '{"id":null}', '{"ID":1}'],
    ("bad_value", "id"): [
        *[
            '{"id":1.0}',
            '{"id":1e3}',
            '{"id":"+1"}',
            '{"id":" 1"}',
            '{"id":"1\\n"}',
            '{"id":""}',
        ],
        *['{"id":9223372036854775808}', '{"id":true}', '{"id":[1]}', '{"id":"١"}'],
    ],
    ("bad_value", "price"): [
        *[
            '{"id":1,"price":"1."}',
            '{"id":1,"price":1e2}',
            '{"id":1,"price":0.12345678901}',
        ],
        '{"id":1,"price":123456789012345678901}',
    ],
    ("bad_value", "added,flag"): ['{"flag":2147483648,"added":253402300800000}'],
}


def test_invalid_messages_report_first_matching_rejection_reason(spark):
    expected = [
        (payload, *error)
        for error, payloads in INVALID_PAYLOADS.items()
        for payload in payloads
    ]
    messages_df = build_messages(spark, [payload for payload, *_ in expected])
    invalid_df = get_invalid_messages(decode_and_validate(messages_df, SCHEMA, ["id"]))
    assert collect_multiset(
        invalid_df, "payload", "reason", "bad_fields"
    ) == to_multiset(*expected)
    assert decode(messages_df, SCHEMA, ["id"]).isEmpty()


def test_valid_messages_are_decoded_losslessly(spark):
    payloads = [
        ' {"title":"a\\": 1.5, \\u4e2d\\\\", "price" : 12345678901234567890.0123456789, "id":1}\n',
        '{"id":"-9223372036854775808","flag":"007","added":-1,"title":"","price":"-0.5"}',
        '{"unknown":{"id":"x","list":[1.5,{"flag":2.5}]},"id":3,"price":0.0000000001,"":"x"}',
    ]
    assert collect_multiset(
        decode(build_messages(spark, payloads), SCHEMA, ["id"]), *SCHEMA.names
    ) == to_multiset(
        (1, None, Decimal("12345678901234567890.0123456789"), None, 'a": 1.5, 中\\'),
        (-(2**63), 7, Decimal("-0.5"), datetime(1969, 12, 31, 23, 59, 59, 999_000), ""),
        (3, None, Decimal("1E-10"), None, None),
    )


def test_long_string_alongside_decimal_is_decoded_intact(spark):
    title = 'quote " colon : 1.5 \\ ' * 20_000
    messages_df = build_messages(spark, [{"id": 1, "title": title, "price": 2.5}])
    decoded_df = decode(messages_df, SCHEMA, ["id"])
    assert collect_multiset(decoded_df, "title", "price") == to_multiset(
        (title, Decimal("2.5"))
    )


def test_all_types_round_trip_through_topic(make, lake):
    source_df = make(
        "id long, price decimal(30,10), added timestamp_ntz, day date, ratio double,"
        " valid boolean, raw binary, `odd.name` string, _lake_commit long",
        (
            1,
            Decimal(0),
            datetime(2024, 3, 10, 2, 30),
            date.min,
            1e-300,
            True,
            b"\0",
            '\t\n"😀',
            1,
        ),
        (
            2,
            Decimal("-1E+19"),
            datetime.min,
            date.max,
            float("-inf"),
            False,
            b"",
            "",
            1,
        ),
        (3, *[None] * 8),
    )
    topic = lake.topic("ods.items")
    expected_df = source_df.drop("_lake_commit")
    topic.publish(encode(source_df))
    topic.publish(encode(source_df))
    decoded_df = decode(topic.read(), expected_df.schema, ["id"])
    assert collect_multiset(decoded_df, *expected_df.columns) == collect_multiset(
        expected_df.union(expected_df)
    )
    assert (
        max(collect_multiset(decoded_df, "topic_partition", "topic_offset").values())
        == 1
    )
    assert topic_checks.unknown_fields(topic.read(), expected_df.schema).isEmpty()


def test_wide_schema_is_parsed_once_and_can_be_joined(spark, lake):
    wide_schema = StructType(
        [StructField(f"n{index}", LongType()) for index in range(60)]
    )
    topic = lake.topic("ods.wide")
    topic.append(build_messages(spark, [dict.fromkeys(wide_schema.names, 1)]))
    joined_df = decode(topic.read(), wide_schema, ["n0"]).join(
        spark.range(3).toDF("n0"), "n0"
    )
    assert get_query_plan(joined_df).count("from_json") == 1
    assert collect_multiset(joined_df, "n59") == to_multiset((1,))


def test_decode_rejects_nested_column_types(spark):
    with pytest.raises(ValueError, match="no wire type"):
        decode(build_messages(spark, []), StructType.fromDDL("id array<int>"), ["id"])


def test_violation_and_unknown_field_checks_distinguish_null_from_missing(spark):
    payloads = [
        {"id": None, "new": None},
        {"id": "x", "new": {"deep": 1}},
        {"id": "1"},
        {},
        "[]",
    ]
    messages_df = build_messages(spark, payloads)
    schema = StructType([SCHEMA["id"]])
    assert collect_multiset(
        topic_checks.field_violations(messages_df, schema)
    ) == to_multiset(("id", 1, 1, 1, 1))
    unknown_fields_df = topic_checks.unknown_fields(messages_df, schema)
    assert collect_multiset(unknown_fields_df) == to_multiset(
        ("new", 2, 1, SENT_AT, SENT_AT)
    )


def test_gaps_and_resume_offsets_use_offset_order_not_timestamp_order(make):
    april = datetime(2024, 4, 1)
    may = datetime(2024, 5, 1)
    rows = [
        (0, 2, april, None),
        (0, 3, may, None),
        (0, 7, april, None),
        (1, 0, april, None),
    ]
    messages_df = make(MESSAGE_SCHEMA, *rows)
    assert collect_multiset(topic_checks.offset_gaps(messages_df)) == to_multiset(
        (0, 0, 1, 2, None, april), (0, 4, 6, 3, may, april)
    )
    assert collect_multiset(
        topic_checks.find_resume_offsets(messages_df, may.date())
    ) == to_multiset((0, 2, 8, 3, 2, "0:3"), (1, 0, 1, 1, 0, "1:1"))


def test_converts_kafka_records_to_messages(spark):
    kafka_df = spark.sql(
        "SELECT 3 AS partition, 9L AS offset, TIMESTAMP '2024-05-01 12:00:00Z' AS timestamp,"
        " CAST('{}' AS BINARY) AS value"
    )
    assert collect_multiset(from_kafka(kafka_df), *MESSAGE_SCHEMA.names) == to_multiset(
        (3, 9, SENT_AT, "{}")
    )
