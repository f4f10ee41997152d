"""Fuzz tests comparing the decoder to Python's JSON parser on mutated synthetic payloads."""

import json
import random
import re
from decimal import Decimal

from pyspark.sql.types import DecimalType, LongType, StructType

from lakeferry.operators.wire import decode_and_validate, parse_payload_fields
from tests.support import to_multiset, build_messages, collect_multiset

SCHEMA = StructType().add("id", LongType()).add("price", DecimalType(30, 10))
FIELD_PATTERNS = {"id": r"-?[0-9]{1,18}", "price": r"-?[0-9]{1,20}(\.[0-9]{1,10})?"}

VALID_PAYLOADS = [
    '{"id":10,"price":1234567890123456789.012345678}',
    '{ "price" : "-0.50", "note" : "a\\": 1.5\\\\", "id" : "7" }',
    '{"more":[{"price":1e3},null,true],"id":-3,"price":0.10}',
]
MUTATION_TOKENS = [*"{}[]:,\"\\.-+eE019 \t\n'/x", "", "null", " "]


def generate_mutated_payloads(count: int) -> list[str]:
    """Return every truncation of the valid payloads, plus ``count`` randomly mutated payloads."""
    rng = random.Random(11)
    payloads = [
        payload[:end] for payload in VALID_PAYLOADS for end in range(1, len(payload))
    ]
    for _ in range(count):
        payload = rng.choice(VALID_PAYLOADS)
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(payload) + 1)
            end = start + rng.randint(0, 2)
            payload = payload[:start] + rng.choice(MUTATION_TOKENS) + payload[end:]
        payloads.append(payload)
    return payloads


def expected_decode_result(payload: str) -> tuple:
    """Return ``(reason, None, None)`` for an invalid payload, otherwise ``(None, id, price)``."""
    try:
        fields = json.loads(payload, parse_int=str, parse_float=str)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return "malformed", None, None
    non_null_fields = {
        name: str(fields[name])
        for name in FIELD_PATTERNS
        if fields.get(name) is not None
    }
    if not all(
        re.fullmatch(FIELD_PATTERNS[name], value)
        for name, value in non_null_fields.items()
    ):
        return "bad_value", None, None
    if "id" not in non_null_fields:
        return "no_key", None, None
    return (
        None,
        int(non_null_fields["id"]),
        Decimal(non_null_fields["price"]) if "price" in non_null_fields else None,
    )


def test_validation_matches_strict_parser_on_mutated_payloads(spark):
    payloads = generate_mutated_payloads(10_000)
    expected = [(payload, *expected_decode_result(payload)) for payload in payloads]
    assert {row[1] for row in expected} == {None, "malformed", "bad_value", "no_key"}
    validated_df = decode_and_validate(
        build_messages(spark, payloads).repartition(4), SCHEMA, ["id"]
    ).selectExpr(
        "payload",
        "reason",
        *(f"if(reason IS NULL, record.{name}, NULL)" for name in SCHEMA.names),
    )
    mismatches = list(collect_multiset(validated_df) - to_multiset(*expected))
    assert not mismatches, str(mismatches[:5])
    assert validated_df.count() == len(payloads)


def test_schemaless_parsing_matches_strict_parser_on_mutated_payloads(spark):
    payloads = generate_mutated_payloads(10_000)
    parsed_df = parse_payload_fields(build_messages(spark, payloads).repartition(4))
    well_formed_payloads = [
        (payload,)
        for payload in payloads
        if expected_decode_result(payload)[0] != "malformed"
    ]
    assert collect_multiset(
        parsed_df.filter("fields IS NOT NULL"), "payload"
    ) == to_multiset(*well_formed_payloads)
