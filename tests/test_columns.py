"""Test column expressions and the projections built from them."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeferry.functions import times
from lakeferry.functions.columns import bucket_index
from lakeferry.functions.envelope import is_live
from lakeferry.functions.text import normalize_name
from lakeferry.operators import preview, projection
from tests.support import to_multiset, collect_multiset

# This local time falls in a daylight saving gap, so it does not exist in the test time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 120_000)


@pytest.mark.parametrize(
    ("time", "millis"),
    [
        (DST_GAP_TIMESTAMP, 1_710_037_800_120),
        (datetime(1969, 12, 31, 23, 59, 59, 999_999), -1),
        (datetime.min, -62_135_596_800_000),
        (datetime.max, 253_402_300_799_999),
    ],
)
def test_epoch_conversions_use_utc_and_round_down(make, time, millis):
    converted = make("t timestamp_ntz", (time,)).select(
        times.epoch_millis("t"),
        times.epoch_seconds(F.col("t").cast("string")),
        times.from_epoch_millis(times.epoch_millis("t")),
        times.truncate_to_hour("t"),
    )
    truncated_to_millis = time.replace(microsecond=time.microsecond // 1000 * 1000)
    truncated_to_hour = time.replace(minute=0, second=0, microsecond=0)
    assert collect_multiset(converted) == to_multiset(
        (millis, millis // 1000, truncated_to_millis, truncated_to_hour)
    )


def test_timestamps_are_formatted_without_trailing_zeros(make):
    df = make(
        "plain timestamp_ntz, zoned timestamp, day date",
        (DST_GAP_TIMESTAMP, datetime(2024, 1, 1, tzinfo=UTC), date(2024, 1, 1)),
        (None, None, None),
    )
    assert collect_multiset(projection.times_as_text(df)) == to_multiset(
        ("2024-03-10 02:30:00.12", "2024-01-01 00:00:00", date(2024, 1, 1)),
        (None, None, None),
    )


def test_binary_row_versions_decode_as_big_endian_integers(make):
    versions = [0, 128, 2**40 + 255, 2**63 - 1]
    df = make(
        "Version binary", *[(version.to_bytes(8, "big"),) for version in versions]
    )
    assert collect_multiset(
        projection.convert_version_to_numeric(df, "version")
    ) == to_multiset(*[(v,) for v in versions])


def test_envelope_defaults_overwrite_columns_case_insensitively(make):
    result = projection.fill_envelope_defaults(
        make("SysEvent string, id int", ("DELETE", 1))
    )
    assert result.columns == ["sysevent", "id", "hrowkey", "record_timemillis"]
    assert collect_multiset(result) == to_multiset(("0", 1, "0", 0))


def test_conform_to_schema_matches_by_name_casts_and_adds_missing_columns(make):
    schema = StructType.fromDDL("id long, note string")
    result = projection.conform_to_schema(make("extra int, ID int", (5, 1)), schema)
    assert dict(result.dtypes) == {"extra": "int", "id": "bigint", "note": "string"}
    assert collect_multiset(result) == to_multiset((5, 1, None))


def test_only_uppercase_delete_is_a_tombstone(make):
    df = make("sysevent string", ("DELETE",), ("delete",), (None,))
    assert collect_multiset(df.filter(is_live())) == to_multiset(("delete",), (None,))


def test_normalize_name_trims_spaces_but_not_tabs(make):
    df = make("name string", (" shop ",), ("\tshop",))
    assert collect_multiset(df.select(normalize_name("name"))) == to_multiset(
        ("SHOP",), ("\tSHOP",)
    )


@pytest.mark.parametrize(
    "cuts", [[], [3], [1, 3, 3, 6], [0, 1, 2, 3, 4, 5, 6]], ids=len
)
def test_bucket_index_counts_boundaries_below_value(spark, cuts):
    bucket = bucket_index(F.col("id"), F.lit(cuts).cast("array<bigint>"), len(cuts))
    expected = [
        (value, sum(boundary < value for boundary in cuts)) for value in range(8)
    ]
    assert collect_multiset(spark.range(8).select("id", bucket)) == to_multiset(
        *expected
    )


def test_preview_formats_nulls_and_avoids_scientific_notation(make):
    df = make(
        "text string, price decimal(30,10), version binary",
        ("a,\tb", Decimal("1E-10"), b"\x00\xff"),
        ("", Decimal(0), None),
    )
    assert collect_multiset(preview.format_as_lines(df)) == to_multiset(
        ("a,\tb\t0.0000000001\t00FF",), ("\t0.0000000000\tnull",)
    )
    assert collect_multiset(preview.format_columns_as_lines(df, [3, 1])) == to_multiset(
        ("00FF,a,\tb",), ("null,",)
    )


@pytest.mark.parametrize("positions", [[], [0], [2]], ids=str)
def test_preview_rejects_invalid_column_positions(spark, positions):
    with pytest.raises(ValueError, match="positions"):
        preview.format_columns_as_lines(spark.range(1), positions)
