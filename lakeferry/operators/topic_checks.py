"""Health checks for a CDC topic's offsets, payload fields and timestamp encodings."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeferry.functions.columns import fill_null
from lakeferry.functions.times import HOUR_MILLIS, day_of, epoch_millis, floor_divide
from lakeferry.operators.joins import lookup_join
from lakeferry.operators.report import build_aggregate_report
from lakeferry.operators.sliced_window import SlicedWindow, previous_row
from lakeferry.operators.wire import (
    decode_wire_value,
    decode_and_validate,
    parse_payload_fields,
)
from lakeferry.workspace import checkpoint_eagerly

_MAX_ZONE_HOURS = 14


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Return one row per range of missing offsets between 0 and the end of a topic partition."""
    offsets_df = messages.select("topic_partition", "topic_offset", "sent_at")
    lagged_df = SlicedWindow(
        offsets_df, ["topic_partition"], ["topic_offset"]
    ).with_columns(offsets_df, before=previous_row("topic_offset", "sent_at"))
    offset = F.col("topic_offset")
    expected_offset = F.greatest(F.col("before.topic_offset") + 1, F.lit(0))
    return lagged_df.filter(offset > expected_offset).select(
        "topic_partition",
        expected_offset.alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - expected_offset).alias("missing_count"),
        F.col("before.sent_at").alias("sent_before"),
        F.col("sent_at").alias("sent_after"),
    )


def find_resume_offsets(messages: DataFrame, loaded_until: date) -> DataFrame:
    """Find each partition's resume offset after loading everything sent before ``loaded_until``.

    This is the offset of the first message not covered by the load; ``backlog`` counts from there.
    """
    offset = F.col("topic_offset")
    first_unloaded_offset = F.min(F.when(day_of("sent_at") >= loaded_until, offset))
    bounds_df = messages.groupBy("topic_partition").agg(
        F.min(offset).alias("earliest_offset"),
        (F.max(offset) + 1).alias("end_offset"),
        F.coalesce(first_unloaded_offset, F.max(offset) + 1).alias("resume_offset"),
    )
    return (
        lookup_join(messages, bounds_df, ["topic_partition"], "inner")
        .groupBy(*bounds_df.columns)
        .agg(F.count_if(offset >= F.col("resume_offset")).alias("backlog"))
        .withColumn(
            "position_text", F.concat_ws(":", "topic_partition", "resume_offset")
        )
    )


def field_violations(messages: DataFrame, schema: StructType) -> DataFrame:
    """Count missing, null, invalid and valid values per schema field across JSON objects."""
    parsed_df = parse_payload_fields(messages).filter("fields IS NOT NULL")
    metrics_by_field = {}
    for field in schema:
        raw_value = F.col("fields")[field.name]
        present_count = F.count_if(F.map_contains_key("fields", field.name))
        non_null_count = F.count(raw_value)
        valid_count = F.count(decode_wire_value(raw_value, field.dataType))
        metrics_by_field[field.name] = {
            "missing_count": F.count("*") - present_count,
            "null_count": present_count - non_null_count,
            "bad_count": non_null_count - valid_count,
            "ok_count": valid_count,
        }
    return build_aggregate_report(parsed_df, "field_name", metrics_by_field)


def unknown_fields(messages: DataFrame, schema: StructType) -> DataFrame:
    """Report top-level payload fields not in ``schema``, with counts and first/last seen times."""
    return (
        parse_payload_fields(messages)
        .select("sent_at", F.explode("fields").alias("field_name", "text"))
        .filter(~F.col("field_name").isin(schema.names))
        .groupBy("field_name")
        .agg(
            F.count("*").alias("message_count"),
            F.count("text").alias("filled_count"),
            F.min("sent_at").alias("first_seen"),
            F.max("sent_at").alias("last_seen"),
        )
    )


def classify_time_encodings(
    messages: DataFrame, source: DataFrame, key: str, time: str
) -> DataFrame:
    """Report, per day, how messages encode an immutable ``time`` column of the ``source`` table.

    The categories are ``equal``, ``seconds``, ``microseconds``, ``zone_shift`` and ``other``.
    """
    numeric_schema = StructType().add(key, "long").add(time, "long")
    # A salted join reads its left side twice, so checkpoint to avoid repeating the expensive parse.
    message_counts_df = checkpoint_eagerly(
        decode_and_validate(messages, numeric_schema, [key])
        .select(day_of("sent_at").alias("sent_day"), "record.*")
        .dropna(subset=[key, time])
        .groupBy("sent_day", key, time)
        .agg(F.count("*").alias("messages"))
    )
    source_times_df = source.dropna(subset=time).select(
        key, epoch_millis(time).alias("true_millis")
    )

    actual = F.col(time)
    expected = F.col("true_millis")
    max_shift = _MAX_ZONE_HOURS * HOUR_MILLIS
    is_whole_hour_shift = F.pmod(actual, F.lit(HOUR_MILLIS)) == F.pmod(
        expected, F.lit(HOUR_MILLIS)
    )
    encoding = (
        F.when(actual == expected, "equal")
        .when(actual == floor_divide(expected, 1000), "seconds")
        .when(actual.between(expected * 1000, expected * 1000 + 999), "microseconds")
        .when(
            is_whole_hour_shift
            & actual.between(expected - max_shift, expected + max_shift),
            "zone_shift",
        )
    )
    return (
        lookup_join(message_counts_df, source_times_df, [key], "inner")
        .groupBy("sent_day", fill_null(encoding, "other").alias("verdict"))
        .agg(
            F.sum("messages").alias("message_count"),
            F.count_distinct(key).alias("key_count"),
        )
    )
