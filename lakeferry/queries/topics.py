"""Queries that decode and validate the label topic."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakeferry.lake.layout import Lake
from lakeferry.operators import topic_checks
from lakeferry.operators.wire import get_invalid_messages, decode, decode_and_validate
from lakeferry.plans.positions import store_positions
from lakeferry.queries.retail import (
    COPY_DATE,
    LABELS,
    label_topic,
    get_label_wire_schema,
)
from lakeferry.queries.shared_sql import LABEL_FIELDS_SQL, MESSAGES_SQL
from lakeferry.sources.parquet import read_table
from lakeferry.streaming.quarantine import get_quarantine_table


def decode_topic_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode each valid label message into a typed row."""
    messages_df = label_topic(spark, sf_dir).read_for_parsing()
    return decode(messages_df, get_label_wire_schema(spark, sf_dir), LABELS.key)


DECODE_TOPIC_MESSAGES_SQL = f"""
WITH {MESSAGES_SQL}
SELECT topic_partition, topic_offset,
       * EXCLUDE (topic_partition, topic_offset, sent_at, payload, object, bad_fields)
FROM ((FROM label_copy LIMIT 0) UNION ALL BY NAME FROM good_messages)
"""


def quarantine_bad_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine invalid label messages with their failure reason and payload."""
    messages_df = label_topic(spark, sf_dir).read_for_parsing()
    quarantine = get_quarantine_table(Lake.temporary(spark), LABELS)
    quarantine.upsert(
        get_invalid_messages(
            decode_and_validate(
                messages_df, get_label_wire_schema(spark, sf_dir), LABELS.key
            )
        )
    )
    return quarantine.read().drop(quarantine.spec.partition)


QUARANTINE_BAD_MESSAGES_SQL = f"""
WITH {MESSAGES_SQL}
SELECT topic_partition, topic_offset, sent_at,
       CASE WHEN coalesce(payload, '') = '' THEN 'empty' WHEN object IS NULL THEN 'malformed'
            WHEN bad_fields IS NOT NULL THEN 'bad_value' ELSE 'no_key' END AS reason,
       bad_fields, payload
FROM messages WHERE bad_fields IS NOT NULL OR labelid IS NULL
"""


def contract_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing values, nulls and type mismatches for each field of the label schema."""
    messages_df = label_topic(spark, sf_dir).read_for_parsing()
    return topic_checks.field_violations(
        messages_df, get_label_wire_schema(spark, sf_dir)
    )


CONTRACT_VIOLATIONS_SQL = f"WITH {MESSAGES_SQL}" + " UNION ALL ".join(f"""
    SELECT '{name}' AS field_name,
           count(*) FILTER (NOT json_exists(object, '{name}')) AS missing_count,
           count(*) FILTER (json_type(object, '{name}') = 'NULL') AS null_count,
           count(*) FILTER (json_type(object, '{name}') != 'NULL' AND {name} IS NULL) AS bad_count,
           count({name}) AS ok_count
    FROM decoded""" for name in LABEL_FIELDS_SQL)


def schema_drift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report message fields that are not in the label schema and when they first appeared."""
    messages_df = label_topic(spark, sf_dir).read_for_parsing()
    return topic_checks.unknown_fields(
        messages_df, get_label_wire_schema(spark, sf_dir)
    )


SCHEMA_DRIFT_REPORT_SQL = f"""
WITH {MESSAGES_SQL}
SELECT field_name, count(*) AS message_count,
       count(*) FILTER (json_type(object, field_name) != 'NULL') AS filled_count,
       min(sent_at) AS first_seen, max(sent_at) AS last_seen
FROM (SELECT sent_at, object, unnest(json_keys(object)) AS field_name FROM parsed)
WHERE field_name NOT IN {tuple(LABEL_FIELDS_SQL)} GROUP BY ALL
"""


def check_time_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per day whether label creation times match the source or differ in zone or unit."""
    return topic_checks.classify_time_encodings(
        label_topic(spark, sf_dir).read_for_parsing(),
        read_table(spark, sf_dir, "label_source"),
        key="labelid",
        time="adddatetime",
    ).withColumnRenamed("key_count", "label_count")


CHECK_TIME_ENCODING_SQL = f"""
WITH {MESSAGES_SQL}, compared AS (
    SELECT sent_at, labelid, json_extract_string(object, 'adddatetime') AS spelled,
           CAST(TRY_CAST(spelled AS BIGINT) AS HUGEINT) AS sent,
           epoch_ms(date_trunc('millisecond', label_source.adddatetime)) AS known
    FROM decoded JOIN label_source USING (labelid)
)
SELECT CAST(sent_at AS DATE) AS sent_day,
       CASE WHEN sent = known THEN 'equal'
            WHEN known - sent * 1000 BETWEEN 0 AND 999 THEN 'seconds'
            WHEN sent - known * 1000 BETWEEN 0 AND 999 THEN 'microseconds'
            WHEN (sent - known) % 3600000 = 0 AND abs(sent - known) <= 14 * 3600000
            THEN 'zone_shift' ELSE 'other' END AS verdict,
       count(*) AS message_count, count(DISTINCT labelid) AS label_count
FROM compared
WHERE regexp_full_match(spelled, '-?[0-9]+') AND sent IS NOT NULL AND known IS NOT NULL GROUP BY ALL
"""


def topic_offset_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report lost label messages as ranges of missing offsets."""
    return topic_checks.offset_gaps(label_topic(spark, sf_dir).read())


TOPIC_OFFSET_GAPS_SQL = """
SELECT topic_partition, lag(topic_offset, 1, -1) OVER log + 1 AS first_missing,
       topic_offset - 1 AS last_missing, topic_offset - first_missing AS missing_count,
       lag(sent_at) OVER log AS sent_before, sent_at AS sent_after
FROM label_topic WINDOW log AS (PARTITION BY topic_partition ORDER BY topic_offset)
QUALIFY missing_count > 0
"""


def topic_positions(
    spark: SparkSession, sf_dir: str, snapshot_date: date = COPY_DATE
) -> DataFrame:
    """Store the label topic's resume offsets after the full snapshot, and the remaining backlog."""
    messages_df = label_topic(spark, sf_dir).read()
    return store_positions(
        Lake.temporary(spark), LABELS.qualified_name, messages_df, snapshot_date
    )


TOPIC_POSITIONS_SQL = """
WITH bounds AS (
    SELECT topic_partition, min(topic_offset) AS earliest_offset,
           max(topic_offset) + 1 AS end_offset,
           coalesce(min(topic_offset) FILTER (sent_at >= '2024-05-01'), end_offset) AS resume_offset
    FROM label_topic GROUP BY topic_partition
)
SELECT bounds.*, count(*) FILTER (topic_offset >= resume_offset) AS backlog,
       topic_partition || ':' || resume_offset AS position_text
FROM bounds JOIN label_topic USING (topic_partition) GROUP BY ALL
"""
