"""Queries that reconcile labels across the snapshot, the lake and the source database."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.lake.layout import Lake
from lakeferry.lake.table import to_lake_rows
from lakeferry.operators import reconcile
from lakeferry.operators.latest import get_latest_per_key
from lakeferry.queries.retail import (
    CHECKED_VERSION_WINDOW,
    LABELS,
    VERSION_COLUMN,
    read_label_versions,
    source_labels,
)
from lakeferry.queries.shared_sql import (
    LABEL_FIELDS_SQL,
    LAKE_LABELS_SQL,
    SOURCE_LABELS_SQL,
)
from lakeferry.queries.streams import load_and_stream_labels
from lakeferry.sources.parquet import read_table


def _get_lake_key_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each label's latest version after applying the topic's changes to the snapshot."""
    return (
        read_label_versions(spark, sf_dir)
        .groupBy("labelid")
        .agg(F.max(VERSION_COLUMN).alias(VERSION_COLUMN))
    )


def duplicate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate label keys in the snapshot."""
    return reconcile.repeated_keys(
        read_table(spark, sf_dir, "label_copy"), LABELS.key, VERSION_COLUMN
    )


DUPLICATE_KEYS_SQL = """
SELECT labelid, count(*) AS row_count, count(DISTINCT modifytimestamp) AS version_count,
       min(modifytimestamp) AS min_version, max(modifytimestamp) AS max_version
FROM label_copy GROUP BY labelid HAVING count(*) > 1
"""


def reconcile_counts(
    spark: SparkSession,
    sf_dir: str,
    window: reconcile.VersionWindow = CHECKED_VERSION_WINDOW,
) -> DataFrame:
    """Compare snapshot and lake row counts with the source, overall and within a version window."""
    datasets = {
        "copy": read_table(spark, sf_dir, "label_copy"),
        "lake": _get_lake_key_versions(spark, sf_dir),
        "source": source_labels(spark, sf_dir),
    }
    return reconcile.compare_row_counts(datasets, "source", VERSION_COLUMN, window)


RECONCILE_COUNTS_SQL = f"""
WITH {LAKE_LABELS_SQL}, {SOURCE_LABELS_SQL}, sides(name, version) AS (
    SELECT 'copy', modifytimestamp FROM label_copy
    UNION ALL SELECT 'lake', modifytimestamp FROM lake_labels
    UNION ALL SELECT 'source', modifytimestamp FROM source_labels
), counts AS (
    SELECT side, count(name) AS row_count,
           count(*) FILTER (version BETWEEN 68392367968 AND 68457603576) AS window_count
    FROM (VALUES ('copy'), ('lake'), ('source')) listed(side) LEFT JOIN sides ON name = side
    GROUP BY side
)
SELECT *, row_count - (SELECT row_count FROM counts WHERE side = 'source') AS row_delta,
       window_count - (SELECT window_count FROM counts WHERE side = 'source') AS window_delta
FROM counts
"""


def reconcile_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find labels that are missing from either the lake or the source, or whose versions differ."""
    lake_df = _get_lake_key_versions(spark, sf_dir)
    source_df = source_labels(spark, sf_dir)
    return reconcile.find_key_mismatches(lake_df, source_df, LABELS.key, VERSION_COLUMN)


_COMPARED_KEYS_SQL = f"""
WITH {LAKE_LABELS_SQL}, {SOURCE_LABELS_SQL}
SELECT coalesce(l.labelid, s.labelid) AS labelid,
       CASE WHEN s.labelid IS NULL THEN 'only_lake' WHEN l.labelid IS NULL THEN 'only_source'
            WHEN l.modifytimestamp > s.modifytimestamp THEN 'lake_ahead'
            WHEN l.modifytimestamp = s.modifytimestamp THEN 'same'
            ELSE 'lake_behind' END AS finding,
       l.modifytimestamp AS lake_version, s.modifytimestamp AS source_version
FROM lake_labels l FULL JOIN source_labels s ON l.labelid = s.labelid
"""

RECONCILE_KEYS_SQL = f"SELECT * FROM ({_COMPARED_KEYS_SQL}) WHERE finding != 'same'"


def narrow_mismatched_key_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find successively smaller key ranges where lake and source differ, for targeted reloads."""
    lake_df = _get_lake_key_versions(spark, sf_dir)
    source_df = source_labels(spark, sf_dir)
    return reconcile.find_mismatched_ranges(
        lake_df, source_df, "labelid", VERSION_COLUMN
    )


NARROW_MISMATCHED_KEY_RANGES_SQL = f"""
SELECT range_width, labelid - (labelid & (range_width - 1)) AS range_start,
       count(*) FILTER (finding != 'only_source') AS lake_keys,
       count(*) FILTER (finding != 'only_lake') AS source_keys
FROM (
    SELECT *, CAST(unnest([65536, 4096, 256, 16]) AS BIGINT) AS range_width
    FROM ({_COMPARED_KEYS_SQL})
) GROUP BY ALL HAVING bool_or(finding != 'same')
"""


def reconcile_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count value mismatches per column between the label snapshot and the source."""
    snapshot_df = read_table(spark, sf_dir, "label_copy")
    source_df = source_labels(spark, sf_dir)
    return reconcile.compare_columns(snapshot_df, source_df, "labelid", VERSION_COLUMN)


_EXCLUDED_COLUMNS = {
    "labelid",
    VERSION_COLUMN,
    "hrowkey",
    "record_timemillis",
    "sysevent",
    "lake_pt",
}

RECONCILE_COLUMNS_SQL = f"WITH {SOURCE_LABELS_SQL}" + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS compared,
           count(s.{name}) FILTER (c.{name} IS NULL) AS null_in_copy,
           count(c.{name}) FILTER (s.{name} IS NULL) AS null_in_source,
           count(*) FILTER (c.{name} != s.{name}) AS different,
           min(labelid) FILTER (c.{name} IS DISTINCT FROM s.{name}) AS first_labelid
    FROM (SELECT DISTINCT * FROM label_copy) c JOIN source_labels s USING (labelid, modifytimestamp)
    """ for name in LABEL_FIELDS_SQL if name not in _EXCLUDED_COLUMNS)


def compare_stored_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest labels and their topic with timestamps as strings, and measure drift from the source.

    Messages sent with a different time zone or time unit show up as drift.
    """
    spec = replace(LABELS, name="label_times", times_as_text=True)
    lake_df = load_and_stream_labels(Lake.temporary(spark), sf_dir, spec).read()
    source_df = read_table(spark, sf_dir, "label_source")
    return reconcile.compare_timestamps(lake_df, source_df, LABELS.key, "adddatetime")


COMPARE_STORED_TIMES_SQL = f"""
WITH {LAKE_LABELS_SQL}
SELECT labelid, CAST(c.adddatetime AS VARCHAR) AS adddatetime,
       CAST(epoch(date_trunc('second', c.adddatetime)) AS BIGINT) AS lake_seconds,
       CAST(epoch(date_trunc('second', s.adddatetime)) AS BIGINT) AS source_seconds,
       lake_seconds - source_seconds AS drift_seconds
FROM lake_labels c JOIN label_source s USING (labelid)
"""


def reconcile_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the snapshot with the source by month to find partitions that need reloading."""
    return reconcile.compare_partitions(
        to_lake_rows(read_table(spark, sf_dir, "label_copy"), LABELS),
        to_lake_rows(read_table(spark, sf_dir, "label_source"), LABELS),
        LABELS.partition,
        identity=["labelid", VERSION_COLUMN],
        amount="marketprice",
    ).withColumnsRenamed({"copy_amount": "copy_price", "source_amount": "source_price"})


RECONCILE_PARTITIONS_SQL = f"""
WITH {SOURCE_LABELS_SQL}, sides AS (
    SELECT *, strftime(adddatetime, '%Y-%m') AS lake_pt, (labelid, modifytimestamp) AS pair,
           count(DISTINCT copied) OVER (PARTITION BY lake_pt, pair) = 1 AS alone
    FROM (SELECT *, true AS copied FROM label_copy
          UNION ALL BY NAME SELECT *, false AS copied FROM source_labels)
)
SELECT lake_pt, count(*) FILTER (copied) AS copy_rows, count(*) FILTER (NOT copied) AS source_rows,
       sum(marketprice) FILTER (copied) AS copy_price,
       sum(marketprice) FILTER (NOT copied) AS source_price,
       count(DISTINCT pair) FILTER (alone AND copied) AS only_copy,
       count(DISTINCT pair) FILTER (alone AND NOT copied) AS only_source,
       only_copy + only_source = 0 AND copy_rows = source_rows AS in_step
FROM sides GROUP BY lake_pt
"""


def diff_full_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Diff the snapshot against the source to produce change records, including hard deletes."""
    snapshot_df = get_latest_per_key(
        read_table(spark, sf_dir, "label_copy"), LABELS.key, [VERSION_COLUMN]
    )
    return reconcile.diff_snapshots(
        snapshot_df, source_labels(spark, sf_dir), LABELS.key
    )


DIFF_FULL_COPIES_SQL = f"""
WITH {SOURCE_LABELS_SQL}, copied AS (
    SELECT * EXCLUDE (hrowkey, record_timemillis, sysevent) FROM label_copy
    QUALIFY row_number() OVER (PARTITION BY labelid ORDER BY modifytimestamp DESC) = 1
)
SELECT *, if(labelid IN (SELECT labelid FROM copied), 'UPDATE', 'INSERT') AS sysevent
FROM (SELECT * FROM source_labels EXCEPT SELECT * FROM copied)
UNION ALL SELECT *, 'DELETE' FROM copied ANTI JOIN source_labels USING (labelid)
"""
