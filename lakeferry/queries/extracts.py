"""Paginated incremental extraction from the retail source tables."""

from pyspark.sql import DataFrame, SparkSession

from lakeferry.functions.times import epoch_millis
from lakeferry.lake.layout import Lake
from lakeferry.operators.paging import page_bounds
from lakeferry.operators.profile import compute_high_water_mark
from lakeferry.operators.wire import decode_and_validate
from lakeferry.plans.extract import (
    PAGE_SIZE,
    TEST_PAGE_SIZE,
    to_change_records,
    extract_changes,
    read_published_pages,
    trial_page,
)
from lakeferry.queries.retail import LABELS, ORDER_LOG, VERSION_COLUMN
from lakeferry.queries.shared_sql import SOURCE_LABELS_SQL
from lakeferry.sources.parquet import read_table

# Offset (primaryid) up to which the order log has already been extracted.
ORDER_LOG_OFFSET = 1569577


def extract_changes_to_topic(
    spark: SparkSession, sf_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Publish labels changed since the full snapshot and return the decoded messages by page."""
    lake = Lake.temporary(spark)
    source_df = read_table(spark, sf_dir, "label_source")
    high_water_mark = compute_high_water_mark(
        read_table(spark, sf_dir, "label_copy"), VERSION_COLUMN
    )
    lake.marks.store({LABELS.qualified_name: high_water_mark})
    extract_changes(lake, LABELS, source_df, page_size)

    messages_df = read_published_pages(lake.topic(LABELS.qualified_name))
    records_df = decode_and_validate(
        messages_df, to_change_records(source_df, LABELS).schema, LABELS.key
    )
    return records_df.select("page_no", "record.*").withColumns(
        {
            time_column: epoch_millis(time_column)
            for time_column in ("adddatetime", "deletedtime")
        }
    )


EXTRACT_CHANGES_TO_TOPIC_SQL = f"""
WITH {SOURCE_LABELS_SQL}
SELECT (row_number() OVER (ORDER BY modifytimestamp) - 1) // {PAGE_SIZE} + 1 AS page_no,
       strftime(adddatetime, '%Y-%m') AS lake_pt,
       * REPLACE (epoch_ms(date_trunc('millisecond', adddatetime)) AS adddatetime,
                  epoch_ms(date_trunc('millisecond', deletedtime)) AS deletedtime),
       '0' AS hrowkey, CAST(0 AS BIGINT) AS record_timemillis, '0' AS sysevent
FROM source_labels WHERE modifytimestamp > ALL (SELECT modifytimestamp FROM label_copy)
"""


def extract_test_page(
    spark: SparkSession,
    sf_dir: str,
    offset: int = ORDER_LOG_OFFSET,
    page_size: int = TEST_PAGE_SIZE,
) -> DataFrame:
    """Return the next order log page as the extractor would publish it, to test a new feed."""
    return trial_page(
        read_table(spark, sf_dir, "order_changes"), ORDER_LOG, offset, page_size
    )


EXTRACT_TEST_PAGE_SQL = f"""
SELECT DISTINCT strftime(updatetime, '%Y-%m') AS lake_pt,
       * REPLACE ('0' AS hrowkey, CAST(0 AS BIGINT) AS record_timemillis, '0' AS sysevent)
FROM order_changes WHERE primaryid > {ORDER_LOG_OFFSET} ORDER BY primaryid LIMIT {TEST_PAGE_SIZE}
"""


def extract_page_bounds(
    spark: SparkSession,
    sf_dir: str,
    offset: int = ORDER_LOG_OFFSET,
    page_size: int = TEST_PAGE_SIZE,
) -> DataFrame:
    """Return each remaining order log page's cursor range, for independent fetches or retries."""
    changes_df = read_table(spark, sf_dir, "order_changes")
    return page_bounds(changes_df, "primaryid", "updatetime", offset, page_size)


EXTRACT_PAGE_BOUNDS_SQL = f"""
WITH paged AS (
    SELECT *, (row_number() OVER (ORDER BY primaryid) - 1) // {TEST_PAGE_SIZE} + 1 AS page_no
    FROM (SELECT DISTINCT primaryid, updatetime FROM order_changes)
    WHERE primaryid > {ORDER_LOG_OFFSET}
)
SELECT page_no, lag(max(primaryid), 1, {ORDER_LOG_OFFSET}) OVER (ORDER BY page_no) AS after_offset,
       min(primaryid) AS first_offset, max(primaryid) AS last_offset, count(*) AS row_count,
       min(updatetime) AS first_time, max(updatetime) AS last_time
FROM paged GROUP BY page_no
"""
