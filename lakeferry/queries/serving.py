"""Queries that serve the order table through the catalog across upserts and restores."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.columns import map_code
from lakeferry.lake.bookkeeping import COMMIT_COLUMN
from lakeferry.lake.maintenance import restore
from lakeferry.queries.retail import (
    JUNE_START,
    MID_MAY,
    ORDER_SUMMARY_COLUMNS,
    ORDERS,
    STREAMED_ORDERS,
    split_by_capture_time,
    load_order_table,
)
from lakeferry.queries.shared_sql import (
    LIVE_SQL,
    ORDER_RANK_SQL,
    ORDER_STATES_SQL,
    ORDER_SUMMARY_SQL,
)
from lakeferry.sources.parquet import read_table
from lakeferry.spec import TableType
from lakeferry.workspace import checkpoint_eagerly

_MONTHLY_METRICS_SQL = """
    SELECT lake_pt, count(*) AS row_count, max(modifytimestamp) AS max_version,
           count_if(NOT sysevent <=> 'DELETE') AS live_count,
           sum(totalprice) FILTER (WHERE NOT sysevent <=> 'DELETE') AS amount
    FROM IDENTIFIER(:name) GROUP BY lake_pt
"""

_BATCHED_SQL = f"""{ORDER_STATES_SQL}, batched AS (
    SELECT *, CASE WHEN primaryid IS NULL THEN 0 WHEN captured < '2024-05-16' THEN 1
                   WHEN captured < '2024-06-01' THEN 2 ELSE 3 END AS batch
    FROM versions
)"""


def _read_change_batches(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    return split_by_capture_time(
        read_table(spark, sf_dir, "order_changes"), MID_MAY, JUNE_START
    )


def serve_current_rows_by_name(
    spark: SparkSession,
    sf_dir: str,
    table_types: tuple[TableType, ...] = tuple(TableType),
) -> DataFrame:
    """Query monthly metrics through the catalog after the initial load and each of three upserts.

    Both table types return the same results, even though the merge-on-read table is not compacted.
    """
    result_dfs = []
    for table_type in table_types:
        spec = replace(
            ORDERS, name=f"order_{table_type.lower()}", table_type=table_type
        )
        table = load_order_table(spark, sf_dir, spec)
        for batch_no, batch_df in enumerate(
            [None, *_read_change_batches(spark, sf_dir)]
        ):
            if batch_df is not None:
                table.upsert(batch_df)
            table.sync_catalog()
            metrics_df = spark.sql(_MONTHLY_METRICS_SQL, {"name": spec.qualified_name})
            tag_columns = F.lit(str(table_type)).alias("table_type"), F.lit(
                batch_no
            ).alias("batch_no")
            result_dfs.append(checkpoint_eagerly(metrics_df.select(*tag_columns, "*")))
    return reduce(DataFrame.union, result_dfs)


SERVE_CURRENT_ROWS_BY_NAME_SQL = f"""
WITH {_BATCHED_SQL}, readings AS (
    SELECT * FROM (SELECT *, unnest(range(batch, 4)) AS batch_no FROM batched)
    QUALIFY row_number() OVER (PARTITION BY batch_no, id ORDER BY {ORDER_RANK_SQL}) = 1
)
SELECT unnest(['COPY_ON_WRITE', 'MERGE_ON_READ']) AS table_type, batch_no, lake_pt,
       count(*) AS row_count, max(modifytimestamp) AS max_version,
       count(*) FILTER ({LIVE_SQL}) AS live_count, sum(totalprice) FILTER ({LIVE_SQL}) AS amount
FROM readings GROUP BY batch_no, lake_pt
"""


def roll_back_bad_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert two batches, roll back the second, then upsert the third.

    ``batch_no`` identifies the batch that wrote each row. The table is registered as a view,
    so the restore is atomic for catalog readers.
    """
    table = load_order_table(
        spark, sf_dir, replace(STREAMED_ORDERS, name="order_restored")
    )
    first_batch_df, bad_batch_df, third_batch_df = _read_change_batches(spark, sf_dir)
    load_commit = table.storage.commit()
    last_good_commit = table.upsert(first_batch_df)
    table.upsert(bad_batch_df)
    table.sync_catalog()

    restore(table, last_good_commit.number)
    table.sync_catalog()
    table.upsert(third_batch_df)
    table.sync_catalog()
    batch_no = map_code(
        COMMIT_COLUMN, {last_good_commit.number: 1, load_commit.number: 0}, 3
    )
    return table.read(bookkeeping=True).select(
        *ORDER_SUMMARY_COLUMNS, batch_no.alias("batch_no")
    )


ROLL_BACK_BAD_UPSERT_SQL = f"""
WITH {_BATCHED_SQL}
SELECT {ORDER_SUMMARY_SQL}, batch AS batch_no FROM batched WHERE batch != 2
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {ORDER_RANK_SQL}) = 1
"""
