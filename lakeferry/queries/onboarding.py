"""Jobs that sync multiple retail tables using row version, log offset and timestamp cursors."""

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.cursors import cursor_number, is_time_column
from lakeferry.functions.times import day_of, floor_divide
from lakeferry.lake.bookkeeping import COMMIT_COLUMN
from lakeferry.lake.layout import Lake
from lakeferry.lake.table import LOADED_AT, LakeTable
from lakeferry.plans.extract import get_current_cursor
from lakeferry.plans.many_tables import TableConfig, sync_table
from lakeferry.plans.onboard import onboard_tables
from lakeferry.queries.retail import (
    JUNE_START,
    LABELS,
    ORDER_LOG,
    ORDER_SUMMARY_COLUMNS,
    ORDERS,
)
from lakeferry.queries.shared_sql import (
    ORDER_STATES_SQL,
    ORDER_SUMMARY_SQL,
    SOURCE_LABELS_SQL,
)
from lakeferry.sources.parquet import read_table
from lakeferry.spec import DEFAULT_PARTITION, MergeRule, TableSpec, month_rule

_SALES_SPEC = TableSpec(
    "sales_order",
    "o_orderkey",
    "o_orderdate",
    DEFAULT_PARTITION,
    month_rule("o_orderdate"),
)
# Tables to onboard, each mapped to a descriptive column that helps identify its rows.
_ONBOARDING_TABLES = {
    TableConfig(LABELS, "label_copy", "label_source"): "title",
    TableConfig(
        replace(ORDER_LOG, rule=MergeRule.ORDERING_WINS), "log_copy", "log"
    ): "receivename",
    TableConfig(_SALES_SPEC, "sales_copy", "sales"): "o_orderpriority",
}
_SALES_COPY_DATE = date(1999, 1, 1)


def onboard_many_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Onboard three tables (load, schema, topic and upsert steps) and return their rows.

    ``sync_mark`` is the high-water mark for the table's next run. Times are epoch milliseconds.
    """
    log_df = read_table(spark, sf_dir, "order_changes")
    sales_df = read_table(spark, sf_dir, "orders")
    sources = {
        "label_copy": read_table(spark, sf_dir, "label_copy"),
        "label_source": read_table(spark, sf_dir, "label_source"),
        "log_copy": log_df.filter(day_of("updatetime") < JUNE_START),
        "log": log_df,
        "sales_copy": sales_df.filter(
            ~(day_of("o_orderdate") >= _SALES_COPY_DATE).eqNullSafe(True)
        ),
        "sales": sales_df,
    }
    lake = Lake.temporary(spark)

    def build_table_report(table: LakeTable, detail_column: str) -> DataFrame:
        spec = table.spec
        df = table.read(bookkeeping=True)
        cursor_divisor = 1000 if is_time_column(df, spec.ordering) else 1
        high_water_mark = F.lit(get_current_cursor(lake, spec).version).cast("bigint")
        load_commit_number = table.storage.commit().properties[LOADED_AT]
        return df.select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.key[0]).alias("record_key"),
            floor_divide(cursor_number(df, spec.ordering), cursor_divisor).alias(
                "version"
            ),
            F.col(detail_column).alias("detail"),
            spec.partition,
            (F.col(COMMIT_COLUMN) > load_commit_number).alias("extracted"),
            floor_divide(high_water_mark, cursor_divisor).alias("sync_mark"),
        )

    tables = onboard_tables(lake, _ONBOARDING_TABLES, sources.__getitem__)
    return reduce(
        DataFrame.union, map(build_table_report, tables, _ONBOARDING_TABLES.values())
    )


ONBOARD_MANY_TABLES_SQL = f"""
WITH {SOURCE_LABELS_SQL}, given AS (
    SELECT 'product_label' AS table_name, labelid AS record_key, modifytimestamp AS place,
           modifytimestamp AS version, title AS detail, adddatetime AS made, true AS loaded,
           false AS in_source
    FROM label_copy
    UNION ALL
    SELECT 'product_label', labelid, modifytimestamp, modifytimestamp, title, adddatetime,
           false, true
    FROM source_labels
    UNION ALL
    SELECT 'order_log', primaryid, primaryid, primaryid, receivename, updatetime,
           updatetime < '2024-06-01', true
    FROM order_changes
    UNION ALL
    SELECT 'sales_order', o_orderkey, epoch_us(o_orderdate),
           epoch_ms(date_trunc('millisecond', o_orderdate)), o_orderpriority, o_orderdate,
           coalesce(o_orderdate < '1999-01-01', true), true
    FROM orders
), marked AS (
    SELECT *, max(place) FILTER (loaded) OVER (PARTITION BY table_name) AS mark FROM given
), sent AS (
    SELECT DISTINCT * FROM marked WHERE in_source AND place IS NOT NULL
    AND (mark IS NULL OR place > mark OR place = mark AND table_name = 'sales_order')
)
SELECT table_name, record_key, version, detail, strftime(made, '%Y-%m') AS lake_pt, extracted,
       max(version) OVER (PARTITION BY table_name) AS sync_mark
FROM (
    SELECT *, true AS extracted FROM sent
    UNION ALL
    SELECT *, false FROM marked ANTI JOIN sent USING (table_name, record_key) WHERE loaded
)
"""


def sync_orders_by_update_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sync orders using only a timestamp cursor, first on the log through May, then the full log.

    Many source tables have no row version. ``run_no`` is the run that wrote each order's row.
    """
    lake = Lake.temporary(spark)
    log_df = read_table(spark, sf_dir, "order_changes")
    config = TableConfig(
        replace(ORDERS, name="order_by_time", ordering="updatetime"), None, "log"
    )
    for source_df in (log_df.filter(day_of("updatetime") < JUNE_START), log_df):
        table = sync_table(lake, config, {"log": source_df}.__getitem__)
    run_no = (F.col(COMMIT_COLUMN) + 1).alias("run_no")
    return table.read(bookkeeping=True).select(
        *ORDER_SUMMARY_COLUMNS, "updatetime", run_no
    )


SYNC_ORDERS_BY_UPDATE_TIME_SQL = f"""
WITH {ORDER_STATES_SQL}
SELECT {ORDER_SUMMARY_SQL}, updatetime, if(updatetime < '2024-06-01', 1, 2) AS run_no FROM changes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updatetime DESC, primaryid DESC) = 1
"""
