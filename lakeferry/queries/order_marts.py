"""Queries for the order mart, its intermediate steps and audits, and related order reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.lake.layout import Lake
from lakeferry.marts import audits, orders
from lakeferry.marts.lookups import NAME_SOURCES, with_shops
from lakeferry.marts.managers import top_lines
from lakeferry.marts.order_columns import LOAD_TIME, MART_COLUMNS, mart_columns
from lakeferry.marts.rates import closing_quotes
from lakeferry.operators.latest import get_latest_per_key
from lakeferry.queries.mart_column_sql import MART_COLUMN_SQL, build_select_list_sql
from lakeferry.queries.retail import (
    COPY_DATE,
    ORDER_RANK_COLUMNS,
    ORDERS,
    RUN_DATE,
    copied_orders,
    current_orders,
    load_order_table,
)
from lakeferry.queries.shared_sql import LIVE_SQL, ORDER_STATES_SQL
from lakeferry.sources.parquet import read_table

_CORE_COLUMNS = (
    "order_id",
    "platform_id",
    "shop_id",
    "shop_name",
    "pay_amount",
    "pay_amount_cn",
    "platform_name",
    "pay_type_name",
    "post_type_name",
    "order_status_name",
    "country_name",
    "processcenter_name",
    "product_manager_name",
    "sales_user_name",
    "product_specialer_name",
    "part_dt",
)

_DECODED_COLUMNS = (
    "order_id",
    "setting_code",
    "setting_name",
    "delivery_warehouse",
    "channel_track_status",
    "order_source_type_id",
    "order_source_type",
    "is_fba",
)

_DEFAULTED_COLUMNS = (
    "order_id",
    "customer_id",
    "pay_amount",
    "freight",
    "weight2",
    "volume_weight",
    "jiaoji_time",
    "sort_time",
    "receive_time",
    "site",
    "order_type",
    "pay_transaction_id",
    "post_type_id",
    "sales_user_id",
    "product_specialer_id",
    "is_repeat_sent",
    "profit_report",
    "is_delivery",
    "is_parent",
    "is_split",
    "is_replenishment",
    "is_pp_audit",
    "is_original",
)


def latest_rate_per_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest exchange rate for each currency name and day."""
    return closing_quotes(read_table(spark, sf_dir, "exchange_rates"))


LATEST_RATE_PER_DAY_SQL = """
SELECT rate_name, CAST(updatetime AS DATE) AS rate_day, rate_id, rate_code, ratecn, updatetime,
       count(*) OVER (PARTITION BY rate_name, rate_day) AS quotes
FROM exchange_rates WHERE updatetime IS NOT NULL
QUALIFY row_number()
        OVER (PARTITION BY rate_name, rate_day ORDER BY updatetime DESC, rate_id DESC) = 1
"""


def top_line_per_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each order's highest-amount line, which determines its main product."""
    return top_lines(read_table(spark, sf_dir, "order_lines"))


TOP_LINE_PER_ORDER_SQL = """
SELECT *, count(*) OVER (PARTITION BY order_id) AS line_count,
       CAST(sum(sale_amount) OVER (PARTITION BY order_id) AS DECIMAL(28, 4)) AS order_amount
FROM order_lines WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sale_amount DESC NULLS LAST, line_id) = 1
"""

_SHOP_MATCH_SQL = """companyid = 6 AND shop_name NOT IN ('1', '11')
    AND upper(trim(shop_name, ' ')) = upper(trim(detailshop, ' '))"""
_DOLLAR_RATES_SQL = f"(SELECT rate_day, ratecn FROM ({LATEST_RATE_PER_DAY_SQL}) WHERE rate_code = 'USD')"
_RATE_JOIN_SQL = (
    f"LEFT JOIN {_DOLLAR_RATES_SQL} ON rate_day = CAST(importdatetime AS DATE)"
)
_PRODUCT_JOIN_SQL = f"""
LEFT JOIN (
    SELECT order_id AS line_order, part_dt AS line_day, product_id AS main_product
    FROM ({TOP_LINE_PER_ORDER_SQL}) WHERE platform_id IN (1, 13, 18, 24, 40, 63, 65)
) ON line_order = id AND line_day = CAST(importdatetime AS DATE)
LEFT JOIN products ON products.product_id = main_product"""


def _read_tables(
    spark: SparkSession, sf_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, sf_dir, name) for name in table_names]


def build_order_mart(
    spark: SparkSession,
    sf_dir: str,
    run_date: date = COPY_DATE,
    horizon_days: int = orders.HORIZON_DAYS,
) -> DataFrame:
    """Build the core order mart from the snapshot's recent non-deleted orders.

    Orders are enriched with shops, exchange rates and code names, and partitioned by day.
    """
    mart_df = orders.order_mart(
        orders.recent_orders(
            read_table(spark, sf_dir, "order_headers"), run_date, horizon_days
        ),
        *_read_tables(spark, sf_dir, "shops", "code_names", "exchange_rates"),
        columns=[*_CORE_COLUMNS, LOAD_TIME],
    )
    mart = Lake.temporary(spark).mart("order_mart_core", "part_dt")
    mart.overwrite_partitions(mart_df)
    return mart.read().drop(LOAD_TIME)


BUILD_ORDER_MART_SQL = f"""
SELECT {build_select_list_sql(_CORE_COLUMNS)}
FROM order_headers JOIN shops ON {_SHOP_MATCH_SQL} {_RATE_JOIN_SQL}
WHERE importdatetime >= '2023-08-25' AND {LIVE_SQL}
"""


def build_order_mart_full_width(
    spark: SparkSession,
    sf_dir: str,
    run_date: date = RUN_DATE,
    horizon_days: int = orders.HORIZON_DAYS,
) -> DataFrame:
    """Upsert changes into the order table and build the mart with all columns.

    The load timestamp is written to the mart but dropped from the returned DataFrame.
    """
    table = load_order_table(spark, sf_dir)
    table.upsert(read_table(spark, sf_dir, "order_changes"))
    mart_df = orders.order_mart(
        orders.recent_orders(
            table.read(), run_date, horizon_days, import_month=ORDERS.partition
        ),
        *_read_tables(
            spark,
            sf_dir,
            "shops",
            "code_names",
            "exchange_rates",
            "order_lines",
            "products",
        ),
    )
    mart = Lake.temporary(spark).mart("order_mart", "part_dt")
    mart.overwrite_partitions(mart_df)
    return mart.read().drop(LOAD_TIME)


BUILD_ORDER_MART_FULL_WIDTH_SQL = f"""
WITH {ORDER_STATES_SQL}
SELECT {build_select_list_sql([name for name in MART_COLUMNS if name != LOAD_TIME])}
FROM current_orders JOIN shops ON {_SHOP_MATCH_SQL} {_RATE_JOIN_SQL} {_PRODUCT_JOIN_SQL}
WHERE importdatetime >= '2023-10-25' AND {LIVE_SQL}
"""


def rerun_order_mart_after_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a rolling mart from the snapshot, upsert changes, and refresh it two months later.

    Daily partitions that the second run does not overwrite keep their rows from the first run.
    """
    lake = Lake.temporary(spark)
    table = lake.table(ORDERS)
    mart = lake.mart("order_mart_rolling", "part_dt")
    shops_df = read_table(spark, sf_dir, "shops")

    def refresh_mart(orders_df: DataFrame, run_date: date) -> None:
        mart_df = with_shops(
            orders.recent_orders(orders_df, run_date), shops_df
        ).select(
            *mart_columns("order_id", "shop_id", "platform_id"),
            "stateid",
            "totalprice",
            F.lit(run_date).alias("run_date"),
            "part_dt",
        )
        mart.overwrite_partitions(mart_df)

    table.load(read_table(spark, sf_dir, "order_headers"))
    refresh_mart(table.read(), COPY_DATE)
    table.upsert(read_table(spark, sf_dir, "order_changes"))
    # Deduplicate: orders not replaced by the upsert still have their bulk-load duplicates.
    refresh_mart(
        get_latest_per_key(table.read(), ORDERS.key, ORDER_RANK_COLUMNS), RUN_DATE
    )
    return mart.read()


RERUN_ORDER_MART_AFTER_UPSERT_SQL = f"""
WITH {ORDER_STATES_SQL}, runs AS (
    SELECT *, DATE '2024-05-01' AS run_date FROM order_headers
    UNION ALL BY NAME SELECT *, DATE '2024-07-01' AS run_date FROM current_orders
)
SELECT id AS order_id, coalesce(shop_id, 0) AS shop_id, category AS platform_id, stateid,
       totalprice, run_date, CAST(importdatetime AS DATE) AS part_dt
FROM runs JOIN shops ON {_SHOP_MATCH_SQL} WHERE part_dt >= run_date - 250 AND {LIVE_SQL}
QUALIFY run_date = max(run_date) OVER (PARTITION BY part_dt)
"""


def route_order_managers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign a manager to each non-deleted order based on its platform and main product."""
    table_names = ["order_headers", "shops", "code_names", "order_lines", "products"]
    return orders.order_managers(*_read_tables(spark, sf_dir, *table_names))


ROUTE_ORDER_MANAGERS_SQL = f"""
SELECT {build_select_list_sql(["order_id", "platform_id", "product_id"])},
       {build_select_list_sql(["order_manager_id", "order_manager_name"])}
FROM order_headers JOIN shops ON {_SHOP_MATCH_SQL} {_PRODUCT_JOIN_SQL} WHERE {LIVE_SQL}
"""


def decode_order_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each order's codes to the mart's display labels."""
    return read_table(spark, sf_dir, "order_headers").select(
        mart_columns(*_DECODED_COLUMNS)
    )


DECODE_ORDER_CODES_SQL = (
    f"SELECT {build_select_list_sql(_DECODED_COLUMNS)} FROM order_headers"
)


def fill_order_defaults(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the mart's casts and defaults to order amounts, timestamps, customer IDs and flags."""
    return read_table(spark, sf_dir, "order_headers").select(
        mart_columns(*_DEFAULTED_COLUMNS)
    )


FILL_ORDER_DEFAULTS_SQL = (
    f"SELECT {build_select_list_sql(_DEFAULTED_COLUMNS)} FROM order_headers"
)


def convert_orders_as_of_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert order amounts to CNY at the as-of USD rate, forward-filling days without a quote."""
    rates_df = read_table(spark, sf_dir, "exchange_rates")
    return orders.converted_amounts(copied_orders(spark, sf_dir), rates_df)


CONVERT_ORDERS_AS_OF_RATE_SQL = f"""
WITH {ORDER_STATES_SQL}, quotes AS (
    SELECT rate_id, ratecn, CAST(updatetime AS DATE) AS rate_day FROM exchange_rates
    WHERE rate_code = 'USD' AND ratecn > 0 AND updatetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rate_day ORDER BY updatetime DESC, rate_id DESC) = 1
)
SELECT id, TRY_CAST(totalprice AS DECIMAL(18, 4)) AS pay_amount, rate_id,
       CAST(CAST(importdatetime AS DATE) - rate_day AS INTEGER) AS rate_age_days,
       pay_amount / ratecn AS pay_amount_cn
FROM copied_orders ASOF LEFT JOIN quotes ON CAST(importdatetime AS DATE) >= rate_day
WHERE {LIVE_SQL}
"""


def audit_mart_lookups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count non-deleted orders with null, matched and unmatched codes for each mart lookup."""
    return audits.lookup_coverage(
        *_read_tables(spark, sf_dir, "order_headers", "code_names")
    )


AUDIT_MART_LOOKUPS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{code_column}' AS column_name, count(*) - count({code_column}) AS null_rows,
           count(code_id) AS matched_rows, count({code_column}) - count(code_id) AS orphan_rows,
           count(DISTINCT {code_column}) - count(DISTINCT code_id) AS orphan_codes
    FROM order_headers LEFT JOIN code_names ON kind = '{kind}' AND code_id = {code_column}
    WHERE {LIVE_SQL}"""
    for code_column, kind in NAME_SOURCES.values()
    if kind != "platform"
)


def audit_mart_fanout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find orders that the mart's shop and exchange rate joins would drop or duplicate."""
    lookup_dfs = _read_tables(spark, sf_dir, "shops", "exchange_rates")
    return audits.join_fanout(copied_orders(spark, sf_dir), *lookup_dfs)


AUDIT_MART_FANOUT_SQL = f"""
WITH {ORDER_STATES_SQL}, matches AS (
    SELECT id, detailshop, (SELECT count(*) FROM shops WHERE {_SHOP_MATCH_SQL}) AS shop_matches,
           (SELECT count(*) FROM {_DOLLAR_RATES_SQL}
            WHERE rate_day = CAST(importdatetime AS DATE)) AS rate_matches
    FROM copied_orders WHERE {LIVE_SQL}
)
SELECT *, shop_matches * greatest(rate_matches, 1) AS mart_rows FROM matches WHERE mart_rows != 1
"""


def daily_shop_revenue(
    spark: SparkSession,
    sf_dir: str,
    run_date: date = RUN_DATE,
    horizon_days: int = orders.HORIZON_DAYS,
) -> DataFrame:
    """Aggregate current non-deleted orders into daily order, customer and revenue totals by shop."""
    return orders.shop_revenue(current_orders(spark, sf_dir), run_date, horizon_days)


DAILY_SHOP_REVENUE_SQL = f"""
WITH {ORDER_STATES_SQL}
SELECT CAST(importdatetime AS DATE) AS part_dt, upper(trim(detailshop, ' ')) AS shop_key,
       count(*) AS order_count, count(DISTINCT {MART_COLUMN_SQL["customer_id"]}) AS customer_count,
       sum(totalprice) AS revenue
FROM current_orders WHERE importdatetime >= '2023-10-25' AND {LIVE_SQL} GROUP BY ALL
"""


def orders_per_import_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count current orders per import date, both in total and excluding deleted orders."""
    return orders.import_date_counts(current_orders(spark, sf_dir))


ORDERS_PER_IMPORT_DATE_SQL = f"""
WITH {ORDER_STATES_SQL}
SELECT importdate, count(*) AS row_count, count(*) FILTER ({LIVE_SQL}) AS live_count
FROM current_orders GROUP BY importdate
"""


def sales_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum original order prices by country over the snapshot, without deduplicating it."""
    return orders.country_sales(read_table(spark, sf_dir, "order_headers"))


SALES_BY_COUNTRY_SQL = f"""
SELECT country, count(*) AS row_count, sum(originaltotalprice) AS total_price,
       sum(originaltotalprice) FILTER ({LIVE_SQL}) AS live_price
FROM order_headers GROUP BY country
"""
