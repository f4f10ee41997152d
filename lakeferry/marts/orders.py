"""The order mart and related order reports."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import get_column_type
from lakeferry.functions.envelope import is_live
from lakeferry.functions.text import normalize_name
from lakeferry.functions.times import day_of
from lakeferry.marts.lookups import NAME_SOURCES, with_names, with_shops
from lakeferry.marts.managers import with_main_manager
from lakeferry.marts.order_columns import (
    MART_COLUMNS,
    amount,
    customer_id,
    mart_columns,
)
from lakeferry.marts.rates import (
    closing_dollar_rates,
    convert_to_yuan,
    with_last_dollar_rate,
)
from lakeferry.operators.joins import fits_in_broadcast, lookup_join

HORIZON_DAYS = 250


def live_orders(orders: DataFrame) -> DataFrame:
    """Filter out deleted orders and add the import date as ``part_dt``."""
    return orders.filter(is_live()).withColumn("part_dt", day_of("importdatetime"))


def recent_orders(
    orders: DataFrame,
    run_date: date,
    horizon_days: int = HORIZON_DAYS,
    import_month: str | None = None,
) -> DataFrame:
    """Return live orders imported on or after ``run_date`` minus ``horizon_days``.

    The cutoff is cast to the column's type (timestamp or string) for Parquet predicate pushdown.
    If ``import_month`` names a partition column derived from the import time, older partitions
    are pruned.
    """
    start_date = run_date - timedelta(days=horizon_days)
    if import_month:
        orders = orders.filter(F.col(import_month) >= f"{start_date:%Y-%m}")
    cutoff = F.lit(start_date.isoformat()).cast(
        get_column_type(orders, "importdatetime")
    )
    return live_orders(orders.filter(F.col("importdatetime") >= cutoff))


def order_mart(
    orders: DataFrame,
    shops: DataFrame,
    code_names: DataFrame,
    exchange_rates: DataFrame,
    order_lines: DataFrame | None = None,
    products: DataFrame | None = None,
    columns: Sequence[str] = MART_COLUMNS,
) -> DataFrame:
    """Build the order mart, with one row per order, matching shop and closing USD rate.

    ``orders`` must already have ``part_dt``. ``order_lines`` and ``products`` are needed only for
    the two ``order_manager`` columns.
    """
    enriched_df = with_shops(orders, shops)
    if order_lines is not None and products is not None:
        enriched_df = with_main_manager(enriched_df, order_lines, products)
    usd_rates = closing_dollar_rates(exchange_rates)
    enriched_df = lookup_join(
        enriched_df, usd_rates, ["part_dt"], small=fits_in_broadcast(exchange_rates)
    )
    return with_names(enriched_df, code_names, NAME_SOURCES).select(
        mart_columns(*columns)
    )


def order_managers(
    orders: DataFrame,
    shops: DataFrame,
    code_names: DataFrame,
    order_lines: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Return each live order's platform, main product and manager, one row per matching shop."""
    enriched_df = with_main_manager(
        with_shops(live_orders(orders), shops), order_lines, products
    )
    orders_with_names = with_names(
        enriched_df, code_names, ["product_manager_name", "product_specialer_name"]
    )
    return orders_with_names.select(
        *mart_columns("order_id", "platform_id"),
        "product_id",
        *mart_columns("order_manager_id", "order_manager_name"),
    )


def converted_amounts(orders: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Convert each live order's amount to yuan at the latest USD rate as of its import date."""
    orders_with_rates = with_last_dollar_rate(
        live_orders(orders), F.col("part_dt"), exchange_rates
    )
    usd_amount = amount("totalprice")
    return orders_with_rates.select(
        "id",
        usd_amount.alias("pay_amount"),
        "rate_id",
        F.datediff("part_dt", "rate_day").alias("rate_age_days"),
        convert_to_yuan(usd_amount).alias("pay_amount_cn"),
    )


def shop_revenue(
    orders: DataFrame, run_date: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Aggregate live orders, distinct customers and revenue by day and shop within the horizon."""
    return (
        recent_orders(orders, run_date, horizon_days)
        .groupBy("part_dt", normalize_name("detailshop").alias("shop_key"))
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct(customer_id()).alias("customer_count"),
            F.sum("totalprice").alias("revenue"),
        )
    )


def state_summary(orders: DataFrame) -> DataFrame:
    """Count live orders and sum their amounts by day and order state."""
    return (
        live_orders(orders)
        .groupBy("part_dt", "stateid")
        .agg(F.count("*").alias("order_count"), F.sum("totalprice").alias("amount"))
    )


def import_date_counts(orders: DataFrame) -> DataFrame:
    """Count total and live rows by import date."""
    return orders.groupBy("importdate").agg(
        F.count("*").alias("row_count"), F.count_if(is_live()).alias("live_count")
    )


def country_sales(orders: DataFrame) -> DataFrame:
    """Return each country's row count and its original price totals for all and for live rows."""
    price = F.col("originaltotalprice")
    return orders.groupBy("country").agg(
        F.count("*").alias("row_count"),
        F.sum(price).alias("total_price"),
        F.sum(F.when(is_live(), price)).alias("live_price"),
    )
