"""Audits for order mart joins that would silently drop rows, produce nulls or fan out."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import map_code, fill_null
from lakeferry.marts.lookups import NAME_SOURCES, join_by_shop_name, reported_shops
from lakeferry.marts.orders import live_orders
from lakeferry.marts.rates import closing_dollar_rates
from lakeferry.operators.joins import fits_in_broadcast, lookup_join
from lakeferry.operators.reconcile import require_unique_keys
from lakeferry.operators.report import build_aggregate_report


def lookup_coverage(orders: DataFrame, code_names: DataFrame) -> DataFrame:
    """Count the null, matched and orphan rows for each code column of the live orders.

    Rows are aggregated by code first, so only distinct codes are joined to the lookup table.
    """
    kind_by_column = {
        code_col: kind
        for code_col, kind in NAME_SOURCES.values()
        if code_col in orders.columns
    }
    code_counts_df = (
        live_orders(orders)
        .unpivot([], list(kind_by_column), "column_name", "code_id")
        .groupBy("column_name", "code_id")
        .agg(F.count("*").alias("uses"))
        .withColumn("kind", map_code("column_name", kind_by_column, None))
    )
    known_codes_df = code_names.select("kind", "code_id", F.lit(True).alias("known"))
    is_null = F.isnull("code_id")
    is_known = F.isnotnull("known")

    def count_rows(condition: Column) -> Column:
        return fill_null(F.sum(F.when(condition, F.col("uses"))), 0)

    metrics = {}
    for code_col in kind_by_column:
        is_current_column = F.col("column_name") == code_col
        is_orphan = is_current_column & ~is_null & ~is_known
        metrics[code_col] = {
            "null_rows": count_rows(is_current_column & is_null),
            "matched_rows": count_rows(is_current_column & is_known),
            "orphan_rows": count_rows(is_orphan),
            "orphan_codes": F.count_if(is_orphan),
        }
    return build_aggregate_report(
        code_counts_df.join(known_codes_df, ["kind", "code_id"], "left"),
        "column_name",
        metrics,
    )


def join_fanout(
    orders: DataFrame, shops: DataFrame, exchange_rates: DataFrame
) -> DataFrame:
    """Return live orders that would not produce exactly one mart row, with match counts per join.

    The lookup tables are pre-aggregated by join key, so the audit itself does not fan out.
    """
    shop_counts_df = (
        reported_shops(shops)
        .groupBy("shop_key")
        .agg(F.count("*").alias("shop_matches"))
    )
    rate_counts_df = (
        closing_dollar_rates(exchange_rates)
        .groupBy("part_dt")
        .agg(F.count("*").alias("rate_matches"))
    )
    joined_df = join_by_shop_name(live_orders(orders), shop_counts_df, "left")
    joined_df = lookup_join(
        joined_df, rate_counts_df, ["part_dt"], small=fits_in_broadcast(exchange_rates)
    )
    return (
        joined_df.select("id", "detailshop", "shop_matches", "rate_matches")
        .fillna(0, ["shop_matches", "rate_matches"])
        .withColumn("mart_rows", F.expr("shop_matches * greatest(rate_matches, 1)"))
        .filter("mart_rows != 1")
    )


def require_unique_lookups(shops: DataFrame, exchange_rates: DataFrame) -> None:
    """Raise ``ValueError`` if duplicate shop names or daily dollar rates would cause join fan-out."""
    require_unique_keys(reported_shops(shops), ["shop_key"])
    require_unique_keys(closing_dollar_rates(exchange_rates), ["part_dt"])
