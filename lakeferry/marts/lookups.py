"""Shop and code-name lookups for enriching orders."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.text import normalize_name
from lakeferry.marts.labels import COMPANY_ID, TEST_SHOPS
from lakeferry.operators.joins import fits_in_broadcast, lookup_join

# Maps each output name column to its (code column, code kind).
NAME_SOURCES = {
    "platform_name": ("platform_id", "platform"),
    "order_status_name": ("stateid", "state"),
    "country_name": ("countryid", "country"),
    "pay_type_name": ("paymenttype", "payment_type"),
    "post_type_name": ("posttype", "post_type"),
    "processcenter_name": ("processcenterid", "process_center"),
    "product_manager_name": ("productmanagerid", "user"),
    "sales_user_name": ("salesuserid", "user"),
    "product_specialer_name": ("productspecialerid", "user"),
}


def company_shops(shops: DataFrame) -> DataFrame:
    """Return the ``shop_key``, ``shop_id`` and ``platform_id`` of the company's shops."""
    return shops.filter(F.col("companyid") == COMPANY_ID).select(
        normalize_name("shop_name").alias("shop_key"),
        "shop_id",
        F.col("category").alias("platform_id"),
    )


def reported_shops(shops: DataFrame) -> DataFrame:
    """Return the company's shops, excluding test shops."""
    return company_shops(shops.filter(~F.col("shop_name").isin(*TEST_SHOPS)))


def join_by_shop_name(orders: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join orders to a lookup keyed by ``shop_key``, ignoring case and padding in the shop name."""
    keyed_df = orders.withColumn("shop_key", normalize_name("detailshop"))
    return lookup_join(keyed_df, lookup_df, ["shop_key"], how).drop("shop_key")


def with_shops(orders: DataFrame, shops: DataFrame) -> DataFrame:
    """Join each order to every reported shop with a matching name, dropping unmatched orders."""
    return join_by_shop_name(orders, reported_shops(shops), "inner")


def with_one_shop(orders: DataFrame, shops: DataFrame) -> DataFrame:
    """Left join orders to company shops by name, keeping the match with the lowest ``shop_id``."""
    shop = F.struct(
        "shop_id", F.isnull("platform_id").alias("lacks_platform"), "platform_id"
    )
    min_shop_df = (
        company_shops(shops)
        .dropna(subset="shop_id")
        .groupBy("shop_key")
        .agg(F.min(shop))
    )
    lookup_df = min_shop_df.toDF("shop_key", "shop").select(
        "shop_key", "shop.shop_id", "shop.platform_id"
    )
    return join_by_shop_name(orders, lookup_df, "left")


def with_names(
    df: DataFrame, code_names: DataFrame, name_cols: Iterable[str]
) -> DataFrame:
    """Look up and add each of ``name_cols`` (see ``NAME_SOURCES``); unknown codes yield null."""
    can_broadcast = fits_in_broadcast(code_names)
    for name_col in name_cols:
        code_col, kind = NAME_SOURCES[name_col]
        lookup_df = code_names.filter(F.col("kind") == kind).select(
            "code_id", "code_name"
        )
        df = lookup_join(
            df, lookup_df.toDF(code_col, name_col), [code_col], small=can_broadcast
        )
    return df
