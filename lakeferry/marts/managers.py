"""Assign each order a manager based on its platform and main product."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import map_code, fill_null
from lakeferry.marts.labels import PRODUCT_MANAGED_PLATFORMS, SPECIALIST_PLATFORM
from lakeferry.operators.joins import fits_in_broadcast, lookup_join
from lakeferry.operators.key_set import KeySet
from lakeferry.operators.latest import get_latest_per_key, get_latest_with_aggregates
from lakeferry.workspace import checkpoint_eagerly


def _amount_ordering() -> list[Column]:
    """Return the ordering that ranks lines by amount, breaking ties by lowest line ID."""
    return [F.col("sale_amount"), F.bitwise_not("line_id")]


def top_lines(order_lines: DataFrame) -> DataFrame:
    """Return each order's highest-amount line, with ``line_count`` and ``order_amount``."""
    return get_latest_with_aggregates(
        order_lines.dropna(subset="order_id"),
        ["order_id"],
        _amount_ordering(),
        line_count=F.count("*"),
        order_amount=F.sum("sale_amount"),
    )


def with_main_product(
    orders: DataFrame,
    order_lines: DataFrame,
    products: DataFrame,
    extra_key_cols: Sequence[str] = (),
    **derived_cols: Column,
) -> DataFrame:
    """Add the ``product_id`` of each order's top line and the ``derived_cols`` for that product.

    The top line is used only if it matches the order's ``part_dt`` and is on a product-managed
    platform. Ranking is limited to the given orders but covers all their lines, since the top line
    may have a different date. Products are joined once, to the top lines and the order columns in
    ``extra_key_cols``, so the wide order rows are shuffled at most once.
    """
    join_keys = ["id", "part_dt", *extra_key_cols]
    order_keys = checkpoint_eagerly(orders.select(*join_keys).distinct())
    order_ids = KeySet.measure(order_keys.select(F.col("id").alias("order_id")))
    candidate_lines = order_ids.candidates(order_lines.dropna(subset="order_id"))
    top_lines_df = get_latest_per_key(candidate_lines, ["order_id"], _amount_ordering())
    eligible_lines = top_lines_df.filter(
        F.col("platform_id").isin(*PRODUCT_MANAGED_PLATFORMS)
    )
    main_lines = eligible_lines.select(
        F.col("order_id").alias("id"), "part_dt", "product_id"
    )
    main_lines = main_lines.join(order_keys, ["id", "part_dt"])

    products = products.drop("product_code")
    can_broadcast = fits_in_broadcast(products)
    main_lines = main_lines if can_broadcast else checkpoint_eagerly(main_lines)
    joined_df = lookup_join(main_lines, products, ["product_id"], small=can_broadcast)
    lookup_df = checkpoint_eagerly(
        joined_df.withColumns(derived_cols).select(
            *join_keys, "product_id", *derived_cols
        )
    )
    return lookup_join(orders, lookup_df, join_keys, nulls_match=True)


def with_main_manager(
    orders: DataFrame, order_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Add each order's main product and that product's manager on the order's platform."""
    manager_cols = {
        f"main_{attribute}": _platform_attribute(attribute)
        for attribute in ("id", "name")
    }
    return with_main_product(
        orders, order_lines, products, ["platform_id"], **manager_cols
    )


def _platform_attribute(attribute: str) -> Column:
    cols_by_platform = {
        platform: F.col(f"manager_{platform}_{attribute}")
        for platform in PRODUCT_MANAGED_PLATFORMS
    }
    return map_code("platform_id", cols_by_platform, None)


def _manager_attribute(attribute: str, specialist_col: str, default_col: str) -> Column:
    cols_by_platform = dict.fromkeys(
        PRODUCT_MANAGED_PLATFORMS, F.col(f"main_{attribute}")
    )
    cols_by_platform[SPECIALIST_PLATFORM] = F.col(specialist_col)
    return map_code("platform_id", cols_by_platform, F.col(default_col))


def manager_id() -> Column:
    """Return the order manager's ID, or 0 if none. Requires the shop and main product lookups."""
    return fill_null(
        _manager_attribute("id", "productspecialerid", "productmanagerid"), 0
    )


def manager_name() -> Column:
    """Return the order manager's name, empty if unknown. Also requires the user name lookups."""
    return fill_null(
        _manager_attribute("name", "product_specialer_name", "product_manager_name"), ""
    )
