"""The refund mart and related reports, built by joining shipped orders to their refunds.

Both sides are deduplicated before the join, and the join key includes both order and product.
This avoids skew from best-selling products and heavily duplicated lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import map_code
from lakeferry.functions.times import utc_now
from lakeferry.marts.labels import NO, REFUND_REASONS, YES
from lakeferry.operators.joins import fits_in_broadcast, lookup_join
from lakeferry.operators.key_set import KeySet
from lakeferry.operators.profile import distinct_sketch
from lakeferry.workspace import checkpoint_eagerly

LINE_KEY = ["order_id", "product_id", "property_id"]

_MARKETPLACE_FEED = 1
_OWN_FEED = 2

# One bit per reason count column, so an order's refund reasons combine into a single bitmask.
_REASON_BITS = {
    name: 2 << i for i, name in enumerate([*REFUND_REASONS, "other_refund_qty"])
}
_NO_REASON_BIT = 1


def _is_in_shipper_feed() -> Column:
    """Check whether a row comes from its shipper's feed, since a line may appear in both feeds."""
    return F.col("is_selfsend") == map_code(
        "feed", {_MARKETPLACE_FEED: NO, _OWN_FEED: YES}, None
    )


def combine_feeds(shipments: DataFrame) -> DataFrame:
    """Return the deduplicated shipped lines from both feeds."""
    return shipments.filter(_is_in_shipper_feed()).drop("feed").distinct()


def with_order_id(shipments: DataFrame) -> DataFrame:
    """Add the refund join key ``order_id``: the store's ID, or the internal ID if that is empty."""
    return shipments.withColumn(
        "order_id",
        map_code("s_order_id", {"": F.col("i_order_id")}, F.col("s_order_id")),
    )


def select_shipments(shipments: DataFrame) -> DataFrame:
    """Select the FBA lines covered by the mart and add their ``order_id``."""
    return with_order_id(
        shipments.filter(_is_in_shipper_feed() & (F.col("is_fba") == YES))
    )


def filter_post_shipment_refunds(refunds: DataFrame) -> DataFrame:
    """Return the refunds for lines that had already shipped."""
    return refunds.filter(F.col("is_delivery") == YES)


def refund_mart(shipments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Count distinct shipped and refunded orders by period and product, with a reason breakdown.

    Pre-aggregating each order's reasons into a bitmask replaces ten distinct counts with plain
    counts. Each distinct count would otherwise duplicate every row.
    """
    order_id = F.col("order_id")
    reason = F.col("lable_sub")
    bits_by_label = {
        label: _REASON_BITS[name] for name, label in REFUND_REASONS.items()
    }
    reason_bit = map_code(reason, bits_by_label, _REASON_BITS["other_refund_qty"])
    refund_bit = F.when((order_id != "") & reason.isNotNull(), reason_bit).otherwise(
        _NO_REASON_BIT
    )
    refunded_lines = (
        filter_post_shipment_refunds(refunds)
        .groupBy(*LINE_KEY)
        .agg(F.bit_or(refund_bit).alias("reasons"))
    )

    group_cols = ["stat_date", "product_id", "product_code"]
    orders = (
        select_shipments(shipments)
        .select(*LINE_KEY, "stat_date", "product_code")
        .distinct()
        .join(refunded_lines, LINE_KEY, "left")
        .groupBy(*group_cols, "order_id")
        .agg(F.bit_or("reasons").alias("reasons"))
    )
    count_exprs = {
        "bl_send_sale_qty": F.count(order_id),
        "bl_send_refund_qty": F.count("reasons"),
        **{
            name: F.count_if(F.col("reasons").bitwiseAND(bit) != 0)
            for name, bit in _REASON_BITS.items()
        },
    }
    load_time = F.substring(utc_now().cast("string"), 1, 19).alias("ins_date")
    return (
        orders.groupBy(*group_cols)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .select("product_id", "product_code", *count_exprs, load_time, "stat_date")
    )


def refund_overview(shipments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Estimate the distinct orders, refunded orders and products per period.

    The grand total row has a null ``stat_date``. It merges the per-period HyperLogLog sketches, so
    the input is sketched only once.
    """
    refunded_lines = (
        filter_post_shipment_refunds(refunds)
        .select(*LINE_KEY, F.col("order_id").alias("refunded"))
        .distinct()
    )
    metric_cols = {
        "sale_orders": "order_id",
        "refund_orders": "refunded",
        "product_count": "product_id",
    }
    can_broadcast = fits_in_broadcast(filter_post_shipment_refunds(refunds))
    sketches = (
        lookup_join(
            select_shipments(shipments), refunded_lines, LINE_KEY, small=can_broadcast
        )
        .groupBy("stat_date")
        .agg(
            *(
                distinct_sketch(source_col).alias(name)
                for name, source_col in metric_cols.items()
            )
        )
    )
    grand_total = sketches.agg(
        *(F.hll_union_agg(name).alias(name) for name in metric_cols)
    )
    return sketches.unionByName(grand_total, allowMissingColumns=True).select(
        "stat_date", *(F.hll_sketch_estimate(name).alias(name) for name in metric_cols)
    )


def refund_rates(shipments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Compute each product's shipped and refunded order counts, refund rate and top reason."""
    shipped_lines = select_shipments(shipments).filter(
        "order_id != '' AND product_id IS NOT NULL"
    )
    shipped_lines = shipped_lines.select(*LINE_KEY).distinct()
    reasons = (
        filter_post_shipment_refunds(refunds).select(*LINE_KEY, "lable_sub").distinct()
    )
    reasons = reasons.join(shipped_lines, LINE_KEY, "semi")

    order_count = F.count_distinct("order_id")
    shipped_counts = shipped_lines.groupBy("product_id").agg(
        order_count.alias("shipped_count")
    )
    refunded_counts = reasons.groupBy("product_id").agg(
        order_count.alias("refunded_count")
    )
    reason_sort_key = F.struct((-F.col("orders")).alias("rarity"), "lable_sub")
    top_reasons = (
        reasons.dropna(subset="lable_sub")
        .groupBy("product_id", "lable_sub")
        .agg(order_count.alias("orders"))
        .groupBy("product_id")
        .agg(
            F.min_by("lable_sub", reason_sort_key).alias("top_reason"),
            F.max("orders").alias("top_reason_count"),
        )
    )
    return (
        shipped_counts.join(refunded_counts, "product_id", "left")
        .fillna(0, "refunded_count")
        .withColumn("refund_rate", F.col("refunded_count") / F.col("shipped_count"))
        .join(top_reasons, "product_id", "left")
        .fillna(0, "top_reason_count")
    )


def refunds_without_shipment(shipments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Find refunded lines with no matching shipment and report the first mismatched key column.

    ``cause`` is ``null_key``, ``no_order``, ``no_product`` or ``no_variant``.
    """
    shipped_lines = with_order_id(shipments).select(*LINE_KEY)
    refunded_lines = (
        filter_post_shipment_refunds(refunds)
        .groupBy(*LINE_KEY)
        .agg(F.count("*").alias("refund_rows"))
    )
    unmatched_df = checkpoint_eagerly(
        refunded_lines.join(shipped_lines.distinct(), LINE_KEY, "anti")
    )
    related_lines = KeySet.measure(unmatched_df.select("order_id").distinct()).matching(
        shipped_lines
    )
    related_lines = checkpoint_eagerly(
        related_lines.select("order_id", "product_id").distinct()
    )
    can_broadcast = fits_in_broadcast(related_lines)
    # Unlike the full line key, order_id can be skewed: all rows with an empty ID share one key.
    for flag_col, join_keys in {
        "has_order": ["order_id"],
        "has_product": related_lines.columns,
    }.items():
        lookup_df = (
            related_lines.select(*join_keys)
            .distinct()
            .withColumn(flag_col, F.lit(True))
        )
        unmatched_df = lookup_join(
            unmatched_df, lookup_df, join_keys, small=can_broadcast
        )
    cause = (
        F.when(
            F.expr("order_id IS NULL OR product_id IS NULL OR property_id IS NULL"),
            "null_key",
        )
        .when(F.isnull("has_order"), "no_order")
        .when(F.isnull("has_product"), "no_product")
        .otherwise("no_variant")
    )
    return unmatched_df.select(*LINE_KEY, "refund_rows", cause.alias("cause"))
