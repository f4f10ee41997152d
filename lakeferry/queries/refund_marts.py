"""Queries for the refund mart, related shipment and refund reports, and the refund risk model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.lake.layout import Lake
from lakeferry.marts import refunds
from lakeferry.models.refund_risk import RefundRiskModel, labelled_lines
from lakeferry.sources.parquet import read_table


def _read_inputs(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "shipped_orders"), read_table(
        spark, sf_dir, "refunds"
    )


_SHIPMENTS_SQL = """
shipped AS (
    SELECT *, if(s_order_id = '', i_order_id, s_order_id) AS order_id FROM shipped_orders
), delivered AS (
    SELECT order_id, product_id, property_id, lable_sub, order_id AS refunded_order
    FROM refunds WHERE is_delivery = '是'
), shipments AS (
    SELECT * FROM shipped LEFT JOIN delivered USING (order_id, product_id, property_id)
    WHERE is_fba = '是' AND (feed = 1 AND is_selfsend = '否' OR feed = 2 AND is_selfsend = '是')
)"""


def union_shipped_feeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union and deduplicate the shipped order lines from both feeds."""
    return refunds.combine_feeds(read_table(spark, sf_dir, "shipped_orders"))


UNION_SHIPPED_FEEDS_SQL = """
SELECT DISTINCT * EXCLUDE (feed) FROM shipped_orders
WHERE feed = 1 AND is_selfsend = '否' OR feed = 2 AND is_selfsend = '是'
"""


def build_refund_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write shipped and refunded order counts per period and product, with counts by reason."""
    mart = Lake.temporary(spark).mart("refund_mart", "stat_date")
    mart.overwrite_partitions(refunds.refund_mart(*_read_inputs(spark, sf_dir)))
    return mart.read()


_REASON_TESTS_SQL = {
    "big_refund_qty": "= '服装；尺寸偏大'",
    "small_refund_qty": "= '服装；尺寸偏小'",
    "n_like_refund_qty": "= '不喜欢面料'",
    "n_color_refund_qty": "= '不喜欢颜色'",
    "n_situable_refund_qty": "= '与网站描述不符'",
    "quality_refund_qty": "= '质量问题'",
    "defect_refund_qty": "= '瑕疵品'",
    "other_refund_qty": """NOT IN ('服装；尺寸偏大', '服装；尺寸偏小', '不喜欢面料', '不喜欢颜色',
        '与网站描述不符', '质量问题', '瑕疵品')""",
}
_REASON_COUNTS_SQL = ", ".join(
    f"count(DISTINCT nullif(refunded_order, '')) FILTER (lable_sub {predicate}) AS {name}"
    for name, predicate in _REASON_TESTS_SQL.items()
)

# Excludes the mart's load timestamp, which changes on every run.
REFUND_MART_COUNTS_SQL = f"""
WITH {_SHIPMENTS_SQL}
SELECT product_id, product_code, count(DISTINCT order_id) AS bl_send_sale_qty,
       count(DISTINCT refunded_order) AS bl_send_refund_qty, {_REASON_COUNTS_SQL}, stat_date
FROM shipments GROUP BY ALL
"""


def approx_refund_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct shipped orders, refunded orders and products, per period and overall."""
    return refunds.refund_overview(*_read_inputs(spark, sf_dir))


EXACT_REFUND_OVERVIEW_SQL = f"""
WITH {_SHIPMENTS_SQL}
SELECT stat_date, count(DISTINCT order_id) AS sale_orders,
       count(DISTINCT refunded_order) AS refund_orders, count(DISTINCT product_id) AS product_count
FROM shipments GROUP BY ROLLUP (stat_date)
"""


def refund_rate_by_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each product's refund rate and most common refund reason across all periods."""
    return refunds.refund_rates(*_read_inputs(spark, sf_dir))


REFUND_RATE_BY_PRODUCT_SQL = f"""
WITH {_SHIPMENTS_SQL}, usable AS (
    SELECT * FROM shipments WHERE order_id != '' AND product_id IS NOT NULL
), reasons AS (
    SELECT product_id, lable_sub AS top_reason, count(DISTINCT order_id) AS reason_orders
    FROM usable WHERE lable_sub IS NOT NULL GROUP BY product_id, lable_sub
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY reason_orders DESC, lable_sub) = 1
)
SELECT product_id, count(DISTINCT order_id) AS shipped_count,
       count(DISTINCT refunded_order) AS refunded_count,
       refunded_count / shipped_count AS refund_rate,
       top_reason, coalesce(max(reason_orders), 0) AS top_reason_count
FROM usable LEFT JOIN reasons USING (product_id) GROUP BY product_id, top_reason
"""


def unmatched_refunds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find refunds that are missing from the refund mart because they match no shipped line."""
    return refunds.refunds_without_shipment(*_read_inputs(spark, sf_dir))


UNMATCHED_REFUNDS_SQL = f"""
WITH {_SHIPMENTS_SQL}, unmatched AS (
    SELECT order_id, product_id, property_id, count(*) AS refund_rows
    FROM delivered ANTI JOIN shipped USING (order_id, product_id, property_id) GROUP BY ALL
)
SELECT *, CASE
    WHEN order_id IS NULL OR product_id IS NULL OR property_id IS NULL THEN 'null_key'
    WHEN NOT EXISTS (FROM shipped WHERE order_id = u.order_id) THEN 'no_order'
    WHEN NOT EXISTS (FROM shipped WHERE order_id = u.order_id AND product_id = u.product_id)
    THEN 'no_product' ELSE 'no_variant' END AS cause
FROM unmatched u
"""


def refund_risk_model(
    spark: SparkSession, sf_dir: str, train_until: date = date(2024, 4, 1)
) -> DataFrame:
    """Train on lines shipped before ``train_until``, save the model and score the holdout set."""
    labelled_df = labelled_lines(*_read_inputs(spark, sf_dir))
    is_train = F.col("first_shipped") < train_until
    model_table = Lake.temporary(spark).plain_table("refund_risk", database="models")
    RefundRiskModel.fit(labelled_df.filter(is_train)).save(model_table)
    scored_df = RefundRiskModel.load(model_table).score(labelled_df.filter(~is_train))
    return scored_df.select(*refunds.LINE_KEY, "refunded", "risk")


# Baseline for the model: score each holdout line with its product's historical refund rate.
PRODUCT_SHARE_RISK_SQL = f"""
WITH {_SHIPMENTS_SQL}, lines AS (
    SELECT order_id, product_id, property_id, min(stat_date) < '2024-04-01' AS is_past,
           count(refunded_order) > 0 AS refunded
    FROM shipped LEFT JOIN delivered USING (order_id, product_id, property_id)
    WHERE order_id != '' AND product_id IS NOT NULL AND property_id IS NOT NULL GROUP BY ALL
)
SELECT order_id, product_id, property_id, refunded, coalesce(
    avg(CAST(refunded AS INTEGER)) FILTER (is_past) OVER (PARTITION BY product_id),
    avg(CAST(refunded AS INTEGER)) FILTER (is_past) OVER ()
) AS risk
FROM lines QUALIFY NOT is_past
"""
