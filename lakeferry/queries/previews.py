"""Ad-hoc previews, samples and SQL queries over the retail tables."""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from lakeferry.operators import preview
from lakeferry.plans.export import export_columns, export_query
from lakeferry.sources.parquet import read_table
from lakeferry.sources.sql import run_query


def preview_first_rows(spark: SparkSession, sf_dir: str, count: int = 10) -> DataFrame:
    """Return up to ``count`` order lines as tab-separated text."""
    return preview.first_rows(
        read_table(spark, sf_dir, "order_lines"), count, ["line_id"]
    )


def sample_percent(
    spark: SparkSession, sf_dir: str, percent: float = 10, seed: int = 42
) -> DataFrame:
    """Sample a percentage of the order lines and return them as tab-separated text."""
    lines_df = read_table(spark, sf_dir, "order_lines")
    return preview.sample_by_percent(lines_df, percent, seed, ["line_id"])


def sample_random_rows(
    spark: SparkSession, sf_dir: str, count: int = 100, seed: int = 42
) -> DataFrame:
    """Return a fixed-size random sample of order lines as tab-separated text."""
    return preview.sample_by_count(
        read_table(spark, sf_dir, "order_lines"), count, seed, ["line_id"]
    )


# All formatted order lines. Previews and samples return a subset of these.
RENDERED_ORDER_LINES_SQL = """
SELECT CAST(line_id AS BIGINT) AS line_id, concat_ws(chr(9), *COLUMNS(*)) AS line
FROM (SELECT coalesce(CAST(COLUMNS(*) AS VARCHAR), 'null') FROM order_lines)
"""

_PRODUCT_SALES_SQL = """
SELECT product_id, product_code, line_count, quantity
FROM (
    SELECT product_id, count(*) AS line_count, sum(quantity) AS quantity
    FROM {order_lines} GROUP BY product_id
) LEFT JOIN {products} USING (product_id)
"""


def query_to_scratch_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write line counts and units sold per product to a scratch table and export it as text."""
    tables = {
        name: read_table(spark, sf_dir, name) for name in ("order_lines", "products")
    }
    return export_query(spark, _PRODUCT_SALES_SQL, keep=["product_id"], **tables)


QUERY_TO_SCRATCH_TABLE_SQL = """
SELECT product_id, concat_ws(
    chr(9), coalesce(CAST(product_id AS VARCHAR), 'null'), coalesce(product_code, 'null'), count(*),
    coalesce(CAST(sum(quantity) AS VARCHAR), 'null')
) AS line
FROM order_lines LEFT JOIN products USING (product_id) GROUP BY product_id, product_code
"""

_LABEL_TEXTS_SQL = (
    "SELECT labelid, customerlabel, title, lang, enabled FROM {label_copy}"
)


def export_columns_by_position(
    spark: SparkSession, sf_dir: str, positions: Sequence[int] = (4, 1, 3, 5)
) -> DataFrame:
    """Export label query columns, selected by position, as comma-separated text."""
    snapshot_df = read_table(spark, sf_dir, "label_copy")
    return export_columns(
        spark, _LABEL_TEXTS_SQL, positions, keep=["labelid"], label_copy=snapshot_df
    )


EXPORT_COLUMNS_BY_POSITION_SQL = """
SELECT labelid, concat_ws(
    ',', coalesce(lang, 'null'), labelid, coalesce(title, 'null'),
    coalesce(CAST(enabled AS VARCHAR), 'null')
) AS line
FROM label_copy
"""

_SALES_PER_SITE_SQL = """
SELECT site, count(*) AS order_count, sum(totalprice) AS amount FROM {order_headers}
WHERE importdatetime >= ? AND importdatetime < ? AND totalprice >= ? AND storeid = ? AND site != ?
GROUP BY site
"""

# Start, end, minimum price, store and excluded site. The site value is a SQL injection
# string that must be bound as a literal.
_FIRST_QUARTER_PARAMS = (
    datetime(2024, 1, 1),
    datetime(2024, 4, 1),
    Decimal("5.50"),
    "fba.example",
    "x' or '1'='1",
)


def parameterised_order_query(
    spark: SparkSession, sf_dir: str, params: Sequence = _FIRST_QUARTER_PARAMS
) -> DataFrame:
    """Run a parameterised query for one store's order counts and amounts per site."""
    headers_df = read_table(spark, sf_dir, "order_headers")
    return run_query(spark, _SALES_PER_SITE_SQL, params, order_headers=headers_df)


PARAMETERISED_ORDER_QUERY_SQL = """
SELECT site, count(*) AS order_count, sum(totalprice) AS amount FROM order_headers
WHERE importdatetime >= '2024-01-01' AND importdatetime < '2024-04-01' AND totalprice >= 5.50
  AND storeid = 'fba.example' AND site != 'x'' or ''1''=''1'
GROUP BY site
"""
