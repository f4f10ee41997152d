"""Commands that rebuild the data marts and sync them to the catalog."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lakeferry.lake.layout import Lake
from lakeferry.marts.audits import require_unique_lookups
from lakeferry.marts.orders import HORIZON_DAYS, order_mart, recent_orders
from lakeferry.marts.refunds import refund_mart
from lakeferry.plans.configured import Source, parse_date_or_today, read_source
from lakeferry.sources.catalog import CatalogTable
from lakeferry.sources.versioned import Commit
from lakeferry.spec import MART_DATABASE


def build_order_mart(
    lake: Lake,
    orders: Source,
    lookups: Mapping[str, Source],
    run_date: str | None = None,
    horizon_days: int = HORIZON_DAYS,
    import_month: str | None = None,
    unique_lookups: bool = False,
) -> Commit:
    """Rebuild the order mart's recent daily partitions as of the run date (default: today)."""
    lookup_dfs = {
        name: read_source(lake.spark, source) for name, source in lookups.items()
    }
    if unique_lookups:
        require_unique_lookups(lookup_dfs["shops"], lookup_dfs["exchange_rates"])
    as_of_date = parse_date_or_today(run_date)
    recent_df = recent_orders(
        read_source(lake.spark, orders), as_of_date, horizon_days, import_month
    )
    return _publish(lake, "order_mart", "part_dt", order_mart(recent_df, **lookup_dfs))


def build_refund_mart(lake: Lake, shipped: Source, refunds: Source) -> Commit:
    """Rebuild the refund mart's partitions for periods with shipments."""
    mart_df = refund_mart(
        read_source(lake.spark, shipped), read_source(lake.spark, refunds)
    )
    return _publish(lake, "refund_mart", "stat_date", mart_df)


def _publish(lake: Lake, name: str, partition_col: str, df: DataFrame) -> Commit:
    mart = lake.mart(name, partition_col)
    commit = mart.overwrite_partitions(df)
    CatalogTable(lake.spark, MART_DATABASE, name).sync(mart)
    return commit
