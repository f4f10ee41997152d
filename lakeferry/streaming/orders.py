"""Near-real-time tables derived from the order change stream.

The state these jobs need (every log ID seen, or every order's current row) is unbounded and may be
needed months later. It is therefore stored in lake tables rather than in the streaming state
store, and no watermark drops late rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.envelope import DELETE, EVENT_COLUMN, is_live
from lakeferry.functions.times import truncate_to_hour
from lakeferry.lake.layout import Lake
from lakeferry.lake.summaries import SIGN, refresh_totals
from lakeferry.lake.table import LakeTable
from lakeferry.marts.lookups import with_names, with_one_shop
from lakeferry.spec import DEFAULT_PARTITION, MergeRule, TableSpec, month_rule
from lakeferry.streaming.runner import RUN_ONCE, StreamOptions
from lakeferry.streaming.upsert import upsert_stream

# Target lake tables for the streams.
CHANGES_ENRICHED = "order_changes_enriched"
CHANGES_SEEN = "order_changes_seen"
TOTALS_INPUT = "order_totals_input"

_EVENT_COUNTS = {"inserts": "INSERT", "updates": "UPDATE", "deletes": DELETE}

_TOTALS_GROUP_COLUMNS = ["countryid", "stateid"]
_TOTALS_COLUMNS = [
    "id",
    "modifytimestamp",
    "importdatetime",
    EVENT_COLUMN,
    *_TOTALS_GROUP_COLUMNS,
    "totalprice",
]
TOTALS_CHANGE_COLUMNS = [*_TOTALS_COLUMNS, "primaryid"]

_PASSTHROUGH_COLUMNS = ["primaryid", "id", "updatetime", EVENT_COLUMN, "totalprice"]


def _build_log_spec(name: str) -> TableSpec:
    return TableSpec(
        name=name,
        key="primaryid",
        ordering="primaryid",
        partition=DEFAULT_PARTITION,
        derived_partition=month_rule("updatetime"),
        rule=MergeRule.INSERT_ONLY,
    )


def enrich_changes(
    lake: Lake,
    changes: DataFrame,
    shops: DataFrame,
    code_names: DataFrame,
    options: StreamOptions = RUN_ONCE,
) -> LakeTable:
    """Append deduplicated changes to ``order_changes_enriched``, adding shop, platform and state."""

    def enrich_batch(batch_df: DataFrame) -> DataFrame:
        name_columns = ["platform_name", "order_status_name"]
        return with_names(
            with_one_shop(batch_df, shops), code_names, name_columns
        ).selectExpr(
            *_PASSTHROUGH_COLUMNS,
            "shop_id",
            "platform_id",
            "platform_name",
            "order_status_name state_name",
        )

    table = lake.table(_build_log_spec(CHANGES_ENRICHED))
    # Select columns on the stream, because column pruning in a micro-batch does not reach the source.
    upsert_stream(
        changes.select(*_PASSTHROUGH_COLUMNS, "detailshop", "stateid"),
        table,
        options,
        enrich_batch,
    )
    return table


def count_changes_hourly(
    lake: Lake, changes: DataFrame, options: StreamOptions = RUN_ONCE
) -> DataFrame:
    """Maintain and return ``order_changes_hourly``: change counts per hour and event type.

    Redelivered changes are deduplicated against a narrow log table; only its new rows are counted.
    """
    seen_table = lake.table(_build_log_spec(CHANGES_SEEN))
    counts_table = lake.plain_table("order_changes_hourly")
    count_columns = ["changes", *_EVENT_COUNTS, "unmarked"]

    def compute_deltas(df: DataFrame) -> DataFrame:
        sign = F.col(SIGN)
        event_flags = {
            name: F.col(EVENT_COLUMN).eqNullSafe(e).cast("long")
            for name, e in _EVENT_COUNTS.items()
        }
        return df.select(
            truncate_to_hour("updatetime").alias("hour_start"),
            sign.alias("changes"),
            *((sign * flag).alias(name) for name, flag in event_flags.items()),
            (sign * (1 - sum(event_flags.values()))).alias("unmarked"),
            F.col("modifytimestamp").alias("max_version"),
        )

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy("hour_start").agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.max("max_version").alias("max_version"),
        )

    def publish() -> None:
        refresh_totals(seen_table, counts_table, compute_deltas, aggregate)

    projected_df = changes.select(
        "primaryid", "updatetime", "modifytimestamp", EVENT_COLUMN
    )
    upsert_stream(projected_df, seen_table, options.preceded_by(publish))
    publish()
    return counts_table.read()


def maintain_live_totals(
    lake: Lake,
    snapshot_df: DataFrame,
    changes: DataFrame,
    options: StreamOptions = RUN_ONCE,
) -> DataFrame:
    """Maintain and return ``order_totals``: live order count and amount per country and state.

    A narrow table of current orders, bootstrapped from ``snapshot_df``, identifies the values each
    batch supersedes. Those are retracted from the totals as the new values are added.
    """
    current_orders = lake.table(
        TableSpec(
            name=TOTALS_INPUT,
            key="id",
            ordering="modifytimestamp",
            tie_breakers="primaryid",
            partition=DEFAULT_PARTITION,
            derived_partition=month_rule("importdatetime"),
        ).for_small_batches()
    )
    totals_table = lake.plain_table("order_totals")

    def compute_deltas(df: DataFrame) -> DataFrame:
        return df.filter(is_live()).selectExpr(
            *_TOTALS_GROUP_COLUMNS,
            f"{SIGN} AS order_count",
            f"if(totalprice IS NULL, 0, {SIGN}) AS priced_count",
            f"if({SIGN} > 0, totalprice, -totalprice) AS amount",
        )

    def aggregate(df: DataFrame) -> DataFrame:
        aggregated_df = df.groupBy(*_TOTALS_GROUP_COLUMNS).agg(
            F.sum("order_count").alias("order_count"),
            F.sum("priced_count").alias("priced_count"),
            F.when(F.sum("priced_count") > 0, F.sum("amount")).alias("amount"),
        )
        return aggregated_df.filter("order_count > 0")

    def publish() -> None:
        refresh_totals(current_orders, totals_table, compute_deltas, aggregate)

    if not current_orders.storage.exists():
        current_orders.load(snapshot_df.select(*_TOTALS_COLUMNS), precombine=True)
    upsert_stream(
        changes.select(*TOTALS_CHANGE_COLUMNS),
        current_orders,
        options.preceded_by(publish),
    )
    publish()
    return totals_table.read().drop("priced_count")
