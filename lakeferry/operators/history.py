"""Derive per-key history from a change log and analyse the order in which changes arrived."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.columns import struct_of, sort_key
from lakeferry.functions.envelope import (
    CAPTURE_TIME_COLUMN,
    capture_lag,
    is_live,
    is_tombstone,
)
from lakeferry.functions.times import epoch_micros, floor_divide
from lakeferry.operators.latest import get_latest_per_key, get_latest_with_aggregates
from lakeferry.operators.sliced_window import (
    SlicedWindow,
    max_before,
    next_row,
    previous_row,
    row_count,
    row_number,
)


def validity_intervals(
    changes: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    sequence_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Build SCD Type 2 history, merging a key's consecutive changes with equal ``tracked_cols``.

    Changes are deduplicated and ordered by ``time_col``, then ``sequence_col``. Each version has a
    ``version_no``, ``valid_from``, ``valid_to`` (null while current) and a count of ``changes``.
    """
    log_df = changes.select(*key_cols, time_col, sequence_col, *tracked_cols)
    window = SlicedWindow(log_df, key_cols, [time_col, sequence_col])
    numbered_df = window.with_columns(
        log_df.distinct(),
        before=previous_row(*tracked_cols),
        place=row_number(),
        places=row_count(),
    )
    version_starts = numbered_df.filter(
        ~F.col("before").eqNullSafe(struct_of(tracked_cols))
    ).drop("before")
    versions = window.with_columns(
        version_starts, version_no=row_number(), after=next_row(time_col, "place")
    )
    end_position = F.coalesce(F.col("after.place"), F.col("places") + 1)
    return versions.select(
        *key_cols,
        "version_no",
        *tracked_cols,
        F.col(time_col).alias("valid_from"),
        F.col("after")[time_col].alias("valid_to"),
        (end_position - F.col("place")).alias("changes"),
    )


def state_transitions(
    changes: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    sequence_col: str,
    state_col: str,
) -> DataFrame:
    """Aggregate transition counts, distinct keys and time in the previous state per state pair."""
    log_df = changes.filter(F.col(state_col).isNotNull()).select(
        *key_cols, time_col, sequence_col, state_col
    )
    window = SlicedWindow(log_df, key_cols, [time_col, sequence_col])
    lagged_df = window.with_columns(log_df.distinct(), before=previous_row(state_col))
    state_starts = lagged_df.filter(
        ~F.col("before").eqNullSafe(struct_of([state_col]))
    ).drop("before")
    transitions = window.with_columns(
        state_starts, left=previous_row(state_col, time_col)
    ).filter("left IS NOT NULL")
    duration_seconds = floor_divide(
        epoch_micros(time_col) - epoch_micros(F.col("left")[time_col]), 1_000_000
    )
    return transitions.groupBy(
        F.col("left")[state_col].alias("from_state"), F.col(state_col).alias("to_state")
    ).agg(
        F.count("*").alias("transitions"),
        F.count_distinct(*key_cols).alias("key_count"),
        F.sum(duration_seconds).alias("total_seconds"),
        F.max(duration_seconds).alias("max_seconds"),
    )


def find_out_of_order_changes(
    changes: DataFrame,
    key_cols: Sequence[str],
    version_col: str,
    time_col: str,
    sequence_col: str,
) -> DataFrame:
    """Return the changes that were captured after a higher version of the same key.

    ``newest_seen`` is the highest version captured earlier, ``delay_ms`` is the capture lag, and
    ``after_delete`` indicates whether any of those higher versions was a delete.
    """
    log_df = changes.filter(F.col(version_col).isNotNull()).select(
        sequence_col,
        *key_cols,
        version_col,
        CAPTURE_TIME_COLUMN,
        capture_lag(time_col).alias("delay_ms"),
        F.when(is_tombstone(), F.col(version_col)).alias("deleted_version"),
    )
    running_max_df = SlicedWindow(
        log_df, key_cols, [CAPTURE_TIME_COLUMN, sequence_col]
    ).with_columns(
        log_df.distinct(),
        newest_seen=max_before(version_col),
        newest_delete=max_before("deleted_version"),
    )
    is_after_delete = (F.col("newest_delete") > F.col(version_col)).eqNullSafe(True)
    return running_max_df.filter(F.col("newest_seen") > F.col(version_col)).select(
        sequence_col,
        *key_cols,
        version_col,
        "newest_seen",
        "delay_ms",
        is_after_delete.alias("after_delete"),
    )


def net_changes(
    old_df: DataFrame,
    new_df: DataFrame,
    key_cols: Sequence[str],
    identity: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Diff two table snapshots into one ``insert``, ``update`` or ``delete`` per changed key.

    Each snapshot must have one row per key, and tombstones are treated as absent. Rows are compared
    on their ``identity`` columns. Each of ``values`` is output as ``old_<name>`` and ``new_<name>``.
    """

    def select_row_image(df: DataFrame, name: str) -> DataFrame:
        row_image = F.struct(
            sort_key(identity).alias("identity"), struct_of(values).alias("values")
        )
        return df.filter(is_live()).select(*key_cols, row_image.alias(name))

    change_type = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .when(F.col("old.identity") != F.col("new.identity"), "update")
    )
    image_cols = [
        F.col(f"{side}.values")[name].alias(f"{side}_{name}")
        for name in values
        for side in ("old", "new")
    ]
    joined_df = select_row_image(old_df, "old").join(
        select_row_image(new_df, "new"), list(key_cols), "full"
    )
    changed_df = joined_df.filter(change_type.isNotNull())
    return changed_df.select(*key_cols, change_type.alias("change_type"), *image_cols)


def _union_with_batch(
    target_df: DataFrame, changes: DataFrame, batch: Column
) -> DataFrame:
    """Union the changes, tagged with ``batch``, and the target rows, whose null batch sorts first."""
    return changes.withColumn("batch", batch).unionByName(
        target_df, allowMissingColumns=True
    )


def merge_statistics(
    target_df: DataFrame,
    changes: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    batch: Column,
) -> DataFrame:
    """Compute per-batch metrics for sequential upserts that keep the highest ``order_by`` per key.

    The batches are not replayed. Changes are pre-aggregated, so the window processes one row per
    key and batch regardless of how many changes a key has.
    """
    candidates = (
        _union_with_batch(target_df, changes, batch)
        .groupBy(*key_cols, "batch")
        .agg(
            F.count("*").alias("received"),
            F.max(sort_key(order_by)).alias("offered"),
            F.max_by(is_tombstone(), sort_key(order_by)).alias("deletes"),
        )
    )
    preceding_window = (
        Window.partitionBy(*key_cols)
        .orderBy("batch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_max_df = candidates.withColumn(
        "held", F.max("offered").over(preceding_window)
    )
    is_insert = F.col("held").isNull()
    is_update = F.col("offered") > F.col("held")
    return (
        running_max_df.dropna(subset="batch")
        .groupBy("batch")
        .agg(
            F.sum("received").alias("received"),
            F.count("*").alias("key_count"),
            F.count_if(is_insert).alias("inserted"),
            F.count_if(is_update).alias("updated"),
            F.count_if(~is_update).alias("stale"),
            F.count_if((is_insert | is_update) & F.col("deletes")).alias("deleted"),
        )
    )


def replay_by_arrival(
    target_df: DataFrame,
    changes: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    batch: Column,
    partition: str,
    columns: Sequence[str],
) -> DataFrame:
    """Return the table's ``columns`` after applying the batches as last-write-wins upserts.

    Each key keeps the top-ranked row of its last batch and the partition of its first row, so two
    aggregations replace any number of upserts. ``batches`` counts the batches containing the key.
    ``outdated`` flags keys where a higher version (the first ``order_by`` column) was overwritten.
    """
    latest_per_batch = get_latest_per_key(
        _union_with_batch(target_df, changes, batch), [*key_cols, "batch"], order_by
    )
    final_df = get_latest_with_aggregates(
        latest_per_batch.select(*columns, "batch"),
        key_cols,
        ["batch"],
        batches=F.count("batch"),
        home=F.min_by(partition, sort_key(["batch"])),
        newest=F.max(order_by[0]),
    )
    is_outdated = ~F.col("newest").eqNullSafe(F.col(order_by[0]))
    return final_df.withColumns(
        {partition: F.col("home"), "outdated": is_outdated}
    ).drop("batch", "home", "newest")
