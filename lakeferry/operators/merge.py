"""Upsert a batch of changes into stored rows by key. Key matching is null-safe."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import (
    ColumnOrName,
    all_of,
    column,
    fill_null,
    sort_key,
)
from lakeferry.functions.partitions import partition_name, partition_names
from lakeferry.operators.joins import fits_in_broadcast, join_on
from lakeferry.operators.key_set import KeySet
from lakeferry.operators.latest import get_latest_per_key, get_latest_with_aggregates
from lakeferry.operators.projection import conform_to_schema
from lakeferry.workspace import checkpoint_eagerly


def merge_by_ordering(
    stored_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Keep the latest row per key by ``order_by``, in one shuffle; the batch wins ties.

    ``outcome`` is ``inserted``, ``updated`` or ``untouched``, or ``stale`` if all of the key's
    changes are older than the stored row.
    """
    combined_df = stored_df.withColumn("_incoming", F.lit(False)).unionByName(
        batch_df.withColumn("_incoming", F.lit(True)), allowMissingColumns=True
    )
    merged_df = get_latest_with_aggregates(
        combined_df,
        key,
        [*order_by, "_incoming"],
        _new=F.min("_incoming"),
        _changed=F.max("_incoming"),
    )
    outcome = (
        F.when(F.col("_new"), "inserted")
        .when(F.col("_incoming"), "updated")
        .when(F.col("_changed"), "stale")
        .otherwise("untouched")
    )
    return merged_df.withColumn("outcome", outcome).drop(
        "_incoming", "_new", "_changed"
    )


def merge_by_arrival(
    stored_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Replace all stored rows of a key with its latest row in the batch, even if that is older.

    Stored rows of other keys are unchanged, including duplicates. ``outcome`` is ``inserted``,
    ``updated`` or ``untouched``.
    """
    batch_df = conform_to_schema(batch_df, stored_df.schema)
    changed_keys = KeySet.measure(checkpoint_eagerly(batch_df.select(*key).distinct()))
    matched_df = changed_keys.candidates(stored_df.select(*key)).distinct()
    matched_df = matched_df.withColumn("outcome", F.lit("updated"))
    upserts_df = _left_join_one_to_one(
        get_latest_per_key(batch_df, key, order_by), matched_df, key, changed_keys.small
    )
    untouched_df = changed_keys.others(stored_df).withColumn(
        "outcome", F.lit("untouched")
    )
    return untouched_df.unionByName(
        upserts_df.withColumn("outcome", fill_null("outcome", "inserted")),
        allowMissingColumns=True,
    )


class PartitionedMerge:
    """Plan the merge of ``changes`` into ``stored_df``, matching keys across all partitions.

    A key's latest change is applied if it is newer than all stored rows of that key. Unless
    ``move`` is set, it inherits the partition of the latest stored row. These decisions are made
    once, using only the key, ordering and partition columns. Full rows are then joined only to the
    relevant keys: stored rows to replaced keys, and changes to keys that are stale or pinned to
    another partition.
    """

    def __init__(
        self,
        stored_df: DataFrame,
        changes: DataFrame,
        key: Sequence[str],
        order_by: Sequence[ColumnOrName],
        partition: str,
        *,
        move: bool,
    ) -> None:
        self._key = key
        self._partition = partition
        self._changed = KeySet.measure(changes.select(*key))
        candidates_df = self._changed.candidates(stored_df)
        self._verdicts = checkpoint_eagerly(
            _verdicts(candidates_df, changes, key, order_by, partition, move)
        )

    def touched_partitions(self) -> set[str]:
        """Return the partitions that the merge writes rows to or removes rows from."""
        names = F.explode(
            F.array_append("_stored_in", partition_name("_goes_to"))
        ).alias("name")
        return partition_names(self._verdicts.filter("_wins").select(names), "name")

    def replaced_keys(self) -> KeySet:
        """Return the keys whose stored rows are replaced by a change."""
        replaced_df = self._verdicts.filter("_wins AND size(_stored_in) > 0")
        return self._changed.subset(replaced_df.select(*self._key))

    @cached_property
    def few_exceptions(self) -> bool:
        """Whether :meth:`incoming` can broadcast the stale and pinned keys to avoid a shuffle."""
        return self._changed.small or fits_in_broadcast(self._exceptions())

    def incoming(self, latest_df: DataFrame) -> DataFrame:
        """Given the latest change per key, drop stale changes and set the target partition."""
        key, exceptions_df = self._key, self._exceptions()
        if self.few_exceptions or _has_null_key(exceptions_df, key):
            joined_df = _left_join_one_to_one(
                latest_df, exceptions_df, key, self.few_exceptions
            )
        else:
            # Unlike null-safe equality, "=" reuses an earlier shuffle by key.
            joined_df = join_on(
                latest_df, exceptions_df, key, "left", nulls_match=False
            )
        target_partition = F.when(F.col("_wins"), F.col("_goes_to")).otherwise(
            column(self._partition)
        )
        return (
            joined_df.filter("_wins IS NOT FALSE")
            .withColumn(self._partition, target_partition)
            .drop("_wins", "_goes_to")
        )

    def _exceptions(self) -> DataFrame:
        exceptions_df = self._verdicts.filter("NOT _wins OR _held_back")
        return exceptions_df.select(*self._key, "_wins", "_goes_to")


def _has_null_key(df: DataFrame, key: Sequence[str]) -> bool:
    return not df.filter(~all_of(column(name).isNotNull() for name in key)).isEmpty()


def _verdicts(
    stored_df: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    partition: str,
    move: bool,
) -> DataFrame:
    """Return the merge decision for each changed key, with its target and current partitions."""
    version = F.struct(
        sort_key(order_by).alias("rank"), column(partition).alias("home")
    )
    versions_df = changes.select(*key, version.alias("_offered")).unionByName(
        stored_df.select(*key, version.alias("_held")), allowMissingColumns=True
    )
    incoming = F.col("_offered")
    stored = F.col("_held")
    keeps_partition = F.lit(False) if move else stored.isNotNull()
    return (
        versions_df.groupBy(*key)
        .agg(
            F.max(incoming).alias("_offered"),
            F.max(stored).alias("_held"),
            F.collect_set(
                F.when(stored.isNotNull(), partition_name(stored.home))
            ).alias("_stored_in"),
        )
        .filter(incoming.isNotNull())
        .select(
            *key,
            (stored.isNull() | (incoming.rank > stored.rank)).alias("_wins"),
            F.when(keeps_partition, stored.home)
            .otherwise(incoming.home)
            .alias("_goes_to"),
            (keeps_partition & ~stored.home.eqNullSafe(incoming.home)).alias(
                "_held_back"
            ),
            "_stored_in",
        )
    )


def _left_join_one_to_one(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], broadcast: bool
) -> DataFrame:
    """Left-join on null-safe keys. Both sides have one row per key, so neither can be skewed."""
    return join_on(
        df,
        F.broadcast(lookup_df) if broadcast else lookup_df,
        key,
        "left",
        nulls_match=True,
    )
