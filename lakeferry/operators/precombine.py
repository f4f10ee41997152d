"""Deduplicate to the latest row per key and sort for writing, shuffling full rows only once.

Rows are range-partitioned by partition value and key, which co-locates the versions of a key within
a table partition. Duplicates across partitions are resolved from the key and ordering columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.columns import (
    ColumnOrName,
    column,
    fill_null,
    quoted,
    sort_key,
)
from lakeferry.functions.partitions import partition_name
from lakeferry.operators.joins import join_on
from lakeferry.operators.latest import get_latest_per_key
from lakeferry.session import parallelism

# A key is hot if this many keys of its size would exceed one task's share of the rows.
_HOT_KEYS_PER_TASK = 10


class Precombiner:
    """Select the latest row per key of ``df``, which must be identical on every evaluation."""

    def __init__(
        self,
        df: DataFrame,
        key: Sequence[str],
        order_by: Sequence[ColumnOrName],
        partition: str,
    ) -> None:
        self._rows = df
        self._key = key
        self._rank = order_by
        self._partition = partition
        name = partition_name(partition)
        self._keys = df.groupBy(*map(quoted, key)).agg(
            F.count("*").alias("_copies"),
            (F.min(name) != F.max(name)).alias("_scattered"),
        )
        self._key_count, self._row_count, self._most_copies, self._any_scattered = (
            self._keys.agg(
                F.count("*"),
                fill_null(F.sum("_copies"), 0),
                fill_null(F.max("_copies"), 0),
                F.bool_or("_scattered"),
            ).first()
        )

    @property
    def pays_off(self) -> bool:
        """Whether most rows are kept; otherwise it is cheaper to deduplicate by key first."""
        return 2 * self._key_count > self._row_count

    def sorted_rows(self) -> DataFrame:
        """Return deduplicated rows sorted by partition and key, nulling empty partition values."""
        partition_value = F.when(
            partition_name(self._partition) != "", column(self._partition)
        )
        df = self._with_hot_keys_reduced().withColumn("_home", partition_value)
        order_by = self._rank
        range_key = ["_home", *self._key]
        if self._any_scattered:
            # A marker supersedes the stale rows of its key and partition, and is then filtered out.
            markers_df = self._outranked(
                self._rows.withColumn("_home", partition_value)
            )
            df = df.unionByName(markers_df, allowMissingColumns=True)
            order_by = ["_marker", *order_by]
        latest_df = get_latest_per_key(
            df.repartitionByRange(*map(quoted, range_key)), range_key, order_by
        )
        if self._any_scattered:
            latest_df = latest_df.filter("_marker IS NULL").drop("_marker")
        return latest_df.withColumn(self._partition_as_spelled(), F.col("_home")).drop(
            "_home"
        )

    def _partition_as_spelled(self) -> str:
        return next(
            name
            for name in self._rows.columns
            if name.lower() == self._partition.lower()
        )

    def _with_hot_keys_reduced(self) -> DataFrame:
        """Deduplicate only the hot keys, whose number is bounded by a multiple of the task count."""
        num_tasks = parallelism(self._rows.sparkSession)
        threshold = max(self._row_count // (num_tasks * _HOT_KEYS_PER_TASK), 1)
        if self._most_copies <= threshold:
            return self._rows
        hot_keys_df = self._keys.filter(F.col("_copies") > threshold).select(
            *map(quoted, self._key)
        )
        hot_rows_df, other_rows_df = (
            join_on(
                self._rows, F.broadcast(hot_keys_df), self._key, how, nulls_match=True
            )
            for how in ("semi", "anti")
        )
        return other_rows_df.unionByName(
            get_latest_per_key(hot_rows_df, self._key, self._rank)
        )

    def _outranked(self, df: DataFrame) -> DataFrame:
        """Return a marker for each partition of a key except the one containing its latest row."""
        key = [quoted(name) for name in self._key]
        partitions_df = df.groupBy("_home", *key).agg(
            F.max(sort_key(self._rank)).alias("_best")
        )
        row_no = F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("_best")))
        return partitions_df.select(
            "_home", *key, (row_no > 1).alias("_marker")
        ).filter("_marker")
