"""Control tables for small per-table or per-topic state, such as high-water marks and offsets."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.sources.versioned import ROWS, ConcurrentCommitError, VersionedTable


class ControlTable:
    """A control table at ``path``, partitioned by the owner name in ``owner_column``.

    Jobs for different owners can write concurrently.
    """

    def __init__(self, spark: SparkSession, path: str, owner_column: str) -> None:
        self._owner = owner_column
        self._table = VersionedTable(spark, path, owner_column)

    def store(self, dfs_by_owner: Mapping[str, DataFrame]) -> None:
        """Overwrite the given owners' partitions in a single commit, retrying on conflict."""
        tagged_dfs = [
            df.select(F.lit(name).alias(self._owner), "*")
            for name, df in dfs_by_owner.items()
        ]
        empty_dataset = self._table.new_dataset(ROWS, self._owner)
        staged_dataset = empty_dataset.plus(reduce(DataFrame.unionByName, tagged_dfs))
        while True:
            base_commit = self._table.commit()
            merged_dataset = base_commit.rows.without(dfs_by_owner).union(
                staged_dataset
            )
            try:
                self._table.publish(base_commit, "store", {ROWS: merged_dataset})
            except ConcurrentCommitError:
                continue
            return

    def has(self, name: str) -> bool:
        """Return whether any rows are stored for the owner ``name``."""
        return name in self._table.commit().rows.partitions()

    def read(self, name: str | None = None) -> DataFrame:
        """Return the rows for the owner ``name``, or all rows if ``name`` is None."""
        df = self._table.read()
        return df if name is None else df.filter(F.col(self._owner) == name)
