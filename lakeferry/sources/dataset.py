"""An immutable list of Parquet folders that is read as one partitioned table."""

import re
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeferry.functions.columns import column, quoted, get_column_type
from lakeferry.functions.partitions import (
    MAX_PARTITIONS,
    check_partition_count,
    in_partitions,
    partition_name,
)
from lakeferry.operators.projection import create_empty_df
from lakeferry.session import tune_for_many_partitions, parallelism
from lakeferry.sources.files import Folder

WRITE_COLUMN = "_lake_write"

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SMALL_FILE_BYTES = 4 * 1024 * 1024
# Partitions that hash to one bucket share a task. Extra buckets are free, as Spark coalesces them.
_MIN_BUCKETS = 200
# A partition above this fraction of the rows gets its own scan, unless that creates small files.
_BULK_FRACTION = 0.25
_SMALL_FILE_ROWS = 10_000


def decode_partition_name(folder: str) -> str:
    """Return the partition name from a path that ends in ``<column>=<escaped value>``."""
    escaped = folder.rpartition("=")[2]
    return "" if escaped == _HIVE_DEFAULT_PARTITION else unquote(escaped)


@dataclass(frozen=True)
class Dataset:
    """Folders ``_lake_write=<id>/<partition>=<name>`` under ``root``, and their common schema.

    Every write goes to new folders and returns a new dataset, so readers of the old one are
    unaffected. Columns added after a file was written are read as null.
    """

    spark: SparkSession = field(compare=False, repr=False)
    root: str
    partition: str | None
    schema: StructType = field(default_factory=StructType)
    folders: tuple[str, ...] = ()

    def partitions(self) -> dict[str, list[str]]:
        """Return the folders grouped by partition name."""
        grouped: dict[str, list[str]] = {}
        for folder in self.folders:
            grouped.setdefault(self.partition_of(folder), []).append(folder)
        return grouped

    def partition_of(self, folder: str) -> str:
        """Return the name of the partition that a folder belongs to."""
        return decode_partition_name(folder) if self.partition else ""

    @staticmethod
    def write_of(folder: str) -> str:
        """Return the ID of the write that created a folder."""
        return folder.partition("/")[0].removeprefix(f"{WRITE_COLUMN}=")

    def only(self, partition_names: Collection[str]) -> "Dataset":
        """Return a dataset with only the given partitions."""
        selected = [
            folder
            for folder in self.folders
            if self.partition_of(folder) in partition_names
        ]
        return replace(self, folders=tuple(selected))

    def without(self, partition_names: Collection[str]) -> "Dataset":
        """Return a dataset that excludes the given partitions."""
        return self.only(self.partitions().keys() - set(partition_names))

    def union(self, other: "Dataset") -> "Dataset":
        """Return a dataset that also includes the folders and columns of ``other``."""
        return replace(self.widened(other.schema), folders=self.folders + other.folders)

    def minus(self, other: "Dataset") -> "Dataset":
        """Return a dataset with the folders that are not in ``other``."""
        excluded = set(other.folders)
        return replace(
            self, folders=tuple(f for f in self.folders if f not in excluded)
        )

    def widened(self, schema: StructType) -> "Dataset":
        """Return a dataset with the new columns of ``schema`` merged in; reject type changes."""
        merged = {existing.name.lower(): existing for existing in self.schema}
        for new in schema.toNullable():
            existing = merged.setdefault(
                new.name.lower(), StructField(new.name, new.dataType)
            )
            if existing.dataType != new.dataType:
                raise ValueError(
                    f"column {new.name} is stored as {existing.dataType.simpleString()},"
                    f" not {new.dataType.simpleString()}"
                )
        return replace(self, schema=StructType(list(merged.values())))

    def read(self) -> DataFrame:
        """Read the dataset; filters on the partition column prune folders."""
        if not self.folders:
            return create_empty_df(self.spark, self.schema)
        paths = [_escape_glob(f"{self.root}/{folder}") for folder in self.folders]
        with tune_for_many_partitions(self.spark):
            df = (
                self.spark.read.schema(self.schema)
                .option("basePath", self.root)
                .parquet(*paths)
            )
        return df.selectExpr(*map(quoted, self.schema.names))

    def plus(self, df: DataFrame, sort_by: Sequence[str] = ()) -> "Dataset":
        """Write ``df`` to new folders and return a dataset with those folders appended.

        Sorting lets lookups on ``sort_by`` skip row groups and pages using Parquet statistics.
        """
        return self._written(self._rebalanced(df), sort_by)

    def plus_sorted(self, df: DataFrame) -> "Dataset":
        """Append like :meth:`plus`, skipping the shuffle for rows already sorted by partition."""
        return self._saved(df)

    def plus_copied(self, df: DataFrame, sort_by: Sequence[str] = ()) -> "Dataset":
        """Append like :meth:`plus`, without shuffling the largest partitions.

        ``df`` must be safe to rescan. Up to three of the largest partitions are copied directly,
        with one scan each and no sort, so that no task has to buffer its input. All other
        partitions are shuffled and sorted.
        """
        large_partitions = self._bulk_partitions(df)
        result = self.plus(
            df.filter(~in_partitions(self.partition, large_partitions)), sort_by
        )
        for name in large_partitions:
            # Spark sorts its output by the partition column unless that column is a known constant.
            value = F.lit(name or None).cast(get_column_type(df, self.partition))
            partition_df = df.filter(in_partitions(self.partition, [name]))
            result = result.plus_sorted(partition_df.withColumn(self.partition, value))
        return result

    def replacing(self, df: DataFrame) -> "Dataset":
        """Write ``df``, replacing the partitions it contains (dynamic partition overwrite)."""
        written = self.only(()).plus(df)
        return self.without(written.partitions()).union(written)

    def rewriting(
        self,
        partition_names: Collection[str],
        keep: Callable[[DataFrame], DataFrame],
        add: Callable[[DataFrame], DataFrame] | None = None,
        sort_by: Sequence[str] = (),
    ) -> "Dataset":
        """Rewrite the given partitions as the union of ``keep`` and ``add`` applied to their rows.

        Rows in large files are already grouped by partition, so they are copied without a shuffle;
        ``keep`` filters them and must not shuffle. Rows in small files are rebalanced with the
        output of ``add``, which prevents small files from accumulating.
        """
        affected = self.only(partition_names)
        unaffected = self.without(partition_names)
        existing_df = affected.read()
        new_df = add(existing_df) if add else existing_df.limit(0)
        if not affected.folders:
            return unaffected.plus(new_df, sort_by)
        in_small_file = F.col("_metadata.file_size") < _SMALL_FILE_BYTES
        rebalanced_df = self._rebalanced(
            keep(existing_df.filter(in_small_file)).unionByName(new_df)
        )
        return unaffected._written(
            rebalanced_df.unionByName(keep(existing_df.filter(~in_small_file))), sort_by
        )

    def _bulk_partitions(self, df: DataFrame) -> list[str]:
        """Return the partitions with a large share of ``df`` and enough rows for a file per task."""
        tasks_df = df.select(partition_name(self.partition), F.spark_partition_id())
        grouped = tasks_df.toDF("name", "task").groupBy("name")
        stats = grouped.agg(F.count("*"), F.count_distinct("task")).take(
            MAX_PARTITIONS + 1
        )
        check_partition_count(len(stats))
        min_rows = _BULK_FRACTION * sum(num_rows for _, num_rows, _ in stats)
        return [
            name
            for name, num_rows, num_tasks in stats
            if num_rows > max(min_rows, num_tasks * _SMALL_FILE_ROWS)
        ]

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` so that a small partition gets one task and a large one gets many."""
        if not self.partition:
            return df.hint("rebalance")
        num_buckets = max(parallelism(df.sparkSession), _MIN_BUCKETS)
        return df.hint("rebalance", num_buckets, column(self.partition))

    def _written(self, df: DataFrame, sort_by: Sequence[str]) -> "Dataset":
        evolved = self.widened(df.schema)
        partition_cols = self._levels()
        sort_cols = [quoted(name) for name in (*partition_cols, *sort_by)]
        if sort_cols:
            df = _nullify_empty_partition(df, partition_cols).sortWithinPartitions(
                *sort_cols
            )
        return evolved._saved(df)

    def _saved(self, df: DataFrame) -> "Dataset":
        evolved = self.widened(df.schema)
        partition_cols = self._levels()
        write_folder = f"{WRITE_COLUMN}=w{uuid.uuid4().hex}"
        target = Folder(self.spark, f"{self.root}/{write_folder}")
        writer = df.write.option("compression", "snappy")
        if not partition_cols:
            writer.parquet(target.uri)
            return replace(evolved, folders=(*self.folders, write_folder))
        with tune_for_many_partitions(df.sparkSession):
            writer.partitionBy(*partition_cols).parquet(target.uri)
        partition_folders = [
            f"{write_folder}/{name}" for name in target.names() if "=" in name
        ]
        check_partition_count(len(partition_folders))
        return replace(evolved, folders=(*self.folders, *partition_folders))

    def _levels(self) -> list[str]:
        return [self.partition] if self.partition else []


def _escape_glob(path: str) -> str:
    """Escape glob characters in ``path`` so that the reader treats them literally."""
    return re.sub(r"[{}\[\]*?]", r"\\\g<0>", path)


def _nullify_empty_partition(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Replace empty partition values with null, as both share a folder and must sort together."""
    for name in partition_cols:
        if get_column_type(df, name) == StringType():
            df = df.withColumn(name, F.nullif(column(name), F.lit("")))
    return df
