"""Parquet tables with atomic commits and time travel.

A job writes new folders and then publishes one small JSON commit that lists the table's folders.
A job that stops before committing leaves the table unchanged. Publishing is a rename, so it needs
a file system with atomic renames, or a single writer per table.
"""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeferry.sources.dataset import Dataset
from lakeferry.sources.files import Folder, Journal

ROWS = "rows"

_log = logging.getLogger(__name__)


class ConcurrentCommitError(RuntimeError):
    """Another job changed the table after this one had read it."""


@dataclass(frozen=True)
class Commit:
    """A snapshot of a table; ``number`` is -1 before the first commit.

    ``properties`` are committed atomically with the data, so they can safely store stream offsets.
    """

    number: int
    datasets: Mapping[str, Dataset]
    properties: Mapping[str, object]
    operation: str = ""
    published_at: str = ""

    def __str__(self) -> str:
        return f"commit {self.number} ({self.operation}, {self.published_at})"

    @property
    def rows(self) -> Dataset:
        """The table's main dataset."""
        return self.datasets[ROWS]


class VersionedTable:
    """A versioned table at ``path``, optionally partitioned by the column ``partition``.

    Any other table may take over the catalog name of a ``disposable`` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: str | None = None,
        *,
        disposable: bool = False,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.partition = partition
        self.disposable = disposable
        self._journal = Journal(self.folder / "commits")

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return 0 in self._journal

    def commit(self, number: int | None = None) -> Commit:
        """Load commit ``number``, defaulting to the latest."""
        if number is None:
            number = len(self._journal) - 1
        if number == -1:
            return Commit(number, {ROWS: self.new_dataset(ROWS, self.partition)}, {})
        manifest = self._journal.read(number)
        datasets = {
            name: Dataset(
                self.spark,
                f"{self.folder.uri}/{name}",
                entry["partition"],
                StructType.fromJson(entry["schema"]),
                tuple(entry["folders"]),
            )
            for name, entry in manifest.pop("datasets").items()
        }
        return Commit(number, datasets, **manifest)

    def existing_commit(self, number: int | None = None) -> Commit:
        """Load a commit like :meth:`commit`; raise ``LookupError`` if the table does not exist."""
        commit = self.commit(number)
        if commit.number == -1:
            raise LookupError(f"there is no table at {self.folder.uri}")
        return commit

    def latest_commits(self, count: int) -> list[Commit]:
        """Return the last ``count`` commits, oldest first."""
        num_commits = len(self._journal)
        return [
            self.commit(number)
            for number in range(max(num_commits - count, 0), num_commits)
        ]

    def new_dataset(self, name: str, partition: str | None) -> Dataset:
        """Return an empty dataset inside the table's folder."""
        return Dataset(self.spark, f"{self.folder.uri}/{name}", partition)

    def publish(
        self,
        base: Commit,
        operation: str,
        datasets: Mapping[str, Dataset],
        properties: Mapping[str, object] | None = None,
    ) -> Commit:
        """Publish the commit after ``base``; datasets and properties not given are carried over."""
        new_commit = Commit(
            base.number + 1,
            {**base.datasets, **datasets},
            {**base.properties, **(properties or {})},
            operation,
            datetime.now(UTC).isoformat(),
        )
        dataset_entries = {
            name: {
                "partition": d.partition,
                "schema": d.schema.jsonValue(),
                "folders": d.folders,
            }
            for name, d in new_commit.datasets.items()
        }
        manifest = {
            "operation": new_commit.operation,
            "published_at": new_commit.published_at,
            "properties": new_commit.properties,
            "datasets": dataset_entries,
        }
        try:
            self._journal.write(new_commit.number, manifest)
        except FileExistsError as error:
            message = f"{self.folder.uri} is past commit {base.number}"
            raise ConcurrentCommitError(message) from error
        _log.info("%s is at %s", self.folder.uri, new_commit)
        return new_commit

    def read(self, commit: int | None = None) -> DataFrame:
        """Read the table as of ``commit``, or the latest; later commits do not affect the result."""
        return self.existing_commit(commit).rows.read()

    def overwrite(
        self, df: DataFrame, properties: Mapping[str, object] | None = None
    ) -> Commit:
        """Overwrite the table's data and schema with ``df``."""
        base = self.commit()
        dataset = self.new_dataset(ROWS, self.partition).plus(df)
        return self.publish(base, "overwrite", {ROWS: dataset}, properties)

    def append(
        self, df: DataFrame, properties: Mapping[str, object] | None = None
    ) -> Commit:
        """Append ``df`` without rewriting existing files."""
        base = self.commit()
        return self.publish(base, "append", {ROWS: base.rows.plus(df)}, properties)

    def overwrite_partitions(
        self,
        df: DataFrame,
        properties: Mapping[str, object] | None = None,
        *,
        clear: Collection[str] = (),
    ) -> Commit:
        """Overwrite the partitions present in ``df``, and truncate those named in ``clear``."""
        base = self.commit()
        dataset = base.rows.without(clear).replacing(df)
        return self.publish(base, "overwrite_partitions", {ROWS: dataset}, properties)

    def retired_folders(self, keep_commits: int, since: int = 0) -> list[str]:
        """List folders from commit ``since`` on that the last ``keep_commits`` do not reference.

        Deleting them reclaims the storage of older snapshots; that is left to the lake's operator.
        """
        if keep_commits < 1:
            raise ValueError("the latest commit has to be kept")
        num_commits = len(self._journal)
        cutoff = max(num_commits - keep_commits, 0)

        def get_folders(commit_numbers: range) -> set[str]:
            return {
                f"{dataset.root}/{folder}"
                for number in commit_numbers
                for dataset in self.commit(number).datasets.values()
                for folder in dataset.folders
            }

        return sorted(
            get_folders(range(since, cutoff)) - get_folders(range(cutoff, num_commits))
        )
