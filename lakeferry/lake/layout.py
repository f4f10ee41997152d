"""Storage layout for a lake's tables, topics, schemas and control tables."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from lakeferry.lake.table import LakeTable
from lakeferry.sources.control import ControlTable
from lakeferry.sources.registry import SchemaRegistry
from lakeferry.sources.topic import FolderTopic
from lakeferry.sources.versioned import VersionedTable
from lakeferry.spec import DEFAULT_DATABASE, MART_DATABASE, TableSpec, split_table_name
from lakeferry.workspace import new_run_folder


@dataclass(frozen=True)
class Lake:
    """A data lake stored under ``root``, which must be accessible to all executors.

    Tables from any other lake may replace the catalog entries of a ``disposable`` lake's tables.
    """

    spark: SparkSession
    root: str
    disposable: bool = False

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty, disposable lake in the cluster's shared folder."""
        return cls(spark, new_run_folder(spark, "lake"), disposable=True)

    def path(self, name: str, database: str = DEFAULT_DATABASE) -> str:
        """Return a table's storage path."""
        return f"{self.root}/{database}.db/{name}"

    def table(self, spec: TableSpec) -> LakeTable:
        """Return the keyed table for ``spec``, whether or not it exists yet."""
        path = self.path(spec.name, spec.database)
        return LakeTable(self.spark, path, spec, disposable=self.disposable)

    def open(self, name: str) -> LakeTable:
        """Open the existing keyed table ``database.table``; the database is optional."""
        return LakeTable.open(
            self.spark, self.storage(name).folder.uri, disposable=self.disposable
        )

    def storage(self, name: str) -> VersionedTable:
        """Return the versioned storage of ``database.table``, whether keyed or plain."""
        database, table = split_table_name(name)
        return self.plain_table(table, database=database)

    def plain_table(
        self,
        name: str,
        partition_col: str | None = None,
        database: str = DEFAULT_DATABASE,
    ) -> VersionedTable:
        """Return a table without a primary key, such as a summary or an archive."""
        path = self.path(name, database)
        return VersionedTable(
            self.spark, path, partition_col, disposable=self.disposable
        )

    def mart(self, name: str, partition_col: str) -> VersionedTable:
        """Return a table in the mart database."""
        return self.plain_table(name, partition_col, MART_DATABASE)

    def topic(self, name: str) -> FolderTopic:
        """Return the folder-backed topic ``name``."""
        return FolderTopic(self.spark, f"{self.root}/topics/{name}")

    @property
    def registry(self) -> SchemaRegistry:
        """Registry of the topics' wire schemas."""
        return SchemaRegistry(self.spark, f"{self.root}/schemas")

    @property
    def marks(self) -> ControlTable:
        """Control table storing the high-water mark of each table's last full load."""
        return ControlTable(
            self.spark, self.path("high_water_marks", "control"), "table_name"
        )

    @property
    def positions(self) -> ControlTable:
        """Control table storing the offsets from which to resume each topic after a load."""
        return ControlTable(
            self.spark, self.path("topic_positions", "control"), "topic"
        )
