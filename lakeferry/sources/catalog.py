"""Sync a versioned table to the catalog so that it can be queried by name in SQL.

A catalog entry is either an external table whose partitions point to the latest commit's
directories, or a view over several such tables. During a sync, table readers see a commit one
partition at a time. View readers, like path-based readers, see it atomically.
"""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField

from lakeferry.functions.columns import quoted
from lakeferry.sources.dataset import WRITE_COLUMN, Dataset, decode_partition_name
from lakeferry.sources.versioned import Commit, VersionedTable
from lakeferry.workspace import get_shared_folder

_SYNCED_PATH_PROPERTY = "lakeferry.path"
_SYNCED_COMMIT_PROPERTY = "lakeferry.commit"
_DISPOSABLE_PROPERTY = "lakeferry.disposable"
_KIND_PROPERTY = "lakeferry.kind"
_PARTITIONS_PER_STATEMENT = 500
_RECENT_COMMITS = 10
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})

PartitionValues = tuple[str, ...]


def to_sql_literal(text: str) -> str:
    """Escape ``text`` as a SQL string literal, preventing ``${variable}`` substitution."""
    return f"'{text.translate(_ESCAPES)}'"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create ``database`` at ``location`` if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {to_sql_literal(location)}"
    )


class CatalogTable:
    """A table or view registered as ``database.name`` in the session catalog."""

    def __init__(self, spark: SparkSession, database: str, name: str) -> None:
        self._spark = spark
        self._database = database
        self._name = name
        self.identifier = f"{quoted(database)}.{quoted(name)}"

    def read(self) -> DataFrame:
        """Read the table or view through the catalog."""
        return self._spark.table(self.identifier)

    def partitions(self) -> set[PartitionValues]:
        """Return the registered partitions, one per directory, with ``''`` for null."""
        partition_rows = self._spark.sql(f"SHOW PARTITIONS {self.identifier}").collect()
        return {
            tuple(map(decode_partition_name, path.split("/")))
            for (path,) in partition_rows
        }

    def sync(
        self,
        table: VersionedTable,
        *,
        appended: bool = False,
        hidden: Collection[str] = (),
    ) -> None:
        """Sync the latest commit of a partitioned ``table``, excluding the ``hidden`` columns.

        A catalog partition has a single location, so a table whose partitions are ``appended`` to
        gets ``_lake_write`` as a second partition column. An interrupted sync is safe to retry.
        """
        commit = table.existing_commit()
        partition_columns = _levels(commit.rows, appended)
        target_locations = _get_partition_locations(commit.rows, appended)
        if len(target_locations) < len(commit.rows.folders):
            raise ValueError(f"{table.folder.uri} has several folders in one partition")
        visible_fields = [
            field for field in commit.rows.schema if field.name not in hidden
        ]
        synced_commit_number = self._prepare(table, visible_fields, partition_columns)
        if synced_commit_number == commit.number:
            return
        synced_locations = _get_partition_locations(
            table.commit(synced_commit_number).rows, appended
        )
        if synced_locations:
            # Invalidate the synced commit so that a retry does not trust stale locations.
            self._record(-1)
        self._sync_partitions(partition_columns, target_locations, synced_locations)
        self._record(commit.number)
        self._spark.catalog.refreshTable(self.identifier)

    def sync_view(
        self, table: VersionedTable, commit: Commit, build_query: Callable[..., str]
    ) -> None:
        """Publish ``commit`` as a view; ``build_query`` builds its SQL from the dataset relations.

        Each dataset is registered as ``<name>__<dataset>`` and the view filters it to the commit's
        partitions, so replacing the view is atomic for readers. Partitions of the previous view
        and of recent commits stay registered for in-flight queries.
        """
        synced_commit_number = self._claim(table, "VIEW")
        retained_commits = [
            *table.latest_commits(_RECENT_COMMITS),
            table.commit(synced_commit_number),
        ]
        relations = {}
        for name, dataset in commit.datasets.items():
            backing_table = CatalogTable(
                self._spark, self._database, f"{self._name}__{name}"
            )
            partition_columns, target_locations = _levels(
                dataset, True
            ), _get_partition_locations(dataset, True)
            backing_table._prepare(table, dataset.schema, partition_columns)
            existing_partitions = backing_table.partitions()
            retained_locations = (
                _get_partition_locations(retained.datasets.get(name, dataset), True)
                for retained in retained_commits
            )
            backing_table._drop_partitions(
                partition_columns,
                existing_partitions.difference(target_locations, *retained_locations),
            )
            backing_table._add_partitions(
                partition_columns,
                {
                    key: target_locations[key]
                    for key in target_locations.keys() - existing_partitions
                },
            )
            relations[name] = (
                f"(SELECT * FROM {backing_table.identifier} WHERE {_build_partition_predicate(partition_columns, target_locations)})"
            )
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {self.identifier} {_build_tblproperties_clause(table, 'VIEW', commit.number)}"
            f" AS {build_query(**relations)}"
        )

    def _claim(self, table: VersionedTable, kind: str) -> int | None:
        """Return the synced commit number if the entry matches ``table`` and ``kind``.

        Otherwise, create the database or drop the conflicting entry as needed, and return None.
        Raise ValueError if the name belongs to another table not registered as disposable.
        """
        if not self._spark.catalog.tableExists(self.identifier):
            # The database outlives a disposable lake, so it must be located outside that lake.
            location = table.folder.uri.rpartition("/")[0]
            if table.disposable:
                location = (
                    f"{get_shared_folder(self._spark)}/lakeferry/{self._database}.db"
                )
            create_database(self._spark, self._database, location)
            return None
        properties = dict(
            self._spark.sql(f"SHOW TBLPROPERTIES {self.identifier}").collect()
        )
        if _SYNCED_PATH_PROPERTY not in properties:
            raise ValueError(f"{self.identifier} exists and is not a lake table")
        path = properties[_SYNCED_PATH_PROPERTY]
        existing_kind = properties.get(_KIND_PROPERTY, "TABLE")
        if (path, existing_kind) == (table.folder.uri, kind):
            return int(properties[_SYNCED_COMMIT_PROPERTY])
        if path != table.folder.uri and properties.get(_DISPOSABLE_PROPERTY) != "true":
            raise ValueError(
                f"{self.identifier} already names the lake table at {path}"
            )
        self._drop(existing_kind)
        return None

    def _prepare(
        self,
        table: VersionedTable,
        columns: Iterable[StructField],
        partition_columns: Sequence[str],
    ) -> int:
        """Create the external table or evolve its schema; return the synced commit number or -1."""
        write_fields = (
            [StructField(WRITE_COLUMN, StringType())]
            if WRITE_COLUMN in partition_columns
            else []
        )
        fields = [*columns, *write_fields]
        synced_commit_number = self._claim(table, "TABLE")
        if synced_commit_number is not None:
            if self._widen(fields, partition_columns):
                return synced_commit_number
            self._drop("TABLE")
        self._spark.sql(
            f"CREATE TABLE {self.identifier} ({_build_columns_ddl(fields)}) USING parquet"
            f" PARTITIONED BY ({', '.join(map(quoted, partition_columns))})"
            f" LOCATION {to_sql_literal(table.folder.uri)} {_build_tblproperties_clause(table, 'TABLE')}"
        )
        return -1

    def _widen(
        self, fields: Sequence[StructField], partition_columns: Sequence[str]
    ) -> bool:
        """Add missing columns, or return False if the schema or partitioning is incompatible."""
        existing_types = {
            field.name.lower(): field.dataType for field in self.read().schema
        }
        target_types = {field.name.lower(): field.dataType for field in fields}
        same_partitioning = list(existing_types)[-len(partition_columns) :] == [
            column.lower() for column in partition_columns
        ]
        if not (same_partitioning and existing_types.items() <= target_types.items()):
            return False
        if missing_fields := [
            field for field in fields if field.name.lower() not in existing_types
        ]:
            self._alter(f"ADD COLUMNS ({_build_columns_ddl(missing_fields)})")
        return True

    def _drop(self, kind: str) -> None:
        """Drop the external table or view, leaving its data files in place."""
        self._spark.sql(
            f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {self.identifier}"
        )

    def _sync_partitions(
        self,
        partition_columns: Sequence[str],
        target_locations: dict[PartitionValues, str],
        synced_locations: dict[PartitionValues, str],
    ) -> None:
        """Add, relocate and drop partitions; ``synced_locations`` is from the last complete sync."""
        existing_partitions = self.partitions()
        self._add_partitions(
            partition_columns,
            {
                values: target_locations[values]
                for values in target_locations.keys() - existing_partitions
            },
        )
        for values in sorted(target_locations.keys() & existing_partitions):
            if target_locations[values] != synced_locations.get(values):
                self._alter(
                    f"{_build_partition_clause(partition_columns, values)} SET LOCATION {to_sql_literal(target_locations[values])}"
                )
        self._drop_partitions(
            partition_columns, existing_partitions - target_locations.keys()
        )

    def _add_partitions(
        self, partition_columns: Sequence[str], locations: Mapping[PartitionValues, str]
    ) -> None:
        for batch in batched(sorted(locations.items()), _PARTITIONS_PER_STATEMENT):
            clauses = (
                f"{_build_partition_clause(partition_columns, key)} LOCATION {to_sql_literal(path)}"
                for key, path in batch
            )
            self._alter(f"ADD {' '.join(clauses)}")

    def _drop_partitions(
        self, partition_columns: Sequence[str], partitions: Collection[PartitionValues]
    ) -> None:
        for batch in batched(sorted(partitions), _PARTITIONS_PER_STATEMENT):
            self._alter(
                f"DROP {', '.join(_build_partition_clause(partition_columns, values) for values in batch)}"
            )

    def _record(self, commit_number: int) -> None:
        self._alter(
            f"SET TBLPROPERTIES ('{_SYNCED_COMMIT_PROPERTY}' = '{commit_number}')"
        )

    def _alter(self, clause: str) -> None:
        self._spark.sql(f"ALTER TABLE {self.identifier} {clause}")


def _build_tblproperties_clause(
    table: VersionedTable, kind: str, commit_number: int = -1
) -> str:
    properties = {
        _SYNCED_PATH_PROPERTY: table.folder.uri,
        _DISPOSABLE_PROPERTY: str(table.disposable).lower(),
        _KIND_PROPERTY: kind,
        _SYNCED_COMMIT_PROPERTY: str(commit_number),
    }
    pairs = (
        f"{to_sql_literal(name)} = {to_sql_literal(value)}"
        for name, value in properties.items()
    )
    return f"TBLPROPERTIES ({', '.join(pairs)})"


def _levels(dataset: Dataset, appended: bool) -> list[str]:
    return [
        column for column in (dataset.partition, appended and WRITE_COLUMN) if column
    ]


def _get_partition_locations(
    dataset: Dataset, appended: bool
) -> dict[PartitionValues, str]:
    """Return the location of each catalog partition."""
    value_extractors = {
        dataset.partition: dataset.partition_of,
        WRITE_COLUMN: dataset.write_of,
    }
    partition_columns = _levels(dataset, appended)
    return {
        tuple(
            value_extractors[column](folder) for column in partition_columns
        ): f"{dataset.root}/{folder}"
        for folder in dataset.folders
    }


def _build_partition_clause(
    partition_columns: Sequence[str], values: PartitionValues
) -> str:
    pairs = (
        f"{quoted(column)} = {to_sql_literal(value) if value else 'NULL'}"
        for column, value in zip(partition_columns, values, strict=True)
    )
    return f"PARTITION ({', '.join(pairs)})"


def _build_partition_predicate(
    partition_columns: Sequence[str], partitions: Collection[PartitionValues]
) -> str:
    """Build a predicate that matches exactly ``partitions``, using only partition columns."""
    if not partitions:
        return "false"
    column_exprs = ", ".join(
        f"nvl(string({quoted(column)}), '')" for column in partition_columns
    )
    partition_literals = ", ".join(
        to_sql_literal("/".join(values)) for values in sorted(partitions)
    )
    return f"concat_ws('/', {column_exprs}) IN ({partition_literals})"


def _build_columns_ddl(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in fields
    )
