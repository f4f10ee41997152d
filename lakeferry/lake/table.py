"""A partitioned Parquet table whose rows are upserted by key."""

from collections.abc import Mapping
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from lakeferry.functions.columns import has_column, quoted, require_columns
from lakeferry.functions.envelope import CAPTURE_TIME_COLUMN, is_live, is_tombstone
from lakeferry.functions.partitions import partition_names
from lakeferry.functions.times import truncated_millis_sql
from lakeferry.lake.bookkeeping import (
    BOOKKEEPING_COLUMNS,
    COMMIT_COLUMN,
    POSITION_COLUMNS,
)
from lakeferry.lake.pending import (
    Backlog,
    initial_partition_sql,
    update_backlogs,
    merge_on_read_sql,
)
from lakeferry.operators.joins import broadcast_limit, join_on
from lakeferry.operators.latest import get_latest_per_key
from lakeferry.operators.merge import PartitionedMerge
from lakeferry.operators.precombine import Precombiner
from lakeferry.operators.projection import (
    conform_to_schema,
    convert_version_to_numeric,
    times_as_text,
    convert_timestamps_to_ntz,
)
from lakeferry.sources.catalog import CatalogTable
from lakeferry.sources.dataset import Dataset
from lakeferry.sources.parquet import is_file_scan
from lakeferry.sources.sql import query_relations
from lakeferry.sources.versioned import ROWS, Commit, VersionedTable
from lakeferry.spec import MergeRule, TableSpec, TableType
from lakeferry.workspace import checkpoint_eagerly

# Auxiliary datasets: uncompacted changes, and the keys and versions of hard deletes.
PENDING = "pending"
DELETED = "deleted"

# Commit properties: the table spec, the commit number of the last full load, and the size of each
# partition's pending changes.
SPEC = "spec"
LOADED_AT = "loaded_at"
BACKLOGS = "backlogs"


class LakeTable:
    """A keyed table stored at ``path``. Every write is a single atomic commit."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        *,
        disposable: bool = False,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.storage = VersionedTable(
            spark, path, spec.partition, disposable=disposable
        )

    def __str__(self) -> str:
        return f"{self.spec.qualified_name} at {self.storage.commit()}"

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, *, disposable: bool = False
    ) -> "LakeTable":
        """Open an existing table using the spec stored in its latest commit."""
        commit = VersionedTable(spark, path).existing_commit()
        return cls(
            spark,
            path,
            TableSpec.from_dict(commit.properties[SPEC]),
            disposable=disposable,
        )

    def read(
        self, commit: int | None = None, *, bookkeeping: bool = False
    ) -> DataFrame:
        """Read the table as of ``commit`` (default: latest), lazily merging any pending changes."""
        snapshot = self.storage.existing_commit(commit)
        if self.pending(snapshot).folders:
            relations = {
                name: dataset.read() for name, dataset in self._parts(snapshot).items()
            }
            df = query_relations(
                partial(self._merged_sql, snapshot, snapshot.rows.schema.names),
                relations,
            )
        else:
            df = snapshot.rows.read()
        return df if bookkeeping else df.drop(*BOOKKEEPING_COLUMNS)

    def pending(self, commit: Commit) -> Dataset:
        """Return the committed but uncompacted changes of a merge-on-read table."""
        empty = self.storage.new_dataset(PENDING, self.spec.partition)
        return commit.datasets.get(PENDING, empty).widened(commit.rows.schema)

    def load(
        self,
        df: DataFrame,
        properties: Mapping[str, object] | None = None,
        *,
        precombine: bool = False,
    ) -> Commit:
        """Overwrite the table with ``df``, deduplicating only for ``precombine`` or hard deletes."""
        base = replace(self.storage.commit(-1), number=self.storage.commit().number)
        df = self.prepared(df, base)
        if self.spec.hard_delete:
            df = self._newest(df)
            datasets = {ROWS: base.rows.plus(self._kept(df), self.spec.key)}
            datasets[DELETED] = self._with_deletions(base, df)
        elif precombine:
            datasets = {ROWS: self._plus_newest(base.rows, df)}
        else:
            datasets = {ROWS: base.rows.plus(df, self.spec.key)}
        properties = {LOADED_AT: base.number + 1, **(properties or {})}
        return self.publish(base, "load", datasets, properties)

    def upsert(
        self,
        changes: DataFrame,
        properties: Mapping[str, object] | None = None,
        *,
        stable: bool = False,
    ) -> Commit:
        """Upsert full row images by key, and store ``properties`` in the same commit.

        Columns match by name: missing ones are null, and new ones are added to the table. A value
        that does not fit its stored type fails the upsert. The changes are read once, so expensive
        or changing sources are safe; ``stable`` inputs skip that checkpoint. Otherwise, only plain
        file scans may be read again, when that avoids a shuffle.
        """
        base = self._latest()
        changes = self.prepared(changes, base)
        if (
            self.spec.table_type is TableType.MERGE_ON_READ
            or self.pending(base).folders
        ):
            return self._append(base, changes, properties)
        return self.publish(
            base, "upsert", self._folded(base, changes, stable), properties
        )

    def overwrite_keys(self, df: DataFrame) -> Commit:
        """Upsert ``df``, overwriting rows with matching keys regardless of the merge rule."""
        base = self.compact()
        arrival_spec = replace(self.spec, rule=MergeRule.ARRIVAL_WINS)
        arrival_table = LakeTable(self.spark, self.storage.folder.uri, arrival_spec)
        datasets = arrival_table._folded(base, self.prepared(df, base))
        return self.publish(base, "overwrite_keys", datasets)

    def compact(self, condition: Column | None = None) -> Commit:
        """Merge the pending changes that match ``condition`` (default: all) into the base rows."""
        base = self._latest()
        pending = self.pending(base)
        if not pending.folders:
            return base
        changes = pending.read()
        remaining = pending.only(())
        if condition is not None:
            remaining = remaining.plus(
                changes.filter(~condition.eqNullSafe(True)), self.spec.key
            )
            changes = changes.filter(condition)
        datasets = {
            ROWS: base.rows,
            **self._folded(base, changes, stable=True),
            PENDING: remaining,
        }
        backlogs = update_backlogs({}, remaining, datasets[ROWS], self.spec.key)
        return self.publish(base, "compact", datasets, _serialize_backlogs(backlogs))

    def sync_catalog(self) -> None:
        """Sync the table's catalog entry to the latest commit, including pending changes."""
        entry = CatalogTable(self.spark, self.spec.database, self.spec.name)
        snapshot = self.storage.existing_commit()
        if (
            self.spec.table_type is TableType.MERGE_ON_READ
            or self.pending(snapshot).folders
        ):
            visible_columns = [
                name
                for name in snapshot.rows.schema.names
                if name not in BOOKKEEPING_COLUMNS
            ]
            query = partial(self._merged_sql, snapshot, visible_columns)
            entry.sync_view(
                self.storage, replace(snapshot, datasets=self._parts(snapshot)), query
            )
        else:
            is_insert_only = self.spec.rule is MergeRule.INSERT_ONLY
            entry.sync(
                self.storage, appended=is_insert_only, hidden=BOOKKEEPING_COLUMNS
            )

    def publish(
        self,
        base: Commit,
        operation: str,
        datasets: Mapping[str, Dataset],
        properties: Mapping[str, object] | None = None,
    ) -> Commit:
        """Publish the commit after ``base``, unless there is nothing to record."""
        if not datasets and not properties:
            return base
        properties = {SPEC: self.spec.to_dict(), **(properties or {})}
        return self.storage.publish(base, operation, datasets, properties)

    def rank(self, df: DataFrame) -> list[Column]:
        """Return the per-key ordering columns; a change must outrank the stored row to apply."""
        return [F.expr(expr) for expr in self._rank_sql(df.schema)]

    def prepared(self, df: DataFrame, base: Commit) -> DataFrame:
        """Conform ``df`` to the table schema and add the number of the commit after ``base``."""
        versioned_df = to_lake_rows(df, self.spec).withColumn(
            COMMIT_COLUMN, F.lit(base.number + 1).cast("bigint")
        )
        return conform_to_schema(versioned_df, base.rows.schema)

    def _latest(self) -> Commit:
        """Return the latest commit; raise ``ValueError`` if the spec's column roles differ."""
        base = self.storage.commit()
        stored = TableSpec.from_dict(base.properties.get(SPEC) or self.spec.to_dict())
        if stored.roles != self.spec.roles:
            raise ValueError(
                f"only a load can change the roles {stored.roles} of {stored.name}"
            )
        return base

    def _tie_breakers(self) -> list[str]:
        return [*self.spec.tie_breakers, *POSITION_COLUMNS.values()]

    def _rank_sql(self, schema: StructType) -> list[str]:
        types = {field.name.lower(): field.dataType for field in schema}
        tie_breakers = [
            quoted(name) for name in self._tie_breakers() if name.lower() in types
        ]
        ordering = quoted(self.spec.ordering)
        order = [ordering, *tie_breakers]
        from_topic = POSITION_COLUMNS["topic_offset"] in types
        if from_topic and types[self.spec.ordering.lower()] == TimestampNTZType():
            # Messages have millisecond precision; loaded rows must not win on precision alone.
            order = [truncated_millis_sql(ordering), *tie_breakers, ordering]
        match self.spec.rule:
            case MergeRule.ARRIVAL_WINS:
                return [COMMIT_COLUMN, *order]
            case MergeRule.INSERT_ONLY:
                return [f"-{COMMIT_COLUMN}", *order]
            case MergeRule.ORDERING_WINS:
                # Equal tie breakers indicate a redelivery; without any, the later commit wins.
                all_null = " AND ".join(
                    ["true", *(f"{name} IS NULL" for name in tie_breakers)]
                )
                return [*order, f"if({all_null}, {COMMIT_COLUMN}, NULL)"]

    def _newest(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(
            df, self.spec.key, [*self.rank(df), self.spec.partition]
        )

    def _plus_newest(
        self, dataset: Dataset, df: DataFrame, stable: bool = False
    ) -> Dataset:
        """Append the latest row per key; file scans and ``stable`` inputs may avoid a shuffle."""
        spec = self.spec
        if stable or is_file_scan(df):
            precombiner = Precombiner(
                df, spec.key, [*self.rank(df), spec.partition], spec.partition
            )
            if precombiner.pays_off:
                return dataset.plus_sorted(precombiner.sorted_rows())
        return dataset.plus(self._newest(df), spec.key)

    def _in_first_homes(self, latest: DataFrame, changes: DataFrame) -> DataFrame:
        """Assign each key the partition it had in its first batch of ``changes``."""
        first = F.max(
            F.expr(initial_partition_sql(self.spec, self._rank_sql(changes.schema)))
        )
        partitions = changes.groupBy(*map(quoted, self.spec.key)).agg(
            first["home"].alias("_home")
        )
        joined = join_on(latest, partitions, self.spec.key, "inner", nulls_match=True)
        return joined.withColumn(self.spec.partition, F.col("_home")).drop("_home")

    def _parts(self, snapshot: Commit) -> dict[str, Dataset]:
        """Return the datasets needed for merge-on-read, each widened to the full table schema."""
        datasets = {**snapshot.datasets, PENDING: self.pending(snapshot)}
        return {
            name: dataset.widened(snapshot.rows.schema)
            for name, dataset in datasets.items()
        }

    def _merged_sql(
        self, snapshot: Commit, columns: list[str], **relations: str
    ) -> str:
        rank = self._rank_sql(snapshot.rows.schema)
        limit = broadcast_limit(self.spark)
        return merge_on_read_sql(
            self.spec,
            columns,
            rank,
            _read_backlogs(snapshot).values(),
            limit,
            **relations,
        )

    def _append(
        self, base: Commit, changes: DataFrame, properties: Mapping[str, object] | None
    ) -> Commit:
        """Append to the pending changes and compact eligible partitions in the same commit."""
        spec = self.spec
        rows = base.rows.widened(changes.schema)
        empty = self.pending(base).only(())
        write = empty.plus_copied if is_file_scan(changes) else empty.plus
        added = write(changes, spec.key)
        if not added.folders and rows == base.rows:
            return self.publish(base, "upsert", {}, properties)
        pending = self.pending(base).union(added)
        backlogs = update_backlogs(_read_backlogs(base), added, rows, spec.key)

        batch_counts = {
            name: len(folders) for name, folders in pending.partitions().items()
        }
        fragmented = {
            name
            for name, count in batch_counts.items()
            if count > spec.max_pending_batches
        }
        to_compact = self._due(backlogs, fragmented)
        datasets = {ROWS: rows}
        if to_compact:
            datasets |= self._folded(base, pending.only(to_compact).read(), stable=True)
        if fragmented - to_compact:
            pending = pending.rewriting(
                fragmented - to_compact, lambda df: df, sort_by=spec.key
            )
        datasets[PENDING] = pending.without(to_compact)
        remaining = _serialize_backlogs(
            {name: backlogs[name] for name in backlogs.keys() - to_compact}
        )
        return self.publish(
            base, "upsert", datasets, {**remaining, **(properties or {})}
        )

    def _due(self, backlogs: Mapping[str, Backlog], fragmented: set[str]) -> set[str]:
        """Return the partitions that are due for compaction."""
        spec, to_compact = self.spec, fragmented
        if (max_ratio := spec.max_pending_share) is not None:
            to_compact = {
                name
                for name, backlog in backlogs.items()
                if backlog.rows > max_ratio * backlog.stored_rows
                and backlog.rows >= spec.min_pending_rows
            }
        # Without partition moves, a key's first change fixes its partition and may be in any one.
        if spec.table_type is TableType.COPY_ON_WRITE or (
            to_compact and not spec.move_partition
        ):
            return set(backlogs)
        return to_compact

    def _kept(self, df: DataFrame) -> DataFrame:
        return df.filter(is_live()) if self.spec.hard_delete else df

    def _merge(self, base: Commit, changes: DataFrame) -> PartitionedMerge:
        """Build a merge of ``changes`` against the stored rows and deleted keys of ``base``."""
        spec = self.spec
        dataset = base.rows.widened(changes.schema)
        if spec.rule is MergeRule.INSERT_ONLY:
            # A redelivered row is an exact duplicate, so its original is in the same partition.
            dataset = dataset.only(partition_names(changes, spec.partition))
        stored = dataset.read()
        if DELETED in base.datasets:
            stored = stored.unionByName(
                base.datasets[DELETED].read(), allowMissingColumns=True
            )
        return PartitionedMerge(
            stored,
            changes,
            spec.key,
            self.rank(changes),
            spec.partition,
            move=spec.move_partition,
        )

    def _folded(
        self, base: Commit, changes: DataFrame, stable: bool = False
    ) -> dict[str, Dataset]:
        """Write the partitions affected by ``changes`` and return the modified datasets."""
        spec = self.spec
        rows = base.rows.widened(changes.schema)
        latest = self._newest(changes)
        pin_partitions = not spec.move_partition and bool(self.pending(base).folders)
        if pin_partitions:
            latest = self._in_first_homes(latest, changes)
            stable = False
        if not rows.folders and not spec.hard_delete:
            loaded = (
                rows.plus(latest, spec.key)
                if pin_partitions
                else self._plus_newest(rows, changes)
            )
            return {ROWS: loaded}
        if spec.rule is MergeRule.INSERT_ONLY and not (
            spec.hard_delete or pin_partitions
        ):
            return self._extended_log(base, changes, stable)

        # Hard deletes read the latest rows twice, and both reads must break ties the same way.
        if not stable or spec.hard_delete:
            changes = latest = checkpoint_eagerly(latest)
        merge = self._merge(base, changes)
        affected = merge.touched_partitions()
        if not affected:
            return {} if rows == base.rows else {ROWS: rows}

        incoming = merge.incoming(latest)
        if spec.rule is MergeRule.INSERT_ONLY:
            merged = rows.plus(self._kept(incoming), spec.key)
        else:
            replaced = merge.replaced_keys()
            merged = rows.rewriting(
                affected,
                keep=replaced.cleared,
                add=lambda stored: replaced.rechecked(stored).unionByName(
                    self._kept(incoming)
                ),
                sort_by=spec.key,
            )
        if spec.hard_delete:
            return {ROWS: merged, DELETED: self._with_deletions(base, incoming)}
        return {ROWS: merged}

    def _extended_log(
        self, base: Commit, changes: DataFrame, stable: bool
    ) -> dict[str, Dataset]:
        """Append new keys to an insert-only table, finding them before shuffling any full rows."""
        rows = base.rows.widened(changes.schema)
        versions = changes
        if not stable:
            changes = checkpoint_eagerly(changes)
            versions = checkpoint_eagerly(self._newest(self._deciding_columns(changes)))
        merge = self._merge(base, versions)
        if not merge.touched_partitions():
            return {} if rows == base.rows else {ROWS: rows}
        if merge.few_exceptions:
            return {ROWS: self._plus_newest(rows, merge.incoming(changes), stable=True)}
        # Filtering out many redeliveries needs a join, which reuses the deduplication shuffle.
        return {ROWS: rows.plus(merge.incoming(self._newest(changes)), self.spec.key)}

    def _deciding_columns(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the key, rank and partition columns, plus any ``extra_columns`` present."""
        needed = [
            *self.spec.roles,
            *self._tie_breakers(),
            COMMIT_COLUMN,
            *extra_columns,
        ]
        names = [name for name in df.columns if name.lower() in map(str.lower, needed)]
        return df.select(*map(quoted, names))

    def _with_deletions(self, base: Commit, df: DataFrame) -> Dataset:
        """Record the keys deleted by ``df`` so that stale changes cannot reinsert them."""
        deletions = self._deciding_columns(
            df.filter(is_tombstone()), CAPTURE_TIME_COLUMN
        )
        deleted_keys = base.datasets.get(DELETED) or self.storage.new_dataset(
            DELETED, None
        )
        return deleted_keys.plus(deletions)


def _read_backlogs(commit: Commit) -> dict[str, Backlog]:
    return {
        name: Backlog(**entry)
        for name, entry in commit.properties.get(BACKLOGS, {}).items()
    }


def _serialize_backlogs(backlogs: Mapping[str, Backlog]) -> dict[str, object]:
    return {BACKLOGS: {name: asdict(backlog) for name, backlog in backlogs.items()}}


def to_lake_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Normalize the version and time columns and derive the partition according to ``spec``.

    Raises ``ValueError`` if a key, ordering or partition column is missing.
    """
    df = convert_version_to_numeric(df, spec.ordering)
    df = times_as_text(df) if spec.times_as_text else convert_timestamps_to_ntz(df)
    if spec.derived_partition and not has_column(df, spec.partition):
        df = df.withColumn(spec.partition, F.expr(spec.derived_partition))
    require_columns(df, spec.roles)
    return df
