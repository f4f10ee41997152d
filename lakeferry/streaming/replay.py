"""Replay a captured table as a stream of micro-batches, e.g. for a backfill."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.sources.files import Folder
from lakeferry.sources.parquet import read_stream
from lakeferry.sources.versioned import VersionedTable
from lakeferry.workspace import unique_name

_PLAN_FILE = "_plan.json"


def replay_table(
    path: str, target: VersionedTable, batches: int = 1, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Read ``columns`` of the Parquet table at ``path`` as a stream to be written to ``target``.

    The table is read in place, in at least ``batches`` micro-batches. A batch consists of whole
    files, so if the first run finds too few, it stages smaller ones in the target's folder. The
    replay plan is persisted there too, so every later run builds the same stream and each row
    appears exactly once, even if files have since been added to the table.
    """
    source_df = target.spark.read.parquet(path)
    schema = source_df.select(*columns).schema
    staging_folder = target.folder / "replay"
    if not staging_folder.exists():
        temp_folder = target.folder / unique_name("_replay")
        _plan_replay(source_df, columns, batches, temp_folder)
        temp_folder.move_to(staging_folder)

    plan = staging_folder.read_json(_PLAN_FILE)
    source_stream = read_stream(target.spark, path, schema, plan["files_per_batch"])
    if not plan["split_files"]:
        return source_stream
    staged_stream = read_stream(
        target.spark, staging_folder.uri, schema, plan["files_per_batch"]
    )
    return staged_stream.union(
        source_stream.filter(~_input_file_path().isin(plan["split_files"]))
    )


def _plan_replay(
    df: DataFrame, columns: Sequence[str], batches: int, temp_folder: Folder
) -> None:
    num_files, row_counts = len(df.inputFiles()), {}
    if num_files < batches:
        row_counts = dict(df.groupBy(_input_file_path()).count().collect())
        rows_per_file = _items_per_part(sum(row_counts.values()), batches)
        df.select(*columns).write.option("maxRecordsPerFile", rows_per_file).parquet(
            temp_folder.uri
        )
        num_files = sum(name.endswith(".parquet") for name in temp_folder.names())
    temp_folder.create_json(
        _PLAN_FILE,
        {
            "split_files": [*row_counts],
            "files_per_batch": _items_per_part(num_files, batches),
        },
    )


def _input_file_path() -> Column:
    """Return each row's file path without the URI scheme, which batch and stream readers format differently."""
    return F.regexp_replace("_metadata.file_path", "^[^/]*/+", "")


def _items_per_part(total: int, num_parts: int) -> int:
    """Return an even chunk size for ``total`` items that keeps the last of ``num_parts`` non-empty."""
    chunk_size = ceil(total / num_parts)
    return max(
        chunk_size if chunk_size * (num_parts - 1) < total else chunk_size - 1, 1
    )
