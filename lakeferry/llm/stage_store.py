"""Persist pipeline stage results so that an interrupted job can resume."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.sources.files import Folder
from lakeferry.workspace import unique_name


class StageStore:
    """Stage results stored under ``folder``, keyed by a fingerprint of the files at ``input_paths``.

    Adding, removing or modifying an input file invalidates all stages. Changes to the stage logic
    are not detected and require a new folder.
    """

    def __init__(
        self, spark: SparkSession, folder: str, input_paths: Sequence[str]
    ) -> None:
        self._spark = spark
        self._folder = (
            Folder(spark, folder) / f"inputs_{_fingerprint(spark, input_paths)}"
        )

    def result(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored result of stage ``name``, computing it first if necessary.

        Each attempt writes to its own folder, which is committed only after the write completes.
        """
        commit_marker = f"{name}.json"
        if not self._folder.has(commit_marker):
            attempt_name = unique_name(name)
            compute().write.parquet((self._folder / attempt_name).uri)
            self._folder.create_json(commit_marker, {"folder": attempt_name})
        result_folder = self._folder / self._folder.read_json(commit_marker)["folder"]
        return self._spark.read.parquet(result_folder.uri)


def _fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the path, size and modification time of each file without reading its contents."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files_df.agg(
        F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    ).first()[0]
