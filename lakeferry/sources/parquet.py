"""Batch and streaming readers for plain Parquet inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeferry.sources.files import Folder

MAX_BATCH_BYTES_CONF = "spark.lakeferry.maxBatchBytes"

_DEFAULT_MAX_BATCH_BYTES = str(16 * 1024**3)
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def table_path(folder: str, name: str) -> str:
    """Return the path of the table ``name`` in a folder of Parquet tables."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` from a single Parquet file or a folder of them."""
    return spark.read.parquet(table_path(folder, name))


def is_file_scan(rows: DataFrame) -> bool:
    """Return whether ``rows`` is a file scan with only deterministic filters and projections.

    Such a DataFrame is safe to rescan.
    """
    plan = node = rows._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    is_relation = node.nodeName() == "LogicalRelation"
    return is_relation and plan.deterministic() and bool(rows.inputFiles())


def read_repartitioned(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read like :func:`read_table`, repartitioning a table too small to split across all cores.

    Use this when per-row processing costs far more than the shuffle.
    """
    df = read_table(spark, folder, name)
    num_cores = spark.sparkContext.defaultParallelism
    if Folder(spark, table_path(folder, name)).is_smaller_than(
        num_cores * _MIN_SPLIT_BYTES
    ):
        return df.repartition(num_cores)
    return df


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files at or under ``path`` as a stream with an explicit schema.

    A backlog is read in full, in micro-batches limited by ``max_files_per_batch`` if set and by
    ``spark.lakeferry.maxBatchBytes`` otherwise.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    # By default a file is ignored if it is a week older than the newest one seen.
    reader = reader.option("maxFileAge", "36500d")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            spark.conf.get(MAX_BATCH_BYTES_CONF, _DEFAULT_MAX_BATCH_BYTES),
        )
    # The streaming file source accepts a single file only as a glob pattern.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")
