"""Shared storage for intermediate results that survives executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a single-machine session without that setting gets a temporary folder instead.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="lakeferry-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_name(prefix: str) -> str:
    """Generate a table or folder name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex}"


def new_run_folder(spark: SparkSession, prefix: str = "run") -> str:
    """Return a unique path under the shared folder for a single run's tables."""
    return f"{get_shared_folder(spark)}/lakeferry/{unique_name(prefix)}"


def checkpoint_eagerly(df: DataFrame) -> DataFrame:
    """Materialize ``df`` now so that all downstream reads and retries see the same result."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
