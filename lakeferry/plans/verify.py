"""Health check to run on a lake table after a load or an upsert."""

from pyspark.sql import DataFrame, SparkSession

from lakeferry.lake.table import LakeTable
from lakeferry.operators.reconcile import VersionWindow, compute_table_health


def verify_table(spark: SparkSession, path: str, window: VersionWindow) -> DataFrame:
    """Count rows, keys, duplicates and tombstones in the latest snapshot of the table at ``path``.

    The snapshot stays available to follow-up SQL as the temporary view ``<table>_snapshot``.
    """
    table = LakeTable.open(spark, path)
    view_name = f"{table.spec.name}_snapshot"
    table.read().createOrReplaceTempView(view_name)
    return compute_table_health(
        spark.table(view_name), table.spec.key, table.spec.ordering, window
    )
