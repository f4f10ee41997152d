"""SparkSession creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Streams checkpoint every micro-batch; let Spark clean up unreferenced checkpoint files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every expression slows query planning for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One upsert overflows the default codegen cache, and later upserts reuse the same classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # With isolation, each streaming run gets its own class loader and recompiles those classes.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; master, memory and metastore are set by ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def changed_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings and restore them on exit.

    Settings are shared across threads. If worker threads use this context manager, also enter it
    once around all of them.
    """
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def tune_for_many_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune the session for listing and writing many partition directories.

    Each directory has a fixed overhead. By default, Spark runs one listing task per directory and
    coalesces all small partitions into a single write task.
    """
    return changed_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism(
                spark
            ),
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            # Without AQE, Spark ignores the hint that splits a skewed partition across tasks.
            "spark.sql.adaptive.enabled": "true",
        },
    )
