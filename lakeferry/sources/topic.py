"""File-backed and Kafka CDC topics. Messages from both conform to ``MESSAGE_SCHEMA``."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from lakeferry.functions.columns import fill_null
from lakeferry.functions.times import to_utc_ntz, utc_now
from lakeferry.operators.joins import lookup_join
from lakeferry.operators.projection import create_empty_df
from lakeferry.session import parallelism
from lakeferry.sources.files import Folder
from lakeferry.sources.parquet import read_stream
from lakeferry.workspace import unique_name

MESSAGE_SCHEMA = (
    StructType()
    .add("topic_partition", IntegerType())
    .add("topic_offset", LongType())
    .add("sent_at", TimestampNTZType())
    .add("payload", StringType())
)

MAX_BATCH_MESSAGES = 50_000_000

# The Kafka connector's sentinel for a partition's earliest available offset.
_EARLIEST_OFFSET = -2
# ``monotonically_increasing_id`` stores the row index within a task in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


class FolderTopic:
    """A topic stored as Parquet files at or under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        if not self.folder.exists():
            return create_empty_df(self.spark, MESSAGE_SCHEMA)
        reader = self.spark.read.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.folder.uri)

    def read_for_parsing(self) -> DataFrame:
        """Read like :meth:`read`, with enough tasks to parse payloads on every core."""
        return self.spread(self.read())

    def stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Read the messages as a stream, starting from the earliest."""
        messages = read_stream(
            self.spark, self.folder.uri, MESSAGE_SCHEMA, max_files_per_batch
        )
        return self.spread(messages)

    def spread(self, messages: DataFrame) -> DataFrame:
        """Repartition ``messages`` across all cores if the topic has fewer files than cores.

        A file may be read by a single task, and parsing a payload costs far more than shuffling it.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        if self.folder.count_data_files(at_most=num_cores) == num_cores:
            return messages
        return messages.repartition(num_cores, "topic_partition", "topic_offset")

    def ends(self) -> DataFrame:
        """Return the exclusive ``end`` offset of each non-empty ``topic_partition``."""
        return (
            self.read()
            .groupBy("topic_partition")
            .agg((F.max("topic_offset") + 1).alias("end"))
        )

    def new_draft(self) -> Folder:
        """Return a new staging folder inside the topic, hidden from its readers."""
        return self.folder / f"_drafts/{unique_name('draft')}"

    def append(self, messages: DataFrame) -> None:
        """Atomically append messages that already have partitions and offsets."""
        staging_folder = self.new_draft()
        messages.write.parquet(staging_folder.uri)
        staging_folder.move_to(self.folder / unique_name("batch"))

    def publish(self, payloads: DataFrame) -> None:
        """Atomically publish one message per ``payload``.

        Each task uses its Spark partition ID as the topic partition, which avoids a shuffle.
        """
        indexed_df = payloads.select(
            F.spark_partition_id().alias("topic_partition"),
            F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK).alias("place"),
            "payload",
        )
        messages = lookup_join(indexed_df, self.ends(), ["topic_partition"]).select(
            "topic_partition",
            (fill_null("end", 0) + F.col("place")).alias("topic_offset"),
            utc_now().alias("sent_at"),
            "payload",
        )
        self.append(messages)


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
    *,
    partitions: int | None = None,
    start: Mapping[int, int] | None = None,
) -> DataFrame:
    """Read a Kafka topic of JSON messages as a stream; requires Spark's Kafka connector.

    The connector needs a starting offset for every partition, so the offsets in ``start`` apply
    only if ``partitions``, the topic's partition count, is also given.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", format_starting_offsets(topic, partitions, start))
        .option("maxOffsetsPerTrigger", MAX_BATCH_MESSAGES)
        # Otherwise each topic partition is decoded by one task, however few or skewed they are.
        .option("minPartitions", parallelism(spark))
    )
    return from_kafka(reader.options(**(options or {})).load())


def format_starting_offsets(
    topic: str, partitions: int | None, start: Mapping[int, int] | None
) -> str:
    """Format ``start`` as the ``startingOffsets`` option; omitted partitions start at earliest."""
    if not partitions or not start:
        return "earliest"
    return json.dumps(
        {topic: {p: start.get(p) or _EARLIEST_OFFSET for p in range(partitions)}}
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to ``MESSAGE_SCHEMA``."""
    return records.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        to_utc_ntz("timestamp").alias("sent_at"),
        F.col("value").cast("string").alias("payload"),
    )
