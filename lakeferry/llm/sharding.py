"""Split rows into contiguous shards of nearly equal size using global prefix sums.

Rows are range-partitioned and sorted. Per-partition totals give each task its starting byte and
row offsets, so all partitions can be numbered in parallel.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from lakeferry.functions.columns import ColumnOrName, fill_null, sort_key
from lakeferry.llm.documents import restore, isolate_inputs, text_or_empty
from lakeferry.workspace import checkpoint_eagerly

_SHARD_FIELDS = [
    StructField("byte_offset", LongType()),
    StructField("rank", LongType()),
    StructField("shard", IntegerType()),
]


def stored_size() -> Column:
    """Return the text's UTF-8 byte length plus one separator byte; null text has size 1."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    order: Sequence[ColumnOrName] | None = None,
    size: ColumnOrName | None = None,
) -> DataFrame:
    """Add each row's ``size``, global ``byte_offset``, ``shard`` and ``slot`` within the shard.

    Rows are sorted by ``order`` (default: document id, then text hash), nulls first. The total
    size is split into ``n_shards`` equal byte ranges, and each row is assigned to the range that
    contains its midpoint. A shard therefore deviates from its target size by at most the largest
    row, and may be empty next to a row larger than the target. Slots are consecutive from 0.

    Ties are broken by size; rows still tied take consecutive positions in arbitrary order.
    ``size`` defaults to :func:`stored_size`, and null or negative sizes are treated as 0.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    size = F.greatest(fill_null(stored_size() if size is None else size, 0), F.lit(0))
    order_key = sort_key(order or ["doc_id", F.xxhash64("text")])
    # Salt with the input partition id so a skewed key can be split across range partitions.
    keyed_df = isolate_inputs(
        docs, place=order_key, size=size.cast("long"), spread=F.spark_partition_id()
    )
    # Range bounds come from a sample; the checkpoint keeps them the same for both passes.
    partitioned_df = checkpoint_eagerly(
        keyed_df.repartitionByRange("place", "size", "spread")
        .sortWithinPartitions("place", "size")
        .drop("place", "spread")
        .withColumn("part", F.spark_partition_id())
    )
    offsets, total_bytes = _partition_offsets(partitioned_df)
    # Double the shard boundaries so row midpoints can be compared as integers.
    boundaries = np.array(
        [-(-2 * total_bytes * shard // n_shards) for shard in range(1, n_shards)],
        np.int64,
    )

    ranked_df = _add_prefix_sums(
        partitioned_df.select("part", "size"), offsets, boundaries
    )
    first_ranks_df = ranked_df.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    sharded_df = _add_prefix_sums(partitioned_df, offsets, boundaries).join(
        F.broadcast(first_ranks_df), "shard"
    )
    sharded_df = sharded_df.withColumn("slot", F.col("rank") - F.col("first_rank"))
    return restore(sharded_df, docs, "size", "byte_offset", "shard", "slot")


def write_shards(docs: DataFrame, path: str, n_shards: int, **options) -> DataFrame:
    """Write the result of :func:`assign_shards` to a new directory ``path``, partitioned by shard.

    Returns the ``n_rows`` and ``n_bytes`` of each shard as written. A large shard is written by
    multiple tasks, and the rows are shuffled only once.
    """
    sharded_df = assign_shards(docs, n_shards, **options)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    written_df = docs.sparkSession.read.schema(sharded_df.schema).parquet(path)
    return written_df.groupBy("shard").agg(
        F.count("*").alias("n_rows"), F.sum("size").alias("n_bytes")
    )


def _partition_offsets(df: DataFrame) -> tuple[dict[int, tuple[int, int]], int]:
    """Return each partition's (byte, row) offsets and the total bytes; collects one row per partition."""
    partition_totals = df.groupBy("part").agg(F.sum("size"), F.count("*")).collect()
    offsets, total_bytes, total_rows = {}, 0, 0
    for partition_id, n_bytes, n_rows in sorted(partition_totals):
        offsets[partition_id] = (total_bytes, total_rows)
        total_bytes = total_bytes + n_bytes
        total_rows = total_rows + n_rows
    return offsets, total_bytes


def _add_prefix_sums(
    df: DataFrame, offsets: dict[int, tuple[int, int]], boundaries: np.ndarray
) -> DataFrame:
    """Compute prefix sums from each partition's offsets, avoiding a window function's extra shuffle."""

    def add_shard_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        next_offsets = None
        for batch in batches:
            byte_offset, rank = next_offsets or offsets[batch["part"][0].as_py()]
            sizes = batch["size"].to_numpy()
            starts = byte_offset + np.cumsum(sizes) - sizes
            shard_ids = np.searchsorted(
                boundaries, 2 * starts + sizes, side="right"
            ).astype(np.int32)
            next_offsets = (byte_offset + sizes.sum(), rank + len(sizes))
            for field, values in zip(
                _SHARD_FIELDS, (starts, rank + np.arange(len(sizes)), shard_ids)
            ):
                batch = batch.append_column(field.name, pa.array(values))
            yield batch

    return df.mapInArrow(add_shard_columns, StructType([*df.schema, *_SHARD_FIELDS]))
