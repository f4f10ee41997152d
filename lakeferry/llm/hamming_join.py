"""Self-join signatures by Hamming distance, using join keys derived from their chunks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.llm.components import connected_components
from lakeferry.llm.group_links import link_within_groups
from lakeferry.llm.minhash import SignatureLayout
from lakeferry.session import parallelism
from lakeferry.workspace import checkpoint_eagerly

_CELLS_PER_TASK = 64


def signature_clusters(
    signatures: DataFrame, layout: SignatureLayout, block_rows: int
) -> DataFrame:
    """Return ``node`` and ``component`` for each ``signature`` that has a near-duplicate.

    Components are formed by exactly the pairs within ``layout.max_distance``. Buckets of any size
    are searched exhaustively, in blocks of up to ``block_rows`` signatures.
    """
    buckets = _shared_buckets(_index_keys(signatures, layout))
    members = checkpoint_eagerly(
        buckets.join(signatures, "node").select(
            "group", "node", F.col("signature").alias("payload")
        )
    )
    edges = link_within_groups(members, layout.neighbours, F.lit(1), block_rows)
    return connected_components(edges)


def _index_keys(signatures: DataFrame, layout: SignatureLayout) -> DataFrame:
    """Generate a ``key`` for each chunk and each mask of symbols that are allowed to differ."""
    masks = layout.masks()
    table_id = (F.col("chunk_number") * len(masks) + F.col("mask_number")).cast("long")
    key = (
        F.col("chunk")
        .bitwiseAND(F.col("mask"))
        .bitwiseXOR(F.shiftleft(table_id, layout.chunk_bits))
    )
    return (
        signatures.select(
            "node", F.posexplode("signature").alias("chunk_number", "chunk")
        )
        .select(
            "*",
            F.posexplode(F.lit(masks).cast("array<long>")).alias("mask_number", "mask"),
        )
        .select("node", key.alias("key"))
    )


def _shared_buckets(keys: DataFrame) -> DataFrame:
    """Return ``group`` and ``node`` for keys shared by multiple nodes.

    Near-duplicates share most of their keys, so buckets with identical members are deduplicated.
    Keys in a skewed hash cell (more than one task's share of all keys) skip this step, which would
    shuffle them to a single task. Skewed cells are fewer than tasks, bounding the broadcast size.
    """
    num_tasks = parallelism(keys.sparkSession)
    keys = keys.withColumn(
        "cell", F.pmod(F.xxhash64("key"), F.lit(num_tasks * _CELLS_PER_TASK))
    )
    cell_counts = checkpoint_eagerly(keys.groupBy("cell").count())
    keys_per_task = cell_counts.select(F.sum("count") / num_tasks).scalar()
    skewed_cells = F.broadcast(
        cell_counts.filter(F.col("count") > keys_per_task).select("cell")
    )

    node_hash = F.xxhash64("node")
    bucket_hash = F.bit_xor(node_hash).over(Window.partitionBy("key"))
    shared_buckets = (
        keys.join(skewed_cells, "cell", "anti")
        .select("key", "node")
        .repartition("key")
        .select(bucket_hash.alias("group"), "node")
        .filter(F.col("group") != node_hash)
    )
    skewed_buckets = keys.join(skewed_cells, "cell", "semi").select(
        F.col("key").alias("group"), "node"
    )
    return shared_buckets.union(skewed_buckets).distinct()
