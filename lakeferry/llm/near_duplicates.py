"""Near-duplicate detection using MinHash and a multi-index Hamming join.

1. Documents with identical shingle sets collapse into one node, so duplicates are never compared.
2. The Hamming join groups nodes with similar signatures into candidate clusters.
3. One text is fetched per candidate node. Within a cluster, two nodes with similar signatures are
   linked if their full shingle sets meet the Jaccard similarity threshold.
4. The duplicate groups are the connected components of the resulting graph.

There are no false positive links. A false negative occurs only if the signatures of a similar pair
exceed the maximum Hamming distance; see :meth:`SignatureLayout.miss_probability` for the rate.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import struct_of
from lakeferry.llm.components import connected_components
from lakeferry.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    apply_text_udf,
    restore,
    isolate_inputs,
    text_or_empty,
)
from lakeferry.llm.group_links import link_within_groups
from lakeferry.llm.hamming_join import signature_clusters
from lakeferry.llm.minhash import SignatureLayout, shingle_set
from lakeferry.operators.joins import fits_in_broadcast, lookup_join
from lakeferry.workspace import checkpoint_eagerly

_SKETCH_TYPE = "n_shingles long, set_digest binary, signature array<long>"


@dataclass(frozen=True)
class Similarity:
    """Settings for linking texts whose shingle Jaccard similarity is at least ``min_percent``.

    A task compares blocks of up to ``block_rows`` texts or ``block_bytes``, whichever limit is
    reached first. These two settings affect performance only, not the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    layout: SignatureLayout = SignatureLayout()
    block_rows: int = 2048
    block_bytes: int = 16 * 1024 * 1024

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingles need a word, and min_percent lies between 1 and 100"
            )

    def sketcher(self) -> Callable[[bytes], tuple]:
        """Return a function that computes the size, digest and signature of a text's shingle set."""
        compute_signature = self.layout.signer()

        def compute_sketch(text: bytes) -> tuple:
            shingles = shingle_set(text, self.shingle_words)
            if not len(shingles):
                return 0, None, None
            return (
                len(shingles),
                xxhash.xxh3_128_digest(shingles),
                compute_signature(shingles),
            )

        return compute_sketch

    def neighbours(
        self, texts: Sequence[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function that flags, by index, which ``texts`` are near-duplicates of another."""
        shingle_sets = [shingle_set(text, self.shingle_words) for text in texts]
        is_within_distance = self.layout.neighbours(
            list(map(self.layout.signer(), shingle_sets))
        )

        def is_near_duplicate(index: int, candidates: np.ndarray) -> np.ndarray:
            mask = is_within_distance(index, candidates)
            if mask.any():
                mask[mask] = self._confirm(
                    shingle_sets[index], [shingle_sets[i] for i in candidates[mask]]
                )
            return mask

        return is_near_duplicate

    def _confirm(
        self, shingles: np.ndarray, candidate_sets: list[np.ndarray]
    ) -> np.ndarray:
        sizes = np.array([len(candidate) for candidate in candidate_sets])
        flattened = np.concatenate(candidate_sets)
        is_shared = (
            shingles.take(np.searchsorted(shingles, flattened), mode="clip")
            == flattened
        )
        n_shared = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
        return 100 * n_shared >= self.min_percent * (len(shingles) + sizes - n_shared)


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    A component is identified by its smallest id, with nulls last, and rows with that id are marked
    ``kept``. Null texts and texts without words are never linked. Rows are linked by text only,
    never because they share an id.
    """
    return _assign_groups(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each group unchanged.

    Ties, such as duplicate rows, are broken by a hash of the row content. All rows without words
    are retained.
    """
    assignments = _assign_groups(docs, similarity)
    duplicates = assignments.filter(~F.col("kept") | (F.col("n_least") > 1))
    duplicate_keys = checkpoint_eagerly(
        duplicates.select(*DOCUMENT_KEY, "component", "kept").distinct()
    )
    can_broadcast = fits_in_broadcast(duplicate_keys)

    keyed = isolate_inputs(docs, **document_key())
    retained = lookup_join(
        keyed,
        duplicate_keys,
        DOCUMENT_KEY,
        "anti",
        small=can_broadcast,
        nulls_match=True,
    )
    ties = duplicate_keys.filter("kept")
    if not ties.count():
        return restore(retained, docs)
    row = struct_of(keyed.columns)
    resolved_ties = (
        lookup_join(
            keyed, ties, DOCUMENT_KEY, "inner", small=can_broadcast, nulls_match=True
        )
        .groupBy("component")
        .agg(F.min_by(row, F.xxhash64(row.cast("string"))).alias("row"))
    )
    return restore(retained.unionByName(resolved_ties.select("row.*")), docs)


def _assign_groups(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's key and group; ``n_least`` counts the group's rows with the smallest id."""
    texts = docs.select("doc_id", "text").withColumns(document_key())
    sketched = texts.select(
        *DOCUMENT_KEY, apply_text_udf(similarity.sketcher, _SKETCH_TYPE).alias("s")
    )
    sketches = checkpoint_eagerly(sketched.select(*DOCUMENT_KEY, "s.*"))
    nodes = _distinct_sets(sketches)
    clusters = signature_clusters(nodes, similarity.layout, similarity.block_rows)
    components = connected_components(
        _verify_candidate_links(texts, nodes, clusters, similarity)
    )

    duplicate_sets = checkpoint_eagerly(
        nodes.join(components, "node", "left")
        .filter(F.col("component").isNotNull() | (F.col("n_rows") > 1))
        .select("set_digest", F.coalesce("component", "node").alias("component"))
    )
    rows = checkpoint_eagerly(
        lookup_join(sketches.drop("signature"), duplicate_sets, ["set_digest"])
    )
    min_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "count"))
    component_ids = checkpoint_eagerly(
        rows.dropna(subset="component")
        .groupBy("component", "doc_id")
        .count()
        .groupBy("component")
        .agg(min_doc["doc_id"].alias("component_id"), min_doc["count"].alias("n_least"))
    )
    return (
        lookup_join(rows, component_ids, ["component"])
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _distinct_sets(sketches: DataFrame) -> DataFrame:
    """Return a ``node`` id, signature and representative row key for each distinct shingle set."""
    return checkpoint_eagerly(
        sketches.dropna(subset="set_digest")
        .groupBy("set_digest")
        .agg(
            F.count("*").alias("n_rows"),
            F.first(struct_of([*DOCUMENT_KEY, "signature"])).alias("r"),
        )
        .select(
            "set_digest", "n_rows", "r.*", F.monotonically_increasing_id().alias("node")
        )
    )


def _verify_candidate_links(
    texts: DataFrame, nodes: DataFrame, clusters: DataFrame, similarity: Similarity
) -> DataFrame:
    groups = clusters.withColumnRenamed("component", "group")
    candidates = checkpoint_eagerly(
        nodes.select(*DOCUMENT_KEY, "node").join(groups, "node")
    )
    members = checkpoint_eagerly(
        lookup_join(texts, candidates, DOCUMENT_KEY, "inner", nulls_match=True)
        .select("group", "node", text_or_empty().cast("binary").alias("payload"))
        .dropDuplicates(["node"])
    )
    min_weight = similarity.block_bytes // similarity.block_rows
    weight = F.greatest(F.length("payload"), F.lit(min_weight))
    return link_within_groups(
        members, similarity.neighbours, weight, similarity.block_bytes
    )
