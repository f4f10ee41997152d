"""Test near-duplicate detection and its building blocks against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeferry.llm.components import connected_components
from lakeferry.llm.group_links import link_within_groups
from lakeferry.llm.hamming_join import signature_clusters
from lakeferry.llm.minhash import SignatureLayout, shingle_set
from lakeferry.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_groups,
)
from lakeferry.llm.queries import near_duplicates
from lakeferry.session import changed_settings
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    replace_words,
    prose,
    with_extra_columns,
)
from tests.support import to_multiset, collect_multiset


def find_component_roots(num_nodes: int, edges) -> list[int]:
    roots = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = (
            [low if root == high else root for root in roots] if low != high else roots
        )
    return roots


def expected_components(num_nodes: int, edges: list) -> list[tuple[int, int]]:
    roots = find_component_roots(num_nodes, edges)
    return [(node, root) for node, root in enumerate(roots) if roots.count(root) > 1]


def expected_groups(rows, shingle_size: int) -> list[tuple]:
    def build_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        return {b" ".join(words[start : start + shingle_size]) for start in starts}

    def is_similar(left: set, right: set) -> bool:
        if not left or 5 * min(len(left), len(right)) < 4 * max(len(left), len(right)):
            return False
        overlap = len(left & right)
        return 100 * overlap >= 80 * (len(left) + len(right) - overlap)

    shingle_sets = [build_shingles(row[1]) for row in rows]
    pairs = combinations(range(len(rows)), 2)
    roots = find_component_roots(
        len(rows),
        ((a, b) for a, b in pairs if is_similar(shingle_sets[a], shingle_sets[b])),
    )
    result = []
    for row, shingles, root in zip(rows, shingle_sets, roots):
        ids = {
            other_row[0]
            for other_row, other_root in zip(rows, roots)
            if other_root == root
        } - {None}
        min_id = min(ids, default=None)
        result.append((row[0], len(shingles), min_id, row[0] == min_id))
    return result


def test_corpus_groups_match_pairwise_comparison(spark, folder, corpus):
    assert collect_multiset(near_duplicates(spark, folder)) == to_multiset(
        *expected_groups(corpus, 2)
    )


def test_cluster_much_larger_than_block_size_stays_connected(texts):
    # Mix variants above and below the threshold, variants of those variants, and unrelated texts.
    original = prose(1, 100)
    variants = [replace_words(original, seed, 1 + seed % 9) for seed in range(150)]
    samples = [
        *variants,
        *(
            replace_words(text, 1000 + seed, 3)
            for seed, text in enumerate(variants[::3])
        ),
        *[original] * 40,
        *(prose(seed, 100) for seed in range(2, 30)),
    ]
    result = near_duplicate_groups(
        texts(*samples), Similarity(shingle_words=2, block_rows=32)
    )
    assert collect_multiset(result) == to_multiset(
        *expected_groups(list(enumerate(samples)), 2)
    )


@pytest.mark.parametrize("block_rows", [16, 2048])
def test_cluster_spanning_many_groups_emits_about_one_edge_per_node(make, block_rows):
    def build_match_all_predicate(payloads):
        return lambda index, candidates: np.ones(len(candidates), bool)

    rng = random.Random(1)
    rows = [
        (group, node, 0) for group in range(100) for node in rng.sample(range(400), 60)
    ]
    members = make("group long, node long, payload long", *rows)
    edges = list(
        collect_multiset(
            link_within_groups(members, build_match_all_predicate, F.lit(1), block_rows)
        )
    )
    assert find_component_roots(400, edges) == [0] * 400
    assert len(edges) < 1.2 * 400


def test_merging_in_small_batches_preserves_chains_across_groups(spark, make):
    def build_adjacency_predicate(positions):
        return (
            lambda index, candidates: abs(
                np.array(positions)[candidates] - positions[index]
            )
            == 1
        )

    nodes = random.Random(1).sample(range(300), 300)
    starts = [start for start in range(0, 298, 2) if start % 100 != 98]
    rows = [(start, nodes[i], i) for start in starts for i in range(start, start + 3)]
    expected_edges = [
        (nodes[i], nodes[i + 1]) for start in starts for i in (start, start + 1)
    ]
    members = make("group long, node long, payload long", *rows)
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 64}):
        edges = collect_multiset(
            link_within_groups(members, build_adjacency_predicate, F.lit(1), 2048)
        )
    assert find_component_roots(300, edges) == find_component_roots(300, expected_edges)


def test_handles_edge_case_rows_short_texts_and_exact_threshold(make, any_scale):
    words = prose(9, 15).split()
    rows = [
        *(row[:2] for row in EDGE_CASE_ROWS),
        (7, replace_words(LONG_TEXT, 1, 100)),
        *zip([11, 10, 12, 13], ["One two", "one\n TWO", "É", "é"]),
        *((20 + count, " ".join(words[:count])) for count in (8, 9, 11)),
    ]
    result = near_duplicate_groups(make("doc_id long, text string", *rows))
    expected = expected_groups(rows, 5)
    assert expected[-2:] == [(29, 5, 28, False), (31, 7, 31, True)]
    assert collect_multiset(result) == to_multiset(*expected)


def test_deduplication_keeps_exactly_one_row_per_group(odd_docs):
    extra_columns = ["component", "kept", "text_hash", "row"]
    deduplicated = drop_near_duplicates(with_extra_columns(odd_docs, *extra_columns))
    expected_rows = [row for i, row in enumerate(EDGE_CASE_ROWS) if i not in (4, 6)]
    assert collect_multiset(deduplicated) == to_multiset(
        *((*row, *extra_columns) for row in expected_rows)
    )


def test_empty_input_produces_no_groups(texts):
    assert drop_near_duplicates(texts()).count() == 0


@pytest.mark.parametrize(
    "layout", [SignatureLayout(2, 4, 3, 1), SignatureLayout(1, 7, 2, 0)]
)
def test_hamming_join_links_exactly_the_pairs_within_max_distance(make, layout):
    rng = random.Random(1)
    symbols = [rng.choices(range(2**layout.bits), k=layout.symbols) for _ in range(120)]
    # Give a third of the signatures the same chunk to create a skewed bucket.
    for row in symbols[::3]:
        row[: layout.chunk_symbols] = symbols[0][: layout.chunk_symbols]
    close_pairs = [
        (a, b)
        for a, b in combinations(range(len(symbols)), 2)
        if sum(x != y for x, y in zip(symbols[a], symbols[b])) <= layout.max_distance
    ]
    weights = 2 ** (layout.bits * np.arange(layout.chunk_symbols))
    packed = (np.reshape(symbols, (len(symbols), layout.chunks, -1)) @ weights).tolist()
    signatures = make("node long, signature array<long>", *enumerate(packed))
    result = signature_clusters(signatures, layout, block_rows=8)
    assert close_pairs and collect_multiset(result) == to_multiset(
        *expected_components(len(symbols), close_pairs)
    )


def test_signature_distances_are_binomial_and_miss_probability_is_bounded():
    layout = SignatureLayout()
    compute_signature = layout.signer()

    def sample_distance(seed: int) -> int:
        words = [f"{seed}w{i}" for i in range(101)]
        left, right = (
            shingle_set(" ".join(part).encode(), 2) for part in (words[:91], words[10:])
        )
        return layout.distances(compute_signature(left), compute_signature(right))

    distances = np.array([sample_distance(seed) for seed in range(3000)])
    p_mismatch = 0.2 * 255 / 256
    assert distances.mean() == pytest.approx(layout.symbols * p_mismatch, rel=0.02)
    assert distances.var() == pytest.approx(
        layout.symbols * p_mismatch * (1 - p_mismatch), rel=0.1
    )
    assert (
        layout.miss_probability(0.8) < 1.2e-4 and layout.miss_probability(0.85) < 1e-7
    )


def test_connected_components_of_chains_stars_and_cycles(make, any_scale):
    nodes = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(nodes[:20], nodes[1:20]),
        *((nodes[20], node) for node in nodes[21:35]),
        *zip(nodes[35:38], [*nodes[36:38], nodes[35]]),
        (nodes[38], nodes[38]),
    ]
    result = connected_components(make("node long, root long", *edges, *edges))
    assert collect_multiset(result) == to_multiset(*expected_components(40, edges))
