"""Tests for phrase search and benchmark overlap against a brute-force reference."""

import random
import re
import string
from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from lakeferry.llm.decontamination import measure_contamination, drop_contaminated
from lakeferry.llm.phrase_index import PhraseIndex
from lakeferry.llm.queries import benchmark_overlap
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    prose,
    sha256,
    stored,
    with_extra_columns,
)
from tests.support import to_multiset, collect_multiset

BENCHMARK_SCHEMA = "item_id long, text string"
COLUMNS = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(ASCII_LOWER_TABLE),
        )
    )


def expected_overlap(docs, items) -> list[tuple]:
    items_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, 1) if words else 0):
            items_by_ngram[words[start : start + 10]].add(item_id)
    rows = []
    for doc_id, words in ((row[0], tokenize(row[1])) for row in docs):
        hit_positions, matched_ids = set(), set()
        for width in {len(ngram) for ngram in items_by_ngram}:
            for start in range(len(words) - width + 1):
                if ids := items_by_ngram.get(words[start : start + width]):
                    hit_positions.update(range(start, start + width))
                    matched_ids.update(map(str, ids - {None}))
        digest = sha256(",".join(sorted(matched_ids)))
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(matched_ids),
                digest,
                bool(hit_positions),
            )
        )
    return rows


@pytest.fixture
def index_of(tmp_path):
    return lambda docs: PhraseIndex.build(docs, str(tmp_path / "index"))


def test_corpus_overlap_matches_brute_force(spark, folder, corpus):
    items = pq.read_table(f"{folder}/benchmark.parquet").to_pylist()
    expected = expected_overlap(
        corpus, [(item["item_id"], item["text"]) for item in items]
    )
    assert any(row[-1] for row in expected)
    assert collect_multiset(benchmark_overlap(spark, folder), *COLUMNS) == to_multiset(
        *expected
    )


def test_overlap_handles_edge_case_documents_and_items(
    spark, make, odd_docs, tmp_path, any_scale
):
    items = [
        (1, None),
        (2, "?!"),
        (9, "MIT, license"),
        (9, "MIT, license"),
        (10, "Token"),
        (11, LONG_TEXT[-300:]),
        (12, "İé"),
        (13, "mit absent"),
        (None, prose(3, 12)),
    ]
    docs = with_extra_columns(odd_docs, "term", "position", "text_hash")
    folder = stored(tmp_path, documents=docs, benchmark=make(BENCHMARK_SCHEMA, *items))
    assert collect_multiset(benchmark_overlap(spark, folder), *COLUMNS) == to_multiset(
        *expected_overlap(EDGE_CASE_ROWS, items)
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_search_returns_shortest_match_for_each_start(make, texts, index_of, slop):
    rng = random.Random(slop)
    docs = [rng.choices("abcde", [8, 5, 3, 2, 1], k=40) for _ in range(30)]
    phrases = [rng.choices("abcde", k=rng.randint(1, 5)) for _ in range(40)]

    expected = {}
    for doc_id, words in enumerate(docs):
        for phrase in phrases:
            for start in range(len(words)):
                candidate_positions = range(
                    start + 1, min(start + len(phrase) + slop, len(words))
                )
                ends = [
                    (start, *positions)[-1] + 1
                    for positions in combinations(candidate_positions, len(phrase) - 1)
                    if [words[i] for i in (start, *positions)] == phrase
                ]
                if ends:
                    gaps = min(ends) - start - len(phrase)
                    expected[doc_id, " ".join(phrase), start, min(ends), gaps] = 1

    index = index_of(texts(*map(" ".join, docs)))
    result = index.search(
        make("phrase string", *([" ".join(words)] for words in phrases)), slop
    )
    assert (
        collect_multiset(result, "doc_id", "phrase", "start", "end", "gaps") == expected
    )


def test_passage_with_inserted_word_is_near_match(make, texts, index_of):
    words = prose(7, 10).split()
    docs = texts(
        " ".join(words), " ".join([*words[:5], "um", *words[5:]]), prose(8, 30)
    )
    index = index_of(docs)
    benchmark = make(BENCHMARK_SCHEMA, (5, " ".join(words)))
    result = measure_contamination(index, benchmark, slop=1).orderBy("doc_id").collect()
    assert [(row.item_ids, row.near_item_ids) for row in result] == [
        ([5], []),
        ([], [5]),
        ([], []),
    ]
    assert collect_multiset(
        drop_contaminated(index, benchmark, slop=1), "doc_id"
    ) == to_multiset([2])


def test_keeps_clean_row_sharing_id_with_contaminated_row(make, odd_docs, index_of):
    docs = with_extra_columns(odd_docs, "text_hash")
    result = drop_contaminated(
        index_of(docs), make(BENCHMARK_SCHEMA, (1, prose(2, 15)))
    )
    clean_rows = [
        row for row in EDGE_CASE_ROWS if not (row[1] or "").startswith(prose(2, 15))
    ]
    assert collect_multiset(result) == to_multiset(
        *((*row, "text_hash") for row in clean_rows)
    )


@pytest.mark.parametrize("docs, items", [([], [(1, "a b")]), (["a b"], [])])
def test_empty_tables(make, texts, index_of, docs, items):
    result = measure_contamination(
        index_of(texts(*docs)), make(BENCHMARK_SCHEMA, *items)
    )
    assert collect_multiset(result, "n_words", "contaminated") == to_multiset(
        *[(2, False)] * len(docs)
    )
