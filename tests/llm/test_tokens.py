"""Test encoding against tiktoken on unchunked texts, and length histograms against Python sums."""

import base64
import math
import random
import struct
from dataclasses import replace
from fractions import Fraction

import pytest
import tiktoken
from pyspark.sql import functions as F

from lakeferry.llm.bpe import SPLIT_PATTERN, encode_documents
from lakeferry.llm.queries import token_length_histogram, token_round_trip
from lakeferry.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm.samples import EDGE_CASE_ROWS, sha256, stored, with_extra_columns
from tests.support import to_multiset, get_query_plan, collect_multiset


@pytest.fixture(scope="module")
def encode(tokenizer):
    lines = map(bytes.split, tokenizer.rank_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_token_ids_match_tiktoken_and_round_trip(spark, make, corpus, encode, tmp_path):
    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        ids = encode(text)
        return (
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(text or ""),
        )

    rows = [*corpus, *(row[:2] for row in EDGE_CASE_ROWS), (7, "a <|endoftext|> b")]
    input_dir = stored(tmp_path, documents=make("doc_id long, text string", *rows))
    result = token_round_trip(spark, input_dir)
    assert get_query_plan(result).count(") ArrowEvalPython") == 1
    assert collect_multiset(result) == to_multiset(
        *(build_expected_row(*row) for row in rows)
    )


@pytest.mark.parametrize("chunk_chars", [1, 7])
def test_chunking_at_safe_boundaries_preserves_token_ids(
    texts, tokenizer, encode, chunk_chars
):
    parts = [
        "it",
        "'s",
        "'",
        "ll",
        " ",
        " ",
        "\n",
        "\t",
        "\xa0",
        "\x1c",
        "42",
        "é",
        "漢",
        "😀",
        "!",
    ]
    rng = random.Random(chunk_chars)
    samples = ["".join(rng.choices(parts, k=40)) for _ in range(500)]
    result = encode_documents(
        texts(*samples), replace(tokenizer, chunk_chars=chunk_chars)
    )
    assert [row.token_ids for row in result.orderBy("doc_id").collect()] == [
        *map(encode, samples)
    ]


def test_long_text_without_chunk_boundaries_round_trips(texts, tokenizer):
    docs = texts(" " * 1_200_000 + "x", "ab" * 300_000, "漢" * 100_000)
    matches_original = tokenizer.round_trip()["decoded"] == F.col("text").cast("binary")
    assert collect_multiset(docs.select(matches_original)) == to_multiset(*[[True]] * 3)


def test_decoding_returns_raw_bytes_and_null_for_unknown_ids(make, tokenizer, encode):
    id_lists = [encode("😀")[:1], encode("é!"), [], None, [None], [50_256], [-1]]
    df = make("number int, ids array<int>", *enumerate(id_lists))
    result = df.select("number", tokenizer.decode("ids"))
    assert collect_multiset(result) == to_multiset(
        *enumerate([b"\xf0\x9f\x98", "é!".encode(), b"", *[None] * 4])
    )


def test_encoding_overwrites_colliding_columns_and_handles_empty_input(
    texts, tokenizer
):
    result = encode_documents(
        with_extra_columns(texts("a", None), "n_tokens", "ids"), tokenizer
    )
    assert collect_multiset(result, "doc_id", "n_tokens", "ids") == to_multiset(
        (0, 1, "ids"), (1, 0, "ids")
    )
    assert encode_documents(texts(), tokenizer).count() == 0


def test_histogram_truncated_totals_and_quantiles_match_reference(
    spark, folder, corpus, encode
):
    lengths = sorted(len(encode(text)) for _, text in corpus)

    def count_kept_tokens(limit: int) -> int:
        return sum(min(length, limit) for length in lengths)

    def build_expected_row(limit: int) -> tuple:
        over_limit = [length for length in lengths if length > limit]
        stats = (
            len(over_limit),
            sum(over_limit),
            count_kept_tokens(limit),
            1 - len(over_limit) / len(lengths),
        )
        return limit, lengths.count(limit), *stats, len(lengths), sum(lengths)

    histogram = token_length_histogram(spark, folder)
    assert collect_multiset(histogram) == to_multiset(
        *map(build_expected_row, set(lengths))
    )

    limits = [0, 1, 512, lengths[500], 2048, 10**9]
    assert collect_multiset(truncated_totals(histogram, limits)) == to_multiset(
        *(
            (
                limit,
                build_expected_row(limit)[2],
                count_kept_tokens(limit),
                sum(lengths) - count_kept_tokens(limit),
            )
            for limit in limits
        )
    )
    quantiles = [0.0, 0.07, 0.5, 0.99, 1.0]
    ranks = [
        max(math.ceil(Fraction(str(quantile)) * len(lengths)), 1)
        for quantile in quantiles
    ]
    assert collect_multiset(length_quantiles(histogram, quantiles)) == to_multiset(
        *((quantile, lengths[rank - 1]) for quantile, rank in zip(quantiles, ranks))
    )


def test_edge_case_rows_are_aggregated_per_group(odd_docs, tokenizer, encode):
    docs = with_extra_columns(odd_docs.withColumnRenamed("lang", "band"), "n_tokens")
    totals = truncated_totals(length_histogram(docs, tokenizer, by=["band"]), [100])

    def build_expected_row(lang: str | None) -> tuple:
        lengths = [
            len(encode(text))
            for _, text, doc_lang in EDGE_CASE_ROWS
            if doc_lang == lang
        ]
        return (
            lang,
            sum(min(n, 100) for n in lengths),
            sum(max(n - 100, 0) for n in lengths),
        )

    assert collect_multiset(
        totals, "band", "tokens_kept", "tokens_lost"
    ) == to_multiset(*map(build_expected_row, ["en", "de", "zh", None]))


def test_empty_input_produces_empty_histogram(texts, tokenizer):
    histogram = length_histogram(texts(), tokenizer)
    assert histogram.count() == length_quantiles(histogram, [0.5]).count() == 0
