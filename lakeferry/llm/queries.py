"""Queries that run each operator on a full table and return flat results for easy comparison.

The input directory contains ``documents``, the manually assigned quality ``labels``, the
``benchmark`` to exclude from the corpus, and raw web ``pages``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.columns import fill_null
from lakeferry.llm import quality
from lakeferry.llm.bpe import ByteBpe
from lakeferry.llm.decontamination import measure_contamination
from lakeferry.llm.documents import text_or_empty
from lakeferry.llm.identifiers import IDENTIFIERS
from lakeferry.llm.licenses import LICENSE_NAMES, find_notices
from lakeferry.llm.main_text import extract_main_text
from lakeferry.llm.near_duplicates import Similarity, near_duplicate_groups
from lakeferry.llm.phrase_index import PhraseIndex
from lakeferry.llm.pii import FULL_PROTECTION, sanitise_documents
from lakeferry.llm.secrets import GENERIC_RULES, SecretLedger
from lakeferry.llm.sharding import assign_shards, stored_size
from lakeferry.llm.spans import filter_by_kind, format_spans
from lakeferry.llm.token_counts import length_histogram
from lakeferry.sources.parquet import read_repartitioned, read_table
from lakeferry.workspace import new_run_folder

SHARDS = 16
NEAR_MATCH_SLOP = 2


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate document quality using per-language cutoffs calibrated on the labelled documents."""
    docs = read_repartitioned(spark, sf_dir, "documents")
    cutoffs = quality.calibrate_cutoffs(docs, read_table(spark, sf_dir, "labels"))
    return quality.evaluate_quality(docs, cutoffs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "risk_bound",
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the PII identifiers in each document, and the terms that could reveal them.

    Every identifier is protected, however rare, and its revealing terms are matched in all texts.
    """
    sanitised_df = sanitise_documents(
        read_repartitioned(spark, sf_dir, "documents"), FULL_PROTECTION
    )
    return sanitised_df.select(
        "doc_id",
        *_span_report("spans", [identifier.kind for identifier in IDENTIFIERS]),
    )


def secret_spans(
    spark: SparkSession, sf_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Find the secrets in each document, scanning only texts not yet recorded in the ledger.

    Pass a persistent ``ledger_path`` to scan incrementally; otherwise a new ledger is created.
    """
    ledger = SecretLedger(spark, ledger_path or new_run_folder(spark, "secret_ledger"))
    scanned_df = ledger.scan(read_table(spark, sf_dir, "documents"))
    return scanned_df.select(
        "doc_id", *_span_report("secrets", [rule.kind for rule in GENERIC_RULES])
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item.

    ``n_near_items`` counts additional items that match only when up to two inserted words are allowed.
    """
    docs = read_repartitioned(spark, sf_dir, "documents")
    index = PhraseIndex.build(docs, new_run_folder(spark, "phrase_index"))
    contamination_df = measure_contamination(
        index, read_table(spark, sf_dir, "benchmark"), slop=NEAR_MATCH_SLOP
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(
            _join_sorted_distinct(F.col("item_ids").cast("array<string>")), 256
        ).alias("items_sha256"),
        "contaminated",
        _array_size("near_item_ids").alias("n_near_items"),
    )


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_repartitioned(spark, sf_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    round_trip = ByteBpe.load().round_trip()
    return read_repartitioned(spark, sf_dir, "documents").select(
        "doc_id",
        (F.length(round_trip["packed_ids"]) / 4).cast("long").alias("n_tokens"),
        F.sha2(round_trip["packed_ids"], 256).alias("ids_sha256"),
        F.sha2(round_trip["decoded"], 256).alias("decoded_sha256"),
    )


def token_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count documents by token length, with truncation stats for each length as a context limit."""
    return length_histogram(
        read_repartitioned(spark, sf_dir, "documents"), ByteBpe.load()
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that share at least 80% of their two-word shingles."""
    docs = read_repartitioned(spark, sf_dir, "documents")
    return near_duplicate_groups(docs, Similarity(shingle_words=2))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each document by its license notices; the baseline matches three license names exactly."""
    license_names = [notice.phrase for notice in LICENSE_NAMES]
    base_matches = F.filter(
        "notices",
        lambda match: (match["edits"] == 0) & match["phrase"].isin(license_names),
    )
    return find_notices(read_repartitioned(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        _array_size(base_matches).alias("n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        _join_sorted_distinct(base_matches["label"]).alias("base_labels"),
        _join_sorted_distinct(F.col("notices.label")).alias("labels"),
        fill_null(F.array_max("notices.score"), 0.0).alias("score"),
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the documents, ordered by id, into 16 shards of nearly equal byte size."""
    sizes_df = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        stored_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    return assign_shards(
        sizes_df, SHARDS, order=["doc_id", "text_crc32"], size="size"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "byte_offset",
    )


def _array_size(values: Column | str) -> Column:
    return F.size(values).cast("long")


def _join_sorted_distinct(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")


def _span_report(spans_col: str, base_kinds: Sequence[str]) -> list[Column]:
    return [
        *(
            _array_size(filter_by_kind(spans_col, kind)).alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(spans_col, *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans_col).alias("spans"),
    ]
