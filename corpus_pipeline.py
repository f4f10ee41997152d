"""Convert raw documents to token IDs: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes a Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns,
regardless of their names. Empty input produces empty output, and text is never truncated,
regardless of length.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakeferry.llm import quality
from lakeferry.llm.bpe import ByteBpe, encode_documents
from lakeferry.llm.decontamination import drop_contaminated
from lakeferry.llm.near_duplicates import drop_near_duplicates
from lakeferry.llm.phrase_index import PhraseIndex
from lakeferry.llm.secrets import SecretLedger
from lakeferry.llm.stage_store import StageStore
from lakeferry.session import build_session
from lakeferry.sources.parquet import read_repartitioned, read_table, table_path
from lakeferry.workspace import new_run_folder

INPUT_TABLES = ("documents", "labels", "benchmark")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or their language's cutoffs.

    Null and empty texts fail the base rules. A null language is treated as a separate language.
    Each row is evaluated independently, whether or not it has an ID.
    """
    cutoffs = quality.calibrate_cutoffs(docs, read_table(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, cutoffs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the lowest ID in each cluster.

    Documents are linked when they share at least 80% of their five-word shingles. Identical rows
    are reduced to one. Null IDs rank last, and rows with no words are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a word 10-gram from a benchmark item, or a shorter item in full.

    Null and empty texts are kept, as are clean rows that share an ID with a contaminated row.
    """
    index = PhraseIndex.build(docs, new_run_folder(spark, "phrase_index"))
    return drop_contaminated(index, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update ``n_chars``, preserving all rows and nulls."""
    return SecretLedger(spark, new_run_folder(spark, "secret_ledger")).redact(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to every row; null or empty text yields no tokens."""
    return encode_documents(docs, ByteBpe.load())


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to ``documents``, checkpointing each stage's output as Parquet.

    Checkpoints go to ``work_folder`` if given, otherwise to a new directory in the shared folder.
    A rerun with the same ``work_folder`` and input files resumes after the last completed stage.
    """
    input_paths = [table_path(sf_dir, name) for name in INPUT_TABLES]
    store = StageStore(
        spark, work_folder or new_run_folder(spark, "corpus"), input_paths
    )
    docs = read_repartitioned(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store.result(name, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline as a Spark application."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help=f"the folder with {', '.join(INPUT_TABLES)}")
    parser.add_argument("output", help="a new folder for the encoded documents")
    parser.add_argument("--work-folder", help="keeps finished stages for a rerun")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    run(spark, args.tables, args.work_folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
