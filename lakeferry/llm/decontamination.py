"""Detect and remove training documents that contain benchmark passages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import fill_null
from lakeferry.llm.documents import DOCUMENT_KEY, document_key, join_on_derived_key
from lakeferry.llm.phrase_index import PhraseIndex, word_count, split_words
from lakeferry.llm.spans import let
from lakeferry.operators.joins import join_on, lookup_join
from lakeferry.workspace import checkpoint_eagerly

WINDOW_WORDS = 10


def benchmark_windows(benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Return ``item_id`` and ``phrase`` for each distinct ``width``-word window of ``text``.

    An item shorter than ``width`` yields a single window, and an item with no words yields none.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")

    def build_windows(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
        return F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, width), " ")
        )

    phrases = F.explode(let(split_words(F.col("text")), build_windows)).alias("phrase")
    return benchmark.select("item_id", phrases).filter(F.col("phrase") != "").distinct()


def measure_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    *,
    width: int = WINDOW_WORDS,
    slop: int = 0
) -> DataFrame:
    """Return the indexed documents with ``n_words`` and benchmark contamination metrics.

    ``n_hit`` counts the words covered by exact window matches, ``item_ids`` lists the matched items
    in sorted order, and ``contaminated`` flags any exact match. ``near_item_ids`` lists additional
    items that match with up to ``slop`` inserted words. Items with a null id count toward
    ``n_hit`` but are not listed. Benchmark rows that share an id are treated as one item.
    """
    windows = checkpoint_eagerly(benchmark_windows(benchmark, width))
    matches = checkpoint_eagerly(index.search(windows, slop))
    is_exact = F.col("gaps") == 0
    hit_counts = (
        matches.filter(is_exact)
        .withColumn("position", F.explode(F.sequence("start", F.col("end") - 1)))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.count_distinct("position").alias("n_hit"))
    )
    matched_phrases = matches.select(
        *DOCUMENT_KEY, "phrase", is_exact.alias("exact")
    ).distinct()
    matched_items = (
        lookup_join(matched_phrases, windows, ["phrase"], "inner")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.collect_set(F.when(F.col("exact"), F.col("item_id"))).alias(
                "exact_items"
            ),
            F.collect_set("item_id").alias("items"),
        )
    )
    metrics = join_on(
        matched_items, hit_counts, DOCUMENT_KEY, "left", nulls_match=True
    ).select(
        *DOCUMENT_KEY,
        "n_hit",
        F.sort_array("exact_items").alias("item_ids"),
        F.sort_array(F.array_except("items", "exact_items")).alias("near_item_ids"),
    )
    docs_with_counts = index.docs.withColumn("n_words", word_count(F.col("text")))
    item_id_columns = {
        name: F.coalesce(name, F.array()) for name in ("item_ids", "near_item_ids")
    }
    return (
        join_on_derived_key(
            docs_with_counts, checkpoint_eagerly(metrics), document_key()
        )
        .withColumns({"n_hit": fill_null("n_hit", 0), **item_id_columns})
        .withColumn("contaminated", F.col("n_hit") > 0)
    )


def drop_contaminated(
    index: PhraseIndex,
    benchmark: DataFrame,
    *,
    width: int = WINDOW_WORDS,
    slop: int = 0
) -> DataFrame:
    """Return the indexed documents, unchanged, that match no benchmark window within ``slop``."""
    matches = index.search(benchmark_windows(benchmark, width), slop)
    contaminated_keys = checkpoint_eagerly(matches.select(*DOCUMENT_KEY).distinct())
    return join_on_derived_key(index.docs, contaminated_keys, document_key(), "anti")
