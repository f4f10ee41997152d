"""Exact token totals, quantiles and truncation losses from a histogram of document lengths.

The corpus is tokenized once. The histogram has at most ``sqrt(2 * total tokens) + 1`` rows per
group, since that many distinct lengths already sum to the total. Statistics for any context limit
can be derived from it without another pass over the corpus.
"""

from collections.abc import Sequence
from fractions import Fraction
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.columns import column, fill_null
from lakeferry.llm.bpe import ByteBpe
from lakeferry.llm.documents import restore, isolate_inputs
from lakeferry.operators.joins import join_on
from lakeferry.workspace import checkpoint_eagerly

HISTOGRAM_COLUMNS = (
    "n_tokens",
    "n_docs",
    "docs_longer",
    "tokens_longer",
    "truncated_tokens",
    "share_within",
    "total_docs",
    "total_tokens",
)


def length_histogram(
    docs: DataFrame, tokenizer: ByteBpe, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct token length ``n_tokens`` in each group of ``by``.

    ``n_docs`` counts documents of that length; ``docs_longer`` and ``tokens_longer`` count longer
    documents and their tokens. With that length as the context limit, ``truncated_tokens`` of
    ``total_tokens`` remain, and ``share_within`` is the fraction of ``total_docs`` left untruncated.

    Null text has length 0, duplicate rows are all counted, and null keys form their own group.
    """
    if conflicts := {name.lower() for name in by} & set(HISTOGRAM_COLUMNS):
        raise ValueError(
            f"cannot group by result columns: {', '.join(sorted(conflicts))}"
        )
    lengths_df = docs.select(*map(column, by), tokenizer.count().alias("n_tokens"))
    counts_df = checkpoint_eagerly(
        lengths_df.groupBy(*map(column, lengths_df.columns)).agg(
            F.count("*").alias("n_docs")
        )
    )
    histogram = isolate_inputs(
        counts_df, n_tokens=F.col("n_tokens"), n_docs=F.col("n_docs")
    )
    histogram = _with_suffix_sums(histogram, histogram.columns[: len(by)]).withColumns(
        {
            "truncated_tokens": F.expr(
                "total_tokens - tokens_longer + n_tokens * docs_longer"
            ),
            "share_within": F.expr("(total_docs - docs_longer) / total_docs"),
        }
    )
    return restore(histogram, counts_df, *HISTOGRAM_COLUMNS)


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return, per group and ``share``, the smallest length covering that fraction of documents."""
    if not probabilities or not all(
        0 <= probability <= 1 for probability in probabilities
    ):
        raise ValueError("give shares between 0 and 1")

    def to_fraction_struct(probability: float) -> Column:
        numerator, denominator = (
            Fraction(str(probability)).limit_denominator(10**9).as_integer_ratio()
        )
        fields = {
            "share": float(probability),
            "_above": numerator,
            "_below": denominator,
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    total_docs, docs_longer = (
        F.col(name).cast("decimal(19)") for name in ("total_docs", "docs_longer")
    )
    return (
        histogram.select(
            "*", F.inline(F.array(*map(to_fraction_struct, probabilities)))
        )
        .filter(
            (total_docs - docs_longer) * F.col("_below") >= total_docs * F.col("_above")
        )
        .groupBy(*_group_columns(histogram), "share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count truncated documents and tokens kept and lost, per group and ``context_limit``."""
    if not limits or min(limits) < 0:
        raise ValueError("give limits of 0 or more")

    def sum_above_limit(suffix_sum: str) -> Column:
        # Suffix sums decrease with length, so the maximum is at the first length above the limit.
        return fill_null(
            F.expr(f"max({suffix_sum}) FILTER (WHERE n_tokens > context_limit)"), 0
        )

    docs_truncated = sum_above_limit("docs_longer + n_docs")
    tokens_lost = sum_above_limit(
        "tokens_longer + n_docs * n_tokens"
    ) - docs_truncated * F.col("context_limit")
    return (
        histogram.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
        )
        .groupBy(*_group_columns(histogram), "context_limit")
        .agg(
            docs_truncated.alias("docs_cut"),
            (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
        )
    )


def _group_columns(histogram: DataFrame) -> list[Column]:
    return [column(name) for name in histogram.columns if name not in HISTOGRAM_COLUMNS]


def _with_suffix_sums(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add suffix sums within and across length bands, keeping windows to ~sqrt(max length) rows."""
    band_width = isqrt(counts_df.agg(F.max("n_tokens")).first()[0] or 0) + 1
    counts_df = counts_df.selectExpr(
        "*", f"n_tokens div {band_width} AS band", "n_docs * n_tokens AS mass"
    )

    def sum_following(
        value_col: str, partition_cols: Sequence[str], order_col: str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(F.desc(order_col))
        return F.sum(value_col).over(window) - F.col(value_col)

    group_window = Window.partitionBy(*group_cols)
    bands_df = (
        counts_df.groupBy(*group_cols, "band")
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("mass").alias("mass"))
        .select(
            *group_cols,
            "band",
            sum_following("n_docs", group_cols, "band").alias("docs_beyond_band"),
            sum_following("mass", group_cols, "band").alias("tokens_beyond_band"),
            F.sum("n_docs").over(group_window).alias("total_docs"),
            F.sum("mass").over(group_window).alias("total_tokens"),
        )
    )
    band_keys = [*group_cols, "band"]
    return join_on(
        counts_df, bands_df, band_keys, "inner", nulls_match=True
    ).withColumns(
        {
            "docs_longer": F.col("docs_beyond_band")
            + sum_following("n_docs", band_keys, "n_tokens"),
            "tokens_longer": F.col("tokens_beyond_band")
            + sum_following("mass", band_keys, "n_tokens"),
        }
    )
