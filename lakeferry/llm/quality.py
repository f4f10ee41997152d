"""Quality filtering rules with cutoffs calibrated to bound the false rejection rate.

Each rule has a grid of cutoffs, fixed before any label is seen. :func:`calibrate_cutoffs` steps
through all grids together on a labelled holdout, and stops when an exact binomial test no longer
shows that the combined rules reject at most the allowed fraction of a stratum's good documents.
The steps are nested, so testing them in order needs no multiple-testing correction; a Bonferroni
correction is applied across strata. This is "Learn then Test" (Angelopoulos et al., 2021).

The allowed rate is an upper bound, not a target. Each rule is relaxed from the certified step to
the step with the fewest misclassifications on the labels, which can only lower the risk.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import column
from lakeferry.llm.binomial import lower_tail, upper_bound
from lakeferry.llm.documents import restore, isolate_inputs
from lakeferry.llm.text_statistics import STATISTICS, with_statistics
from lakeferry.operators.joins import fits_in_broadcast, lookup_join
from lakeferry.workspace import checkpoint_eagerly

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
STEPS = 32

_CUTOFFS_SCHEMA = (
    "stratum string, n_good long, risk_bound double, cutoffs map<string, double>"
)


@dataclass(frozen=True)
class Rule:
    """Rejects a text in which the ratio of two ``STATISTICS`` is above a cutoff."""

    name: str
    count: str
    per: str
    lenient: float
    strict: float

    @property
    def ladder(self) -> list[float]:
        """The candidate cutoffs, from lenient to strict."""
        return np.geomspace(self.lenient, self.strict, STEPS).tolist()

    @property
    def ratio(self) -> Column:
        """The ratio that is compared with the cutoff."""
        return F.col(self.count) / F.greatest(self.per, F.lit(1))


RULES = (
    Rule("symbols", "n_symbols", "n_words", lenient=1.0, strict=0.02),
    Rule("capitals", "n_capitals", "word_chars", lenient=0.9, strict=0.1),
    Rule("punctuation", "n_punctuation", "word_chars", lenient=0.9, strict=0.1),
    Rule("repeated_lines", "n_dup_lines", "n_lines", lenient=0.9, strict=0.3),
    Rule("stutter", "n_stutters", "n_words", lenient=0.9, strict=0.1),
    Rule("top_word", "n_top_word", "n_words", lenient=0.9, strict=0.15),
)


def calibrate_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    *,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Calibrate cutoffs for each stratum from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    With probability ``confidence``, simultaneously for all strata, the cutoffs reject at most
    ``max_false_rejection`` of the good documents that pass the base rules, provided that the
    labelled ones are a random sample of that population.

    Returns ``stratum``, ``n_good``, ``risk_bound`` (the exact bound at the certified step) and
    ``cutoffs`` by rule name. A stratum with too few good labels has no cutoffs and a null bound.
    Null is treated as its own stratum. Labels containing a null are ignored, a document with
    conflicting labels counts as good, and duplicate rows count once.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError("max_false_rejection and confidence must lie between 0 and 1")
    counts = checkpoint_eagerly(
        _count_by_step(_build_holdout(docs, labels, stratum), rules)
    )
    alpha = (1 - confidence) / max(counts.select("stratum").distinct().count(), 1)

    def calibrate_stratum(stratum_counts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            [_choose_cutoffs(stratum_counts, rules, max_false_rejection, alpha)]
        )

    return checkpoint_eagerly(
        counts.groupBy("stratum").applyInPandas(calibrate_stratum, _CUTOFFS_SCHEMA)
    )


def evaluate_quality(
    docs: DataFrame,
    cutoffs: DataFrame,
    *,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add ``STATISTICS`` to ``docs`` and evaluate each row against the calibrated ``cutoffs``.

    ``base_failed`` flags texts with fewer than 20 words, including nulls, or with over 30% of their
    words in repeated n-grams. ``failed_rules`` lists the rules whose cutoffs are exceeded, and
    ``kept`` is true if all checks pass. In a stratum without cutoffs, ``risk_bound`` is null and
    only the base rules apply.
    """
    results = _verdicts(docs, cutoffs, stratum, rules)
    return restore(
        results, docs, *STATISTICS, "base_failed", "kept", "failed_rules", "risk_bound"
    )


def drop_low_quality(
    docs: DataFrame,
    cutoffs: DataFrame,
    *,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality`, unchanged."""
    return restore(_verdicts(docs, cutoffs, stratum, rules).where("kept"), docs)


def _compute_statistics(df: DataFrame) -> DataFrame:
    return with_statistics(df).drop("text")


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )


def _verdicts(
    docs: DataFrame, cutoffs: DataFrame, stratum: str, rules: Sequence[Rule]
) -> DataFrame:
    stats = _compute_statistics(
        isolate_inputs(docs, text=F.col("text"), stratum=column(stratum).cast("string"))
    )
    failures = (
        F.when(rule.ratio > F.col("cutoffs")[rule.name], rule.name) for rule in rules
    )
    return (
        lookup_join(stats, cutoffs, ["stratum"], nulls_match=True)
        .withColumn("base_failed", _fails_base_rules())
        .withColumn("failed_rules", F.array_compact(F.array(*failures)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def _build_holdout(docs: DataFrame, labels: DataFrame, stratum: str) -> DataFrame:
    """Return statistics for labelled documents that pass the base rules, without shuffling text."""
    doc_labels = checkpoint_eagerly(
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.bool_or(F.col("quality").cast("boolean")).alias("good"))
    )
    texts = docs.select(
        "doc_id", "text", column(stratum).cast("string").alias("stratum")
    )
    if fits_in_broadcast(doc_labels):
        labelled = _compute_statistics(
            texts.join(F.broadcast(doc_labels), "doc_id")
        ).distinct()
    else:
        labelled = _compute_statistics(texts).distinct().join(doc_labels, "doc_id")
    return labelled.where(~_fails_base_rules())


def _count_by_step(holdout: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count documents by the first step at which each rule rejects them, or ``STEPS`` if never.

    ``good_first`` and ``bad_first`` count a document only for the rule that rejects it earliest.
    """

    def first_failing_step(rule: Rule) -> Column:
        return F.size(F.filter(F.lit(rule.ladder), lambda cutoff: rule.ratio <= cutoff))

    steps = holdout.select(
        "stratum", "good", F.array(*map(first_failing_step, rules)).alias("steps")
    )
    is_good = F.col("good")
    is_first_failure = F.col("rule") + 1 == F.array_position(
        "steps", F.array_min("steps")
    )
    return (
        steps.select("*", F.posexplode_outer("steps").alias("rule", "step"))
        .groupBy("stratum", "rule", "step")
        .agg(
            F.count_if(is_good).alias("good"),
            F.count_if(is_good & is_first_failure).alias("good_first"),
            F.count_if(~is_good & is_first_failure).alias("bad_first"),
        )
    )


def _choose_cutoffs(
    counts: pd.DataFrame,
    rules: Sequence[Rule],
    max_false_rejection: float,
    alpha: float,
) -> dict:
    """Compute the result row for one stratum from at most ``STEPS + 1`` counts per rule."""

    def cumulative_counts(column_name: str) -> np.ndarray:
        matrix = np.zeros((len(rules), STEPS + 1), np.int64)
        matrix[counts["rule"], counts["step"]] = counts[column_name]
        return matrix.cumsum(axis=1)

    *rejected, n_good = cumulative_counts("good_first").sum(axis=0).tolist()
    n_certified = 0
    while (
        n_certified < STEPS
        and lower_tail(rejected[n_certified], n_good, max_false_rejection) <= alpha
    ):
        n_certified += 1

    cutoffs = {}
    gains = (cumulative_counts("bad_first") - cumulative_counts("good"))[
        :, :n_certified
    ]
    for rule, gain in zip(rules, gains, strict=True):
        if gain.max(initial=0) > 0:
            # Break ties with the median step to leave a margin on both sides.
            best_steps = np.flatnonzero(gain == gain.max())
            cutoffs[rule.name] = rule.ladder[best_steps[(len(best_steps) - 1) // 2]]
    return {
        "stratum": counts["stratum"].iloc[0],
        "n_good": n_good,
        "risk_bound": (
            upper_bound(rejected[n_certified - 1], n_good, alpha)
            if n_certified
            else None
        ),
        "cutoffs": cutoffs,
    }
