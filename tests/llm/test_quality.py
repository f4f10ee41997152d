"""Test text metrics against reference definitions, and the risk bound of calibrated cutoffs."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeferry.llm.binomial import lower_tail, upper_bound
from lakeferry.llm.quality import calibrate_cutoffs, drop_low_quality, evaluate_quality
from lakeferry.llm.queries import quality_verdicts
from lakeferry.sources.parquet import read_table
from tests.llm.samples import EDGE_CASE_ROWS, prose, with_extra_columns
from tests.support import to_multiset, get_query_plan, collect_multiset

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
LABEL_SCHEMA = "doc_id long, quality int"
BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def expected_base_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def build_text_with_symbols(seed: int, num_symbols: int) -> str:
    """Build a 100-word text in which ``num_symbols`` words are a standalone pipe character."""
    words = prose(seed, 100 - num_symbols).split()
    return " ".join(
        f"{word} |" if i < num_symbols else word for i, word in enumerate(words)
    )


def build_labelled_docs(make, **strata):
    """Build document and label DataFrames from each stratum's (symbol count, quality) pairs."""
    rows = [(lang, *row) for lang, samples in strata.items() for row in samples]
    docs = [
        (doc_id, build_text_with_symbols(doc_id, count), lang)
        for doc_id, (lang, count, _) in enumerate(rows)
    ]
    return make(DOCUMENT_SCHEMA, *docs), make(
        LABEL_SCHEMA, *((doc_id, row[2]) for doc_id, row in enumerate(rows))
    )


@pytest.mark.parametrize("failures, trials", [(0, 59), (3, 100), (40, 41), (7, 7)])
def test_binomial_bounds_are_exact(failures, trials):
    terms = (
        math.comb(trials, k) * 0.05**k * 0.95 ** (trials - k)
        for k in range(failures + 1)
    )
    assert lower_tail(failures, trials, 0.05) == pytest.approx(sum(terms))
    bound = upper_bound(failures, trials, 0.01)
    assert (
        bound == 1
        if failures == trials
        else lower_tail(failures, trials, bound) <= 0.01
    )
    assert lower_tail(failures, trials, bound - 1e-6) > 0.01


def test_corpus_metrics_match_reference(spark, folder, corpus):
    expected = to_multiset(
        *((doc_id, *expected_base_metrics(text)) for doc_id, text in corpus)
    )
    assert collect_multiset(quality_verdicts(spark, folder), *BASE_COLUMNS) == expected


def test_edge_case_rows_fall_back_to_base_rules_without_labels(make, odd_docs):
    extra_rows = [
        (7, "a b\n\na b\n \n \na b \na b", "en"),
        (8, "x " * 9 + prose(5, 20), "en"),
    ]
    docs = odd_docs.union(make(DOCUMENT_SCHEMA, *extra_rows))
    evaluated = evaluate_quality(
        docs, calibrate_cutoffs(docs, make(LABEL_SCHEMA, (None, 1), (4, None)))
    ).toArrow()
    assert collect_multiset(evaluated, *BASE_COLUMNS) == to_multiset(
        *(
            (row[0], *expected_base_metrics(row[1]))
            for row in EDGE_CASE_ROWS + extra_rows
        )
    )
    assert set(collect_multiset(evaluated, "base_failed", "kept", "risk_bound")) == {
        (True, False, None),
        (False, True, None),
    }


def test_cutoffs_generalise_to_holdout_documents(spark, data_dir):
    docs, labels = (
        read_table(spark, data_dir / "sf0.1", t) for t in ("documents", "labels")
    )
    is_calibration = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    evaluated = evaluate_quality(
        docs, calibrate_cutoffs(docs, labels.filter(is_calibration))
    ).filter("NOT base_failed")
    holdout = evaluated.join(labels.filter(~is_calibration), "doc_id")
    pass_rates = (
        holdout.groupBy("lang", "quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert len(pass_rates) == 8
    assert all(
        rate > 0.98 if quality else rate < 0.1 for _, quality, rate in pass_rates
    )


def test_risk_bound_takes_precedence_over_accuracy(make, any_scale):
    # 10% of the good texts have the same symbol count as most of the bad ones.
    overlapping = [(0, 1)] * 180 + [(10, 1)] * 20 + [(10, 0)] * 100 + [(40, 0)] * 10
    separable = [(0, 1)] * 200 + [(10, 0)] * 100
    docs, labels = build_labelled_docs(make, code=overlapping, prose=separable)
    by_stratum = {row.stratum: row for row in calibrate_cutoffs(docs, labels).collect()}
    assert 0.1 <= by_stratum["code"].cutoffs["symbols"] < 0.4
    assert by_stratum["prose"].cutoffs["symbols"] < 0.1
    assert by_stratum["code"].risk_bound == pytest.approx(1 - (0.05 / 2) ** (1 / 200))


def test_significance_level_is_split_across_strata(make):
    # 59 good texts with no rejections certify a 5% risk bound at significance 0.05, but not 0.025.
    sample = [(0, 1)] * 59 + [(40, 0)] * 5
    ((single_stratum_cutoffs,),) = (
        calibrate_cutoffs(*build_labelled_docs(make, en=sample))
        .select("cutoffs")
        .collect()
    )
    assert single_stratum_cutoffs.keys() == {"symbols"}
    two_strata_rows = calibrate_cutoffs(
        *build_labelled_docs(make, en=sample, de=sample)
    ).collect()
    assert [(row.n_good, row.risk_bound, row.cutoffs) for row in two_strata_rows] == [
        (59, None, {})
    ] * 2


def test_calibration_ignores_duplicates_and_supports_null_stratum(make):
    docs, labels = build_labelled_docs(make, en=[(0, 1)] * 60 + [(40, 0)] * 5)
    docs = docs.union(docs).withColumn("lang", F.lit(None).cast("string"))
    cutoffs = calibrate_cutoffs(
        docs, labels.union(labels).union(make(LABEL_SCHEMA, (0, 0)))
    )
    assert collect_multiset(cutoffs, "stratum", "n_good") == to_multiset((None, 60))
    assert drop_low_quality(docs, cutoffs).count() == 120


def test_filter_preserves_colliding_columns_and_runs_in_one_pass(make):
    docs, labels = build_labelled_docs(make, en=[(0, 1)] * 60 + [(40, 0)] * 5)
    extra_columns = ["kept", "n_words", "stratum", "cutoffs", "_carried_0"]
    docs = with_extra_columns(docs, *extra_columns)
    filtered = drop_low_quality(docs, calibrate_cutoffs(docs, labels))
    assert (
        filtered.columns == docs.columns
        and "hashpartitioning" not in get_query_plan(filtered)
    )
    assert get_query_plan(filtered).count(") ArrowEvalPython") == 1
    assert collect_multiset(filtered, *extra_columns) == to_multiset(
        *[extra_columns] * 60
    )


def test_empty_input_produces_no_quality_results(make):
    docs = make(DOCUMENT_SCHEMA)
    assert (
        evaluate_quality(
            docs, calibrate_cutoffs(docs, make(LABEL_SCHEMA, (1, 1)))
        ).count()
        == 0
    )
