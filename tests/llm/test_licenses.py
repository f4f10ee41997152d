"""Tests for license notice detection against exact-match and brute-force edit distance references."""

import random
import re

import pytest
from pyspark.sql import functions as F

from lakeferry.llm.licenses import Notice, find_notices
from lakeferry.llm.queries import license_notices
from tests.llm.samples import EDGE_CASE_ROWS, stored, with_extra_columns
from tests.support import to_multiset, collect_multiset

LICENSE_LABELS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]


def expected_base_row(doc_id: int | None, text: str | None) -> tuple:
    lowered = (text or "").encode().lower().decode()
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    labels_by_start = {
        start: label
        for phrase, label in LICENSE_LABELS.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    }
    bounds = (min(labels_by_start, default=None), max(labels_by_start, default=None))
    return (
        doc_id,
        len(words),
        len(labels_by_start),
        *bounds,
        ",".join(sorted(set(labels_by_start.values()))),
    )


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for source_char in source:
        diagonal, row[0] = row[0], row[0] + 1
        for i, target_char in enumerate(target, 1):
            min_cost = min(
                row[i] + 1, row[i - 1] + 1, diagonal + (source_char != target_char)
            )
            diagonal, row[i] = row[i], min_cost
    return row[-1]


def test_exact_license_names_match_reference(spark, make, corpus, tmp_path):
    edge_case_texts = [
        "MIT\n * License mit license; mit mit-license",
        "submit license, MIT licenses é",
    ]
    rows = [*corpus, *(row[:2] for row in EDGE_CASE_ROWS), *enumerate(edge_case_texts)]
    folder = stored(tmp_path, documents=make("doc_id long, text string", *rows))
    result = license_notices(spark, folder).toArrow()
    assert collect_multiset(result, *BASE_COLUMNS) == to_multiset(
        *(expected_base_row(*row) for row in rows)
    )
    for row in result.to_pylist():
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert 0.8 < row["score"] <= 1 if row["labels"] else row["score"] == 0


@pytest.mark.parametrize("max_edits", [1, 3])
def test_seed_filter_keeps_all_matches_within_max_edits(texts, max_edits):
    phrase = "general public license"
    rng = random.Random(max_edits)

    def corrupt_phrase() -> str:
        # Inject synthetic typos.
        chars = list(phrase)
        for _ in range(rng.randint(0, max_edits + 1)):
            position = rng.randrange(len(chars))
            chars[position : position + rng.randint(0, 1)] = rng.choice(
                ["", "e", "l", "x", " "]
            )
        return "".join(chars)

    def find_expected_matches(text: str) -> list[tuple[int, int]]:
        words = text.split()
        matched_positions = set()
        matches = []
        spans = [
            (a, b)
            for a in range(len(words))
            for b in range(a + 1, min(a + 7, len(words)) + 1)
        ]
        scored_spans = [
            (edit_distance(phrase, " ".join(words[a:b])), a, b) for a, b in spans
        ]
        for edits, start, end in sorted(scored_spans):
            if edits <= max_edits and matched_positions.isdisjoint(range(start, end)):
                matched_positions.update(range(start, end))
                matches.append((start, edits))
        return matches

    samples = [
        f"{corrupt_phrase()} a {corrupt_phrase()} {corrupt_phrase()}"
        for _ in range(150)
    ]
    result = find_notices(texts(*samples), [Notice("gpl", phrase, max_edits)])
    assert collect_multiset(
        result.select("doc_id", F.inline("notices")), "doc_id", "word", "edits"
    ) == to_multiset(
        *(
            (doc_id, *match)
            for doc_id, text in enumerate(samples)
            for match in find_expected_matches(text)
        )
    )


def test_match_reports_original_span_and_edit_counts(texts):
    text = "😀 é -- see the APACHE\n#  Licence; All rihts reserved"
    (row,) = find_notices(with_extra_columns(texts(text), "notices")).collect()
    result = [
        (m.label, text[m.start : m.end], m.substitutions, m.deletions)
        for m in row.notices
    ]
    assert result == [
        ("apache", "APACHE\n#  Licence", 1, 0),
        ("all-rights-reserved", "All rihts reserved", 0, 1),
    ]


def test_handles_empty_table_and_rejects_invalid_notice(texts):
    assert find_notices(texts()).count() == 0
    with pytest.raises(ValueError, match="cannot have 3 edits"):
        Notice("mit", "MIT", 3)
