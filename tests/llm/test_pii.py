"""Test PII and disclosing-term detection against a pure-Python reference. All PII is synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeferry.llm.identifiers import Identifier, find_identifiers
from lakeferry.llm.pii import FULL_PROTECTION, Policy, sanitise_documents
from lakeferry.llm.queries import personal_data_spans
from lakeferry.llm.spans import format_spans
from lakeferry.operators.joins import BROADCAST_SETTING
from lakeferry.session import changed_settings
from tests.llm.samples import EDGE_CASE_ROWS, sha256, stored, with_extra_columns
from tests.support import to_multiset, get_query_plan, collect_multiset


def extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def is_luhn_valid(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 12 <= len(extract_digits(m)) <= 19
        and is_luhn_valid(extract_digits(m)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_pii_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def listed(spans) -> str:
    return ",".join(":".join(map(str, span)) for span in spans)


def expected_spans(
    texts: list[str], min_support: int = 2, everywhere: bool = False
) -> list[str]:
    """Compute each text's spans for the given policy from entity-term co-occurrence counts."""
    terms = [set(map(str.lower, re.findall(r"[^\W_]+", text))) for text in texts]
    entities = [
        {text[start:end].lower() for _, start, end in find_pii_spans(text)}
        for text in texts
    ]
    term_counts = Counter(term for doc_terms in terms for term in doc_terms)
    entity_counts = Counter(
        entity for doc_entities in entities for entity in doc_entities
    )
    pair_counts = Counter(
        (e, t)
        for doc_entities, doc_terms in zip(entities, terms)
        for e in doc_entities
        for t in doc_terms
    )

    def is_disclosing(entity: str, term: str) -> bool:
        if pair_counts[entity, term] < min_support:
            return False
        pmi = math.log(
            pair_counts[entity, term]
            * len(texts)
            / (entity_counts[entity] * term_counts[term])
        )
        return pmi > 0.9 * math.log(len(texts) / entity_counts[entity])

    globally_redacted_terms = {
        term
        for entity, term in pair_counts
        if everywhere and is_disclosing(entity, term)
    }

    def should_redact(term: str, doc_entities: set[str]) -> bool:
        return term in globally_redacted_terms or any(
            is_disclosing(entity, term) for entity in doc_entities
        )

    def compute_spans(text: str, doc_entities: set[str]) -> str:
        pii_spans = find_pii_spans(text)
        term_spans = [
            ("term", *match.span())
            for match in re.finditer(r"[^\W_]+", text)
            if should_redact(match[0].lower(), doc_entities)
            and not any(
                start < match.end() and match.start() < end
                for _, start, end in pii_spans
            )
        ]
        return listed(sorted(pii_spans + term_spans, key=lambda span: span[1]))

    return [
        compute_spans(text, doc_entities) for text, doc_entities in zip(texts, entities)
    ]


def test_corpus_spans_match_brute_force_reference(spark, folder, corpus):
    def build_expected_row(doc_id: int, text: str, spans: str) -> tuple:
        pii_spans = find_pii_spans(text)
        counts = Counter(kind for kind, _, _ in pii_spans)
        return (
            doc_id,
            *(counts[kind] for kind in PII_RULES),
            sha256(listed(pii_spans)),
            spans,
        )

    spans = expected_spans([text for _, text in corpus], min_support=1, everywhere=True)
    result = personal_data_spans(spark, folder)
    assert any("term" in doc_spans for doc_spans in spans)
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result))
    assert collect_multiset(result) == to_multiset(
        *(build_expected_row(*row, doc_spans) for row, doc_spans in zip(corpus, spans))
    )


def test_guarded_regexes_match_reference_regexes(texts):
    parts = "a@b.c _ @ . . - + +1 ( ) é 😀 0 7 255 256 0001 1.2.3 4111 1111 4111111111111111".split()
    rng = random.Random(1)
    samples = ["".join(rng.choices([*parts, " ", " "], k=25)) for _ in range(3000)]
    result = texts(*samples).select(
        "doc_id", format_spans(find_identifiers(F.col("text")))
    )
    assert collect_multiset(result) == to_multiset(
        *enumerate(listed(find_pii_spans(text)) for text in samples)
    )


def test_handles_long_runs_and_many_matches_without_truncation(texts):
    docs = texts("7" * 10**6, "a" * 10**6, "x@y" + ".z" * 10**5, "1.2.3.4 é " * 50_000)
    result = docs.select("doc_id", F.size(find_identifiers(F.col("text"))))
    assert collect_multiset(result) == to_multiset((0, 0), (1, 0), (2, 1), (3, 50_000))


def test_disclosing_term_is_generalised_if_safe_and_removed_otherwise(texts, any_scale):
    pii_texts = [
        "Zyxa of Marlow: zy@example.org",
        "write zy@example.org, ask Zyxa in Marlow today",
    ]
    clean_texts = [f"ask the market of town {i} to write in" for i in range(30)]
    result = sanitise_documents(texts(*pii_texts, *clean_texts))
    assert collect_multiset(result, "sanitised_text") == to_multiset(
        ["[REMOVED] of mar*: [EMAIL]"],
        ["write [EMAIL], ask [REMOVED] in mar* today"],
        *([text] for text in clean_texts),
    )


def test_everywhere_policy_redacts_term_in_documents_without_its_entity(
    texts, any_scale
):
    pii_texts = [
        f"ask Zyxa {word} zy@example.org" for word in ("at", "by", "via", "under")
    ]
    clean_texts = [*(f"ask at or by or via or under {i}" for i in range(60)), "", None]
    docs = texts(*pii_texts, "ask Zyxa", *clean_texts)
    assert collect_multiset(
        sanitise_documents(docs).where("doc_id = 4"), "sanitised_text"
    ) == to_multiset(["ask Zyxa"])
    assert collect_multiset(
        sanitise_documents(docs, Policy(everywhere=True)), "sanitised_text"
    ) == to_multiset(
        *([f"ask [REMOVED] {word} [EMAIL]"] for word in ("at", "by", "via", "under")),
        ["ask [REMOVED]"],
        *([text] for text in clean_texts),
    )


def test_job_protects_single_document_entity_across_corpus(spark, texts, tmp_path):
    docs = texts("ask Zyxa Quill at zy@example.org", "ask Zyxa", *["ask at"] * 1100)
    result = personal_data_spans(spark, stored(tmp_path, documents=docs))
    assert collect_multiset(result, "doc_id", "spans") == to_multiset(
        (0, "term:4:8,term:9:14,email:18:32"),
        (1, "term:4:8"),
        *((doc_id, "") for doc_id in range(2, 1102)),
    )


@pytest.mark.parametrize(
    "limit", [2**20, 128, -1], ids=["broadcast", "filtered", "shuffled"]
)
def test_full_protection_is_independent_of_join_strategy(spark, texts, limit):
    clean_texts = ["ask at the market"] * 60_000
    duplicates = ["😀 é, ask ZYXA… Marlow zyxa"] * 2
    docs = texts("Zyxa at Marlow: zy@example.org", *duplicates, "", None, *clean_texts)
    with changed_settings(spark, {BROADCAST_SETTING: limit}):
        result = collect_multiset(
            sanitise_documents(docs, FULL_PROTECTION), "sanitised_text"
        )
    assert result == to_multiset(
        ["[REMOVED] at mar*: [EMAIL]"],
        *[["😀 é, ask [REMOVED]… mar* [REMOVED]"]] * 2,
        *([text] for text in ["", None, *clean_texts]),
    )


def test_full_protection_of_edge_case_rows_matches_brute_force_reference(odd_docs):
    result = sanitise_documents(
        with_extra_columns(odd_docs, "terms", "Spans"), FULL_PROTECTION
    )
    spans = expected_spans(
        [text or "" for _, text, _ in EDGE_CASE_ROWS], min_support=1, everywhere=True
    )
    assert collect_multiset(
        result.select("doc_id", "terms", format_spans("spans"))
    ) == to_multiset(
        *((row[0], "terms", doc_spans) for row, doc_spans in zip(EDGE_CASE_ROWS, spans))
    )


def test_policy_supports_custom_identifiers_and_generalisations(texts):
    regions = F.create_map(*map(F.lit, ["lyon", "france", "nice", "france"]))
    policy = Policy(
        [Identifier("name", "Jo Doe")], generalisations=[lambda term: regions[term]]
    )
    docs = texts("Jo Doe in Lyon", "in Lyon: Jo Doe", *["in Nice"] * 20)
    assert collect_multiset(
        sanitise_documents(docs, policy).where("doc_id < 2"), "sanitised_text"
    ) == to_multiset(["[NAME] in france"], ["in france: [NAME]"])


def test_handles_edge_case_rows_and_column_name_collisions(odd_docs):
    result = sanitise_documents(with_extra_columns(odd_docs, "blob", "Spans", "form"))
    assert result.columns == [
        *odd_docs.columns,
        "blob",
        "form",
        "spans",
        "sanitised_text",
    ]
    is_unchanged = F.col("sanitised_text").eqNullSafe(F.col("text"))
    spans = expected_spans([text or "" for _, text, _ in EDGE_CASE_ROWS])
    assert collect_multiset(
        result.select("doc_id", "blob", format_spans("spans"), is_unchanged)
    ) == to_multiset(
        *(
            (row[0], "blob", doc_spans, not doc_spans)
            for row, doc_spans in zip(EDGE_CASE_ROWS, spans)
        )
    )


def test_handles_empty_input_and_entity_present_in_every_document(texts):
    assert sanitise_documents(texts()).count() == 0
    result = sanitise_documents(texts("ask a@example.org", "ask a@example.org"))
    assert collect_multiset(result, "sanitised_text") == to_multiset(
        ["ask [EMAIL]"], ["ask [EMAIL]"]
    )
