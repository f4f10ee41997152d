"""Redact personal identifiers and the terms that could be used to re-identify them.

Redacting an address is of little use if the text retains a name that only ever co-occurs with that
address in the corpus. Following "C-sanitized" (Sanchez and Batet, 2016), a term ``t`` discloses
the fraction

    PMI(c; t) / IC(c) = log(p(c, t) / (p(c) p(t))) / -log p(c)

of the information in a protected entity ``c``, where each ``p`` is a relative document frequency.
At 1, every document containing the term also contains the entity. A term that discloses too much
about an entity in the same document is replaced with its first generalisation that is safe by the
same measure, or removed if there is none.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import fill_null
from lakeferry.llm.documents import content_hash, join_on_derived_key, text_or_empty
from lakeferry.llm.identifiers import IDENTIFIERS, Identifier, find_identifiers
from lakeferry.llm.spans import (
    drop_overlapping,
    sort_spans,
    let,
    spans_or_empty,
    pick_spans,
    placeholder,
    replace_spans,
    span_texts,
)
from lakeferry.operators.joins import lookup_join
from lakeferry.operators.key_set import KeySet
from lakeferry.workspace import checkpoint_eagerly

TERM_KIND = "term"
REMOVED = "[REMOVED]"

_TERM = r"[\p{L}\p{M}\p{N}]+"


def stem(length: int) -> Callable[[Column], Column]:
    """Return a function that generalises a term to a prefix plus ``*``, e.g. postcode ``941*``."""
    return lambda term: F.concat(F.substring(term, 1, length), F.lit("*"))


@dataclass(frozen=True)
class Policy:
    """Redaction settings: the identifiers to protect and the maximum allowed disclosure.

    A term is evaluated only if it co-occurs with the entity in at least ``min_support`` documents,
    so use 1 to cover entities that appear in a single document. ``generalisations`` map a
    lower-cased term to progressively broader forms, or to null if none is available.

    With ``everywhere``, a term that discloses any entity is also redacted from texts without that
    entity, where it could still allow re-identification. This costs an extra scan of the corpus.
    """

    identifiers: Sequence[Identifier] = IDENTIFIERS
    max_disclosure: float = 0.9
    min_support: int = 2
    generalisations: Sequence[Callable[[Column], Column]] = (stem(3),)
    everywhere: bool = False

    def __post_init__(self) -> None:
        if not self.identifiers or not 0 < self.max_disclosure < 1:
            raise ValueError("give identifiers, and a max_disclosure between 0 and 1")


# Evaluates terms co-occurring with any entity, however rare, and redacts revealing ones corpus-wide.
FULL_PROTECTION = Policy(min_support=1, everywhere=True)


def sanitise_documents(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Add the ``spans`` to redact, each with its ``replacement``, and ``sanitised_text``.

    Identifier spans have the identifier's kind; revealing terms have the kind ``term``. Null and
    empty texts have no spans and are left unchanged, as are texts without identifiers by default.
    Every row, including duplicates, counts as a document in the statistics. An entity that appears
    in all documents carries no information, so no term discloses it.
    """
    pii_texts = _texts_with_identifiers(docs, policy)
    terms = _find_revealing_terms(pii_texts, docs, policy)
    redactions = pii_texts.join(terms, "blob", "full").select(
        "blob",
        F.struct(spans_or_empty("identifiers").alias("identifiers"), "terms").alias(
            "spans"
        ),
    )
    joined = join_on_derived_key(
        docs, checkpoint_eagerly(redactions), {"blob": content_hash()}
    )
    spans = _spans_to_redact(F.col("spans.identifiers"), F.col("spans.terms"), policy)
    sanitised = replace_spans(
        F.col("text"), F.col("spans"), lambda span: span["replacement"]
    )
    return joined.withColumn("spans", spans_or_empty(spans)).withColumn(
        "sanitised_text", sanitised
    )


def _spans_to_redact(identifiers: Column, terms: Column, policy: Policy) -> Column:
    """Return the spans of a text's ``identifiers`` and indexed ``terms``, with replacements."""
    identifier_spans = F.transform(
        identifiers, lambda s: s.withField("replacement", placeholder(s))
    )
    raw_spans = let(
        terms["number"],
        lambda indices: pick_spans(F.col("text"), TERM_KIND, _TERM, indices),
    )
    term_spans = F.transform(
        raw_spans, lambda s, i: s.withField("replacement", terms[i]["safe"])
    )
    kinds = [*(identifier.kind for identifier in policy.identifiers), TERM_KIND]
    return sort_spans(
        F.concat(identifier_spans, drop_overlapping(term_spans, identifiers)), kinds
    )


def _expand_term(term: Column, policy: Policy) -> Column:
    """Return the term and its generalisations, from most to least specific."""
    return F.array(term, *(generalise(term) for generalise in policy.generalisations))


def _extract_term_forms(text: Column, policy: Policy) -> Column:
    terms = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_TERM), 0))
    forms = F.flatten(F.transform(terms, lambda term: _expand_term(term, policy)))
    return F.array_distinct(forms)


def _texts_with_identifiers(docs: DataFrame, policy: Policy) -> DataFrame:
    """Return the distinct texts that contain ``identifiers``.

    ``entities`` holds the identifier values and ``copies`` the number of rows with that text.
    """
    spans = find_identifiers(text_or_empty(), policy.identifiers)
    # Use a generator because a row filter would make Spark search the text a second time.
    non_empty_spans = F.explode(
        F.filter(F.array(spans), lambda matches: F.size(matches) > 0)
    )
    pii_texts = (
        docs.select("text", non_empty_spans.alias("identifiers"))
        .groupBy(content_hash().alias("blob"))
        .agg(
            F.count("*").alias("copies"),
            *(F.first(c).alias(c) for c in ("text", "identifiers"))
        )
    )
    values = F.transform(
        span_texts(F.col("text"), F.col("identifiers")), lambda v: F.lower(v)
    )
    return checkpoint_eagerly(
        pii_texts.withColumn("entities", F.array_distinct(values))
    )


def _find_revealing_terms(
    pii_texts: DataFrame, docs: DataFrame, policy: Policy
) -> DataFrame:
    """Return the ``terms`` to redact per text, each with its index (``number``) and ``safe`` form."""
    contexts = _build_cohort_contexts(pii_texts, policy)
    disclosing_forms = _find_disclosing_forms(contexts, docs, policy)
    if policy.everywhere:
        unsafe_forms = checkpoint_eagerly(disclosing_forms.select("form").distinct())
        replacements = checkpoint_eagerly(_find_safe_replacements(unsafe_forms, policy))
        tokens = _explode_terms(docs.select(content_hash().alias("blob"), "text"))
        # Filter out safe terms before the shuffle, even when the unsafe terms are too many to
        # broadcast.
        candidates = checkpoint_eagerly(
            KeySet.measure(replacements.select("term")).candidates(tokens)
        )
        redactions = lookup_join(candidates, replacements, ["term"], "inner")
    else:
        unsafe_contexts = lookup_join(
            contexts, disclosing_forms, ["cohort", "form"], "semi"
        )
        unsafe_forms = checkpoint_eagerly(
            unsafe_contexts.select("blob", "form").distinct()
        )
        tokens = _explode_terms(pii_texts.join(unsafe_forms, "blob", "semi"))
        redactions = tokens.join(
            _find_safe_replacements(unsafe_forms, policy, "blob"), ["blob", "term"]
        )
    terms = F.sort_array(F.collect_set(F.struct("number", "safe")))
    return redactions.groupBy("blob").agg(terms.alias("terms"))


def _build_cohort_contexts(pii_texts: DataFrame, policy: Policy) -> DataFrame:
    """Return one row per text, entity ``cohort`` and term ``form``.

    Entities that occur in exactly the same texts have identical statistics and form one cohort, so
    a list of a thousand addresses is paired with its terms once rather than a thousand times.
    """
    mentions = pii_texts.select("blob", "copies", F.explode("entities").alias("entity"))
    entities = checkpoint_eagerly(
        mentions.groupBy("entity")
        .agg(
            F.sum("copies").alias("n_entity"),
            F.bit_xor(F.xxhash64("blob")).alias("cohort"),
        )
        .filter(F.col("n_entity") >= policy.min_support)
    )
    cohorts = checkpoint_eagerly(
        lookup_join(mentions, entities, ["entity"], "inner")
        .groupBy("blob")
        .agg(F.collect_set(F.struct("cohort", "n_entity")).alias("cohorts"))
    )
    forms = F.explode(_extract_term_forms(F.col("text"), policy)).alias("form")
    return (
        pii_texts.join(cohorts, "blob")
        .select("blob", "copies", "cohorts", forms)
        .select("blob", "copies", "form", F.inline("cohorts"))
    )


def _find_disclosing_forms(
    contexts: DataFrame, docs: DataFrame, policy: Policy
) -> DataFrame:
    """Return the (``cohort``, ``form``) pairs above ``max_disclosure``, using corpus-wide counts."""
    cooccurrences = checkpoint_eagerly(
        contexts.groupBy("cohort", "n_entity", "form")
        .agg(F.sum("copies").alias("n_both"))
        .filter(F.col("n_both") >= policy.min_support)
    )
    doc_frequencies = checkpoint_eagerly(
        docs.select(
            F.explode(_extract_term_forms(text_or_empty(), policy)).alias("form")
        )
        .groupBy("form")
        .agg(F.count("*").alias("n_form"))
        .join(cooccurrences.select("form").distinct(), "form", "semi")
    )
    information_content = F.log(docs.count() / F.col("n_entity"))
    mutual_information = information_content + F.log(F.col("n_both") / F.col("n_form"))
    return checkpoint_eagerly(
        lookup_join(cooccurrences, doc_frequencies, ["form"], "inner")
        .filter(mutual_information > policy.max_disclosure * information_content)
        .select("cohort", "form")
    )


def _explode_terms(texts: DataFrame) -> DataFrame:
    """Explode texts into rows of ``blob``, lower-cased ``term`` and term index (``number``)."""
    terms = F.posexplode(F.regexp_extract_all("text", F.lit(_TERM), 0)).alias(
        "number", "term"
    )
    return texts.select("blob", terms).withColumn("term", F.lower("term"))


def _find_safe_replacements(
    unsafe_forms: DataFrame, policy: Policy, *group_keys: str
) -> DataFrame:
    """Return the most specific ``safe`` generalisation of each unsafe ``term`` in each group."""
    forms = F.posexplode(_expand_term(F.col("term"), policy)).alias("level", "form")
    candidates = unsafe_forms.withColumnRenamed("form", "term").select("*", forms)
    safe_level = F.when(
        F.col("unsafe").isNull() & F.col("form").isNotNull(), F.col("level")
    )
    return (
        lookup_join(
            candidates,
            unsafe_forms.withColumn("unsafe", F.lit(True)),
            [*group_keys, "form"],
        )
        .groupBy(*group_keys, "term")
        .agg(fill_null(F.min_by("form", safe_level), REMOVED).alias("safe"))
    )
