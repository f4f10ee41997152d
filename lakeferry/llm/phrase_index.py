"""A positional inverted index over a corpus, for exact and proximity phrase search.

The index is partitioned by document: each task sorts the postings of its own documents by term and
writes them as one Parquet segment, so building needs no shuffle and frequent words cause no skew.
A search shuffles only the posting lists of each phrase's two rarest terms.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Postings
store 64-bit hashes of the word and document; every match is verified against the actual words.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import fill_null
from lakeferry.llm.documents import DOCUMENT_KEY, document_key, text_or_empty
from lakeferry.llm.spans import let
from lakeferry.operators.joins import fits_in_broadcast, lookup_join
from lakeferry.operators.key_set import KeySet
from lakeferry.workspace import checkpoint_eagerly

_WORD = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
_PROBE_COLUMNS = ["term", "partner", "distance"]


def split_words(text: Column) -> Column:
    """Split ``text`` into words, returning an empty array for null."""
    return F.regexp_extract_all(_lower_ascii(text_or_empty(text)), F.lit(_WORD), 0)


def word_count(text: Column) -> Column:
    """Count the words in ``text``, as defined by :func:`split_words`."""
    return F.regexp_count(text_or_empty(text), F.lit(_WORD)).cast("long")


class PhraseIndex:
    """An inverted index over ``docs``, written to ``path`` by :meth:`build`."""

    def __init__(self, docs: DataFrame, path: str) -> None:
        self.docs = docs
        self.postings = docs.sparkSession.read.parquet(path)

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> "PhraseIndex":
        """Write a posting for every word occurrence in ``docs`` to the new directory ``path``."""
        words = F.regexp_extract_all("text", F.lit(_WORD), 0)
        (
            _keyed_texts(docs)
            .select("doc", F.posexplode(words).alias("position", "word"))
            .select(
                _hash_term(_lower_ascii(F.col("word"))).alias("term"), "doc", "position"
            )
            .sortWithinPartitions("term")
            .write.parquet(path)
        )
        return cls(docs, path)

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find every position where a document contains the words of a ``phrase`` in order.

        Up to ``slop`` intervening words are allowed. Returns the ``phrase``, the document key, the
        word positions ``start`` and ``end`` (exclusive), and ``gaps``: the minimum number of
        intervening words for that start, 0 for an exact match. A phrase without words never
        matches. Duplicate phrases and duplicate document rows do not produce duplicate matches.
        """
        if slop < 0:
            raise ValueError("slop cannot be negative")
        plans = self._plan(phrases)
        can_broadcast = fits_in_broadcast(plans)
        anchors = self._intersect(
            plans.select(*_PROBE_COLUMNS).distinct(), slop, can_broadcast
        )
        candidate = F.struct(
            "phrase", (F.col("position") - F.col("offset")).alias("latest_start")
        )
        candidates = checkpoint_eagerly(
            lookup_join(anchors, plans, _PROBE_COLUMNS, "inner", small=can_broadcast)
            .groupBy("doc")
            .agg(F.collect_set(candidate).alias("candidates"))
        )
        texts = KeySet.measure(candidates.select("doc")).candidates(
            _keyed_texts(self.docs)
        )
        matches = let(
            split_words(F.col("text")),
            lambda words: F.transform("candidates", lambda c: _confirm(words, c, slop)),
        )
        return (
            texts.dropDuplicates(DOCUMENT_KEY)
            .join(candidates, "doc")
            .select(*DOCUMENT_KEY, F.inline(F.flatten(matches)))
            .distinct()
        )

    def _plan(self, phrases: DataFrame) -> DataFrame:
        """Find each phrase's rarest ``term``, its ``offset``, and the second rarest, ``partner``.

        ``distance`` is the partner's word offset relative to the term; in a single-word phrase the
        term is its own partner. Phrases with a word missing from the corpus are dropped.
        """
        phrase_terms = checkpoint_eagerly(
            phrases.select("phrase")
            .distinct()
            .select(
                "phrase",
                F.posexplode(split_words(F.col("phrase"))).alias("offset", "word"),
            )
            .select("phrase", "offset", _hash_term(F.col("word")).alias("term"))
        )
        term_postings = lookup_join(
            self.postings, phrase_terms.select("term").distinct(), ["term"], "semi"
        )
        frequencies = checkpoint_eagerly(term_postings.groupBy("term").count())
        term_stats = F.struct(fill_null("count", 0).alias("count"), "offset", "term")
        rarest = F.col("slots")[0]
        second_rarest = F.coalesce(F.get("slots", 1), rarest)
        return checkpoint_eagerly(
            lookup_join(phrase_terms, frequencies, ["term"])
            .groupBy("phrase")
            .agg(F.sort_array(F.collect_list(term_stats)).alias("slots"))
            .filter(rarest["count"] > 0)
            .select(
                "phrase",
                rarest["offset"].alias("offset"),
                rarest["term"].alias("term"),
                second_rarest["term"].alias("partner"),
                (second_rarest["offset"] - rarest["offset"]).alias("distance"),
            )
        )

    def _intersect(
        self, probes: DataFrame, slop: int, can_broadcast: bool
    ) -> DataFrame:
        """Return the postings of each probe's term whose partner occurs at the expected distance.

        The rarer posting list is shifted by the distance and joined to the other on document and
        position. Each partner's list is therefore read once, however many phrases use it, and the
        join keys are not skewed.
        """
        distance = F.col("distance")
        distance_with_slop = distance + F.signum(distance).cast("int") * slop
        expected = (
            lookup_join(self.postings, probes, ["term"], "inner", small=can_broadcast)
            .withColumn("step", F.explode(F.sequence(distance, distance_with_slop)))
            .withColumn("partner_position", F.col("position") + F.col("step"))
        )
        column_mapping = {"term": "partner", "position": "partner_position"}
        renamed_postings = self.postings.withColumnsRenamed(column_mapping)
        partners = probes.select("partner").distinct()
        partner_postings = lookup_join(
            renamed_postings, partners, ["partner"], "semi", small=can_broadcast
        )
        return expected.join(partner_postings, partner_postings.columns, "semi")


def _keyed_texts(docs: DataFrame) -> DataFrame:
    key_columns = (value.alias(name) for name, value in document_key().items())
    texts = docs.select(*key_columns, text_or_empty().alias("text"))
    return texts.withColumn("doc", F.xxhash64(*DOCUMENT_KEY))


def _hash_term(word: Column) -> Column:
    return F.xxhash64(word)


def _lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, using the much faster ``lower`` when the text is pure ASCII."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def _confirm(words: Column, candidate: Column, slop: int) -> Column:
    """Return a candidate's verified matches; gaps before its rarest term shift the start left."""
    phrase = candidate["phrase"]
    latest_start = candidate["latest_start"]

    def find_matches(terms: Column) -> Column:
        def match_at(start: Column) -> Column:
            def build_match(gaps: Column) -> Column:
                fields = {
                    "phrase": phrase,
                    "start": start,
                    "end": start + F.size(terms) + gaps,
                }
                columns = (
                    value.alias(name)
                    for name, value in (fields | {"gaps": gaps}).items()
                )
                return F.when(gaps.isNotNull(), F.struct(*columns))

            window = F.slice(words, start + 1, F.size(terms) + slop)
            return F.when(
                F.get(words, start) == terms[0],
                let(_min_slop(window, terms), build_match),
            )

        return F.array_compact(
            F.transform(F.sequence(latest_start - slop, latest_start), match_at)
        )

    return let(split_words(phrase), find_matches)


def _min_slop(window: Column, terms: Column) -> Column:
    """Return the fewest skips in ``window`` needed to match ``terms`` in order; null if no match."""

    def merge(acc: Column, word: Column) -> Column:
        found, gaps = acc["found"], acc["gaps"]
        return (
            F.when(found == F.size(terms), acc)
            .when(word == terms[found], acc.withField("found", found + 1))
            .otherwise(acc.withField("gaps", gaps + 1))
        )

    def finish(acc: Column) -> Column:
        return F.when(acc["found"] == F.size(terms), acc["gaps"])

    initial_value = F.struct(F.lit(0).alias("found"), F.lit(0).alias("gaps"))
    return F.aggregate(window, initial_value, merge, finish)
