"""Detect short license notices with fuzzy matching that tolerates typos and OCR errors.

A notice that allows ``k`` edits is split into ``k + 1`` seeds. At least one seed must be unchanged,
so a single exact search for all seeds finds every candidate position. The ``regex`` library's
fuzzy matching then runs only on those candidates.

Texts and notices are normalised to words separated by single spaces, with A-Z lower-cased.
Punctuation, line breaks and comment markers thus cost no edits, and matches cover whole words.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, islice, pairwise

import ahocorasick
import regex
from pyspark.sql import DataFrame

from lakeferry.llm.documents import with_text_fields

_MATCHES_TYPE = """array<struct<
    label: string, phrase: string, word: long, start: long, end: long,
    substitutions: int, insertions: int, deletions: int, edits: int, score: double
>>"""

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALISATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()


def _normalise_text(text: bytes) -> str:
    return b" ".join(text.translate(_NORMALISATION_TABLE).split()).decode(
        errors="replace"
    )


@dataclass(frozen=True)
class Notice:
    """A phrase that identifies a license, with its maximum character edit distance."""

    label: str
    phrase: str
    max_edits: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits < len(self.words):
            raise ValueError(f"{self.phrase!r} cannot have {self.max_edits} edits")

    @property
    def words(self) -> str:
        """The normalised phrase used for matching."""
        return _normalise_text(self.phrase.encode())

    def seeds(self) -> Iterator[tuple[int, str]]:
        """Yield ``(offset, seed)`` pairs. Every match contains at least one seed unchanged."""
        normalised = self.words
        num_seeds = self.max_edits + 1
        for start, end in pairwise(
            len(normalised) * i // num_seeds for i in range(num_seeds + 1)
        ):
            yield start, normalised[start:end]


# The names of the three most common licenses.
LICENSE_NAMES = (
    Notice("mit", "MIT License", 1),
    Notice("apache", "Apache License", 1),
    Notice("gpl", "General Public License", 2),
)
# Adds more license names and standard phrases. Codes that are one edit apart must match exactly.
NOTICES = (
    *LICENSE_NAMES,
    Notice("mit", "Released under the MIT License", 2),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining",
        4,
    ),
    Notice("apache", "Licensed under the Apache License", 3),
    Notice("gpl", "GNU General Public License", 3),
    Notice("lgpl", "Lesser General Public License", 2),
    Notice("agpl", "Affero General Public License", 2),
    Notice("mpl", "Mozilla Public License", 2),
    Notice("bsd", "BSD License", 0),
    Notice("bsd", "Redistribution and use in source and binary forms", 4),
    Notice(
        "unlicense", "free and unencumbered software released into the public domain", 4
    ),
    Notice("cc", "Creative Commons", 1),
    Notice("cc0", "CC0 1.0", 0),
    Notice("cc-by", "CC BY 4.0", 0),
    Notice("cc-by-sa", "CC BY-SA", 0),
    Notice("cc-by-nc", "CC BY-NC", 0),
    Notice("cc-by-nd", "CC BY-ND", 0),
    Notice("all-rights-reserved", "All rights reserved", 2),
)


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Add ``n_words`` and the ``notices`` found in each full text, sorted by position.

    Each match has a ``label``, ``phrase``, the zero-based index of its first ``word``, ``start``
    and ``end`` code point offsets, edit counts by type, total ``edits``, and a ``score`` of one
    minus the edits per character. All exact matches are reported. A fuzzy match is dropped if it
    overlaps a match of the same notice with fewer edits, with ties going to the earlier match.
    Null or empty text has no words and no notices.
    """
    if not notices:
        raise ValueError("give at least one notice")
    schema = f"n_words long, notices {_MATCHES_TYPE}"
    return with_text_fields(docs, lambda: _NoticeScanner(notices).scan, schema)


class _NoticeScanner:
    """Finds seeds with one Aho-Corasick automaton and verifies them with a regex per notice."""

    def __init__(self, notices: Sequence[Notice]) -> None:
        self._patterns = {
            notice: regex.compile(
                f"(?b)(?:{regex.escape(notice.words)}){{e<={notice.max_edits}}}"
            )
            for notice in notices
        }
        self._seeds = ahocorasick.Automaton()
        for notice in self._patterns:
            for offset, seed in notice.seeds():
                end_offset = offset + len(seed) - 1
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, []), (notice, end_offset)]
                )
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        normalised = _normalise_text(text)
        n_words = normalised.count(" ") + 1 if normalised else 0
        candidates = defaultdict(set)
        for position, seed_entries in self._seeds.iter(normalised):
            for notice, end_offset in seed_entries:
                candidates[notice].add(position - end_offset)
        if not candidates:
            return n_words, []

        word_starts = list(
            accumulate((len(word) + 1 for word in normalised.split(" ")), initial=0)
        )
        matches = [
            (start, end, notice, edits)
            for notice, positions in candidates.items()
            for start, end, edits in _best(
                self._verify(notice, normalised, word_starts, positions)
            )
        ]
        return n_words, _build_match_rows(text, matches) if matches else []

    def _verify(
        self, notice: Notice, text: str, word_starts: list[int], positions: set[int]
    ) -> Iterator[tuple[int, int, tuple]]:
        """Yield start word, exclusive end word and edit counts for matches near ``positions``."""

        def find_nearby_words(position: int) -> range:
            low = position - notice.max_edits
            high = position + notice.max_edits
            return range(bisect_left(word_starts, low), bisect_right(word_starts, high))

        phrase_length = len(notice.words)
        candidate_spans = {
            (start, end)
            for position in positions
            for start in find_nearby_words(position)
            for end in find_nearby_words(position + phrase_length + 1)
            if start < end
        }
        for start, end in candidate_spans:
            if match := self._patterns[notice].fullmatch(
                text[word_starts[start] : word_starts[end] - 1]
            ):
                yield start, end, match.fuzzy_counts


def _best(
    matches: Iterator[tuple[int, int, tuple]],
) -> Iterator[tuple[int, int, tuple]]:
    covered_words = set()
    for start, end, edits in sorted(matches, key=lambda match: (sum(match[2]), match)):
        if not any(edits) or covered_words.isdisjoint(range(start, end)):
            covered_words.update(range(start, end))
            yield start, end, edits


def _build_match_rows(
    text: bytes, matches: list[tuple[int, int, Notice, tuple]]
) -> list[tuple]:
    words = _WORD.finditer(text.decode(errors="replace"))
    spans = [word.span() for word in islice(words, max(match[1] for match in matches))]
    rows = []
    for start, end, notice, edits in sorted(matches, key=lambda match: match[:2]):
        location = (start, spans[start][0], spans[end - 1][1])
        score = 1 - sum(edits) / len(notice.words)
        rows.append((notice.label, notice.phrase, *location, *edits, sum(edits), score))
    return rows
