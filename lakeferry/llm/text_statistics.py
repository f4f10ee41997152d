"""Text statistics used by the quality rules."""

import string

import numpy as np
from pyspark.sql import DataFrame

from lakeferry.llm.documents import with_text_fields
from lakeferry.llm.shingles import window_hashes, word_hashes

REPEAT_WINDOW = 8
STATISTICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words inside any 8-word window that the text has more than once",
    "n_lines": "lines with a word",
    "n_capitals": "letters from A to Z",
    "n_punctuation": "ASCII punctuation marks",
    "n_stutters": "words that equal the word before them",
    "n_top_word": "occurrences of the most frequent word",
}

_SPACES = list(string.whitespace.encode())
_SYMBOLS = list(b"#*$%&|<>")
_PUNCTUATION = list(string.punctuation.encode())
_CAPITALS = slice(ord("A"), ord("Z") + 1)
_CONTINUATION_BYTES = slice(0x80, 0xC0)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns, computed on the full text; all are 0 for null or empty text."""
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    return with_text_fields(docs, lambda: _compute_statistics, schema)


def _compute_statistics(text: bytes) -> dict[str, int]:
    hashed_words = word_hashes(text.split())
    lines = [line for line in text.split(b"\n") if line.strip()]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return {
        "n_words": len(hashed_words),
        "word_chars": len(text)
        - byte_counts[_CONTINUATION_BYTES].sum()
        - byte_counts[_SPACES].sum(),
        "n_symbols": byte_counts[_SYMBOLS].sum(),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(hashed_words),
        "n_lines": len(lines),
        "n_capitals": byte_counts[_CAPITALS].sum(),
        "n_punctuation": byte_counts[_PUNCTUATION].sum(),
        "n_stutters": np.count_nonzero(hashed_words[1:] == hashed_words[:-1]),
        "n_top_word": np.unique_counts(hashed_words).counts.max(initial=0),
    }


def _count_repeated_words(hashed_words: np.ndarray) -> int:
    shingles = window_hashes(hashed_words, REPEAT_WINDOW)
    sorted_shingles = np.sort(shingles)
    duplicates = sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]
    if not len(duplicates):
        return 0
    starts = np.flatnonzero(np.isin(shingles, duplicates))
    return np.minimum(np.diff(starts), REPEAT_WINDOW).sum() + REPEAT_WINDOW
