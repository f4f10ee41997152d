"""64-bit hashing of the words and word shingles (n-grams) of a single text."""

from collections.abc import Sequence

import numpy as np
import xxhash

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return one hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashed_words: np.ndarray, window_size: int) -> np.ndarray:
    """Return one hash per sliding window of ``window_size`` :func:`word_hashes`, in order."""
    n_windows = max(len(hashed_words) - window_size + 1, 0)
    hashes = hashed_words[:n_windows].copy()
    for offset in range(1, window_size):
        hashes *= _ODD_MULTIPLIER
        hashes += hashed_words[offset : offset + n_windows]
        hashes ^= hashes >> np.uint64(32)
    return hashes
