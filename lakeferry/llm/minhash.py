"""b-bit MinHash signatures, split into chunks for multi-index Hamming search.

A signature has ``chunks * chunk_symbols`` symbols, each the lowest ``bits`` bits of one MinHash
value (Li and Koenig, 2010). The Hamming distance between two signatures is the number of symbols
that differ. If it is below ``chunks * (chunk_errors + 1)``, then by the pigeonhole principle some
chunk has at most ``chunk_errors`` mismatches (Norouzi et al., 2012). Masking every combination of
that many symbols in every chunk therefore gives the two signatures at least one common join key.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import xxhash

from lakeferry.llm.binomial import lower_tail
from lakeferry.llm.shingles import window_hashes, word_hashes

_MAX_CHUNK_BITS = 56
_SHINGLES_PER_BATCH = 2048


@dataclass(frozen=True)
class SignatureLayout:
    """Size and chunking parameters of a MinHash signature.

    The default has 144 symbols and finds all pairs up to distance 47 using 40-bit keys. Its false
    negative rate is 1 in 10,000 at a similarity of exactly 0.8, and 1 in 60 million at 0.85.
    """

    bits: int = 8
    chunk_symbols: int = 6
    chunks: int = 24
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8, 16) or self.chunk_bits > _MAX_CHUNK_BITS:
            raise ValueError(
                f"symbols have 1, 2, 4, 8 or 16 bits, chunks up to {_MAX_CHUNK_BITS}"
            )
        if self.chunks < 1 or not 0 <= self.chunk_errors < self.chunk_symbols:
            raise ValueError(
                "there must be chunks, with more symbols than errors in each"
            )

    @property
    def symbols(self) -> int:
        """The number of MinHash values in a signature."""
        return self.chunks * self.chunk_symbols

    @property
    def chunk_bits(self) -> int:
        """The bit width of one chunk."""
        return self.bits * self.chunk_symbols

    @property
    def max_distance(self) -> int:
        """The largest Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def masks(self) -> list[int]:
        """Return bitmasks that each clear one combination of ``chunk_errors`` symbols in a chunk."""
        symbol_masks = [
            ((1 << self.bits) - 1) << (self.bits * i) for i in range(self.chunk_symbols)
        ]
        return [
            sum(subset)
            for subset in combinations(
                symbol_masks, len(symbol_masks) - self.chunk_errors
            )
        ]

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that a pair of this Jaccard similarity exceeds ``max_distance``."""
        p_mismatch = (1 - similarity) * (1 - 2.0**-self.bits)
        return lower_tail(
            self.symbols - self.max_distance - 1, self.symbols, 1 - p_mismatch
        )

    def signer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps a non-empty :func:`shingle_set` to its signature chunks."""
        seeds = [
            xxhash.xxh32_intdigest(b"minhash", seed) | 1 for seed in range(self.symbols)
        ]
        multipliers = np.array(seeds, np.uint32)[:, None]
        shifts = self.bits * np.arange(self.chunk_symbols)

        def compute_signature(shingles: np.ndarray) -> np.ndarray:
            values = shingles.astype(np.uint32)
            min_hashes = np.minimum.reduce(
                [
                    (multipliers * values[start : start + _SHINGLES_PER_BATCH]).min(
                        axis=1
                    )
                    for start in range(0, len(values), _SHINGLES_PER_BATCH)
                ]
            )
            symbols = min_hashes.astype(np.int64) & ((1 << self.bits) - 1)
            return (symbols.reshape(self.chunks, -1) << shifts).sum(axis=1)

        return compute_signature

    def distances(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return the Hamming distance, in symbols, from ``signature`` to each row of ``others``."""
        diff_bits = others ^ signature
        for step in range(self.bits.bit_length() - 1):
            diff_bits |= diff_bits >> (1 << step)
        low_bit_mask = ((1 << self.chunk_bits) - 1) // ((1 << self.bits) - 1)
        return np.bitwise_count(diff_bits & low_bit_mask).sum(axis=-1)

    def neighbours(self, signatures: Sequence[np.ndarray]) -> Callable:
        """Return a function that flags, by index, signatures within ``max_distance`` of another."""
        matrix = np.stack(signatures)
        return (
            lambda index, candidates: self.distances(matrix[index], matrix[candidates])
            <= self.max_distance
        )


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted distinct hashes of all ``width``-word shingles, with A-Z lower-cased.

    Words are split on ASCII whitespace. A text shorter than ``width`` words produces one shingle,
    and a text without words produces none.
    """
    words = word_hashes(text.lower().split())
    if not len(words):
        return words
    hashes = np.sort(window_hashes(words, min(width, len(words))))
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]
