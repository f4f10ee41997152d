"""Filter a large table by membership in a batch's key set, with minimal shuffling.

Keys within the broadcast limit are broadcast directly. About forty times as many fit in a broadcast
Bloom filter, which rules out most rows without a shuffle and leaves the rest to an exact join. Only
larger key sets require joining every row. The split-block Bloom filter is stored as a table of
blocks, and each key sets one bit in each word of its block.
"""

from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from lakeferry.functions.columns import all_of, column, key_hash
from lakeferry.operators.joins import broadcast_fits, broadcast_limit, lookup_join

_WORDS = [f"_word_{index}" for index in range(8)]
_BITS_PER_BLOCK = 64 * len(_WORDS)
_BROADCAST_BYTES_PER_BLOCK = 128

# These sizes give false positive rates of about 0.1% and 17%, respectively.
_TARGET_BITS_PER_KEY = 16
_MIN_BITS_PER_KEY = 5


@dataclass(frozen=True)
class KeySet:
    """A set of keys matched against identically named columns using null-safe equality.

    Attributes:
        keys: The key values, which may contain duplicates.
        small: Whether the keys fit within the broadcast limit.
        filter_blocks: The number of Bloom filter blocks, or 0 if no effective filter can be broadcast.
        bounds: The minimum and maximum of the first column, if it is an integer or string.
    """

    keys: DataFrame
    small: bool
    filter_blocks: int
    bounds: tuple[int | None, ...]

    @classmethod
    def measure(cls, keys: DataFrame) -> "KeySet":
        """Build a key set, computing the size and bounds of ``keys`` in a single pass."""
        first_field = keys.schema[0]
        supports_bounds = isinstance(first_field.dataType, IntegralType | StringType)
        bound_aggs = [F.min, F.max] if supports_bounds else []
        can_broadcast, key_count, *bounds = keys.agg(
            broadcast_fits(keys),
            F.count("*"),
            *(agg(column(first_field.name)) for agg in bound_aggs),
        ).first()
        if any("\N{REPLACEMENT CHARACTER}" in str(bound) for bound in bounds):
            # Invalid UTF-8 is replaced when collected to the driver, so the bounds are unreliable.
            bounds = []
        max_blocks = broadcast_limit(keys.sparkSession) // _BROADCAST_BYTES_PER_BLOCK
        num_blocks = min(
            ceil(key_count * _TARGET_BITS_PER_KEY / _BITS_PER_BLOCK), max_blocks
        )
        use_bloom_filter = num_blocks * _BITS_PER_BLOCK >= key_count * _MIN_BITS_PER_KEY
        return cls(
            keys, can_broadcast, num_blocks if use_bloom_filter else 0, tuple(bounds)
        )

    def subset(self, keys: DataFrame) -> "KeySet":
        """Build a key set for a subset of these keys, skipping measurement if this set is small."""
        return replace(self, keys=keys) if self.small else self.measure(keys)

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all matching rows without a shuffle, possibly including false positives.

        The bounds are pushed down to the scan, so a batch of recent keys skips older row groups.
        """
        if self.bounds:
            first_key_col = column(self.keys.columns[0])
            df = df.filter(first_key_col.isNull() | first_key_col.between(*self.bounds))
        return self._sifted(df, "semi")

    def matching(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is in the set."""
        candidates = self.candidates(df)
        return candidates if self.small else self._joined(candidates, "semi")

    def cleared(self, df: DataFrame) -> DataFrame:
        """Return the non-matching rows that can be identified without a shuffle."""
        return self._sifted(df, "anti")

    def rechecked(self, df: DataFrame) -> DataFrame:
        """Return the false positives: non-matching rows that :meth:`cleared` does not return."""
        return (
            df.limit(0)
            if self.small
            else self._joined(self._sifted(df, "semi"), "anti")
        )

    def others(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is not in the set."""
        return self.cleared(df).unionByName(self.rechecked(df))

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        join_keys = self.keys.columns
        return lookup_join(
            df, self.keys, join_keys, how, small=self.small, nulls_match=True
        )

    def _sifted(self, df: DataFrame, how: str) -> DataFrame:
        """Prefilter by broadcast to possible matches (``semi``) or definite non-matches (``anti``)."""
        if self.small:
            return self._joined(df, how)
        if not self.filter_blocks:
            return df if how == "semi" else df.limit(0)
        masks = {word: _bit_mask(index) for index, word in enumerate(_WORDS)}
        bloom_filter = (
            self._hashed(self.keys)
            .groupBy(F.col("_block").alias("_filter_block"))
            .agg(*(F.bit_or(mask).alias(word) for word, mask in masks.items()))
        )
        all_bits_set = all_of(
            F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()
        )
        might_contain = (F.col("_block") == F.col("_filter_block")) & all_bits_set
        return (
            self._hashed(df)
            .join(F.broadcast(bloom_filter), might_contain, how)
            .drop("_block", "_pattern")
        )

    def _hashed(self, df: DataFrame) -> DataFrame:
        hash_value = key_hash(self.keys.schema)
        block_index = F.pmod(hash_value, F.lit(self.filter_blocks))
        return df.withColumns(
            {"_block": block_index, "_pattern": F.xxhash64(hash_value)}
        )


def _bit_mask(word_index: int) -> Column:
    """Return a key's single-bit mask for a word; each word uses its own six bits of ``_pattern``."""
    return F.expr(f"shiftleft(1L, int(shiftright(_pattern, {6 * word_index}) & 63))")
