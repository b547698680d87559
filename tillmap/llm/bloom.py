"""A Bloom filter of bounded size, to discard most non-matching keys ahead of a join."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Caps the filter at 8 MB. Exceeding its capacity only raises the false positive rate.
MOST_WORDS = 1 << 20

# Each key sets three bits in one word. Its low bits select the word, and the 6-bit fields at these
# offsets select the bits.
_SHIFTS = (40, 46, 52)


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, key_col: str) -> "BloomFilter":
        """Build a filter from the values in `key_col`, which must be 64-bit hashes."""
        n_words = min(1 << (2 * df.count()).bit_length(), MOST_WORDS)
        bitmask = " | ".join(
            f"shiftleft(1L, int({key_col} >> {shift} & 63))" for shift in _SHIFTS
        )
        by_word = df.groupBy(F.expr(f"{key_col} & {n_words - 1} AS word"))
        nonzero_words = by_word.agg(F.expr(f"bit_or({bitmask}) AS bits")).toArrow()
        words = np.zeros(n_words, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be in the filter."""
        words = self.words[keys & len(self.words) - 1]
        indices = np.flatnonzero(words)
        for shift in _SHIFTS:
            indices = indices[words[indices] >> (keys[indices] >> shift & 63) & 1 == 1]
        return indices
