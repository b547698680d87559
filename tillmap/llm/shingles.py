"""Word shingle sets for a batch of texts."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillmap.llm.arrays import (
    SpanHashes,
    distinct_pairs,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

_LOOKUPS_PER_BATCH = 1 << 20


class ShingleSets:
    """The distinct `width`-word shingles of each text, stored as 64-bit hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `width`
    words has a single shingle containing all of them, and a text with no words has no shingles.
    """

    def __init__(self, texts: pa.StringArray, width: int):
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
        vocab = words.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        codes = words.indices.to_numpy()
        nonempty = (vocab != b"")[codes]
        text_idx = parent_indices(word_lists.value_lengths().to_numpy())
        n_words = np.bincount(text_idx[nonempty], minlength=len(texts))

        widths = np.minimum(n_words, width)
        n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
        text_idx = parent_indices(n_shingles)
        starts = concat_ranges(lengths_to_offsets(n_words)[:-1], n_shingles)
        shingles = SpanHashes(hashes[codes[nonempty]])(
            starts, starts + widths[text_idx]
        )
        codes, self._hashes = pd.factorize(shingles)
        text_idx, self._codes = distinct_pairs(text_idx, codes)
        self._members = pd.Index(text_idx * len(self._hashes) + self._codes)
        self.sizes = np.bincount(text_idx, minlength=len(texts))

    def elements(self) -> np.ndarray:
        """Return the shingle hashes of all sets, concatenated."""
        return self._hashes[self._codes]

    def intersection_sizes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        starts = lengths_to_offsets(self.sizes)
        counts = np.zeros(len(a), np.int64)
        splits = (
            np.flatnonzero(np.diff(np.cumsum(self.sizes[a]) // _LOOKUPS_PER_BATCH)) + 1
        )
        for batch in np.split(np.arange(len(a)), splits):
            sizes = self.sizes[a[batch]]
            pair_idx = np.repeat(batch, sizes)
            codes = self._codes[concat_ranges(starts[a[batch]], sizes)]
            found = (
                self._members.get_indexer(b[pair_idx] * len(self._hashes) + codes) >= 0
            )
            counts += np.bincount(pair_idx[found], minlength=len(a))
        return counts
