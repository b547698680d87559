"""Vectorised byte-pair encoding (BPE) merges for a batch of words in one flat symbol array."""

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tillmap.llm.arrays import lengths_to_offsets, concat_ranges

_NO_MERGE_RANK = (1 << 30) - 1
_POSITION_MASK = 0xFFFFFFFF

# A pass merges one pair per word, which is quadratic in a word's length. Longer words use a heap.
_LONG_WORD = 128


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: `pairs` packed as left << 32 | right, each with a `rank` and `merged` symbol.

    Both arrays end with a sentinel entry for pairs that have no merge rule.
    """

    pairs: pd.Index
    rank: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, merges: list[tuple[int, int, int, int]]) -> "MergeTable":
        """Build a table from (left symbol, right symbol, rank, merged symbol) tuples."""
        left, right, rank, merged = np.array(
            [*merges, (0, 0, _NO_MERGE_RANK, 0)], np.int64
        ).T
        return cls(pd.Index((left << 32 | right)[:-1]), rank.copy(), merged.copy())

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word's lowest-ranked pair, leftmost on ties, until no rule applies.

        Takes and returns the concatenated symbols of non-empty words, along with the word lengths.
        """
        starts = lengths_to_offsets(lengths)[:-1]
        result = symbols.copy()
        final_lengths = lengths.copy()
        for word in np.flatnonzero(lengths > _LONG_WORD):
            merged = self._merge_long(symbols[starts[word] :][: lengths[word]].tolist())
            result[starts[word] :][: len(merged)], final_lengths[word] = merged, len(
                merged
            )

        words = np.flatnonzero((lengths > 1) & (lengths <= _LONG_WORD))
        symbols = symbols[concat_ranges(starts[words], lengths[words])]
        lengths = lengths[words]
        rule_ids = self._find(symbols, np.roll(symbols, -1))
        rule_ids[np.cumsum(lengths) - 1] = -1
        while len(words):
            offsets = lengths_to_offsets(lengths)
            best = np.minimum.reduceat(
                self.rank[rule_ids] << 32 | np.arange(len(rule_ids)), offsets[:-1]
            )
            has_merge = best >> 32 != _NO_MERGE_RANK
            is_active = np.repeat(has_merge, lengths)
            finished = words[~has_merge]
            final_lengths[finished] = lengths[~has_merge]
            result[concat_ranges(starts[finished], final_lengths[finished])] = symbols[
                ~is_active
            ]

            positions = best[has_merge] & _POSITION_MASK
            symbols[positions] = self.merged[rule_ids[positions]]
            is_active[positions + 1] = False
            rule_ids[positions] = -1
            interior = positions[positions + 2 < offsets[1:][has_merge]]
            rule_ids[interior] = self._find(symbols[interior], symbols[interior + 2])
            interior = positions[positions > offsets[:-1][has_merge]]
            rule_ids[interior - 1] = self._find(
                symbols[interior - 1], symbols[interior]
            )
            symbols = symbols[is_active]
            rule_ids = rule_ids[is_active]
            words = words[has_merge]
            lengths = lengths[has_merge] - 1
        return result[concat_ranges(starts, final_lengths)], final_lengths

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer(left << 32 | right)

    def _merge_long(self, symbols: list[int | None]) -> list[int]:
        end = len(symbols)
        next_pos = list(range(1, end + 1))
        prev_pos = list(range(-1, end))
        heap = []

        def push_candidate(left: int) -> None:
            if left >= 0 and next_pos[left] < end:
                pair = symbols[left], symbols[next_pos[left]]
                if (key := pair[0] << 32 | pair[1]) in self.pairs:
                    rule_id = self.pairs.get_loc(key)
                    heapq.heappush(
                        heap,
                        (int(self.rank[rule_id]), left, next_pos[left], pair, rule_id),
                    )

        for left in range(end):
            push_candidate(left)
        while heap:
            _, left, right, pair, rule_id = heapq.heappop(heap)
            if pair == (symbols[left], symbols[right]):
                symbols[left], symbols[right] = int(self.merged[rule_id]), None
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return [symbol for symbol in symbols if symbol is not None]
