"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

import numpy as np
import pandas as pd
import pyarrow as pa

# 2**64 divided by the golden ratio, and the multipliers of the SplitMix64 finaliser.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the runs of true values in `mask`."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize `values`, returning dense codes and the index of one occurrence of each code."""
    codes, uniques = pd.factorize(values)
    unique_indices = np.empty(len(uniques), np.int64)
    unique_indices[codes] = np.arange(len(values))
    return codes, unique_indices


def distinct_pairs(
    parent_ids: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the pairs formed by two arrays of 31-bit integers."""
    pairs = np.sort(parent_ids << 32 | codes)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


class SpanHashes:
    """Computes a signed 64-bit rolling hash of any span of a 64-bit array in constant time."""

    def __init__(self, values: np.ndarray):
        self._powers = np.cumprod(
            np.broadcast_to(np.uint64(GOLDEN_GAMMA), len(values) + 1)
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(values.view(np.uint64), self._powers[:-1], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)
        self._unshift = pow(GOLDEN_GAMMA, -len(values), 1 << 64)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        aligned = (self._sums[ends] - self._sums[starts]) * self._powers[-1 - starts]
        return mix64(aligned * self._unshift).view(np.int64)


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of `a` and `b`. `roots` maps each element to its set's minimum."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def lists_to_matrix(lists: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(len(lists), -1)
