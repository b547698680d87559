"""SetSketch: 16-bit registers, mergeable like HyperLogLog and locality-sensitive like MinHash.

Each element generates an exponentially distributed value per register. A register stores the
minimum, quantized on a geometric scale (Ertl, VLDB 2021).
"""

import numpy as np

from tillmap.llm.arrays import GOLDEN_GAMMA, mix64, parent_indices

BASE = 1.001
RATE = 20.0
MAX_REGISTER_VALUE = np.iinfo(np.uint16).max


def sketch(elements: np.ndarray, sizes: np.ndarray, n_registers: int) -> np.ndarray:
    """Compute one row of registers per set from the sets' concatenated 64-bit `elements`.

    Each element's values are drawn in ascending order and assigned to random registers. Sampling
    stops once they cannot lower any of the set's minima, which for a large set is after one draw.
    """
    minima = np.full((len(sizes), n_registers), np.inf)
    set_idx = parent_indices(sizes)
    seeds = elements.view(np.uint64)
    last_values = np.zeros(len(elements))
    n_draws = 0
    while len(seeds):
        steps = np.arange(n_draws, n_draws + n_draws // 2 + 1, dtype=np.uint64)
        bits = mix64(seeds + (steps * GOLDEN_GAMMA)[:, None])
        gaps = -np.log(((bits >> 24).view(np.int64) + 0.5) / (1 << 40)) / (
            RATE * n_registers
        )
        values = last_values + np.cumsum(gaps, axis=0)
        register = (bits & 0xFFFFFF).view(np.int64) * n_registers >> 24
        np.minimum.at(
            minima.ravel(), (set_idx * n_registers + register).ravel(), values.ravel()
        )
        active = np.flatnonzero(values[-1] < minima.max(axis=1)[set_idx])
        set_idx = set_idx[active]
        seeds = seeds[active]
        last_values = values[-1][active]
        n_draws += len(steps)
    return np.clip(
        np.floor(1 - np.log(minima) / np.log(BASE)), 0, MAX_REGISTER_VALUE
    ).astype(np.uint16)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge two arrays of sketches into sketches of the pairwise set unions."""
    return np.maximum(a, b)


def estimate_jaccard(
    a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity of each pair of non-empty sets.

    The estimate combines the counts of greater, smaller and equal registers with the set sizes, so
    it is more accurate than the fraction of equal registers. The likelihood is concave, so its
    maximum is found by bisection on the derivative, to a precision of about 0.001.
    """
    n_unequal = np.array(
        [np.count_nonzero(a > b, axis=1), np.count_nonzero(a < b, axis=1)]
    )
    n_equal = a.shape[1] - n_unequal.sum(axis=0)
    size_ratio = np.array([size_a, size_b]) / (size_a + size_b)
    other_ratio = size_ratio[::-1]
    scale = 1 - 1 / BASE

    step = size_ratio.min(axis=0) / size_ratio.max(axis=0) / 2
    similarity = step.copy()
    for _ in range(9):
        log_arg = 1 - scale * (size_ratio - other_ratio * similarity)
        p_unequal = -np.log(log_arg) / np.log(BASE)
        weight = other_ratio / log_arg
        slope = (
            weight * (n_equal / (1 - p_unequal.sum(axis=0)) - n_unequal / p_unequal)
        ).sum(axis=0)
        step /= 2
        similarity += np.copysign(step, slope)
    return similarity
