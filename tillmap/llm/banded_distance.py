"""Vectorized check of whether pairs of texts are within an edit distance threshold."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillmap.llm.texts import CodePointBuffer

MAX_SUPPORTED_EDITS = 30

_STRIDE = 16
_MARGIN = 2 * (_STRIDE + MAX_SUPPORTED_EDITS)


class EditDistanceMatcher:
    """Tests pairs of texts for a Levenshtein distance, in code points, of at most `max_edits`.

    `max_edits` may also be an array of per-text limits, in which case each pair uses the lower one.
    Only a band of 2 * `max_edits` + 1 diagonals of the distance matrix is computed. Each column of
    the band is a bit vector in one machine word, shifted along the diagonal (Hyyro, Nordic J.
    Computing 2003).
    """

    def __init__(self, texts: CodePointBuffer, max_edits: int | np.ndarray):
        self._points = np.pad(texts.points.astype(np.int32), _MARGIN)
        self._starts = texts.starts + _MARGIN
        self._lengths = texts.lengths
        self._limits = np.broadcast_to(max_edits, texts.lengths.shape)
        self._max_edits = int(np.max(max_edits, initial=0))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        limit = np.minimum(self._limits[a], self._limits[b])
        within_limit = np.abs(self._lengths[a] - self._lengths[b]) <= limit
        a = a[within_limit]
        b = b[within_limit]
        limit = limit[within_limit]
        longer, shorter = np.where(self._lengths[a] >= self._lengths[b], [a, b], [b, a])
        starts = self._starts[[longer, shorter]]
        lengths = self._lengths[[longer, shorter]]

        # Skip the common prefix and suffix, which do not affect the edit distance.
        prefix_len = _common_prefix_length(self._points, starts, lengths[1])
        reversed_starts = len(self._points) - starts - lengths
        suffix_len = _common_prefix_length(
            self._points[::-1], reversed_starts, lengths[1] - prefix_len
        )
        distance = self._distance(
            starts + prefix_len,
            lengths[1] - prefix_len - suffix_len,
            lengths[0] - lengths[1],
        )
        within_limit[within_limit] = distance <= limit
        return within_limit

    def _distance(
        self, starts: np.ndarray, num_columns: np.ndarray, length_diff: np.ndarray
    ) -> np.ndarray:
        """Return each pair's edit distance, or an arbitrary value above the limit if it is exceeded.

        The first text is longer by `length_diff`. In the usual bit-vector notation, `vp`/`vn` and
        `hp`/`hn` mark positive/negative vertical and horizontal deltas, and `d0` marks zero
        diagonal deltas.
        """
        radius = self._max_edits
        band_mask = (1 << 2 * radius + 1) - 1
        distance = length_diff.copy()
        active = np.flatnonzero(num_columns)
        offset = 0
        vp = np.full(len(active), band_mask >> radius << radius)
        vn = np.zeros(len(active), np.int64)
        while len(active):
            match_masks = self._equal_bits(starts[:, active] + offset)
            for column in range(offset, min(radius, offset + _STRIDE)):
                match_masks[column - offset] &= -1 << (radius - column)
            d0_masks = np.empty_like(match_masks)
            for column, eq in enumerate(match_masks):
                d0_masks[column] = d0 = ((((eq & vp) + vp) ^ vp) | eq | vn) & band_mask
                hp, hn = vn | ~(d0 | vp), d0 & vp
                vp = (hn | ~(d0 >> 1 | hp)) & band_mask
                vn = d0 >> 1 & hp

            # Track the distance on the diagonal ending in the last cell, where it never decreases.
            in_bounds = offset + np.arange(_STRIDE)[:, None] < num_columns[active]
            distance[active] += (
                ~d0_masks >> (radius + length_diff[active]) & in_bounds
            ).sum(axis=0)
            offset += _STRIDE
            still_active = (distance[active] <= radius) & (num_columns[active] > offset)
            active = active[still_active]
            vp = vp[still_active]
            vn = vn[still_active]
        return distance

    def _equal_bits(self, starts: np.ndarray) -> np.ndarray:
        """Return a bitmask of matching band rows for each pair and the next `_STRIDE` columns."""
        band_width = 2 * self._max_edits + 1
        row_chars = sliding_window_view(self._points, _STRIDE + band_width)[
            starts[0] - self._max_edits
        ]
        column_chars = sliding_window_view(self._points, _STRIDE)[starts[1]]
        match_masks = sum(
            (row_chars[:, row : row + _STRIDE] == column_chars) << row
            for row in range(band_width)
        )
        return np.ascontiguousarray(match_masks.T)


def _common_prefix_length(
    code_points: np.ndarray, starts: np.ndarray, limit: np.ndarray
) -> np.ndarray:
    """Return the common prefix length, up to `limit`, of the texts at the two rows of `starts`."""
    windows = sliding_window_view(code_points, _MARGIN)
    prefix_len = np.zeros_like(limit)
    active = np.flatnonzero(limit)
    while len(active):
        offsets = starts[:, active] + prefix_len[active]
        mismatches = windows[offsets[0]] != windows[offsets[1]]
        has_mismatch = mismatches.any(axis=1)
        prefix_len[active] += np.where(has_mismatch, mismatches.argmax(axis=1), _MARGIN)
        active = active[~has_mismatch & (prefix_len[active] < limit[active])]
    return np.minimum(prefix_len, limit)
