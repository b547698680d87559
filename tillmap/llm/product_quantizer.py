"""An inverted index with product-quantised residuals, for unit vectors.

Each inverted list combines one centroid per half of a vector (Babenko and Lempitsky, CVPR 2012), so
a few thousand centroids give millions of lists. A vector's residual from its list's centre is
stored as one byte per subspace (Jegou, Douze and Schmid, TPAMI 2011).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SUBSPACES = 8
_CODES = 256
_MAX_CENTROIDS = 2048
_ITERATIONS = 8
_ROWS_PER_BATCH = 2048
_UNREACHABLE_COORDINATE = 4.0
_INT8_MAX = 127
# Allows for rounding error in single-precision distances.
_ROUNDING_TOLERANCE = 2e-3


@dataclass(frozen=True)
class ProductQuantizer:
    """Coarse `centroids` per half and `codebooks` per subspace, indexed by (part, code, dimension)."""

    centroids: np.ndarray
    codebooks: np.ndarray

    @staticmethod
    def padded(dimensions: int) -> int:
        """Return the number of dimensions that vectors must be zero-padded to."""
        return math.ceil(dimensions / _SUBSPACES) * _SUBSPACES

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_lists: float, radius: float
    ) -> "ProductQuantizer":
        """Fit about `n_lists` inverted lists, pruning those narrower than the search `radius`.

        Without pruning, a dense cluster would be split across more lists than its members probe.
        """
        n_centroids = min(math.ceil(math.sqrt(n_lists)), _MAX_CENTROIDS)
        halves = _split_subvectors(sample, 2)
        centroids = np.stack(
            [
                _suppress_close_centroids(_k_means(half, n_centroids), radius)
                for half in halves
            ]
        )
        centres = np.hstack(
            [
                coarse[_find_nearest_centroids(half, coarse)]
                for half, coarse in zip(halves, centroids)
            ]
        )
        residuals = _split_subvectors(sample - centres, _SUBSPACES)
        return cls(
            centroids,
            np.stack([_k_means(subvectors, _CODES) for subvectors in residuals]),
        )

    @property
    def dimensions(self) -> int:
        return 2 * self.centroids.shape[2]

    def nearest_lists(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """Return the `probes` nearest lists for each vector, starting with its assigned list."""
        distances = np.stack(
            list(map(_squared_distances, _split_subvectors(vectors, 2), self.centroids))
        )
        nearest = np.argsort(distances, axis=2, kind="stable")[:, :, :probes]
        distances = np.take_along_axis(distances, nearest, axis=2)
        list_distances = (distances[0, :, :, None] + distances[1, :, None, :]).reshape(
            len(vectors), -1
        )
        list_ids = (
            nearest[0, :, :, None] * self.centroids.shape[1] + nearest[1, :, None, :]
        )
        top_k = np.argsort(list_distances, axis=1, kind="stable")[:, :probes]
        return np.take_along_axis(list_ids.reshape(list_distances.shape), top_k, axis=1)

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's codes within its list, and its reconstruction error."""
        residuals = self._residuals(vectors, list_ids)
        codes = np.stack(list(map(_find_nearest_centroids, residuals, self.codebooks)))
        errors = residuals - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return codes.T.astype(np.uint8), np.sqrt((errors**2).sum(axis=(0, 2)))

    def may_be_within(
        self,
        radius: float | np.ndarray,
        queries: np.ndarray,
        list_id: int,
        codes: np.ndarray,
        error: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the (encoded list member, query) pairs that may be within `radius`.

        The distance from a query to a code is a sum of table lookups. By the triangle inequality
        it is off by at most the member's reconstruction `error`, so there are no false negatives.
        `radius` may be a scalar or one value per query.
        """
        tables = map(
            _squared_distances, self.codebooks, self._residuals(queries, list_id)
        )
        distances = sum(table[code] for table, code in zip(tables, codes.T))
        return distances <= (radius + error[:, None] + _ROUNDING_TOLERANCE) ** 2

    def _residuals(self, vectors: np.ndarray, list_ids: np.ndarray | int) -> np.ndarray:
        left, right = np.divmod(list_ids, self.centroids.shape[1])
        centres = np.concatenate(
            [self.centroids[0, left], self.centroids[1, right]], axis=-1
        )
        return _split_subvectors(vectors - centres, _SUBSPACES)


def quantize_int8(vectors: np.ndarray) -> pa.BinaryArray:
    """Quantise each vector's direction to one signed byte per dimension."""
    scaled = vectors * (_INT8_MAX / np.abs(vectors).max(axis=1, keepdims=True))
    return pa.array(
        [row.tobytes() for row in np.rint(scaled).astype(np.int8)], pa.binary()
    )


def dequantize_int8(
    quantized: pa.BinaryArray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode `quantize_int8` output into unit vectors, each with a bound on its quantisation error.

    Rounding changes a coordinate by at most 0.5, and the directions of two vectors differ by at
    most their distance divided by their mean norm (Dunkl and Williams, 1964).
    """
    vectors = np.frombuffer(b"".join(quantized.to_pylist()), np.int8).reshape(
        len(quantized), -1
    )
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / norms[:, None], math.sqrt(vectors.shape[1]) / (norms + _INT8_MAX)


def _split_subvectors(vectors: np.ndarray, n_parts: int) -> np.ndarray:
    return np.stack(np.split(vectors.astype(np.float32), n_parts, axis=1))


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    distances = (-2 * a) @ b.T
    distances += (a**2).sum(axis=1)[:, None]
    distances += (b**2).sum(axis=1)
    return distances


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, len(points) // _ROWS_PER_BATCH + 1)
    return np.concatenate(
        [_squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _suppress_close_centroids(centroids: np.ndarray, min_distance: float) -> np.ndarray:
    """Replace centroids within `min_distance` of an earlier retained one with a distant sentinel."""
    is_close = _squared_distances(centroids, centroids) < min_distance**2
    keep_mask = []
    for i in range(len(centroids)):
        keep_mask.append(not (is_close[i, :i] & np.array(keep_mask, bool)).any())
    return np.where(np.array(keep_mask)[:, None], centroids, _UNREACHABLE_COORDINATE)


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    """Fit up to `k` centroids to pre-shuffled points; 32 points per centroid are sufficient."""
    points, centroids = points[: 32 * max(k, _CODES)], points[:k].copy()
    for _ in range(_ITERATIONS):
        nearest = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(nearest, column, len(centroids)) for column in points.T],
            axis=1,
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
