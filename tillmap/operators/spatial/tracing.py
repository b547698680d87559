"""Build polygons from directed edges that have the interior on their left, in two steps.

`merge_edges_into_paths` merges edges into paths wherever the next edge is unambiguous. It is
vectorized and can process any strip of the map independently. `trace_polygons` then only has to
resolve the junctions where an outline's paths meet.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

_SNAP_TOLERANCE = 1e-12


def merge_edges_into_paths(
    outline_ids: np.ndarray, edges: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge edges at vertices with exactly one incoming and one outgoing edge in the same outline.

    `edges` has rows of x1, y1, x2, y2, and must include every outgoing edge of each start vertex.
    Returns each path's first edge index and vertex count, and all paths' vertices concatenated.
    """
    endpoints = np.column_stack(
        [outline_ids.repeat(2), _snap_coordinates(edges).reshape(-1, 2)]
    )
    start, end = np.unique(endpoints, axis=0, return_inverse=True)[1].reshape(-1, 2).T
    out_degree, in_degree = (
        np.bincount(ids, minlength=2 * len(edges)) for ids in (start, end)
    )
    edge_ids = np.arange(len(edges))
    incoming = np.zeros(2 * len(edges), np.int64)
    incoming[end] = edge_ids
    predecessor = np.where(
        (out_degree[start] == 1) & (in_degree[start] == 1), incoming[start], edge_ids
    )

    # Pointer jumping runs twice: to break each cycle at its lowest edge index, then to rank edges.
    passes = range(len(edges).bit_length())
    min_edge, ancestor = edge_ids, predecessor
    for _ in passes:
        min_edge = np.minimum(min_edge, min_edge[ancestor])
        ancestor = ancestor[ancestor]
    head = np.where(
        (predecessor[ancestor] != ancestor) & (min_edge == edge_ids),
        edge_ids,
        predecessor,
    )
    rank = (head != edge_ids).astype(np.int64)
    for _ in passes:
        rank, head = rank + rank[head], head[head]

    order = np.lexsort((rank, head))
    first_edges, offsets, n_edges = np.unique(
        head[order], return_index=True, return_counts=True
    )
    return (
        first_edges,
        n_edges + 1,
        np.insert(edges[order, 2:], offsets, edges[first_edges, :2], axis=0),
    )


def trace_polygons(
    vertices: np.ndarray, path_sizes: np.ndarray
) -> list[list[np.ndarray]]:
    """Build one outline's polygons from its paths' concatenated vertices and vertex counts.

    Anticlockwise rings are shells; any other ring is a hole in the smallest enclosing shell.
    """
    rings = sorted(
        _trace_rings(_deduplicate_paths(_snap_coordinates(vertices), path_sizes)),
        key=_signed_area,
    )
    shells = [ring for ring in rings if _signed_area(ring) > 0]
    holes = rings[: len(rings) - len(shells)]
    hole_points = np.array([hole[:2].mean(axis=0) for hole in holes]).reshape(-1, 2)
    x_order = np.argsort(hole_points[:, 0])
    xs = hole_points[x_order, 0]
    parent_shell = np.full(len(holes), -1)

    # Assign each hole to the largest shell whose bounding box contains it, unless a smaller shell
    # encloses it.
    for shell_idx, shell in reversed(list(enumerate(shells))):
        low, high = shell.min(axis=0), shell.max(axis=0)
        in_box = x_order[
            np.searchsorted(xs, low[0]) : np.searchsorted(xs, high[0], "right")
        ]
        in_box = in_box[
            (low[1] <= hole_points[in_box, 1]) & (hole_points[in_box, 1] <= high[1])
        ]
        parent_shell[
            [
                i
                for i in in_box
                if parent_shell[i] < 0 or _contains_point(shell, hole_points[i])
            ]
        ] = shell_idx
    polygons = [[shell] for shell in shells]
    for hole, shell_idx in zip(holes, parent_shell):
        polygons[shell_idx].append(hole)
    return polygons[::-1]


def _snap_coordinates(coordinates: np.ndarray) -> np.ndarray:
    """Snap together values that differ only by rounding error, e.g. where three borders cross."""
    values, inverse = np.unique(coordinates, return_inverse=True)
    is_new = np.r_[True, np.diff(values) > _SNAP_TOLERANCE]
    return values[is_new][np.cumsum(is_new) - 1][inverse]


def _deduplicate_paths(
    vertices: np.ndarray, path_sizes: np.ndarray
) -> list[np.ndarray]:
    """Return the paths without the zero-length edges and duplicates introduced by snapping."""
    paths = np.split(vertices, np.cumsum(path_sizes)[:-1])
    paths = (path[np.r_[True, (path[1:] != path[:-1]).any(axis=1)]] for path in paths)
    return list({path.tobytes(): path for path in paths if len(path) > 1}.values())


def _trace_rings(paths: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Trace the paths into simple closed rings, turning left where the outline touches itself."""
    outgoing = defaultdict(list)
    for path in paths:
        outgoing[tuple(path[0])].append(path)
    for start in sorted(outgoing):
        # Map each vertex of the current traversal to its incoming path.
        visited, back_bearing, current = {start: None}, 0.0, start
        while candidates := outgoing[current]:
            angles = [
                (back_bearing - _bearing(path[0], path[1])) % math.tau
                for path in candidates
            ]
            path = candidates.pop(angles.index(min(angles)))
            back_bearing, current = _bearing(path[-1], path[-2]), tuple(path[-1])
            if current in visited:
                ring = [path]
                while next(reversed(visited)) != current:
                    ring.append(visited.popitem()[1][:-1])
                yield np.concatenate(ring[::-1])
            else:
                visited[current] = path
        if current != start:
            raise ValueError(f"an outline breaks off at {current}")


def _bearing(origin: np.ndarray, target: np.ndarray) -> float:
    return math.atan2(target[1] - origin[1], target[0] - origin[0])


def _signed_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return (x[:-1] * y[1:] - x[1:] * y[:-1]).sum() / 2


def _contains_point(ring: np.ndarray, point: np.ndarray) -> bool:
    x, y = (ring - point).T
    crossings = ((y[:-1] <= 0) != (y[1:] <= 0)) & (
        (x[:-1] * y[1:] > x[1:] * y[:-1]) == (y[1:] > 0)
    )
    return crossings.sum() % 2 == 1
