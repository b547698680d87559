"""Topology-preserving Douglas-Peucker simplification, vectorized over Arrow batches.

A shortcut segment is rejected if another point lies on it or between it and the section it would
replace. This ensures that lines that did not cross before cannot cross afterwards (Saalfeld, 1999),
regardless of how the other lines are simplified. Points are represented as complex numbers.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_VERTICES_PER_BATCH = 50_000


def simplify_polygons(shapes: pa.Array, tolerance: float) -> pa.Array:
    """Simplify the rings of each shape, leaving unclosed or degenerate rings unchanged."""
    polygons = shapes.flatten()
    vertex_counts = np.diff(
        _offsets(polygons.flatten())[_offsets(polygons)[_offsets(shapes)]]
    )
    return pa.concat_arrays(
        [
            _simplify_rings(shapes[rows], tolerance)
            for rows in _batch_slices(vertex_counts)
        ]
    )


def simplify_lines(
    xs: pa.Array, ys: pa.Array, obstacles: pa.Array, tolerance: float
) -> pa.Array:
    """Return a mask of the vertices to keep for each line, given its (x, y) obstacle points."""

    def simplify_batch(rows: slice) -> pa.Array:
        vertices = xs[rows].flatten().to_numpy() + 1j * ys[rows].flatten().to_numpy()
        obstacle_x, obstacle_y = (
            axis.to_numpy() for axis in obstacles[rows].flatten().flatten()
        )
        offsets = _offsets(xs[rows])
        line_ids = np.r_[
            _parent_indices(offsets), _parent_indices(_offsets(obstacles[rows]))
        ]
        points = np.r_[vertices, obstacle_x + 1j * obstacle_y]
        keep = _compute_keep_mask(
            points, line_ids, offsets[:-1], offsets[1:] - 1, tolerance
        )
        return pa.ListArray.from_arrays(offsets, keep[: len(vertices)])

    return pa.concat_arrays(map(simplify_batch, _batch_slices(np.diff(_offsets(xs)))))


def _batch_slices(vertex_counts: np.ndarray) -> list[slice]:
    """Split rows into batches by vertex count to limit memory usage on dense geometry."""
    batch_ids = np.cumsum(vertex_counts) // _MAX_VERTICES_PER_BATCH
    starts = np.flatnonzero(np.r_[True, batch_ids[1:] != batch_ids[:-1]])
    return list(map(slice, starts, np.r_[starts[1:], len(vertex_counts)]))


def _simplify_rings(shapes: pa.Array, tolerance: float) -> pa.Array:
    polygons = shapes.flatten()
    rings = polygons.flatten()
    positions = rings.flatten()
    if not len(positions):
        return shapes
    x, y = (pc.list_element(positions, axis).to_numpy() for axis in (0, 1))
    points, ring_offsets = x + 1j * y, _offsets(rings)
    ring_ids = _parent_indices(ring_offsets)
    shape_ids = _parent_indices(ring_offsets[_offsets(polygons)[_offsets(shapes)]])

    vertex_ids = np.flatnonzero(
        np.r_[True, (points[1:] != points[:-1]) | (ring_ids[1:] != ring_ids[:-1])]
    )
    vertex_offsets = np.searchsorted(vertex_ids, ring_offsets)
    first = vertex_offsets[:-1]
    last = vertex_offsets[1:] - 1
    is_valid = last - first >= 3
    is_valid[is_valid] = (
        points[vertex_ids[first[is_valid]]] == points[vertex_ids[last[is_valid]]]
    )
    keep = ~is_valid[ring_ids]
    keep[vertex_ids] |= _compute_keep_mask(
        points[vertex_ids],
        shape_ids[vertex_ids],
        first[is_valid],
        last[is_valid],
        tolerance,
    )

    simplified_offsets = np.r_[0, np.cumsum(keep)][ring_offsets].astype(np.int32)
    rings = pa.ListArray.from_arrays(simplified_offsets, positions.filter(keep))
    polygons = pa.ListArray.from_arrays(_offsets(polygons), rings)
    return pa.ListArray.from_arrays(_offsets(shapes), polygons, mask=shapes.is_null())


def _offsets(lists: pa.Array) -> np.ndarray:
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.r_[0, np.cumsum(lengths)].astype(np.int32)


def _parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all indices in the [start, stop) ranges and the range each one belongs to."""
    sizes = stops - starts
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        np.arange(len(range_ids)) + (starts - np.cumsum(sizes) + sizes)[range_ids],
        range_ids,
    )


def _compute_keep_mask(
    points: np.ndarray,
    group_ids: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Return a mask of the points to keep in the lines `points[first[k]] ... points[last[k]]`.

    Every point in a line's group is an obstacle, whether or not it belongs to a line. Contact
    points within a group are always kept, and a closed line keeps at least three vertices.
    """
    spatial_index = _GroupedPointIndex(points, group_ids)
    segment_starts, _ = _expand_ranges(first, last)
    is_contact = _find_contact_points(points, spatial_index, segment_starts)
    keep = is_contact.copy()
    keep[first] = keep[last] = True
    is_closed = (points[first] == points[last]) & (last - first > 1)
    second_anchor, _ = _find_farthest_point(
        points, first[is_closed], last[is_closed], first[is_closed]
    )
    third_anchor, _ = _find_farthest_point(
        points, first[is_closed], last[is_closed], second_anchor
    )
    keep[second_anchor] = keep[third_anchor] = True

    anchors = np.flatnonzero(keep)
    first = segment_starts[keep[segment_starts]]
    last = anchors[np.searchsorted(anchors, first, "right")]
    # Two sections between the same pair of contact points must not collapse to the same segment.
    force_split = is_contact[first] & is_contact[last]
    while (can_split := last - first > 1).any():
        first, last = first[can_split], last[can_split]
        pivot, deviation = _find_farthest_point(points, first, last, last)
        split = force_split[can_split] | (deviation > tolerance)
        split[~split] = _is_obstructed(
            points, spatial_index, first[~split], last[~split], deviation[~split]
        )
        keep[pivot[split]] = True
        first = np.r_[first[split], pivot[split]]
        last = np.r_[pivot[split], last[split]]
        force_split = np.zeros(len(first), bool)
    return keep


class _GroupedPointIndex:
    """Spatial index that bins each group's points into y-sorted columns one mean x step wide."""

    def __init__(self, points: np.ndarray, group_ids: np.ndarray):
        self.points, self.group = points, group_ids
        group_order = np.argsort(group_ids, kind="stable")
        x = points.real[group_order]
        self.sizes = np.bincount(group_ids)
        self.first_column = np.cumsum(self.sizes) - self.sizes
        x_steps = np.abs(np.diff(x)) * (np.diff(group_ids[group_order]) == 0)
        self.travel = (
            np.bincount(group_ids[group_order][1:], x_steps, len(self.sizes)) + 1e-12
        )
        self.west = np.full(len(self.sizes), np.inf)
        np.minimum.at(self.west, group_ids, points.real)
        keys = self._column(group_ids, points.real) + 1j * points.imag
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def around(self, first: np.ndarray, last: np.ndarray, margin: np.ndarray | float):
        """Find the points in the bounding box of each first/last pair, padded by `margin`.

        Returns point indices and their box indices, excluding points in the range first..last.
        """
        a = self.points[first]
        b = self.points[last]
        group_ids = self.group[first]
        xmin = np.minimum(a.real, b.real) - margin
        xmax = np.maximum(a.real, b.real) + margin
        ymin = np.minimum(a.imag, b.imag) - margin
        ymax = np.maximum(a.imag, b.imag) + margin
        columns, column_box_ids = _expand_ranges(
            self._column(group_ids, xmin), self._column(group_ids, xmax) + 1
        )
        ranks, range_ids = _expand_ranges(
            np.searchsorted(self.keys, columns + 1j * ymin[column_box_ids]),
            np.searchsorted(self.keys, columns + 1j * ymax[column_box_ids], "right"),
        )
        point_ids = self.order[ranks]
        box_ids = column_box_ids[range_ids]
        x = self.points.real[point_ids]
        outside_section = (point_ids < first[box_ids]) | (point_ids > last[box_ids])
        is_match = outside_section & (xmin[box_ids] <= x) & (x <= xmax[box_ids])
        return point_ids[is_match], box_ids[is_match]

    def _column(self, group_ids: np.ndarray, x: np.ndarray) -> np.ndarray:
        fraction = ((x - self.west[group_ids]) / self.travel[group_ids]).clip(0, 1)
        return self.first_column[group_ids] + (
            fraction * (self.sizes[group_ids] - 1)
        ).astype(int)


def _cross_product(a: np.ndarray, b: np.ndarray, point: np.ndarray) -> np.ndarray:
    direction, to_point = b - a, point - a
    return direction.real * to_point.imag - direction.imag * to_point.real


def _distance(a: np.ndarray, b: np.ndarray, point: np.ndarray) -> np.ndarray:
    direction = b - a
    fraction = ((point - a) / np.where(direction == 0, 1, direction)).real.clip(0, 1)
    return np.abs(point - a - fraction * direction)


def _find_farthest_point(
    points: np.ndarray, first: np.ndarray, last: np.ndarray, end: np.ndarray
):
    """Return the index and distance of the point in (first, last) farthest from segment first-end."""
    point_ids, section_ids = _expand_ranges(first + 1, last)
    distances = _distance(
        points[first][section_ids], points[end][section_ids], points[point_ids]
    )
    distances[point_ids == end[section_ids]] = -1
    deviation = np.full(len(first), -1.0)
    np.maximum.at(deviation, section_ids, distances)
    max_indices = np.flatnonzero(distances == deviation[section_ids])
    return (
        point_ids[
            max_indices[
                np.searchsorted(section_ids[max_indices], np.arange(len(first)))
            ]
        ],
        deviation,
    )


def _find_contact_points(
    points: np.ndarray, spatial_index: _GroupedPointIndex, segment_starts: np.ndarray
) -> np.ndarray:
    """Flag each point on another segment, and that segment's endpoints if it lies between them."""
    point_ids, segment_ids = spatial_index.around(
        segment_starts, segment_starts + 1, 0.0
    )
    start = segment_starts[segment_ids]
    on_segment = (
        _cross_product(points[start], points[start + 1], points[point_ids]) == 0
    )
    point_ids = point_ids[on_segment]
    start = start[on_segment]
    is_contact = np.zeros(len(points), bool)
    is_contact[point_ids] = True
    is_contact[start[points[point_ids] != points[start + 1]]] = True
    is_contact[start[points[point_ids] != points[start]] + 1] = True
    return is_contact


def _is_obstructed(
    points: np.ndarray,
    spatial_index: _GroupedPointIndex,
    first: np.ndarray,
    last: np.ndarray,
    deviation: np.ndarray,
) -> np.ndarray:
    """Check whether each shortcut first-last would touch a point or change which side it is on."""
    epsilon = 1e-12
    point_ids, section_ids = spatial_index.around(first, last, deviation + epsilon)
    candidates, a, b = (
        points[point_ids],
        points[first][section_ids],
        points[last][section_ids],
    )
    distances = _distance(a, b, candidates)
    is_near = (
        (distances <= deviation[section_ids] + epsilon)
        & (candidates != a)
        & (candidates != b)
    )
    candidates, section_ids, distances = (
        candidates[is_near],
        section_ids[is_near],
        distances[is_near],
    )

    enclosed_masks = [
        _is_enclosed(
            candidates[batch],
            points,
            first[section_ids[batch]],
            last[section_ids[batch]],
        )
        for batch in _batch_slices((last - first)[section_ids])
    ]
    return (
        np.bincount(
            section_ids[np.concatenate(enclosed_masks) | (distances <= epsilon)],
            minlength=len(first),
        )
        > 0
    )


def _is_enclosed(
    candidates: np.ndarray, points: np.ndarray, first: np.ndarray, last: np.ndarray
):
    """Check whether each candidate point lies between its section first..last and the shortcut."""
    vertex_ids, candidate_ids = _expand_ranges(first, last + 1)
    next_vertex_ids = np.where(
        vertex_ids == last[candidate_ids], first[candidate_ids], vertex_ids + 1
    )
    a = points[vertex_ids]
    b = points[next_vertex_ids]
    y = candidates.imag[candidate_ids]
    crosses_ray = ((a.imag <= y) != (b.imag <= y)) & (
        _cross_product(a, b, candidates[candidate_ids]) * (b - a).imag > 0
    )
    return np.bincount(candidate_ids[crosses_ray], minlength=len(candidates)) % 2 == 1
