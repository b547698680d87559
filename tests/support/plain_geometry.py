"""Brute-force reference implementations of geometry operations, with exact orientation tests."""

import itertools
import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np

from tests.support.shapes import from_text


def get_rings(shape: list) -> list:
    return [ring for part in shape for ring in part]


def get_positions(shape: list) -> list:
    return [position for ring in get_rings(shape) for position in ring]


def get_edges(ring: list) -> list:
    return [(p, q) for p, q in zip(ring, ring[1:] + ring[:1]) if p != q]


def get_segments(shape: list) -> list:
    return [
        edge for ring in get_rings(shape) for edge in get_edges(ring) or zip(ring, ring)
    ]


def compute_bounds(shape: list) -> tuple:
    xs, ys = zip(*get_positions(shape))
    return min(xs), min(ys), max(xs), max(ys)


def compute_perimeter(shape: list) -> float:
    return sum(math.dist(*segment) for segment in get_segments(shape))


def find_candidate_pairs(left: dict, right: dict) -> list[tuple]:
    """Return the key pairs of shapes whose bounding boxes intersect."""
    bounds = (
        [compute_bounds(shape) for shape in side.values()] for side in (left, right)
    )
    left_keys, right_keys = list(left), list(right)
    return [
        (left_keys[i], right_keys[j]) for i, j in _find_intersecting_bounds(*bounds)
    ]


def intersects(a: list, b: list) -> bool:
    if any(_find_intersecting_segments(get_segments(a), get_segments(b))):
        return True
    return any(
        _is_inside(ring[0], outer)
        for inner, outer in ((a, b), (b, a))
        for ring in get_rings(inner)
    )


def compute_shared_length(a: list, b: list) -> float:
    """Return the shared boundary length, splitting at every endpoint to avoid double counting."""
    left, right = get_segments(a), get_segments(b)
    shared_segments = {
        _collinear_overlap(left[i], right[j])
        for i, j in _find_intersecting_segments(left, right)
    } - {None}
    endpoints = sorted({point for segment in shared_segments for point in segment})
    subsegments = set()
    for start, end in shared_segments:
        split_points = [
            point
            for point in endpoints
            if start <= point <= end and _orientation(start, end, point) == 0
        ]
        subsegments.update(itertools.pairwise(split_points))
    return sum((math.dist(*segment) for segment in subsegments), 0.0)


def compute_area_where(shapes: list, wanted: Callable[[set[int]], bool]) -> float:
    """Return the total area of regions whose set of covering shape indices satisfies `wanted`.

    Decomposes the plane into vertical slabs within which no segments end or cross.
    """
    ring_ids, segments = [], []
    for shape_idx, shape in enumerate(shapes):
        for part_idx, rings in enumerate(shape):
            for ring_idx, ring in enumerate(rings):
                segments += get_edges(ring)
                ring_ids += [(shape_idx, part_idx, ring_idx)] * len(get_edges(ring))
    slab_bounds = {x for segment in segments for x, _ in segment}
    for i, j in _find_intersecting_segments(segments, segments):
        (p, q), line = segments[i], segments[j]
        if _orientation(*line, p) * _orientation(*line, q) < 0 and _cross(
            *line, p
        ) != _cross(*line, q):
            fraction = _cross(*line, p) / (_cross(*line, p) - _cross(*line, q))
            slab_bounds.add(p[0] + (q[0] - p[0]) * fraction)

    x1, y1, x2, y2 = np.array(segments, float).reshape(-1, 4).T
    min_x = np.minimum(x1, x2)
    max_x = np.maximum(x1, x2)
    area = 0.0
    for left_x, right_x in itertools.pairwise(sorted(slab_bounds)):
        active = np.flatnonzero((min_x <= left_x) & (right_x <= max_x))
        dx = ((left_x - x1[active]) + (right_x - x1[active])) / 2
        heights = (
            y1[active]
            - y1[0]
            + (y2[active] - y1[active]) * dx / (x2[active] - x1[active])
        )
        enclosing_rings = set()
        for (lower_y, segment_idx), (upper_y, _) in itertools.pairwise(
            sorted(zip(heights, active))
        ):
            enclosing_rings ^= {ring_ids[segment_idx]}
            excluded_parts = {
                (shape_idx, part_idx)
                for shape_idx, part_idx, ring_idx in enclosing_rings
                if ring_idx
            }
            if wanted(
                {
                    shape_idx
                    for shape_idx, part_idx, _ in enclosing_rings
                    if (shape_idx, part_idx) not in excluded_parts
                }
            ):
                area += (upper_y - lower_y) * (right_x - left_x)
    return float(area)


def compute_area(shape: list) -> float:
    return compute_area_where([shape], bool)


def compute_intersection_area(a: list, b: list) -> float:
    return compute_area_where([a, b], lambda shape_indices: len(shape_indices) == 2)


def overlaps(a: list, b: list) -> bool:
    return compute_intersection_area(a, b) > 1e-15


def classify_validity(geometry_json: str | None) -> str:
    shape = from_text(geometry_json)
    if shape is None:
        return "missing" if geometry_json is None else "unreadable"
    if any(
        len(get_edges(ring)) < 3 or ring[0] != ring[-1] for ring in get_rings(shape)
    ):
        return "bad_ring"
    if any(_self_intersects(get_edges(ring)) for ring in get_rings(shape)):
        return "self_intersection"
    for part in shape:
        shell, *holes = ([[ring]] for ring in part)
        for hole in holes:
            if compute_area_where(
                [hole, shell], {0}.__eq__
            ) > 1e-15 or compute_shared_length(hole, shell):
                return "bad_hole"
        if _any_overlap_or_shared_edge(holes):
            return "bad_hole"
    return (
        "overlapping_polygons"
        if _any_overlap_or_shared_edge([[part] for part in shape])
        else "valid"
    )


def distance_to(segment: tuple, point: tuple) -> float:
    start, end, target = (complex(*coords) for coords in (*segment, point))
    fraction = (
        min(max(((target - start) / (end - start)).real, 0), 1) if start != end else 0
    )
    return abs(target - start - fraction * (end - start))


def douglas_peucker(line: list, tolerance: float) -> list:
    distances = [distance_to((line[0], line[-1]), point) for point in line[1:-1]]
    if not distances or max(distances) <= tolerance:
        return [line[0], line[-1]]
    pivot = 1 + distances.index(max(distances))
    head, tail = (
        douglas_peucker(half, tolerance) for half in (line[: pivot + 1], line[pivot:])
    )
    return head[:-1] + tail


def _any_overlap_or_shared_edge(shapes: list) -> bool:
    return any(
        overlaps(a, b) or compute_shared_length(a, b)
        for a, b in itertools.combinations(shapes, 2)
    )


def _self_intersects(edges: list) -> bool:
    return any(
        j - i not in (1, len(edges) - 1) or _collinear_overlap(edges[i], edges[j])
        for i, j in _find_intersecting_segments(edges, edges)
        if i < j
    )


def _cross(a: tuple, b: tuple, p: tuple):
    return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])


def _orientation(a: tuple, b: tuple, p: tuple) -> int:
    cross = _cross(a, b, p)
    if abs(cross) < 1e-12 and p not in (a, b):
        cross = _cross(*[tuple(map(Fraction, point)) for point in (a, b, p)])
    return (cross > 0) - (cross < 0)


def _find_intersecting_bounds(left: list, right: list) -> Iterator[tuple[int, int]]:
    min_x, min_y, max_x, max_y = np.array(right, float).reshape(-1, 4).T
    for i, (x0, y0, x1, y1) in enumerate(left):
        for j in np.flatnonzero(
            (min_x <= x1) & (x0 <= max_x) & (min_y <= y1) & (y0 <= max_y)
        ):
            yield i, int(j)


def _find_intersecting_segments(left: list, right: list) -> Iterator[tuple[int, int]]:
    bounds = (
        [compute_bounds([[segment]]) for segment in side] for side in (left, right)
    )
    for i, j in _find_intersecting_bounds(*bounds):
        (a, b), (c, d) = left[i], right[j]
        if (
            _orientation(a, b, c) * _orientation(a, b, d) <= 0
            and _orientation(c, d, a) * _orientation(c, d, b) <= 0
        ):
            yield i, j


def _collinear_overlap(segment_a: tuple, segment_b: tuple) -> tuple | None:
    start = max(min(segment_a), min(segment_b))
    end = min(max(segment_a), max(segment_b))
    return (
        (start, end)
        if start < end
        and not any(_orientation(*segment_a, point) for point in segment_b)
        else None
    )


def _is_inside(point: tuple, shape: list) -> bool:
    def contains_point(ring: list) -> bool:
        edges = [sorted(edge) for edge in get_edges(ring)]
        crossings = [
            a[0] <= point[0] < b[0] and _orientation(a, b, point) < 0 for a, b in edges
        ]
        return sum(crossings) % 2 == 1

    return any(
        contains_point(shell) and not any(map(contains_point, holes))
        for shell, *holes in shape
    )
