import itertools
from collections import Counter
from random import Random

import pytest

from tests.support import plain_geometry as plain
from tests.support.shapes import (
    box,
    from_text,
    random_grid_shape,
    layer,
    load_texts,
    moved,
    polygon,
    ring,
    to_text,
    random_radial_ring,
)
from tillmap.operators.spatial.simplify import TOLERANCE, simplify, simplify_layer
from tillmap.queries.boundaries import simplify_boundaries, simplify_shared_borders

parametrize_simplify_methods = pytest.mark.parametrize(
    "method", [simplify, simplify_layer]
)


def check_ring(before: list, after: list, tolerance: float) -> None:
    assert (after[0], after[-1]) == (before[0], before[-1])
    assert len(after) >= min(len(before), 4)
    start = 0
    for segment in itertools.pairwise(after):
        end = before.index(segment[1], start + 1)
        assert all(
            plain.distance_to(segment, p) <= tolerance + 1e-12
            for p in before[start:end]
        )
        start = end
    assert set(before[start:]) == {after[-1]}


def check_shapes(
    texts: dict, rows: list, tolerance: float = TOLERANCE
) -> tuple[dict, dict]:
    """Validate each row independently and return the original and simplified shapes."""
    assert sorted(row.row_id for row in rows) == sorted(texts)
    originals, simplified = {}, {}
    for row in rows:
        before = from_text(texts[row.row_id])
        after = from_text(row.geometry_json)
        counts = (row.n_rings, row.positions_before, row.positions_after)
        if before is None:
            assert {row.geometry_json, row.geometry_type, *counts} == {None}
            continue
        assert list(map(len, after)) == list(map(len, before))
        assert counts[0] == len(plain.get_rings(before))
        assert counts[1:] == (
            len(plain.get_positions(before)),
            len(plain.get_positions(after)),
        )
        for rings in zip(plain.get_rings(before), plain.get_rings(after)):
            check_ring(*rings, tolerance)
        if plain.classify_validity(texts[row.row_id]) == "valid":
            assert plain.classify_validity(row.geometry_json) == "valid"
        originals[row.row_id], simplified[row.row_id] = before, after
    return originals, simplified


def check_neighbours(before: dict, after: dict) -> None:
    valid_ids = {
        n
        for n, shape in before.items()
        if plain.classify_validity(to_text(shape)) == "valid"
    }
    for i, j in plain.find_candidate_pairs(before, before):
        if i >= j:
            continue
        left_segments, right_segments = (
            {frozenset(segment) for segment in plain.get_segments(before[n])}
            for n in (i, j)
        )
        border_degree = Counter(
            position
            for segment in left_segments & right_segments
            for position in segment
        )
        shared_positions = set(plain.get_positions(before[i])) & set(
            plain.get_positions(before[j])
        )
        left_retained, right_retained = (
            shared_positions & set(plain.get_positions(after[n])) for n in (i, j)
        )
        assert left_retained == right_retained
        assert {
            position for position in shared_positions if border_degree[position] < 2
        } <= left_retained
        if {i, j} <= valid_ids:
            for predicate in (plain.intersects, plain.overlaps):
                assert not predicate(after[i], after[j]) or predicate(
                    before[i], before[j]
                )


def vertex_ratio_to_reference(before: dict, after: dict) -> float:
    rings = [coords for shape in before.values() for coords in plain.get_rings(shape)]
    reference_count = sum(
        max(len(plain.douglas_peucker(coords, TOLERANCE)), 4) for coords in rings
    )
    return (
        sum(len(plain.get_positions(shape)) for shape in after.values())
        / reference_count
    )


@parametrize_simplify_methods
def test_removes_vertices_within_tolerance_unless_needed_for_validity(spark, method):
    def make_square_with_bump(offset: float) -> list:
        return ring((0, 0), (0.5, -offset), (1, 0), (1, 1), (0, 1))

    texts = [
        polygon(make_square_with_bump(0.0005)),
        polygon(make_square_with_bump(0.002)),
        polygon(make_square_with_bump(0.0009), box(0.4999, -0.0006, 0.5001, -0.0004)),
        polygon(box(0, 0, 0.0002, 0.0002)),
    ]
    texts = [to_text(moved(from_text(text), 2 * n, 0)) for n, text in enumerate(texts)]
    rows = sorted(
        method(layer(spark, texts)).select("row_id", "geometry_json").collect()
    )
    assert [len(from_text(text)[0][0]) for _, text in rows] == [5, 6, 6, 4]


@parametrize_simplify_methods
def test_rows_without_polygons_return_nulls(spark, method):
    texts = [None, "", '{"type": "Point", "coordinates": [1, 2]}']
    check_shapes(dict(enumerate(texts)), method(layer(spark, texts)).collect())


@parametrize_simplify_methods
def test_removes_collinear_vertices_from_long_border(spark, method):
    steps = [n / 32768 for n in range(32768)]
    square = ring(
        *[(0, step) for step in steps], *[(step, 1) for step in steps], (1, 1), (1, 0)
    )
    assert method(layer(spark, [polygon(square)])).first().positions_after == 5


def test_rings_closer_than_tolerance_remain_valid(spark):
    rng = Random(1)
    texts = [
        polygon(
            *[random_radial_ring(rng, radius, 0.0001, 60) for radius in (0.005, 0.0047)]
        )
        for _ in range(15)
    ]
    texts += [
        to_text(moved(random_grid_shape(rng), 0, 0, 1 / 2048)) for _ in range(600)
    ]
    rows = simplify(layer(spark, [*texts, texts[0]])).collect()
    _, after = check_shapes(dict(enumerate([*texts, texts[0]])), rows)
    assert after[0] == after[len(texts)]
    assert len(plain.get_positions(after[0])) < 60


def test_simplifying_dense_layer_adds_no_intersections(spark):
    rng = Random(2)
    rings = [random_radial_ring(rng, 0.005 - 0.0003 * n, 0.0001, 50) for n in range(5)]
    texts = [
        polygon(rings[0], rings[1]),
        polygon(rings[1][::-1], rings[2]),
        polygon(*rings[3:]),
    ]
    for _ in range(250):
        offset = [rng.randint(30, 130) / 2048 for _ in "xy"]
        texts.append(to_text(moved(random_grid_shape(rng), *offset, 1 / 2048)))
    rows = simplify_layer(layer(spark, texts)).collect()
    check_neighbours(*check_shapes(dict(enumerate(texts)), rows))


def test_simplifies_suburbs_independently(spark, small_dir):
    texts = load_texts(small_dir, "suburb_boundaries")
    shapes = check_shapes(texts, simplify_boundaries(spark, small_dir).collect())
    assert vertex_ratio_to_reference(*shapes) <= 1.25
    coarse_shapes = check_shapes(
        texts, simplify_boundaries(spark, small_dir, 0.005).collect(), 0.005
    )
    assert vertex_ratio_to_reference(*coarse_shapes) < 1


def test_simplifying_suburb_layer_preserves_topology(spark, small_dir):
    texts = load_texts(small_dir, "suburb_boundaries")
    shapes = check_shapes(texts, simplify_shared_borders(spark, small_dir).collect())
    check_neighbours(*shapes)
    assert vertex_ratio_to_reference(*shapes) <= 1.6
