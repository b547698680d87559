import json
from collections import defaultdict
from random import Random

import numpy as np
import pytest

from tests.support import plain_geometry as plain
from tests.support.shapes import (
    box,
    from_text,
    random_grid_shape,
    load_shapes,
    moved,
    ring,
    to_text,
)
from tests.support.tables import create_df
from tillmap.functions.geometry import geometry_json
from tillmap.operators.spatial.chains import build_boundary_chains, shape_id
from tillmap.operators.spatial.dissolve import dissolve
from tillmap.operators.spatial.tracing import merge_edges_into_paths, trace_polygons
from tillmap.queries.territories import territory_outlines, territory_regions


def dissolve_groups(spark, groups: list[list]) -> list[str]:
    rows = [
        (region_id, to_text(shape))
        for region_id, shapes in enumerate(groups)
        for shape in shapes
    ]
    features_df = create_df(spark, "region int, geometry_json string", rows)
    members_df = features_df.select("region", shape_id().alias("shape")).distinct()
    outlines_df = dissolve(
        build_boundary_chains(features_df).join(members_df, "shape"), "region"
    )
    return [
        outline_json
        for _, outline_json in sorted(
            outlines_df.select("region", geometry_json()).collect()
        )
    ]


def assert_outline_matches_union(outline_json: str, members: list) -> None:
    def is_in_symmetric_difference(covering_indices: set[int]) -> bool:
        return (0 in covering_indices) != bool(covering_indices - {0})

    assert (
        plain.compute_area_where(
            [from_text(outline_json), *members], is_in_symmetric_difference
        )
        < 1e-9
    )


def cells(*origins: tuple) -> list:
    return [[[box(x, y, x + 1, y + 1)]] for x, y in origins]


def test_dissolve_removes_shared_edges_and_keeps_enclosed_gaps_as_holes(spark):
    frame_cells = cells(
        *[(x, y) for x in range(3) for y in range(3) if (x, y) != (1, 1)]
    )
    cases = {
        "side by side": (cells((0, 0), (1, 0)), [1], 6),
        "a frame": (frame_cells, [2], 16),
        "a frame closed at a corner": (frame_cells[1:], [2], 16),
        "corner to corner": (cells((0, 0), (1, 1)), [1, 1], 8),
        "twice, once reversed": ([*cells((0, 0)), [[box(0, 0, 1, 1)[::-1]]]], [1], 4),
        "overlapping": (cells((0, 0), (0.5, 0.5)), [1], 6),
        "one inside the other": ([[[box(0, 0, 3, 3)]], *cells((1, 1))], [1], 12),
        "part of an edge": ([[[box(0, 0, 3, 3)]], *cells((3, 1))], [1], 14),
    }
    outlines = dissolve_groups(spark, [members for members, _, _ in cases.values()])
    for outline_json, (members, ring_counts, perimeter) in zip(
        outlines, cases.values(), strict=True
    ):
        assert_outline_matches_union(outline_json, members)
        assert plain.classify_validity(outline_json) == "valid"
        assert list(map(len, from_text(outline_json))) == ring_counts
        assert plain.compute_perimeter(from_text(outline_json)) == pytest.approx(
            perimeter
        )


def test_dissolve_matches_union_of_random_overlapping_shapes(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = Random(1)
    shapes = [random_grid_shape(rng) for _ in range(1500)]
    shapes = [
        shape for shape in shapes if plain.classify_validity(to_text(shape)) == "valid"
    ]
    shapes = [
        moved(shape, rng.randint(150, 154), rng.randint(-38, -34)) for shape in shapes
    ]
    groups = [shapes[start : start + 5] for start in range(0, len(shapes), 5)]
    for outline_json, members in zip(
        dissolve_groups(spark, groups), groups, strict=True
    ):
        assert_outline_matches_union(outline_json, members)


def test_long_boundary_edges_merge_into_few_paths():
    angles = np.linspace(0, 2 * np.pi, 50_000, endpoint=False)
    vertices = np.column_stack([np.cos(angles), np.sin(angles)])
    edges = np.random.default_rng(0).permutation(
        np.hstack([vertices, np.roll(vertices, -1, axis=0)])
    )
    strips = [
        edges[np.digitize(edges[:, 0], [-0.5, 0.5]) == strip] for strip in range(3)
    ]
    _, sizes, paths = zip(
        *[merge_edges_into_paths(np.zeros(len(strip)), strip) for strip in strips]
    )
    assert list(map(len, sizes)) == [1, 2, 1]
    [[shell]] = trace_polygons(np.concatenate(paths), np.concatenate(sizes))
    assert len(shell) == 50_001 and plain.compute_area(
        [[shell.tolist()]]
    ) == pytest.approx(np.pi)


def test_dissolve_handles_three_edges_intersecting_at_one_point(spark):
    polygons = [
        [ring((0, 5), (1, 0), (3, 2), (6, 1))],
        [ring((3, 6), (3, 0), (5, 3))],
        [box(1, 2, 9, 9), box(5, 3, 4, 5)],
        *[[box(*corners)] for corners in ((2, 5, 3, 1), (6, 8, 1, 4), (5, 6, 4, 1))],
    ]
    members = [moved([rings], 150, -36) for rings in polygons]
    assert_outline_matches_union(*dissolve_groups(spark, [members]), members)


def test_territory_outlines_match_union_of_suburbs(spark, small_dir, tmp_path):
    shapes = load_shapes(small_dir, "suburb_boundaries")
    members = defaultdict(list)
    for row in territory_regions(spark, small_dir).collect():
        members[row.region_id, row.territory].append(shapes[row.suburb_row_id])
    outlines = territory_outlines(spark, small_dir, str(tmp_path)).collect()
    assert sorted(row[:3] for row in outlines) == sorted(
        (*k, len(v)) for k, v in members.items()
    )
    for row in outlines:
        if all(
            plain.classify_validity(to_text(shape)) == "valid"
            for shape in members[row[:2]]
        ):
            assert_outline_matches_union(row.outline_json, members[row[:2]])
            assert plain.classify_validity(row.outline_json) == "valid"
            assert row.area == pytest.approx(
                plain.compute_area_where(members[row[:2]], bool)
            )
            assert row.perimeter == pytest.approx(
                plain.compute_perimeter(from_text(row.outline_json))
            )
        else:
            assert row[3:] == (None, None, None)
    lines = [
        line
        for file in tmp_path.rglob("part-*")
        for line in file.read_text().splitlines()
    ]
    assert sorted(int(json.loads(line)["id"]) for line in lines) == sorted(
        k for k, _ in members
    )
