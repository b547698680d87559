from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import plain_geometry as plain
from tests.support.comparing import assert_same_rows, collect_sorted
from tests.support.shapes import (
    box,
    from_text,
    random_grid_shape,
    layer,
    load_shapes,
    moved,
    polygon,
    ring,
    to_text,
    random_radial_ring,
)
from tests.support.tables import create_df
from tillmap.operators.spatial import grid
from tillmap.operators.spatial.join import spatial_join
from tillmap.plans.maps import boundaries
from tillmap.queries import boundaries as queries

SQUARE = [[box(0, 0, 4, 4)]]
CASES = {
    "overlap": (SQUARE, [[box(2, 2, 6, 6)]], True),
    "shared edge": (SQUARE, [[box(4, 0, 8, 4)]], True),
    "one corner": (SQUARE, [[box(4, 4, 8, 8)]], True),
    "contained": (SQUARE, [[box(1, 1, 2, 2)]], True),
    "crossing without a corner inside": (
        [[box(0, 2, 6, 3)]],
        [[box(2, 0, 3, 6)]],
        True,
    ),
    "inside a hole": ([[box(0, 0, 9, 9), box(2, 2, 7, 7)]], [[box(4, 4, 5, 5)]], False),
    "filling a hole": ([[box(0, 0, 9, 9), box(2, 2, 7, 7)]], [[box(2, 2, 7, 7)]], True),
    "bounds only": ([[ring((0, 0), (4, 0), (0, 4))]], [[box(3, 3, 4, 4)]], False),
    "second part only": (
        [[box(0, 0, 1, 1)], [box(8, 8, 9, 9)]],
        [[box(7, 7, 10, 10)]],
        True,
    ),
    "a hair apart": (SQUARE, [[box(4.000000001, 0, 8, 4)]], False),
}


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request, monkeypatch, configure):
    if request.param == "shuffled":
        monkeypatch.setattr(grid, "BROADCAST_BOXES", 0)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)


def make_random_shapes(seed: int, count: int) -> dict[int, list]:
    """Generate valid shapes of widely varying sizes around the origin; the first appears twice."""
    rng = Random(seed)
    shapes = [
        [[random_radial_ring(rng, 18, 3, 300), random_radial_ring(rng, 7, 1, 40)]]
    ]
    while len(shapes) < count:
        shape = random_grid_shape(rng)
        if plain.classify_validity(to_text(shape)) == "valid":
            scale = rng.choice([1, 1, 1, 1 / 256])
            shapes.append(
                moved(shape, rng.randint(-25, 20), rng.randint(-25, 20), scale)
            )
    return dict(enumerate(from_text(to_text(shape)) for shape in [shapes[1], *shapes]))


def create_layer_df(spark, shapes: dict[int, list]):
    return layer(spark, [*map(to_text, shapes.values()), None, "not geometry"])


def find_intersecting_pairs(left: dict, right: dict) -> list[tuple]:
    pairs = plain.find_candidate_pairs(left, right)
    return [(i, j) for i, j in pairs if plain.intersects(left[i], right[j])]


def test_join_handles_each_spatial_relation_symmetrically(spark):
    cases = list(enumerate(CASES.values()))
    sides = [
        layer(spark, [to_text(moved(case[side], -20 * n, -30)) for n, case in cases])
        for side in (0, 1)
    ]
    expected = [(n, n) for n, (_, _, intersects) in cases if intersects]
    for left_df, right_df in (sides, sides[::-1]):
        assert (
            collect_sorted(
                spatial_join(left_df, right_df), "row_id_left", "row_id_right"
            )
            == expected
        )


def test_spatial_join_matches_brute_force(spark, either_plan):
    left = make_random_shapes(1, 120)
    right = make_random_shapes(2, 60)
    pairs_df = spatial_join(create_layer_df(spark, left), create_layer_df(spark, right))
    assert_same_rows(
        collect_sorted(pairs_df, "row_id_left", "row_id_right"),
        find_intersecting_pairs(left, right),
    )


def test_layer_without_geometry_has_no_matches(spark):
    assert spatial_join(
        layer(spark, [polygon(*SQUARE[0])]), layer(spark, [None, ""])
    ).isEmpty()


def test_large_box_overlapping_many_small_boxes_is_salted(spark, monkeypatch):
    monkeypatch.setattr(grid, "BROADCAST_BOXES", 0)
    schema = "id int, xmin double, ymin double, xmax double, ymax double"
    cells = [(30 * y + x, x, y, x + 1, y + 1) for x in range(30) for y in range(30)]
    small_boxes_df = create_df(spark, schema, cells)
    large_box_df = create_df(spark, schema, [(0, 0, 0, 100, 100)])
    ids, salts = zip(
        *grid.join_overlapping_boxes(small_boxes_df, large_box_df)
        .select("a_id", "a_salt")
        .collect()
    )
    assert sorted(ids) == list(range(900))
    assert len(set(salts)) == 8


def test_densely_overlapping_boxes_are_spread_across_partitions(spark):
    bounds = ["id / 1e6 AS xmin", "0.1d AS ymin", "1 + id / 1e6 AS xmax", "1d AS ymax"]
    pairs_df = grid.find_overlapping_pairs(
        spark.range(0, 4000, 1, 1).selectExpr("id", *bounds), ["id"]
    )
    partition_sizes = [
        size for _, size in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 4000 * 4001 // 2
        and max(partition_sizes) < sum(partition_sizes) / 2
    )


def test_splitting_every_cell_preserves_adjacency(spark, monkeypatch):
    monkeypatch.setattr(grid, "HOSTS_PER_TASK", 1)
    shapes = make_random_shapes(6, 80)
    adjacency_df = boundaries.compute_adjacency(create_layer_df(spark, shapes))
    assert_same_rows(adjacency_df.collect(), expected_borders(shapes))


def expected_borders(shapes: dict) -> list[tuple]:
    pairs = [(i, j) for i, j in find_intersecting_pairs(shapes, shapes) if i < j]
    return [(i, j, plain.compute_shared_length(shapes[i], shapes[j])) for i, j in pairs]


def test_adjacency_matches_brute_force(spark, either_plan):
    shapes = make_random_shapes(3, 120)
    adjacency_df = boundaries.compute_adjacency(create_layer_df(spark, shapes))
    assert_same_rows(adjacency_df.collect(), expected_borders(shapes))


def test_retraced_border_is_counted_once(spark):
    retraced_ring = ring((0, 0), (4, 0), (4, 3), (4, 1), (4, 4), (0, 4))
    features_df = layer(spark, [polygon(retraced_ring), polygon(box(4, 0, 8, 4)[::-1])])
    assert collect_sorted(boundaries.compute_adjacency(features_df)) == [(0, 1, 4.0)]


def test_suburb_adjacency_matches_brute_force(spark, small_dir):
    expected = expected_borders(load_shapes(small_dir, "suburb_boundaries"))
    assert_same_rows(queries.suburb_adjacency(spark, small_dir).collect(), expected)


def check_shares(rows: list, suburbs: dict, lgas: dict) -> None:
    assert_same_rows([row[:2] for row in rows], find_intersecting_pairs(suburbs, lgas))
    valid_ids = {
        n
        for n, shape in suburbs.items()
        if plain.classify_validity(to_text(shape)) == "valid"
    }
    for suburb, lga, share, _ in rows:
        if suburb in valid_ids:
            intersection_area = plain.compute_intersection_area(
                suburbs[suburb], lgas[lga]
            )
            assert share == pytest.approx(
                intersection_area / plain.compute_area(suburbs[suburb]), abs=1e-7
            )
    sorted_by_share = sorted(
        rows, key=lambda r: (-1 if r.share is None else r.share, -r.lga_row_id)
    )
    primary_lgas = {row.suburb_row_id: row.lga_row_id for row in sorted_by_share}
    assert_same_rows([row[:2] for row in rows if row.is_primary], primary_lgas.items())


def test_overlap_shares_match_brute_force(spark):
    suburbs = make_random_shapes(4, 80)
    lgas = make_random_shapes(5, 40)
    shares_df = boundaries.compute_overlap_shares(
        create_layer_df(spark, suburbs), create_layer_df(spark, lgas)
    )
    check_shares(shares_df.collect(), suburbs, lgas)


def test_suburb_lga_overlap_matches_brute_force(spark, small_dir):
    layers = [
        load_shapes(small_dir, table)
        for table in ("suburb_boundaries", "lga_boundaries")
    ]
    check_shares(queries.suburb_lga_overlap(spark, small_dir).collect(), *layers)
