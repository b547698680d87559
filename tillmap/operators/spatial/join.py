"""Spatial joins on polygon intersection.

Two polygons intersect if their boundaries do, or if one contains a vertex of the other's shell.
Both tests are grid equi-joins on boundary chains and run in the JVM; neither layer has to be small.
"""

from pyspark.sql import DataFrame

from tillmap.operators.spatial.chains import (
    CHAIN_KEY,
    build_boundary_chains,
    find_enclosing_polygons,
    shape_id,
    find_intersecting_segments,
)
from tillmap.operators.spatial.grid import (
    join_overlapping_boxes,
    find_overlapping_pairs,
)
from tillmap.session import run_concurrently
from tillmap.sources.scratch import materialize

SHAPE_PAIR_KEY = ["a_shape", "b_shape"]
ORDERED_PAIR_EXPRS = [
    "least(a_shape, b_shape) AS a_shape",
    "greatest(a_shape, b_shape) AS b_shape",
]


def spatial_join(
    left: DataFrame,
    right: DataFrame,
    left_chains: DataFrame | None = None,
    shape_pairs: DataFrame | None = None,
) -> DataFrame:
    """Return one row per pair of left and right features whose `geometry_json` values intersect.

    Touching counts as intersecting; lying inside a hole does not. The left geometry is kept, and
    other columns present on both sides get the suffixes `_left` and `_right`. Pass `left_chains` to
    reuse the left side's `build_boundary_chains` result. Pass `shape_pairs` to reuse a
    `find_layer_intersections` result across joins of the same two layers or subsets of their rows.
    """
    if shape_pairs is None:
        shape_pairs = find_layer_intersections(left, right, left_chains)
    common_cols = set(left.columns) & set(right.columns) - {"geometry_json"}
    left = left.withColumnsRenamed({name: f"{name}_left" for name in common_cols})
    right = right.withColumnsRenamed({name: f"{name}_right" for name in common_cols})
    right = right.withColumn("b_shape", shape_id()).drop("geometry_json")
    matches = shape_pairs.join(right, "b_shape")
    return (
        left.withColumn("a_shape", shape_id())
        .join(matches, "a_shape")
        .drop(*SHAPE_PAIR_KEY)
    )


def find_layer_intersections(
    left: DataFrame, right: DataFrame, left_chains: DataFrame | None = None
) -> DataFrame:
    """Run `find_intersecting_shapes` on the boundary chains of two feature layers."""
    chains = run_concurrently(
        left.sparkSession,
        lambda: build_boundary_chains(left) if left_chains is None else left_chains,
        lambda: build_boundary_chains(right),
    )
    return find_intersecting_shapes(*chains)


def find_intersecting_shapes(a_chains: DataFrame, b_chains: DataFrame) -> DataFrame:
    """Find and materialize the distinct (`a_shape`, `b_shape`) pairs that intersect."""
    boundary_pairs, a_in_b, b_in_a = run_concurrently(
        a_chains.sparkSession,
        lambda: find_intersecting_segments(
            join_overlapping_boxes(a_chains, b_chains)
        ).select(*SHAPE_PAIR_KEY),
        lambda: _find_nested_shapes(a_chains, b_chains).toDF("a_shape", "b_shape"),
        lambda: _find_nested_shapes(b_chains, a_chains).toDF("b_shape", "a_shape"),
    )
    return materialize(
        boundary_pairs.unionByName(a_in_b).unionByName(b_in_a).distinct()
    )


def find_adjacent_shapes(chains: DataFrame) -> DataFrame:
    """Return the pairs of intersecting shapes within one layer, with `a_shape` < `b_shape`."""
    segment_pairs, nested_pairs = find_contacts(chains)
    return (
        segment_pairs.select(*SHAPE_PAIR_KEY)
        .union(nested_pairs)
        .selectExpr(*ORDERED_PAIR_EXPRS)
        .distinct()
    )


def find_contacts(chains: DataFrame) -> list[DataFrame]:
    """Return the intersecting segment pairs and nested shape pairs among a layer's distinct shapes."""
    different_shapes = "a_shape != b_shape"
    return run_concurrently(
        chains.sparkSession,
        lambda: find_intersecting_segments(
            find_overlapping_pairs(chains, CHAIN_KEY).filter(different_shapes)
        ),
        lambda: _find_nested_shapes(chains, chains)
        .toDF(*SHAPE_PAIR_KEY)
        .filter(different_shapes),
    )


def _find_nested_shapes(inner_chains: DataFrame, outer_chains: DataFrame) -> DataFrame:
    """Pair each inner `shape` with each outer `in_shape` containing one of its shells' first vertices."""
    first_chains = inner_chains.filter("ring = 0 AND start = 0")
    first_vertices = first_chains.selectExpr(
        "shape", "polygon", "xs[0] AS x", "ys[0] AS y"
    )
    return find_enclosing_polygons(first_vertices, outer_chains).select(
        "shape", "in_shape"
    )
