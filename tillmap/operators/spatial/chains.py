"""Represent polygons as DataFrames of short chains of boundary segments.

All spatial jobs operate on chains rather than whole polygons. A polygon with thousands of vertices
becomes many small rows that are distributed across the cluster and joined only to nearby rows.
Features with identical geometry JSON are deduplicated into one `shape` and processed only once.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmap.functions.columns import prevent_inlining_each, prevent_inlining
from tillmap.functions.geometry import count_rings, with_polygons
from tillmap.functions.planar import Box, Point, Segment
from tillmap.operators.partitioning import ensure_parallelism
from tillmap.operators.spatial.grid import join_points_to_boxes
from tillmap.sources.scratch import materialize

RING_KEY = ["shape", "polygon", "ring"]
CHAIN_KEY = [*RING_KEY, "start"]

SEGMENTS_PER_CHAIN = 16


def shape_id() -> Column:
    return F.unhex(F.md5("geometry_json"))


def distinct_shapes(features: DataFrame) -> DataFrame:
    """Return one row per `shape` with non-null `polygons`, with its feature count as `copies`."""
    geometries = ensure_parallelism(
        features.groupBy("geometry_json").agg(F.count("*").alias("copies"))
    )
    parsed = with_polygons(geometries.withColumn("shape", shape_id()))
    return parsed.filter("polygons IS NOT NULL").drop("geometry_json")


def explode_rings(shapes: DataFrame) -> DataFrame:
    """Return one row per ring, indexed by `polygon` and `ring`, where ring 0 is the shell.

    `corners` holds the ring's vertices, closed and without consecutive duplicates, and `xs` and
    `ys` hold their coordinates. `sound` is true if the input ring was already closed and has at
    least three segments.
    """
    differs_from_previous = (
        "i = 0 OR p[0] != positions[i - 1][0] OR p[1] != positions[i - 1][1]"
    )
    vertices_sql = f"filter(concat(positions, slice(positions, 1, 1)), (p, i) -> {differs_from_previous})"
    is_closed = "slice(positions[0], 1, 2) = slice(element_at(positions, -1), 1, 2)"
    return (
        shapes.selectExpr(
            "* EXCEPT (polygons)", "posexplode(polygons) AS (polygon, rings)"
        )
        .selectExpr("* EXCEPT (rings)", "posexplode(rings) AS (ring, positions)")
        .filter("size(positions) > 0")
        .withColumn("corners", prevent_inlining(F.expr(vertices_sql)))
        .selectExpr(
            "* EXCEPT (positions)",
            f"size(corners) >= 4 AND {is_closed} AS sound",
            # Adding zero normalizes -0.0 to 0.0; otherwise the two would hash differently.
            "transform(corners, p -> p[0] + 0d) AS xs",
            "transform(corners, p -> p[1] + 0d) AS ys",
        )
    )


def split_into_chains(lines: DataFrame) -> DataFrame:
    """Split `xs` and `ys` into chains, each with a bounding box and a `start` segment index."""
    step = SEGMENTS_PER_CHAIN
    # A single-vertex line becomes a zero-length segment, which can still intersect others.
    slice_exprs = [
        f"if(size({axis}) > 1, slice({axis}, start + 1, {step + 1}), {axis} || {axis}) AS {axis}"
        for axis in ("xs", "ys")
    ]
    bbox_exprs = [
        f"array_{bound}({axis}s) AS {axis}{bound}"
        for bound in ("min", "max")
        for axis in "xy"
    ]
    return (
        lines.selectExpr(
            "*", f"explode(sequence(0, greatest(size(xs) - 2, 0), {step})) AS start"
        )
        .selectExpr("* EXCEPT (xs, ys)", *slice_exprs)
        .selectExpr("*", *bbox_exprs)
    )


def build_boundary_chains(features: DataFrame) -> DataFrame:
    """Build and materialize the chains for every ring of the features' distinct shapes.

    Each chain carries its ring's segment count (`sides`), minimum x (`west`) and orientation
    (`turn`): 1 if the polygon's interior is to the left of the ring, -1 if it is to the right.
    """
    shapes = distinct_shapes(features).select(
        "shape",
        "copies",
        "polygons",
        count_rings().alias("n_rings"),
        F.expr("array_contains(flatten(polygons), array()) AS has_empty_ring"),
    )
    rings = explode_rings(shapes).selectExpr(
        "* EXCEPT (corners)",
        "size(xs) - 1 AS sides",
        "array_min(xs) AS west",
        "int(array_position(xs, array_min(xs))) - 1 AS westmost",
    )
    # A ring cannot be concave at its westernmost vertex, so the turn there gives its winding order.
    prev_vertex, vertex, next_vertex = (
        _vertex_at("", F.expr(index))
        for index in (
            "if(westmost = 0, sides, westmost) - 1",
            "westmost",
            "westmost + 1",
        )
    )
    winding = F.nvl(
        F.nullifzero(Segment(prev_vertex, vertex).side_of(next_vertex)),
        prev_vertex.y - next_vertex.y,
    )
    orientation = F.sign(winding).cast("int") * F.expr("if(ring = 0, 1, -1)")
    return materialize(
        split_into_chains(rings.withColumn("turn", orientation).drop("westmost"))
    )


def explode_segments(
    chains: DataFrame,
    prefix: str = "",
    predicate: Callable[[Segment], Column] | None = None,
) -> DataFrame:
    """Explode each chain into one row per segment, optionally filtered by `predicate`.

    Adds the segment's endpoints and its index `n` in the ring, using the chain's column prefix.
    """
    end_index = F.col("_end")
    x = F.expr("nvl(_x, 0d)")
    segment = Segment(
        _vertex_at(prefix, end_index - 1), Point(x, _vertex_at(prefix, end_index).y)
    )
    vertices = chains.selectExpr("*", f"posexplode({prefix}xs) AS (_end, _x)")
    filtered = vertices.filter(
        end_index > 0 if predicate is None else (end_index > 0) & predicate(segment)
    )
    segment_cols = segment.columns(prefix) | {
        f"{prefix}n": F.expr(f"{prefix}start + _end - 1")
    }
    return filtered.select("*", prevent_inlining_each(segment_cols)).drop("_end", "_x")


def find_intersecting_segments(chain_pairs: DataFrame) -> DataFrame:
    """Return one row per pair of intersecting segments in each pair of `a_` and `b_` chains."""
    a, b = Segment.named("a_"), Segment.named("b_")
    a_segments = explode_segments(
        chain_pairs, "a_", lambda segment: segment.is_near(Box.named("b_"))
    )
    with_bbox = a_segments.select("*", prevent_inlining_each(a.box.columns("segment_")))
    candidates = explode_segments(
        with_bbox, "b_", lambda segment: segment.is_near(Box.named("segment_"))
    )
    return candidates.filter(a.touches(b))


def find_enclosing_rings(
    points: DataFrame, chains: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Join distinct `points` to their enclosing rings, as `in_shape`, `in_polygon` and `in_ring`.

    Uses ray casting: a point is inside a ring if an eastward ray crosses it an odd number of times.
    Only points between a chain and its ring's minimum x need testing against that chain, so its
    bounding box is extended that far west for the join.
    """
    point = Point.named("a_")

    def crosses_ray(segment: Segment) -> Column:
        spans_y = (segment.start.y <= point.y) != (segment.end.y <= point.y)
        return spans_y & (segment.side_of(point) * F.sign(segment.dy) > 0)

    search_boxes = chains.withColumn("xmin", F.col("west"))
    crossings = explode_segments(
        join_points_to_boxes(points, search_boxes, group_cols), "b_", crosses_ray
    ).selectExpr(
        *[f"a_{name} AS {name}" for name in points.columns],
        *[f"b_{name} AS in_{name}" for name in RING_KEY],
    )
    # This partitioning lets the per-ring count and a later per-polygon aggregation share a shuffle.
    partition_cols = [name for name, dtype in points.dtypes if dtype != "double"]
    crossing_counts = (
        crossings.repartition(*partition_cols, "in_shape")
        .groupBy(crossings.columns)
        .count()
    )
    return crossing_counts.filter("count % 2 = 1").drop("count")


def find_enclosing_polygons(
    points: DataFrame, chains: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Join distinct `points` to the polygons that contain them, excluding points in holes."""
    rings = find_enclosing_rings(points, chains, group_cols)
    by_polygon = rings.groupBy(*points.columns, "in_shape", "in_polygon")
    return (
        by_polygon.agg(F.max("in_ring").alias("in_ring"))
        .filter("in_ring = 0")
        .drop("in_ring")
    )


def _vertex_at(prefix: str, index: Column) -> Point:
    # Non-nullable coordinates halve the generated code, keeping it under the JVM's size limit
    # for compilation.
    return Point(
        *[F.coalesce(F.get(prefix + axis, index), F.lit(0.0)) for axis in ("xs", "ys")]
    )
