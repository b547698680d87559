"""Boundary simplification, either per shape or across a layer while preserving its topology."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmap.functions.geometry import (
    POLYGONS_TYPE,
    bounds,
    count_positions,
    count_rings,
    geometry_json,
    with_polygons,
)
from tillmap.functions.planar import Box, Point, Segment
from tillmap.operators.joins import null_safe_join
from tillmap.operators.partitioning import ensure_parallelism
from tillmap.operators.spatial.chains import (
    RING_KEY,
    split_into_chains,
    distinct_shapes,
    explode_rings,
    shape_id,
    explode_segments,
)
from tillmap.operators.spatial.douglas_peucker import simplify_lines, simplify_polygons
from tillmap.operators.spatial.grid import join_points_to_boxes
from tillmap.sources.scratch import materialize

# In degrees; about a hundred metres.
TOLERANCE = 0.001


def simplify(features: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Replace `geometry_json` with a simplified geometry that is valid if the original was.

    Also adds its `geometry_type`, `n_rings`, `positions_before`, `positions_after` and bounds.
    """

    @F.arrow_udf(POLYGONS_TYPE)
    def simplify_udf(polygons: pa.Array) -> pa.Array:
        return simplify_polygons(polygons, tolerance)

    shapes = with_polygons(ensure_parallelism(features)).withColumn(
        "positions_before", count_positions()
    )
    return _serialize_shapes(shapes.withColumn("polygons", simplify_udf("polygons")))


def simplify_layer(features: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Like `simplify`, but preserve shared borders and avoid introducing overlaps.

    Rings are split into arcs at border junctions. Each distinct arc is simplified once, with
    nearby vertices of other arcs as obstacles, and the rings are then reassembled.
    """
    shapes = distinct_shapes(features).drop("copies")
    shapes = materialize(shapes.withColumn("positions_before", count_positions()))
    ring_arcs = materialize(
        _split_into_arcs(explode_rings(shapes.select("shape", "polygons")))
    )
    arcs = ring_arcs.groupBy("arc", "xs", "ys").agg(
        F.expr("min(arcs_in_ring) AS arcs_in_ring")
    )
    arcs = materialize(arcs)

    @F.arrow_udf("array<boolean>")
    def keep_mask_udf(xs: pa.Array, ys: pa.Array, obstacles: pa.Array) -> pa.Array:
        return simplify_lines(xs, ys, obstacles, tolerance)

    arcs_with_obstacles = arcs.join(_find_obstacles(arcs, tolerance), "arc", "left")
    keep_masks = arcs_with_obstacles.select(
        "arc", keep_mask_udf("xs", "ys", "obstacles").alias("kept")
    )
    keep_condition = (
        "(i > 0 OR start = 0) AND element_at(kept, if(reversed, -1, 1) * (i + 1))"
    )
    rings = (
        ring_arcs.filter("sound")
        .join(keep_masks, "arc")
        .selectExpr(
            *RING_KEY,
            "start",
            f"filter(corners, (p, i) -> {keep_condition}) AS corners",
        )
        .repartition("shape")
        .groupBy(*RING_KEY)
        .agg(
            F.expr(
                "flatten(sort_array(collect_list((start, corners))).corners) AS corners"
            )
        )
        .groupBy("shape")
        .agg(
            F.expr(
                "map_from_entries(collect_list((array(polygon, ring), corners))) AS thinned"
            )
        )
    )
    polygons = """transform(polygons, (rings, polygon) -> transform(rings, (positions, ring) ->
                      nvl(try_element_at(thinned, array(polygon, ring)), positions)))"""
    rebuilt = shapes.join(rings, "shape", "left").withColumn(
        "polygons", F.expr(polygons)
    )
    keyed = features.withColumn("shape", shape_id()).drop("geometry_json")
    return null_safe_join(keyed, _serialize_shapes(rebuilt), ["shape"], "left").drop(
        "shape", "thinned"
    )


def _serialize_shapes(shapes: DataFrame) -> DataFrame:
    """Serialize `polygons` to `geometry_json`, and add ring and vertex counts and bounds."""
    serialized = shapes.withColumns(
        {
            "geometry_type": F.expr("if(polygons IS NULL, NULL, geometry_type)"),
            "n_rings": count_rings(),
            "positions_after": count_positions(),
            "geometry_json": geometry_json(),
        }
    )
    return serialized.select("*", *bounds()).drop("polygons")


def _split_into_arcs(rings: DataFrame) -> DataFrame:
    """Return one row per ring and arc, with `xs` and `ys` in a canonical direction.

    An arc ends at any ring's start vertex, and at any vertex whose two neighbours differ between
    the rings that share it. Rings that are not `sound` are left unchanged, so all their vertices
    are fixed as arc endpoints.
    """
    prev_hash, next_hash = (
        f"xxhash64(get(xs, i {sign} 1), get(ys, i {sign} 1))" for sign in "-+"
    )
    vertices = rings.selectExpr(
        *RING_KEY, "sound", "xs", "ys", "posexplode(xs) AS (i, x)"
    ).selectExpr(
        *RING_KEY,
        "i",
        "x",
        "ys[i] AS y",
        f"xxhash64(least({prev_hash}, {next_hash}), greatest({prev_hash}, {next_hash})) AS course",
        "i = 0 OR NOT sound AS fixed",
    )
    junctions = (
        vertices.groupBy("x", "y")
        .agg(F.expr("bool_or(fixed) OR min(course) != max(course) AS is_junction"))
        .filter("is_junction")
    )
    split_points = null_safe_join(
        vertices, materialize(junctions), ["x", "y"], "left_semi"
    )
    split_points = split_points.groupBy(*RING_KEY).agg(
        F.expr("sort_array(collect_list(i)) AS cuts")
    )
    slice_exprs = ", ".join(
        f"slice({name}, cuts[n] + 1, cut - cuts[n] + 1) AS {name}"
        for name in ("corners", "xs", "ys")
    )
    arcs = f"transform(slice(cuts, 2, size(cuts)), (cut, n) -> struct(cuts[n] AS start, {slice_exprs}))"
    canonical_coords = {
        axis: F.expr(f"if(reversed, reverse({axis}), {axis})") for axis in ("xs", "ys")
    }
    return (
        rings.join(split_points, RING_KEY)
        .selectExpr(
            *RING_KEY, "sound", "size(cuts) - 1 AS arcs_in_ring", f"inline({arcs})"
        )
        .withColumn(
            "reversed", F.expr("array(reverse(xs), reverse(ys)) < array(xs, ys)")
        )
        .withColumns(canonical_coords)
        .withColumn(
            "arc",
            F.expr("struct(xxhash64(xs, ys) AS high, xxhash64(ys, 0, xs) AS low)"),
        )
    )


def _find_obstacles(arcs: DataFrame, tolerance: float) -> DataFrame:
    """Return the points that constrain each arc's simplification; any on the arc itself pin it.

    These are vertices of other arcs within the tolerance, its own vertices that lie on another arc,
    and its endpoints if another arc also connects them, so it must not collapse to a straight line.
    """
    search_radius = tolerance * 1.001
    point = Point.named("a_")
    segment = Segment.named("b_")
    vertices = arcs.selectExpr("arc", "inline(arrays_zip(xs, ys)) AS (x, y)")
    chains = split_into_chains(arcs).withColumns(
        Box.named().widened(search_radius).columns()
    )
    candidates = join_points_to_boxes(vertices, chains).filter("a_arc != b_arc")
    constrained_arcs = F.when(
        segment.holds(point), F.array("a_arc", "b_arc")
    ).otherwise(F.array("b_arc"))
    nearby_points = (
        explode_segments(
            candidates, "b_", lambda seg: seg.is_near(point.box.widened(search_radius))
        )
        .filter(~segment.ends_at(point) & (segment.distance_to(point) <= search_radius))
        .select(F.explode(constrained_arcs).alias("arc"), point.struct.alias("point"))
    )
    endpoints = [
        Point(F.element_at("xs", end), F.element_at("ys", end)).struct
        for end in (1, -1)
    ]
    shared_endpoints = (
        arcs.withColumn("ends", F.sort_array(F.array(*endpoints)))
        .withColumn("rivals", F.count("*").over(Window.partitionBy("ends")))
        .filter("arcs_in_ring <= 2 OR rivals > 1")
        .selectExpr("arc", "explode(ends) AS point")
    )
    return (
        nearby_points.union(shared_endpoints)
        .groupBy("arc")
        .agg(F.collect_set("point").alias("obstacles"))
    )
