"""Compute the union of many polygons by cancelling their shared boundaries.

Every segment is oriented with the polygon's interior on its left. A shared boundary then appears
once in each direction and cancels out in an aggregation. This leaves the outline, plus boundaries
whose vertices do not match exactly; those are split at their intersections and dropped if a polygon
lies to their right. The remaining edges are range-partitioned by key and x and merged into paths.
Only those paths are collected into the single output row for each group.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmap.functions.geometry import POLYGONS_TYPE
from tillmap.functions.planar import SEGMENT_COLUMNS, Point, Segment
from tillmap.operators.spatial.chains import find_enclosing_polygons, explode_segments
from tillmap.operators.spatial.grid import find_overlapping_pairs
from tillmap.operators.spatial.tracing import merge_edges_into_paths, trace_polygons
from tillmap.sources.scratch import materialize

# Both are in degrees and far below a millimetre. A vertex within the tolerance counts as lying on
# an edge, and point-in-polygon probes are offset from the edge by 100 times that distance.
_ON_EDGE_TOLERANCE = 1e-12
_PROBE_OFFSET = 1e-10


def dissolve(chains: DataFrame, key: str) -> DataFrame:
    """Return the union of the shapes for each `key`, given the chains of valid shapes.

    The result includes `geometry_type`, `polygons`, `area` and `perimeter`.
    """
    unmatched = materialize(_cancel_shared_segments(explode_segments(chains), key))
    edges = materialize(
        _cancel_shared_segments(_split_at_intersections(unmatched, key), key)
    )
    outline = edges.join(
        _find_interior_edges(edges, chains, key), [key, *SEGMENT_COLUMNS], "left_anti"
    )
    outline = materialize(outline.select(key, *SEGMENT_COLUMNS))

    schema = f"{outline.select(key).schema.toDDL()}, path array<double>"
    paths = outline.repartitionByRange(key, "x1").mapInArrow(_build_paths, schema)
    polygons = F.arrow_udf(_build_polygons, POLYGONS_TYPE)(F.collect_list("path"))
    dissolved = paths.groupBy(key).agg(polygons.alias("polygons"))
    geometry_type = F.expr("if(size(polygons) = 1, 'Polygon', 'MultiPolygon')")
    return dissolved.withColumn("geometry_type", geometry_type).join(
        _compute_area_and_perimeter(outline, key), key
    )


def _compute_area_and_perimeter(outline: DataFrame, key: str) -> DataFrame:
    """Compute area and perimeter per `key`, offsetting x by its minimum to keep small areas precise."""
    min_x_by_key = materialize(outline.groupBy(key).agg(F.min("x1").alias("west")))
    area = F.expr("sum((x1 - west + (x2 - west)) * (y2 - y1)) / 2 AS area")
    perimeter = F.expr("sum(hypot(x2 - x1, y2 - y1)) AS perimeter")
    return outline.join(min_x_by_key, key).groupBy(key).agg(area, perimeter)


def _build_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := [batch for batch in batches if batch.num_rows]:
        partition = pa.concat_batches(batches)
        keys = partition[0]
        edges = np.column_stack([partition[name] for name in SEGMENT_COLUMNS])
        first_edges, sizes, vertices = merge_edges_into_paths(
            keys.dictionary_encode().indices.to_numpy(), edges
        )
        paths = _to_list_array(pa.array(vertices.ravel()), 2 * sizes)
        yield pa.record_batch(
            [keys.take(first_edges), paths], [partition.schema.names[0], "path"]
        )


def _build_polygons(outlines: pa.Array) -> pa.Array:
    shapes = [
        trace_polygons(
            paths.values.flatten().to_numpy().reshape(-1, 2),
            paths.values.value_lengths().to_numpy() // 2,
        )
        for paths in outlines
    ]
    polygons = [polygon for shape in shapes for polygon in shape]
    rings = [ring for polygon in polygons for ring in polygon]
    vertices = np.concatenate([np.empty((0, 2)), *rings])
    nested = _to_list_array(pa.array(vertices.ravel()), np.full(len(vertices), 2))
    for level in (rings, polygons, shapes):
        nested = _to_list_array(nested, list(map(len, level)))
    return nested


def _to_list_array(values: pa.Array, sizes: np.ndarray | list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), values)


def _cancel_shared_segments(segments: DataFrame, key: str) -> DataFrame:
    """Merge equal segments and drop those whose `turn` (left minus right polygon count) sums to 0."""
    edge, turn = Segment.named(), F.col("turn")

    def orient_edge(is_forward: Column) -> dict[str, Column]:
        forward_cols = edge.columns() | {"turn": turn}
        reversed_cols = edge.reversed().columns() | {"turn": -turn}
        return {
            name: F.when(is_forward, forward_cols[name]).otherwise(reversed_cols[name])
            for name in forward_cols
        }

    normalized = segments.withColumns(orient_edge(edge.start.struct < edge.end.struct))
    aggregated = normalized.groupBy(key, *SEGMENT_COLUMNS).agg(
        F.sum(turn).alias("turn")
    )
    return aggregated.filter(turn != 0).withColumns(orient_edge(turn > 0))


def _split_at_intersections(edges: DataFrame, key: str) -> DataFrame:
    """Split each edge wherever another edge crosses it or has an endpoint on it."""
    edge, point = Segment.named(), Point.named()
    sortable_point = F.struct(edge.fraction_to(point), point.struct.alias("point"))
    split_points = (
        _find_intersection_points(edges, key)
        .filter(~edge.ends_at(point))
        .groupBy(key, *SEGMENT_COLUMNS)
        .agg(F.sort_array(F.collect_set(sortable_point))["point"].alias("cuts"))
    )
    interior_points = F.expr("nvl(cuts, array())")
    subsegments = F.arrays_zip(
        F.array_prepend(interior_points, edge.start.struct),
        F.array_append(interior_points, edge.end.struct),
    )
    return (
        edges.join(split_points, [key, *SEGMENT_COLUMNS], "left")
        .select(key, "turn", F.inline(subsegments).alias("start", "stop"))
        .selectExpr(
            key,
            "turn",
            "start.x AS x1",
            "start.y AS y1",
            "stop.x AS x2",
            "stop.y AS y2",
        )
    )


def _find_intersection_points(edges: DataFrame, key: str) -> DataFrame:
    """Pair each edge with every point where another edge crosses it or has an endpoint on it."""
    boxes = edges.fillna(0.0, SEGMENT_COLUMNS).withColumns(
        Segment.named().box.widened(_ON_EDGE_TOLERANCE).columns()
    )
    a, b = Segment.named("a_"), Segment.named("b_")
    endpoint_checks = [(a, b.start), (a, b.end), (b, a.start), (b, a.end)]
    pairs = find_overlapping_pairs(boxes, SEGMENT_COLUMNS, [key]).withColumns(
        {
            "ends_on": F.array(
                *[
                    edge.holds(endpoint, _ON_EDGE_TOLERANCE)
                    for edge, endpoint in endpoint_checks
                ]
            ),
            "crossed": a.crosses(b),
            **a.crossing_with(b).columns(),
        }
    )
    is_proper_crossing = F.expr("crossed AND NOT array_contains(ends_on, true)")
    candidates = [
        (edge, endpoint, F.col("ends_on")[i])
        for i, (edge, endpoint) in enumerate(endpoint_checks)
    ]
    candidates += [(edge, Point.named(), is_proper_crossing) for edge in (a, b)]
    values = [
        value
        for edge, point, condition in candidates
        for value in (*edge.columns().values(), point.x, point.y, condition)
    ]
    stacked = F.stack(F.lit(len(candidates)), *values).alias(
        *SEGMENT_COLUMNS, "x", "y", "applies"
    )
    return pairs.select(F.col(f"a_{key}").alias(key), stacked).filter("applies")


def _find_interior_edges(edges: DataFrame, chains: DataFrame, key: str) -> DataFrame:
    edge = Segment.named()
    midpoint = edge.at(0.5)
    scale = _PROBE_OFFSET / F.hypot(edge.dx, edge.dy)
    probe_point = Point(midpoint.x + edge.dy * scale, midpoint.y - edge.dx * scale)
    probes = edges.select(key, *SEGMENT_COLUMNS).withColumns(probe_point.columns())
    return find_enclosing_polygons(probes, chains, [key])
