"""Polygon geometry as nested arrays.

`polygons` is an array of polygons, each an array of rings with the shell first, each an array of
[x, y] positions. A Polygon is stored as a single-element array. Coordinates are planar.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmap.functions.columns import (
    STRICT_JSON_OPTIONS,
    prevent_inlining,
    parse_strict_json,
)

POLYGONS_TYPE = "array<array<array<array<double>>>>"
BOUNDS_COLUMNS = ["min_lon", "min_lat", "max_lon", "max_lat"]

_POSITIONS_EXPR = "flatten(flatten(polygons))"


def with_geometry_type(features_df: DataFrame) -> DataFrame:
    """Extract `geometry_type` from `geometry_json`, or null if the text is not a JSON object."""
    parsed = parse_strict_json(F.col("geometry_json"), "struct<type: string>")
    geometry_type = F.expr("if(geometry_type.complete, geometry_type.body.type, NULL)")
    parsed_df = features_df.withColumn("geometry_type", prevent_inlining(parsed))
    return parsed_df.withColumn("geometry_type", geometry_type)


def with_polygons(features_df: DataFrame) -> DataFrame:
    """Parse `geometry_json` into `geometry_type` and `polygons`.

    `polygons` is null unless the text is a non-empty Polygon or MultiPolygon whose coordinates
    are all finite.
    """
    polygon = F.from_json(
        "geometry_json", "coordinates array<array<array<double>>>", STRICT_JSON_OPTIONS
    )
    multipolygon = F.from_json(
        "geometry_json", f"coordinates {POLYGONS_TYPE}", STRICT_JSON_OPTIONS
    )
    parsed = F.when(
        F.expr("geometry_type = 'Polygon'"), F.array(polygon["coordinates"])
    ).when(F.expr("geometry_type = 'MultiPolygon'"), multipolygon["coordinates"])
    all_finite = f"forall({_POSITIONS_EXPR}, p -> abs(get(p, 0)) + abs(get(p, 1)) < double('inf'))"
    validated = F.expr(
        f"if(size({_POSITIONS_EXPR}) > 0 AND {all_finite}, polygons, NULL)"
    )
    return (
        with_geometry_type(features_df)
        .withColumn("polygons", prevent_inlining(parsed))
        .withColumn("polygons", prevent_inlining(validated))
    )


def geometry_json() -> Column:
    """Serialize `geometry_type` and `polygons` to GeoJSON, or null if `polygons` is null."""
    return F.expr(
        """concat('{"type":"', geometry_type, '","coordinates":',
                  if(geometry_type = 'Polygon', to_json(polygons[0]), to_json(polygons)), '}')"""
    )


def count_rings() -> Column:
    return F.expr("array_size(flatten(polygons))")


def count_positions() -> Column:
    """Count the positions in `polygons`, including closing and duplicate positions."""
    return F.expr(f"array_size({_POSITIONS_EXPR})")


def bounds() -> list[Column]:
    """Return the bounding box of `polygons` as the columns named in `BOUNDS_COLUMNS`."""
    exprs = [
        F.expr(f"{func_name}(transform({_POSITIONS_EXPR}, p -> p[{axis}]))")
        for func_name in ("array_min", "array_max")
        for axis in (0, 1)
    ]
    return [expr.alias(name) for expr, name in zip(exprs, BOUNDS_COLUMNS)]


def with_measures(polygons_df: DataFrame) -> DataFrame:
    """Add the `area`, `perimeter` and centroid of `polygons`, subtracting the area of holes."""

    def sum_over_rings(measure: str) -> Column:
        return F.expr(
            f"aggregate(_rings.{measure}, 0d, (sum, value) -> sum + nvl(value, 0d))"
        )

    ring_measures = F.flatten(
        F.transform("polygons", lambda polygon: F.transform(polygon, _measure_ring))
    )
    area = F.col("area")
    centroid = {
        "centroid_lon": F.when(area > 0, sum_over_rings("moment_x") / area),
        "centroid_lat": F.when(area > 0, sum_over_rings("moment_y") / area),
    }
    return (
        polygons_df.withColumn("_rings", prevent_inlining(ring_measures))
        .withColumns(
            {"area": sum_over_rings("area"), "perimeter": sum_over_rings("length")}
        )
        .withColumns(centroid)
        .drop("_rings")
    )


def _measure_ring(ring: Column, number: Column) -> Column:
    """Compute a ring's `length`, shoelace `area` and moments of area.

    The area and moments are negated for holes. Sums use coordinates relative to the ring's first
    position, because products of absolute coordinates would lose precision on a small ring.
    """
    origin = F.get(ring, 0)
    field_names = ("x", "y", "length", "cross", "moment_x", "moment_y")

    def make_accumulator(*values: Column) -> Column:
        return F.struct(
            *[value.alias(name) for name, value in zip(field_names, values)]
        )

    def accumulate(acc: Column, position: Column) -> Column:
        x = position[0] - origin[0]
        y = position[1] - origin[1]
        cross = acc["x"] * y - x * acc["y"]
        return make_accumulator(
            x,
            y,
            acc["length"] + F.hypot(x - acc["x"], y - acc["y"]),
            acc["cross"] + cross,
            acc["moment_x"] + cross * (acc["x"] + x),
            acc["moment_y"] + cross * (acc["y"] + y),
        )

    def finish(acc: Column) -> Column:
        sign = F.sign(acc["cross"]) * F.when(number == 0, 1).otherwise(-1)
        area = sign * acc["cross"] / 2
        return F.struct(
            (acc["length"] + F.hypot(acc["x"], acc["y"])).alias("length"),
            area.alias("area"),
            (area * origin[0] + sign * acc["moment_x"] / 6).alias("moment_x"),
            (area * origin[1] + sign * acc["moment_y"] / 6).alias("moment_y"),
        )

    return F.aggregate(
        ring, make_accumulator(*[F.lit(0.0)] * len(field_names)), accumulate, finish
    )
