"""Measurements and validation for the boundary layers."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmap.functions.geometry import bounds, with_measures, with_polygons
from tillmap.operators.joins import null_safe_join
from tillmap.operators.partitioning import ensure_parallelism
from tillmap.operators.spatial.chains import build_boundary_chains, shape_id
from tillmap.operators.spatial.join import find_intersecting_shapes
from tillmap.operators.spatial.overlay import (
    compute_intersection_areas,
    compute_shape_areas,
    find_shared_borders,
)
from tillmap.operators.spatial.validity import with_verdict
from tillmap.session import run_concurrently
from tillmap.sources.scratch import materialize


def validate_layers(layers: dict[str, DataFrame]) -> DataFrame:
    """Return the geometry validation result for every feature in the given layers."""
    features = [
        layer.select(F.lit(name).alias("layer"), "row_id", "geometry_json")
        for name, layer in layers.items()
    ]
    return with_verdict(reduce(DataFrame.union, features)).drop("geometry_json")


def measure_features(features: DataFrame) -> DataFrame:
    """Compute each feature's area, perimeter, centroid and bounds, in planar degrees."""
    measured = with_measures(with_polygons(ensure_parallelism(features)))
    return measured.select(
        "row_id", "area", "perimeter", "centroid_lon", "centroid_lat", *bounds()
    )


def compute_overlap_shares(suburbs: DataFrame, lgas: DataFrame) -> DataFrame:
    """Compute the `share` of each suburb's area that lies in each LGA it intersects.

    `is_primary` marks each suburb's largest share. Shares are rounded to nine decimal places, so
    that floating-point noise neither breaks a tie nor makes touching shapes appear to overlap.
    """
    suburb_chains, lga_chains = run_concurrently(
        suburbs.sparkSession,
        lambda: build_boundary_chains(suburbs),
        lambda: build_boundary_chains(lgas),
    )
    share_expr = "if(area > 0, round(least(greatest(common_area / area, 0), 1), 9), NULL) AS share"
    shares = (
        compute_intersection_areas(
            suburb_chains,
            lga_chains,
            find_intersecting_shapes(suburb_chains, lga_chains),
        )
        .join(compute_shape_areas(suburb_chains).toDF("a_shape", "area"), "a_shape")
        .join(_select_shape_ids(lgas).toDF("lga_row_id", "b_shape"), "b_shape")
        .join(_select_shape_ids(suburbs).toDF("suburb_row_id", "a_shape"), "a_shape")
    )
    shares = materialize(shares.selectExpr("suburb_row_id", "lga_row_id", share_expr))
    primary_lgas = shares.groupBy("suburb_row_id").agg(
        F.expr("min_by(lga_row_id, (-nvl(share, -1), lga_row_id)) AS primary_row_id")
    )
    return null_safe_join(shares, primary_lgas, ["suburb_row_id"]).selectExpr(
        *shares.columns, "lga_row_id = primary_row_id AS is_primary"
    )


def compute_adjacency(features: DataFrame) -> DataFrame:
    """Return each pair of features that share a point, with the length of their shared border."""
    pairs = find_shared_borders(build_boundary_chains(features))
    for side in "ab":
        pairs = pairs.join(
            _select_shape_ids(features).toDF(side, f"{side}_shape"), f"{side}_shape"
        )
    return pairs.filter("a_shape != b_shape OR a < b").selectExpr(
        "least(a, b) AS row_id_a", "greatest(a, b) AS row_id_b", "shared_length"
    )


def _select_shape_ids(features: DataFrame) -> DataFrame:
    return features.select("row_id", shape_id())
