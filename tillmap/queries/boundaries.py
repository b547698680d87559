"""Queries on the boundary layers."""

from pyspark.sql import DataFrame, SparkSession

from tillmap.operators.spatial.simplify import TOLERANCE, simplify, simplify_layer
from tillmap.plans.maps import boundaries, geography, map_exports
from tillmap.queries.inputs import LAYERS, resolve_output_dir, read_suburbs
from tillmap.sources.tables import read_tables

_SIZE_COLUMNS = ["geometry_type", "n_rings", "positions_before", "positions_after"]


def spatial_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all suburb-LGA pairs whose polygons intersect, even at a single point.

    A polygon inside a hole does not intersect, and features without geometry never match.
    """
    pairs = geography.suburbs_in_lgas(*read_tables(spark, data_dir, *LAYERS))
    return pairs.select("suburb_row_id", "lga_row_id", "suburb", "lga")


def suburb_lga_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each suburb's area share per intersecting LGA, to distinguish overlap from touching.

    `is_primary` flags the LGA with the largest share, for reports that need exactly one.
    """
    return boundaries.compute_overlap_shares(*read_tables(spark, data_dir, *LAYERS))


def suburb_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of adjacent suburbs with the length of their shared border.

    Each pair appears once. Suburbs that touch only at a point have a shared length of 0.
    """
    return boundaries.compute_adjacency(read_suburbs(spark, data_dir))


def boundary_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every suburb and LGA geometry to catch invalid ones before they are used.

    The result is `valid` or the first error among `missing`, `unreadable`, `bad_ring`,
    `self_intersection`, `bad_hole` and `overlapping_polygons`.
    """
    suburbs, lgas = read_tables(spark, data_dir, *LAYERS)
    return boundaries.validate_layers({"suburb": suburbs, "lga": lgas})


def boundary_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each suburb's area, perimeter, centroid and bounding box for labels and map extents."""
    return boundaries.measure_features(read_suburbs(spark, data_dir))


def simplify_boundaries(
    spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Simplify each suburb's geometry to reduce map size, preserving validity.

    Every removed vertex is within `tolerance` of the simplified boundary. Suburbs are simplified
    independently, so slivers can appear between neighbours.
    """
    simplified = simplify(read_suburbs(spark, data_dir), tolerance)
    return simplified.select("row_id", *_SIZE_COLUMNS, "geometry_json")


def simplify_shared_borders(
    spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Simplify the suburb layer as a whole, without creating slivers or gaps between neighbours.

    Shared borders keep the same vertices on both sides. This retains slightly more vertices and
    is much more expensive than `simplify_boundaries`.
    """
    simplified = simplify_layer(read_suburbs(spark, data_dir), tolerance)
    return simplified.select("row_id", *_SIZE_COLUMNS, "geometry_json")


def map_tile_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the suburb layer as web map tiles, so that clients load only the visible area.

    Each suburb is written unclipped to every tile that its bounding box intersects. Returns the
    size of each tile.
    """
    return map_exports.export_tiles(
        read_suburbs(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
