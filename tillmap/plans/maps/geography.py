"""Suburbs, their postcodes and the local government areas (LGAs) they intersect."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmap.functions.geometry import with_polygons
from tillmap.operators.edit_distance import find_similar_texts
from tillmap.operators.joins import skew_safe_left_join
from tillmap.operators.spatial.join import spatial_join
from tillmap.plans.maps.owners import STATE
from tillmap.sources.scratch import materialize_all, self_contained

CROSSWALK_COLUMNS = ["suburb_id", "suburb", "postcode", "lga_id", "lga"]


@self_contained
def suburbs_in_lgas(
    suburbs: DataFrame,
    lgas: DataFrame,
    suburb_chains: DataFrame | None = None,
    shape_pairs: DataFrame | None = None,
) -> DataFrame:
    """Return one row per intersecting suburb and LGA feature, without geometry or properties."""
    suburbs = suburbs.drop("properties").withColumnsRenamed(
        {"row_id": "suburb_row_id", "lc_ply_pid": "suburb_id", "nsw_loca_2": "suburb"}
    )
    lgas = lgas.drop("properties").withColumnsRenamed(
        {"row_id": "lga_row_id", "lg_ply_pid": "lga_id", "nsw_lga__3": "lga"}
    )
    return spatial_join(suburbs, lgas, suburb_chains, shape_pairs).drop("geometry_json")


def with_geometry(df: DataFrame, suburbs: DataFrame) -> DataFrame:
    """Add each row's suburb geometry. Call this last to avoid shuffling geometry in other steps."""
    geometries = suburbs.selectExpr("row_id AS suburb_row_id", "geometry_json")
    return df.join(geometries, "suburb_row_id")


def get_postal_localities(postcodes: DataFrame, state: str = STATE) -> DataFrame:
    """Return the postal list's rows for the given state, as `postcode` and `suburb`."""
    localities = postcodes.filter(F.col("state") == state)
    return localities.selectExpr(
        "row_id AS postcode_row_id", "pcode AS postcode", "locality AS suburb"
    )


def suburb_geography(
    suburbs: DataFrame,
    lgas: DataFrame,
    postcodes: DataFrame,
    state: str = STATE,
    shape_pairs: DataFrame | None = None,
) -> DataFrame:
    """Build a crosswalk with one row per suburb feature, postcode and intersecting LGA.

    Postcodes are joined on the exact suburb name: unmatched suburbs get a null postcode, and
    suburbs that share a name each get all of that name's postcodes. Pass a precomputed
    `find_layer_intersections` result for the two layers as `shape_pairs` to reuse it.
    """
    pairs = suburbs_in_lgas(suburbs, lgas, shape_pairs=shape_pairs)
    return skew_safe_left_join(
        pairs, get_postal_localities(postcodes, state), ["suburb"]
    )


def find_unmapped_suburbs(crosswalk: DataFrame, suburbs: DataFrame) -> DataFrame:
    """Return suburb features that the maps omit or cannot show customers for, with a `reason`."""
    postcode_counts = crosswalk.groupBy(F.col("suburb_row_id").alias("row_id"))
    postcode_counts = postcode_counts.agg(F.count("postcode").alias("postcodes"))
    unmapped = with_polygons(
        suburbs.join(postcode_counts, "row_id", "left").filter("nvl(postcodes, 0) = 0")
    )
    reason = """CASE WHEN polygons IS NULL THEN 'no_geometry'
                     WHEN postcodes IS NULL THEN 'outside_lgas' ELSE 'no_postcode' END AS reason"""
    return unmapped.selectExpr(
        "row_id AS suburb_row_id", "nsw_loca_2 AS suburb", reason
    )


def suggest_suburb_names(
    suburbs: DataFrame, postcodes: DataFrame, state: str = STATE, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest match by edit distance for each suburb name not in the postal list.

    Case and surrounding spaces are ignored. `n_candidates` is the number of equally close matches.
    """
    localities = get_postal_localities(postcodes, state).dropna(subset="suburb")
    localities = localities.groupBy("suburb").agg(F.min("postcode").alias("postcode"))
    names = suburbs.selectExpr("nsw_loca_2 AS suburb").dropna().distinct()
    unmatched = names.join(localities, "suburb", "left_anti")
    unmatched = unmatched.selectExpr("suburb", "upper(trim(suburb)) AS query")
    candidates = localities.groupBy(F.expr("upper(trim(suburb)) AS candidate")).agg(
        F.min(F.struct("suburb", "postcode")).alias("first"),
        F.count("*").alias("spellings"),
    )
    unmatched, candidates = materialize_all(unmatched, candidates)

    min_distance = F.min("distance").over(Window.partitionBy("query"))
    best_matches = (
        find_similar_texts(unmatched, candidates, max_distance)
        .join(candidates, "candidate")
        .withColumn("least", min_distance)
        .filter("distance = least")
        .groupBy("query", "distance")
        .agg(F.min("first").alias("first"), F.sum("spellings").alias("n_candidates"))
    )
    return unmatched.join(best_matches, "query", "left").selectExpr(
        "suburb",
        "first.suburb AS suggestion",
        "distance",
        "nvl(n_candidates, 0) AS n_candidates",
        "first.postcode",
    )
