"""Queries on the customer report and the customer maps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmap.operators.spatial.simplify import TOLERANCE
from tillmap.plans.maps import (
    customer_maps,
    geography,
    hotspots,
    models,
    owners,
    regions,
)
from tillmap.plans.maps.geography import CROSSWALK_COLUMNS
from tillmap.plans.maps.owners import BRANDS, STATE
from tillmap.queries.inputs import LAYERS, resolve_output_dir, read_report
from tillmap.sources.scratch import materialize
from tillmap.sources.tables import read_tables
from tillmap.sources.versions import publish_table


def suburb_geography(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state: str = STATE,
) -> DataFrame:
    """Build the suburb, postcode and LGA crosswalk and publish it as a table with geometry.

    Postcodes are joined on exact suburb name and LGAs on spatial intersection. Rows are not
    deduplicated, and suburbs that intersect no LGA are dropped.
    """
    suburbs, lgas, postcodes = read_tables(spark, data_dir, *LAYERS, "postcodes")
    crosswalk = geography.suburb_geography(suburbs, lgas, postcodes, state)
    layer = geography.with_geometry(crosswalk, suburbs)
    return publish_table(layer, resolve_output_dir(spark, output_dir)).select(
        *CROSSWALK_COLUMNS
    )


def customer_density(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state: str = STATE,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Count distinct customers per postcode and publish a simplified suburb map layer.

    Each owner is counted once, in the postcode of their first row. The postcode total is repeated
    on each of its crosswalk rows, so `postcode_count` must not be summed.
    """
    suburbs, crosswalk, report = _read_map_inputs(spark, data_dir, state)
    customer_counts = customer_maps.customer_density(crosswalk, report, state)
    layer = customer_maps.with_map_geometry(
        materialize(customer_counts), suburbs, tolerance
    )
    published = publish_table(layer, resolve_output_dir(spark, output_dir))
    return published.select(*CROSSWALK_COLUMNS, "postcode_count")


def dominant_franchise(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state: str = STATE,
    brands: Sequence[str] = BRANDS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Find the most frequent franchise per postcode and publish a simplified suburb map layer.

    Every report row is counted, and ties are broken alphabetically. `NONE` covers all unlisted
    franchises and postcodes with no report rows.
    """
    suburbs, crosswalk, report = _read_map_inputs(spark, data_dir, state)
    top_franchises = customer_maps.dominant_franchise(crosswalk, report, state, brands)
    layer = customer_maps.with_map_geometry(
        materialize(top_franchises), suburbs, tolerance
    )
    return publish_table(layer, resolve_output_dir(spark, output_dir)).select(
        *CROSSWALK_COLUMNS, "franchise"
    )


def lga_franchise_mix(
    spark: SparkSession,
    data_dir: str,
    state: str = STATE,
    brands: Sequence[str] = BRANDS,
) -> DataFrame:
    """Aggregate both customer maps by LGA, deduplicating postcodes within each LGA.

    A postcode that spans several LGAs is counted in full in each.
    """
    _, crosswalk, report = _read_map_inputs(spark, data_dir, state)
    return customer_maps.lga_franchise_mix(crosswalk, report, state, brands)


def approx_lga_owners(
    spark: SparkSession, data_dir: str, state: str = STATE
) -> DataFrame:
    """Estimate the number of distinct owners who have ever had an address in each LGA.

    Unlike the map, this uses all of an owner's rows, so it includes historical addresses.
    """
    _, crosswalk, report = _read_map_inputs(spark, data_dir, state)
    return customer_maps.lga_owners(crosswalk, report, state)


def suburb_customer_shares(
    spark: SparkSession, data_dir: str, state: str = STATE
) -> DataFrame:
    """Allocate customers to suburbs as an additive measure.

    A postcode's customers are split equally among its suburb names on the map.
    """
    _, crosswalk, report = _read_map_inputs(spark, data_dir, state)
    return customer_maps.suburb_shares(crosswalk, report, state)


def postcode_area_density(
    spark: SparkSession, data_dir: str, state: str = STATE
) -> DataFrame:
    """Compute customers per square kilometre by postcode, binned into quintiles for map shading.

    A suburb's area is split equally among its postcodes. Shade 1 has the lowest density.
    """
    tables = read_tables(
        spark, data_dir, "suburb_boundaries", "postcodes", "customer_report"
    )
    return customer_maps.area_density(*tables, state)


def customer_hotspots(
    spark: SparkSession, data_dir: str, state: str = STATE
) -> DataFrame:
    """Find postcodes whose neighbourhoods have unusually high or low customer counts.

    `z_score` is the Getis-Ord statistic of the neighbourhood. A postcode is `hot` above 1.96 and
    `cold` below -1.96.
    """
    tables = read_tables(spark, data_dir, *LAYERS, "postcodes", "customer_report")
    return hotspots.find_customer_hotspots(*tables, state)


def unmapped_postcodes(
    spark: SparkSession, data_dir: str, state: str = STATE
) -> DataFrame:
    """Find postcodes whose customers are missing from the map.

    `reason` identifies the first step that drops the postcode: `unknown_postcode`,
    `not_listed_in_state`, `no_boundary` or `outside_lgas`.
    """
    tables = read_tables(spark, data_dir, *LAYERS, "postcodes", "customer_report")
    suburbs, lgas, postcodes, report = tables
    crosswalk = geography.suburb_geography(suburbs, lgas, postcodes, state)
    return customer_maps.unmapped_postcodes(
        crosswalk, report, suburbs, postcodes, state
    )


def unmapped_suburbs(
    spark: SparkSession, data_dir: str, state: str = STATE
) -> DataFrame:
    """Find suburbs that are missing from the map or cannot be joined to customers.

    `reason` is `no_geometry`, `outside_lgas` or `no_postcode`.
    """
    suburbs, lgas, postcodes = read_tables(spark, data_dir, *LAYERS, "postcodes")
    crosswalk = geography.suburb_geography(suburbs, lgas, postcodes, state)
    return geography.find_unmapped_suburbs(crosswalk, suburbs)


def suburb_name_suggestions(
    spark: SparkSession, data_dir: str, state: str = STATE
) -> DataFrame:
    """Suggest the closest postal name for each suburb name that has no postcode.

    Candidates must be within an edit distance of two, ignoring case and surrounding spaces.
    Suggestions with `n_candidates` greater than one need manual review.
    """
    suburbs, postcodes = read_tables(spark, data_dir, "suburb_boundaries", "postcodes")
    return geography.suggest_suburb_names(suburbs, postcodes, state)


def postcode_clusters(
    spark: SparkSession, data_dir: str, state: str = STATE
) -> DataFrame:
    """Group postcodes that share suburb names into clusters with additive customer counts.

    Each cluster is identified by its lowest postcode, and its totals are repeated on every row.
    """
    postcodes, report = read_tables(spark, data_dir, "postcodes", "customer_report")
    return regions.find_postcode_clusters(postcodes, report, state)


def first_row_per_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's first report row, which determines their location on the map.

    Rows without an owner ID are treated as one owner. `n_rows` is the owner's total row count.
    """
    return owners.get_first_owner_rows(read_report(spark, data_dir))


def franchise_ranking(
    spark: SparkSession,
    data_dir: str,
    state: str = STATE,
    brands: Sequence[str] = BRANDS,
) -> DataFrame:
    """Rank franchises by row count within each postcode to show the top franchise's margin.

    `place` is the rank within the postcode, and `sort_position` is the global row position.
    """
    return owners.rank_franchises(read_report(spark, data_dir), state, brands)


def owner_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count owners' postcode changes in report order, which the map does not show.

    A move is a pair of consecutive rows for the same owner with different postcodes.
    """
    return owners.count_owner_moves(read_report(spark, data_dir))


def franchise_cross_ownership(
    spark: SparkSession,
    data_dir: str,
    state: str = STATE,
    brands: Sequence[str] = BRANDS,
) -> DataFrame:
    """Count the owners shared by each pair of franchises.

    `share` is the fraction of the first franchise's owners who also hold the second.
    """
    return owners.count_cross_ownership(read_report(spark, data_dir), state, brands)


def postcode_segments(
    spark: SparkSession,
    data_dir: str,
    state: str = STATE,
    brands: Sequence[str] = BRANDS,
) -> DataFrame:
    """Cluster postcodes by their full franchise distribution rather than the top franchise alone.

    Postcodes with fewer than ten report rows are excluded as too noisy. `distance` is measured from
    a postcode's franchise shares to its segment's centroid.
    """
    return models.segment_postcodes(read_report(spark, data_dir), state, brands)


def franchise_prediction(
    spark: SparkSession, data_dir: str, brands: Sequence[str] = BRANDS
) -> DataFrame:
    """Predict missing franchises, holding out 20% of the labelled rows as a test set.

    The map counts rows without a franchise as `NONE`. `role` is `fill` for those rows and `test`
    for holdout rows, whose `actual` franchise can be used to evaluate the model.
    """
    is_holdout = F.col("row_id") % 5 == 0
    return models.predict_franchises(read_report(spark, data_dir), is_holdout, brands)


def _read_map_inputs(
    spark: SparkSession, data_dir: str, state: str
) -> tuple[DataFrame, ...]:
    """Return the suburb layer, its crosswalk and the customer report."""
    tables = read_tables(spark, data_dir, *LAYERS, "postcodes", "customer_report")
    suburbs, lgas, postcodes, report = tables
    return suburbs, geography.suburb_geography(suburbs, lgas, postcodes, state), report
