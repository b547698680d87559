"""Queries on the sales territories."""

from pyspark.sql import DataFrame, SparkSession

from tillmap.functions.money import money_as_double
from tillmap.plans.maps import map_exports, rebalancing, regions, territories
from tillmap.plans.maps.geography import with_geometry
from tillmap.plans.maps.owners import STATE
from tillmap.plans.maps.territories import RULES, TerritoryRules
from tillmap.plans.payments.ledger_files import dated_entries
from tillmap.queries.inputs import LAYERS, resolve_output_dir
from tillmap.sources.tables import read_tables
from tillmap.sources.versions import publish_table

_MAP_TABLES = (*LAYERS, "territory_lists")


def sales_territories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TerritoryRules = RULES,
    state: str = STATE,
) -> DataFrame:
    """Assign each locality a territory and colour, and publish them as a table with geometry.

    There is one row per locality and intersecting LGA. All localities with the same name get the
    highest-priority territory that lists any of their LGAs.
    """
    suburbs, lgas, territory_lists = read_tables(spark, data_dir, *_MAP_TABLES)
    assignments = territories.sales_territories(
        suburbs, lgas, territory_lists, rules, state
    )
    return publish_table(
        with_geometry(assignments, suburbs), resolve_output_dir(spark, output_dir)
    ).select(
        "suburb_row_id",
        "lga_row_id",
        "loc_pid",
        "suburb",
        "lga",
        "territory",
        "color_code",
    )


def territory_members(
    spark: SparkSession, data_dir: str, rules: TerritoryRules = RULES
) -> DataFrame:
    """List each territory's locality names, identifying those in multiple territories.

    Membership is reported before priority rules and locality exclusions are applied.
    """
    return territories.territory_members(
        *read_tables(spark, data_dir, *_MAP_TABLES), rules
    )


def territory_list_audit(
    spark: SparkSession, data_dir: str, rules: TerritoryRules = RULES
) -> DataFrame:
    """Find territory list entries that have no effect, such as misspelt names.

    `problem` is `unknown_list`, `repeated`, `misspelt`, `not_on_map`, `excluded` or `outranked`.
    """
    return territories.audit_lists(*read_tables(spark, data_dir, *_MAP_TABLES), rules)


def namesake_conflicts(
    spark: SparkSession, data_dir: str, rules: TerritoryRules = RULES
) -> DataFrame:
    """Find localities that inherit their territory from another locality with the same name.

    `own_territory` is the assignment without the name collision, and `cause_row_id` identifies the
    conflicting locality.
    """
    assignments = territories.sales_territories(
        *read_tables(spark, data_dir, *_MAP_TABLES), rules
    )
    return territories.namesake_conflicts(assignments, rules)


def territory_customer_counts(
    spark: SparkSession,
    data_dir: str,
    rules: TerritoryRules = RULES,
    state: str = STATE,
) -> DataFrame:
    """Count customers by territory and franchise, including each customer exactly once.

    A postcode gets the highest-priority territory among its locality names, or else `Unmapped`.
    """
    postcodes, report, *tables = read_tables(
        spark, data_dir, "postcodes", "customer_report", *_MAP_TABLES
    )
    assignments = territories.sales_territories(*tables, rules)
    return territories.territory_customers(assignments, postcodes, report, state)


def territory_revenue(
    spark: SparkSession,
    data_dir: str,
    rules: TerritoryRules = RULES,
    state: str = STATE,
) -> DataFrame:
    """Aggregate each branch's monthly Shopify revenue by billing address territory.

    Only Shopify orders include an address. Payments with no matching territory are reported as
    `Unmapped` so that the totals reconcile with the ledger.
    """
    postcodes, history, orders, *tables = read_tables(
        spark, data_dir, "postcodes", "ledger_history", "shopify_orders", *_MAP_TABLES
    )
    assignments = territories.sales_territories(*tables, rules)
    entries = dated_entries(history)
    revenue = territories.territory_revenue(
        assignments, postcodes, entries, orders, state
    )
    return money_as_double(revenue)


def territory_regions(
    spark: SparkSession, data_dir: str, rules: TerritoryRules = RULES
) -> DataFrame:
    """Find each territory's contiguous regions (connected components) to reveal exclaves.

    A region is identified by its lowest locality row ID. `is_main` flags each territory's largest.
    """
    graph = regions.build_locality_graph(
        *read_tables(spark, data_dir, *_MAP_TABLES), rules
    )
    return regions.find_territory_regions(graph)


def nearest_territory(
    spark: SparkSession, data_dir: str, rules: TerritoryRules = RULES
) -> DataFrame:
    """Find the nearest territory to each unassigned locality by hops in the adjacency graph.

    Ties are broken by territory priority. Localities with no reachable territory get nulls.
    """
    graph = regions.build_locality_graph(
        *read_tables(spark, data_dir, *_MAP_TABLES), rules
    )
    return regions.find_nearest_territory(graph, rules)


def territory_outlines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TerritoryRules = RULES,
) -> DataFrame:
    """Export the outline of each contiguous territory region as GeoJSON.

    Boundaries between localities are dissolved, and enclaves become holes. A region that contains
    an invalid geometry gets no outline.
    """
    graph = regions.build_locality_graph(
        *read_tables(spark, data_dir, *_MAP_TABLES), rules
    )
    outlines = regions.build_territory_outlines(graph)
    return map_exports.export_outlines(outlines, resolve_output_dir(spark, output_dir))


def territory_rebalancing(
    spark: SparkSession,
    data_dir: str,
    rules: TerritoryRules = RULES,
    state: str = STATE,
) -> DataFrame:
    """Propose border locality reassignments that balance the two territories' customer counts.

    Every locality in either territory is listed with its current and proposed assignment. Moves
    never split a region or create an exclave, so areas not connected to the other territory are
    never reassigned. `even` is false if the resulting counts differ by more than 0.5%.
    """
    postcodes, report, *tables = read_tables(
        spark, data_dir, "postcodes", "customer_report", *_MAP_TABLES
    )
    graph = regions.build_locality_graph(*tables, rules)
    loads = rebalancing.compute_locality_loads(graph, postcodes, report, state)
    return rebalancing.rebalance(graph, loads, rules)
