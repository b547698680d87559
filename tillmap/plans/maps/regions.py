"""Connectivity analysis: contiguous territory regions and postcode clusters."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmap.functions.geometry import geometry_json
from tillmap.functions.money import total
from tillmap.operators.graph import (
    symmetrize_edges,
    connected_components,
    nearest_sources,
)
from tillmap.operators.joins import null_safe_join
from tillmap.operators.spatial.chains import build_boundary_chains, shape_id
from tillmap.operators.spatial.dissolve import dissolve
from tillmap.operators.spatial.join import find_adjacent_shapes
from tillmap.operators.spatial.validity import judge_shapes
from tillmap.plans.maps.geography import get_postal_localities
from tillmap.plans.maps.owners import STATE, customers_by_postcode
from tillmap.plans.maps.territories import RULES, TerritoryRules, sales_territories
from tillmap.session import run_concurrently
from tillmap.sources.scratch import materialize, materialize_all


@dataclass(frozen=True)
class LocalityGraph:
    """Adjacency graph of the localities in `sales_territories`.

    Duplicate features within a territory share one `node`, identified by their lowest row ID, so
    there are no edges between them. `localities` maps each row to its node and its `shape` in
    `chains`. `nodes` holds each node's territory `rank` and Z-order index (`place`). `links` holds
    the edges between nodes `a` and `b`, with their ranks `a_rank` and `b_rank`.
    """

    localities: DataFrame
    nodes: DataFrame
    links: DataFrame
    chains: DataFrame


def build_locality_graph(
    localities: DataFrame,
    lgas: DataFrame,
    territory_lists: DataFrame,
    rules: TerritoryRules = RULES,
) -> LocalityGraph:
    chains = build_boundary_chains(localities)

    def assign_territories() -> tuple[DataFrame, DataFrame]:
        assigned = sales_territories(
            localities, lgas, territory_lists, rules, locality_chains=chains
        )
        shapes = localities.select("row_id", shape_id()).toDF("suburb_row_id", "shape")
        assignments = assigned.select(
            "suburb_row_id", "suburb", "rank", "territory"
        ).distinct()
        assignments = materialize(assignments.join(shapes, "suburb_row_id"))
        nodes = assignments.groupBy("shape", "rank").agg(
            F.min("suburb_row_id").alias("node")
        )
        return assignments, materialize(nodes.join(_compute_z_order(chains), "shape"))

    (assignments, nodes), adjacent_shapes = run_concurrently(
        localities.sparkSession,
        assign_territories,
        lambda: materialize(find_adjacent_shapes(chains)),
    )
    edges = adjacent_shapes.union(nodes.select("shape", "shape"))
    for side in "ab":
        endpoints = nodes.select("shape", "node", "rank").toDF(
            f"{side}_shape", side, f"{side}_rank"
        )
        edges = edges.join(endpoints, f"{side}_shape")
    locality_nodes, edges = materialize_all(
        assignments.join(nodes.drop("place"), ["shape", "rank"]),
        edges.filter("a != b").select("a", "b", "a_rank", "b_rank"),
    )
    return LocalityGraph(locality_nodes, nodes.drop("shape"), edges, chains)


def _compute_z_order(chains: DataFrame) -> DataFrame:
    """Compute each shape's Z-order index (`place`) on a grid of roughly one metre."""
    # Parsing binary digits as base 4 spaces out the bits so that x and y can be interleaved.
    x, y = (
        f"bigint(conv(bin(pmod(floor({axis}[0] * 1e5), 1 << 26)), 4, 10))"
        for axis in ("xs", "ys")
    )
    return (
        chains.filter("start = 0")
        .groupBy("shape")
        .agg(F.expr(f"min({x} + 2 * {y}) AS place"))
    )


def find_territory_regions(graph: LocalityGraph) -> DataFrame:
    """Assign each locality to a region, which is a connected component of its territory.

    `is_main` flags the largest region of each territory.
    """
    components = connected_components(graph.links.filter("a_rank = b_rank"))
    locality_regions = graph.localities.join(components, "node", "left").selectExpr(
        "suburb_row_id", "territory", "nvl(component, node) AS region_id"
    )
    locality_regions = materialize(locality_regions)
    regions = locality_regions.groupBy("territory", "region_id").agg(
        F.count("*").alias("region_size")
    )
    main_regions = regions.groupBy("territory").agg(
        F.expr("min_by(region_id, (-region_size, region_id)) AS main_id")
    )
    regions = null_safe_join(regions, main_regions, ["territory"])
    return null_safe_join(
        locality_regions, regions, ["territory", "region_id"]
    ).selectExpr(
        *locality_regions.columns, "region_size", "region_id = main_id AS is_main"
    )


def find_nearest_territory(
    graph: LocalityGraph, rules: TerritoryRules = RULES
) -> DataFrame:
    """Find the nearest territory to each unassigned locality, by number of border crossings."""
    assigned = graph.nodes.filter(F.col("rank") < rules.fallback_rank)
    # A shortest path ends at the first assigned locality, so skip edges between two assigned ones.
    edges = symmetrize_edges(
        graph.links.filter(F.greatest("a_rank", "b_rank") == rules.fallback_rank)
    )
    nearest = nearest_sources(
        edges, assigned.withColumnRenamed("rank", "priority"), graph.nodes
    )
    unassigned = graph.localities.filter(F.col("rank") == rules.fallback_rank)
    return unassigned.join(nearest, "node", "left").select(
        "suburb_row_id",
        "hops",
        rules.name("priority").alias("nearest_territory"),
        F.col("origin").alias("nearest_row_id"),
    )


def build_territory_outlines(graph: LocalityGraph) -> DataFrame:
    """Dissolve each region from `find_territory_regions` into a single outline.

    The outline is null if any locality in the region has invalid geometry.
    """
    regions, shape_validity = run_concurrently(
        graph.chains.sparkSession,
        lambda: find_territory_regions(graph).select("suburb_row_id", "region_id"),
        lambda: judge_shapes(graph.chains),
    )
    localities = regions.join(graph.localities, "suburb_row_id")
    shapes = localities.groupBy("region_id", "territory", "shape").count()
    region_shapes = materialize(shapes.join(shape_validity, "shape"))
    summaries = region_shapes.groupBy("region_id", "territory").agg(
        F.expr("sum(count) AS n_localities"),
        F.expr("bool_and(verdict = 'valid') AS valid"),
    )
    valid_shapes = null_safe_join(
        region_shapes, summaries.filter("NOT valid"), ["region_id"], "left_anti"
    )
    chains = materialize(
        graph.chains.join(valid_shapes.select("region_id", "shape"), "shape")
    )
    outlines = dissolve(chains, "region_id").select(
        "region_id", "area", "perimeter", geometry_json().alias("outline_json")
    )
    return summaries.drop("valid").join(outlines, "region_id", "left")


def find_postcode_clusters(
    postcodes: DataFrame, report: DataFrame, state: str = STATE
) -> DataFrame:
    """Cluster postcodes into connected components, linking those that share a locality name.

    Counts per cluster are additive, unlike counts per suburb name.
    """
    localities = get_postal_localities(postcodes, state).dropna(subset="postcode")
    localities = materialize(localities.select("postcode", "suburb").distinct())
    # Link each suburb's postcodes to its lowest one to connect them without generating all pairs.
    min_postcodes = (
        localities.dropna(subset="suburb")
        .groupBy("suburb")
        .agg(F.min("postcode").alias("b"))
    )
    edges = null_safe_join(localities, min_postcodes, ["suburb"]).withColumnRenamed(
        "postcode", "a"
    )
    components = connected_components(edges).withColumnRenamed("node", "postcode")

    name_counts = min_postcodes.groupBy(F.col("b").alias("postcode")).agg(
        F.count("*").alias("n_names")
    )
    members = (
        localities.select("postcode")
        .distinct()
        .join(components, "postcode", "left")
        .join(name_counts, "postcode", "left")
        .join(customers_by_postcode(report, state), "postcode", "left")
        .withColumn("cluster_id", F.nvl("component", "postcode"))
    )
    members = materialize(members)
    clusters = members.groupBy("cluster_id").agg(
        F.count("*").alias("n_postcodes"),
        total("n_names").alias("n_localities"),
        total("n_customers").alias("n_customers"),
    )
    return null_safe_join(
        members.select("postcode", "cluster_id"), clusters, ["cluster_id"]
    )
