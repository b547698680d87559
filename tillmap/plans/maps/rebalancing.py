"""Rebalance the customer loads of two sales territories by moving localities across their border.

Localities only move from the territory with the higher load (the source) to the other (the target).
The source is covered by a spanning forest, rooted at each region's node farthest from the border.
Every locality on a path from the border to a root is the head of a subtree (the `lot` column) that
also contains its branches off those paths. When moved bottom-up, each subtree is adjacent to the
target at the time it moves and leaves no orphaned nodes. Any number can therefore move in one pass
without creating an enclave or splitting a region.

The forest is built once. Later passes only split the subtrees along the new border.
"""

import itertools
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmap.operators.graph import (
    symmetrize_edges,
    connected_components,
    nearest_sources,
)
from tillmap.operators.joins import null_safe_join
from tillmap.operators.ordering import RunningWindow
from tillmap.plans.maps.customer_maps import suburb_shares
from tillmap.plans.maps.geography import get_postal_localities
from tillmap.plans.maps.owners import STATE
from tillmap.plans.maps.regions import LocalityGraph
from tillmap.plans.maps.territories import RULES, TerritoryRules
from tillmap.session import run_concurrently
from tillmap.sources.scratch import materialize

# Loads are stored as integer millionths of a customer, so that sums do not depend on row order.
_LOAD_SCALE = 1_000_000

_log = logging.getLogger(__name__)


def compute_locality_loads(
    graph: LocalityGraph, postcodes: DataFrame, report: DataFrame, state: str = STATE
) -> DataFrame:
    """Add `customers`, split equally among a postcode's suburb names, then each name's rows."""
    rows_per_name = graph.localities.dropna(subset="suburb").groupBy("suburb").count()
    postcode_suburbs = null_safe_join(
        get_postal_localities(postcodes, state), rows_per_name, ["suburb"]
    )
    row_loads = suburb_shares(postcode_suburbs, report, state).join(
        rows_per_name, "suburb"
    )
    row_loads = row_loads.selectExpr(
        "suburb", "round(customers / count, 6) AS customers"
    )
    return null_safe_join(graph.localities, row_loads, ["suburb"], "left").fillna(
        {"customers": 0.0}
    )


def rebalance(
    graph: LocalityGraph,
    loads: DataFrame,
    rules: TerritoryRules = RULES,
    tolerance: float = 0.005,
) -> DataFrame:
    """Return the first two territories' localities, with `territory_before` and `territory_after`.

    Moves stop when the loads differ by at most `tolerance` of their sum, or when no eligible move
    would narrow the gap. `even` is false on all rows in the second case.
    """
    loads = materialize(loads.filter("rank IN (0, 1)"))
    node_loads = loads.groupBy("node", "rank").agg(
        F.expr(f"sum(bigint(customers * {_LOAD_SCALE})) AS load")
    )
    totals = dict(node_loads.groupBy("rank").sum("load").collect())
    first_load = totals.get(0, 0)
    second_load = totals.get(1, 0)
    source_rank = int(second_load > first_load)
    gap = abs(first_load - second_load)
    allowed = int(tolerance * (first_load + second_load))

    moves = node_loads.select("node").limit(0)
    if gap > allowed:
        edges = graph.links.filter(f"a_rank = {source_rank} AND b_rank = {source_rank}")
        nodes = _compute_node_heights(graph, edges, source_rank).join(
            node_loads.select("node", "load"), "node"
        )
        moves, gap = _select_nodes_to_move(
            nodes.join(graph.nodes, "node"), symmetrize_edges(edges), gap, allowed
        )
    if abs(gap) > allowed:
        _log.warning(
            "the territories still differ by %.1f customers", abs(gap) / _LOAD_SCALE
        )
    assignments = loads.join(
        moves.withColumn("new_rank", F.lit(1 - source_rank)), "node", "left"
    )
    return assignments.select(
        "suburb_row_id",
        "suburb",
        "customers",
        F.col("territory").alias("territory_before"),
        F.nvl(rules.name("new_rank"), F.col("territory")).alias("territory_after"),
        F.col("new_rank").isNotNull().alias("moved"),
        F.lit(abs(gap) <= allowed).alias("even"),
    )


def _compute_node_heights(
    graph: LocalityGraph, edges: DataFrame, source_rank: int
) -> DataFrame:
    """Return the nodes of source regions that touch the border, with `on_border` and `height`.

    A region's root is its node farthest from the border. Every other node has a higher neighbour,
    through which it stays connected to the root.
    """
    neighbours = symmetrize_edges(edges)
    border_edges = graph.links.filter("a_rank + b_rank = 1")
    border_nodes = border_edges.selectExpr(
        f"if(a_rank = {source_rank}, a, b) AS node", "0 AS priority"
    ).distinct()
    border_distances, regions = run_concurrently(
        edges.sparkSession,
        lambda: nearest_sources(neighbours, border_nodes, graph.nodes).selectExpr(
            "node", "hops AS inland"
        ),
        lambda: connected_components(edges),
    )
    roots = (
        border_distances.join(regions, "node", "left")
        .groupBy(F.nvl("component", "node"))
        .agg(F.expr("max_by(node, (inland, node)) AS node"), F.expr("0 AS priority"))
    )
    return border_distances.join(
        nearest_sources(neighbours, roots, graph.nodes), "node"
    ).selectExpr(
        "node",
        "inland = 0 AS on_border",
        "struct(-hops AS level, inland, node) AS height",
    )


def _select_nodes_to_move(
    nodes: DataFrame, neighbours: DataFrame, gap: int, allowed: int
) -> tuple[DataFrame, int]:
    """Return the nodes to move and the remaining gap. `moved_in` is the pass that moved a node."""
    nodes = _with_parents(materialize(nodes), neighbours)
    nodes = nodes.selectExpr("*", "on_border AS heads_lot", "int(NULL) AS moved_in")
    nodes = _assign_subtrees(materialize(nodes.drop("on_border")))
    last_useful_pass = 0
    for pass_no in itertools.count(1):
        nodes = materialize(nodes)
        subtrees, load = _select_subtrees(
            nodes.filter("moved_in IS NULL"), gap, allowed
        )
        if load is None:
            break
        nodes = nodes.join(
            subtrees.selectExpr("lot", f"{pass_no} AS now"), "lot", "left"
        )
        nodes = materialize(
            nodes.withColumn("moved_in", F.nvl("moved_in", "now")).drop("now")
        )
        gap -= 2 * load
        last_useful_pass = pass_no if load else last_useful_pass
        if gap <= allowed:
            break
        moved_nodes = nodes.filter(F.col("moved_in") == pass_no).selectExpr("node AS a")
        border_nodes = (
            neighbours.join(moved_nodes, "a", "left_semi")
            .selectExpr("b AS node")
            .distinct()
        )
        nodes = _split_exposed_subtrees(nodes, border_nodes)
    return nodes.filter(F.col("moved_in") <= last_useful_pass).select("node"), gap


def _with_parents(nodes: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Add each node's `parent` in the forest, which is null for a root.

    Interior and low-load neighbours are preferred as parents, so that the others remain movable.
    """
    parents = (
        neighbours.join(nodes.selectExpr("node AS a", "height AS a_height"), "a")
        .join(nodes.withColumnRenamed("node", "b"), "b")
        .filter("height > a_height")
        .groupBy(F.col("a").alias("node"))
        .agg(F.expr("min_by(b, (on_border, load, b)) AS parent"))
    )
    return nodes.join(parents, "node", "left")


def _assign_subtrees(nodes: DataFrame) -> DataFrame:
    """Add each node's subtree id, `lot`. Ancestors of a `heads_lot` node also become heads."""
    forest = nodes.selectExpr("node AS a", "parent AS b").dropna()
    initial_heads = nodes.filter("heads_lot").selectExpr("node", "0 AS priority")
    heads = nearest_sources(forest, initial_heads, nodes).selectExpr(
        "node", "true AS reached"
    )
    subtrees = connected_components(forest.join(heads, F.expr("a = node"), "left_anti"))
    return (
        nodes.join(heads, "node", "left")
        .join(subtrees, "node", "left")
        .withColumns(
            {"heads_lot": F.isnotnull("reached"), "lot": F.nvl("component", "node")}
        )
        .drop("reached", "component")
    )


def _split_exposed_subtrees(nodes: DataFrame, border_nodes: DataFrame) -> DataFrame:
    """Split the subtrees that now have a non-head node on the border; leave the rest unchanged."""
    new_heads = nodes.filter("moved_in IS NULL AND NOT heads_lot").join(
        border_nodes, "node"
    )
    new_heads = materialize(new_heads.selectExpr("node", "lot", "true AS exposed"))
    if new_heads.isEmpty():
        return nodes
    affected = nodes.join(new_heads, "lot", "left_semi").join(
        new_heads, ["node", "lot"], "left"
    )
    affected = affected.withColumn("heads_lot", F.nvl("exposed", "heads_lot")).drop(
        "exposed", "lot"
    )
    return nodes.join(new_heads, "lot", "left_anti").unionByName(
        _assign_subtrees(materialize(affected))
    )


def _select_subtrees(
    nodes: DataFrame, gap: int, allowed: int
) -> tuple[DataFrame, int | None]:
    """Return the subtrees to move in one pass and their total load (None if there are none).

    Leaf (`free`) subtrees come first, by descending customers per locality, to limit reassignments.
    The rest follow bottom-up while they fit within the gap. If none fits, select the leaf subtree
    that overshoots least, or else the zero-load leaf subtrees, to unblock others.
    """
    parents = nodes.filter("heads_lot").selectExpr("parent AS node", "true AS carries")
    nodes = nodes.join(parents.distinct(), "node", "left")
    subtrees = nodes.groupBy("lot").agg(
        F.expr("sum(load) AS load"),
        F.expr("sum(load) / count(*) AS density"),
        F.expr("max(height) AS height"),
        F.expr("count(carries) = 0 AS free"),
    )
    priority = F.expr(f"if(free AND 2 * load <= {gap + allowed}, -density, 0)")
    subtrees = materialize(subtrees.withColumn("urgency", priority))
    running_totals = RunningWindow(
        ["urgency", "height"], totals={"so_far": F.col("load")}
    ).across(subtrees)
    is_needed = f"2 * (so_far - load) < {gap - allowed}"
    within_gap = materialize(
        running_totals.filter(f"{is_needed} AND 2 * so_far <= {gap + allowed}")
    )
    if load := _total_load(within_gap):
        return within_gap.filter(f"so_far - load < {load}"), load

    overshooting = (
        subtrees.filter(f"free AND load > 0 AND load < {gap}")
        .orderBy("load", "lot")
        .limit(1)
    )
    selected = (
        subtrees.filter("free AND load = 0") if overshooting.isEmpty() else overshooting
    )
    return selected, _total_load(selected)


def _total_load(subtrees: DataFrame) -> int | None:
    return subtrees.agg(F.sum("load")).first()[0]
