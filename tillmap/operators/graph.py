"""Connected components and hop distances over edges (`a`, `b`) between integer node ids.

Geographic graphs have very long paths, so one shuffle per hop would be prohibitively slow.
Both algorithms therefore process a bounded number of edges in memory per task.
"""

import heapq
import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmap.sources.scratch import materialize, materialize_all, self_contained

EDGES_PER_TASK = 250_000

_LABEL_COLUMNS = ["hops", "priority", "origin"]


def symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr("inline(array((a, b), (b AS a, a AS b)))")


@self_contained
def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each linked `node` with its `component`, the lowest node id that it can reach.

    Uses randomized contraction: every node merges into the neighbour with the lowest hash, which
    removes a quarter or more of the nodes per iteration on any graph (Boegeholz, Brand and Todor,
    ICDE 2020). The remaining edges are resolved by union-find, and the labels are propagated back
    through the contractions.
    """
    links = _deduplicate_edges(links)
    contractions = []
    while links.count() > links_per_task:
        lowest = f"min_by(choice, xxhash64(choice, {len(contractions)})) AS leader"
        candidates = symmetrize_edges(links).selectExpr(
            "a AS node", "explode(array(a, b)) AS choice"
        )
        leaders = materialize(candidates.groupBy("node").agg(F.expr(lowest)))
        for endpoint in "ab":
            links = links.join(leaders.withColumnRenamed("node", endpoint), endpoint)
            links = links.drop(endpoint).withColumnRenamed("leader", endpoint)
        links = _deduplicate_edges(links)
        contractions.append(leaders)

    labels = links.coalesce(1).mapInArrow(_union_find, "node long, component long")
    for leaders in reversed(contractions):
        joined = leaders.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = materialize(
            joined.selectExpr("node", "nvl(component, leader) AS component")
        )
    if contractions:
        lowest = materialize(
            labels.groupBy("component").agg(F.min("node").alias("lowest"))
        )
        labels = labels.join(lowest, "component").selectExpr(
            "node", "lowest AS component"
        )
    return labels


@self_contained
def nearest_sources(
    links: DataFrame,
    sources: DataFrame,
    places: DataFrame,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return each reachable `node` with its nearest source (`origin`) and distance in `hops`.

    Edges are directed from `a` to `b`. `sources` has `node` and `priority`; ties go to the lower
    priority, then the lower node id.

    `places` gives each node a locality-preserving sort key, `place`, which is used to
    range-partition the edges into blocks. Each iteration searches a block exhaustively, and a block
    is searched again only if another block improves one of its labels. The iteration count
    therefore depends on the number of blocks crossed rather than the number of hops.
    """
    n_blocks = 1 + links.count() // links_per_task
    keyed_edges = links.select("a", "b").join(
        places.selectExpr("node AS b", "place"), "b"
    )
    blocks = keyed_edges.repartitionByRange(n_blocks, "place", "b", "a")
    blocks = blocks.select("a", "b", F.spark_partition_id().alias("block"))
    labels = sources.selectExpr(
        "node",
        "0 AS hops",
        "priority",
        "node AS origin",
        "0 AS pass_no",
        "-1 AS found_in",
    )
    blocks, labels = materialize_all(blocks, labels)
    active_blocks = blocks
    for iteration in itertools.count(1):
        candidates = (
            active_blocks.join(
                labels.selectExpr("node AS a", *_LABEL_COLUMNS), "a", "left"
            )
            .groupBy("block")
            .applyInArrow(
                _propagate_labels,
                "node long, hops long, priority long, origin long, found_in int",
            )
            .withColumn("pass_no", F.lit(iteration))
        )
        best = F.min(F.struct(*_LABEL_COLUMNS, "pass_no", "found_in")).alias("best")
        labels = labels.unionByName(candidates).groupBy("node").agg(best)
        labels = materialize(labels.select("node", "best.*"))
        updated_labels = labels.filter(F.col("pass_no") == iteration)
        frontier = blocks.join(
            updated_labels, F.expr("a = node AND block != found_in"), "left_semi"
        )
        if frontier.isEmpty():
            return labels.selectExpr("node", "int(hops)", "int(priority)", "origin")
        active_blocks = blocks.join(
            materialize(frontier.select("block").distinct()), "block", "left_semi"
        )


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    ordered = links.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(ordered.distinct())


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    nodes, (a, b) = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})


def _propagate_labels(block: pa.Table) -> pa.Table:
    """Run multi-source Dijkstra within one block and return the new or improved labels."""
    adjacency, seeds = defaultdict(list), {}
    for a, b, *label in zip(
        *[block[name].to_pylist() for name in ("a", "b", *_LABEL_COLUMNS)]
    ):
        adjacency[a].append(b)
        if label[0] is not None:
            seeds[a] = tuple(label)

    queue = sorted((label, node) for node, label in seeds.items())
    visited = set()
    updates = []
    while queue:
        label, node = heapq.heappop(queue)
        if node not in visited:
            visited.add(node)
            if label != seeds.get(node):
                updates.append({"node": node, **dict(zip(_LABEL_COLUMNS, label))})
            for neighbour in set(adjacency[node]) - visited:
                heapq.heappush(queue, ((label[0] + 1, *label[1:]), neighbour))
    candidates = pa.Table.from_pylist(
        updates, pa.schema(dict.fromkeys(["node", *_LABEL_COLUMNS], pa.int64()))
    )
    return candidates.append_column(
        "found_in", pa.repeat(block["block"][0], len(updates))
    )
