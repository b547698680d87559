"""Cluster items that match within shared buckets, without materializing all pairs of a bucket.

Items are compared within tiles of bounded size. Each tile skips pairs that are already connected
and emits only a spanning forest. A bucket too large for one tile is first split into overlapping
tiles, which connects a group of near-duplicates at linear cost. Only the items still outside the
bucket's largest component are then compared with the whole bucket, on a grid of tiles. The
resulting components are the same as those from an all-pairs comparison of every bucket.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmap.llm.arrays import lengths_to_offsets, concat_ranges, union_sets
from tillmap.operators.graph import connected_components
from tillmap.sources.scratch import materialize, self_contained

ITEMS_PER_BLOCK = 512

# An item takes one slot in a block, plus one for each full multiple of this many bytes.
_BYTES_PER_SLOT = 4096
_BYTES_PER_BATCH = 2 << 20
_PAIRS_PER_BATCH = 1 << 16

# A matcher takes a batch of items and returns a predicate over pairs of row indices.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
Matcher = Callable[[pa.RecordBatch], PairPredicate]


def find_candidate_buckets(
    entries: DataFrame, items_per_block: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Return the entries of buckets that have two or more entries, at least one of them `listed`.

    An entry has a `bucket`, an item's `node` and its size in `bytes`. Unlisted entries only probe
    for listed ones. The result is materialized and is the input to `linked_classes`.
    """
    n_slots = F.least(
        F.expr(f"bytes div {_BYTES_PER_SLOT} + 1"), F.lit(items_per_block)
    )
    entries = entries.withColumn("load", n_slots / items_per_block)
    bucket_sizes = entries.groupBy("bucket").agg(
        F.expr("count(*) > 1 AND bool_or(listed) AS shared"),
        F.ceil(F.sum("load")).alias("blocks"),
    )
    bucket_sizes = materialize(bucket_sizes.filter("shared").drop("shared"))
    candidates = entries.join(bucket_sizes.hint("shuffle_hash"), "bucket")
    return materialize(candidates.select("bucket", "node", "load", "blocks"))


@self_contained
def linked_classes(shared: DataFrame, items: DataFrame, matcher: Matcher) -> DataFrame:
    """Return each matched `node` with its connected `component`, identified by its lowest node.

    `shared` is the output of `find_candidate_buckets`. `items` has each `node` with the columns
    that `matcher` reads.
    """
    compare = partial(_compare_within_tiles, items=items, matcher=matcher)
    edges = materialize(compare(_build_overlapping_tiles(shared)))
    components = connected_components(edges)
    oversized = shared.filter("blocks > 1")
    if oversized.isEmpty():
        return components
    oversized = oversized.join(components, "node", "left")
    oversized = materialize(
        oversized.withColumn("component", F.coalesce("component", "node"))
    )
    new_edges = materialize(compare(_build_unmatched_tiles(oversized)))
    return (
        components
        if new_edges.isEmpty()
        else connected_components(new_edges.union(components))
    )


def assign_block(n_blocks_col: str, salt: int = 0) -> Column:
    """Hash the row's `node` to a block index, taking the block count from `n_blocks_col`."""
    return F.pmod(F.xxhash64("node", F.lit(salt)), F.col(n_blocks_col))


def get_grid_tiles(height_col: str, width_col: str) -> tuple[Column, Column]:
    """Return the tile ids in the node's row and in its column, for a grid of the given dimensions.

    Any node's row intersects any other node's column in exactly one tile.
    """
    height = F.col(height_col)
    width = F.col(width_col)
    row_start = assign_block(height_col) * width
    column_tiles = F.sequence(assign_block(width_col), height * width - 1, width)
    return F.sequence(row_start, row_start + width - 1), column_tiles


def _build_overlapping_tiles(shared: DataFrame) -> DataFrame:
    block_ids = F.array_distinct(
        F.array(assign_block("blocks", 1), assign_block("blocks", 2))
    )
    return shared.withColumn("tile", F.explode(block_ids)).selectExpr(
        "bucket", "tile", "node", "node AS component", "true AS offers", "true AS seeks"
    )


def _build_unmatched_tiles(oversized: DataFrame) -> DataFrame:
    component_loads = oversized.groupBy("bucket", "component").agg(
        F.sum("load").alias("load")
    )
    bucket_stats = component_loads.groupBy("bucket").agg(
        F.expr("max_by(component, (load, component)) AS largest"),
        F.expr("ceil(sum(load) - max(load)) AS stray_blocks"),
    )
    entries = oversized.join(
        materialize(bucket_stats.filter("stray_blocks > 0")), "bucket"
    )
    row_tiles, column_tiles = get_grid_tiles("blocks", "stray_blocks")
    build_side = entries.withColumns(
        {"tile": F.explode(row_tiles), "offers": F.lit(True)}
    )
    probe_side = entries.filter("component != largest")
    probe_side = probe_side.withColumns(
        {"tile": F.explode(column_tiles), "offers": F.lit(False)}
    )
    return build_side.union(probe_side).withColumn("seeks", ~F.col("offers"))


def _compare_within_tiles(
    tiles: DataFrame, items: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return edges between components, comparing each tile's `seeks` rows to its `offers` rows."""
    return (
        tiles.selectExpr(
            "xxhash64(bucket, tile) AS tile", "node", "component", "offers", "seeks"
        )
        .join(items, "node")
        .repartition("tile")
        .sortWithinPartitions("tile", F.desc("offers"), "node")
        .mapInArrow(partial(_find_spanning_edges, matcher=matcher), "a long, b long")
    )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], matcher: Matcher
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        predicate = matcher(batch)
        starts = _tile_starts(batch)
        tile_start = np.repeat(starts, np.diff(starts, append=len(batch)))
        build_offsets = lengths_to_offsets(
            batch["offers"].to_numpy(zero_copy_only=False)
        )
        n_candidates = (build_offsets[:-1] - build_offsets[tile_start]) * batch[
            "seeks"
        ].to_numpy(zero_copy_only=False)
        components, component_idx = np.unique(
            batch["component"].to_numpy(), return_inverse=True
        )

        # Start with a few candidates per row and grow the step, since most edges are found early.
        root, n_compared = np.arange(len(components)), 0
        while len(probe_rows := np.flatnonzero(n_candidates > n_compared)):
            step = min(3 * n_compared, _PAIRS_PER_BATCH // len(probe_rows)) + 1
            n_pairs = np.minimum(n_candidates[probe_rows] - n_compared, step)
            a = np.repeat(probe_rows, n_pairs)
            b = concat_ranges(tile_start[probe_rows] + n_compared, n_pairs)
            disconnected = root[component_idx[a]] != root[component_idx[b]]
            a, b = a[disconnected], b[disconnected]
            is_match = predicate(a, b)
            root = union_sets(
                root, component_idx[a[is_match]], component_idx[b[is_match]]
            )
            n_compared += step
        is_merged = root != np.arange(len(root))
        yield pa.record_batch(
            {"a": components[is_merged], "b": components[root[is_merged]]}
        )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by tile into small batches, never splitting a tile across batches."""
    remainder = None
    for batch in batches:
        step = len(batch) * _BYTES_PER_BATCH // (batch.nbytes + 1) + 1
        for start in range(0, len(batch), step):
            chunk = batch.slice(start, step)
            chunk = (
                chunk if remainder is None else pa.concat_batches([remainder, chunk])
            )
            last_tile_start = _tile_starts(chunk)[-1]
            if last_tile_start:
                yield chunk.slice(0, last_tile_start)
            remainder = chunk.slice(last_tile_start)
    if remainder is not None:
        yield remainder


def _tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    tile_ids = batch["tile"].to_numpy()
    return np.flatnonzero(np.concatenate([[True], tile_ids[1:] != tile_ids[:-1]]))
