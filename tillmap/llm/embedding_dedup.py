"""Cluster near-duplicate embeddings by cosine similarity, using product quantization.

Each distinct vector is assigned to one inverted list and probes the nearest few with an
int8-quantized query. Table lookups on the members' codes prune most pairs. Full vectors are then
shuffled only to the lists where they have a candidate, and reranked by exact cosine similarity. An
oversized list is split into a grid of tiles. Each tile emits link counts and a spanning forest
rather than all matching pairs.

Vectors within half the threshold angle of a pivot are all linked to each other. They form the
*core* of an oversized list, typically repeated embeddings of the same text, and their links are
counted without pairwise comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmap.llm.arrays import (
    lists_to_matrix,
    matrix_to_lists,
    parent_indices,
    concat_ranges,
    union_sets,
)
from tillmap.llm.buckets import get_grid_tiles
from tillmap.llm.product_quantizer import (
    ProductQuantizer,
    dequantize_int8,
    quantize_int8,
)
from tillmap.llm.sampling import bounded_sample
from tillmap.operators.graph import connected_components
from tillmap.sources.scratch import materialize, self_contained

_VALID_EMBEDDING_FILTER = """
    vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
"""
_INDEX_SCHEMA = "lists array<long>, codes array<short>, error float, rough binary"
_GRID_KEYS = ["scope", "list_no", "for_core"]
_TILE_KEYS = [*_GRID_KEYS, "tile"]
_ROLE_COLUMNS = ["is_member", "is_query"]
_ROWS_PER_BATCH = 1024
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class IndexSettings:
    """Index build settings. Every vector is indexed; only the quantizer is fitted on a sample.

    The largest label gets one inverted list per `list_size` vectors. More `probes` improve recall.
    The sample has at most `sample_values` coordinates in total. A tile has about `tile_members`
    members and `tile_queries` queries.
    """

    list_size: int = 128
    probes: int = 12
    sample_values: int = 1 << 20
    tile_members: int = 512
    tile_queries: int = 2048


@self_contained
def embedding_classes(
    vectors: DataFrame,
    threshold: float = 0.98,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Cluster near-duplicates and return `vec_id`, `n_links`, `component_id` and `kept` per row.

    `vectors` has `vec_id`, `label` and `embedding`; other columns are ignored. Vectors with the
    same label and dimension are linked if the index finds them as a candidate pair and their cosine
    similarity, in double precision, is at least `threshold`. `n_links` counts the other vectors
    linked directly. `component_id` is the lowest id in the connected component, and that vector is
    marked `kept`.

    A vector has no links if it is null, empty or zero, contains a null, infinite or NaN value, or
    lacks a label or an id. Duplicate rows count as one vector, but each gets an output row.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "label", "embedding")
    valid_vectors = vectors.filter(_VALID_EMBEDDING_FILTER).withColumn(
        "digest", _digest("label, embedding")
    )
    digests = materialize(valid_vectors.select("vec_id", "digest").distinct())
    digest_groups = digests.groupBy("digest").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("n")
    )
    unique_vectors = materialize(
        valid_vectors.join(digest_groups, ["vec_id", "digest"])
        .dropDuplicates(["vec_id", "digest"])
        .withColumn("scope", _digest("label, size(embedding)"))
        .selectExpr("vec_id AS node", "digest", "scope", "n AS copies", "embedding")
    )

    links = materialize(
        _search_neighbours(unique_vectors.drop("digest"), threshold, settings)
    )
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(links.selectExpr("node AS a", "root AS b"))
    results = (
        unique_vectors.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .join(digests, "digest")
        .groupBy("vec_id")
        .agg(
            F.expr("max(nvl(n_links, 0) + copies - 1) AS n_links"),
            F.expr("min(nvl(component, node)) AS component"),
        )
    )
    return (
        vectors.select("vec_id")
        .join(results, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "nvl(n_links, 0) AS n_links",
            "nvl(component, vec_id) AS component_id",
            "nvl(component = vec_id, true) AS kept",
        )
    )


def _digest(columns_sql: str) -> Column:
    return F.expr(f"unhex(md5(to_json(struct({columns_sql}))))")


def _search_neighbours(
    unique_vectors: DataFrame, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Return each tile's linked `node`s with their `n_links` and `root` within that tile."""
    schema = "node long, n_links long, root long"
    scope_sizes = unique_vectors.groupBy(
        "scope", F.size("embedding").alias("dimensions")
    ).count()
    max_scope_size, dimensions = scope_sizes.agg(
        F.max("count"), F.max("dimensions")
    ).first()
    if max_scope_size is None:
        return unique_vectors.sparkSession.createDataFrame([], schema)
    dimensions = ProductQuantizer.padded(dimensions)
    sample = bounded_sample(
        unique_vectors, "node", math.ceil(settings.sample_values / dimensions)
    )
    sample = _l2_normalize(
        _to_scaled_matrix(sample.select("embedding").toArrow()["embedding"], dimensions)
    )
    quantizer = ProductQuantizer.fit(
        sample, max_scope_size / settings.list_size, _cosine_to_distance(threshold)
    )

    encode = partial(_encode, quantizer=quantizer, probes=settings.probes)
    index = unique_vectors.mapInArrow(
        encode, f"{unique_vectors.schema.toDDL()}, {_INDEX_SCHEMA}"
    )
    index = materialize(index.withColumn("slot", F.monotonically_increasing_id()))
    index, core_links = _find_cores(index, threshold, settings.tile_members)

    def filter_tile(tile: pa.Table) -> pa.Table:
        return _filter_candidates(tile, quantizer, threshold)

    def rerank_tile(tile: pa.Table) -> pa.Table:
        return _rerank(tile, quantizer, threshold)

    tiles = _assign_tiles(index, settings)
    candidate_schema = tiles.select(
        *_TILE_KEYS, "slot", *_ROLE_COLUMNS
    ).schema.toNullable()
    candidates = materialize(
        tiles.groupBy(*_TILE_KEYS).applyInArrow(filter_tile, candidate_schema)
    )
    candidate_vectors = candidates.join(
        index.drop("scope", "home", "in_core", "rough"), "slot"
    )
    return (
        candidate_vectors.groupBy(*_TILE_KEYS)
        .applyInArrow(rerank_tile, schema)
        .union(core_links)
    )


def _find_cores(
    index: DataFrame, threshold: float, max_list_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the index with `in_core` added, and the links within cores in `_rerank`'s format."""
    index = index.withColumn("home", F.col("lists")[0])
    list_stats = index.groupBy("scope", "home").agg(
        F.count("*").alias("n"), F.expr("min_by(node, xxhash64(node)) AS node")
    )
    pivots = index.join(
        list_stats.filter(F.col("n") > max_list_size),
        ["scope", "home", "node"],
        "left_semi",
    )
    pivots = pivots.dropDuplicates(["scope", "home"])
    pivots = materialize(
        pivots.selectExpr("scope", "home", "node AS root", "embedding AS pivot")
    )
    if pivots.isEmpty():
        return index.withColumn("in_core", F.lit(False)), pivots.selectExpr(
            "root", "0L", "root"
        )

    def dot(a: str, b: str) -> Column:
        products = F.zip_with(a, b, lambda x, y: x.cast("double") * y)
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    norm_product = F.sqrt(dot("embedding", "embedding")) * F.sqrt(dot("pivot", "pivot"))
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE
    in_core = (
        F.nanvl(F.try_divide(dot("embedding", "pivot"), norm_product), F.lit(0))
        >= half_angle_cosine
    )
    index = index.join(pivots, ["scope", "home"], "left")
    index = materialize(
        index.withColumn("in_core", in_core.eqNullSafe(True)).drop("pivot")
    )
    cores = index.filter("in_core")
    sizes = materialize(cores.groupBy("root").agg(F.sum("copies").alias("size")))
    return index.drop("root"), cores.join(sizes, "root").selectExpr(
        "node", "size - copies", "root"
    )


def _assign_tiles(index: DataFrame, settings: IndexSettings) -> DataFrame:
    """Replicate each vector to every `tile` where its role is `is_member`, `is_query` or both.

    Each inverted list has one grid for its core members and one for its other members. Core members
    do not query their own core's grid.
    """
    cores = index.filter("in_core").selectExpr(
        "scope", "home AS list_no", "true AS has_core"
    )
    entries = (
        index.select("*", F.explode("lists").alias("list_no"))
        .join(materialize(cores.distinct()), ["scope", "list_no"], "left")
        .withColumn(
            "for_core", F.expr("explode(array_compact(array(false, has_core)))")
        )
        .withColumn("is_member", F.expr("list_no = home AND in_core = for_core"))
        .withColumn("is_query", F.expr("NOT (is_member AND for_core)"))
    )
    grids = entries.groupBy(*_GRID_KEYS).agg(
        F.expr(f"ceil(count_if(is_member) / {settings.tile_members}) AS member_blocks"),
        F.expr(f"ceil(count_if(is_query) / {settings.tile_queries}) AS query_blocks"),
        F.expr("count(*) > 1 AS shared"),
    )
    grids = materialize(
        grids.filter("shared AND member_blocks > 0 AND query_blocks > 0")
    )
    row_tiles, column_tiles = get_grid_tiles("member_blocks", "query_blocks")
    member_tiles = F.when(F.col("is_member"), row_tiles).otherwise(F.array())
    query_tiles = F.when(F.col("is_query"), column_tiles).otherwise(F.array())
    is_member, is_query = (
        F.array_contains(ids, F.col("tile")) for ids in (member_tiles, query_tiles)
    )
    tiles = entries.join(grids, _GRID_KEYS)
    return tiles.withColumn(
        "tile", F.explode(F.array_union(member_tiles, query_tiles))
    ).select(
        *_TILE_KEYS,
        "slot",
        is_member.alias("is_member"),
        is_query.alias("is_query"),
        *[F.when(is_member, F.col(name)).alias(name) for name in ("codes", "error")],
        F.when(is_query, F.col("rough")).alias("rough"),
    )


def _encode(
    batches: Iterator[pa.RecordBatch], quantizer: ProductQuantizer, probes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            chunk = batch.slice(start, _ROWS_PER_BATCH)
            vectors = _l2_normalize(
                _to_scaled_matrix(chunk["embedding"], quantizer.dimensions)
            )
            list_ids = quantizer.nearest_lists(vectors, probes)
            codes, error = quantizer.encode(vectors, list_ids[:, 0])
            index_columns = [
                matrix_to_lists(list_ids),
                matrix_to_lists(codes.astype(np.int16)),
                error,
            ]
            names = [*chunk.schema.names, "lists", "codes", "error", "rough"]
            yield pa.record_batch(
                [*chunk.columns, *index_columns, quantize_int8(vectors)], names
            )


def _filter_candidates(
    tile: pa.Table, quantizer: ProductQuantizer, threshold: float
) -> pa.Table:
    """Keep the rows with a candidate match in the tile, clearing any role that has no candidate."""
    roles = np.array([tile[role].to_numpy() for role in _ROLE_COLUMNS])
    members, queries = map(np.flatnonzero, roles)
    is_candidate = members[:, None] != queries
    if is_candidate.size:
        query_vectors, query_error = dequantize_int8(tile["rough"].take(queries))
        codes, member_error = (tile[name].take(members) for name in ("codes", "error"))
        is_candidate &= quantizer.may_be_within(
            _cosine_to_distance(threshold) + query_error,
            query_vectors,
            tile["list_no"][0].as_py(),
            lists_to_matrix(codes),
            member_error.to_numpy(),
        )
    roles[0, members], roles[1, queries] = is_candidate.any(axis=1), is_candidate.any(
        axis=0
    )
    key_columns = {name: tile[name] for name in (*_TILE_KEYS, "slot")}
    return pa.table(key_columns | dict(zip(_ROLE_COLUMNS, roles))).filter(
        roles.any(axis=0)
    )


def _rerank(tile: pa.Table, quantizer: ProductQuantizer, threshold: float) -> pa.Table:
    node, copies, error = (
        tile[name].to_numpy() for name in ("node", "copies", "error")
    )
    list_ids = lists_to_matrix(tile["lists"])
    codes = lists_to_matrix(tile["codes"])
    members, queries = (np.flatnonzero(tile[role].to_numpy()) for role in _ROLE_COLUMNS)
    vectors = _to_scaled_matrix(tile["embedding"], quantizer.dimensions)
    norms = np.linalg.norm(vectors, axis=1)

    radius = _cosine_to_distance(threshold)
    list_no = tile["list_no"][0].as_py()
    is_candidate = quantizer.may_be_within(
        radius, _l2_normalize(vectors[queries]), list_no, codes[members], error[members]
    )
    is_candidate &= members[:, None] != queries
    row_mask = is_candidate.any(axis=1)
    column_mask = is_candidate.any(axis=0)
    members = members[row_mask]
    queries = queries[column_mask]
    is_candidate = is_candidate[np.ix_(row_mask, column_mask)]
    cosine = (
        vectors[members] @ vectors[queries].T / np.outer(norms[members], norms[queries])
    )
    row, column = np.nonzero(is_candidate & (cosine >= threshold))
    member, query = members[row], queries[column]

    # Vectors that probe each other's lists produce the same pair twice, so count it only once.
    is_mutual = np.any(
        [probed[member] == list_ids[query, 0] for probed in list_ids.T], axis=0
    )
    keep_mask = ~is_mutual | (node[query] < node[member])
    member, query = member[keep_mask], query[keep_mask]
    src = np.concatenate([member, query])
    dst = np.concatenate([query, member])
    n_links = np.bincount(src, copies[dst], len(tile)).astype(np.int64)
    root = node[union_sets(np.arange(len(tile)), member, query)]
    return pa.table({"node": node, "n_links": n_links, "root": root}).filter(
        n_links > 0
    )


def _cosine_to_distance(cosine: float) -> float:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * cosine)


def _to_scaled_matrix(
    embeddings: pa.ListArray | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Return a zero-padded float64 matrix, with rows scaled by powers of two so squares cannot overflow."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), dimensions))
    matrix[parent_indices(lengths), concat_ranges(0, lengths)] = (
        embeddings.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
