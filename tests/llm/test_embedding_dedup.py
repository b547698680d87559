import numpy as np
import pytest

from tests.llm.support import brute_force_components
from tests.support.comparing import sort_rows, collect_sorted
from tillmap.llm import queries
from tillmap.llm.embedding_dedup import IndexSettings, embedding_classes
from tillmap.llm.product_quantizer import (
    ProductQuantizer,
    dequantize_int8,
    quantize_int8,
)

SCHEMA = "vec_id long, embedding array<float>, label int"


def table(spark, vectors, labels):
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    return spark.createDataFrame(list(rows), SCHEMA)


def build_adjacency_matrix(vectors, labels):
    normalized = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )


@pytest.mark.parametrize("n_tight", [0, 150])
def test_cluster_spanning_many_tiles_matches_brute_force(spark, n_tight):
    rng = np.random.default_rng(0)
    noise = np.where(np.arange(200) < n_tight, 0.001, 0.14)[:, None]
    cluster = rng.normal(size=20) + noise * rng.normal(size=(200, 20))
    vectors = np.vstack(
        [cluster, rng.normal(size=(150, 20)), cluster[:50], 3 * cluster[:9]]
    )
    vectors, labels = vectors.astype(np.float32), rng.integers(2, size=len(vectors))
    adjacency = build_adjacency_matrix(vectors, labels)
    components = brute_force_components(
        list(range(len(vectors))), lambda a, b: adjacency[a, b]
    )
    expected = [
        (i, int(adjacency[i].sum()), root, i == root) for i, root in components.items()
    ]
    settings = IndexSettings(list_size=30, tile_members=30, tile_queries=70)
    result = embedding_classes(table(spark, vectors, labels), settings=settings)
    assert adjacency.sum() > 1000 and collect_sorted(result) == sort_rows(expected)


def test_tight_cluster_is_linked_without_pairwise_comparison(spark):
    embedding = "array(1d, 2d, 3 + id / 1e7) AS embedding"
    result = embedding_classes(
        spark.range(100_000).selectExpr("id AS vec_id", embedding, "0 label")
    )
    assert collect_sorted(result.groupBy("n_links", "component_id").count()) == [
        (99_999, 0, 100_000)
    ]


def test_few_probes_give_high_recall_on_borderline_pairs_and_dense_cluster(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 64))
    cluster = rng.normal(size=64) + 0.1 * rng.normal(size=vectors.shape)
    vectors = np.vstack(
        [vectors, vectors + 0.195 * rng.normal(size=vectors.shape), cluster]
    )
    vectors, labels = vectors.astype(np.float32), np.zeros(len(vectors), int)
    result = embedding_classes(
        table(spark, vectors, labels), settings=IndexSettings(list_size=5)
    )
    n_links = np.array([row.n_links for row in sorted(result.collect())])
    expected = build_adjacency_matrix(vectors, labels).sum(axis=1)
    assert (n_links <= expected).all()
    for subset in (slice(3000), slice(3000, None)):
        assert n_links[subset].sum() >= 0.99 * expected[subset].sum() > 1000


def test_product_quantizer_prunes_most_pairs_without_false_negatives():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1000, 32)) / np.sqrt(32)
    quantizer = ProductQuantizer.fit(vectors, 1, 0.2)
    perturbed = vectors + 0.03 * rng.normal(size=vectors.shape)
    is_candidate = quantizer.may_be_within(
        0.2, perturbed, 0, *quantizer.encode(vectors, np.zeros(1000, int))
    )
    assert is_candidate.diagonal()[
        np.linalg.norm(perturbed - vectors, axis=1) <= 0.2
    ].all()
    assert is_candidate.mean() < 0.01


@pytest.mark.parametrize("dimensions", [2, 64, 1024])
def test_int8_quantization_stays_within_error_bound(dimensions):
    rng = np.random.default_rng(3)
    shape = (500, dimensions)
    worst_case = np.r_[127, np.full(dimensions - 1, 0.499)]
    vectors = np.vstack(
        [rng.normal(size=shape), rng.standard_cauchy(size=shape), worst_case]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    dequantized, error_bounds = dequantize_int8(quantize_int8(vectors))
    assert (np.linalg.norm(dequantized - vectors, axis=1) <= error_bounds).all()
    assert error_bounds[:500].max() < 0.05


def test_distinct_vectors_with_same_id_are_each_searched_once(spark):
    rows = [
        (1, [1.0, 0.0], 1),
        (1, [0.0, 1.0], 1),
        (2, [1.0, 0.1], 1),
        (3, [0.1, 1.0], 1),
    ]
    result = embedding_classes(spark.createDataFrame(rows, SCHEMA))
    assert collect_sorted(result) == sort_rows(
        [(1, 2, 1, True)] * 2 + [(2, 1, 1, False), (3, 1, 1, False)]
    )


def test_invalid_vectors_have_no_links(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [1.0, -inf],
    ]
    rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2, 10)
    ]
    rows += [(5, [1.0, 2.0], None), (6, [1.0, 2.0], None), (7, [1.0, 2.0, 0.0], 1)]
    rows += [(None, [1.0, 2.0], 1), (8, [1.0, 2.0], 2)]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(1, [1.0, 2.0], 1), (2, [1e30, 2e30], 1), (2, [1e30, 2e30], 1)]
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "'extra' AS node", "0 AS n_links"
    )
    linked = [(1, 1, 1, True), (2, 1, 1, False), (2, 1, 1, False)]
    assert collect_sorted(embedding_classes(vectors)) == sort_rows(singletons + linked)


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 1)]])
def test_handles_empty_and_single_row_inputs(spark, rows):
    result = embedding_classes(spark.createDataFrame(rows, SCHEMA))
    assert collect_sorted(result) == [(1, 0, 1, True)] * len(rows)


def test_sample_table_link_counts_match_brute_force(spark, medium_dir):
    embeddings = spark.read.parquet(f"{medium_dir}/embeddings.parquet").toPandas()
    adjacency = build_adjacency_matrix(
        np.stack(embeddings["embedding"]), embeddings["label"].to_numpy()
    )
    expected = zip(embeddings["vec_id"].tolist(), adjacency.sum(axis=1).tolist())
    result = queries.embedding_dedup(spark, medium_dir)
    assert collect_sorted(result, "vec_id", "n_links") == sort_rows(expected)
