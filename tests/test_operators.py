"""Test the join, ordering, graph and edit distance operators, forcing their large-data paths."""

from collections import defaultdict
from random import Random
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from tests.support.comparing import assert_same_rows, collect_sorted
from tests.support.graphs import components, compute_hop_distances
from tests.support.plans import get_query_plan
from tests.support.tables import create_df
from tillmap.operators.edit_distance import find_similar_texts
from tillmap.operators.graph import (
    EDGES_PER_TASK,
    symmetrize_edges,
    connected_components,
    nearest_sources,
)
from tillmap.operators.joins import (
    MATCHES_PER_TASK,
    MAX_PUSHDOWN_KEYS,
    skew_safe_left_join,
    filter_by_keys,
)
from tillmap.operators.ordering import (
    RunningWindow,
    first_per_key,
    lower_median,
    number_rows,
)
from tillmap.operators.partitioning import ROWS_PER_TASK, find_hot_keys
from tillmap.sources.scratch import materialize

SKEWED_SCHEMA = "id int, key string, value int"


def make_skewed_rows(seed: int, count: int) -> list[tuple]:
    """Generate unordered rows, about a third with one hot key and a third with a null key."""
    rng = Random(seed)
    return [
        (n, rng.choice(["hot", None, f"k{n % 60}"]), rng.choice([None, 1, 2, n]))
        for n in rng.sample(range(-count, 5 * count), count)
    ]


@pytest.fixture(autouse=True)
def many_partitions(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def test_only_hot_keys_are_reported(spark):
    df = create_df(spark, SKEWED_SCHEMA, make_skewed_rows(1, 6000))
    assert collect_sorted(find_hot_keys(df, ["key"], 500), "key") == [("hot",), (None,)]
    assert find_hot_keys(df, ["key"], 10_000) is None


@pytest.mark.parametrize("matches_per_task", [MATCHES_PER_TASK, 2])
@pytest.mark.parametrize("rows_per_task", [ROWS_PER_TASK, 2])
def test_skew_safe_join_emits_each_match_once(spark, rows_per_task, matches_per_task):
    left = make_skewed_rows(2, 90)
    right = make_skewed_rows(3, 90)
    expected = [
        (left_id, right_id)
        for left_id, key, _ in left
        for right_id in [m for m, right_key, _ in right if right_key == key] or [None]
    ]
    right_df = create_df(spark, SKEWED_SCHEMA, right).selectExpr("id AS other", "key")
    limits = (rows_per_task, matches_per_task)
    joined_df = skew_safe_left_join(
        create_df(spark, SKEWED_SCHEMA, left), right_df, ["key"], *limits
    )
    assert joined_df.columns == ["id", "key", "value", "other"]
    assert_same_rows(collect_sorted(joined_df, "id", "other"), expected)


@pytest.mark.parametrize("n_others", [0, 10 * MAX_PUSHDOWN_KEYS])
def test_small_key_sets_are_pushed_down_to_scan(spark, configure, n_others):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = make_skewed_rows(3, 300)
    keys = [
        (None, 1),
        ("hot", None),
        ("k7", 2),
        *[(f"other {n}", 1) for n in range(n_others)],
    ]
    materialized_df = materialize(create_df(spark, SKEWED_SCHEMA, rows))
    result = filter_by_keys(
        materialized_df, create_df(spark, "key string, value int", keys)
    )
    assert ("In(key," in get_query_plan(result)) == (n_others == 0)
    assert "hashpartitioning" not in get_query_plan(result)
    assert_same_rows(result.collect(), [row for row in rows if row[1:] in keys])


@pytest.mark.parametrize("rows_per_task", [ROWS_PER_TASK, 20])
def test_running_window_carries_values_across_partitions(spark, rows_per_task):
    rows = [
        (n, key, None if 300 < n < 1500 else value)
        for n, key, value in make_skewed_rows(4, 600)
    ]
    totals = defaultdict(int)
    last_values = {}
    expected = []
    for n, key, value in sorted(rows):
        totals[key] += value or 0
        expected.append((n, key, value, totals[key], last_values.get(key)))
        last_values[key] = last_values.get(key) if value is None else value
    window = RunningWindow(
        ["id"], totals={"sum": F.col("value")}, previous={"last": F.col("value")}
    )
    result = window.within(
        create_df(spark, SKEWED_SCHEMA, rows), ["key"], rows_per_task
    )
    assert_same_rows(result.collect(), expected)
    hot_rows = (
        result.filter("key = 'hot'").select(F.spark_partition_id(), "sum").collect()
    )
    assert (len({partition_id for partition_id, _ in hot_rows}) > 1) == (
        rows_per_task == 20
    )


def test_first_per_key_preserves_nulls(spark):
    rows = make_skewed_rows(5, 300)
    first_rows = {key: (key, n, value) for n, key, value in sorted(rows, reverse=True)}
    result = first_per_key(create_df(spark, SKEWED_SCHEMA, rows), ["key"], "id")
    assert_same_rows(result.collect(), first_rows.values())


def test_rows_are_numbered_without_gaps(spark):
    rows = make_skewed_rows(6, 500)
    numbered_df = number_rows(
        create_df(spark, SKEWED_SCHEMA, rows), ["id"], "number", start=1
    )
    assert_same_rows(
        numbered_df.collect(), [(*row, n) for n, row in enumerate(sorted(rows), 1)]
    )


def test_lower_median_is_exact(spark):
    rows = make_skewed_rows(7, 900)
    groups = defaultdict(list)
    for _, key, value in rows:
        groups[key] += [] if value is None else [value]
    expected = [(key, median_low(values)) for key, values in groups.items() if values]
    medians_df = lower_median(
        create_df(spark, SKEWED_SCHEMA, rows), ["key"], "value", "median"
    )
    assert_same_rows(medians_df.collect(), expected)


def make_edge_case_graph() -> list[tuple[int, int]]:
    """Build a shuffled chain, a star, a sparse random graph, a self-loop and a duplicate edge."""
    rng = Random(8)
    chain = rng.sample(range(150), 150)
    random_edges = [tuple(rng.sample(range(-100, 0), 2)) for _ in range(80)]
    star_edges = [(299, n) for n in range(200, 299)]
    return [*zip(chain, chain[1:]), *star_edges, *random_edges, (299, 299), (200, 299)]


@pytest.mark.parametrize("links_per_task", [EDGES_PER_TASK, 10])
def test_connected_components_are_labelled_by_min_node_id(spark, links_per_task):
    edges = make_edge_case_graph()
    expected = [
        (node, min(component))
        for component in components([], edges)
        for node in component
    ]
    result = connected_components(
        create_df(spark, "a bigint, b bigint", edges), links_per_task
    )
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("links_per_task", [EDGES_PER_TASK, 100])
def test_nearest_sources_match_per_source_shortest_paths(spark, links_per_task):
    edges = make_edge_case_graph()
    nodes = list(dict.fromkeys(node for edge in edges for node in edge))
    sources = {nodes[0]: 1, nodes[20]: 0, 201: 1, 202: 1, nodes[-1]: 0, 999: 0}
    candidates_by_node = defaultdict(list)
    for source, priority in sources.items():
        for node, hops in compute_hop_distances(source, edges).items():
            candidates_by_node[node].append((hops, priority, source))
    result = nearest_sources(
        symmetrize_edges(create_df(spark, "a bigint, b bigint", edges)),
        create_df(spark, "node bigint, priority int", sources.items()),
        create_df(spark, "place int, node bigint", enumerate(nodes)),
        links_per_task,
    )
    assert_same_rows(
        result.collect(),
        [(node, *min(candidates)) for node, candidates in candidates_by_node.items()],
    )


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for j, target_char in enumerate(target):
            substitution_cost = prev_row[j] + (source_char != target_char)
            row.append(min(row[-1] + 1, prev_row[j + 1] + 1, substitution_cost))
    return row[-1]


def test_similar_texts_match_brute_force_across_lengths(spark):
    rng = Random(9)

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randint(0, 3)):
            index = rng.randint(0, len(text))
            suffix = text[index + rng.randint(0, 1) :]
            text = text[:index] + rng.choice(["", "a", "😀"]) + suffix
        return text

    lengths = [0, 1, 2, 3, 6, 47, 48, 49, 80] * 3
    candidates = {"".join(rng.choices("abé", k=length)) for length in lengths}
    queries = {
        apply_random_edits(text) for text in sorted(candidates) for _ in range(4)
    }
    distances = [
        (query, candidate, edit_distance(query, candidate))
        for query in queries
        for candidate in candidates
    ]
    queries_df = create_df(spark, "query string", zip(queries))
    result = find_similar_texts(
        queries_df, create_df(spark, "candidate string", zip(candidates)), 2
    )
    assert_same_rows(result.collect(), [pair for pair in distances if pair[2] <= 2])
