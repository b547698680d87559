import random
import re

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    brute_force_components,
    create_documents_df,
    generate_text,
)
from tests.support.comparing import sort_rows, collect_sorted
from tests.support.plans import only_scalable_writes
from tillmap.llm import queries, set_sketch
from tillmap.llm.near_dedup import (
    SimilaritySettings,
    drop_near_duplicates,
    near_duplicate_classes,
)


def shingles(text, width):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    starts = range(max(len(words) - width, 0) + 1)
    return {tuple(words[start : start + width]) for start in starts} - {()}


def brute_force_dedup(rows, width):
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    components = brute_force_components(
        list(sets),
        lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0,
    )
    return sort_rows(
        (doc_id, len(sets[doc_id]), root, doc_id == root)
        for doc_id, root in components.items()
    )


def build_sketches(*sets):
    return set_sketch.sketch(
        np.concatenate(sets), np.array([len(elements) for elements in sets]), 240
    )


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(0).integers(1 << 62, size=3000)
    a, b, union, empty = build_sketches(
        elements[:5], elements[2:], elements, elements[:0]
    )
    assert (set_sketch.merge(a, b) == union).all() and (
        set_sketch.merge(a, empty) == a
    ).all()


@pytest.mark.parametrize(
    "only_a, both, only_b", [(1, 8, 1), (0, 400, 100), (70, 20, 10), (0, 1, 0)]
)
def test_jaccard_estimate_is_unbiased_and_at_least_as_precise_as_minhash(
    only_a, both, only_b
):
    elements = np.random.default_rng(1).integers(
        1 << 62, size=(500, only_a + both + only_b)
    )
    a = build_sketches(*elements[:, : only_a + both])
    b = build_sketches(*elements[:, only_a:])
    sizes = np.full(500, only_a + both), np.full(500, both + only_b)
    estimates = set_sketch.estimate_jaccard(a, b, *sizes)
    true_jaccard = both / elements.shape[1]
    assert estimates.mean() == pytest.approx(true_jaccard, abs=0.005)
    assert (a == b).mean() == pytest.approx(true_jaccard, abs=0.005)
    assert estimates.std() <= 1.1 * np.sqrt(true_jaccard * (1 - true_jaccard) / 240)


def test_clusters_in_oversized_buckets_match_brute_force(spark):
    rng = random.Random(0)
    texts = [generate_text(seed, 60).split() for seed in range(2)]
    while len(texts) < 200:
        words = list(rng.choice(texts[:40]))
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(60)] = generate_text(rng.randrange(1000), 1)
        texts.append(words)
    rows = [(-i, " ".join(words)) for i, words in enumerate(texts)]
    with only_scalable_writes():
        result = collect_sorted(
            near_duplicate_classes(create_documents_df(spark, rows), items_per_block=5)
        )
    assert (
        result == brute_force_dedup(rows, 5)
        and 10 < sum(kept for *_, kept in result) < 100
    )


def test_whitespace_splitting_case_folding_and_inclusive_threshold(spark):
    texts = ["a b c d e", "A\tb\r\nc  d\x0be f", "a b c"]
    texts += ["É x", "é x", "x\u00a0y", "x y", "Solo", "solo "]
    result = near_duplicate_classes(
        create_documents_df(spark, enumerate(texts)),
        SimilaritySettings(shingle_words=2),
    )
    assert collect_sorted(result) == brute_force_dedup(enumerate(texts), 2)
    assert collect_sorted(result.filter("NOT kept"), "doc_id", "component_id") == [
        (1, 0),
        (8, 7),
    ]


def test_sample_table_clusters_match_brute_force(spark, small_dir):
    docs = collect_sorted(
        spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id", "text"
    )
    assert collect_sorted(queries.near_dedup(spark, small_dir)) == brute_force_dedup(
        docs, 2
    )


def test_drops_only_duplicates_from_edge_case_rows(spark):
    docs = create_documents_df(
        spark,
        [*EDGE_CASE_ROWS, (20, generate_text(5, 149_000)), (21, generate_text(8, 30))],
    )
    assert collect_sorted(drop_near_duplicates(docs)) == collect_sorted(
        create_documents_df(spark, set(EDGE_CASE_ROWS))
    )
    assert near_duplicate_classes(create_documents_df(spark, [])).isEmpty()
