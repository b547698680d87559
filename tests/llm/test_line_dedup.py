import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    brute_force_components,
    create_documents_df,
    edit_distance,
    add_typos,
    generate_text,
)
from tests.support.comparing import sort_rows, collect_sorted
from tillmap.llm import queries
from tillmap.llm.banded_distance import EditDistanceMatcher
from tillmap.llm.buckets import find_candidate_buckets
from tillmap.llm.line_dedup import (
    dedup_lines,
    drop_repeated_lines,
    line_classes,
    segment_keys,
)
from tillmap.llm.rare_grams import rare_gram_entries
from tillmap.llm.texts import CodePointBuffer


@pytest.mark.parametrize("max_edits", [0, 1, 3, 8, 30])
def test_banded_edit_distance_matches_full_matrix(max_edits):
    rng, texts = random.Random(max_edits), []
    for _ in range(400):
        text = "".join(rng.choices("ak\n", k=rng.choice([0, 2, 9, 40, 110])))
        texts += [text, add_typos(text, rng.randint(0, 2 * max_edits + 2), rng)]
    matcher = EditDistanceMatcher(CodePointBuffer(pa.array(texts)), max_edits)
    expected = [edit_distance(a, b) <= max_edits for a, b in zip(texts, texts[1:])]
    assert (
        matcher(np.arange(len(texts) - 1), np.arange(1, len(texts))).tolist()
        == expected
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3, 4, 7])
def test_near_duplicate_lines_always_share_a_segment_key(max_edits):
    rng = random.Random(max_edits)
    min_length = 4 * (max_edits + 1)
    texts = []
    while len(texts) < 10_000:
        line = "".join(
            rng.choices("bcdefghijlmnop", k=rng.randint(min_length, 4 * min_length))
        )
        if len(variant := add_typos(line, max_edits, rng)) >= min_length:
            texts += [line, variant]
    _, segments, probes = segment_keys(pa.array(texts), max_edits, min_length)
    index_keys = [set(keys) for keys in segments.to_pylist()]
    lookup_keys = [
        indexed.union(keys) for indexed, keys in zip(index_keys, probes.to_pylist())
    ]
    for i in range(0, len(texts), 2):
        assert index_keys[i] & lookup_keys[i + 1] or index_keys[i + 1] & lookup_keys[i]


def test_short_lines_within_length_based_edit_limit_share_a_segment_key():
    rng, texts = random.Random(0), []
    while len(texts) < 40_000:
        line = "".join(rng.choices("bcdefghijlmnop", k=rng.randint(16, 52)))
        variant = add_typos(line, n_edits := rng.randint(1, 3), rng)
        if min(len(line), len(variant)) >= 16 * n_edits:
            texts += [line, variant]
    _, segments, probes = segment_keys(pa.array(texts), 3, 48)
    index_keys = [set(keys) for keys in segments.to_pylist()]
    lookup_keys = [
        indexed.union(keys) for indexed, keys in zip(index_keys, probes.to_pylist())
    ]
    for i in range(0, len(texts), 2):
        assert index_keys[i] & lookup_keys[i + 1] or index_keys[i + 1] & lookup_keys[i]


def test_edit_limit_scales_with_shorter_line_length(spark):
    cases = [
        (length, n) for length in (15, 16, 31, 32, 47, 48, 64) for n in (1, 2, 3, 4)
    ]
    lines = [generate_text(seed, 20)[:length] for seed, (length, _) in enumerate(cases)]
    texts = [
        f"{line}\n{line[:7]}{'#' * n}{line[7:]}" for line, (_, n) in zip(lines, cases)
    ]
    result = collect_sorted(
        dedup_lines(create_documents_df(spark, enumerate(texts))), "doc_id", "n_near"
    )
    matched_cases = [cases[doc_id] for doc_id, n_near in result if n_near]
    assert sorted(matched_cases) == [
        (length, n) for length, n in cases if n <= min(length // 16, 3)
    ]


def test_clusters_in_oversized_buckets_match_brute_force(spark):
    rng = random.Random(0)
    lines = [generate_text(seed, 9)[:33] for seed in range(3)]
    while len(lines) < 150:
        lines.append(add_typos(rng.choice(lines), rng.randint(0, 5), rng))
    docs = create_documents_df(
        spark, [(i, "\n".join(lines[5 * i : 5 * i + 5])) for i in range(30)]
    )

    def is_near_duplicate(a, b):
        a, b = lines[a], lines[b]
        return edit_distance(a, b) <= sum(
            min(len(a), len(b)) >= min_length for min_length in (11, 21, 31)
        )

    components = brute_force_components(list(range(150)), is_near_duplicate)
    result = sorted(line_classes(docs, 3, 31, items_per_block=4).collect())
    representatives = {row.class_id: i for i, row in enumerate(result) if row.kept}
    assert 10 < len(representatives) < 100
    assert [representatives[row.class_id] for row in result] == list(
        components.values()
    )


def test_templated_lines_match_only_their_near_duplicates(spark):
    rng = random.Random(1)
    template = generate_text(1, 15)
    lines = [f"{template} {rng.randbytes(12).hex()}" for _ in range(600)]
    lines += [add_typos(line, 3, rng) for line in lines[:300]]
    docs = create_documents_df(spark, enumerate(lines))
    entries = rare_gram_entries(docs.selectExpr("doc_id AS node", "text"), 3)
    assert collect_sorted(
        find_candidate_buckets(entries, 100).select("blocks").distinct()
    ) == [(1,)]
    class_ids = [
        row.class_id for row in sorted(line_classes(docs, items_per_block=20).collect())
    ]
    assert len(set(class_ids)) == 600 and class_ids[600:] == class_ids[:300]


def test_keeps_only_first_occurrence_of_each_line(spark):
    long_line = generate_text(1, 20)
    rows = [
        (2, f"menu\n\n{long_line}!!\nown\nown\nmenus"),
        (1, f"menu\n{long_line}\n"),
        (3, f"{long_line}\n \nmenu"),
        (None, "own\nlast"),
    ]
    docs = create_documents_df(spark, rows).selectExpr("*", "0 AS n_chars")
    assert collect_sorted(dedup_lines(docs)) == [
        (1, 2, 0, 0, f"menu\n{long_line}\n"),
        (2, 5, 2, 1, "\nown\nmenus"),
        (3, 2, 2, 0, " "),
        (None, 2, 1, 0, "last"),
    ]
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted(deduped_df, "doc_id", "n_chars") == [
        (1, len(long_line) + 6),
        (2, 10),
        (None, 4),
    ]


def test_edge_case_rows_without_duplicate_lines_are_unchanged(spark):
    assert collect_sorted(
        dedup_lines(create_documents_df(spark, EDGE_CASE_ROWS)), "doc_id", "text"
    ) == sort_rows(EDGE_CASE_ROWS)
    for rows in ([], [(1, "\n")]):
        assert (
            collect_sorted(
                dedup_lines(create_documents_df(spark, rows)), "doc_id", "text"
            )
            == rows
        )


def test_removes_all_duplicate_lines_from_sample_table(spark, medium_dir):
    result = queries.line_dedup(spark, medium_dir).collect()
    lines = [line for row in result for line in row.text.split("\n") if line.strip()]
    assert (
        len(lines)
        == len(set(lines))
        == sum(r.n_lines - r.n_exact - r.n_near for r in result)
    )
    assert any(row.n_exact for row in result) and any(row.n_near for row in result)
