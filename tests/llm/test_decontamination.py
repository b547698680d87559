import random
import re

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_documents_df,
    generate_text,
)
from tests.support.comparing import assert_matches_sql, collect_sorted
from tillmap.llm import queries
from tillmap.llm.bloom import BloomFilter
from tillmap.llm.decontamination import (
    OverlapSettings,
    benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)

# These questions are synthetic test data.
QUESTION_TEMPLATE = (
    "{0} walks {2} {3} to school and {1} walks {4} {5} to work. How much further than {6} "
    "does {7} walk?"
)
ORIGINAL = QUESTION_TEMPLATE.format("Tom", "Ann", 3, "miles", 5, "miles", "Tom", "Ann")
PASSAGE = generate_text(1, 40)
CASES = {
    "copied": ORIGINAL,
    "shouted": ORIGINAL.upper(),
    "reflowed": ORIGINAL.lower().replace(" ", " ,\n"),
    "refilled": QUESTION_TEMPLATE.format(
        "Mia", "Raj", "1,200.5", "km", "two", "kilometres", "Mia", "Raj"
    ),
    "names mixed up": QUESTION_TEMPLATE.format(
        "Mia", "Raj", 3, "km", 5, "km", "Raj", "Leo"
    ),
    "names merged": QUESTION_TEMPLATE.format(
        "Mia", "Mia", 3, "km", 5, "km", "Mia", "Mia"
    ),
    "units mixed up": QUESTION_TEMPLATE.format(
        "Mia", "Raj", 3, "km", 5, "hours", "Mia", "Raj"
    ),
    "last name slipped": ORIGINAL.replace("does Ann", "does Tom"),
    "long excerpt": " ".join(PASSAGE.split()[10:23]),
    "short excerpt": " ".join(PASSAGE.split()[10:22]),
    "interrupted": re.sub(r"(\w+ ){8}", r"\g<0>um ", PASSAGE),
    "figures": "9 8 7 6 5 4 3 2 1 " * 20,
    "stutter": "the " * 200,
}


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (1, ORIGINAL),
        (2, PASSAGE),
        (3, PASSAGE),
        (4, "1 2 3 4 5 6 7 8"),
        (5, "the " * 20),
    ]
    return spark.createDataFrame(
        [*items, (6, None), (None, "")], "item_id long, text string"
    )


def test_detects_leaks_when_template_slots_are_consistent(spark, benchmark):
    rows = enumerate(
        [
            f"{generate_text(8, 5)}. {text} {generate_text(9, 5)}"
            for text in CASES.values()
        ],
        2,
    )
    flags = collect_by_id(
        flag_contaminated(create_documents_df(spark, rows), benchmark)
    )
    leaks = {
        name: (flags[doc_id].item_ids, flags[doc_id].reparameterised)
        for doc_id, name in enumerate(CASES, 2)
        if flags[doc_id].contaminated
    }
    assert leaks == {
        "copied": ([1], False),
        "shouted": ([1], False),
        "reflowed": ([1], False),
        "refilled": ([1], True),
        "last name slipped": ([1], False),
        "long excerpt": ([2], False),
        "interrupted": ([2], False),
        "stutter": ([5], False),
    }
    assert flags[2].coverage == 1


@pytest.mark.parametrize("n_items", [50, 51])
def test_shared_passage_matches_every_item_containing_it(spark, n_items):
    context = generate_text(2, 30)
    ids = list(range(n_items))
    items = [(n, f"{context} {generate_text(100 + n, 3)}") for n in ids]
    items += [(100 + n, ORIGINAL.replace("3", str(1000 + n))) for n in ids]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [context, items[7][1], CASES["refilled"], " ".join(context.split()[:12])]
    flags = flag_contaminated(create_documents_df(spark, enumerate(texts)), benchmark)
    assert collect_sorted(flags, "doc_id", "item_ids", "coverage") == [
        (0, ids, pytest.approx(30 / 33)),
        (1, ids, 1),
        (2, [100 + n for n in ids], 1),
        (3, [], 0),
    ]


def test_collapsing_shared_passages_preserves_matches(spark):
    rng = random.Random(0)
    phrases = [generate_text(seed, rng.randint(6, 14)) for seed in range(8)]

    def generate_fragment():
        names = rng.choices(["Tom", "Ann", "Mia"], k=4)
        units = rng.choices(["km", "m"], k=2)
        question = QUESTION_TEMPLATE.format(
            *names[:2], 3, units[0], 5, units[1], *names[2:]
        )
        return rng.choice(
            [*phrases, question, question, generate_text(rng.randint(10, 30), 7)]
        )

    def generate_rows(count):
        return enumerate(
            " ".join(generate_fragment() for _ in range(1 + n % 3))
            for n in range(count)
        )

    benchmark = spark.createDataFrame(
        list(generate_rows(60)), "item_id long, text string"
    )
    docs = create_documents_df(spark, generate_rows(60))
    baseline = collect_sorted(
        benchmark_matches(docs, benchmark, OverlapSettings(max_items=60))
    )
    assert 100 < len(baseline) < 1800
    for max_items in (0, 3):
        assert (
            collect_sorted(
                benchmark_matches(docs, benchmark, OverlapSettings(max_items=max_items))
            )
            == baseline
        )


def test_short_and_numeric_items_require_verbatim_match(spark):
    # These benchmark items are synthetic test data.
    items = [
        "Compute 12 + 34 * 56 - 78 / 9 + 10",
        "Who wrote Hamlet?",
        "7 * 8",
        "Photosynthesis",
    ]
    benchmark = spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string"
    )
    leaked_texts = [
        *items,
        *[
            f"{generate_text(1, 9)} {item.upper()} {generate_text(2, 9)}"
            for item in items
        ],
    ]
    clean_texts = ["Compute 21 + 43 * 65 - 87 / 9 + 11", "Who wrote Emma?", "7 * 9"]
    clean_texts += ["who", "wrote Hamlet"]
    matches = benchmark_matches(
        create_documents_df(spark, enumerate(leaked_texts + clean_texts)), benchmark
    )
    assert collect_sorted(
        matches, "document.id", "item_id", "coverage", "reparameterised"
    ) == [(i, i % len(items), 1, False) for i in range(len(leaked_texts))]


def test_flagged_documents_match_reference_sql(spark, medium_dir):
    flagged = queries.benchmark_contamination(spark, medium_dir).filter("contaminated")
    leaks = flagged.selectExpr("doc_id", "explode(item_ids) AS item_id")
    assert_matches_sql(leaks, queries.VERBATIM_LEAKS_SQL, medium_dir)


def test_edge_case_rows_are_flagged_independently(spark, benchmark):
    docs = create_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (None, ORIGINAL),
            (7, f"{generate_text(3, 90_000)} {PASSAGE}"),
        ],
    )
    flags = flag_contaminated(docs, benchmark).collect()
    assert len(flags) == len(EDGE_CASE_ROWS) + 2
    assert sorted(row.item_ids for row in flags if row.contaminated) == [[1], [2]]
    assert collect_sorted(drop_contaminated(docs, benchmark)) == collect_sorted(
        create_documents_df(spark, EDGE_CASE_ROWS)
    )


def test_empty_inputs_produce_no_leaks(spark, benchmark):
    assert flag_contaminated(create_documents_df(spark, []), benchmark).isEmpty()
    flags = flag_contaminated(
        create_documents_df(spark, [(1, ORIGINAL)]), benchmark.limit(0)
    )
    assert collect_sorted(flags) == [(1, False, 0, [], 0, False)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(20_000).selectExpr("id", "xxhash64(id) AS key")
    hits = BloomFilter.of(keys.filter("id < 1000"), "key").may_contain(
        np.array(keys.toArrow()[1])
    )
    assert list(hits[:1000]) == list(range(1000)) and len(hits) < 1020
