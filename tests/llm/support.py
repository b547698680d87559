"""Synthetic test documents and naive reference implementations for checking the operators."""

import random
from collections.abc import Callable, Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ka lo mi nu pe ra si to vu we xa yo zi be da fo".split()


def generate_text(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return " ".join(words)


# Covers null and blank texts, a very long text, a duplicate row, a duplicate id and null ids.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\n"),
    (4, "12345 ?!"),
    (5, generate_text(5, 150_000)),
    (6, generate_text(6, 30)),
    (6, generate_text(6, 30)),
    (7, generate_text(7, 30)),
    (7, generate_text(8, 30)),
    (None, generate_text(9, 30)),
    (None, None),
    (-8, "\x00 \U0001f600 é 中文"),
]

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = "row node score kept document digest _text component_id features lines ids label".split()


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], lang: str | None = "xx"
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, adding `lang` and the `CONFLICTING_COLUMNS`."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    lang_expr = f"'{lang}'" if lang else "string(NULL)"
    return docs.selectExpr(
        "*",
        f"{lang_expr} AS lang",
        *[f"'extra' AS {name}" for name in CONFLICTING_COLUMNS],
    )


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def brute_force_components(
    nodes: list[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict:
    """Map each node to the smallest node in its connected component by comparing all pairs."""
    components = {node: node for node in nodes}
    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if components[a] != components[b] and has_edge(a, b):
                low, high = sorted([components[a], components[b]])
                components = {
                    node: low if label == high else label
                    for node, label in components.items()
                }
    return components


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def add_typos(
    text: str, n_edits: int, rng: random.Random, alphabet: str = "aké"
) -> str:
    for _ in range(n_edits):
        pos = rng.choice([0, len(text), *[rng.randint(0, len(text))] * 3])
        letter = rng.choice(alphabet)
        inserted, n_deleted = rng.choice([("", 1), (letter, 0), (letter, 1)])
        text = text[:pos] + inserted + text[pos + n_deleted :]
    return text
