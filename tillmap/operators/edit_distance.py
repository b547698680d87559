"""An exact similarity join on Levenshtein distance, implemented as an equi-join on signatures.

Two texts within k edits can be made equal by deleting at most k characters from each, so short
texts are joined on their deletion variants. Long texts have too many variants and are split into
k + 1 segments instead. At least one segment must be unchanged and shifted by at most k positions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmap.operators.partitioning import ensure_parallelism

_MAX_SHORT_TEXT_LENGTH = 48


def find_similar_texts(
    queries: DataFrame, candidates: DataFrame, max_distance: int
) -> DataFrame:
    """Return distinct (`query`, `candidate`, `distance`) matches within `max_distance` edits."""
    k = int(max_distance)
    query_texts = ensure_parallelism(queries.selectExpr("query AS text").distinct())
    candidate_texts = ensure_parallelism(
        candidates.selectExpr("candidate AS text").distinct()
    )
    probes = _deletion_variants(
        query_texts.filter(F.length("text") <= _MAX_SHORT_TEXT_LENGTH + k), k
    ).union(
        _segment_signatures(
            query_texts.filter(F.length("text") > _MAX_SHORT_TEXT_LENGTH - k),
            k,
            slack=k,
        )
    )
    index = _deletion_variants(
        candidate_texts.filter(F.length("text") <= _MAX_SHORT_TEXT_LENGTH), k
    ).union(
        _segment_signatures(
            candidate_texts.filter(F.length("text") > _MAX_SHORT_TEXT_LENGTH),
            k,
            slack=0,
        )
    )
    # Force a sort-merge join: the planner misses the ~100x row explosion and might broadcast.
    pairs = probes.toDF("query", "signature").join(
        index.toDF("candidate", "signature").hint("merge"), "signature"
    )
    distance = F.levenshtein("query", "candidate", k)
    scored_pairs = (
        pairs.select("query", "candidate").distinct().withColumn("distance", distance)
    )
    return scored_pairs.filter("distance >= 0")


def _deletion_variants(texts: DataFrame, k: int) -> DataFrame:
    """Hash every variant of each text with up to `k` characters deleted.

    Deletion positions are non-decreasing. Deleting one past the end is a no-op.
    """
    variants = texts.selectExpr("text", "text AS variant", "1 AS place")
    for _ in range(k):
        variants = variants.selectExpr(
            "text", "variant", "explode(sequence(place, length(variant) + 1)) AS place"
        ).selectExpr("text", "overlay(variant, '', place, 1) AS variant", "place")
    return variants.select("text", F.xxhash64("variant"))


def _segment_signatures(texts: DataFrame, k: int, slack: int) -> DataFrame:
    """Hash each text's k + 1 segments for every length difference and shift within `slack`."""
    start = f"piece * size div {k + 1}"
    stop = f"(piece + 1) * size div {k + 1}"
    sizes = f"sequence(length(text) - {slack}, length(text) + {slack})"
    return (
        texts.selectExpr("*", f"explode({sizes}) AS size")
        .selectExpr("*", f"explode(sequence(0, {k})) AS piece")
        .selectExpr("*", f"explode(sequence({-slack}, {slack})) AS shift")
        .selectExpr(
            "text",
            f"xxhash64(size, piece, substr(text, {start} + shift + 1, {stop} - {start}))",
        )
    )
