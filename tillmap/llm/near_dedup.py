"""Near-duplicate document detection using SetSketch over word shingles.

1. Sketch every text and pick one representative for each set of exact duplicates.
2. Cluster candidates that share an LSH band of registers and whose estimated similarity is not far
   below the threshold. This step shuffles only sketches.
3. Within each candidate cluster, verify every match against the full shingle sets.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmap.llm import set_sketch
from tillmap.llm.buckets import (
    ITEMS_PER_BLOCK,
    PairPredicate,
    linked_classes,
    find_candidate_buckets,
)
from tillmap.llm.shingles import ShingleSets
from tillmap.llm.texts import map_texts, normalized_text
from tillmap.sources.scratch import materialize, self_contained

_REGISTER_DTYPE = np.dtype("<u2")
_ESTIMATES_PER_BATCH = 4096
# A pair is pruned when its estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 5


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold has a 1 in 200,000 chance of sharing no band.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    registers_per_band: int = 6

    @property
    def registers(self) -> int:
        return self.bands * self.registers_per_band

    def sketch(self, texts: pa.StringArray) -> tuple[np.ndarray, pa.Array]:
        sets = ShingleSets(texts, self.shingle_words)
        sketches = set_sketch.sketch(
            sets.elements(), sets.sizes, self.registers
        ).astype(_REGISTER_DTYPE)
        return sets.sizes, pa.array([row.tobytes() for row in sketches], pa.binary())

    def likely(self, batch: pa.RecordBatch) -> PairPredicate:
        """Build a sketch-based prefilter that accepts nearly every similar pair."""
        sketches = np.frombuffer(b"".join(batch["sketch"].to_pylist()), _REGISTER_DTYPE)
        sketches, sizes = (
            sketches.reshape(len(batch), -1),
            batch["n_shingles"].to_numpy(),
        )
        std_error = np.sqrt(self.threshold * (1 - self.threshold) / self.registers)
        cutoff = self.threshold - _STANDARD_ERRORS * std_error - 1 / self.registers

        def is_candidate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            passed = self._reaches(
                np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
            )
            pairs = np.flatnonzero(passed)
            for chunk in np.array_split(pairs, len(pairs) // _ESTIMATES_PER_BATCH + 1):
                indices = np.array([a[chunk], b[chunk]])
                passed[chunk] = (
                    set_sketch.estimate_jaccard(*sketches[indices], *sizes[indices])
                    >= cutoff
                )
            return passed

        return is_candidate

    def confirmed(self, batch: pa.RecordBatch) -> PairPredicate:
        """Build a predicate that applies `likely`, then checks the exact Jaccard similarity."""
        is_candidate = self.likely(batch)
        sets = ShingleSets(batch["text"], self.shingle_words)

        def is_match(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            passed = is_candidate(a, b)
            a, b = a[passed], b[passed]
            overlap = sets.intersection_sizes(a, b)
            passed[passed] = self._reaches(
                overlap, sets.sizes[a] + sets.sizes[b] - overlap
            )
            return passed

        return is_match

    def _reaches(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        min_ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return numerator * min_ratio.denominator >= denominator * min_ratio.numerator


@self_contained
def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    items_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    Documents match if the Jaccard similarity of their full `ShingleSets` is at or above the
    threshold. `component_id` is the lowest id in the connected component, and that document is
    `kept`. Null texts and texts without words never match. Neither do rows with a null id, which
    are kept with a null component. Rows that share an id share a component. Other columns are
    ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), normalized_text().alias("text"))
    key_columns = ["doc_id", F.unhex(F.sha2("text", 256)).alias("digest")]
    sketched = map_texts(
        docs, similarity.sketch, "n_shingles long, sketch binary", key_columns
    )
    sketched = materialize(sketched)
    eligible = sketched.filter("doc_id IS NOT NULL AND n_shingles > 0")
    representatives = materialize(
        eligible.groupBy("digest").agg(
            F.min("doc_id").alias("node"),
            *[F.first(name).alias(name) for name in ("n_shingles", "sketch")],
        )
    )

    candidates = _cluster_near_duplicates(
        representatives, similarity, items_per_block
    ).join(representatives, "node")
    texts = docs.select(*key_columns, "text").withColumnRenamed("doc_id", "node")
    texts = texts.join(candidates.hint("shuffle_hash"), ["node", "digest"])
    texts = materialize(texts.dropDuplicates(["node", "digest"]))
    entries = texts.selectExpr(
        "component AS bucket", "node", "octet_length(text) AS bytes", "true AS listed"
    )
    components = linked_classes(
        find_candidate_buckets(entries, items_per_block),
        texts.drop("component", "digest"),
        similarity.confirmed,
    )

    clustered = representatives.join(components, "node", "left")
    clustered = clustered.selectExpr("digest", "nvl(component, node) AS lowest")
    component_id = F.expr("if(doc_id IS NULL, NULL, nvl(lowest, doc_id))")
    return sketched.join(clustered, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the `kept` documents with all their columns, deduplicated by id and text."""
    duplicate_ids = (
        near_duplicate_classes(docs, similarity).filter("NOT kept").select("doc_id")
    )
    join_condition = docs["doc_id"] == duplicate_ids["doc_id"]
    deduped = docs.join(duplicate_ids.hint("shuffle_hash"), join_condition, "left_anti")
    return deduped.dropDuplicates(["doc_id", "text"])


def _cluster_near_duplicates(
    representatives: DataFrame, similarity: SimilaritySettings, items_per_block: int
) -> DataFrame:
    band_bytes = similarity.registers_per_band * _REGISTER_DTYPE.itemsize
    band_hashes = [
        f"xxhash64({band}, substring(sketch, {1 + band * band_bytes}, {band_bytes}))"
        for band in range(similarity.bands)
    ]
    entries = representatives.selectExpr(
        "node",
        f"{band_bytes * similarity.bands} AS bytes",
        "true AS listed",
        f"explode(array({', '.join(band_hashes)})) AS bucket",
    )
    candidates = find_candidate_buckets(entries, items_per_block)
    return linked_classes(candidates, representatives.drop("digest"), similarity.likely)
