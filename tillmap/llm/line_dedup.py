"""Exact and near-duplicate line removal across a corpus.

If a line is split into k + 1 segments, any line within k edits contains one of those segments at
a nearby position (Li, Deng, Wang and Feng, VLDB 2012). Each distinct line is therefore indexed by
its segments and probes the index with a few substrings, and only candidate pairs are compared.
Lines that share a segment with thousands of others are first re-bucketed by `rare_grams`.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmap.llm.arrays import SpanHashes, parent_indices, concat_ranges, to_lists
from tillmap.llm.banded_distance import MAX_SUPPORTED_EDITS, EditDistanceMatcher
from tillmap.llm.buckets import (
    ITEMS_PER_BLOCK,
    PairPredicate,
    linked_classes,
    find_candidate_buckets,
)
from tillmap.llm.rare_grams import rare_gram_entries
from tillmap.llm.texts import (
    DOCUMENT_KEY,
    CodePointBuffer,
    iter_chunks,
    document_key,
    normalized_text,
)
from tillmap.sources.scratch import materialize, self_contained

MAX_EDITS = 3
MIN_CHARS = 48

# Segment widths are multiples of this, so lines of similar length mostly share one index.
_WIDTH_STEP = 4
_OVERSIZED_BUCKET_FILTER = "blocks > 8"
_LINES_SCHEMA = (
    f"document {DOCUMENT_KEY}, line_no int, digest binary, bytes long, segments array<long>, "
    "probes array<long>"
)


def dedup_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return each row's `doc_id` and `text`, without the duplicate lines found by `line_classes`.

    `n_lines` counts the non-blank input lines. Of those removed, `n_exact` match an earlier line
    exactly and `n_near` do not. Blank lines and null or empty texts are preserved, and texts may
    be of any length. Rows with the same id and text count as one document and get the same result.
    Other columns are ignored.
    """
    cleaned = _clean_documents(docs.select("doc_id", "text"), max_edits, min_chars)
    return cleaned.select("row.doc_id", "n_lines", "n_exact", "n_near", "text")


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Deduplicate lines as in `dedup_lines` and drop documents whose lines were all removed.

    `n_chars` is recomputed if present. All other columns pass through unchanged.
    """
    remaining = _clean_documents(docs, max_edits, min_chars).filter(
        "n_lines = 0 OR n_exact + n_near < n_lines"
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast("long"))
    return remaining.select(row.alias("row")).select("row.*")


@self_contained
def line_classes(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_chars: int = MIN_CHARS,
    items_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Return `document` (a `document_key`), `line_no` and `class_id` for each non-blank line.

    Texts are split on line feeds. Two lines match if they are within the `allowed_edits` of the
    shorter one, and a class is a connected component of matches. `kept` marks its first line,
    ordered by id (nulls last) and line number. `is_new` marks each distinct line's first occurrence.
    """
    if not 0 <= max_edits <= MAX_SUPPORTED_EDITS or min_chars < _WIDTH_STEP * (
        max_edits + 1
    ):
        raise ValueError(
            f"lines of {min_chars} characters cannot take {max_edits} edits"
        )
    docs = docs.select(
        document_key(docs).alias("document"), normalized_text().alias("text")
    )
    fingerprint = partial(_fingerprint_lines, max_edits=max_edits, min_chars=min_chars)
    lines = materialize(docs.mapInArrow(fingerprint, _LINES_SCHEMA))

    position = F.struct("document", "line_no")
    distinct_lines = lines.groupBy("digest").agg(
        F.min(position).alias("first"),
        *[F.first(name).alias(name) for name in ("bytes", "segments", "probes")],
    )
    distinct_lines = materialize(
        distinct_lines.withColumn("node", F.monotonically_increasing_id())
    )
    allowed = partial(allowed_edits, max_edits=max_edits, min_chars=min_chars)
    components = _cluster_near_duplicates(
        docs, distinct_lines, max_edits, allowed, items_per_block
    )

    clustered = distinct_lines.select("digest", "node", "first").join(
        components, "node", "left"
    )
    leaders = clustered.dropna(subset="component").groupBy("component")
    leaders = materialize(leaders.agg(F.min_by("node", "first").alias("leader")))
    clustered = clustered.withColumn("class_id", F.coalesce("component", "node")).drop(
        "component"
    )
    clustered = clustered.join(
        leaders.withColumnRenamed("component", "class_id"), "class_id", "left"
    )
    is_new = position == F.col("first")
    return lines.join(clustered, "digest").select(
        "document",
        "line_no",
        "class_id",
        is_new.alias("is_new"),
        (is_new & F.expr("nvl(leader, node) = node")).alias("kept"),
    )


def allowed_edits(lengths: np.ndarray, max_edits: int, min_chars: int) -> np.ndarray:
    """Return the edit distance threshold for each line length.

    The threshold grows in proportion to length and reaches `max_edits` at `min_chars`. By default
    it is one from 16 characters, two from 32 and three from 48. It is always capped so that a line
    has at least four characters per segment.
    """
    scaled_edits = np.minimum(
        lengths * max_edits // min_chars, lengths // _WIDTH_STEP - 1
    )
    return np.clip(scaled_edits, 0, max_edits)


def _fingerprint_lines(
    batches: Iterator[pa.RecordBatch], max_edits: int, min_chars: int
) -> Iterator[pa.RecordBatch]:
    """Yield the position, digest and `segment_keys` of each non-blank line."""
    for chunk in iter_chunks(batches, "text"):
        lines = pc.split_pattern(chunk["text"], "\n")
        n_lines = lines.value_lengths().to_numpy()
        lines = lines.flatten()
        non_blank = np.flatnonzero(pc.binary_length(pc.ascii_trim_whitespace(lines)))
        lines = lines.take(non_blank)
        encoded = lines.cast(pa.binary()).to_numpy(zero_copy_only=False)
        digests = [hashlib.blake2b(line, digest_size=16).digest() for line in encoded]
        id_columns = {
            "document": chunk["document"].take(parent_indices(n_lines)[non_blank]),
            "line_no": concat_ranges(0, n_lines)[non_blank].astype(np.int32),
            "digest": pa.array(digests, pa.binary()),
        }
        key_columns = zip(
            ("bytes", "segments", "probes"), segment_keys(lines, max_edits, min_chars)
        )
        yield pa.record_batch(id_columns | dict(key_columns))


def _cluster_near_duplicates(
    docs: DataFrame,
    distinct_lines: DataFrame,
    max_edits: int,
    allowed: Callable[[np.ndarray], np.ndarray],
    items_per_block: int,
) -> DataFrame:
    keys = F.posexplode(F.array_union("segments", "probes")).alias("key_no", "bucket")
    entries = distinct_lines.select(
        "node", "bytes", F.size("segments").alias("n_segments"), keys
    )
    entries = entries.withColumn("listed", F.col("key_no") < F.col("n_segments"))
    candidates = find_candidate_buckets(entries, items_per_block)

    # No text is shuffled before this point, and only candidate lines are materialized.
    line_refs = distinct_lines.join(candidates, "node", "left_semi").select(
        "node", "first.*"
    )
    line_refs = line_refs.groupBy("document").agg(
        F.expr("collect_list((node, line_no)) AS wanted")
    )
    texts = materialize(
        docs.join(line_refs.hint("shuffle_hash"), "document")
        .select("wanted", F.split("text", "\n").alias("lines"))
        .selectExpr(
            "inline(transform(wanted, it -> (it.node AS node, lines[it.line_no] AS text)))"
        )
        .distinct()
    )

    oversized = candidates.filter(_OVERSIZED_BUCKET_FILTER)
    if not oversized.isEmpty():
        templated = materialize(texts.join(oversized, "node", "left_semi"))
        rebucketed = find_candidate_buckets(
            rare_gram_entries(templated, max_edits, allowed), items_per_block
        )
        if _estimate_comparison_cost(rebucketed) < _estimate_comparison_cost(oversized):
            candidates = candidates.filter(f"NOT {_OVERSIZED_BUCKET_FILTER}").union(
                rebucketed
            )

    def build_matcher(batch: pa.RecordBatch) -> PairPredicate:
        lines = CodePointBuffer(batch["text"])
        return EditDistanceMatcher(lines, allowed(lines.lengths))

    return linked_classes(candidates, texts, build_matcher)


def _estimate_comparison_cost(candidates: DataFrame) -> int:
    """Estimate the cost of comparing the buckets in the worst case, where no pair matches."""
    return candidates.agg(F.zeroifnull(F.sum("blocks"))).first()[0]


def segment_keys(texts: pa.StringArray, max_edits: int, min_chars: int) -> list:
    """Return each line's length, segment keys and probe keys.

    There is one index per edit threshold, and a line probes it for every length it may match. At
    least one shared segment has no more edits than segments before it, and likewise after it. Each
    segment is therefore anchored to the nearer end of the line and shifts by at most its rank from
    that end.
    """
    lines = CodePointBuffer(texts)
    hashes = SpanHashes(lines.points)
    allowed = partial(allowed_edits, max_edits=max_edits, min_chars=min_chars)
    edit_limits, entries = allowed(lines.lengths), []
    for edits in range(min(1, max_edits), max_edits + 1):
        min_length = (
            np.searchsorted(allowed(np.arange(min_chars + 1)), edits)
            if edits
            else min_chars
        )
        is_eligible = (lines.lengths >= min_length) & (
            allowed(lines.lengths - edits) <= edits
        )
        indices = np.flatnonzero(is_eligible)
        keys, is_needed, is_segment = _keys(
            hashes, lines.starts[indices], lines.lengths[indices], edits, min_length
        )
        is_indexed = is_segment & (edit_limits[indices, None] == edits)
        entries.append(
            (
                np.repeat(indices, is_needed.sum(axis=1)),
                keys[is_needed],
                is_indexed[is_needed],
            )
        )
    line_ids, keys, is_indexed = map(np.concatenate, zip(*entries))
    order = np.argsort(line_ids, kind="stable")

    def group_keys_by_line(mask: np.ndarray) -> pa.ListArray:
        return to_lists(
            keys[order[mask[order]]], np.bincount(line_ids[mask], minlength=len(texts))
        )

    return [
        lines.lengths,
        group_keys_by_line(is_indexed),
        group_keys_by_line(~is_indexed),
    ]


def _keys(
    hashes: SpanHashes,
    starts: np.ndarray,
    lengths: np.ndarray,
    edits: int,
    min_length: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute keys for the index of lines with threshold `edits` and length at least `min_length`.

    Returns a row of keys per line, a mask of the keys it needs, and a mask of its own segments.
    """
    starts, lengths = starts[:, None], lengths[:, None]
    ranks = [min(segment, edits - segment) for segment in range(edits + 1)]
    segment, shift = np.array(
        [
            (index, shift)
            for index, rank in enumerate(ranks)
            for shift in range(-rank, rank + 1)
        ]
    ).T

    def hash_segments(
        indexed_length: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        width = indexed_length // (len(ranks) * _WIDTH_STEP) * _WIDTH_STEP
        end_anchored = lengths - (len(ranks) - segment) * width
        offsets = np.where(2 * segment <= edits, segment * width, end_anchored) + shift
        in_bounds = offsets + width <= lengths
        offsets = starts + offsets * in_bounds
        return (
            hashes(offsets, offsets + width * in_bounds) ^ (edits << 8 | segment),
            in_bounds,
            width,
        )

    keys, in_bounds, width = hash_segments(lengths)
    shorter_keys, shorter_in_bounds, shorter_width = hash_segments(
        np.maximum(lengths - edits, min_length)
    )
    is_needed = np.hstack([in_bounds, shorter_in_bounds & (shorter_width != width)])
    return (
        np.hstack([keys, shorter_keys]),
        is_needed,
        np.pad(shift == 0, (0, len(shift))),
    )


def _clean_documents(docs: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return each input `row` with its line counts and deduplicated `text`."""
    duplicates_by_doc = (
        line_classes(docs, max_edits, min_chars)
        .groupBy("document")
        .agg(
            F.expr("size(collect_set(line_no)) AS n_lines"),
            F.expr("collect_set(line_no) FILTER (WHERE NOT is_new) AS exact"),
            F.expr("collect_set(line_no) FILTER (WHERE is_new AND NOT kept) AS near"),
        )
    )
    keyed_docs = docs.select(
        document_key(docs).alias("document"), F.struct("*").alias("row")
    )
    joined = keyed_docs.join(duplicates_by_doc.hint("shuffle_hash"), "document", "left")
    retained_indices = "array_except(sequence(0, size(lines) - 1), concat(exact, near))"
    deduped_text = F.array_join(
        F.expr(f"transform({retained_indices}, at -> lines[at])"), "\n"
    )
    has_duplicates = F.size("exact") + F.size("near") > 0
    return joined.withColumn("lines", F.split("row.text", "\n")).select(
        "row",
        F.expr("bigint(nvl(n_lines, 0)) AS n_lines"),
        F.expr("bigint(nvl(array_size(exact), 0)) AS n_exact"),
        F.expr("bigint(nvl(array_size(near), 0)) AS n_near"),
        F.when(has_duplicates, deduped_text).otherwise(F.col("row.text")).alias("text"),
    )
