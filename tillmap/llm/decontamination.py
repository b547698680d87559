"""Detect benchmark items in a corpus, even when their numbers, names or units have been changed.

Both sides are converted to templates and split into short token windows, which are joined on their
hashes. Windows aligned at the same offset form a passage. A passage counts in full if its slot
bindings are consistent: the item's names and units map one-to-one to the document's. Otherwise only
its verbatim windows count.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmap.llm.arrays import SpanHashes, matrix_to_lists
from tillmap.llm.bloom import BloomFilter
from tillmap.llm.templates import TokenKind, Template
from tillmap.llm.texts import DOCUMENT_KEY, iter_chunks, document_key, normalized_text
from tillmap.sources.scratch import materialize, materialize_all, self_contained

_ITEM_WINDOWS_SCHEMA = (
    "item struct<item_id: long, version: long>, n_tokens long, item_at long, window long, "
    "exact boolean, asked array<long>, kinds array<long>"
)
_DOCUMENT_WINDOWS_SCHEMA = (
    f"document {DOCUMENT_KEY}, doc_at long, window long, found array<long>"
)


@dataclass(frozen=True)
class OverlapSettings:
    """Thresholds for detecting benchmark leakage.

    A document contains an item if one passage matches at least `min_tokens` of its tokens, or all
    passages together cover at least `min_coverage` of it. A window with fewer than `min_words`
    distinct literal words must match verbatim; otherwise all numeric tables would match each other.
    An item shorter than a window must also match verbatim, in full.

    `max_items` affects only performance, never the result: windows that occur in more than that
    many items are matched once for all the items that share them.
    """

    window: int = 6
    min_words: int = 2
    min_tokens: int = 13
    min_coverage: float = 0.7
    max_items: int = 50


@self_contained
def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Return one row per `document` (a `document_key`) and `item_id` that it contains.

    `benchmark` has `item_id` and `text`. Items are deduplicated by text, keeping the lowest id, and
    an item without tokens matches nothing. `coverage` is the fraction of the item's tokens that
    matched, and `reparameterised` is true if any slot had a different value.
    """
    items = benchmark.groupBy(normalized_text().alias("text"))
    items = items.agg(F.min("item_id").cast("long").alias("item_id"))
    items = items.selectExpr("(item_id, xxhash64(text) AS version) AS item", "text")
    index = materialize(
        items.mapInArrow(
            partial(_extract_item_windows, overlap=overlap), _ITEM_WINDOWS_SCHEMA
        )
    )

    extract_windows = partial(
        _extract_document_windows,
        width=overlap.window,
        exact_widths=index.filter("exact")
        .agg(F.collect_set(F.size("asked")))
        .first()[0],
        index=BloomFilter.of(index, "window"),
    )
    texts = docs.select(
        document_key(docs).alias("document"), normalized_text().alias("text")
    )
    leaks = _find_leaks(
        texts.mapInArrow(extract_windows, _DOCUMENT_WINDOWS_SCHEMA), index, overlap
    )
    return leaks.selectExpr(
        "document",
        "item.item_id",
        "n_covered / n_tokens AS coverage",
        "reparameterised",
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Return `doc_id`, `contaminated` and a summary of `benchmark_matches` for every row.

    The summary has `n_items`, the sorted `item_ids`, the maximum `coverage` and whether any match
    is `reparameterised`. Texts are searched in full. Null and empty texts are never flagged, and an
    empty benchmark flags nothing. Duplicate rows produce duplicate results, and other columns are
    ignored.
    """
    match_summary = (
        benchmark_matches(docs, benchmark, overlap)
        .groupBy("document")
        .agg(
            F.count("*").alias("n_items"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            F.bool_or("reparameterised").alias("reparameterised"),
        )
    )
    keyed_docs = docs.select("doc_id", document_key(docs).alias("document"))
    return keyed_docs.join(match_summary, "document", "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "nvl(item_ids, array()) AS item_ids",
        "nvl(coverage, 0) AS coverage",
        "nvl(reparameterised, false) AS reparameterised",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, leaving the rest unchanged."""
    leaks = benchmark_matches(docs, benchmark, overlap).select("document")
    join_condition = document_key(docs) == leaks["document"]
    return docs.join(leaks.hint("shuffle_hash"), join_condition, "left_anti")


def _find_leaks(
    hits: DataFrame, index: DataFrame, overlap: OverlapSettings
) -> DataFrame:
    """Return the `_compute_overlap_metrics` rows of document-item pairs that qualify as leaks.

    A pair that shares a rare window is scored on all of the item's windows. Any other pair can
    share only common windows, so it is scored once for all items with the same common windows.
    """
    item_counts = index.groupBy("window").agg(F.count_distinct("item").alias("n_items"))
    is_common = F.col("n_items") > overlap.max_items
    if item_counts.filter(is_common).isEmpty():
        return _compute_overlap_metrics(hits.join(index, "window")).filter(
            _is_leak(overlap)
        )
    hits, index = materialize_all(hits, index.join(item_counts, "window"))
    common_windows = index.filter(is_common)
    rare_matches = materialize(hits.join(index.filter(~is_common), "window"))
    rare_pairs = rare_matches.select("document", "item").distinct()
    common_matches = rare_pairs.join(common_windows, "item").join(
        hits, ["document", "window"]
    )
    rare_leaks = _compute_overlap_metrics(
        rare_matches.unionByName(common_matches)
    ).filter(_is_leak(overlap))
    common_leaks = _find_common_window_leaks(hits, common_windows, overlap).join(
        rare_pairs, ["document", "item"], "left_anti"
    )
    return rare_leaks.unionByName(common_leaks)


def _find_common_window_leaks(
    hits: DataFrame, common_windows: DataFrame, overlap: OverlapSettings
) -> DataFrame:
    """Return the leaks detectable from `common_windows` alone.

    Items with the same `passage` of common windows have the same metrics, so only the shortest,
    which reaches the coverage threshold most easily, is scored. Passages that differ only in their
    slots share a `shape`, and a document is joined to them only if it covers enough of that shape
    to qualify as a leak.
    """
    windows = F.expr(
        "sort_array(collect_list((item_at, window, asked, kinds))) AS windows"
    )
    item_passages = (
        common_windows.groupBy("item", "n_tokens")
        .agg(windows)
        .withColumn(
            "steps", F.expr("transform(windows.item_at, at -> at - windows[0].item_at)")
        )
        .withColumn("shape", F.xxhash64("steps", "windows.window"))
        .withColumn("passage", F.xxhash64("shape", "windows.asked", "windows.kinds"))
    )
    item_passages = materialize(
        item_passages.select("item", "n_tokens", "shape", "passage")
    )

    def get_shortest_items(*keys: str) -> DataFrame:
        return item_passages.groupBy(*keys).agg(
            F.expr("min_by(item, (n_tokens, item)) AS item")
        )

    shapes, passages = materialize_all(
        get_shortest_items("shape"), get_shortest_items("shape", "passage")
    )
    candidates = (
        hits.select("document", "window")
        .distinct()
        .join(common_windows.join(shapes, "item"), "window")
        .withColumn(
            "at", F.expr("explode(sequence(item_at, item_at + size(asked) - 1))")
        )
        .groupBy("document", "shape", "n_tokens")
        .agg(F.expr("size(collect_set(at)) AS n_covered"))
        .withColumn("longest", F.col("n_covered"))
        .filter(_is_leak(overlap))
        .select("document", "shape")
    )
    matches = candidates.join(common_windows.join(passages, "item"), "shape").join(
        hits, ["document", "window"]
    )
    leaks = (
        _compute_overlap_metrics(matches)
        .filter(_is_leak(overlap))
        .join(passages, "item")
    )
    leaks = leaks.drop("item", "n_tokens").join(item_passages, ["shape", "passage"])
    return leaks.filter(_is_leak(overlap)).drop("shape", "passage")


def _is_leak(overlap: OverlapSettings) -> Column:
    coverage = F.col("n_covered") / F.col("n_tokens")
    return (F.col("longest") >= overlap.min_tokens) | (coverage >= overlap.min_coverage)


def _compute_overlap_metrics(windows: DataFrame) -> DataFrame:
    """Count matched tokens per document and item: overall (`n_covered`) and in the `longest` passage."""
    slots = F.posexplode(F.arrays_zip("kinds", "asked", "found")).alias("step", "slot")
    tokens = windows.select("*", slots)
    binding = F.when(
        F.col("slot.kinds").isin(int(TokenKind.NAME), int(TokenKind.UNIT)),
        F.col("slot"),
    )
    passages = tokens.groupBy(
        "document", "item", "n_tokens", F.expr("doc_at - item_at")
    ).agg(
        F.expr("collect_set(item_at + step) AS covered"),
        F.expr("collect_set(item_at + step) FILTER (WHERE asked = found) AS verbatim"),
        F.expr("bool_or(asked != found) AS altered"),
        F.collect_set(binding).alias("bindings"),
    )
    is_consistent = F.expr(
        "size(array_distinct(bindings.asked)) = size(bindings) "
        "AND size(array_distinct(bindings.found)) = size(bindings)"
    )
    covered_positions = F.when(is_consistent, F.col("covered")).otherwise(
        F.col("verbatim")
    )
    return (
        passages.withColumn("covered", covered_positions)
        .withColumns(
            {"length": F.size("covered"), "altered": F.col("altered") & is_consistent}
        )
        .selectExpr(
            "document",
            "item",
            "n_tokens",
            "altered",
            "length",
            "explode(covered) AS at",
        )
        .groupBy("document", "item", "n_tokens")
        .agg(
            F.expr("size(collect_set(at)) AS n_covered"),
            F.max("length").alias("longest"),
            F.bool_or("altered").alias("reparameterised"),
        )
    )


def _extract_item_windows(
    batches: Iterator[pa.RecordBatch], overlap: OverlapSettings
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        template = Template(chunk["text"])
        for width, encoding, mask in _select_index_windows(template, overlap):
            text_idx, positions, starts = (
                array[mask] for array in template.windows(width)
            )
            token_idx = starts[:, None] + np.arange(width)
            yield pa.record_batch(
                {
                    "item": chunk["item"].take(text_idx),
                    "n_tokens": template.per_text[text_idx],
                    "item_at": positions,
                    "window": SpanHashes(encoding)(starts, starts + width),
                    "exact": np.full(len(text_idx), encoding is template.value),
                    "asked": matrix_to_lists(template.value[token_idx]),
                    "kinds": matrix_to_lists(template.kind[token_idx]),
                }
            )


def _select_index_windows(
    template: Template, overlap: OverlapSettings
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (width, token encoding, mask) tuples, where the mask selects the windows to index."""
    token_idx = template.windows(overlap.window)[2][:, None] + np.arange(overlap.window)

    def has_min_words(encoding: np.ndarray) -> np.ndarray:
        symbols = np.sort(encoding[token_idx], axis=1)
        is_new_word = (np.diff(symbols, prepend=0) != 0) & ~np.isin(
            symbols, list(TokenKind)
        )
        return is_new_word.sum(axis=1) >= overlap.min_words

    generalized, with_names = template.readings()
    yield overlap.window, generalized, has_min_words(generalized)
    yield overlap.window, with_names, has_min_words(with_names) & (
        template.kind[token_idx] == TokenKind.NAME
    ).any(axis=1)
    yield overlap.window, template.value, ~has_min_words(with_names)
    for width in range(1, overlap.window):
        yield width, template.value, template.per_text[
            template.windows(width)[0]
        ] == width


def _extract_document_windows(
    batches: Iterator[pa.RecordBatch],
    width: int,
    exact_widths: Sequence[int],
    index: BloomFilter,
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        template = Template(chunk["text"])
        hashers_by_width = {
            width: [SpanHashes(encoding) for encoding in template.readings()]
        }
        exact_hasher = SpanHashes(template.value) if exact_widths else None
        for size in exact_widths:
            hashers_by_width.setdefault(size, []).append(exact_hasher)
        for size, hashers in hashers_by_width.items():
            text_idx, positions, starts = template.windows(size)
            hashes_by_encoding = [hasher(starts, starts + size) for hasher in hashers]
            for i, hashes in enumerate(hashes_by_encoding):
                hits = index.may_contain(hashes)
                if i:
                    hits = hits[hashes[hits] != hashes_by_encoding[i - 1][hits]]
                yield pa.record_batch(
                    {
                        "document": chunk["document"].take(text_idx[hits]),
                        "doc_at": positions[hits],
                        "window": hashes[hits],
                        "found": matrix_to_lists(
                            template.value[starts[hits, None] + np.arange(size)]
                        ),
                    }
                )
