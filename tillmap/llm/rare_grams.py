"""A secondary q-gram index for templated lines, which all share their long segments.

Each edit changes at most q of a line's q-grams. If all lines sort their q-grams in one global
order, two similar lines must share one among their first few (prefix filtering; Xiao, Wang and Lin,
VLDB 2008). Any order is correct, but sorting rare q-grams first indexes a line by its variable
content rather than by the template.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmap.llm.arrays import (
    SpanHashes,
    distinct_pairs,
    parent_indices,
    concat_ranges,
    to_lists,
)
from tillmap.llm.texts import CodePointBuffer, iter_chunks, map_texts

_GRAM_SIZE = 4
# Q-grams are hashed into this many slots for counting, so the frequency table has a fixed size.
_HASH_SLOTS = 1 << 18


def rare_gram_entries(
    lines: DataFrame,
    max_edits: int,
    allowed: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Build entries for `find_candidate_buckets` so that lines within `max_edits` share a bucket.

    `lines` has `node` and `text` columns, with at least four characters per segment. If short
    lines have a lower edit threshold, `allowed` maps each length to its threshold.
    """
    totals = lines.select("text").mapInArrow(_count_grams, "slot long, n long")
    totals = totals.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_HASH_SLOTS, np.int64)
    counts[totals["slot"].to_numpy()] = totals["n"].to_numpy()
    select_rarest = partial(
        _select_rarest_grams, counts=counts, allowed=allowed or (lambda _: max_edits)
    )
    keyed_lines = map_texts(
        lines, select_rarest, "bytes long, grams array<long>", ["node"]
    )
    return keyed_lines.selectExpr(
        "node", "bytes", "true AS listed", "explode(grams) AS bucket"
    )


def _hash_grams(lines: CodePointBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return the line index and hash of every q-gram."""
    n_grams = lines.lengths - _GRAM_SIZE + 1
    starts = concat_ranges(lines.starts, n_grams)
    return parent_indices(n_grams), SpanHashes(lines.points)(
        starts, starts + _GRAM_SIZE
    )


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_HASH_SLOTS, np.int64)
    for chunk in iter_chunks(batches, "text"):
        counts += np.bincount(
            _hash_grams(CodePointBuffer(chunk["text"]))[1] % _HASH_SLOTS,
            minlength=_HASH_SLOTS,
        )
    slots = np.flatnonzero(counts)
    yield pa.record_batch({"slot": slots, "n": counts[slots]})


def _select_rarest_grams(
    texts: pa.StringArray, counts: np.ndarray, allowed: Callable
) -> list:
    lines = CodePointBuffer(texts)
    line_ids, hashes = _hash_grams(lines)
    codes, grams = pd.factorize(hashes)
    order = np.lexsort((grams, counts[grams % _HASH_SLOTS]))
    line_ids, ranks = distinct_pairs(line_ids, np.argsort(order)[codes])
    n_grams = np.bincount(line_ids)
    prefix_lengths = np.minimum(n_grams, _GRAM_SIZE * allowed(lines.lengths) + 1)
    in_prefix = concat_ranges(0, n_grams) < prefix_lengths[line_ids]
    return [lines.lengths, to_lists(grams[order[ranks[in_prefix]]], prefix_lengths)]
