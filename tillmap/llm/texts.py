"""Apply vectorized functions to a DataFrame's text column in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillmap.llm.arrays import lengths_to_offsets

# Vectorized code uses about 50 bytes per byte of text, and is fastest when that fits in cache.
CHUNK_BYTES = 1 << 19

# Minimum size counted for each row when chunking, to account for per-row output.
_ROW_BYTES = 256

DOCUMENT_KEY = "struct<id: long, version: long>"
_LAST_ID = (1 << 63) - 1


def normalized_text() -> Column:
    """Return the `text` column with nulls as empty strings and invalid UTF-8 as U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def document_key(docs: DataFrame) -> Column:
    """Build a document key that handles null or duplicate ids and sorts by id, nulls last."""
    doc_id = F.coalesce(docs["doc_id"].cast("long"), F.lit(_LAST_ID))
    return F.struct(doc_id.alias("id"), F.xxhash64(docs["text"]).alias("version"))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices with about `chunk_bytes` in `column`, never splitting a text."""
    for batch in batches:
        sizes = np.maximum(pc.binary_length(batch[column]).to_numpy(), _ROW_BYTES)
        starts = np.flatnonzero(
            np.diff(lengths_to_offsets(sizes)[:-1] // chunk_bytes, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.StringArray], Sequence],
    schema: str,
    keep: Sequence[str | Column] = ("doc_id",),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to chunks of `normalized_text` and return the `keep` columns plus its output.

    `func` must return one array per column of `schema`, with one value per row. Does not shuffle.
    """
    input_df = docs.select(*keep, normalized_text().alias("_text"))
    output_schema = StructType([*input_df.schema[:-1], *StructType.fromDDL(schema)])
    column_names = output_schema.names

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "_text", chunk_bytes):
            yield pa.record_batch(
                [*chunk.columns[:-1], *func(chunk["_text"])], column_names
            )

    return input_df.mapInArrow(map_batches, output_schema)


class CodePointBuffer:
    """A batch of texts as one array of code `points`, with a newline before and after each text."""

    def __init__(self, texts: pa.StringArray):
        strings = texts.to_pylist()
        encoded = "\n".join(["", *strings, ""]).encode("utf-32-le")
        self.points = np.frombuffer(encoded, "<u4").astype(np.int64)
        self.lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        self.starts = lengths_to_offsets(self.lengths + 1)[:-1] + 1
        self._alphabet = None

    def map(self, func: Callable[[str], int], dtype: type = np.int64) -> np.ndarray:
        """Map `func` over all characters, calling it once per distinct character."""
        if self._alphabet is None:
            self._alphabet = np.flatnonzero(np.bincount(self.points))
        lookup = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup[self._alphabet] = [
            func(chr(code_point)) for code_point in self._alphabet
        ]
        return lookup.take(self.points)

    def count(self, positions: np.ndarray) -> np.ndarray:
        """Count the ascending `positions` within each text, including its trailing newline."""
        return np.diff(np.searchsorted(positions, self.starts), append=len(positions))
