"""Store a tokenized corpus as compressed binary shards with random access to documents.

Each shard is a `seekable` file with one frame of little-endian token ids per document, keyed by
`doc_id`. Shards cover ascending `doc_id` ranges. A Parquet manifest, written last, lists each shard
and its offset in the global token stream. Readers only open shards listed in the manifest, so they
never see files left by failed tasks.
"""

import itertools
import uuid
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillmap.llm.arrays import lengths_to_offsets
from tillmap.llm.seekable import SeekableReader, SeekableWriter
from tillmap.llm.texts import iter_chunks, normalized_text
from tillmap.llm.word_cache import CachingTokenizer
from tillmap.operators.ordering import RunningWindow
from tillmap.operators.partitioning import get_shuffle_partitions
from tillmap.sources.files import (
    resolve_arrow_path,
    exists,
    new_file,
    qualify_path,
    rename,
)
from tillmap.sources.scratch import materialize, self_contained

MAX_REQUESTED_DOCS = 1_000_000

_SHARD_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, tokens binary"
_CHUNK_BYTES = 4 << 20
_DOCS_PER_SHARD = 1 << 19


@self_contained
def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 1 << 27,
) -> None:
    """Tokenize each full text, append `end_id` and write the documents in ascending `doc_id` order.

    A null or empty text is stored as just `end_id`. Rows with duplicate ids are all stored, ordered
    by text. Rows with a null id are dropped because they could never be looked up. Other columns
    are ignored. Token ids are stored in two bytes if they all fit, otherwise four. `folder` must
    not already contain a corpus.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a tokenised corpus")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_bytes = 2 if max_token_id < 1 << 16 else 4
    broadcast = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _encode(
            batches, _get_tokenizer(broadcast.value), end_id, np.dtype(f"<u{id_bytes}")
        )
        return _write_shards(encoded, folder, shard_tokens)

    shards_df = materialize(
        docs.select(F.col("doc_id").cast("long"), normalized_text().alias("text"))
        .dropna(subset="doc_id")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_partition, _SHARD_SCHEMA)
        .withColumn("position", F.monotonically_increasing_id())
    )
    offsets_df = RunningWindow(["position"], totals={"end": F.col("n_tokens")}).across(
        shards_df
    )
    manifest_df = offsets_df.withColumns(
        {"start": F.expr("end - n_tokens"), "id_bytes": F.lit(id_bytes)}
    )
    staging_path = f"{folder}/manifest-{uuid.uuid4().hex}"
    manifest_df.drop("position", "end").write.parquet(staging_path)
    rename(spark, staging_path, f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: list[int] | None = None
) -> DataFrame:
    """Read all stored documents, or just those in `doc_ids`, decompressing only their frames.

    `tokens` holds a document's `n_tokens` ids as little-endian unsigned 32-bit integers, and
    `start` is its offset in the global token stream. Raises `CorruptFileError` on a corrupt frame.
    """
    folder = qualify_path(spark, folder)
    shards_df = spark.read.parquet(f"{folder}/manifest")
    wanted = None
    if doc_ids is not None:
        if len(doc_ids) > MAX_REQUESTED_DOCS:
            raise ValueError(
                f"to get over {MAX_REQUESTED_DOCS} documents, read all of them and join"
            )
        wanted = np.unique(np.array(doc_ids, np.int64))
    read_partition = partial(_read_shards, folder=folder, wanted=wanted)
    return shards_df.repartition(get_shuffle_partitions(shards_df)).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


def _get_tokenizer(broadcast_value: dict) -> CachingTokenizer:
    """Get or create the tokenizer cached in the broadcast value.

    Python workers reuse their copy of a broadcast across tasks, so the word cache persists too.
    """
    if "tokenizer" not in broadcast_value:
        broadcast_value["tokenizer"] = CachingTokenizer(broadcast_value["definition"])
    return broadcast_value["tokenizer"]


def _encode(
    batches: Iterator[pa.RecordBatch],
    tokenizer: CachingTokenizer,
    end_id: int,
    id_dtype: np.dtype,
) -> Iterator[tuple[int, np.ndarray]]:
    for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
        encoded = tokenizer.encode(chunk["text"])
        ends = np.cumsum(encoded.value_lengths().to_numpy())
        ids = np.insert(encoded.flatten().to_numpy().astype(id_dtype), ends, end_id)
        yield from zip(
            chunk["doc_id"].to_pylist(), np.split(ids, ends + np.arange(len(ends)) + 1)
        )


def _write_shards(
    encoded: Iterator[tuple[int, np.ndarray]], folder: str, shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_arrow_path(folder)
    for first_doc in encoded:
        name = f"shards/{first_doc[0]}-{uuid.uuid4().hex[:12]}.zst"
        n_tokens = 0
        with new_file(fs, root, name) as file, pa.BufferedOutputStream(
            file, 1 << 20
        ) as stream:
            writer = SeekableWriter(stream)
            for doc_id, ids in itertools.chain([first_doc], encoded):
                writer.add(doc_id, ids.tobytes())
                n_tokens += len(ids)
                if n_tokens >= shard_tokens or len(writer) >= _DOCS_PER_SHARD:
                    break
            writer.finish()
        shard = {"file": name, "first_doc_id": first_doc[0], "last_doc_id": doc_id}
        yield pa.RecordBatch.from_pylist(
            [shard | {"n_docs": len(writer), "n_tokens": n_tokens}]
        )


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str, wanted: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_arrow_path(folder)
    for shard in (shard for batch in batches for shard in batch.to_pylist()):
        first_id = shard["first_doc_id"]
        last_id = shard["last_doc_id"]
        if (
            wanted is not None
            and not ((first_id <= wanted) & (wanted <= last_id)).any()
        ):
            continue
        with fs.open_input_file(f"{root}/{shard['file']}") as stream:
            reader = SeekableReader(stream)
            n_tokens = reader.sizes // shard["id_bytes"]
            starts = shard["start"] + lengths_to_offsets(n_tokens)
            frames = np.arange(len(n_tokens))
            frames = frames if wanted is None else frames[np.isin(reader.keys, wanted)]
            splits = (
                np.flatnonzero(np.diff(np.cumsum(reader.sizes[frames]) // _CHUNK_BYTES))
                + 1
            )
            for chunk_frames in np.split(frames, splits):
                tokens = [
                    np.frombuffer(content, f"<u{shard['id_bytes']}")
                    .astype("<u4")
                    .tobytes()
                    for content in reader.contents(chunk_frames)
                ]
                metadata = {
                    "doc_id": reader.keys,
                    "start": starts,
                    "n_tokens": n_tokens,
                }
                columns = {
                    name: values[chunk_frames] for name, values in metadata.items()
                }
                yield pa.record_batch(
                    columns | {"tokens": pa.array(tokens, pa.binary())}
                )
