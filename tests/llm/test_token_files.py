import io
import json
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support.comparing import sort_rows, collect_sorted
from tillmap.llm import queries, word_cache
from tillmap.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from tillmap.llm.tables import vocabulary_file
from tillmap.llm.token_files import read_token_files, write_token_files

TOKENIZER_FILE = vocabulary_file(queries.BYTE_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)
CACHING_TOKENIZER = word_cache.CachingTokenizer(Path(TOKENIZER_FILE).read_text())
EDGE_CASE_STRINGS = [*" \n\t.,!'s1aé×÷\u00a0\u2003\x1c", "'ll", "  ", "<|endoftext|>"]


def expected_rows(rows):
    offset = 0
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        ids = np.array(
            [*REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        yield doc_id, offset, len(ids), zlib.crc32(ids.tobytes())
        offset += len(ids)


def collect_checksums(tokens_df):
    return collect_sorted(
        tokens_df.selectExpr("doc_id", "start", "n_tokens", "crc32(tokens)")
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join),
        min_size=1,
    )
)
def test_caching_tokenizer_matches_reference(texts):
    expected = [
        REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert CACHING_TOKENIZER.encode(pa.array(texts)).to_pylist() == expected


def test_token_ids_match_reference_with_full_cache_or_prefix_space(monkeypatch):
    monkeypatch.setattr(word_cache, "MOST_WORDS", 60)
    prefix_space_config = json.loads(REFERENCE_TOKENIZER.to_str())
    prefix_space_config["pre_tokenizer"]["add_prefix_space"] = True
    for config_json in (REFERENCE_TOKENIZER.to_str(), json.dumps(prefix_space_config)):
        tokenizer = word_cache.CachingTokenizer(config_json)
        reference = Tokenizer.from_str(config_json)
        for text in [f"{generate_text(seed % 4, 25)}." for seed in range(9)]:
            assert (
                tokenizer.encode(pa.array([text]))[0].as_py()
                == reference.encode(text).ids
            )


def test_seekable_file_is_valid_zstd_and_isolates_corrupt_frames():
    contents = [b"first", b"", b"third" * 50]
    stream = io.BytesIO()
    writer = SeekableWriter(stream)
    for key, content in enumerate(contents, -1):
        writer.add(key, content)
    writer.finish()
    data = stream.getvalue()
    zstd_reader = zstandard.ZstdDecompressor().stream_reader(
        data, read_across_frames=True
    )
    assert zstd_reader.read() == b"".join(contents)

    reader = SeekableReader(io.BytesIO(data.replace(b"first", b"frost")))
    assert (
        reader.keys.tolist() == [-1, 0, 1]
        and list(reader.contents([2, 1])) == contents[:0:-1]
    )
    with pytest.raises(CorruptFileError, match="checksum"):
        list(reader.contents([0]))
    for truncated in (data[:-1], data[1:], b""):
        with pytest.raises(CorruptFileError):
            SeekableReader(io.BytesIO(truncated))


def test_sharded_edge_case_rows_support_full_scan_and_id_lookup(spark, tmp_path):
    rows = EDGE_CASE_ROWS + [(1000 - i, generate_text(i, 40)) for i in range(200)]
    write_token_files(
        create_documents_df(spark, rows),
        str(tmp_path),
        TOKENIZER_FILE,
        2,
        shard_tokens=2000,
    )
    expected = sort_rows(expected_rows(rows))
    assert collect_checksums(read_token_files(spark, str(tmp_path))) == expected

    next(tmp_path.glob("shards/-8-*")).write_bytes(b"made-up damage")
    subset_df = read_token_files(spark, str(tmp_path), [900, 1000, 5000])
    assert collect_checksums(subset_df) == [
        row for row in expected if row[0] in (900, 1000)
    ]
    with pytest.raises(PythonException, match="seek table"):
        read_token_files(spark, str(tmp_path), [-8]).collect()
    with pytest.raises(FileExistsError):
        write_token_files(
            create_documents_df(spark, rows), str(tmp_path), TOKENIZER_FILE, 2
        )


def test_empty_input_produces_empty_corpus(spark, tmp_path):
    write_token_files(create_documents_df(spark, []), str(tmp_path), TOKENIZER_FILE, 2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_token_offsets_are_contiguous_across_partitions(spark, small_dir, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs = collect_sorted(
        spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id", "text"
    )
    assert collect_sorted(queries.token_file_round_trip(spark, small_dir)) == sort_rows(
        expected_rows(docs)
    )
