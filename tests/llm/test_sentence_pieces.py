import hashlib

import pyarrow as pa
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support.comparing import sort_rows, collect_sorted
from tillmap.llm import queries
from tillmap.llm.sentence_pieces import PieceModel, decode_documents, encode_documents
from tillmap.llm.tables import vocabulary_file

MODEL = PieceModel(vocabulary_file(queries.PIECE_MODEL))
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(
    model_file=vocabulary_file(queries.PIECE_MODEL)
)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text() | st.text(" ▁\n=-aeinsté<>/", max_size=200), min_size=1))
def test_encode_matches_reference_tokenizer(texts):
    assert MODEL.encode(pa.array(texts)).to_pylist() == REFERENCE_TOKENIZER.encode(
        texts
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(0, 300) | st.integers(0, 31_999) | st.integers(0, 2)))
)
def test_decode_matches_reference_tokenizer(id_lists):
    decoded = MODEL.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [REFERENCE_TOKENIZER.decode(ids) for ids in id_lists]


def test_long_word_merges_match_reference_tokenizer():
    texts = [
        unit * size
        for unit in (" ", "a", "=", "er")
        for size in (15, 127, 128, 129, 20_001)
    ]
    texts.append(generate_text(1, 5000).replace(" ", ""))
    assert MODEL.encode(pa.array(texts)).to_pylist() == REFERENCE_TOKENIZER.encode(
        texts
    )


def test_edge_case_rows_round_trip(spark):
    encoded = encode_documents(create_documents_df(spark, EDGE_CASE_ROWS), MODEL)
    expected = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    assert collect_sorted(decode_documents(encoded, MODEL)) == sort_rows(expected)
    assert encode_documents(create_documents_df(spark, []), MODEL).isEmpty()


def test_decode_ignores_null_ids(spark):
    encoded = spark.createDataFrame(
        [(1, None), (2, [None, 264])], "doc_id long, ids array<long>"
    )
    assert collect_sorted(decode_documents(encoded, MODEL)) == [(1, ""), (2, "a")]


def test_digests_match_reference_tokenizer(spark, small_dir):
    def build_expected_row(doc_id, text):
        ids = REFERENCE_TOKENIZER.encode(text)
        hash_inputs = ",".join(map(str, ids)), REFERENCE_TOKENIZER.decode(ids)
        return (
            doc_id,
            len(ids),
            *[hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs],
        )

    docs = collect_sorted(
        spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id", "text"
    )
    result = collect_sorted(queries.piece_round_trip(spark, small_dir))
    assert result == sort_rows(build_expected_row(*row) for row in docs)
