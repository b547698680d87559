import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support.comparing import collect_sorted


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    text = generate_text(1, 200)
    rows = [
        (1, f"{generate_text(0, 12)}\n{text}"),
        (2, "1234 5678"),
        (3, f"{text}.."),
        (4, f"{text} {generate_text(4, 5)}"),
        (5, f"{generate_text(5, 50)} {generate_text(99, 20)}"),
        (6, f"{generate_text(0, 12)}\n{generate_text(6, 50)}"),
    ]
    create_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.createDataFrame(
        [(1, generate_text(99, 20))], "item_id long, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, tables):
    assert collect_sorted(corpus_pipeline.run(spark, tables), "doc_id", "lossless") == [
        (1, 1),
        (6, 1),
    ]


@pytest.mark.parametrize("number, n_kept", list(enumerate([6, 12, 11, 12, 12])))
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, tables, number, n_kept
):
    _, stage = corpus_pipeline.STAGES[number]
    docs = create_documents_df(spark, EDGE_CASE_ROWS[:-1]).union(
        create_documents_df(spark, [(-8, "中")], lang=None)
    )
    result = stage(spark, docs, tables)
    assert len(result.collect()) == n_kept
    assert result.columns == docs.columns or stage is corpus_pipeline.encode_pieces
    assert stage(spark, create_documents_df(spark, []), tables).isEmpty()
