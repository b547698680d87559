import pytest

from tests.llm.support import EDGE_CASE_ROWS, collect_by_id, create_documents_df
from tests.support.comparing import sort_rows, collect_sorted
from tillmap.llm import queries
from tillmap.llm.language_id import fit_language_model, filter_by_language_score


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, "the cat and the dog were walking through the garden", "en"),
        (2, "die katze und der hund schlichen durch den garten", "de"),
        (3, "ничего общего", None),
        (4, None, "fr"),
    ]
    return fit_language_model(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
    )


def test_model_has_high_holdout_accuracy(spark, medium_dir):
    ground_truth = spark.read.parquet(f"{medium_dir}/documents.parquet")
    holdout = (
        queries.language_id(spark, medium_dir)
        .join(ground_truth, "doc_id")
        .filter("held_out")
    )
    n_docs, accuracy = holdout.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert n_docs > 200 and accuracy > 0.98


def test_predicts_from_known_words_with_character_backoff_for_unseen_words(
    spark, model
):
    texts = ["THE DOG!", "der Hund", "talking", "schlau", "zzz", "ничего", "the ничего"]
    predictions = collect_by_id(
        model.predict(create_documents_df(spark, enumerate(texts)))
    )
    assert [predictions[i].lang_pred for i in range(5)] == [
        "en",
        "de",
        "en",
        "de",
        "de",
    ]
    assert predictions[0].score > 0.99
    assert (predictions[5].lang_pred, predictions[5].score) == ("de", 0)
    assert predictions[6].score == pytest.approx(0.5, abs=0.01)


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = model.predict(create_documents_df(spark, EDGE_CASE_ROWS)).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined = [
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    ]
    assert sort_rows(undetermined) == [(1, 0), (2, 0), (3, 0), (4, 0), (None, 0)]


def test_language_filter_preserves_columns_and_duplicate_rows(spark, model):
    docs = create_documents_df(
        spark, [(1, "the cat"), (1, "the cat"), (2, "ничего"), (3, None)], lang=None
    )
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns and collect_sorted(
        filtered_df
    ) == collect_sorted(docs.filter("doc_id = 1"))


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = fit_language_model(create_documents_df(spark, []))
    assert collect_sorted(
        empty_model.predict(create_documents_df(spark, [(1, "cat")]))
    ) == [(1, "und", 0)]
    assert empty_model.predict(create_documents_df(spark, [])).isEmpty()
