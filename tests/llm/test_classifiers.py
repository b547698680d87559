import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support.comparing import collect_sorted
from tillmap.llm import queries
from tillmap.llm.quality import document_statistics, fit_quality_model
from tillmap.llm.sampling import binary_labels, bounded_sample
from tillmap.llm.toxicity import TrainingConfig, fit_toxicity_model
from tillmap.llm.toxicity_features import Lexicon, TokenizedTexts


def create_labels_df(spark, rows):
    labels = spark.createDataFrame(list(rows), "doc_id long, toxic int")
    return labels.selectExpr("*", "toxic AS quality", "'extra' AS label")


def compute_holdout_recalls(spark, query, data_dir, label_col):
    """Return per-class recall on the holdout set."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    holdout = query(spark, data_dir).where("held_out").join(labels, "doc_id").toPandas()
    return (
        (holdout["predicted"] == holdout[label_col]).groupby(holdout[label_col]).mean()
    )


def test_toxicity_model_has_high_holdout_recall(spark, large_dir):
    recalls = compute_holdout_recalls(
        spark, queries.toxicity_scores, large_dir, "toxic"
    )
    assert recalls[0] > 0.97 and recalls[1] > 0.9


def test_quality_model_has_high_holdout_recall(spark, large_dir):
    recalls = compute_holdout_recalls(
        spark, queries.quality_scores, large_dir, "quality"
    )
    assert recalls[0] > 0.9 and recalls[1] > 0.97


def test_learns_unlisted_insult_and_detects_it_at_end_of_long_text(spark):
    # "Grobnik" is a fictional insult used only in this test.
    rows = [
        (i, generate_text(i, 10 + i % 40) + " grobnik" * (i % 4 == 0))
        for i in range(100, 400)
    ]
    label_rows = [(doc_id, int("grobnik" in text)) for doc_id, text in rows]
    labels = create_labels_df(spark, [*label_rows, (1, 0), (2, None), (None, 1)])
    model = fit_toxicity_model(
        create_documents_df(spark, rows + EDGE_CASE_ROWS),
        labels,
        TrainingConfig(trees=4),
    )
    toxic_rows = [(50, "GR0BNIK!"), (51, f"{generate_text(1, 50_000)} grobnik")]
    scores = model.score(
        create_documents_df(spark, EDGE_CASE_ROWS + toxic_rows)
    ).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) + 2 and all(
        0 <= row.score <= 1 for row in scores
    )
    assert sorted(row.doc_id for row in scores if row.score >= 0.3) == [50, 51]
    assert model.score(create_documents_df(spark, [])).isEmpty()


def test_features_capture_second_person_emphasis_and_obfuscation_per_text():
    lexicon = Lexicon(pd.Index([], dtype="int64"), np.zeros((0, 1)))
    texts = [
        "one idiot",
        "you idiot",
        "one IDIOT",
        "one id1ot",
        "one idiot!!",
        "",
        "thank you",
    ]
    batched = TokenizedTexts(pa.array(texts)).features(
        lexicon, np.zeros(len(texts), int)
    )
    unbatched = [
        TokenizedTexts(pa.array([text])).features(lexicon, np.zeros(1, int))[0]
        for text in texts
    ]
    assert (batched == unbatched).all() and len(np.unique(batched, axis=0)) == len(
        texts
    )


def test_quality_scores_match_two_class_gaussian_posterior(spark):
    rng = np.random.default_rng(0)
    class_samples = [
        rng.normal(size=(300, 2)) @ [[3, 2], [0, 1]],
        rng.normal(size=(900, 2)),
    ]
    points = np.vstack(class_samples)
    rows = list(enumerate(points.tolist()))
    stats_df = spark.createDataFrame(rows, "doc_id long, statistics array<double>")
    labels = create_labels_df(spark, [(i, int(i >= 300)) for i in range(1200)])
    model = fit_quality_model(stats_df, labels, pooling=0.2, shrinkage=0.1)

    covariances = [np.cov(samples.T, bias=True) for samples in class_samples]
    densities = []
    for samples, covariance in zip(class_samples, covariances):
        covariance = 0.8 * covariance + 0.2 * (
            covariances[0] / 4 + 3 * covariances[1] / 4
        )
        covariance = (
            0.9 * covariance + 0.1 * np.diag(np.diag(covariance)) + 1e-3 * np.eye(2)
        )
        offsets = points - samples.mean(axis=0)
        distances = (offsets @ np.linalg.inv(covariance) * offsets).sum(axis=1)
        densities.append(
            len(samples) * np.exp(-distances / 2) / np.linalg.det(covariance) ** 0.5
        )
    scores = [
        score for _, score in sorted(stats_df.select("doc_id", model.score()).collect())
    ]
    assert scores == pytest.approx(densities[1] / sum(densities))


def test_quality_model_scores_edge_case_rows(spark):
    stats_df = document_statistics(create_documents_df(spark, EDGE_CASE_ROWS))
    labels = create_labels_df(spark, [(1, 0), (4, 0), (6, 1), (7, 1), (2, None)])
    model = fit_quality_model(stats_df, labels)
    scores = stats_df.select("doc_id", model.score()).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[2] < 0.5 < dict(scores)[6]
    assert (
        document_statistics(create_documents_df(spark, []))
        .select(model.score())
        .isEmpty()
    )


@pytest.mark.parametrize(
    "given, toxicity, quality", [([], 0, 0.5), ([(1, 1), (2, 1)], 1, 1)]
)
def test_scores_are_constant_with_fewer_than_two_classes(
    spark, given, toxicity, quality
):
    docs = create_documents_df(spark, [(1, "some text"), (2, None)])
    labels = create_labels_df(spark, given)
    assert (
        collect_sorted(fit_toxicity_model(docs, labels).score(docs), "score")
        == [(toxicity,)] * 2
    )
    stats_df = document_statistics(docs)
    assert (
        collect_sorted(stats_df.select(fit_quality_model(stats_df, labels).score()))
        == [(quality,)] * 2
    )


def test_labels_are_cleaned_and_sampling_is_partition_independent(spark):
    labels = create_labels_df(
        spark, [(1, 0), (1, 1), (2, 0), (2, 0), (3, 7), (4, None), (None, 1)]
    )
    assert collect_sorted(binary_labels(labels, "toxic")) == [(1, 1), (2, 0)]
    samples = [
        collect_sorted(bounded_sample(spark.range(0, 5000, 1, n), "id", 40))
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 40
