"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

The lexicon behind the features is learnt from the same labels as the trees. To avoid target
leakage, each example's features use out-of-fold lexicon weights. The calibration is likewise
fitted only on out-of-fold scores.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmap.llm.arrays import matrix_to_lists
from tillmap.llm.sampling import binary_labels, bounded_sample
from tillmap.llm.texts import iter_chunks, map_texts, normalized_text
from tillmap.llm.toxicity_features import Lexicon, TokenizedTexts
from tillmap.session import run_concurrently
from tillmap.sources.scratch import materialize, self_contained

_ENSEMBLES = 3
_FOLDS = 4 * _ENSEMBLES
_EXAMPLES_PER_TASK = 25_000

# Isotonic calibration produces many ties. Blend in this share of the raw score to break them.
_RAW_SHARE = 0.01


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits and hyperparameters for the toxicity model.

    The model is fitted on at most `max_examples` labelled documents, sampled by id. The lexicon
    has at most `max_terms` words and stems.
    """

    max_examples: int = 20_000
    max_terms: int = 20_000
    trees: int = 20
    depth: int = 3
    step: float = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier.

    If there was too little training data, `ensembles` is empty and every text scores `base_rate`.
    """

    base_rate: float
    lexicon: Lexicon | None = None
    ensembles: Sequence[GBTClassificationModel] = ()
    calibration: IsotonicRegressionModel | None = None

    def score(
        self, docs: DataFrame, keep: Sequence[str | Column] = ("doc_id",)
    ) -> DataFrame:
        """Return each row's `keep` columns and its toxicity probability as `score`.

        The score depends only on the text, which is never truncated. Null text is treated as
        empty, and duplicate rows are preserved.
        """
        if not self.ensembles:
            return docs.select(*keep, F.lit(self.base_rate).alias("score"))
        lexicon = self.lexicon

        def featurize(texts: pa.StringArray) -> list[pa.Array]:
            return [
                matrix_to_lists(
                    TokenizedTexts(texts).features(lexicon, np.full(len(texts), _FOLDS))
                )
            ]

        passthrough = F.struct(*keep).alias("row")
        features = _as_vectors(
            map_texts(docs, featurize, "features array<double>", [passthrough])
        )
        scored = self.calibration.transform(_add_raw_scores(features, self.ensembles))
        score = (1 - _RAW_SHARE) * F.col("prediction") + _RAW_SHARE * F.col("raw")
        return scored.select("row.*", score.alias("score"))


@self_contained
def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the documents whose `toxic` label is 0 or 1, deduplicated by id."""
    labelled = binary_labels(labels, "toxic").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled = bounded_sample(materialize(labelled), "doc_id", training.max_examples)
    examples = materialize(
        docs.select("doc_id", normalized_text().alias("text"))
        .join(F.broadcast(sampled), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        # Assign duplicate texts to the same fold to avoid leakage between folds.
        .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(_FOLDS)))
    )
    label_counts = np.zeros((_FOLDS, 2))
    for fold, label, count in examples.groupBy("fold", "label").count().collect():
        label_counts[fold, label] = count
    base_rate = float(label_counts[:, 1].sum() / max(label_counts.sum(), 1))
    splits = sorted(
        {int(fold) % _ENSEMBLES for fold in np.flatnonzero(label_counts.any(axis=1))}
    )
    if base_rate in (0, 1) or len(splits) < 2:
        return ToxicityModel(base_rate)

    lexicon = _fit_lexicon(examples, base_rate, training.max_terms)
    schema = "doc_id long, label int, part long, features array<double>"
    features = examples.mapInArrow(partial(_extract_features, lexicon=lexicon), schema)
    n_tasks = int(label_counts.sum()) // _EXAMPLES_PER_TASK + 1
    # A fixed row order makes floating-point sums, and so ties between tree splits, deterministic.
    features = materialize(features).coalesce(n_tasks).sortWithinPartitions("doc_id")
    features = _as_vectors(features)
    booster = GBTClassifier(
        maxIter=training.trees,
        maxDepth=training.depth,
        stepSize=training.step,
        maxBins=64,
        minWeightFractionPerNode=0.002,
        seed=0,
    )
    fit_jobs = [
        partial(booster.copy().fit, features.where(f"part != {split}"))
        for split in splits
    ]
    ensembles = run_concurrently(docs.sparkSession, *fit_jobs)

    holdout_scores = [
        _add_raw_scores(features.where(f"part = {split}"), [ensemble])
        for split, ensemble in zip(splits, ensembles)
    ]
    calibration = IsotonicRegression(featuresCol="raw").fit(
        reduce(DataFrame.union, holdout_scores)
    )
    return ToxicityModel(base_rate, lexicon, ensembles, calibration)


def _fit_lexicon(examples: DataFrame, base_rate: float, max_terms: int) -> Lexicon:
    """Fit term toxicity weights: one column per held-out fold, then one for all examples.

    A weight is the Wilson lower bound of the toxic rate among the term's documents, rescaled from
    [base_rate, 1] to [0, 1].
    """
    doc_terms = map_texts(
        examples,
        lambda texts: [TokenizedTexts(texts).terms()],
        "terms array<long>",
        ["fold", "label"],
    )
    doc_terms = materialize(doc_terms).select(
        "fold", "label", F.explode("terms").alias("term")
    )
    counts = F.count("*").alias("n"), F.sum("label").alias("toxic")
    significance = F.expr(f"(toxic - n * {base_rate}) / sqrt(n)")
    top_terms = (
        doc_terms.groupBy("term")
        .agg(*counts)
        .where((F.col("toxic") > 1) & (significance > 0))
    )
    top_terms = (
        top_terms.orderBy(significance.desc(), "term").limit(max_terms).select("term")
    )
    by_fold = (
        doc_terms.join(F.broadcast(top_terms), "term")
        .groupBy("term", "fold")
        .agg(*counts)
        .toArrow()
    )

    term_idx, terms = pd.factorize(by_fold["term"].to_numpy())
    holdout_counts = np.zeros((2, len(terms), _FOLDS + 1))
    holdout_counts[:, term_idx, by_fold["fold"].to_numpy()] = (
        by_fold["n"],
        by_fold["toxic"],
    )
    n, toxic = holdout_counts.sum(axis=2, keepdims=True) - holdout_counts
    lower_bound = (
        toxic + 2 - 2 * np.sqrt(toxic * (n - toxic) / np.maximum(n, 1) + 1)
    ) / (n + 4)
    weights = np.maximum(lower_bound - base_rate, 0) / (1 - base_rate) * (toxic > 1)
    return Lexicon(pd.Index(terms), weights.astype(np.float32))


def _extract_features(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        fold = chunk["fold"].to_numpy()
        features = matrix_to_lists(
            TokenizedTexts(chunk["text"]).features(lexicon, fold)
        )
        columns = [
            chunk["doc_id"].cast(pa.int64()),
            chunk["label"],
            fold % _ENSEMBLES,
            features,
        ]
        yield pa.record_batch(columns, ["doc_id", "label", "part", "features"])


def _as_vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features"))


def _add_raw_scores(
    df: DataFrame, ensembles: Sequence[GBTClassificationModel]
) -> DataFrame:
    """Add `raw`, the mean of the ensembles' probabilities."""
    df = df.withColumn("raw", F.lit(0.0))
    contribution = vector_to_array("probability")[1] / len(ensembles)
    for ensemble in ensembles:
        df = (
            ensemble.transform(df)
            .withColumn("raw", F.col("raw") + contribution)
            .select(df.columns)
        )
    return df
