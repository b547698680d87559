"""A quality classifier: regularised quadratic discriminant analysis of document statistics.

High-quality text forms a tight cluster in feature space, with low-quality text spread widely
around it. The classes are not linearly separable, but one Gaussian per class captures this
(Friedman, JASA 1989).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmap.llm.arrays import lists_to_matrix
from tillmap.llm.sampling import binary_labels
from tillmap.llm.text_statistics import text_statistics
from tillmap.llm.texts import map_texts

# Prevents a feature that was constant in training from dominating the score.
_MIN_VARIANCE = 1e-3


@dataclass(frozen=True)
class ClassDensity:
    """A class-conditional Gaussian. `whitening` is the inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(
        cls, prior: float, mean: np.ndarray, covariance: np.ndarray
    ) -> "ClassDensity":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), math.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the prior-weighted log density, up to a constant shared by all classes."""
        whitened = np.einsum("ij,nj->ni", self.whitening, features - self.mean)
        return self.log_weight - (whitened**2).sum(axis=1) / 2


@dataclass(frozen=True)
class QualityModel:
    poor: ClassDensity | None
    good: ClassDensity | None

    def score(self, statistics: Column | str = "statistics") -> Column:
        """Return the probability of label 1 for a column of `document_statistics`.

        A model trained on a single class always returns that label. With no training data, it
        returns 0.5.
        """
        if self.poor is None or self.good is None:
            return F.lit(1.0 if self.good else 0.0 if self.poor else 0.5)

        @F.arrow_udf("double")
        def quality(feature_lists: pa.Array) -> pa.Array:
            features = lists_to_matrix(feature_lists)
            log_odds = self.good.log_density(features) - self.poor.log_density(features)
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return quality(statistics)


def document_statistics(
    docs: DataFrame, keep: Sequence[str | Column] = ("doc_id",)
) -> DataFrame:
    """Return each row's `keep` columns and the `statistics` of its full text.

    Null text is treated as empty, and the statistics are always finite. Duplicate rows produce
    duplicate results, and other columns are ignored.
    """
    return map_texts(
        docs, lambda texts: [text_statistics(texts)], "statistics array<double>", keep
    )


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    pooling: float = 0.05,
    shrinkage: float = 0.05,
) -> QualityModel:
    """Fit on all rows of `document_statistics` that have a `quality` of 0 or 1 in `labels`.

    Each class's covariance is shrunk by `pooling` towards the pooled covariance, and then by
    `shrinkage` towards its own diagonal. Only aggregated moments are collected to the driver.
    """
    examples = doc_stats.select("doc_id", "statistics")
    examples = examples.join(binary_labels(labels, "quality"), "doc_id")
    cells = (
        examples.mapInArrow(_compute_moments, "label int, cell long, total double")
        .groupBy("label", "cell")
        .agg(F.sum("total").alias("total"))
        .toPandas()
    )
    moments = {}
    for label, group in cells.sort_values("cell").groupby("label"):
        sums = group["total"].to_numpy().reshape(math.isqrt(len(group)), -1)
        count, mean = sums[0, 0], sums[0, 1:] / sums[0, 0]
        moments[label] = count, mean, sums[1:, 1:] / count - np.outer(mean, mean)

    total = sum(count for count, _, _ in moments.values())
    pooled = sum(
        count / total * covariance for count, _, covariance in moments.values()
    )
    densities = {}
    for label, (count, mean, covariance) in moments.items():
        # Shrink more with few examples per dimension, as the covariance estimate is less reliable.
        min_shrinkage = len(mean) / (len(mean) + count)
        covariance += pooling * (pooled - covariance)
        covariance += max(shrinkage, min_shrinkage) * (
            np.diag(np.diag(covariance)) - covariance
        )
        covariance += _MIN_VARIANCE * np.eye(len(mean))
        densities[label] = ClassDensity.of(count / total, mean, covariance)
    return QualityModel(densities.get(0), densities.get(1))


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a flattened Gram matrix of the count, sums and cross-products per batch and label."""
    for batch in filter(len, batches):
        features = np.insert(lists_to_matrix(batch["statistics"]), 0, 1, axis=1)
        for label in batch["label"].unique():
            class_features = features[batch["label"].to_numpy() == label.as_py()]
            totals = (class_features.T @ class_features).ravel()
            columns = [pa.repeat(label, len(totals)), np.arange(len(totals)), totals]
            yield pa.record_batch(columns, ["label", "cell", "total"])
