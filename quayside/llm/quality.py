"""Classify text quality using regularized quadratic discriminant analysis (QDA) on text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from quayside.llm.batches import make_batched_udf, sigmoid
from quayside.llm.examples import MAX_EXAMPLES, get_labelled_examples
from quayside.llm.text_statistics import STATISTICS, text_statistics

_N_FEATURES = len(STATISTICS)
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """Parameters of one class: prior, mean and lower Cholesky factor of the covariance, computed once at fit time."""

    prior: float
    mean: np.ndarray
    cholesky: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return ``log(prior * density)`` for each row, up to a constant shared by all classes."""
        whitened = np.linalg.solve(self.cholesky, (features - self.mean).T)
        squared_mahalanobis = np.square(whitened).sum(axis=0)
        return (
            np.log(self.prior)
            - np.log(np.diag(self.cholesky)).sum()
            - squared_mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """Class-conditional feature distributions for poor and good texts."""

    poor: Gaussian
    good: Gaussian

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is good."""
        features = text_statistics(texts).flatten().to_numpy().reshape(-1, _N_FEATURES)
        has_words = features[:, STATISTICS.index("words")] > 0
        return pa.array(
            has_words
            * sigmoid(self.good.log_density(features) - self.poor.log_density(features))
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = 0.1,
    ridge: float = 0.02,
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Fit the model on the documents that ``labels`` marks good (1) or poor (0); see :func:`get_labelled_examples`.

    Spark aggregates the moments. Each class covariance is then shrunk by ``pooling`` towards the pooled covariance,
    and by ``ridge`` towards the overall feature variances, which keeps it invertible with few examples.
    If either class has no examples, every text with words is scored with the smoothed proportion of good examples.
    """
    counts, sums, products = _compute_moments(
        get_labelled_examples(docs, labels, max_examples)
    )
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        return QualityModel(
            *(
                Gaussian(prior, np.zeros(_N_FEATURES), np.eye(_N_FEATURES))
                for prior in priors
            )
        )

    covariances = list(map(_covariance, counts, sums, products))
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    variances = np.diag(
        _covariance(counts.sum(), sums.sum(axis=0), products.sum(axis=0))
    )

    def fit_class(label: int) -> Gaussian:
        blended_cov = (1 - pooling) * covariances[label] + pooling * pooled_cov
        regularized_cov = (1 - ridge) * blended_cov + np.diag(
            ridge * variances + _MIN_VARIANCE
        )
        return Gaussian(
            priors[label],
            sums[label] / counts[label],
            np.linalg.cholesky(regularized_cov),
        )

    return QualityModel(poor=fit_class(0), good=fit_class(1))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``quality_score`` between 0 and 1. It depends only on the row's full ``text`` and requires no shuffle.

    A text that is null or has no words scores 0.
    """
    return docs.withColumn(
        "quality_score", make_batched_udf(model.scores, "double")("text")
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the documents that score at least ``threshold``, unmodified."""
    return docs.where(make_batched_udf(model.scores, "double")("text") >= threshold)


def _compute_moments(examples: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the example count, feature sums and sums of pairwise feature products for each label."""
    features = examples.select(
        "label", make_batched_udf(text_statistics, "array<double>")("text").alias("x")
    )
    rows, columns = np.triu_indices(_N_FEATURES)
    sums_sql = ", ".join(f"sum(x[{index}])" for index in range(_N_FEATURES))
    products_sql = ", ".join(
        f"sum(x[{row}] * x[{column}])" for row, column in zip(rows, columns)
    )
    moments = features.groupBy("label").agg(
        F.count("*"), expr(f"array({sums_sql})"), expr(f"array({products_sql})")
    )

    counts = np.zeros(2)
    sums = np.zeros((2, _N_FEATURES))
    products = np.zeros((2, _N_FEATURES, _N_FEATURES))
    for label, count, feature_sums, product_sums in moments.collect():
        counts[label], sums[label] = count, feature_sums
        products[label, rows, columns] = products[label, columns, rows] = product_sums
    return counts, sums, products


def _covariance(count: float, total: np.ndarray, products: np.ndarray) -> np.ndarray:
    return products / count - np.outer(total, total) / count**2
