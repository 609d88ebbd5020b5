"""Text quality classifier using regularised quadratic discriminant analysis on document-level statistics.

Each class is modelled as a multivariate Gaussian. Its covariance is shrunk towards the pooled covariance and towards a
diagonal matrix (Friedman, "Regularized Discriminant Analysis", 1989), which keeps it invertible with few examples or
near-constant features. Training tasks only accumulate moments, and the model consists of a few small matrices.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col

from cohortspark.llm.corpus import bounded_sample, doc_id, text_bytes
from cohortspark.llm.tasks import Batches, Columns, iter_chunks, map_batches
from cohortspark.llm.text_statistics import STATISTIC_NAMES, compute_statistics

DEFAULT_THRESHOLD = 0.3
MAX_EXAMPLES = 5_000_000

_MIN_VARIANCE = 1e-6
_CHUNK_BYTES = 8 << 20


@dataclass(frozen=True)
class ClassDensity:
    """A Gaussian weighted by its class prior, with the covariance stored as a Cholesky factor."""

    log_share: float
    mean: np.ndarray
    cholesky: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the prior-weighted log density of each row, up to a constant shared by all classes."""
        whitened = (features - self.mean).T.copy()
        for i, cholesky_row in enumerate(self.cholesky):
            whitened[i] = (
                whitened[i] - cholesky_row[:i] @ whitened[:i]
            ) / cholesky_row[i]
        squared_mahalanobis = np.square(whitened).sum(axis=0)
        return (
            self.log_share
            - np.log(self.cholesky.diagonal()).sum()
            - squared_mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    poor: ClassDensity
    good: ClassDensity

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        pooling: float = 0.3,
        shrinkage: float = 0.05,
        max_examples: int = 50_000,
    ) -> "QualityModel":
        """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

        At most ``max_examples`` labels are sampled by id hash, which keeps them small enough to broadcast. ``pooling``
        is the weight of the pooled covariance in each class covariance, and ``shrinkage`` is the weight of its
        diagonal. Null and other labels are ignored, and duplicate rows count once per occurrence. If either class has
        no examples, every text gets the same score: the smoothed prior of label 1.
        """
        if not (
            0 <= pooling <= 1
            and 0 <= shrinkage <= 1
            and 0 < max_examples <= MAX_EXAMPLES
        ):
            raise ValueError(
                f"pooling and shrinkage must be from 0 to 1, and max_examples from 1 to {MAX_EXAMPLES}"
            )
        valid_labels_df = labels.filter(col("quality").isin(0, 1)).select(
            doc_id(), col("quality").cast("int")
        )
        sampled_labels_df = broadcast(
            bounded_sample(valid_labels_df, "doc_id", max_examples)
        )
        training_df = documents.select(doc_id(), text_bytes()).join(
            sampled_labels_df, "doc_id"
        )
        partial_sums_df = map_batches(
            training_df, _compute_moments, "place int, total double"
        )
        moments = np.zeros((2, len(STATISTIC_NAMES) + 1, len(STATISTIC_NAMES) + 1))
        for flat_index, total in (
            partial_sums_df.groupBy("place").sum("total").collect()
        ):
            moments.flat[flat_index] = total
        return cls(*_fit_class_densities(moments, pooling, shrinkage))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self) -> Column:
        """Return the probability that each row's full, untruncated ``text`` is good. Null text is scored as empty."""

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.probabilities(compute_statistics(text.as_py() for text in texts))
            )

        return arrow_udf(score_texts, "double")(text_bytes())

    def keep_good(
        self, documents: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, preserving all columns and duplicates."""
        return documents.filter(self.score() >= threshold)


def _compute_moments(batches: Batches) -> Iterator[Columns]:
    """Yield the nonzero entries of each class's Gram matrix of ``[1, features]``: count, sums and cross products."""
    moments = np.zeros((2, len(STATISTIC_NAMES) + 1, len(STATISTIC_NAMES) + 1))
    for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
        design_matrix = np.column_stack(
            [np.ones(len(chunk)), compute_statistics(chunk["text"].to_pylist())]
        )
        for label, class_moments in enumerate(moments):
            class_rows = design_matrix[chunk["quality"].to_numpy() == label]
            class_moments += class_rows.T @ class_rows
    flat_indices = np.flatnonzero(moments)
    yield flat_indices, moments.ravel()[flat_indices]


def _fit_class_densities(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> list[ClassDensity]:
    counts = moments[:, 0, 0]
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    if not counts.all():
        return [
            ClassDensity(
                log_prior, np.zeros(len(STATISTIC_NAMES)), np.eye(len(STATISTIC_NAMES))
            )
            for log_prior in log_priors
        ]
    means = moments[:, 0, 1:] / counts[:, None]
    class_covs = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    pooled_cov = np.average(class_covs, axis=0, weights=counts)
    diagonal = np.diag(shrinkage * pooled_cov.diagonal() + _MIN_VARIANCE)
    covariances = (1 - shrinkage) * (
        (1 - pooling) * class_covs + pooling * pooled_cov
    ) + diagonal
    return list(map(ClassDensity, log_priors, means, np.linalg.cholesky(covariances)))
