"""A quality classifier: kernel ridge regression on document statistics, calibrated to probabilities.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, "Random features for large-scale kernel
machines", 2007). Each partition computes partial sums of the normal equations, whose size depends only on the number
of features, so all labelled documents are used. Isotonic regression then maps ridge scores to probabilities. It is
fitted on leave-one-out scores, which ridge regression gives in closed form, so no calibration holdout is needed.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count

from haunts.llm.arrays import (
    SMALL_BATCH_BYTES,
    flatten_lists,
    limit_arrow_batch_bytes,
    unflatten_lists,
    make_text_udf,
)
from haunts.llm.corpus import (
    labelled_texts,
    materialize_and_free_shuffle,
    sanitized_text,
)
from haunts.llm.text_statistics import STATISTICS, text_statistics

THRESHOLD = 0.7

# Lower bound on the standard deviation, so that scaling doesn't over-amplify near-constant statistics.
_MIN_STDDEV = 0.05

# Ridge scores are rounded to this many decimals for calibration, which bounds the input size of isotonic regression.
_SCORE_DECIMALS = 3


class FourierFeatures(NamedTuple):
    """Random Fourier features of the text statistics, whose dot product approximates a Gaussian kernel."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return the features of each row, plus a constant column for the intercept."""
        features = np.cos(
            (statistics - self.centre) @ self.frequencies + self.phases
        ) * np.sqrt(2 / len(self.phases))
        return np.column_stack([features, np.ones(len(features))])


class QualityModel(NamedTuple):
    """Ridge weights and a calibration curve that maps ascending ``ridge_scores`` to ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self) -> Column:
        """Return the probability that a row's ``text`` is high quality. Null texts and texts without words score 0."""

        def score_batch(texts: pa.Array) -> np.ndarray:
            statistics = text_statistics(texts)
            has_words = statistics[:, STATISTICS.index("log_words")] > 0
            ridge_scores = self.features(statistics) @ self.weights
            return (
                np.interp(ridge_scores, self.ridge_scores, self.probabilities).clip(
                    0, 1
                )
                * has_words
            )

        return make_text_udf(score_batch, "double")(sanitized_text())


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 384,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on all documents that ``labels(doc_id, label)`` marks as high (1) or low (0) quality.

    ``bandwidth`` is the kernel width in standard deviations. Null labels are ignored and conflicting labels are
    averaged. If all labels are the same, every text with words gets that score; without any labels it gets 1.
    """
    limit_arrow_batch_bytes(docs.sparkSession, SMALL_BATCH_BYTES)
    statistics_udf = make_text_udf(
        lambda texts: _matrix_to_lists(text_statistics(texts)), "array<double>"
    )
    examples = materialize_and_free_shuffle(
        labelled_texts(docs, labels).select(
            statistics_udf("text").alias("statistics"), "label"
        )
    )
    n_statistics = len(STATISTICS)
    if examples.isEmpty():
        features = _sample_fourier_features(
            np.zeros(n_statistics), np.ones(n_statistics), n_features, seed
        )
        return QualityModel(features, np.zeros(n_features + 1), np.zeros(1), np.ones(1))

    moments = examples.select(
        Summarizer.metrics("mean", "std").summary(array_to_vector("statistics"))
    ).first()[0]
    length_scales = bandwidth * np.maximum(moments["std"].toArray(), _MIN_STDDEV)
    features = _sample_fourier_features(
        moments["mean"].toArray(), length_scales, n_features, seed
    )
    gram, rhs = _normal_equations(examples, features)
    inverse = np.linalg.inv(gram + ridge * np.eye(len(gram)))
    weights = inverse @ rhs
    return QualityModel(
        features, weights, *_calibrate(examples, features, weights, inverse)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality ``score`` column with values from 0 to 1."""
    return docs.withColumn("score", model.score())


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    return docs.filter(model.score() >= threshold)


def _sample_fourier_features(
    centre: np.ndarray, length_scales: np.ndarray, n_features: int, seed: int
) -> FourierFeatures:
    rng = np.random.default_rng(seed)
    frequencies = rng.normal(size=(len(centre), n_features)) / length_scales[:, None]
    return FourierFeatures(centre, frequencies, rng.uniform(0, 2 * np.pi, n_features))


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return unflatten_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _features_and_labels(
    batch: pa.RecordBatch, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    return (
        features(flatten_lists(batch["statistics"])[0].reshape(-1, len(STATISTICS))),
        batch["label"].to_numpy(),
    )


def _normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z^T Z and Z^T y. Partial sums are aggregated by equation, so no single task receives them all."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        equations = np.zeros((len(features.phases) + 1, len(features.phases) + 2))
        for batch in batches:
            inputs, labels = _features_and_labels(batch, features)
            equations += inputs.T @ np.column_stack([inputs, labels])
        yield pa.record_batch(
            {
                "equation": np.arange(len(equations)),
                "terms": _matrix_to_lists(equations),
            }
        )

    partial_sums = examples.mapInArrow(
        sum_partition, "equation bigint, terms array<double>"
    )
    totals = (
        partial_sums.groupBy("equation")
        .agg(Summarizer.sum(array_to_vector("terms")))
        .collect()
    )
    equations = np.array(
        [
            terms.toArray()
            for _, terms in sorted(totals, key=lambda row: row["equation"])
        ]
    )
    return equations[:, :-1], equations[:, -1]


def _calibrate(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs, labels = _features_and_labels(batch, features)
            leverage = (inputs @ inverse * inputs).sum(axis=1)
            scores = (inputs @ weights - leverage * labels) / (1 - leverage)
            yield pa.record_batch(
                {"features": scores.clip(-1, 2).round(_SCORE_DECIMALS), "label": labels}
            )

    scored = examples.mapInArrow(score_leave_one_out, "features double, label double")
    score_bins = scored.groupBy("features").agg(
        avg("label").alias("label"), count("*").alias("weight")
    )
    calibrator = IsotonicRegression(weightCol="weight").fit(score_bins.repartition(1))
    return calibrator.boundaries.toArray(), calibrator.predictions.toArray()
