"""Document quality classification using regularised quadratic discriminant analysis (QDA) on text statistics.

Each class is modelled as a Gaussian with its own covariance. This suits low-quality text, which deviates from ordinary
prose in many directions. Covariance shrinkage follows Friedman, "Regularized Discriminant Analysis" (JASA 1989).
"""

from collections import Counter
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    isnotnull,
    lit,
    posexplode,
)

from quarterwatt.llm.arrays import map_texts

# The fraction of a text in each of these character classes is used as a feature.
CHARACTER_CLASSES = {
    "capitals": ascii_uppercase,
    "digits": digits,
    "sentence_marks": ".,;:",
    "exclamations": "!?",
    "symbols": "#*$%&<>{}[]\\^~=_`",
    "column_marks": "|\t",
}
WORD_RATIOS = (
    "short_words",
    "repeated_words",
    "commonest_word",
    "repeated_pairs",
    "repeated_lines",
)
STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    *WORD_RATIOS,
    *CHARACTER_CLASSES,
)

SHORT_WORD_BYTES = 3
# Keeps the covariances invertible and stops a feature that is constant in the training data from dominating the score.
MIN_VARIANCE = 1e-4


def document_statistics(text: Column) -> Column:
    """Compute the ``STATISTICS`` feature array over the full text. Null and empty texts produce all zeros.

    Features are transformed to be closer to Gaussian: log1p for sizes and arcsine square root for ratios.
    """
    return map_texts(
        _batch_statistics, coalesce(text, lit("")).cast("binary"), "array<double>"
    )


@dataclass(frozen=True)
class _Gaussian:
    mean: np.ndarray
    # Inverse of the covariance's Cholesky factor, which turns Mahalanobis distances into Euclidean ones.
    whitening: np.ndarray
    # log(prior) - log(det(covariance)) / 2
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "_Gaussian":
        cholesky_factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky_factor),
            np.log(prior) - np.log(np.diag(cholesky_factor)).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        return (
            self.log_weight
            - np.square((features - self.mean) @ self.whitening.T).sum(axis=1) / 2
        )


@dataclass(frozen=True)
class QuadraticDiscriminant:
    bad: _Gaussian
    good: _Gaussian

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features_col: str,
        label_col: str,
        pooling: float = 0.1,
        shrinkage: float = 0.05,
    ) -> "QuadraticDiscriminant":
        """Fit on rows labelled 0 or 1 in a single aggregation. Duplicate rows are counted each time they occur.

        Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards the overall
        variances by ``shrinkage``. If either class has no rows, every score equals the smoothed prior of label 1,
        which is 0.5 when there is no training data.
        """
        n_features = len(STATISTICS)
        # Prepend a constant 1 so that the pairwise products also yield the row count and feature sums.
        augmented_features = array_prepend(col(features_col), 1.0)
        valid_examples = examples.where(
            col(label_col).isin(0, 1) & isnotnull(features_col)
        )
        moment_sums = (
            valid_examples.select(
                col(label_col).cast("int").alias("label"),
                augmented_features.alias("point"),
            )
            .select("label", "point", posexplode("point").alias("row", "left"))
            .select(
                "label", "row", "left", posexplode("point").alias("column", "right")
            )
            .groupBy("label", "row", "column")
            .agg(F.sum(col("left") * col("right")))
        )
        moments = np.zeros((2, n_features + 1, n_features + 1))
        for label, row, column, total in moment_sums.collect():
            moments[label, row, column] = total

        class_counts = moments[:, 0, 0]
        priors = (class_counts + 1) / (class_counts.sum() + 2)
        if not class_counts.all():
            return cls(
                *(
                    _Gaussian.of(np.zeros(n_features), np.eye(n_features), prior)
                    for prior in priors
                )
            )
        means, covariances = zip(*map(_mean_and_covariance, moments))
        pooled_covariance = np.average(covariances, axis=0, weights=class_counts)
        variances = np.diag(np.diag(_mean_and_covariance(moments.sum(axis=0))[1]))

        def regularise(covariance: np.ndarray) -> np.ndarray:
            blended = (1 - pooling) * covariance + pooling * pooled_covariance
            return (
                (1 - shrinkage) * blended
                + shrinkage * variances
                + MIN_VARIANCE * np.eye(n_features)
            )

        return cls(*map(_Gaussian.of, means, map(regularise, covariances), priors))

    def score(self, features_col: Column | str) -> Column:
        """Return the posterior probability of label 1 from the class log-densities. Null input returns null."""

        @arrow_udf("double")
        def compute_posterior(batch: pa.Array) -> pa.Array:
            is_null = batch.is_null().to_numpy(zero_copy_only=False)
            features = np.zeros((len(batch), len(STATISTICS)))
            features[~is_null] = batch.flatten().to_numpy().reshape(-1, len(STATISTICS))
            log_odds = self.good.log_density(features) - self.bad.log_density(features)
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)), mask=is_null)

        return compute_posterior(features_col)

    def classify(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score`` and ``predicted`` columns, where ``predicted`` is 1 if the score is at least ``threshold``.

        Scores depend only on each row's full text, so null or duplicate ids have no effect. Null text is scored as
        an empty string, and empty input produces empty output.
        """
        scored = docs.withColumn("score", self.score(document_statistics(col("text"))))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / moments[0, 0]
    return averages[0, 1:], averages[1:, 1:] - np.outer(
        averages[0, 1:], averages[0, 1:]
    )


def _batch_statistics(texts: pa.Array) -> pa.Array:
    char_masks = np.array(
        [
            [chr(byte) in chars for byte in range(256)]
            for chars in CHARACTER_CLASSES.values()
        ],
        float,
    )
    return pa.array(
        [_text_statistics(text, char_masks) for text in texts.to_pylist()],
        pa.list_(pa.float64()),
    )


def _text_statistics(text: bytes, char_masks: np.ndarray) -> np.ndarray:
    words = text.split()
    if not words:
        return np.zeros(len(STATISTICS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    lengths = np.fromiter(map(len, words), int, len(words))
    frequencies = Counter(words)
    word_counts = [
        np.count_nonzero(lengths <= SHORT_WORD_BYTES),
        len(words) - len(frequencies),
        max(frequencies.values()) - 1,
        len(words) - 1 - len(set(pairwise(words))),
    ]
    ratios = [
        *np.divide(word_counts, len(words)),
        1 - len(set(lines)) / len(lines),
        *char_masks
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / len(text),
    ]
    sizes = [len(words), lengths.mean(), len(words) / len(lines)]
    return np.concatenate([np.log1p(sizes), np.arcsin(np.sqrt(ratios))])
