"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training solves
one linear system whose normal equations are accumulated per partition. Isotonic regression then
maps ridge scores to probabilities. It is fitted on leave-one-out scores, which ridge regression
yields in closed form, so both steps can use all labelled documents.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.llm.frames import stored
from spendscope.llm.labels import binary_labels
from spendscope.llm.texts import (
    document_id,
    document_text,
    map_texts,
    to_lists,
    to_matrix,
)

# ASCII character classes. The fraction of a text's bytes in each class is one statistic.
CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "white_space": string.whitespace,
    "sentence_marks": ".,;:?'\"",
    "exclamations": "!",
    "symbols": "#$%&()*+-/<=>@[\\]^_`{|}~",
}
STATISTIC_NAMES = (
    *CHARACTER_CLASSES,
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "distinct_words",
    "commonest_word",
    "repeated_word_pairs",
    "repeated_lines",
)
BYTE_CLASS_MATRIX = np.array(
    [
        [chr(byte) in chars for chars in CHARACTER_CLASSES.values()]
        for byte in range(256)
    ],
    float,
)

NUM_FOURIER_FEATURES = 384
BANDWIDTH = 4.0
RIDGE_PENALTY = 0.03
SCORE_BINS = 512
BATCH_SIZE = 4096


@dataclass(frozen=True)
class RandomFourierFeatures:
    """Feature map whose dot products approximate a Gaussian kernel, plus an intercept column."""

    means: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, means: np.ndarray, bandwidths: np.ndarray, size: int, seed: int
    ) -> RandomFourierFeatures:
        """Sample features from the spectrum of a kernel with the given per-statistic bandwidths."""
        rng = np.random.default_rng(seed)
        frequencies = rng.standard_normal((len(means), size)) / bandwidths[:, None]
        return cls(means, frequencies, rng.uniform(0, 2 * math.pi, size))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.cos((statistics - self.means) @ self.frequencies + self.phases)
        return np.column_stack(
            [cosines * math.sqrt(2 / len(self.phases)), np.ones(len(cosines))]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and calibration curve knots. Model size is bounded regardless of data size."""

    features: RandomFourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def predict(self, statistics: np.ndarray) -> np.ndarray:
        batches = np.split(statistics, range(BATCH_SIZE, len(statistics), BATCH_SIZE))
        ridge_scores = np.concatenate(
            [self.features(batch) @ self.weights for batch in batches]
        )
        # Round off floating-point noise, which depends on summation order.
        return np.interp(ridge_scores, self.knots, self.probabilities).round(6)

    def score_statistics(self, statistics: Column) -> Column:
        """Predict the probability of good quality from a :func:`compute_text_statistics` column."""

        def score(batch: pa.Array) -> pa.Array:
            return pa.array(self.predict(to_matrix(batch, len(STATISTIC_NAMES))))

        return F.arrow_udf(score, "double")(statistics)

    def score_text(self, text: Column) -> Column:
        """Predict the probability of good quality from a non-null text column."""
        return map_texts(
            lambda texts: pa.array(self.predict(_compute_batch_statistics(texts))),
            text,
            "double",
        )


def score_quality(
    documents: DataFrame, labels: DataFrame, label: str = "quality"
) -> DataFrame:
    """Train on the labelled documents and return ``(doc_id, score)`` for every input row.

    The score estimates the probability of label 1 from the full text only, so identical texts get
    the same score and null text is scored as empty. With no valid labels every score is 0.5; with a
    single class every score is that class's value. Extra columns are ignored, and empty input
    produces empty output.
    """
    statistics_df = stored(compute_text_statistics(documents), "text-statistics")
    model = fit_quality_model(statistics_df, labels, label)
    return statistics_df.select(
        "doc_id", model.score_statistics(F.col("statistics")).alias("score")
    )


def filter_by_quality_score(
    documents: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows whose text scores at least ``threshold``, preserving all columns."""
    return documents.filter(model.score_text(document_text()) >= threshold)


def compute_text_statistics(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, statistics)``, with one array element per entry in ``STATISTIC_NAMES``."""
    statistics = map_texts(
        lambda texts: to_lists(_compute_batch_statistics(texts)),
        document_text(),
        "array<double>",
    )
    return documents.select(document_id(), statistics.alias("statistics"))


def fit_quality_model(
    statistics_df: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    size: int = NUM_FOURIER_FEATURES,
    bandwidth: float = BANDWIDTH,
    ridge: float = RIDGE_PENALTY,
    seed: int = 42,
) -> QualityModel:
    """Fit a model on every row of :func:`compute_text_statistics` whose document has a label.

    ``size`` is the number of Fourier features and ``bandwidth`` is the kernel width in standard
    deviations of each statistic.
    """
    labelled_df = statistics_df.join(binary_labels(labels, label), "doc_id")
    training_df = stored(labelled_df.select("statistics", "label"), "quality-training")
    columns = [F.col("statistics")[i] for i in range(len(STATISTIC_NAMES))]
    row_count, means, stddevs = training_df.agg(
        F.count("*"),
        F.array(*map(F.avg, columns)),
        F.array(*map(F.stddev_pop, columns)),
    ).first()
    means, stddevs = (
        np.nan_to_num(np.array(values, float)) for values in (means, stddevs)
    )
    bandwidths = bandwidth * np.where(stddevs > 1e-9, stddevs, 1.0)
    features = RandomFourierFeatures.draw(means, bandwidths, size, seed)
    if not row_count:
        return QualityModel(features, np.zeros(size + 1), np.zeros(1), np.full(1, 0.5))

    gram, moments = _normal_equations(training_df, features)
    gram_inverse = np.linalg.inv(gram + np.diag([*[ridge] * size, 1e-9]))
    weights = gram_inverse @ moments
    score_bins = _leave_one_out_scores(training_df, features, weights, gram_inverse)
    return QualityModel(features, weights, *fit_isotonic_curve(score_bins))


def fit_isotonic_curve(score_bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on ``(count, score sum, label sum)`` bins sorted by score.

    Returns the mean score and mean label of each pool, both non-decreasing.
    """
    pools: list[np.ndarray] = []
    for pool in score_bins:
        while pools and pools[-1][2] * pool[0] > pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.array(pools).T
    return score_sums / counts, label_sums / counts


def _compute_batch_statistics(texts: pa.Array) -> np.ndarray:
    return np.array([_compute_statistics(text) for text in texts.to_pylist()])


def _compute_statistics(text: bytes) -> list[float]:
    class_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ BYTE_CLASS_MATRIX
    )
    words = text.lower().split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_counts = Counter(words)
    total_words = max(len(words), 1)
    return [
        *class_counts / max(len(text), 1),
        math.log1p(len(words)),
        math.log1p(sum(map(len, words)) / total_words),
        math.log1p(len(words) / max(len(lines), 1)),
        len(word_counts) / total_words,
        (max(word_counts.values(), default=1) - 1) / total_words,
        (total_words - 1 - len(set(pairwise(words)))) / total_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
    ]


def _iter_training_batches(
    batches: Iterator[pa.RecordBatch], features: RandomFourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for offset in range(0, len(batch), BATCH_SIZE):
            statistics, labels = batch.slice(offset, BATCH_SIZE).columns
            yield features(
                to_matrix(statistics, len(STATISTIC_NAMES))
            ), labels.to_numpy()


def _normal_equations(
    training_df: DataFrame, features: RandomFourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``X'X`` and ``X'y``. Executors merge partial sums, so only the total is collected."""
    num_features = len(features.phases) + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_features, num_features + 1))
        for inputs, labels in _iter_training_batches(batches, features):
            sums += inputs.T @ np.column_stack([inputs, labels])
        flat_indices = np.flatnonzero(np.triu(sums))
        yield pa.record_batch(
            [flat_indices, sums.ravel()[flat_indices]], ["cell", "value"]
        )

    partial_sums = training_df.mapInArrow(
        compute_partial_sums, "cell long, value double"
    )
    flat_indices, values = partial_sums.groupBy("cell").sum("value").toArrow().columns
    sums = np.zeros((num_features, num_features + 1))
    sums.flat[flat_indices.to_numpy()] = values.to_numpy()
    return sums[:, :-1] + np.triu(sums[:, :-1], 1).T, sums[:, -1]


def _leave_one_out_scores(
    training_df: DataFrame,
    features: RandomFourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> np.ndarray:
    """Compute each row's leave-one-out score and aggregate the results into fixed-width bins."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for inputs, labels in _iter_training_batches(batches, features):
            leverage = np.minimum(
                ((inputs @ gram_inverse) * inputs).sum(axis=1), 1 - 1e-9
            )
            scores = (inputs @ weights - leverage * labels) / (1 - leverage)
            yield pa.record_batch([scores.clip(-1, 2), labels], ["score", "label"])

    scored_df = training_df.mapInArrow(score_partition, "score double, label double")
    score_bins = scored_df.groupBy(F.round(F.col("score") * SCORE_BINS)).agg(
        F.count("*"), F.sum("score"), F.sum("label")
    )
    return np.array(sorted(score_bins.collect()), float)[:, 1:]
