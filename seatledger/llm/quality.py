"""Score document quality with kernel ridge regression on text statistics.

Random Fourier features approximate a Gaussian kernel, which makes the regression linear in a fixed
number of features. The normal equations are additive, so each task aggregates its own rows and only
one small matrix is collected. This lets the model train on all labelled documents at any scale.

Isotonic regression then calibrates the ridge scores into probabilities. It is fitted on out-of-fold
scores from a two-fold split, so that overfitting does not bias the calibration.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.llm.arrays import to_list_array
from seatledger.llm.frames import (
    Workspace,
    select_id_and_text,
    map_columns,
    prefilter_by_keys,
    sum_over_partitions,
)
from seatledger.llm.text_statistics import STATISTICS, text_statistics
from seatledger.llm.texts import Texts

KEEP_THRESHOLD = 0.3

# Bin edges for ridge scores in the isotonic fit. Out-of-range scores go to an extra bin at each end.
_SCORE_EDGES = np.linspace(-0.5, 1.5, 1001)


@dataclass(frozen=True)
class FourierFeatures:
    """Features whose inner product approximates a Gaussian kernel over standardized statistics."""

    mean: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls,
        mean: np.ndarray,
        std: np.ndarray,
        n_features: int,
        bandwidth: float,
        seed: int,
    ) -> FourierFeatures:
        directions = np.random.default_rng(seed).standard_normal(
            (len(mean), n_features // 2)
        )
        return cls(mean, directions / (bandwidth * std[:, None]))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.mean) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression weights and a monotonic calibration curve from score to probability."""

    features: FourierFeatures
    prior: float
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def predict(self, texts: Texts) -> np.ndarray:
        scores = self.prior + self.features(text_statistics(texts)) @ self.weights
        return np.interp(scores, self.knots, self.probabilities)

    def score(self, text: Column | str = "text") -> Column:
        """Predict the probability of label 1 using only the full text. Null is scored as empty."""
        return map_columns(
            lambda texts: pa.array(self.predict(Texts.of(texts))), "double", text
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 5.0,
    ridge: float = 0.3,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on every document with a row in ``labels`` (``doc_id``, ``label`` of 0 or 1).

    ``bandwidth`` is the kernel width, in standard deviations of the statistics. Rows are not
    deduplicated, null text is treated as empty, and other columns are ignored. If no documents are
    labelled, every score is 0.5.
    """
    with Workspace(docs.sparkSession) as workspace:
        labels = workspace.store(labels.select("doc_id", "label").dropna())
        doc_statistics = prefilter_by_keys(
            select_id_and_text(docs), labels, "doc_id"
        ).select(
            "doc_id",
            F.pmod(F.xxhash64("text"), F.lit(2)).alias("half"),
            map_columns(_statistics_column, "array<double>", "text").alias(
                "statistics"
            ),
        )
        train_df = workspace.store(doc_statistics.join(labels, "doc_id"))

        prior, mean, std = _moments(train_df)
        features = FourierFeatures.draw(mean, std, n_features, bandwidth, seed)
        equations = _normal_equations(train_df, features, prior)
        fold_weights = np.array(
            [_solve(fold_equations, ridge) for fold_equations in equations]
        )
        calibration = fit_isotonic_curve(
            *_bin_out_of_fold_scores(train_df, features, prior, fold_weights)
        )
    return QualityModel(
        features, prior, _solve(equations.sum(axis=0), ridge), *calibration
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Keep rows whose text scores at least ``threshold``, with all columns. Does not shuffle."""
    return docs.filter(model.score("text") >= threshold)


def fit_isotonic_curve(
    counts: np.ndarray, score_sums: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm (PAVA) over ascending score bins.

    Returns the mean score and positive rate of each pool.
    """
    pools: list[np.ndarray] = []
    for pool in np.column_stack([counts, score_sums, positives])[counts > 0]:
        while pools and pools[-1][2] * pool[0] > pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    if not pools:
        return np.array([0.5]), np.array([0.5])
    counts, score_sums, positives = np.transpose(pools)
    return score_sums / counts, positives / counts


def _statistics_column(texts: pa.Array) -> pa.Array:
    statistics = text_statistics(Texts.of(texts))
    return to_list_array(
        np.arange(len(texts) + 1) * len(STATISTICS), statistics.ravel()
    )


def _batch_to_numpy(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    statistics = batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
    return statistics, batch["label"].to_numpy(), batch["half"].to_numpy()


def _moments(train_df: DataFrame) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the positive rate, and the mean and standard deviation of each statistic."""

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        statistics, labels, _ = _batch_to_numpy(batch)
        values = np.column_stack([labels, statistics])
        return np.array([(values**power).sum(axis=0) for power in range(3)])

    totals = sum_over_partitions(train_df, aggregate_batch, (3, 1 + len(STATISTICS)))
    mean, mean_square = totals[1:] / np.maximum(totals[0], 1)
    # Floor the variance so that a statistic that is nearly constant in training cannot dominate.
    std = np.sqrt(np.maximum(mean_square - mean**2, 0.05**2))
    return float(mean[0]), mean[1:], std[1:]


def _normal_equations(
    train_df: DataFrame, features: FourierFeatures, prior: float
) -> np.ndarray:
    """Compute ``Z'Z`` for each fold, with ``Z'y`` appended as the last column."""

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        statistics, labels, folds = _batch_to_numpy(batch)
        augmented = np.column_stack([features(statistics), labels - prior])
        return np.array(
            [
                augmented[folds == fold, :-1].T @ augmented[folds == fold]
                for fold in (0, 1)
            ]
        )

    n_features = 2 * features.frequencies.shape[1]
    return sum_over_partitions(
        train_df, aggregate_batch, (2, n_features, n_features + 1)
    )


def _solve(equations: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + ridge * np.eye(len(equations)), equations[:, -1]
    )


def _bin_out_of_fold_scores(
    train_df: DataFrame,
    features: FourierFeatures,
    prior: float,
    fold_weights: np.ndarray,
) -> np.ndarray:
    """Return the row count, score sum and positive count for each bin of out-of-fold scores."""
    n_bins = len(_SCORE_EDGES) + 1

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        statistics, labels, folds = _batch_to_numpy(batch)
        scores = prior + (features(statistics) * fold_weights[1 - folds]).sum(axis=1)
        bins = np.searchsorted(_SCORE_EDGES, scores)
        return np.array(
            [np.bincount(bins, values, n_bins) for values in (None, scores, labels)]
        )

    return sum_over_partitions(train_df, aggregate_batch, (3, n_bins))
