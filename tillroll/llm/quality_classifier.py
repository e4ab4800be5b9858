"""Score text quality with kernel ridge regression on text statistics, calibrated by isotonic regression.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which reduces training to fixed-size
normal equations. These are summed per partition, so every labelled row is used without collecting rows to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, avg, col, stddev_pop

from tillroll.llm.text_statistics import STATISTICS, compute_text_statistics
from tillroll.runtime.scratch import materialize
from tillroll.runtime.shipping import ship_library

# Calibration is fitted to a histogram of ridge scores with this many equal-width bins within the score bounds.
CALIBRATION_BINS = 2048
_SCORE_BOUNDS = (-0.5, 1.5)

# Floor on the standard deviation, so that scaling does not amplify statistics that are nearly constant in training.
_MIN_SPREAD = 0.05
_BATCH_ROWS = 2048


@dataclass(frozen=True)
class FourierFeatures:
    """Maps text statistics to feature vectors whose dot products approximate a Gaussian kernel."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def drawn(
        cls, centre: np.ndarray, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        samples = np.random.default_rng(seed).standard_normal(
            (len(centre), n_features // 2)
        )
        return cls(centre, samples / bandwidths[:, None])

    def __len__(self) -> int:
        return 2 * self.frequencies.shape[1]

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.frequencies
        return np.hstack((np.cos(angles), np.sin(angles))) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """A ridge model with the class prior as its intercept, and an isotonic curve that maps scores to probabilities."""

    features: FourierFeatures
    prior: float
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability, from 0 to 1, that a text is high quality. Null text is treated as empty."""
        ship_library(SparkSession.active())

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            batches = np.array_split(
                compute_text_statistics(texts), len(texts) // _BATCH_ROWS + 1
            )
            raw_scores = self.prior + np.concatenate(
                [self.features(batch) @ self.weights for batch in batches]
            )
            # Floating-point error in the matrix product varies by batch. Round so identical texts get identical scores.
            return pa.array(
                np.interp(raw_scores, self.knots, self.probabilities).round(9)
            )

        return quality_score(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 512,
    bandwidth: float = 4.0,
    ridge: float = 0.01,
    seed: int = 0,
) -> QualityModel:
    """Train on all documents that `labels` (`doc_id`, `quality`) marks as high (1) or low (0) quality.

    `bandwidth` is the kernel width in standard deviations of each statistic. Calibration uses leave-one-out scores,
    which have a closed form for ridge regression, so it needs no holdout set.

    Null text is treated as empty, and text is never truncated. Rows with a null ID and labels other than 0 and 1 are
    ignored. Multiple labels for a document are averaged, and duplicate document rows count once. With a single class,
    every score equals that class; with no labelled documents, every score is 0.5. Other columns are ignored.
    """
    ship_library(docs.sparkSession)
    examples = materialize(_build_training_examples(docs, labels))
    prior, means, stddevs = examples.agg(
        avg("label"), array(*map(avg, STATISTICS)), array(*map(stddev_pop, STATISTICS))
    ).first()
    if prior is None:
        constant_features = FourierFeatures(
            np.zeros(len(STATISTICS)), np.zeros((len(STATISTICS), 1))
        )
        return QualityModel(
            constant_features,
            0.5,
            np.zeros(len(constant_features)),
            np.array([0.5]),
            np.array([0.5]),
        )

    features = FourierFeatures.drawn(
        np.array(means), bandwidth * np.maximum(stddevs, _MIN_SPREAD), n_features, seed
    )

    def build_normal_equations(vectors: np.ndarray, label: np.ndarray) -> np.ndarray:
        return vectors.T @ np.column_stack((vectors, label - prior))

    equations = _tree_sum(examples, features, build_normal_equations)
    eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
    inverse = (eigenvectors / (eigenvalues.clip(0) + ridge)) @ eigenvectors.T
    weights = inverse @ equations[:, -1]

    def bin_loo_scores(vectors: np.ndarray, label: np.ndarray) -> np.ndarray:
        leverage = np.einsum("ij,ij->i", vectors @ inverse, vectors)
        loo_scores = np.clip(
            (prior + vectors @ weights - leverage * label) / (1 - leverage),
            *_SCORE_BOUNDS,
        )
        hist_weights = np.ones(len(label)), loo_scores, label
        return np.array(
            [
                np.histogram(loo_scores, CALIBRATION_BINS, _SCORE_BOUNDS, weights=w)[0]
                for w in hist_weights
            ]
        )

    return QualityModel(
        features,
        prior,
        weights,
        *fit_isotonic_curve(*_tree_sum(examples, features, bin_loo_scores)),
    )


def fit_isotonic_curve(
    counts: np.ndarray, score_sums: np.ndarray, label_sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool-adjacent-violators on bins sorted by score. Return each non-empty bin's mean score and fitted value."""
    non_empty = counts > 0
    pools: list[tuple[float, float, int]] = []
    for weight, total in zip(counts[non_empty], label_sums[non_empty]):
        n_bins = 1
        while pools and pools[-1][1] * weight >= total * pools[-1][0]:
            weight, total, n_bins = (
                curr + prev for curr, prev in zip((weight, total, n_bins), pools.pop())
            )
        pools.append((weight, total, n_bins))
    fitted = [total / weight for weight, total, n_bins in pools for _ in range(n_bins)]
    return score_sums[non_empty] / counts[non_empty], np.array(fitted)


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the text statistics and `label` of each labelled document.

    Statistics are computed before the join to avoid shuffling the text.
    """

    def compute_batch_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [batch["doc_id"], *compute_text_statistics(batch["text"]).T],
                ["doc_id", *STATISTICS],
            )

    valid_docs = docs.select(
        col("doc_id").cast("bigint"), col("text").cast("string")
    ).dropna(subset="doc_id")
    doc_stats = valid_docs.mapInArrow(
        compute_batch_statistics,
        ", ".join(["doc_id bigint", *(f"{name} double" for name in STATISTICS)]),
    )
    mean_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    return (
        doc_stats.distinct()
        .join(mean_labels, "doc_id")
        .select(*STATISTICS, "label")
        .hint("rebalance")
    )


def _tree_sum(
    examples: DataFrame,
    features: FourierFeatures,
    matrix_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum `matrix_fn(feature vectors, labels)` within each partition, then combine the results with `treeReduce`."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for rows in np.array_split(
                np.column_stack(batch.columns), len(batch) // _BATCH_ROWS + 1
            ):
                total = total + matrix_fn(features(rows[:, :-1]), rows[:, -1])
        if np.ndim(total):
            yield pa.record_batch({"n_rows": [len(total)], "cells": [total.tobytes()]})

    partial_sums = examples.mapInArrow(sum_partition, "n_rows bigint, cells binary").rdd
    return partial_sums.map(
        lambda row: np.frombuffer(row.cells).reshape(row.n_rows, -1)
    ).treeReduce(np.add, depth=3)
