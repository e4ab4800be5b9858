from __future__ import annotations

from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import edge_case_rows, random_paragraph, with_conflicting_columns
from tests.support.tables import read_rows
from tillroll.llm.quality_classifier import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
)
from tillroll.llm.queries import quality_scores
from tillroll.llm.text_statistics import STATISTICS, compute_text_statistics

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).standard_normal((30, 3))
    vectors = FourierFeatures.drawn(np.zeros(3), np.full(3, 2.0), 20_000, seed=1)(
        points
    )
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert vectors @ vectors.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.03
    )


def test_isotonic_regression_pools_violators_by_weight():
    knots, fitted = fit_isotonic_curve(
        *np.array([[1, 1, 0, 3, 2], [0.1, 0.2, 0, 1.2, 1.8], [0, 1, 0, 1, 2]])
    )
    assert (knots, fitted) == (
        pytest.approx([0.1, 0.2, 0.4, 0.9]),
        pytest.approx([0, 0.5, 0.5, 1]),
    )


def test_text_statistics_match_hand_computed_values():
    empty_row, null_row, text_row = compute_text_statistics(
        pa.array(["", None, "The the\nA1 | b!"])
    )
    assert not empty_row.any() and not null_row.any()
    stats = dict(zip(STATISTICS, text_row))
    assert (stats["upper_share"], stats["symbol_share"], stats["digit_share"]) == (
        2 / 15,
        1 / 15,
        1 / 15,
    )
    assert (
        stats["stop_word_share"],
        stats["echo_share"],
        stats["distinct_word_share"],
    ) == (0.4, 0.2, 0.8)


def test_distributed_fit_solves_ridge_regression_with_edge_case_rows(
    docs, frame, large_plans
):
    rng = Random(9)
    texts = [
        random_paragraph(rng, 50).replace(" ", " | " if i % 3 == 0 else " ")
        for i in range(90)
    ]
    targets = np.arange(90) % 3 > 0
    labels = [
        *enumerate(targets.astype(int).tolist()),
        (0, 0),
        (1, None),
        (None, 1),
        (9002, 7),
        (12345, 1),
    ]
    docs_df = with_conflicting_columns(
        docs([*enumerate(texts), (5, texts[5]), *edge_case_rows()]),
        "quality",
        "label",
        "score",
    )
    model = fit_quality_model(
        docs_df.repartition(4), frame(labels, LABELS_SCHEMA), n_features=64, ridge=0.1
    )

    vectors = model.features(compute_text_statistics(pa.array(texts)))
    assert vectors.T @ (
        targets - targets.mean() - vectors @ model.weights
    ) == pytest.approx(0.1 * model.weights, abs=1e-8)
    scored_rows = docs_df.select("text", model.score()).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == docs_df.count() and all(
        0 <= score == scores[text] <= 1 for text, score in scored_rows
    )
    assert scores[None] == scores[""]
    assert [scores[text] >= 0.5 for text in texts] == targets.tolist()


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1)], 1), ([(1, 0), (2, 0)], 0)]
)
def test_too_few_labels_yield_constant_score(docs, frame, labels, score):
    docs_df = docs([(1, "one text"), (2, None)])
    model = fit_quality_model(docs_df, frame(labels, LABELS_SCHEMA))
    assert [row[0] for row in docs_df.select(model.score()).collect()] == [score, score]


def test_empty_input_returns_no_rows(docs, frame):
    assert (
        docs([])
        .select(fit_quality_model(docs([]), frame([(1, 1)], LABELS_SCHEMA)).score())
        .collect()
        == []
    )


def test_quality_scores_are_accurate_and_calibrated_on_holdout_set(spark, shared_data):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_rows(shared_data / "sf0.1", "labels")
    }
    result = quality_scores(spark, str(shared_data / "sf0.1")).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in result
    )
    assert all(row.predicted == (row.score >= 0.3) for row in result)
    holdout_rows = [row for row in result if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in holdout_rows]) > 0.98
    assert (
        np.mean([(row.score - labels[row.doc_id]) ** 2 for row in holdout_rows]) < 0.01
    )
