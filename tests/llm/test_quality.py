"""Test quality classifier components against direct computation, and the model on held-out labels."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from filmstar.llm import queries
from filmstar.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
    score_quality,
)
from filmstar.llm.text_statistics import TextStatistics
from tests.llm.conftest import EDGE_CASE_DOCUMENTS, read_dataset_rows
from tests.support import get_data_dir, create_df, collect_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_text_statistics_match_hand_computed_values():
    statistics = TextStatistics.of("Go Go now.\n\n#1 |\nGo Go now.")
    assert statistics == pytest.approx(
        [
            np.log(9),
            np.log1p(19 / 8),
            np.log1p(8 / 3),
            14 / 19,
            4 / 19,
            1 / 19,
            2 / 19,
            2 / 19,
        ]
        + [6 / 8, 4 / 8, 3 / 8, 2 / 8, 1 / 3, 2 / 3]
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).standard_normal((30, 5))
    feature_map = FourierFeatures(np.ones(5), size=20_000)
    features = feature_map.of(pa.array(points.tolist()))[:, :-1]
    scaled_diffs = (points[:, None] - points) / feature_map.bandwidths
    assert (
        np.abs(
            features @ features.T - np.exp(-np.square(scaled_diffs).sum(axis=2) / 2)
        ).max()
        < 0.04
    )


def test_isotonic_regression_pools_adjacent_violators():
    counts = np.array([2, 2, 4, 1])
    curve = fit_isotonic_curve(np.arange(4) * counts, np.array([0, 2, 1, 1]), counts)
    assert curve == pytest.approx(np.array([[0, 10 / 6, 3], [0, 0.5, 1]]))


def test_distributed_fit_matches_closed_form_ridge_solution(cluster):
    points = np.random.default_rng(0).standard_normal(
        (300, len(TextStatistics._fields))
    )
    labels = (np.abs(points[:, 0]) < 0.7).astype(int)
    rows = [*enumerate(points.tolist())]
    labels_df = create_df(cluster, [*enumerate(labels)], LABELS_SCHEMA)
    statistics_df = create_df(cluster, rows, "doc_id bigint, statistics array<double>")
    model = fit_quality_model(statistics_df, labels_df, n_features=20, ridge=0.5)
    design = model.features.of(pa.array(points.tolist()))
    expected = np.linalg.solve(
        design.T @ design + np.diag([0.5] * 20 + [0]), design.T @ labels
    )
    assert model.weights == pytest.approx(expected, abs=1e-5)


def test_held_out_scores_are_accurate_and_calibrated(spark):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_dataset_rows("labels", "sf0.1")
    }
    rows = collect_rows(queries.document_quality(spark, get_data_dir("sf0.1")))
    assert len(rows) == len(read_dataset_rows("documents", "sf0.1"))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (crc32(b"%d" % doc_id) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
    held_out_rows = [
        (true_labels[row[0]], *row[2:])
        for row in rows
        if row[1] and row[0] in true_labels
    ]
    labels, scores, predicted = np.array(held_out_rows).T
    assert np.mean(labels == predicted) >= 0.95
    assert abs(scores.mean() - labels.mean()) < 0.02


def test_handles_edge_case_documents_and_labels(cluster, odd_documents):
    labels = [
        (1, 1),
        (1, 1),
        (2, 1),
        (2, 0),
        (3, 0),
        (6, 0),
        (7, None),
        (99, 1),
        (None, 0),
    ]
    rows = collect_rows(
        score_quality(
            odd_documents, create_df(cluster, labels, LABELS_SCHEMA), n_features=32
        )
    )
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for _, score in rows
    )
    assert dict(rows)[3] == dict(rows)[4] == dict(rows)[5]


def test_returns_neutral_score_without_labels(spark, no_documents):
    empty_labels_df = create_df(spark, [], LABELS_SCHEMA)
    single_row_df = create_df(spark, [(1, "A text.")], "doc_id bigint, text string")
    assert collect_rows(score_quality(single_row_df, empty_labels_df)) == [(1, 0.5)]
    assert collect_rows(score_quality(no_documents, empty_labels_df)) == []
