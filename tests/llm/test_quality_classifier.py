"""Tests for the quality classifier's components (against reference formulas) and its held-out accuracy."""

import numpy as np
import pytest

from sidewatch.llm import queries
from sidewatch.llm.quality_classifier import (
    FourierMap,
    extract_text_features,
    fit,
    fit_isotonic_regression,
    score_quality,
)
from tests.builders import create_df, collect_as_dict, read_table, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    sort_rows,
    junk,
    make_rows_with_edge_cases,
    prose,
    with_clashes,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = FourierMap.draw(bandwidths, 20_000, seed=1)(points)
    kernel = np.exp(-np.square((points[:, None] - points) / bandwidths).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_regression_matches_max_min_formula():
    values, weights = np.random.default_rng(2).uniform(0.1, 1, (2, 25))

    def min_weighted_mean(start, i):
        return min(
            np.average(values[start:stop], weights=weights[start:stop])
            for stop in range(i + 1, 26)
        )

    expected = [
        max(min_weighted_mean(start, i) for start in range(i + 1)) for i in range(25)
    ]
    assert fit_isotonic_regression(values, weights) == pytest.approx(expected)


def test_distributed_fit_matches_closed_form_ridge_solution(spark):
    rows = [(i, prose(i, 20 + i) if i % 3 else junk(i)) for i in range(90)]
    train_df = extract_text_features(documents(spark, rows)).selectExpr(
        "statistics", "double(doc_id % 3 > 0) AS label"
    )
    model = fit(train_df, n_features=32, ridge=0.5)
    statistics, labels = map(np.array, zip(*collect_sorted_rows(train_df)))
    features = model.features(statistics)
    centred_labels = labels - labels.mean()
    expected = np.linalg.solve(
        features.T @ features + 0.5 * np.eye(32), features.T @ centred_labels
    )
    assert model.weights == pytest.approx(expected, abs=1e-8)


def test_handles_edge_case_rows_and_labels(spark):
    rows = make_rows_with_edge_cases(
        [*map(prose, range(40)), *map(junk, range(20)), prose(0)]
    )
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(60)]
    labels += [(0, 1), (1, None), (None, 0), (999, 0)]
    scores = collect_sorted_rows(
        score_quality(
            documents(spark, rows), with_clashes(create_df(spark, labels, LABEL_SCHEMA))
        )
    )
    assert sort_rows(doc_id for doc_id, _ in scores) == sort_rows(
        doc_id for doc_id, _ in rows
    )
    assert all(0 <= score <= 1 for _, score in scores)
    score_by_id = dict(scores)
    assert score_by_id[60] == pytest.approx(score_by_id[0]) and score_by_id[
        -1
    ] == pytest.approx(score_by_id[-2])
    assert score_by_id[None] > 0.9 > 0.1 > score_by_id[41]


@pytest.mark.parametrize("rows", [[], [(1, "unlabelled")]])
def test_empty_inputs(spark, rows):
    scores_df = score_quality(
        documents(spark, rows), create_df(spark, [], LABEL_SCHEMA)
    )
    assert collect_sorted_rows(scores_df) == [(1, 0.5)] * len(rows)


def test_held_out_predictions_are_accurate_and_calibrated(spark, larger_dir):
    held_out = collect_as_dict(
        queries.quality_scores(spark, larger_dir).filter("held_out"),
        "doc_id",
        "score",
        "predicted",
    )
    labels = [
        row for row in read_table(larger_dir, "labels") if row["doc_id"] in held_out
    ]
    y_true, scores, y_pred = np.array(
        [(row["quality"], *held_out[row["doc_id"]]) for row in labels]
    ).T
    assert np.mean(y_pred == y_true) > max(0.92, y_true.mean())
    assert np.mean((scores - y_true) ** 2) < y_true.var() / 2
