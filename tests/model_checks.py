"""Acceptance checks for each fitted model on a data directory, computed without Spark."""

import math

import numpy as np
import pandas as pd

from sidewatch.plans.fragments_sql import (
    ARCHIVE,
    HAS_REQUIRED_FIELDS,
    HOSPITAL_ANY_CASE,
)
from tests.compare import run_sql


def _sql(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas()


def _join_with_expected(
    result: pd.DataFrame, expected: pd.DataFrame, keys: list[str]
) -> pd.DataFrame:
    joined = result.merge(expected, on=keys, validate="one_to_one")
    assert len(joined) == len(result) == len(expected)
    return joined


def assert_triage_beats_severity_baseline(result: pd.DataFrame, data_dir: str) -> None:
    baseline_sql = f"""
        SELECT line_id, {HOSPITAL_ANY_CASE} AS label, coalesce(share, 0.5) AS baseline
        FROM report_feed f LEFT JOIN (
            SELECT severity, (count(*) FILTER ({HOSPITAL_ANY_CASE}) + 1) / (count(outcome) + 2) AS share
            FROM reports GROUP BY ALL) r ON f.severity IS NOT DISTINCT FROM r.severity"""
    lines = _join_with_expected(result, _sql(baseline_sql, data_dir), ["line_id"])
    assert lines.hospitalized.equals(lines.label)
    assert lines.probability.between(0, 1, inclusive="neither").all()
    lines = lines.dropna(subset="label")
    label = lines.label.astype(bool)

    def log_loss(probability):
        return -np.log(probability.where(label, 1 - probability)).mean()

    assert log_loss(lines.probability) < log_loss(lines.baseline)
    # ROC AUC increases with the mean rank of the positive examples.
    assert lines.probability.rank()[label].mean() > lines.baseline.rank()[label].mean()


def assert_imputation_beats_severity_baseline(
    result: pd.DataFrame, data_dir: str
) -> None:
    baseline_sql = """
        WITH valid AS (SELECT * FROM reports WHERE seriousness_score BETWEEN 1 AND 10)
        SELECT line_id, seriousness_score AS own,
            coalesce(mean, (SELECT avg(seriousness_score) FROM valid)) AS baseline
        FROM report_feed f LEFT JOIN (SELECT severity, avg(seriousness_score) AS mean FROM valid
            GROUP BY ALL) r ON f.severity IS NOT DISTINCT FROM r.severity"""
    lines = _join_with_expected(result, _sql(baseline_sql, data_dir), ["line_id"])
    is_valid = lines.own.between(1, 10)
    assert lines.seriousness_score.equals(lines.own) and lines.imputed.equals(~is_valid)
    assert lines.predicted_score.between(1, 10).all()
    assert (
        lines.filled_score == lines.own.where(is_valid, lines.predicted_score)
    ).all()
    mse = (
        lines[["predicted_score", "baseline"]]
        .sub(lines.own, axis=0)[is_valid]
        .pow(2)
        .mean()
    )
    assert mse.predicted_score < mse.baseline


def assert_clusters_converged(result: pd.DataFrame, data_dir: str) -> None:
    counts_sql = f"""
        SELECT drug_name, adverse_event, count(*) AS n
        FROM reports SEMI JOIN drug_catalog USING (drug_name) WHERE {HAS_REQUIRED_FIELDS} GROUP BY ALL"""
    counts = (
        _sql(counts_sql, data_dir)
        .pivot(index="drug_name", columns="adverse_event")
        .fillna(0)
    )
    counts = counts[counts.sum(axis=1) >= 10]
    assert sorted(result.drug_name) == sorted(counts.index)
    result = result.set_index("drug_name").loc[counts.index]
    assert (
        result.total_reports == counts.sum(axis=1)
    ).all() and result.cluster_id.between(0, 19).all()

    profiles = counts.div(np.linalg.norm(counts, axis=1), axis=0)
    centroids = profiles.groupby(result.cluster_id).mean()
    assigned_dist = np.linalg.norm(
        profiles - centroids.loc[result.cluster_id].to_numpy(), axis=1
    )
    nearest_dist = np.min(
        [np.linalg.norm(profiles - centroid, axis=1) for centroid in centroids.values],
        axis=0,
    )
    assert np.allclose(result.distance, assigned_dist, rtol=1e-9, atol=1e-9)
    assert np.mean(assigned_dist <= nearest_dist + 1e-12) >= 0.95
    assert np.sum(assigned_dist**2) <= 0.93 * np.sum(
        (profiles - profiles.mean()).to_numpy() ** 2
    )


def assert_forecast_comparable_to_baseline(result: pd.DataFrame, data_dir: str) -> None:
    baseline_sql = f"""
        SELECT drug_name, target AS report_month,
            count(report_id) FILTER (report_month = target) AS actual,
            count(report_id) FILTER (report_month BETWEEN '2023-10' AND '2024-09') / 12 AS baseline
        FROM (SELECT drug_name, unnest(['2024-10', '2024-11', '2024-12']) AS target FROM drug_catalog)
        LEFT JOIN {ARCHIVE} USING (drug_name) GROUP BY drug_name, target"""
    rows = _join_with_expected(
        result, _sql(baseline_sql, data_dir), ["drug_name", "report_month"]
    )
    assert (rows.actual_reports == rows.actual).all()
    assert np.allclose(rows.baseline_reports, rows.baseline)
    assert (
        np.isfinite(rows.forecast_reports).all() and (rows.forecast_reports >= 0).all()
    )
    rmse_ratio = math.dist(rows.forecast_reports, rows.actual) / math.dist(
        rows.baseline, rows.actual
    )
    # In a small archive, nearly all of the error is irreducible sampling noise.
    assert rmse_ratio < (1 if rows.actual.sum() >= 10_000 else 1.15)


def assert_prior_is_local_optimum(result: pd.DataFrame, data_dir: str) -> None:
    counts_sql = f"""
        SELECT drug_name, adverse_event, count(*) AS n,
            sum(n) OVER (PARTITION BY drug_name) * sum(n) OVER (PARTITION BY adverse_event)
                / sum(n) OVER () AS e
        FROM reports WHERE {HAS_REQUIRED_FIELDS} GROUP BY drug_name, adverse_event"""
    pairs = _join_with_expected(
        result, _sql(counts_sql, data_dir), ["drug_name", "adverse_event"]
    )
    n = pairs.n.to_numpy()
    e = pairs.e.to_numpy()
    log_gamma = np.vectorize(math.lgamma)
    assert (pairs.pair_reports == n).all() and np.allclose(
        pairs.expected_reports, e, rtol=1e-12
    )
    (prior,) = (
        pairs[["shape1", "rate1", "shape2", "rate2", "weight1"]]
        .drop_duplicates()
        .to_numpy()
    )

    def component_log_probs(count, shape1, rate1, shape2, rate2, weight1):
        return [
            log_gamma(shape + count)
            - log_gamma(shape)
            - log_gamma(count + 1)
            + shape * np.log(rate / (rate + e))
            + count * np.log(e / (rate + e))
            + (math.log(weight) if weight else -math.inf)
            for shape, rate, weight in (
                (shape1, rate1, weight1),
                (shape2, rate2, 1 - weight1),
            )
        ]

    def log_likelihood(params):
        prob_nonzero = -np.expm1(np.logaddexp(*component_log_probs(0, *params)))
        return np.mean(
            np.logaddexp(*component_log_probs(n, *params)) - np.log(prob_nonzero)
        )

    lower_bounds = [0.001] * 4 + [0]
    upper_bounds = [1000] * 4 + [1]
    fitted_loglik = log_likelihood(prior)
    assert (np.clip(prior, lower_bounds, upper_bounds) == prior).all()
    assert fitted_loglik > log_likelihood([0.2, 0.1, 2, 4, 1 / 3])
    for delta in (*np.eye(5) * 0.01, *np.eye(5) * -0.01):
        assert (
            log_likelihood(np.clip(prior * (1 + delta), lower_bounds, upper_bounds))
            < fitted_loglik + 0.0001
        )

    def mean_log_ratio(shape, rate):
        step = 1e-4 * (shape + n)
        digamma = (log_gamma(shape + n + step) - log_gamma(shape + n - step)) / (
            2 * step
        )
        return digamma - np.log(rate + e)

    log_prob1, log_prob2 = component_log_probs(n, *prior)
    posterior_weight = np.exp(log_prob1 - np.logaddexp(log_prob1, log_prob2))
    ebgm = np.exp(
        posterior_weight * mean_log_ratio(*prior[:2])
        + (1 - posterior_weight) * mean_log_ratio(*prior[2:4])
    )
    assert np.allclose(pairs.ebgm, ebgm, rtol=1e-7)
