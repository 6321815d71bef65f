"""Test fitted models for accuracy on held-out rows and absence of target leakage."""

import math
import random
import statistics
from datetime import date

import pytest

from sidewatch.models import imputation, triage
from sidewatch.models.empirical_bayes import fit_prior, compute_ebgm
from sidewatch.models.forecast import forecast_reports
from sidewatch.schema import CATALOG_SCHEMA, FEED_SCHEMA, REPORT_COLUMNS
from sidewatch.sources import tables
from tests.builders import create_df, collect_as_dict, line, report, collect_sorted_rows
from tests.model_checks import assert_prior_is_local_optimum


def test_fit_prior_raises_when_not_converged(spark):
    pairs_df = create_df(
        spark,
        [(1, 0.5), (9, 2.0), (3, 3.5)],
        "pair_reports long, expected_reports double",
    )
    with pytest.raises(ArithmeticError, match="converged"):
        fit_prior(pairs_df, max_steps=1)


def test_prior_fits_small_sample_with_large_counts(spark, awkward_dir):
    assert_prior_is_local_optimum(
        compute_ebgm(tables.reports(spark, awkward_dir)).toPandas(), awkward_dir
    )


def test_triage_ignores_outcome_and_keeps_probability_below_one(spark, store):
    triage.train(create_df(spark, [report(outcome="Hospitalized")] * 50), store)
    feed_rows = [line(1, outcome="HOSPITAL"), line(2, outcome="Well")]
    feed_rows.append(line(3, **dict.fromkeys(REPORT_COLUMNS)))
    scores = collect_as_dict(
        triage.score(create_df(spark, feed_rows, FEED_SCHEMA), store),
        "line_id",
        "probability",
    )
    assert scores[1] == scores[2]
    assert all(0.5 < probability < 1 for probability in scores.values())


def test_imputation_prediction_ignores_observed_score(spark, store):
    training_rows = [
        report(severity="High", seriousness_score=9),
        report(),
        report(seriousness_score=99),
    ] * 50
    imputation.train(create_df(spark, training_rows), store)
    feed_rows = [
        line(n, severity="High", seriousness_score=score)
        for n, score in enumerate([1, 11, None])
    ]
    imputed_df = imputation.impute_scores(
        create_df(spark, feed_rows, FEED_SCHEMA), store
    )
    assert len(set(collect_sorted_rows(imputed_df, "predicted_score"))) == 1
    assert collect_as_dict(imputed_df, "line_id", "filled_score") == pytest.approx(
        {0: 1, 1: 9, 2: 9}, abs=0.01
    )


def test_scoring_requires_trained_model(spark, store):
    with pytest.raises(LookupError):
        triage.score(create_df(spark, [], FEED_SCHEMA), store)


def test_forecast_follows_trend_and_seasonality_but_not_spikes_or_future_data(spark):
    def monthly_volume(month):
        return round((100 + 3 * month) * (1 + 0.3 * math.cos(month * math.pi / 6)))

    def make_reports(drug, month, count):
        return [
            report(drug_name=drug, report_date=f"{2021 + month // 12}-{month % 12 + 1}")
        ] * count

    history = [
        row
        for month in range(36)
        for row in make_reports("steady", month, monthly_volume(month))
    ]
    history += [row for month in range(30, 36) for row in make_reports("new", month, 4)]
    history += make_reports("new", 33, 56)
    catalog_rows = [(name, "blocker", "Acme") for name in ("steady", "new", "unused")]
    catalog_df = create_df(spark, catalog_rows, CATALOG_SCHEMA)

    def forecast(rows):
        forecast_df = forecast_reports(
            create_df(spark, rows), catalog_df, date(2024, 1, 1), horizon=1
        )
        return collect_as_dict(forecast_df, "drug_name", "forecast_reports")

    predictions = forecast(history)
    assert predictions["steady"] == pytest.approx(monthly_volume(36), rel=0.07)
    assert 3 < predictions["new"] < 8 and predictions["unused"] == 0
    assert forecast(history + make_reports("unused", 36, 500)) == pytest.approx(
        predictions
    )


def test_forecast_uses_full_history_and_is_robust_to_outlier_dates(spark):
    def forecast(rows):
        catalog_df = create_df(spark, [("alpha", "blocker", "Acme")], CATALOG_SCHEMA)
        forecast_df = forecast_reports(
            create_df(spark, rows), catalog_df, date(2025, 1, 1)
        )
        return [
            value for (value,) in collect_sorted_rows(forecast_df, "forecast_reports")
        ]

    def make_history(first_year, last_year, reports_per_month):
        months = (
            f"{year}-{month}"
            for year in range(first_year, last_year + 1)
            for month in range(1, 13)
        )
        return [report(report_date=month) for month in months] * reports_per_month

    outlier_rows = [
        report(report_date=month) for month in ("2022-12", "1900-01", "0001-01")
    ]
    assert forecast(make_history(2024, 2024, 100) + outlier_rows) == pytest.approx(
        [100] * 3, rel=0.02
    )
    assert (
        min(forecast(make_history(2020, 2024, 100) + make_history(2017, 2019, 50)))
        > 102
    )
