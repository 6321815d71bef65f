"""Test the seven indicators and their serving outputs against manually computed values."""

import json
from dataclasses import replace

import pytest

from sidewatch.operators import serving
from sidewatch.operators.indicators import (
    DRUG_RISK,
    FREQUENT_EVENTS,
    HOSPITAL_PAIRS,
    INDICATORS,
    MONTHS,
    REPORTED_DRUGS,
    SERIOUS_EVENTS,
    SEVERE_DRUGS,
    compute_indicators,
)
from sidewatch.rules import BATCH, LIVE
from tests.builders import (
    FIRST_BATCH,
    SECOND_BATCH,
    create_df,
    collect_as_dict,
    report,
    collect_sorted_rows,
)

EXPECTED_COMMON = {
    REPORTED_DRUGS: {("alpha", 4), ("beta", 1), ("gamma", 1), (None, 1)},
    SEVERE_DRUGS: {("alpha", 2), ("beta", 0), ("gamma", 1)},
    FREQUENT_EVENTS: {("rash", 3), ("cough", 3), ("itch", 1)},
}
EXPECTED_BATCH = EXPECTED_COMMON | {
    SERIOUS_EVENTS: {("rash", 8.75), ("cough", 3.0), ("itch", None)},
    MONTHS: {("2025-01", 3, 2), ("2025-02", 3, 1), (None, 1, 1)},
    DRUG_RISK: {
        ("alpha", 4, 26 / 3, 4 * (26 / 3)),
        ("beta", 1, 5.5, 5.5),
        ("gamma", 1, None, None),
        (None, 1, 4.0, 4.0),
    },
    HOSPITAL_PAIRS: {("alpha", "rash", 2), ("beta", "rash", 0), ("beta", "cough", 1)},
}
EXPECTED_LIVE = EXPECTED_COMMON | {
    SERIOUS_EVENTS: {
        ("rash", 3, 35.0, 35 / 3),
        ("cough", 3, 6.0, 2.0),
        ("itch", 1, 0.0, 0.0),
    },
    MONTHS: {("2025-01", 3, 2), ("2025-02", 2, 1), (None, 2, 1)},
    DRUG_RISK: {
        ("alpha", 4, 26.0, 6.5, 26.0),
        ("beta", 1, 11.0, 11.0, 11.0),
        ("gamma", 1, 0.0, 0.0, 0.0),
        (None, 1, 4.0, 4.0, 4.0),
    },
    HOSPITAL_PAIRS: {("alpha", "rash", 3), ("beta", "rash", 0), ("beta", "cough", 1)},
}


@pytest.fixture
def reports(spark):
    return create_df(spark, FIRST_BATCH + SECOND_BATCH)


@pytest.mark.parametrize("indicator", INDICATORS, ids=lambda indicator: indicator.name)
def test_individual_and_stacked_indicators_match_expected_values(reports, indicator):
    for rules, expected in ((BATCH, EXPECTED_BATCH), (LIVE, EXPECTED_LIVE)):
        assert (
            set(collect_sorted_rows(indicator.compute(reports, rules)))
            == expected[indicator]
        )
        stacked_df = compute_indicators(reports, rules)
        assert (
            set(collect_sorted_rows(indicator.pick(stacked_df, rules)))
            == expected[indicator]
        )


def test_severe_labels_are_configurable(reports):
    rules = replace(BATCH, severe_labels=("Critical",))
    assert collect_sorted_rows(SEVERE_DRUGS.compute(reports, rules)) == [("alpha", 1)]


def test_risk_score_equals_floating_point_product_of_count_and_mean(spark):
    reports_df = create_df(
        spark, [report(seriousness_score=score) for score in (5, 4, 4, 4, 4, 4, 4)]
    )
    assert collect_sorted_rows(DRUG_RISK.compute(reports_df), "custom_risk_score") == [
        (29.000000000000004,)
    ]


def test_ranking_breaks_ties_by_code_point_with_null_keys_first_and_null_scores_last(
    spark,
):
    names = [None, "Z", "a", "é", "\uffee", "🌿"]
    rows = [report(drug_name=name) for name in reversed(names)]
    rows.append(report(drug_name="A", seriousness_score=None))
    ranked_df = serving.build_served_list(
        DRUG_RISK, DRUG_RISK.compute(create_df(spark, rows))
    )
    assert collect_as_dict(ranked_df, "position", "drug_name") == dict(
        enumerate([*names, "A"], 1)
    )


def test_json_records_contain_exactly_the_visible_columns(reports):
    records = serving.to_json_records(
        serving.build_served_lists(compute_indicators(reports)), BATCH
    ).collect()
    for indicator, endpoint in serving.ENDPOINTS.items():
        parsed_records = [
            json.loads(row.record) for row in records if row.endpoint == endpoint
        ]
        assert {tuple(record) for record in parsed_records} == {
            tuple(indicator.columns(BATCH))
        }
        assert {tuple(record.values()) for record in parsed_records} == EXPECTED_BATCH[
            indicator
        ]


def test_chart_labels(spark):
    reports_df = create_df(spark, [report(drug_name=None, outcome="Hospitalized")])
    series_df = serving.build_chart_series(
        serving.build_served_lists(compute_indicators(reports_df))
    )
    labels = set(collect_sorted_rows(series_df, "panel", "series", "label"))
    assert ("hospitalization_signals", "hospitalization_count", "null • rash") in labels
    assert ("top_reported_drugs", "total_reports", None) in labels
    assert ("temporal_analysis", "severe_reports", "2025-01") in labels
