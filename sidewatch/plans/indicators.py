"""Queries for the archive's seven indicators and the derived lists, records and charts."""

from pyspark.sql import DataFrame, SparkSession

from sidewatch.jobs import batch
from sidewatch.jobs.indicator_store import IndicatorStore
from sidewatch.jobs.publishing import Site
from sidewatch.operators import serving
from sidewatch.operators.indicators import (
    DRUG_RISK,
    FREQUENT_EVENTS,
    HOSPITAL_PAIRS,
    KEY_COLUMNS,
    MONTHS,
    REPORTED_DRUGS,
    SERIOUS_EVENTS,
    SEVERE_DRUGS,
    compute_indicators,
)
from sidewatch.sources import tables
from sidewatch.storage.scratch import materialize, create_scratch_folder
from sidewatch.storage.store import Delivery, Store


def top_reported_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per drug."""
    return REPORTED_DRUGS.compute(tables.reports(spark, data_dir))


def severe_reported_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count severe reports per drug, omitting drugs with none."""
    return SEVERE_DRUGS.compute(tables.reports(spark, data_dir))


def frequent_adverse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per adverse event."""
    return FREQUENT_EVENTS.compute(tables.reports(spark, data_dir))


def severe_adverse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean seriousness score per adverse event."""
    return SERIOUS_EVENTS.compute(tables.reports(spark, data_dir))


def temporal_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and severe reports per month."""
    return MONTHS.compute(tables.reports(spark, data_dir))


def drug_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each drug's risk score as report count times mean seriousness."""
    return DRUG_RISK.compute(tables.reports(spark, data_dir))


def hospitalization_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hospitalizations per drug-event pair, omitting pairs with none."""
    return HOSPITAL_PAIRS.compute(tables.reports(spark, data_dir))


def top_ten_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten drugs with the highest risk scores."""
    return serving.build_served_list(DRUG_RISK, drug_risk_scores(spark, data_dir))


def top_ten_reported_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most reported drugs."""
    return serving.build_served_list(
        REPORTED_DRUGS, top_reported_drugs(spark, data_dir)
    )


def top_ten_severe_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten drugs with the most severe reports."""
    return serving.build_served_list(
        SEVERE_DRUGS, severe_reported_drugs(spark, data_dir)
    )


def top_ten_frequent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most reported adverse events."""
    return serving.build_served_list(
        FREQUENT_EVENTS, frequent_adverse_events(spark, data_dir)
    )


def top_ten_severe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten adverse events by mean seriousness, with no minimum report count."""
    return serving.build_served_list(
        SERIOUS_EVENTS, severe_adverse_events(spark, data_dir)
    )


def top_hospitalization_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten drug-event pairs with the most hospitalizations."""
    return serving.build_served_list(
        HOSPITAL_PAIRS, hospitalization_signals(spark, data_dir)
    )


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly counts, numbered in chronological order."""
    return serving.build_served_list(MONTHS, temporal_analysis(spark, data_dir))


def batch_safety_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the safety report: the top drugs, events and pairs, and the first twelve months."""
    indicators = materialize(compute_indicators(tables.reports(spark, data_dir)))
    return batch.build_safety_report(indicators, Store.scratch(spark))


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive's indicators, publish them as JSON, and return the published records."""
    store = IndicatorStore.scratch(spark)
    store.export(tables.reports(spark, data_dir))
    site = Site(spark, create_scratch_folder(spark, "site"))
    site.publish(store.snapshot())
    return site.records().select("endpoint", "position", *KEY_COLUMNS, "record")


def dashboard_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's chart series from the stored live indicators for the full feed."""
    store = IndicatorStore.scratch(spark)
    store.merge(tables.feed(spark, data_dir), Delivery("feed"))
    return serving.build_chart_series(serving.build_served_lists(store.stacked()))
