"""Profiles, breakdowns, trends and reporting delays."""

from pyspark.sql import DataFrame, SparkSession

from sidewatch.analyses import breakdowns, timeliness, trends
from sidewatch.sources import tables


def drug_safety_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drug's indicators, most reported event and reporting period."""
    return breakdowns.build_drug_profiles(tables.reports(spark, data_dir))


def top_events_per_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drug's five most reported events and their share of its reports."""
    return breakdowns.top_events_per_drug(tables.reports(spark, data_dir))


def risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up report counts, severe counts and risk by drug, class and manufacturer, with a grand total."""
    return breakdowns.compute_risk_rollup(tables.reports(spark, data_dir))


def population_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the indicators over a cube of age group, country and source type."""
    return breakdowns.compute_demographic_breakdown(tables.reports(spark, data_dir))


def monthly_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten drugs by risk score, with their rank in the previous month."""
    return trends.rank_drugs_by_monthly_risk(tables.reports(spark, data_dir))


def drug_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly report counts per drug, with month-over-month and year-over-year comparisons."""
    return trends.compute_monthly_trend(tables.reports(spark, data_dir))


def rolling_drug_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each drug's risk score over a trailing 90-day window."""
    return trends.compute_rolling_risk(tables.reports(spark, data_dir))


def reporting_delay_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting delay statistics by country and source type."""
    return timeliness.compute_delay_by_source(tables.feed(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of reporting delay for each drug."""
    return timeliness.estimate_delay_quantiles(tables.feed(spark, data_dir))


def late_report_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reporting triangle: cumulative totals for each report month by arrival month."""
    return timeliness.build_reporting_triangle(tables.feed(spark, data_dir))
