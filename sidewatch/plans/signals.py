"""Signal detection and drug comparison queries."""

from pyspark.sql import DataFrame, SparkSession

from sidewatch.analyses import (
    heavy_hitters,
    patterns,
    signal_checks,
    signals,
    similarity,
)
from sidewatch.sources import tables


def disproportionality_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting ratios and a signal flag for each drug-event pair."""
    return signals.compute_disproportionality(tables.reports(spark, data_dir))


def stratified_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's reporting odds ratio, crude and adjusted for age group and country."""
    return signals.compute_stratified_odds_ratios(tables.reports(spark, data_dir))


def within_class_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each catalog drug's drug-event pairs against other drugs in the same class."""
    reports = tables.reports(spark, data_dir)
    catalog = tables.read_catalog(spark, data_dir)
    return signal_checks.detect_within_class_signals(reports, catalog)


def masked_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect signals masked by the event's most reported drug."""
    return signal_checks.detect_masked_signals(tables.reports(spark, data_dir))


def signal_replication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which archive signals replicate in the feed and which feed signals are new."""
    archive = tables.reports(spark, data_dir)
    feed = tables.feed(spark, data_dir)
    return signal_checks.check_signal_replication(archive, feed)


def hospitalization_rate_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect pairs whose hospitalization rate is significantly above the overall rate."""
    return signals.detect_hospitalization_rate_signals(tables.reports(spark, data_dir))


def signal_first_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first month in which each pair met the signal criteria."""
    return signals.find_first_signal_month(tables.reports(spark, data_dir))


def reporting_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect months in which a pair's report count far exceeds its trailing 12-month baseline."""
    return signals.detect_reporting_spikes(tables.reports(spark, data_dir))


def signal_case_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reports underlying the top fifteen hospitalization signals."""
    return signals.build_case_listing(tables.reports(spark, data_dir))


def hospitalization_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent drug, event, age, country and source itemsets linked to hospitalization."""
    return patterns.hospitalization_patterns(tables.reports(spark, data_dir))


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs that account for at least 0.1% of all archive and feed reports."""
    return heavy_hitters.find_frequent_pairs(tables.all_reports(spark, data_dir))


def similar_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each catalog drug's five most similar drugs by adverse event profile."""
    reports = tables.reports(spark, data_dir)
    catalog = tables.read_catalog(spark, data_dir)
    return similarity.similar_drugs(reports, catalog)
