"""Data quality checks, including drug and event name consistency."""

from pyspark.sql import DataFrame, SparkSession

from sidewatch.analyses import inbox_audit, quality, vocabulary
from sidewatch.jobs import quarantine
from sidewatch.sources import tables
from sidewatch.storage.store import Delivery, Store


def audit_inbox_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check inbox files for invalid headers, malformed lines and duplicate deliveries."""
    return inbox_audit.audit_files(tables.inbox_files(spark, data_dir))


def quarantine_bad_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed and return the quarantined rows with their rejection reasons."""
    store = Store.scratch(spark)
    quarantine.validate_delivery(store, tables.feed(spark, data_dir), Delivery("feed"))
    quarantined = store.read(quarantine.QUARANTINED_REPORTS)
    return quarantined.select("line_id", "file_name", "report_id", "reasons")


def report_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and quality of each report column in the archive and the feed."""
    table_names = ("reports", "report_feed")
    return quality.profile_columns(
        {name: tables.load(spark, data_dir, name) for name in table_names}
    )


def reconcile_batch_and_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archive indicator values that differ between the batch and live rules."""
    return quality.find_rule_mismatches(tables.reports(spark, data_dir))


def severity_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize seriousness scores and outcomes per severity label."""
    return quality.audit_severity_labels(tables.reports(spark, data_dir))


def match_drug_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match reported drug names to the catalog with a maximum edit distance of two."""
    reports = tables.reports(spark, data_dir)
    catalog = tables.read_catalog(spark, data_dir)
    return vocabulary.match_drug_names(reports, catalog)


def risk_by_catalog_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each catalog drug's risk score, including reports that misspell its name."""
    reports = tables.reports(spark, data_dir)
    catalog = tables.read_catalog(spark, data_dir)
    return vocabulary.risk_by_catalog_name(reports, catalog)


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlisted drugs, unreported drugs and reports that conflict with the catalog."""
    reports = tables.reports(spark, data_dir)
    catalog = tables.read_catalog(spark, data_dir)
    return vocabulary.find_catalog_conflicts(reports, catalog)


def event_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adverse event spelling variants and choose a preferred term for each cluster."""
    return vocabulary.cluster_event_spellings(tables.reports(spark, data_dir))
