"""Readers for the six input tables, each stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from sidewatch import schema

SCHEMAS = {
    "reports": schema.REPORT_SCHEMA,
    "report_feed": schema.FEED_SCHEMA,
    "inbox_files": schema.INBOX_SCHEMA,
    "override_requests": schema.REQUEST_SCHEMA,
    "drug_catalog": schema.CATALOG_SCHEMA,
    "report_withdrawals": schema.WITHDRAWAL_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive: one row per report, including duplicates and follow-ups."""
    return load(spark, data_dir, "reports")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded live feed: one row per ingested line, with its file name and arrival time."""
    return load(spark, data_dir, "report_feed")


def inbox_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw inbox files: one row per file."""
    return load(spark, data_dir, "inbox_files")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, unvalidated manual override requests."""
    return load(spark, data_dir, "override_requests")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the drug catalog: one row per drug."""
    return load(spark, data_dir, "drug_catalog")


def withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unvalidated case withdrawal notices."""
    return load(spark, data_dir, "report_withdrawals")


def all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the archive and the feed, keeping only the report columns."""
    feed_reports = feed(spark, data_dir).select(*schema.REPORT_COLUMNS)
    return reports(spark, data_dir).unionByName(feed_reports)
