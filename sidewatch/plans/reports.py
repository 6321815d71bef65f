"""Report-level queries: normalization, filtering, sampling and upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidewatch.analyses import cases
from sidewatch.jobs import case_sketches, case_table, month_archive
from sidewatch.operators import normalize
from sidewatch.rules import BATCH, LIVE
from sidewatch.schema import REPORT_COLUMNS
from sidewatch.sources import tables
from sidewatch.storage.scratch import cached, warm_cache
from sidewatch.storage.store import Delivery, Store


def normalize_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the archive with lenient date parsing and add the report month."""
    return normalize.normalize(tables.reports(spark, data_dir), BATCH)


def normalize_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the feed with strict date parsing and add the report month."""
    feed = tables.feed(spark, data_dir).select("line_id", *REPORT_COLUMNS)
    return normalize.normalize(feed, LIVE)


def preview_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary normalized reports to spot-check a load."""
    return normalize_lenient(spark, data_dir).limit(5)


def filter_severe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's severe reports."""
    return normalize.severe_reports(tables.reports(spark, data_dir))


def filter_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archive hospitalizations matched case-insensitively, flagging batch rule matches."""
    return normalize.hospital_reports_by_rule(tables.reports(spark, data_dir))


def filter_hospital_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archive hospitalizations matched by the case-sensitive batch rule."""
    return normalize.hospital_reports(tables.reports(spark, data_dir), BATCH)


def filter_hospital_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed hospitalizations matched by the case-insensitive live rule."""
    return normalize.hospital_reports(tables.feed(spark, data_dir), LIVE)


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of twenty feed rows per drug class and severity group."""
    return cases.review_sample(tables.feed(spark, data_dir))


def report_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's versions in the feed with their validity intervals."""
    return cases.version_history(tables.feed(spark, data_dir))


def duplicate_inflation_by_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much resends and follow-ups inflate each drug's live count, score and rank."""
    return cases.duplicate_inflation(tables.feed(spark, data_dir))


def duplicate_case_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster archive report IDs that may be the same case submitted by different reporters."""
    return cases.duplicate_clusters(tables.reports(spark, data_dir))


def upsert_latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the archive in two deliveries, keeping each case's latest version."""
    store = Store.scratch(spark)
    case_table.load_archive(store, tables.reports(spark, data_dir))
    in_first_delivery = F.xxhash64("file_name") < 0
    with cached(tables.feed(spark, data_dir)) as feed:
        warm_cache(feed)
        case_table.upsert_delivery(
            store, feed.filter(in_first_delivery), Delivery("first half"), cache=False
        )
        case_table.upsert_delivery(
            store, feed.filter(~in_first_delivery), Delivery("second half"), cache=False
        )
    return store.read(case_table.CURRENT_REPORTS).select(*REPORT_COLUMNS, "line_id")


def archive_reports_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive and the feed partitioned by month, and summarize each month."""
    store = Store.scratch(spark)
    for origin, reader in (("archive", tables.reports), ("feed", tables.feed)):
        month_archive.append_reports(
            store, reader(spark, data_dir), origin, Delivery(origin)
        )
    return month_archive.summarize_months(store)


def approx_distinct_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cases per drug from archive sketches updated with the feed."""
    store = Store.scratch(spark)
    case_sketches.add_reports(
        store, tables.reports(spark, data_dir), Delivery("archive")
    )
    case_sketches.add_reports(store, tables.feed(spark, data_dir), Delivery("feed"))
    return case_sketches.distinct_cases(store)
