"""Queries that merge the feed, as a new delivery, into the archive's stored indicators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidewatch.jobs.indicator_store import IndicatorStore
from sidewatch.operators.indicators import (
    COUNT_INDICATORS,
    DRUG_RISK,
    MONTHS,
    SERIOUS_EVENTS,
    Indicator,
)
from sidewatch.operators.tallies import aggregate_reports
from sidewatch.rules import HANDOVER, LIVE
from sidewatch.schema import PAIR
from sidewatch.sources import tables
from sidewatch.storage.store import Delivery


def microbatch_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute partial counts and sums for each delivered file at all four grains."""
    return aggregate_reports(
        tables.feed(spark, data_dir), LIVE, per=["file_name"]
    ).drop("n_rows")


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the four count tables and return stored, added and merged counts."""
    merged_count = F.coalesce(*(indicator.value for indicator in COUNT_INDICATORS))
    stored_count = F.col("previous_value").cast("bigint")
    added_count = F.when(
        F.col("merge_action") != "kept", merged_count - F.zeroifnull(stored_count)
    )
    return _merge_feed(spark, data_dir, *COUNT_INDICATORS).select(
        "indicator",
        *PAIR,
        stored_count.alias("stored_count"),
        added_count.alias("added_count"),
        merged_count.alias("merged_count"),
    )


def merge_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged monthly table. Late-arriving reports update their report month."""
    return _merge_feed(spark, data_dir, MONTHS).select(
        *MONTHS.columns(LIVE), "merge_action"
    )


def merge_event_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's running mean seriousness after the merge."""
    changes = _merge_feed(spark, data_dir, SERIOUS_EVENTS)
    return changes.select(*SERIOUS_EVENTS.columns(LIVE), "merge_action")


def merge_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drug's risk score before and after the merge."""
    changes = _merge_feed(spark, data_dir, DRUG_RISK)
    previous_score = F.col("previous_value").alias("previous_risk_score")
    return changes.select(*DRUG_RISK.columns(LIVE), previous_score, "merge_action")


def overwrite_result_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the feed's totals with an archive export and return the stored risk table."""
    store = IndicatorStore.scratch(spark, indicators=[DRUG_RISK])
    store.merge(tables.feed(spark, data_dir), Delivery("feed"))
    store.export(tables.reports(spark, data_dir))
    return store.table(DRUG_RISK)


def result_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the feed's risk table and read it back without internal storage columns."""
    store = IndicatorStore.scratch(spark, indicators=[DRUG_RISK])
    store.merge(tables.feed(spark, data_dir), Delivery("feed"))
    return store.table(DRUG_RISK, LIVE)


def _merge_feed(
    spark: SparkSession, data_dir: str, *indicators: Indicator
) -> DataFrame:
    store = IndicatorStore.scratch(spark, indicators=indicators)
    store.export(tables.reports(spark, data_dir), HANDOVER)
    archive_snapshot = store.snapshot()
    store.merge(tables.feed(spark, data_dir), Delivery("feed"))
    return store.changes_since(archive_snapshot)
