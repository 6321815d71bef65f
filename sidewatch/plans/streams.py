"""Backfills: replay the recorded feed through a streaming job and return its final state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidewatch.jobs.change_feed import INDICATOR_CHANGES, mark_as_synced
from sidewatch.jobs.indicator_store import IndicatorStore
from sidewatch.jobs.publishing import Site
from sidewatch.jobs.retraction import RetractableStore
from sidewatch.operators.tallies import AGGREGATION_INPUT_COLUMNS
from sidewatch.rules import HANDOVER, LIVE
from sidewatch.schema import ARRIVAL_ORDER, PAIR, REPORT_COLUMNS
from sidewatch.session import unless_configured
from sidewatch.sources import tables
from sidewatch.sources.replay import replay, replay_by_month
from sidewatch.storage.scratch import create_scratch_folder
from sidewatch.storage.store import Delivery, Store
from sidewatch.streaming import (
    alerts,
    bursts,
    corrections,
    dedup,
    escalations,
    indicators,
    intake,
    new_pairs,
    sliding_counts,
)
from sidewatch.streaming.runner import StreamSettings, await_termination


def stream_after_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the seven indicators from the archive, then update them incrementally from the feed."""
    feed, settings = _prepare_backfill(spark, data_dir, *AGGREGATION_INPUT_COLUMNS)
    store = IndicatorStore.scratch(spark)
    archive = tables.reports(spark, data_dir)
    await_termination(indicators.start_after_archive(archive, feed, store, settings))
    return store.tables(LIVE)


def stream_with_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and corrections together and return the live risk and monthly tables."""
    feed, settings = _prepare_backfill(
        spark, data_dir, "arrived_at", *AGGREGATION_INPUT_COLUMNS
    )
    store = Store.scratch(spark)
    requests = replay(spark, data_dir, "override_requests")
    await_termination(
        corrections.start_corrected_indicators(feed, requests, store, settings)
    )
    return corrections.read_corrected_tables(store)


def stream_served_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and corrections and return the last published version of the seven lists."""
    feed, settings = _prepare_backfill(
        spark, data_dir, "arrived_at", *AGGREGATION_INPUT_COLUMNS
    )
    store = Store.scratch(spark)
    requests = replay(spark, data_dir, "override_requests")
    site = Site(spark, create_scratch_folder(spark, "site"))
    await_termination(
        corrections.start_corrected_indicators(
            feed, requests, store, settings, site=site
        )
    )
    return site.records().drop("record")


def send_indicator_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change records sent to a downstream replica of the archive's indicators, per feed month."""
    store = IndicatorStore.scratch(spark)
    destination = Store.scratch(spark)
    store.export(tables.reports(spark, data_dir), HANDOVER)
    mark_as_synced(store, destination)
    settings = StreamSettings(
        create_scratch_folder(spark, "progress"), interval="0 seconds"
    )
    replay_by_month(
        tables.feed(spark, data_dir).select("arrived_at", *AGGREGATION_INPUT_COLUMNS),
        lambda feed: indicators.start_sending_changes(
            feed, store, destination, settings
        ),
    )
    changes = destination.read(INDICATOR_CHANGES)
    return changes.withColumnRenamed("delivery", "delivery_month").drop("store_version")


def retract_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven indicators over the archive and feed, then apply withdrawals in two batches."""
    feed, settings = _prepare_backfill(
        spark, data_dir, *RetractableStore.merged_columns
    )
    store = RetractableStore.scratch(spark)
    archive = tables.reports(spark, data_dir)
    await_termination(indicators.start_after_archive(archive, feed, store, settings))
    withdrawals = tables.withdrawals(spark, data_dir)
    in_first_batch = F.xxhash64("withdrawal_id") < 0
    store.retract(withdrawals.filter(in_first_batch), Delivery("first withdrawals"))
    store.retract(withdrawals.filter(~in_first_batch), Delivery("further withdrawals"))
    return store.tables(LIVE)


def stream_dedup_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed by dropping resent reports."""
    feed, settings = _prepare_backfill(spark, data_dir, "line_id", *REPORT_COLUMNS)
    path = create_scratch_folder(spark, "deduplicated")
    # Use one partition per core: AQE can't coalesce state store partitions, and each has a fixed cost.
    shuffle_config = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with unless_configured(spark, shuffle_config):
        await_termination(dedup.start_dedup(feed, path, settings))
    return dedup.read_deduplicated_reports(spark, path)


def stream_hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's rows, files, late reports and missing values per hour."""
    columns = ("file_name", "arrived_at", "report_id", "report_date", "severity")
    feed, settings = _prepare_backfill(spark, data_dir, *columns)
    store = Store.scratch(spark)
    await_termination(intake.start_intake(feed, store, settings))
    return intake.hourly_intake(store)


def stream_sliding_severe_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and severe reports per drug over a four-week window that slides weekly."""
    feed, settings = _prepare_backfill(
        spark, data_dir, "report_id", "report_date", "drug_name", "severity"
    )
    store = Store.scratch(spark)
    await_termination(sliding_counts.start_weekly_counts(feed, store, settings))
    return sliding_counts.sliding_counts(store)


def stream_severe_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of at least three severe cases per drug-event pair, with gaps of at most a week."""
    feed, settings = _prepare_backfill(
        spark, data_dir, "arrived_at", "report_id", *PAIR, "severity"
    )
    store = Store.scratch(spark)
    await_termination(bursts.start_bursts(feed, store, settings))
    return bursts.severe_bursts(store)


def stream_signal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports that brought a drug-event pair to 3, 10, 100 or 1,000 hospitalizations."""
    feed, settings = _prepare_backfill(
        spark, data_dir, *ARRIVAL_ORDER, "report_id", *PAIR, "outcome"
    )
    store = Store.scratch(spark)
    await_termination(alerts.start_alerts(feed, store, settings))
    return alerts.signal_alerts(store)


def stream_new_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drug-event pairs that are in the feed but not the archive, for drugs in the catalog."""
    feed, settings = _prepare_backfill(
        spark, data_dir, "arrived_at", "report_id", *PAIR, "severity"
    )
    archive = tables.reports(spark, data_dir)
    catalog = tables.read_catalog(spark, data_dir)
    store = Store.scratch(spark)
    await_termination(
        new_pairs.start_new_pairs(feed, archive, catalog, store, settings)
    )
    return new_pairs.new_pairs(store, catalog)


def stream_case_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find follow-ups that raise a case's seriousness score by at least 3 within 30 days."""
    columns = (*ARRIVAL_ORDER, "report_id", "drug_name", "seriousness_score")
    feed, settings = _prepare_backfill(spark, data_dir, *columns)
    store = Store.scratch(spark)
    await_termination(escalations.start_escalations(feed, store, settings))
    return escalations.escalated_lines(store)


def _prepare_backfill(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[DataFrame, StreamSettings]:
    settings = StreamSettings(create_scratch_folder(spark, "progress"), backlog=True)
    return replay(spark, data_dir, "report_feed", *columns), settings
