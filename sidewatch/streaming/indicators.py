"""Streaming job that maintains the seven stored indicators as cumulative totals over all reports.

Totals are kept in the store rather than in Spark streaming state, because the batch job and manual
corrections also update them. They never expire, and late reports count toward their report month.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sidewatch.functions.dates import month_text, utc_day
from sidewatch.jobs.change_feed import send_changes
from sidewatch.jobs.indicator_store import IndicatorStore
from sidewatch.jobs.publishing import Site
from sidewatch.rules import HANDOVER, LIVE, Rules
from sidewatch.sources.inbox import warn_of_hidden_files, read_inbox_stream
from sidewatch.storage.scratch import cached
from sidewatch.storage.store import Delivery, Store
from sidewatch.streaming.runner import StreamSettings, start_foreach_batch


def start_indicators(
    reports: DataFrame,
    store: IndicatorStore,
    settings: StreamSettings,
    rules: Rules = LIVE,
    site: Site | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of reports into the store and refresh the static site, if given."""

    def process_batch(batch_df: DataFrame, delivery: Delivery) -> None:
        store.merge(batch_df, delivery, rules)
        if site:
            site.catch_up(store.snapshot())

    return start_foreach_batch(
        reports.select(*store.merged_columns), store, settings, process_batch
    )


def start_inbox_indicators(
    spark: SparkSession,
    inbox_path: str,
    store_path: str,
    settings: StreamSettings,
    files_per_trigger: int = 1,
    rules: Rules = LIVE,
    site: Site | None = None,
) -> StreamingQuery:
    """Stream CSV files from a directory and update the indicators at ``store_path``.

    Each completed file is counted exactly once. Files hidden from Spark are logged in a warning.
    """
    reports = read_inbox_stream(spark, inbox_path, files_per_trigger)
    query = start_indicators(
        reports, IndicatorStore(spark, store_path), settings, rules, site
    )
    warn_of_hidden_files(spark, inbox_path, query)
    return query


def start_after_archive(
    archive: DataFrame,
    reports: DataFrame,
    store: IndicatorStore,
    settings: StreamSettings,
) -> StreamingQuery:
    """Backfill the store from the archive if it is empty, then update its totals from the stream."""
    if store.snapshot().version == 0:
        store.export(archive, HANDOVER)
    return start_indicators(reports, store, settings)


def start_sending_changes(
    feed: DataFrame, store: IndicatorStore, destination: Store, settings: StreamSettings
) -> StreamingQuery:
    """Upsert each micro-batch of the feed, then send the changed rows to ``destination``.

    Changes are labelled with the UTC month of the micro-batch's latest arrival time. A failed send
    stops the stream; on restart, pending changes are sent before processing continues.
    """

    def process_batch(batch_df: DataFrame, delivery: Delivery) -> None:
        with cached(batch_df):
            (month,) = batch_df.agg(month_text(utc_day(F.max("arrived_at")))).first()
            store.merge(batch_df, delivery)
        send_changes(store, destination, month)

    columns = dict.fromkeys((*store.merged_columns, "arrived_at"))
    return start_foreach_batch(feed.select(*columns), store, settings, process_batch)
