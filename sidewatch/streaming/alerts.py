"""Raise an alert when a drug-event pair's running count of hospitalizations reaches a threshold.

An out-of-order row shifts the rank of every later row by one, changing which row reached a
threshold. To correct the alert, each pair's earliest rows are retained, up to the highest threshold.
Later rows can never affect an alert, so the state per pair is bounded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sidewatch.operators.normalize import drop_incomplete_rows, hospital_reports
from sidewatch.operators.ranking import top_k_per_group
from sidewatch.rules import LIVE
from sidewatch.schema import ARRIVAL_ORDER, PAIR
from sidewatch.storage.history import read_matching_rows
from sidewatch.storage.store import Snapshot, Store, Table
from sidewatch.streaming.runner import StreamSettings, start_incremental_writes

ALERT_THRESHOLDS = (3, 10, 100, 1000)


def _rank_by_arrival(df: DataFrame) -> DataFrame:
    return top_k_per_group(df, PAIR, ARRIVAL_ORDER, max(ALERT_THRESHOLDS))


def _keep_earliest_alerts(alerts: DataFrame) -> DataFrame:
    """Keep the earliest alert per pair and threshold, since new rows can only move it earlier."""
    earliest_df = top_k_per_group(
        alerts, [*PAIR, "threshold"], ["reached_at", "line_id"], 1
    )
    return earliest_df.drop("position")


EARLIEST_HOSPITALIZATIONS = Table(
    "earliest_hospitalizations",
    "drug_name string, adverse_event string, report_id string, arrived_at timestamp, line_id bigint",
    merge=lambda df: _rank_by_arrival(df).drop("position"),
    sort_by="adverse_event",
)
SIGNAL_ALERTS = Table(
    "signal_alerts",
    "drug_name string, adverse_event string, threshold int,"
    " line_id bigint, report_id string, reached_at timestamp",
    merge=_keep_earliest_alerts,
)


def start_alerts(
    feed: DataFrame, store: Store, settings: StreamSettings
) -> StreamingQuery:
    """Start the query that maintains ``SIGNAL_ALERTS``: one row per pair and threshold reached."""
    df = drop_incomplete_rows(hospital_reports(feed, LIVE), "report_id")
    return start_incremental_writes(
        df.select(*PAIR, "report_id", *ARRIVAL_ORDER),
        store,
        settings,
        _compute_table_updates,
    )


def signal_alerts(store: Store) -> DataFrame:
    """Return the alerts raised so far, each with the feed line that reached the threshold."""
    return store.read(SIGNAL_ALERTS)


def _compute_table_updates(
    batch: DataFrame, stored: Snapshot
) -> dict[Table, DataFrame]:
    history_df = read_matching_rows(
        stored, EARLIEST_HOSPITALIZATIONS, batch.select(*PAIR)
    )
    at_threshold_df = _rank_by_arrival(history_df.unionByName(batch)).filter(
        F.col("position").isin(*ALERT_THRESHOLDS)
    )
    alerts_df = at_threshold_df.withColumnsRenamed(
        {"position": "threshold", "arrived_at": "reached_at"}
    )
    return {EARLIEST_HOSPITALIZATIONS: batch, SIGNAL_ALERTS: alerts_df}
