"""Sessionize severe reports into bursts per drug-event pair, with a maximum gap of one week.

A late row can merge two bursts of any age, so a session window with a watermark won't work. Instead,
rows are bucketed into one-week tumbling windows. Rows in the same week always share a burst, so a
burst is a sequence of weeks and can be derived from a few aggregates per pair and week.

Distinct case counts aren't additive across weeks, so each week's counts are grouped by the week in
which the case was previously seen. A burst counts a case only in the one week where it has no
previous occurrence within that burst.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sidewatch.functions.dates import HOUR_MICROS, HOUR_SECONDS, period_index
from sidewatch.operators.combine import union_all
from sidewatch.operators.normalize import drop_incomplete_rows, severe_reports
from sidewatch.schema import PAIR
from sidewatch.storage.history import read_matching_rows
from sidewatch.storage.store import Snapshot, Store, Table
from sidewatch.streaming.runner import StreamSettings, start_incremental_writes

GAP_HOURS = 168
MIN_CASES = 3

_CASE_KEY = [*PAIR, "report_id"]


def _merge_weekly_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*PAIR, "week", "seen_before").agg(
        F.sum("cases").alias("cases"),
        F.sum("reports").alias("reports"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    )


SEVERE_CASE_WEEKS = Table(
    "severe_case_weeks",
    "drug_name string, adverse_event string, report_id string, week bigint",
    merge=lambda rows: rows.distinct(),
    sort_by="report_id",
)
SEVERE_PAIR_WEEKS = Table(
    "severe_pair_weeks",
    "drug_name string, adverse_event string, week bigint, seen_before bigint,"
    " cases bigint, reports bigint, first_arrival timestamp, last_arrival timestamp",
    merge=_merge_weekly_counts,
)


def start_bursts(
    feed: DataFrame, store: Store, settings: StreamSettings
) -> StreamingQuery:
    """Start the query that maintains the weekly aggregates read by :func:`severe_bursts`."""
    week = period_index("arrived_at", GAP_HOURS * HOUR_SECONDS).alias("week")
    severe_df = drop_incomplete_rows(severe_reports(feed), *_CASE_KEY).select(
        *_CASE_KEY, week, "arrived_at"
    )
    return start_incremental_writes(severe_df, store, settings, _compute_table_updates)


def severe_bursts(store: Store, min_cases: int = MIN_CASES) -> DataFrame:
    """Return one row per burst, ongoing or ended, with at least ``min_cases`` distinct cases."""
    pair_window = Window.partitionBy(*PAIR).orderBy("week")
    first_arrival = F.min("first_arrival").over(pair_window.rangeBetween(0, 0))
    previous_arrival = F.max("last_arrival").over(
        pair_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros(first_arrival) - F.unix_micros(previous_arrival)
    opening_week = F.when(gap_micros <= GAP_HOURS * HOUR_MICROS, None).otherwise(
        F.col("week")
    )
    already_counted = F.col("seen_before") >= F.col("opening_week")
    return (
        store.snapshot()
        .read_unmerged(SEVERE_PAIR_WEEKS)
        .withColumn("opening_week", opening_week)
        .withColumn("opening_week", F.max("opening_week").over(pair_window))
        .groupBy(*PAIR, "opening_week")
        .agg(
            F.min("first_arrival").alias("burst_start"),
            F.max("last_arrival").alias("burst_end"),
            F.sum("reports").alias("severe_reports"),
            F.sum(F.when(already_counted, 0).otherwise(F.col("cases"))).alias(
                "distinct_cases"
            ),
        )
        .filter(F.col("distinct_cases") >= min_cases)
        .drop("opening_week")
    )


def _compute_table_updates(
    batch: DataFrame, stored: Snapshot
) -> dict[Table, DataFrame]:
    """Retract the previous counts for the micro-batch's cases and add the recomputed ones."""
    incoming_df = batch.select(*_CASE_KEY, "week").distinct()
    history_df = read_matching_rows(stored, SEVERE_CASE_WEEKS, batch.select(*_CASE_KEY))
    arrivals_df = batch.select(
        *PAIR,
        "week",
        F.lit(1).alias("reports"),
        F.col("arrived_at").alias("first_arrival"),
        F.col("arrived_at").alias("last_arrival"),
    )
    updates_df = union_all(
        [_compute_weekly_deltas(history_df, incoming_df), arrivals_df]
    )
    return {SEVERE_CASE_WEEKS: incoming_df, SEVERE_PAIR_WEEKS: updates_df}


def _compute_weekly_deltas(history_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Emit +1 for each case-week's current state, and a -1 retraction for any previously stored state."""
    combined_df = union_all(
        [history_df.withColumn("known_week", F.col("week")), incoming_df]
    )
    case_weeks_df = combined_df.groupBy(*_CASE_KEY, "week").agg(
        F.max("known_week").alias("known_week")
    )
    prior_weeks = (
        Window.partitionBy(*_CASE_KEY)
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    delta_structs = (
        F.struct(
            F.max(week_col).over(prior_weeks).alias("seen_before"),
            F.lit(sign).alias("cases"),
        )
        for week_col, sign in (("week", 1), ("known_week", -1))
    )
    deltas_df = case_weeks_df.withColumn("counts", F.array(*delta_structs)).select(
        "*", F.inline("counts")
    )
    return deltas_df.filter("cases > 0 OR known_week IS NOT NULL").select(
        *PAIR, "week", "seen_before", "cases"
    )
