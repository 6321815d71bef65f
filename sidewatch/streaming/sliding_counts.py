"""Total and severe report counts per drug over four-week report date windows that slide weekly."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sidewatch.functions.dates import strict_date
from sidewatch.functions.grading import is_severe
from sidewatch.operators.combine import sum_by
from sidewatch.operators.normalize import drop_incomplete_rows
from sidewatch.storage.store import Store, Table
from sidewatch.streaming.runner import StreamSettings, start_incremental_writes

# Pre-aggregate by week, so a report updates one row instead of every overlapping window and the
# window length can be chosen at read time.
DRUG_WEEKS = Table(
    "drug_weeks",
    "drug_name string, monday date, total_reports bigint, severe_reports bigint",
    merge=partial(sum_by, keys=("drug_name", "monday")),
)


def start_weekly_counts(
    feed: DataFrame, store: Store, settings: StreamSettings
) -> StreamingQuery:
    """Incrementally update ``DRUG_WEEKS`` from reports with an ID, a drug and a strictly valid date."""
    increments = drop_incomplete_rows(feed, "report_id", "drug_name").select(
        "drug_name",
        F.trunc(strict_date("report_date"), "week").alias("monday"),
        F.lit(1).alias("total_reports"),
        F.when(is_severe(), 1).otherwise(0).alias("severe_reports"),
    )
    valid_df = drop_incomplete_rows(increments, "monday")
    return start_incremental_writes(
        valid_df, store, settings, lambda df, _: {DRUG_WEEKS: df}
    )


def sliding_counts(store: Store, weeks: int = 4) -> DataFrame:
    """Return one row per drug and non-empty sliding window. A new window starts every Monday."""
    starts = F.array(
        *(F.date_sub("monday", 7 * week_offset) for week_offset in range(weeks))
    )
    exploded = (
        store.snapshot()
        .read_unmerged(DRUG_WEEKS)
        .withColumn("window_start", F.explode(starts))
    )
    window_counts = sum_by(exploded.drop("monday"), ["drug_name", "window_start"])
    return window_counts.withColumn(
        "severe_share", F.col("severe_reports") / F.col("total_reports")
    )
