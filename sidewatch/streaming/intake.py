"""Hourly ingestion metrics for monitoring feed outages, spikes, late reports and missing values."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sidewatch.functions.dates import strict_date, utc_day, utc_hour
from sidewatch.functions.grading import is_severe
from sidewatch.operators.combine import sum_by
from sidewatch.storage.store import Store, Table
from sidewatch.streaming.runner import StreamSettings, start_incremental_writes

_COUNT_COLUMNS = ("severe_rows", "rows_without_id", "undated_rows", "late_rows")

# One row per file and hour, so a file that spans several micro-batches is only counted once.
FILE_INTAKE = Table(
    "file_intake",
    "hour_start timestamp, file_name string, row_count bigint, "
    + ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS),
    merge=partial(sum_by, keys=("hour_start", "file_name")),
)


def start_intake(
    feed: DataFrame, store: Store, settings: StreamSettings
) -> StreamingQuery:
    """Start a stream that incrementally updates ``FILE_INTAKE``."""
    report_date = strict_date("report_date")
    conditions = {
        "row_count": F.lit(True),
        "severe_rows": is_severe(),
        "rows_without_id": F.col("report_id").isNull(),
        "undated_rows": report_date.isNull(),
        "late_rows": report_date < F.trunc(utc_day("arrived_at"), "month"),
    }
    increments = feed.select(
        utc_hour("arrived_at").alias("hour_start"),
        "file_name",
        *(
            F.when(condition, 1).otherwise(0).alias(name)
            for name, condition in conditions.items()
        ),
    )
    return start_incremental_writes(
        increments, store, settings, lambda df, _: {FILE_INTAKE: df}
    )


def hourly_intake(store: Store) -> DataFrame:
    """Return row, file and data quality counts per UTC hour. Late rows predate their arrival month."""
    return (
        store.read(FILE_INTAKE)
        .groupBy("hour_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("file_count"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        )
    )
