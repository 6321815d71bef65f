"""Reporting delay metrics, in days from the strictly parsed report date to the UTC arrival date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sidewatch.functions.dates import (
    month_index,
    format_month_index,
    reporting_delay,
    utc_day,
)
from sidewatch.functions.grading import is_severe
from sidewatch.operators import quantiles
from sidewatch.operators.normalize import with_month_index
from sidewatch.rules import LIVE

DELAY_PERCENTILES = (50, 90, 99)


def compute_delay_by_source(feed: DataFrame) -> DataFrame:
    """Compute exact delay statistics per country and source type.

    Rows without a date, or dated after their arrival, are counted but excluded from the statistics.
    """
    source_keys = ["country", "source_type"]
    raw_delay = F.col("gap")
    delay = F.col("delay")
    row_count = F.col("rows")
    histogram = (
        feed.groupBy(*source_keys, reporting_delay().alias("gap"))
        .agg(F.count("*").alias("rows"))
        .withColumn("delay", F.when(raw_delay >= 0, raw_delay))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, row_count).otherwise(0))

    return (
        quantiles.with_cumulative_counts(histogram, source_keys, "delay", "rows")
        .groupBy(*source_keys)
        .agg(
            count_rows_where(raw_delay.isNull()).alias("undated_rows"),
            count_rows_where(raw_delay < 0).alias("future_rows"),
            count_rows_where(raw_delay >= 0).alias("timed_rows"),
            F.try_divide(
                F.sum(delay * row_count), count_rows_where(raw_delay >= 0)
            ).alias("mean_delay"),
            quantiles.percentile("delay", 50).alias("median_delay"),
            quantiles.percentile("delay", 90).alias("p90_delay"),
            F.max(delay).alias("max_delay"),
        )
    )


def estimate_delay_quantiles(feed: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate each drug's ``DELAY_PERCENTILES`` with a relative rank error of at most ``1 / accuracy``."""
    fractions = [percent / 100 for percent in DELAY_PERCENTILES]
    drug_stats = (
        feed.select("drug_name", reporting_delay().alias("delay"))
        .filter(F.col("delay") >= 0)
        .groupBy("drug_name")
        .agg(
            F.count("*").alias("timed_rows"),
            F.percentile_approx("delay", fractions, accuracy).alias("delays"),
        )
    )
    percentile_columns = (
        F.col("delays")[i].alias(f"p{p}_delay") for i, p in enumerate(DELAY_PERCENTILES)
    )
    return drug_stats.select("drug_name", "timed_rows", *percentile_columns)


def build_reporting_triangle(feed: DataFrame) -> DataFrame:
    """Compute each report month's cumulative totals by arrival month.

    ``completeness`` is the share of the report month's final total received by that arrival month.
    """
    monthly_counts = (
        with_month_index(feed, LIVE)
        .groupBy("month", month_index(utc_day("arrived_at")).alias("arrival"))
        .agg(
            F.count("report_id").alias("added_reports"),
            F.count_if(is_severe()).alias("severe"),
        )
    )
    month_window = Window.partitionBy("month")
    cumulative_window = month_window.orderBy("arrival")
    running_total = F.sum("added_reports").over(cumulative_window)
    return monthly_counts.select(
        format_month_index(F.col("month")).alias("report_month"),
        format_month_index(F.col("arrival")).alias("arrival_month"),
        (F.col("arrival") - F.col("month")).alias("lag_months"),
        "added_reports",
        running_total.alias("total_reports"),
        F.sum("severe").over(cumulative_window).alias("severe_reports"),
        F.try_divide(running_total, F.sum("added_reports").over(month_window)).alias(
            "completeness"
        ),
    )
