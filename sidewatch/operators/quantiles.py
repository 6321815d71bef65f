"""Exact quantiles of low-cardinality columns, such as scores or days.

Rows are first counted per distinct value. Only this histogram is sorted, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_cumulative_counts(
    histogram: DataFrame, group_keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add the per-group cumulative and total counts used by the aggregates below, ignoring null values."""
    weight = F.when(F.col(value_col).isNotNull(), F.col(count_col))
    window = Window.partitionBy(*group_keys)
    return histogram.withColumns(
        {
            "_up_to": F.sum(weight).over(window.orderBy(value_col)),
            "_all": F.sum(weight).over(window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the smallest value with at least ``percent`` percent of rows at or below it."""
    return F.min(
        F.when(F.col("_up_to") * 100 >= F.col("_all") * percent, F.col(value_col))
    )


def median(value_col: str) -> Column:
    """Return an aggregate for the median, averaging the two middle values if the count is even."""
    upper_median = F.min(F.when(F.col("_up_to") * 2 > F.col("_all"), F.col(value_col)))
    return (percentile(value_col, 50).cast("double") + upper_median) / 2
