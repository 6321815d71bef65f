"""Top-down forecasts of monthly report counts for each drug in the catalog.

Most drugs have too few reports to estimate trend or seasonality, but their total shows both
clearly. The monthly total is therefore forecast first and then allocated by each drug's share.
"""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sidewatch.functions.dates import format_month_index
from sidewatch.operators.normalize import drop_incomplete_rows, with_month_index
from sidewatch.storage.scratch import materialize

# Monthly exponential decay factors that downweight older data.
_SHARE_DECAY, _TOTAL_DECAY = 0.92, 0.98
# Ridge penalty that shrinks trend and seasonality towards zero, in equivalent months of data.
_PRIOR_MONTHS = 0.25
# Counts more than this many Poisson standard deviations above a drug's usual level are transient spikes.
_SPIKE_THRESHOLD_STDDEVS = 4


def forecast_reports(
    reports: DataFrame, catalog: DataFrame, first_month: date, horizon: int = 3
) -> DataFrame:
    """Forecast reports per catalog drug and month from ``first_month``, training only on earlier data.

    ``actual_reports`` is the observed count, and ``baseline_reports`` is the mean of the twelve
    months before ``first_month``.
    """
    start_month = first_month.year * 12 + first_month.month - 1
    month, count = F.col("month"), F.col("reports")
    monthly_counts = materialize(
        with_month_index(drop_incomplete_rows(reports, "report_id", "drug_name"))
        .groupBy("drug_name", "month")
        .agg(F.count("*").alias("reports"))
        .join(catalog.select("drug_name"), "drug_name")
    )
    history = monthly_counts.filter(month < start_month).withColumn(
        "age", start_month - 1 - month
    )
    # Safe to collect: there is at most one row per month.
    totals_by_age = dict(history.groupBy("age").agg(F.sum(count)).collect())
    totals = np.array(
        [totals_by_age.get(age, 0) for age in range(max(totals_by_age, default=0) + 1)],
        float,
    )

    forecast_totals = F.posexplode(
        F.lit(_extrapolate(totals[::-1], horizon).tolist())
    ).alias("step", "total")
    targets = catalog.select("drug_name", forecast_totals).withColumn(
        "month", F.col("step") + start_month
    )
    return (
        targets.join(_estimate_drug_shares(history, totals), "drug_name", "left")
        .join(monthly_counts, ["drug_name", "month"], "left")
        .select(
            "drug_name",
            format_month_index(month).alias("report_month"),
            F.zeroifnull(F.col("share") * F.col("total")).alias("forecast_reports"),
            F.zeroifnull(count).alias("actual_reports"),
            F.zeroifnull(F.col("last_year") / 12).alias("baseline_reports"),
        )
    )


def _estimate_drug_shares(history: DataFrame, totals: np.ndarray) -> DataFrame:
    """Estimate each drug's recency-weighted share of reports since its first, with spikes removed.

    ``totals`` is indexed by age in months, most recent first.
    """
    ages = np.arange(len(totals))
    months = pa.table(
        {
            "age": ages,
            "total": totals,
            "exposure": np.cumsum(totals * _SHARE_DECAY**ages),
        }
    )
    history = history.join(
        F.broadcast(history.sparkSession.createDataFrame(months)), "age"
    )

    age, count, total, expected = map(F.col, ("age", "reports", "total", "usual"))
    # A rolling median ignores short spikes but tracks sustained level shifts.
    rolling_window = (
        Window.partitionBy("drug_name").orderBy("month").rangeBetween(-6, 6)
    )
    with_expected = history.withColumn(
        "usual", F.percentile(count / total, 0.5).over(rolling_window) * total
    )
    despiked_count = F.when(
        count > expected + _SPIKE_THRESHOLD_STDDEVS * F.sqrt(expected), expected
    ).otherwise(count)
    share = F.try_divide(
        F.sum(despiked_count * F.pow(F.lit(_SHARE_DECAY), age)), F.max("exposure")
    )
    return with_expected.groupBy("drug_name").agg(
        share.alias("share"), F.sum(F.when(age < 12, count)).alias("last_year")
    )


def _extrapolate(totals: np.ndarray, horizon: int) -> np.ndarray:
    """Extrapolate monthly totals (oldest first) with a linear trend times annual seasonality.

    Trend and seasonality shrink towards zero when data is sparse. Months are downweighted until the
    cumulative count reaches a typical month's volume, so outlying old dates don't imply steep growth.
    """
    years = np.arange(-len(totals), horizon) / 12
    recency = _TOTAL_DECAY ** np.arange(len(totals))[::-1]
    if not recency @ totals:
        return np.zeros(horizon)
    typical_total = np.average(totals, weights=recency * totals)
    weights = recency * np.minimum(np.cumsum(totals) / typical_total, 1) ** 4

    fourier_terms = (
        np.ones(len(years)),
        np.sin(2 * np.pi * years),
        np.cos(2 * np.pi * years),
    )
    centered_years = years - np.average(years[:-horizon], weights=weights)
    design = np.column_stack(
        [*fourier_terms, *(term * centered_years for term in fourier_terms)]
    )
    train_design = design[:-horizon]
    penalty = np.diag([0, *[_PRIOR_MONTHS] * (design.shape[1] - 1)])
    coefficients = np.linalg.solve(
        train_design.T * weights @ train_design + penalty,
        train_design.T @ (weights * totals),
    )
    return np.maximum(design[-horizon:] @ coefficients, 0)
