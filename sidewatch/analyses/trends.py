"""Per-drug trends. Windows run over daily or monthly aggregates, so the date range bounds their size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sidewatch.functions.dates import lenient_date, format_month_index
from sidewatch.functions.grading import is_severe, risk_score
from sidewatch.operators.combine import null_safe_join
from sidewatch.operators.normalize import drop_incomplete_rows, with_month_index
from sidewatch.operators.ranking import top_k_per_group, descending_order
from sidewatch.storage.scratch import materialize


def compute_monthly_trend(reports: DataFrame) -> DataFrame:
    """Compute monthly report counts per drug, with a running total and prior-period comparisons."""
    monthly_counts = (
        with_month_index(drop_incomplete_rows(reports, "report_id", "drug_name"))
        .groupBy("drug_name", "month")
        .agg(
            F.count("*").alias("total_reports"),
            F.count_if(is_severe()).alias("severe_reports"),
        )
    )

    def sum_reports_between(start: int, end: int) -> Column:
        window = (
            Window.partitionBy("drug_name").orderBy("month").rangeBetween(start, end)
        )
        return F.zeroifnull(F.sum("total_reports").over(window))

    return monthly_counts.select(
        "drug_name",
        format_month_index(F.col("month")).alias("report_month"),
        "total_reports",
        "severe_reports",
        sum_reports_between(Window.unboundedPreceding, 0).alias("cumulative_reports"),
        sum_reports_between(-1, -1).alias("previous_month_reports"),
        sum_reports_between(-12, -12).alias("previous_year_reports"),
        (sum_reports_between(-2, 0) / 3).alias("three_month_mean"),
    )


def compute_rolling_risk(reports: DataFrame, window_days: int = 90) -> DataFrame:
    """Compute each drug's risk score over the trailing ``window_days``, for each date on which it has a row."""
    parsed_reports = reports.withColumn("report_date", lenient_date("report_date"))
    daily_stats = (
        drop_incomplete_rows(parsed_reports, "drug_name", "report_date")
        .groupBy("drug_name", "report_date")
        .agg(
            F.count("report_id").alias("reports"),
            F.sum("seriousness_score").alias("score_sum"),
            F.count("seriousness_score").alias("scored"),
        )
    )
    window = (
        Window.partitionBy("drug_name")
        .orderBy(F.unix_date("report_date"))
        .rangeBetween(1 - window_days, 0)
    )
    mean = F.try_divide(F.sum("score_sum").over(window), F.sum("scored").over(window))
    rolling_stats = daily_stats.select(
        "drug_name",
        "report_date",
        F.sum("reports").over(window).alias("total_reports"),
        mean.alias("avg_seriousness"),
    )
    return rolling_stats.withColumn("custom_risk_score", risk_score())


def rank_drugs_by_monthly_risk(reports: DataFrame, k: int = 10) -> DataFrame:
    """Return each month's top ``k`` drugs by risk score, with their overall rank in the previous month.

    To avoid a full sort of each month, the previous rank is computed by counting the drugs ranked
    ahead, which compares each row with at most ``k`` top drugs.
    """
    scores = materialize(
        with_month_index(drop_incomplete_rows(reports, "drug_name"))
        .groupBy("month", "drug_name")
        .agg(
            F.count("report_id").alias("total_reports"),
            F.avg("seriousness_score").alias("avg_seriousness"),
        )
        .withColumn("custom_risk_score", risk_score())
    )
    top_drugs = top_k_per_group(
        scores, ["month"], descending_order("custom_risk_score", ["drug_name"]), k
    )

    score = F.col("custom_risk_score")
    sort_key = F.struct(
        score.isNull().alias("unscored"), (-score).alias("descent"), "drug_name"
    )
    previous_month = scores.select(
        (F.col("month") + 1).alias("month"), "drug_name", sort_key.alias("own")
    )
    comparators = previous_month.select("month", F.col("own").alias("rival"))
    join_keys = ["month", "drug_name"]
    previous_ranks = (
        null_safe_join(
            comparators,
            null_safe_join(previous_month, top_drugs, join_keys, "left_semi"),
            ["month"],
        )
        .filter(F.col("rival") <= F.col("own"))
        .groupBy(*join_keys)
        .agg(F.count("*").cast("int").alias("previous_position"))
    )
    return null_safe_join(top_drugs, previous_ranks, join_keys, "left").select(
        format_month_index(F.col("month")).alias("report_month"),
        "position",
        "drug_name",
        "total_reports",
        "custom_risk_score",
        "previous_position",
    )
