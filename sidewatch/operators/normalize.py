"""Row-level normalization and filtering of reports. All functions also support streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidewatch.functions.dates import month_index, month_text
from sidewatch.rules import BATCH, LIVE, Rules


def normalize(reports: DataFrame, rules: Rules = BATCH) -> DataFrame:
    """Parse ``report_date`` and add ``report_month``. Both are null if the date is invalid."""
    parsed = reports.withColumn("report_date", rules.read_date("report_date"))
    return parsed.withColumn("report_month", month_text(F.col("report_date")))


def drop_incomplete_rows(df: DataFrame, *required_columns: str) -> DataFrame:
    """Drop rows with a null in any required column. Unlike ``dropna``, this allows predicate pushdown."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in required_columns))


def with_month_index(reports: DataFrame, rules: Rules = BATCH) -> DataFrame:
    """Keep reports with a valid date and add ``month`` as a sequential month index."""
    report_date = rules.read_date("report_date")
    return reports.filter(report_date.isNotNull()).withColumn(
        "month", month_index(report_date)
    )


def severe_reports(reports: DataFrame, rules: Rules = BATCH) -> DataFrame:
    """Return the reports with a severe label."""
    return reports.filter(rules.is_severe())


def hospital_reports(reports: DataFrame, rules: Rules = BATCH) -> DataFrame:
    """Return the reports with a hospital outcome."""
    return reports.filter(rules.in_hospital())


def hospital_reports_by_rule(reports: DataFrame) -> DataFrame:
    """Return hospital reports under the live rules, flagging batch rule matches in ``batch_match``."""
    return hospital_reports(reports, LIVE).withColumn(
        "batch_match", BATCH.in_hospital()
    )
