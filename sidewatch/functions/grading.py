"""Expressions for report severity, hospitalization, score validation and risk scoring."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity labels that count as severe. "Critical" is a known label but does not count as severe.
SEVERE_LABELS = ("Severe", "High", "Grave")
KNOWN_SEVERITIES = ("Mild", "Moderate", *SEVERE_LABELS, "Critical")

MIN_SERIOUSNESS_SCORE = 1
MAX_SERIOUSNESS_SCORE = 10


def is_severe(labels: Sequence[str] = SEVERE_LABELS) -> Column:
    """Check whether the severity exactly matches one of the labels; null if it is missing."""
    return F.col("severity").isin(*labels)


def in_hospital() -> Column:
    """Check whether the outcome contains ``Hospital`` or ``hospital`` (case-sensitive)."""
    outcome = F.col("outcome")
    return outcome.contains("Hospital") | outcome.contains("hospital")


def in_hospital_any_case() -> Column:
    """Check whether the outcome contains ``hospital``, ignoring ASCII case."""
    return F.col("outcome").rlike("(?i)hospital")


def has_valid_score() -> Column:
    """Check whether the seriousness score is non-null and in range. Never returns null."""
    score = F.col("seriousness_score")
    return score.isNotNull() & score.between(
        MIN_SERIOUSNESS_SCORE, MAX_SERIOUSNESS_SCORE
    )


def count_reports(condition: Column) -> Column:
    """Count the rows that meet the condition and have a report id, including duplicates."""
    return F.count_if(condition & F.col("report_id").isNotNull())


def risk_score() -> Column:
    """Compute the risk score as report count times mean seriousness.

    Do not simplify this to the score sum: with doubles the two can differ in the last digit,
    which affects tie-breaking in the rankings.
    """
    return F.col("total_reports") * F.col("avg_seriousness")
