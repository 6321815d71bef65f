"""DuckDB reference SQL for partial aggregates and merged indicators."""

from sidewatch.plans.fragments_sql import (
    ARCHIVE_AND_FEED,
    ARCHIVE_INDICATORS,
    FEED,
    FEED_INDICATORS,
    RUNNING_MEAN,
    SCORE_SUM,
    stacked,
)


def _file_aggregates_sql(keys: str) -> str:
    return f"""
        SELECT file_name, {keys}, count(report_id) AS n_reports,
            count(seriousness_score) AS n_scored, {SCORE_SUM}::BIGINT AS score_sum,
            count(*) FILTER (severe) AS n_severe_rows,
            count(report_id) FILTER (severe) AS n_severe_reports,
            count(*) FILTER (hospital) AS n_hospital_rows,
            count(report_id) FILTER (hospital) AS n_hospital_reports
        FROM {FEED} GROUP BY ALL"""


def _merged_counts_sql(keys: str, condition: str = "true") -> str:
    return f"""
        SELECT {keys},
            if(bool_or(archived), count(report_id) FILTER (archived), NULL) AS stored_count,
            if(bool_and(archived), NULL, count(report_id) FILTER (NOT archived)) AS added_count,
            count(report_id) AS merged_count
        FROM {ARCHIVE_AND_FEED} WHERE {condition} GROUP BY {keys}"""


MICROBATCH_PARTIALS = stacked(
    {
        "drug": _file_aggregates_sql("drug_name"),
        "event": _file_aggregates_sql("adverse_event"),
        "month": _file_aggregates_sql("report_month"),
        "pair": _file_aggregates_sql("drug_name, adverse_event"),
    },
    "grain",
)

MERGE_COUNTS = stacked(
    {
        "top_reported_drugs": _merged_counts_sql("drug_name"),
        "severe_reported_drugs": _merged_counts_sql("drug_name", "severe"),
        "frequent_adverse_events": _merged_counts_sql("adverse_event"),
        "hospitalization_signals": _merged_counts_sql(
            "drug_name, adverse_event", "hospital"
        ),
    }
)

_MERGE_ACTION = """CASE WHEN bool_and(archived) THEN 'kept' WHEN bool_or(archived) THEN 'updated'
    ELSE 'inserted' END AS merge_action"""

MERGE_MONTHLY = f"""
    SELECT report_month, count(report_id) AS total_reports,
        count(*) FILTER (severe) AS severe_reports, {_MERGE_ACTION}
    FROM {ARCHIVE_AND_FEED} GROUP BY report_month"""

MERGE_EVENT_AVERAGE = f"""
    SELECT adverse_event, count(report_id) AS report_count, {SCORE_SUM} AS seriousness_sum,
        {RUNNING_MEAN} AS avg_seriousness_score, {_MERGE_ACTION}
    FROM {ARCHIVE_AND_FEED} GROUP BY adverse_event"""

MERGE_RISK = f"""
    SELECT drug_name, total_reports, seriousness_sum, avg_seriousness,
        total_reports * avg_seriousness AS custom_risk_score,
        if(merge_action = 'inserted', NULL, n * coalesce(s / nullif(n, 0), 0)) AS previous_risk_score,
        merge_action
    FROM (
        SELECT drug_name, count(report_id) AS total_reports, {SCORE_SUM} AS seriousness_sum,
            {RUNNING_MEAN} AS avg_seriousness, count(report_id) FILTER (archived) AS n,
            (sum(seriousness_score) FILTER (archived))::DOUBLE AS s, {_MERGE_ACTION}
        FROM {ARCHIVE_AND_FEED} GROUP BY drug_name)"""

OVERWRITE_RESULT_TABLE = ARCHIVE_INDICATORS["drug_risk_scores"]
RESULT_TABLE_SCAN = FEED_INDICATORS["drug_risk_scores"]
