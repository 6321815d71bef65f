"""DuckDB SQL fragments shared by the reference queries.

The SQL follows each result's definition directly, favoring simplicity over performance,
and shares no code with the Spark jobs it validates.
"""

REPORT_COLUMNS = """report_id, report_date, drug_name, drug_class, adverse_event, severity, outcome,
    age_group, country, manufacturer, source_type, seriousness_score"""

SEVERE = "severity IN ('Severe', 'High', 'Grave')"
HOSPITAL = "(outcome LIKE '%Hospital%' OR outcome LIKE '%hospital%')"
HOSPITAL_ANY_CASE = "translate(outcome, 'HOSPITAL', 'hospital') LIKE '%hospital%'"
HAS_REQUIRED_FIELDS = (
    "report_id IS NOT NULL AND drug_name IS NOT NULL AND adverse_event IS NOT NULL"
)

_LENIENT_DATE_PATTERN = (
    r"(?s)^[\x00- \x7f]*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?[\x00- \x7f]*$"
)
_YEAR, _MONTH, _DAY = (
    f"try_cast(regexp_extract(report_date, '{_LENIENT_DATE_PATTERN}', {group}) AS INT)"
    for group in (1, 2, 3)
)
LENIENT_DATE = f"""try_cast(
    printf('%04d-%d-%d', nullif({_YEAR}, 0), coalesce({_MONTH}, 1), coalesce({_DAY}, 1)) AS DATE)"""
STRICT_DATE = rf"""CASE WHEN regexp_full_match(report_date, '\d\d\d\d-\d\d-\d\d')
    THEN {LENIENT_DATE} END"""
ARRIVAL_DAY = "CAST(make_timestamp(epoch_us(arrived_at)) AS DATE)"


def enriched_reports_sql(table: str, date_expr: str, hospital_condition: str) -> str:
    """Build a subquery adding ``day``, ``month``, ``report_month``, ``severe`` and ``hospital``."""
    return f"""(
        SELECT *, strftime(day, '%Y-%m') AS report_month, year(day) * 12 + month(day) AS month
        FROM (SELECT *, {date_expr} AS day, {SEVERE} AS severe, {hospital_condition} AS hospital FROM {table}))"""


ARCHIVE = enriched_reports_sql("reports", LENIENT_DATE, HOSPITAL)
FEED = enriched_reports_sql("report_feed", STRICT_DATE, HOSPITAL_ANY_CASE)
ARCHIVE_AND_FEED = f"""(
    SELECT *, true AS archived FROM {ARCHIVE}
    UNION ALL BY NAME SELECT *, false AS archived FROM {FEED})"""

SCORE_SUM = "CAST(coalesce(sum(seriousness_score), 0) AS DOUBLE)"
BATCH_MEAN = "(CAST(sum(seriousness_score) AS DOUBLE) / count(seriousness_score))"
RUNNING_MEAN = f"coalesce({SCORE_SUM} / nullif(count(report_id), 0), 0)"


def build_indicator_queries(source: str, running: bool) -> dict[str, str]:
    """Build the seven indicator queries over enriched reports, using running or batch means."""
    mean = RUNNING_MEAN if running else BATCH_MEAN
    score_sum = f"{SCORE_SUM} AS seriousness_sum," if running else ""
    report_count = "count(report_id) AS report_count," if running else ""
    return {
        "top_reported_drugs": f"""
            SELECT drug_name, count(report_id) AS total_reports FROM {source} GROUP BY ALL""",
        "severe_reported_drugs": f"""
            SELECT drug_name, count(report_id) AS severe_reports
            FROM {source} WHERE severe GROUP BY ALL""",
        "frequent_adverse_events": f"""
            SELECT adverse_event, count(report_id) AS event_count FROM {source} GROUP BY ALL""",
        "severe_adverse_events": f"""
            SELECT adverse_event, {report_count} {score_sum} {mean} AS avg_seriousness_score
            FROM {source} GROUP BY ALL""",
        "temporal_analysis": f"""
            SELECT report_month, count(report_id) AS total_reports,
                count(*) FILTER (severe) AS severe_reports
            FROM {source} GROUP BY ALL""",
        "drug_risk_scores": f"""
            SELECT drug_name, count(report_id) AS total_reports, {score_sum}
                {mean} AS avg_seriousness, count(report_id) * {mean} AS custom_risk_score
            FROM {source} GROUP BY ALL""",
        "hospitalization_signals": f"""
            SELECT drug_name, adverse_event, count(report_id) AS hospitalization_count
            FROM {source} WHERE hospital GROUP BY ALL""",
    }


ARCHIVE_INDICATORS = build_indicator_queries(ARCHIVE, running=False)
FEED_INDICATORS = build_indicator_queries(FEED, running=True)


def stacked(queries: dict[str, str], label_column: str = "indicator") -> str:
    """Union the queries by column name, labeling each row with the name of its query."""
    selects = (
        f"SELECT '{name}' AS {label_column}, * FROM ({sql})"
        for name, sql in queries.items()
    )
    return "\nUNION ALL BY NAME ".join(selects)
