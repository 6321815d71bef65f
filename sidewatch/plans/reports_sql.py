"""DuckDB reference SQL for the report-level queries."""

from sidewatch.plans.fragments_sql import (
    ARCHIVE,
    ARCHIVE_AND_FEED,
    FEED,
    HOSPITAL,
    HOSPITAL_ANY_CASE,
    REPORT_COLUMNS,
    SEVERE,
)

_NORMALIZED_COLUMNS = (
    REPORT_COLUMNS.replace("report_date", "day AS report_date") + ", report_month"
)
NORMALIZE_LENIENT = f"SELECT {_NORMALIZED_COLUMNS} FROM {ARCHIVE}"
NORMALIZE_STRICT = f"SELECT line_id, {_NORMALIZED_COLUMNS} FROM {FEED}"

FILTER_SEVERE = f"SELECT * FROM reports WHERE {SEVERE}"
FILTER_HOSPITAL = (
    f"SELECT *, {HOSPITAL} AS batch_match FROM reports WHERE {HOSPITAL_ANY_CASE}"
)
FILTER_HOSPITAL_LIKE = f"SELECT * FROM reports WHERE {HOSPITAL}"
FILTER_HOSPITAL_CI = f"SELECT * FROM report_feed WHERE {HOSPITAL_ANY_CASE}"

REPORT_VERSION_HISTORY = f"""
    WITH marked AS (
        SELECT *, row({REPORT_COLUMNS}) IS DISTINCT FROM lag(row({REPORT_COLUMNS})) OVER w AS opens,
            row_number() OVER w AS number, count(*) OVER (PARTITION BY report_id) AS lines
        FROM report_feed WHERE report_id IS NOT NULL
        WINDOW w AS (PARTITION BY report_id ORDER BY arrived_at, line_id))
    SELECT report_id, row_number() OVER v AS version_no, line_id, severity, outcome,
        seriousness_score, arrived_at AS valid_from, lead(arrived_at) OVER v AS valid_to,
        coalesce(lead(number) OVER v, lines + 1) - number AS deliveries
    FROM marked WHERE opens
    WINDOW v AS (PARTITION BY report_id ORDER BY number)"""

_CURRENT_VERSIONS = """
    SELECT * FROM report_feed WHERE report_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY arrived_at DESC, line_id DESC) = 1"""

DUPLICATE_INFLATION_BY_DRUG = f"""
    WITH lines AS (
        SELECT *, line_id IN (SELECT line_id FROM ({_CURRENT_VERSIONS})) AS is_current
        FROM report_feed),
    drugs AS (
        SELECT drug_name, count(report_id) AS total_reports,
            if(count(report_id) = 0, 0, coalesce(sum(seriousness_score), 0))::BIGINT AS risk_score,
            count(*) FILTER (is_current) AS case_count,
            coalesce(sum(seriousness_score) FILTER (is_current), 0)::BIGINT AS case_risk_score
        FROM lines GROUP BY drug_name)
    SELECT *, rank() OVER (ORDER BY risk_score DESC) AS risk_rank,
        rank() OVER (ORDER BY case_risk_score DESC) AS case_risk_rank
    FROM drugs"""

DUPLICATE_CASE_CLUSTERS = f"""
    WITH RECURSIVE signed AS (
        SELECT DISTINCT report_id, drug_name, adverse_event, age_group, country, day FROM {ARCHIVE}),
    links AS (
        SELECT DISTINCT x.report_id AS source, y.report_id AS target
        FROM signed x JOIN signed y USING (drug_name, adverse_event, age_group, country, day)
        WHERE x.report_id <> y.report_id),
    reach(report_id, other) AS (
        SELECT source, source FROM links
        UNION SELECT target, other FROM reach JOIN links ON source = report_id WHERE other < target)
    SELECT report_id, min(other) AS cluster_id, count(*) OVER (PARTITION BY min(other)) AS cluster_size
    FROM reach GROUP BY report_id"""

UPSERT_LATEST_REPORTS = f"""
    SELECT *, NULL::BIGINT AS line_id FROM reports ANTI JOIN report_feed USING (report_id)
    UNION ALL SELECT {REPORT_COLUMNS}, line_id FROM ({_CURRENT_VERSIONS})
    UNION ALL SELECT {REPORT_COLUMNS}, line_id FROM report_feed WHERE report_id IS NULL"""

ARCHIVE_REPORTS_BY_MONTH = f"""
    SELECT report_month, count(*) FILTER (archived) AS archive_rows,
        count(*) FILTER (NOT archived) AS feed_rows, min(day) AS first_date, max(day) AS last_date,
        coalesce(sum(seriousness_score), 0)::BIGINT AS score_sum
    FROM {ARCHIVE_AND_FEED} GROUP BY report_month"""
