"""DuckDB queries for profiles, breakdowns, trends and reporting delays."""

from sidewatch.plans.fragments_sql import (
    ARCHIVE,
    ARRIVAL_DAY,
    BATCH_MEAN,
    HAS_REQUIRED_FIELDS,
    FEED,
    stacked,
)

_COUNTS = "count(report_id) AS total_reports, count(report_id) FILTER (severe) AS severe_reports"
_HOSPITALIZATION_COUNT = "count(report_id) FILTER (hospital) AS hospitalization_count"
_RISK = f"count(report_id) * {BATCH_MEAN} AS custom_risk_score"

DRUG_SAFETY_PROFILE = f"""
    SELECT drug_name, {_COUNTS}, {_HOSPITALIZATION_COUNT}, {_RISK}, count(DISTINCT adverse_event) AS distinct_events,
        first(adverse_event ORDER BY n DESC, adverse_event) FILTER (adverse_event IS NOT NULL)
            AS top_event,
        min(day) AS first_date, max(day) AS last_date
    FROM (SELECT *, count(*) OVER (PARTITION BY drug_name, adverse_event) AS n FROM {ARCHIVE})
    GROUP BY drug_name"""

TOP_EVENTS_PER_DRUG = f"""
    SELECT drug_name,
        (row_number() OVER (PARTITION BY drug_name ORDER BY count(*) DESC, adverse_event))::INT
            AS position,
        adverse_event, count(*) AS event_count,
        count(*) / sum(count(*)) OVER (PARTITION BY drug_name) AS share
    FROM reports WHERE {HAS_REQUIRED_FIELDS} GROUP BY drug_name, adverse_event QUALIFY position <= 5"""

_ROLLUP_KEYS = {
    "total": "",
    "class": "drug_class,",
    "class_drug": "drug_class, drug_name,",
    "manufacturer": "manufacturer,",
    "manufacturer_drug": "manufacturer, drug_name,",
}
RISK_ROLLUP = stacked(
    {
        level: f"""SELECT {keys} {_COUNTS}, {BATCH_MEAN} AS avg_seriousness, {_RISK}
            FROM {ARCHIVE} GROUP BY ALL HAVING count(*) > 0"""
        for level, keys in _ROLLUP_KEYS.items()
    },
    "level",
)

POPULATION_BREAKDOWN = f"""
    SELECT coalesce(nullif(concat_ws(',',
            if(grouping(age_group) = 0, 'age_group', NULL),
            if(grouping(country) = 0, 'country', NULL),
            if(grouping(source_type) = 0, 'source_type', NULL)), ''), 'total') AS grouped_by,
        age_group, country, source_type, {_COUNTS}, {_HOSPITALIZATION_COUNT},
        count(DISTINCT report_id) AS distinct_cases, {BATCH_MEAN} AS avg_seriousness
    FROM {ARCHIVE} GROUP BY CUBE (age_group, country, source_type) HAVING count(*) > 0"""

MONTHLY_RISK_RANKING = f"""
    WITH scores AS (
        SELECT month, report_month, drug_name, count(report_id) AS total_reports, {_RISK}
        FROM {ARCHIVE} WHERE day IS NOT NULL AND drug_name IS NOT NULL GROUP BY ALL),
    ranked AS (
        SELECT *, (row_number() OVER (
            PARTITION BY month ORDER BY custom_risk_score DESC NULLS LAST, drug_name))::INT AS position
        FROM scores)
    SELECT r.report_month, r.position, r.drug_name, r.total_reports, r.custom_risk_score,
        p.position AS previous_position
    FROM ranked r LEFT JOIN ranked p ON p.drug_name = r.drug_name AND p.month = r.month - 1
    WHERE r.position <= 10"""

DRUG_MONTHLY_TREND = f"""
    WITH months AS (
        SELECT drug_name, month, report_month, {_COUNTS} FROM {ARCHIVE}
        WHERE report_id IS NOT NULL AND drug_name IS NOT NULL AND day IS NOT NULL GROUP BY ALL)
    SELECT m.drug_name, m.report_month, m.total_reports, m.severe_reports,
        sum(p.total_reports)::BIGINT AS cumulative_reports,
        sum(if(p.month = m.month - 1, p.total_reports, 0))::BIGINT AS previous_month_reports,
        sum(if(p.month = m.month - 12, p.total_reports, 0))::BIGINT AS previous_year_reports,
        sum(if(p.month >= m.month - 2, p.total_reports, 0)) / 3 AS three_month_mean
    FROM months m JOIN months p ON p.drug_name = m.drug_name AND p.month <= m.month GROUP BY ALL"""

ROLLING_DRUG_RISK = f"""
    SELECT DISTINCT drug_name, day AS report_date, count(report_id) OVER w AS total_reports,
        sum(seriousness_score) OVER w / count(seriousness_score) OVER w AS avg_seriousness,
        total_reports * avg_seriousness AS custom_risk_score
    FROM {ARCHIVE} WHERE day IS NOT NULL AND drug_name IS NOT NULL
    WINDOW w AS (PARTITION BY drug_name ORDER BY day RANGE INTERVAL 89 DAYS PRECEDING)"""

REPORTING_DELAY_BY_SOURCE = f"""
    SELECT country, source_type, undated_rows, future_rows, timed_rows,
        list_avg(delays) AS mean_delay, delays[(timed_rows + 1) // 2] AS median_delay,
        delays[(timed_rows * 9 + 9) // 10] AS p90_delay, delays[-1] AS max_delay
    FROM (
        SELECT country, source_type, count(*) - count(delay) AS undated_rows,
            count(*) FILTER (delay < 0) AS future_rows, count(*) FILTER (delay >= 0) AS timed_rows,
            list(delay ORDER BY delay) FILTER (delay >= 0) AS delays
        FROM (SELECT *, ({ARRIVAL_DAY} - day)::INT AS delay FROM {FEED}) GROUP BY ALL)"""

LATE_REPORT_TRIANGLE = f"""
    WITH cells AS (
        SELECT report_month, strftime({ARRIVAL_DAY}, '%Y-%m') AS arrival_month,
            date_diff('month', day, {ARRIVAL_DAY})::INT AS lag_months,
            count(report_id) AS added_reports, count(*) FILTER (severe) AS added_severe
        FROM {FEED} WHERE day IS NOT NULL GROUP BY ALL)
    SELECT report_month, arrival_month, lag_months, added_reports,
        (sum(added_reports) OVER w)::BIGINT AS total_reports,
        (sum(added_severe) OVER w)::BIGINT AS severe_reports,
        total_reports / nullif(sum(added_reports) OVER (PARTITION BY report_month), 0) AS completeness
    FROM cells WINDOW w AS (PARTITION BY report_month ORDER BY arrival_month)"""
