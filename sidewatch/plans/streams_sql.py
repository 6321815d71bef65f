"""DuckDB batch queries that reproduce the final state of each streaming job."""

from sidewatch.plans.corrections_sql import LATEST_MONTH_REQUESTS, LATEST_RISK_REQUESTS
from sidewatch.plans.fragments_sql import (
    ARCHIVE_AND_FEED,
    ARRIVAL_DAY,
    HAS_REQUIRED_FIELDS,
    FEED,
    FEED_INDICATORS,
    REPORT_COLUMNS,
    RUNNING_MEAN,
    SCORE_SUM,
    build_indicator_queries,
    stacked,
)

STREAM_AFTER_BATCH = stacked(build_indicator_queries(ARCHIVE_AND_FEED, running=True))

_CORRECTED_RISK = f"""
    SELECT drug_name, n AS total_reports, seriousness_sum, avg_seriousness,
        if(request_id IS NULL OR last_arrival > received_at, n * avg_seriousness, custom_risk_score)
            AS custom_risk_score
    FROM (
        SELECT drug_name, count(report_id) AS n, {SCORE_SUM} AS seriousness_sum,
            {RUNNING_MEAN} AS avg_seriousness, max(arrived_at) AS last_arrival
        FROM report_feed GROUP BY drug_name)
    FULL JOIN {LATEST_RISK_REQUESTS} USING (drug_name)"""

_AFTER_OVERRIDE = "request_id IS NULL OR arrived_at > received_at"
_CORRECTED_MONTHS = f"""
    SELECT report_month,
        coalesce(max(w.total_reports), 0) + count(report_id) FILTER ({_AFTER_OVERRIDE}) AS total_reports,
        coalesce(max(w.severe_reports), 0) + count(*) FILTER (severe AND ({_AFTER_OVERRIDE})) AS severe_reports
    FROM {FEED} FULL JOIN {LATEST_MONTH_REQUESTS} w USING (report_month) GROUP BY ALL"""

STREAM_WITH_OVERRIDES = stacked(
    {"drug_risk_scores": _CORRECTED_RISK, "temporal_analysis": _CORRECTED_MONTHS}
)

_LIVE_TABLES = FEED_INDICATORS | {
    "drug_risk_scores": _CORRECTED_RISK,
    "temporal_analysis": _CORRECTED_MONTHS,
}
STREAM_SERVED_LISTS = f"""
    SELECT * EXCLUDE (indicator),
        CASE indicator WHEN 'drug_risk_scores' THEN 'risk-scores'
            WHEN 'temporal_analysis' THEN 'temporal-data' ELSE replace(indicator, '_', '-') END AS endpoint,
        (row_number() OVER (PARTITION BY indicator ORDER BY
            CASE indicator WHEN 'temporal_analysis' THEN 0 WHEN 'drug_risk_scores' THEN custom_risk_score
                ELSE coalesce(total_reports, severe_reports, event_count, hospitalization_count,
                    avg_seriousness_score) END DESC NULLS LAST,
            drug_name NULLS FIRST, adverse_event NULLS FIRST, report_month NULLS FIRST))::INT AS position
    FROM ({stacked(_LIVE_TABLES)}) QUALIFY position <= 10 OR indicator = 'temporal_analysis'"""

_CUMULATIVE_DELIVERIES = f"""(
    SELECT *, NOT archived AND strftime({ARRIVAL_DAY}, '%Y-%m') = delivery_month AS is_new
    FROM {ARCHIVE_AND_FEED}
    JOIN (SELECT DISTINCT strftime({ARRIVAL_DAY}, '%Y-%m') AS delivery_month FROM report_feed)
        ON archived OR strftime({ARRIVAL_DAY}, '%Y-%m') <= delivery_month)"""
_CHANGE_SELECT_PREFIX = (
    "SELECT delivery_month, if(bool_and(is_new), 'inserted', 'updated') AS action,"
)
SEND_INDICATOR_CHANGES = stacked(
    {
        name: f"{sql.replace('SELECT', _CHANGE_SELECT_PREFIX, 1)} HAVING bool_or(is_new)"
        for name, sql in build_indicator_queries(
            _CUMULATIVE_DELIVERIES, running=True
        ).items()
    }
)

_NOT_WITHDRAWN = f"""(
    SELECT r.* FROM {ARCHIVE_AND_FEED} r ANTI JOIN report_withdrawals w
        ON w.report_id = r.report_id AND (archived OR arrived_at <= withdrawn_at))"""
RETRACT_REPORTS = stacked(build_indicator_queries(_NOT_WITHDRAWN, running=True))

STREAM_DEDUP_REPORTS = f"""
    SELECT DISTINCT {REPORT_COLUMNS} FROM report_feed WHERE report_id IS NOT NULL
    UNION ALL SELECT {REPORT_COLUMNS} FROM report_feed WHERE report_id IS NULL"""

STREAM_HOURLY_INTAKE = f"""
    SELECT to_timestamp(floor(epoch(arrived_at) / 3600) * 3600) AS hour_start,
        count(*) AS row_count, count(DISTINCT file_name) AS file_count,
        count(*) FILTER (severe) AS severe_rows,
        count(*) FILTER (report_id IS NULL) AS rows_without_id,
        count(*) FILTER (day IS NULL) AS undated_rows,
        count(*) FILTER (report_month < strftime({ARRIVAL_DAY}, '%Y-%m')) AS late_rows
    FROM {FEED} GROUP BY ALL"""

STREAM_SLIDING_SEVERE_COUNTS = f"""
    SELECT drug_name, window_start, count(*) AS total_reports,
        count(*) FILTER (severe) AS severe_reports, severe_reports / total_reports AS severe_share
    FROM (SELECT *, day - (isodow(day) - 1 + unnest([0, 7, 14, 21]))::INT AS window_start FROM {FEED})
    WHERE report_id IS NOT NULL AND drug_name IS NOT NULL AND day IS NOT NULL
    GROUP BY drug_name, window_start"""

STREAM_SEVERE_BURSTS = f"""
    WITH gaps AS (
        SELECT *, epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER (
            PARTITION BY drug_name, adverse_event ORDER BY arrived_at) AS gap
        FROM {FEED} WHERE severe AND {HAS_REQUIRED_FIELDS}),
    numbered AS (
        SELECT *, count(*) FILTER (gap > 604800000000) OVER (
            PARTITION BY drug_name, adverse_event ORDER BY arrived_at) AS burst
        FROM gaps)
    SELECT drug_name, adverse_event, min(arrived_at) AS burst_start, max(arrived_at) AS burst_end,
        count(*) AS severe_reports, count(DISTINCT report_id) AS distinct_cases
    FROM numbered GROUP BY drug_name, adverse_event, burst HAVING distinct_cases >= 3"""

STREAM_SIGNAL_ALERTS = f"""
    SELECT drug_name, adverse_event,
        (row_number() OVER (PARTITION BY drug_name, adverse_event ORDER BY arrived_at, line_id))::INT
            AS threshold,
        line_id, report_id, arrived_at AS reached_at
    FROM {FEED} WHERE hospital AND report_id IS NOT NULL
    QUALIFY threshold IN (3, 10, 100, 1000)"""

STREAM_NEW_PAIRS = f"""
    SELECT drug_name, adverse_event, c.drug_class, c.manufacturer,
        min(arrived_at) AS first_arrived_at, count(*) AS total_reports,
        count(*) FILTER (severe) AS severe_reports
    FROM {FEED} JOIN drug_catalog c USING (drug_name)
    ANTI JOIN reports USING (drug_name, adverse_event)
    WHERE {HAS_REQUIRED_FIELDS} GROUP BY ALL"""

STREAM_CASE_ESCALATIONS = """
    WITH scored AS (SELECT * FROM report_feed WHERE seriousness_score BETWEEN 1 AND 10)
    SELECT l.line_id, l.report_id, l.drug_name, l.arrived_at, l.seriousness_score,
        p.seriousness_score AS earlier_score, p.arrived_at AS earlier_arrived_at
    FROM scored l JOIN scored p ON p.report_id = l.report_id
        AND epoch_us(l.arrived_at) - epoch_us(p.arrived_at) BETWEEN 1 AND 2592000000000
        AND l.seriousness_score - p.seriousness_score >= 3
    QUALIFY row_number() OVER (
        PARTITION BY l.line_id ORDER BY p.seriousness_score, p.arrived_at DESC) = 1"""
