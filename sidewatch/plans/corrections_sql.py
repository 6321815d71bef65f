"""DuckDB reference SQL for validating, applying and auditing corrections."""

from sidewatch.plans.fragments_sql import ARCHIVE_INDICATORS, stacked


def _extract_json_field(name: str) -> str:
    whitespace_pattern = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace(body ->> '{name}', '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"


VALIDATED_REQUESTS = rf"""(
    WITH members AS (
        SELECT request_id, received_at, body ->> 'type' AS kind,
            {_extract_json_field("drug_name")} AS drug, {_extract_json_field("custom_risk_score")} AS score_text,
            {_extract_json_field("report_month")} AS month, {_extract_json_field("total_reports")} AS total_text,
            {_extract_json_field("severe_reports")} AS severe_text
        FROM (SELECT *, if(json_valid(payload), payload, NULL) AS body FROM override_requests)),
    typed AS (
        SELECT *,
            try_cast(regexp_extract(score_text, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
                AS score,
            try_cast(regexp_extract(total_text, '^[+-]?\d+$') AS BIGINT) AS total,
            try_cast(regexp_extract(severe_text, '^[+-]?\d+$') AS BIGINT) AS severe
        FROM members),
    judged AS (
        SELECT *, CASE kind
            WHEN 'risk' THEN CASE
                WHEN coalesce(drug, '') = '' OR score_text IS NULL THEN 'missing_field'
                WHEN score IS NULL OR NOT isfinite(score) THEN 'not_a_number' END
            WHEN 'temporal' THEN CASE
                WHEN coalesce(month, '') = '' OR total_text IS NULL OR severe_text IS NULL
                    THEN 'missing_field'
                WHEN total IS NULL OR severe IS NULL THEN 'not_an_integer' END
            ELSE 'invalid_type' END AS reason
        FROM typed)
    SELECT request_id, received_at, reason, if(reason IS NULL, kind, NULL) AS override_type,
        if(override_type = 'risk', drug, NULL) AS drug_name,
        if(override_type = 'risk', score, NULL) AS custom_risk_score,
        if(override_type = 'temporal', month, NULL) AS report_month,
        if(override_type = 'temporal', total, NULL) AS total_reports,
        if(override_type = 'temporal', severe, NULL) AS severe_reports
    FROM judged)"""

_LATEST_REQUESTS = f"""
    SELECT * FROM {VALIDATED_REQUESTS} WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY drug_name, report_month ORDER BY received_at DESC, request_id DESC) = 1"""
LATEST_RISK_REQUESTS = (
    f"(SELECT * FROM ({_LATEST_REQUESTS}) WHERE override_type = 'risk')"
)
LATEST_MONTH_REQUESTS = (
    f"(SELECT * FROM ({_LATEST_REQUESTS}) WHERE override_type = 'temporal')"
)

VALIDATE_OVERRIDES = f"SELECT * EXCLUDE (received_at) FROM {VALIDATED_REQUESTS}"

OVERRIDE_RISK = f"""
    SELECT drug_name, t.total_reports, avg_seriousness,
        coalesce(w.custom_risk_score, t.custom_risk_score) AS custom_risk_score,
        request_id, received_at, request_id IS NOT NULL AS corrected
    FROM ({ARCHIVE_INDICATORS["drug_risk_scores"]}) t
    FULL JOIN {LATEST_RISK_REQUESTS} w USING (drug_name)"""

OVERRIDE_MONTHLY = f"""
    SELECT report_month, coalesce(w.total_reports, t.total_reports) AS total_reports,
        coalesce(w.severe_reports, t.severe_reports) AS severe_reports,
        request_id, received_at, request_id IS NOT NULL AS corrected
    FROM ({ARCHIVE_INDICATORS["temporal_analysis"]}) t
    FULL JOIN {LATEST_MONTH_REQUESTS} w USING (report_month)"""

APPLY_OVERRIDES = f"""
    SELECT * EXCLUDE (received_at, corrected)
    FROM ({stacked({"drug_risk_scores": OVERRIDE_RISK, "temporal_analysis": OVERRIDE_MONTHLY})})"""

ANSWER_CORRECTIONS = f"""
    WITH accepted AS (
        SELECT *, if(override_type = 'risk', 'drug_risk_scores', 'temporal_analysis') AS indicator,
            coalesce(drug_name, report_month) AS corrected_key
        FROM {VALIDATED_REQUESTS} WHERE reason IS NULL),
    starting AS (
        SELECT *, coalesce(drug_name, report_month) AS corrected_key, true AS existed
        FROM ({stacked(ARCHIVE_INDICATORS)}))
    SELECT request_id, 400 AS status, reason FROM {VALIDATED_REQUESTS} WHERE reason IS NOT NULL
    UNION ALL BY NAME
    SELECT request_id, 201 AS status, indicator, corrected_key,
        if(existed OR row_number() OVER w > 1, 'updated', 'inserted') AS action,
        lag(a.custom_risk_score, 1, s.custom_risk_score) OVER w AS previous_risk_score,
        lag(a.total_reports, 1, if(a.drug_name IS NULL, s.total_reports, NULL)) OVER w
            AS previous_total_reports,
        lag(a.severe_reports, 1, s.severe_reports) OVER w AS previous_severe_reports
    FROM accepted a LEFT JOIN starting s USING (indicator, corrected_key)
    WINDOW w AS (PARTITION BY indicator, corrected_key ORDER BY received_at, request_id)"""

OVERRIDE_AUDIT_TRAIL = f"""
    WITH accepted AS (
        SELECT request_id, drug_name, received_at, custom_risk_score AS override_score,
            lead(received_at) OVER (PARTITION BY drug_name ORDER BY received_at, request_id)
                AS next_request
        FROM {VALIDATED_REQUESTS} WHERE override_type = 'risk'),
    compared AS (
        SELECT request_id, drug_name, received_at, override_score, next_request,
            count(*) FILTER (arrived_at <= received_at) AS lines,
            count(report_id) FILTER (arrived_at <= received_at) AS ids,
            coalesce(sum(seriousness_score) FILTER (arrived_at <= received_at), 0) AS score,
            min(arrived_at) FILTER (arrived_at > received_at) AS next_arrival
        FROM accepted LEFT JOIN report_feed USING (drug_name) GROUP BY ALL)
    SELECT request_id, drug_name, received_at, override_score,
        (CASE WHEN lines = 0 THEN NULL WHEN ids = 0 THEN 0 ELSE score END)::DOUBLE AS computed_score,
        least(next_arrival, next_request) AS ended_at,
        CASE WHEN next_request < next_arrival THEN 'override'
            WHEN next_arrival IS NOT NULL THEN 'feed'
            WHEN next_request IS NOT NULL THEN 'override' END AS ended_by
    FROM compared"""
