"""DuckDB reference SQL for the data quality checks."""

from sidewatch.plans.fragments_sql import (
    ARCHIVE_INDICATORS,
    ARRIVAL_DAY,
    FEED,
    HOSPITAL_ANY_CASE,
    REPORT_COLUMNS,
    SEVERE,
    STRICT_DATE,
    enriched_reports_sql,
    build_indicator_queries,
    stacked,
)

_COLUMN_NAMES = [name.strip() for name in REPORT_COLUMNS.split(",")]


def _split_csv_sql(line_expr: str) -> str:
    return f"""[if(field LIKE ',"%"', replace(field[3:-2], '""', '"'), field[2:])
        for field in regexp_extract_all(',' || {line_expr}, ',(?:"(?:[^"]|"")*"|[^,]*)')]"""


# Non-blank lines from completed inbox files, numbered from 1 and split into fields.
INBOX_LINES = rf"""(
    WITH files AS (
        SELECT file_name,
            [l for l in regexp_split_to_array(csv_text, '\r\n|\r|\n')
                if regexp_matches(l, '[^\x00- ]')] AS lines
        FROM inbox_files WHERE file_name LIKE '%.csv')
    SELECT *, {_split_csv_sql("line")} AS fields
    FROM (
        SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM files))"""
INBOX_SCORE = r"try_cast(regexp_extract(fields[12], '^[+-]?\d+$') AS INT)"

_HEADER_FIELDS = _split_csv_sql(r"regexp_replace(line, '^\x{FEFF}', '')")

AUDIT_INBOX_FILES = f"""
    WITH counted AS (
        SELECT file_name, arrived_at, csv_text,
            bool_or({_HEADER_FIELDS} = {_COLUMN_NAMES}) FILTER (number = 1) AS header_ok,
            count(*) FILTER (number > 1) AS data_lines,
            count(*) FILTER (number > 1 AND len(fields) <> 12) AS wrong_width,
            count(*) FILTER (number > 1 AND fields[12] <> '' AND {INBOX_SCORE} IS NULL) AS bad_scores
        FROM inbox_files LEFT JOIN {INBOX_LINES} USING (file_name)
        WHERE file_name LIKE '%.csv' GROUP BY ALL)
    SELECT file_name,
        CASE WHEN header_ok THEN 'ok' WHEN NOT header_ok THEN 'bad_header' ELSE 'empty' END AS status,
        data_lines, wrong_width, bad_scores,
        if(data_lines > 0, nullif(first_value(file_name) OVER (
            PARTITION BY csv_text ORDER BY arrived_at, file_name), file_name), NULL) AS copy_of
    FROM counted
    UNION ALL BY NAME
    SELECT file_name, 'ignored' AS status FROM inbox_files WHERE file_name NOT LIKE '%.csv'"""

QUARANTINE_BAD_REPORTS = f"""
    SELECT line_id, file_name, report_id, concat_ws(',',
        if(trim(report_id, ' ') <> '', NULL, 'missing_id'),
        if(day IS NULL, 'bad_date', NULL),
        if(day > {ARRIVAL_DAY}, 'future_date', NULL),
        if(trim(drug_name, ' ') <> '', NULL, 'missing_drug'),
        if(trim(adverse_event, ' ') <> '', NULL, 'missing_event'),
        if(severe OR severity IN ('Mild', 'Moderate', 'Critical'), NULL, 'unknown_severity'),
        if(seriousness_score BETWEEN 1 AND 10, NULL, 'bad_score')) AS reasons
    FROM {FEED} WHERE reasons <> ''"""


def _column_profile_sql(table: str, column: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
            count(*) - count(v) AS null_count,
            count(*) FILTER (v LIKE ' %' OR v LIKE '% ') AS padded_count,
            count(DISTINCT v) AS distinct_count, max(length(v))::INT AS max_length,
            first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
            max(n) FILTER (v IS NOT NULL) AS top_count
        FROM (SELECT {column}::TEXT AS v, count(*) OVER (PARTITION BY {column}) AS n FROM {table})"""


REPORT_COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(table, column)
    for table in ("reports", "report_feed")
    for column in _COLUMN_NAMES
)

_LIVE_RULE_INDICATORS = build_indicator_queries(
    enriched_reports_sql("reports", STRICT_DATE, HOSPITAL_ANY_CASE), running=True
)


def _compare_rules_sql(indicator: str, keys: str, measure: str) -> str:
    return f"""
        SELECT {keys}, max(b)::DOUBLE AS batch_value, max(s)::DOUBLE AS stream_value
        FROM (SELECT {keys}, {measure} AS b FROM ({ARCHIVE_INDICATORS[indicator]})
            UNION ALL BY NAME SELECT {keys}, {measure} AS s FROM ({_LIVE_RULE_INDICATORS[indicator]}))
        GROUP BY {keys}"""


_RECONCILED_INDICATORS = {
    "temporal_analysis": ("report_month", "total_reports"),
    "hospitalization_signals": ("drug_name, adverse_event", "hospitalization_count"),
    "severe_adverse_events": ("adverse_event", "avg_seriousness_score"),
    "drug_risk_scores": ("drug_name", "custom_risk_score"),
}
RECONCILE_BATCH_AND_STREAM = f"""
    SELECT * FROM ({stacked({name: _compare_rules_sql(name, *columns) for name, columns in _RECONCILED_INDICATORS.items()})})
    WHERE (batch_value IS NULL) <> (stream_value IS NULL)
        OR abs(batch_value - stream_value) > 1e-9 * greatest(abs(batch_value), abs(stream_value))"""

SEVERITY_LABEL_AUDIT = f"""
    SELECT severity, coalesce({SEVERE}, false) AS counted_as_severe, count(*) AS row_count,
        avg(seriousness_score) AS avg_score, median(seriousness_score) AS median_score,
        count(*) FILTER (seriousness_score >= 7) AS high_score_rows,
        count(*) FILTER ({HOSPITAL_ANY_CASE}) AS hospital_rows
    FROM reports GROUP BY severity"""

CATALOG_CONFLICTS = """
    WITH claims AS (
        SELECT *, count(*) OVER (PARTITION BY drug_name, manufacturer) AS n
        FROM reports WHERE drug_name IS NOT NULL)
    SELECT c.drug_name, if(count(n) = 0, 'unreported', 'listed') AS status, count(n) AS row_count,
        count(*) FILTER (r.drug_class <> c.drug_class) AS class_conflicts,
        count(*) FILTER (r.manufacturer <> c.manufacturer) AS manufacturer_conflicts,
        first(r.manufacturer ORDER BY n DESC, r.manufacturer)
            FILTER (r.manufacturer <> c.manufacturer) AS other_manufacturer
    FROM drug_catalog c LEFT JOIN claims r USING (drug_name) GROUP BY c.drug_name
    UNION ALL BY NAME
    SELECT drug_name, 'unlisted' AS status, count(*) AS row_count
    FROM claims ANTI JOIN drug_catalog USING (drug_name) GROUP BY drug_name"""
