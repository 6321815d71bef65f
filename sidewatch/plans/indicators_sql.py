"""DuckDB reference SQL for the indicators and their serving-layer outputs."""

from sidewatch.plans.fragments_sql import ARCHIVE_INDICATORS, FEED_INDICATORS, stacked

_RANKINGS = {
    "top_reported_drugs": ("total_reports", ["drug_name"]),
    "severe_reported_drugs": ("severe_reports", ["drug_name"]),
    "frequent_adverse_events": ("event_count", ["adverse_event"]),
    "severe_adverse_events": ("avg_seriousness_score", ["adverse_event"]),
    "drug_risk_scores": ("custom_risk_score", ["drug_name"]),
    "hospitalization_signals": (
        "hospitalization_count",
        ["drug_name", "adverse_event"],
    ),
}


def _top_k_sql(queries: dict[str, str], indicator: str, length: int = 10) -> str:
    measure, keys = _RANKINGS[indicator]
    order_by = ", ".join(
        [f"{measure} DESC NULLS LAST", *(f"{key} NULLS FIRST" for key in keys)]
    )
    return f"""
        SELECT CAST(row_number() OVER (ORDER BY {order_by}) AS INT) AS position, *
        FROM ({queries[indicator]}) QUALIFY position <= {length}"""


def _monthly_series_sql(queries: dict[str, str]) -> str:
    return f"""
        SELECT CAST(row_number() OVER (ORDER BY report_month NULLS FIRST) AS INT) AS position, *
        FROM ({queries["temporal_analysis"]})"""


def _report_section_sql(indicator: str) -> str:
    measure, keys = _RANKINGS[indicator]
    top_k_query = _top_k_sql(
        ARCHIVE_INDICATORS,
        indicator,
        15 if indicator == "hospitalization_signals" else 10,
    )
    return f"SELECT position, {', '.join(keys)}, {measure}::DOUBLE AS value FROM ({top_k_query})"


def _dashboard_panel_sql(indicator: str) -> str:
    measure, keys = _RANKINGS[indicator]
    pair_label = (
        "coalesce(drug_name, 'null') || ' • ' || coalesce(adverse_event, 'null')"
    )
    return f"""
        SELECT '{measure}' AS series, position, {keys[0] if len(keys) == 1 else pair_label} AS label,
            {measure}::DOUBLE AS value
        FROM ({_top_k_sql(FEED_INDICATORS, indicator)})"""


TOP_REPORTED_DRUGS = ARCHIVE_INDICATORS["top_reported_drugs"]
SEVERE_REPORTED_DRUGS = ARCHIVE_INDICATORS["severe_reported_drugs"]
FREQUENT_ADVERSE_EVENTS = ARCHIVE_INDICATORS["frequent_adverse_events"]
SEVERE_ADVERSE_EVENTS = ARCHIVE_INDICATORS["severe_adverse_events"]
TEMPORAL_ANALYSIS = ARCHIVE_INDICATORS["temporal_analysis"]
DRUG_RISK_SCORES = ARCHIVE_INDICATORS["drug_risk_scores"]
HOSPITALIZATION_SIGNALS = ARCHIVE_INDICATORS["hospitalization_signals"]

TOP_TEN_RISK_SCORES = _top_k_sql(ARCHIVE_INDICATORS, "drug_risk_scores")
TOP_TEN_REPORTED_DRUGS = _top_k_sql(ARCHIVE_INDICATORS, "top_reported_drugs")
TOP_TEN_SEVERE_DRUGS = _top_k_sql(ARCHIVE_INDICATORS, "severe_reported_drugs")
TOP_TEN_FREQUENT_EVENTS = _top_k_sql(ARCHIVE_INDICATORS, "frequent_adverse_events")
TOP_TEN_SEVERE_EVENTS = _top_k_sql(ARCHIVE_INDICATORS, "severe_adverse_events")
TOP_HOSPITALIZATION_SIGNALS = _top_k_sql(ARCHIVE_INDICATORS, "hospitalization_signals")
MONTHLY_SERIES = _monthly_series_sql(ARCHIVE_INDICATORS)

_MONTH_SECTION = f"""
    SELECT position, report_month, total_reports::DOUBLE AS value, severe_reports AS monthly_severe
    FROM ({MONTHLY_SERIES}) WHERE position <= 12"""
BATCH_SAFETY_REPORT = stacked(
    {name: _report_section_sql(name) for name in _RANKINGS}
    | {"temporal_analysis": _MONTH_SECTION},
    "section",
)

_MONTH_PANEL = f"""
    SELECT unnest(['total_reports', 'severe_reports']) AS series, position, report_month AS label,
        unnest([total_reports, severe_reports])::DOUBLE AS value
    FROM ({_monthly_series_sql(FEED_INDICATORS)})"""
DASHBOARD_FEED = stacked(
    {name: _dashboard_panel_sql(name) for name in _RANKINGS}
    | {"temporal_analysis": _MONTH_PANEL},
    "panel",
)
