"""Serving layer for the indicators: ranked lists, JSON records and chart series.

All results are small: six rankings of fixed length, and one row per month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sidewatch.operators.indicators import (
    DRUG_RISK,
    FREQUENT_EVENTS,
    HOSPITAL_PAIRS,
    KEY_COLUMNS,
    MONTHS,
    REPORTED_DRUGS,
    SERIOUS_EVENTS,
    SEVERE_DRUGS,
    Indicator,
    case_by_indicator,
    indicator_value,
)
from sidewatch.operators.ranking import top_k_per_group, descending_order, top_k
from sidewatch.rules import Rules

LIST_LENGTH = 10
REPORT_PAIRS = 15
REPORT_MONTHS = 12

# The API endpoint name of each indicator.
ENDPOINTS = {
    DRUG_RISK: "risk-scores",
    REPORTED_DRUGS: "top-reported-drugs",
    SEVERE_DRUGS: "severe-reported-drugs",
    FREQUENT_EVENTS: "frequent-adverse-events",
    SERIOUS_EVENTS: "severe-adverse-events",
    HOSPITAL_PAIRS: "hospitalization-signals",
    MONTHS: "temporal-data",
}


def build_served_list(
    indicator: Indicator, table: DataFrame, length: int = LIST_LENGTH
) -> DataFrame:
    """Return an indicator's top rows with their ``position``. ``MONTHS`` keeps all rows, oldest first."""
    if indicator is MONTHS:
        position = F.row_number().over(
            Window.orderBy(F.asc_nulls_first("report_month"))
        )
        return table.select(position.alias("position"), "*")
    return top_k(table, indicator.value, indicator.keys, length)


def build_served_lists(stacked: DataFrame, pairs: int = LIST_LENGTH) -> DataFrame:
    """Return all served lists, stacked, with each row's ``value``. ``pairs`` limits the drug-event list."""
    with_value = stacked.withColumn("value", indicator_value())
    rankings = top_k_per_group(
        with_value.filter(~MONTHS.owns_row()),
        ["indicator"],
        descending_order("value", KEY_COLUMNS),
        max(pairs, LIST_LENGTH),
    )
    row_limit = F.when(HOSPITAL_PAIRS.owns_row(), pairs).otherwise(LIST_LENGTH)
    months = build_served_list(MONTHS, with_value.filter(MONTHS.owns_row()))
    return rankings.filter(F.col("position") <= row_limit).unionByName(months)


def to_json_records(served_lists: DataFrame, rules: Rules) -> DataFrame:
    """Serialize each served row as a JSON object of the columns exposed under the rules, including nulls."""

    def build_record(indicator: Indicator) -> Column:
        return F.to_json(
            F.struct(*indicator.columns(rules)), {"ignoreNullFields": "false"}
        )

    endpoint = case_by_indicator(lambda indicator: F.lit(ENDPOINTS[indicator])).alias(
        "endpoint"
    )
    return served_lists.select(
        endpoint,
        "position",
        *KEY_COLUMNS,
        case_by_indicator(build_record).alias("record"),
    )


def build_chart_series(served_lists: DataFrame) -> DataFrame:
    """Return one row per chart point, with one series per ranking and two for the monthly counts."""

    def build_series_map(indicator: Indicator) -> Column:
        series = indicator.totals if indicator is MONTHS else [indicator.value]
        entries = ", ".join(f"'{name}', double({name})" for name in series)
        return F.expr(f"map({entries})")

    points = served_lists.select(
        F.col("indicator").alias("panel"),
        "position",
        case_by_indicator(_label).alias("label"),
        F.explode(case_by_indicator(build_series_map)).alias("series", "value"),
    )
    return points.select("panel", "series", "position", "label", "value")


def build_report_sections(served_lists: DataFrame) -> DataFrame:
    """Return the summary report's entries: each ranking and the earliest twelve months."""
    is_month = MONTHS.owns_row()
    return served_lists.filter(~is_month | (F.col("position") <= REPORT_MONTHS)).select(
        F.col("indicator").alias("section"),
        "position",
        *KEY_COLUMNS,
        "value",
        F.when(is_month, F.col("severe_reports")).alias("monthly_severe"),
    )


def _label(indicator: Indicator) -> Column:
    """Return the chart label: the single key, or ``drug • event`` with nulls shown as ``null``."""
    if len(indicator.keys) == 1:
        return F.col(indicator.keys[0])
    return F.concat_ws(
        " • ", *(F.coalesce(key, F.lit("null")) for key in indicator.keys)
    )
