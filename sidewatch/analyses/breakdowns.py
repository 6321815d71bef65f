"""Aggregations of the report archive by drug, manufacturer, drug class and demographics."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sidewatch.functions.dates import lenient_date
from sidewatch.functions.grading import (
    count_reports,
    in_hospital,
    is_severe,
    risk_score,
)
from sidewatch.operators.combine import aggregate_grouping_sets, null_safe_join
from sidewatch.operators.contingency import compute_margin, count_pairs
from sidewatch.operators.ranking import top_k_per_group, descending_order, most_frequent
from sidewatch.schema import PAIR

ROLLUP_LEVELS = {
    "total": (),
    "class": ("drug_class",),
    "class_drug": ("drug_class", "drug_name"),
    "manufacturer": ("manufacturer",),
    "manufacturer_drug": ("manufacturer", "drug_name"),
}
DEMOGRAPHIC_COLUMNS = ("age_group", "country", "source_type")

_COUNT_COLUMNS = ("total_reports", "severe_reports", "hospitalization_count")


def build_drug_profiles(reports: DataFrame) -> DataFrame:
    """Return one row per drug with its indicators, most frequent event and report date range."""
    report_date = lenient_date("report_date")
    pair_stats = reports.groupBy(*PAIR).agg(
        *_additive_measures(),
        F.count("*").alias("rows"),
        F.min(report_date).alias("first_date"),
        F.max(report_date).alias("last_date"),
    )
    drug_stats = pair_stats.groupBy("drug_name").agg(
        *_rolled_up_measures(),
        F.count("adverse_event").alias("distinct_events"),
        most_frequent(F.col("adverse_event"), F.col("rows")).alias("top_event"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    return drug_stats.select(
        "drug_name",
        *_COUNT_COLUMNS,
        risk_score().alias("custom_risk_score"),
        "distinct_events",
        "top_event",
        "first_date",
        "last_date",
    )


def top_events_per_drug(reports: DataFrame, k: int = 5) -> DataFrame:
    """Return each drug's ``k`` most reported events, with their share of the drug's complete reports."""
    pairs = count_pairs(reports)
    top_events = top_k_per_group(
        pairs, ["drug_name"], descending_order("pair_reports", PAIR), k
    )
    return null_safe_join(
        top_events, compute_margin(pairs, ["drug_name"], "drug_reports"), ["drug_name"]
    ).selectExpr(
        "drug_name",
        "position",
        "adverse_event",
        "pair_reports AS event_count",
        "pair_reports / drug_reports AS share",
    )


def compute_risk_rollup(reports: DataFrame) -> DataFrame:
    """Compute report counts, severe report counts and risk scores at each of the ``ROLLUP_LEVELS``."""
    keys = ("drug_class", "manufacturer", "drug_name")
    base_aggregates = reports.groupBy(*keys).agg(*_additive_measures())
    rollup = aggregate_grouping_sets(
        base_aggregates, ROLLUP_LEVELS, "level", _rolled_up_measures()
    )
    return rollup.select(
        "level",
        *keys,
        "total_reports",
        "severe_reports",
        "avg_seriousness",
        risk_score().alias("custom_risk_score"),
    )


def compute_demographic_breakdown(reports: DataFrame) -> DataFrame:
    """Compute counts, exact distinct cases and mean seriousness over a cube of ``DEMOGRAPHIC_COLUMNS``.

    Nearly every case belongs to a single group at the finest grain, so those counts are additive.
    Only ids that span multiple groups need a distinct count in each of the eight grouping sets.
    """
    case_groups = reports.groupBy("report_id", *DEMOGRAPHIC_COLUMNS).agg(
        *_additive_measures()
    )
    is_multi_group = F.count("*").over(Window.partitionBy("report_id")) > 1
    is_single_group = F.col("report_id").isNotNull() & F.col("scattered_id").isNull()
    base_aggregates = (
        case_groups.withColumn(
            "scattered_id", F.when(is_multi_group, F.col("report_id"))
        )
        .groupBy("scattered_id", *DEMOGRAPHIC_COLUMNS)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (*_COUNT_COLUMNS, "score_sum", "scored")
            ),
            F.count_if(is_single_group).alias("lone_cases"),
        )
    )
    distinct_cases = (F.sum("lone_cases") + F.count_distinct("scattered_id")).alias(
        "distinct_cases"
    )
    cube = aggregate_grouping_sets(
        base_aggregates,
        _cube_grouping_sets(DEMOGRAPHIC_COLUMNS),
        "grouped_by",
        [*_rolled_up_measures(), distinct_cases],
    )
    return cube.select(
        "grouped_by",
        *DEMOGRAPHIC_COLUMNS,
        *_COUNT_COLUMNS,
        "distinct_cases",
        "avg_seriousness",
    )


def _additive_measures() -> list[Column]:
    """Return aggregate expressions whose results can be summed to a coarser grain."""
    return [
        F.count("report_id").alias("total_reports"),
        count_reports(is_severe()).alias("severe_reports"),
        count_reports(in_hospital()).alias("hospitalization_count"),
        F.sum("seriousness_score").alias("score_sum"),
        F.count("seriousness_score").alias("scored"),
    ]


def _rolled_up_measures() -> list[Column]:
    mean = F.try_divide(F.sum("score_sum"), F.sum("scored"))
    return [
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        mean.alias("avg_seriousness"),
    ]


def _cube_grouping_sets(columns: Sequence[str]) -> Mapping[str, Sequence[str]]:
    sizes = range(len(columns) + 1)
    return {
        ",".join(keys) or "total": keys
        for size in sizes
        for keys in combinations(columns, size)
    }
