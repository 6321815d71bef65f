"""Mine frequent patterns of drug, event, age, country and source type associated with hospitalization."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidewatch.analyses.breakdowns import DEMOGRAPHIC_COLUMNS
from sidewatch.functions.grading import in_hospital
from sidewatch.functions.statistics import product_at_least
from sidewatch.operators.combine import null_safe_join, sum_by
from sidewatch.operators.normalize import drop_incomplete_rows
from sidewatch.schema import PAIR
from sidewatch.storage.scratch import materialize

PATTERN_COLUMNS = (*PAIR, *DEMOGRAPHIC_COLUMNS)


def hospitalization_patterns(
    reports: DataFrame,
    min_hospitalizations: int = 5,
    min_support: Fraction = Fraction(1, 1000),
    min_lift: Fraction = Fraction(3, 2),
) -> DataFrame:
    """Return frequent patterns whose hospitalization rate is at least ``min_lift`` times the overall rate.

    A pattern fixes some of the ``PATTERN_COLUMNS`` and uses null as a wildcard for the rest. It is
    frequent if it matches at least ``min_hospitalizations`` hospitalization reports and at least
    ``min_support`` of all such reports.

    Each report matches up to 31 patterns, nearly all of them rare. A pattern can only be frequent
    if its drug-event prefix is, and at most ``3 / min_support`` prefixes are frequent. Those are
    found first, and only they are expanded by demographics (Apriori pruning).
    """
    match_count = F.col("matching_reports")
    hospitalizations = F.col("hospitalization_count")
    known_outcomes = drop_incomplete_rows(reports, "report_id", "outcome").select(
        *PATTERN_COLUMNS,
        F.lit(1).alias("matching_reports"),
        in_hospital().cast("int").alias("hospitalization_count"),
    )
    hospital_pairs = sum_by(
        known_outcomes.filter(hospitalizations > 0).drop(*DEMOGRAPHIC_COLUMNS), PAIR
    )
    prefixes = materialize(sum_by(_expand_with_wildcards(hospital_pairs, *PAIR), PAIR))
    total_hospitalizations = prefixes.agg(F.max(hospitalizations)).first()[0] or 0
    is_frequent = hospitalizations >= max(
        min_hospitalizations, math.ceil(total_hospitalizations * min_support)
    )

    expanded = _expand_with_wildcards(known_outcomes, *PAIR)
    candidates = null_safe_join(
        expanded, F.broadcast(prefixes.filter(is_frequent)), PAIR, "left_semi"
    )
    pattern_counts = sum_by(
        _expand_with_wildcards(
            sum_by(candidates, PATTERN_COLUMNS), *DEMOGRAPHIC_COLUMNS
        ),
        PATTERN_COLUMNS,
    )
    patterns = materialize(pattern_counts.filter(is_frequent))

    total_reports = patterns.agg(F.max(match_count)).first()[0] or 1
    meets_min_lift = product_at_least(
        [hospitalizations, total_reports, min_lift.denominator],
        [match_count, total_hospitalizations, min_lift.numerator],
    )
    return patterns.filter(
        meets_min_lift & F.coalesce(*PATTERN_COLUMNS).isNotNull()
    ).withColumns(
        {
            "confidence": hospitalizations / match_count,
            "lift": hospitalizations
            / match_count
            / (total_hospitalizations / total_reports),
        }
    )


def _expand_with_wildcards(df: DataFrame, *columns: str) -> DataFrame:
    """Explode each row into every combination of original values and null wildcards in ``columns``.

    Existing nulls already act as wildcards and produce no extra rows.
    """
    for name in columns:
        wildcard_only = F.array(F.lit(None).cast("string"))
        choices = F.when(F.col(name).isNull(), wildcard_only).otherwise(
            F.array(name, F.lit(None))
        )
        df = df.withColumn(name, F.explode(choices))
    return df
