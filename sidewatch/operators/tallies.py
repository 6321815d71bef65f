"""Aggregate counts and sums from which the indicators are derived.

All measures are additive, so they can be computed per task, per file or per micro-batch and then
summed. Spark partially aggregates them before the shuffle, so a dominant drug does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sidewatch.functions.dates import month_index, format_month_index
from sidewatch.rules import Rules
from sidewatch.schema import PAIR

GRAIN_KEYS = {
    "drug": ("drug_name",),
    "event": ("adverse_event",),
    "month": ("report_month",),
    "pair": PAIR,
}

# The report columns that the aggregation reads.
AGGREGATION_INPUT_COLUMNS = (
    "report_id",
    "report_date",
    *PAIR,
    "severity",
    "outcome",
    "seriousness_score",
)

# The *_reports measures only count rows with a report id; *_rows measures also count those without.
MEASURES = {
    "n_rows": "count(*)",
    "n_reports": "count_if(has_id)",
    "n_scored": "count(seriousness_score)",
    "score_sum": "coalesce(sum(seriousness_score), 0)",
    "n_severe_rows": "count_if(severe)",
    "n_severe_reports": "count_if(severe AND has_id)",
    "n_hospital_rows": "count_if(hospital)",
    "n_hospital_reports": "count_if(hospital AND has_id)",
}


def aggregate_reports(
    reports: DataFrame,
    rules: Rules,
    grains: Sequence[str] = tuple(GRAIN_KEYS),
    per: Sequence[str] = (),
    all_pairs: bool = True,
) -> DataFrame:
    """Aggregate the reports at several grains, in one scan and one shuffle.

    Args:
        reports: Rows with the report columns, with dates as unparsed strings.
        rules: The rules for interpreting dates, severities and outcomes.
        grains: Names from ``GRAIN_KEYS``.
        per: Additional grouping columns, such as the source file.
        all_pairs: If false, the pair grain covers only hospital rows. This is sufficient for the
            indicators and removes most keys from the shuffle.

    Returns:
        The ``per`` columns, ``grain``, the grains' keys (null where unused) and the ``MEASURES``.
    """
    enriched = reports.withColumns(
        {
            "report_month": month_index(rules.read_date("report_date")),
            "has_id": F.expr("report_id IS NOT NULL"),
            "severe": rules.is_severe(),
            "hospital": rules.in_hospital(),
        }
    )
    keys = dict.fromkeys(key for grain in grains for key in GRAIN_KEYS[grain])
    if len(grains) == 1:
        grain_rows = enriched.withColumn("grain", F.lit(0))
    else:
        # Use explode because grouping sets can't filter rows out of an individual set.
        grain_rows = enriched.withColumn(
            "grain", F.expr(f"explode(sequence(0, {len(grains) - 1}))")
        )
        grain_rows = grain_rows.withColumns(
            {key: _grain_key_or_null(key, grains) for key in keys}
        )
    if "pair" in grains and not all_pairs:
        grain_rows = grain_rows.filter(f"grain <> {grains.index('pair')} OR hospital")

    measures = (
        F.expr(f"{expression} AS {name}") for name, expression in MEASURES.items()
    )
    labels = {"grain": F.expr(f"array({', '.join(map(repr, grains))})[grain]")}
    if "month" in grains:
        labels["report_month"] = format_month_index(F.col("report_month"))
    return grain_rows.groupBy(*per, "grain", *keys).agg(*measures).withColumns(labels)


def _grain_key_or_null(key: str, grains: Sequence[str]) -> Column:
    grain_indices = ", ".join(
        str(index) for index, grain in enumerate(grains) if key in GRAIN_KEYS[grain]
    )
    return F.expr(f"if(grain IN ({grain_indices}), {key}, NULL)")
