"""The seven safety indicators, defined once for the batch job, the stream and the dashboards.

For all indicators, strings are compared exactly and null is a valid grouping key. Counts exclude
rows without a report id and do not deduplicate repeated ids.

Multiple indicators can be *stacked* in one DataFrame so that a single Spark job processes them all.
The ``indicator`` column holds each row's table name, and columns that a table lacks are null.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sidewatch.functions.grading import risk_score
from sidewatch.operators.normalize import hospital_reports, severe_reports
from sidewatch.operators.tallies import GRAIN_KEYS, aggregate_reports
from sidewatch.rules import BATCH, Rules

SCORE_SUM = "seriousness_sum"
RISK_SCORE = "custom_risk_score"
ROW_COUNT = "row_count"

KEY_COLUMNS = ("drug_name", "adverse_event", "report_month")
STACKED_KEY = ("indicator", *KEY_COLUMNS)
STACKED_TYPES = {
    **dict.fromkeys(STACKED_KEY, "string"),
    "total_reports": "bigint",
    "severe_reports": "bigint",
    "event_count": "bigint",
    "hospitalization_count": "bigint",
    "avg_seriousness_score": "double",
    "avg_seriousness": "double",
    RISK_SCORE: "double",
    "report_count": "bigint",
    SCORE_SUM: "double",
}

# The sum and count used to compute a mean are only exposed when running means are enabled.
_MEAN_INPUT_COLUMNS = (SCORE_SUM, "report_count")

_SCOPE_FILTERS = {"severe": severe_reports, "hospital": hospital_reports}


@dataclass(frozen=True, eq=False)
class Indicator:
    """Definition of an indicator in terms of the report aggregates.

    Attributes:
        name: The output table name.
        grain: The aggregation level; see ``GRAIN_KEYS``.
        totals: The columns that are additive across deliveries, mapped to their aggregate measures.
        value: The column used for ranking and plotting.
        scope: ``severe`` or ``hospital`` to include only keys that have such rows.
        mean: The mean seriousness column. If set, ``totals`` must hold a count and the score sum.
    """

    name: str
    grain: str
    totals: Mapping[str, str]
    value: str
    scope: str | None = None
    mean: str | None = None

    @property
    def keys(self) -> tuple[str, ...]:
        """The columns that identify a row."""
        return GRAIN_KEYS[self.grain]

    @property
    def row_measure(self) -> str:
        """The aggregate measure that counts the rows in this indicator's scope."""
        return f"n_{self.scope}_rows" if self.scope else "n_rows"

    def columns(self, rules: Rules) -> list[str]:
        """Return the columns exposed to consumers under the given rules."""
        hidden_columns = () if rules.running_means else _MEAN_INPUT_COLUMNS
        all_columns = dict.fromkeys(
            (*self.keys, *self.totals, self.mean or self.value, self.value)
        )
        return [name for name in all_columns if name not in hidden_columns]

    def owns_row(self) -> Column:
        """Return a predicate that matches this indicator's rows in a stacked DataFrame."""
        return F.expr(f"indicator = '{self.name}'")

    def pick(self, stacked: DataFrame, rules: Rules) -> DataFrame:
        """Select this indicator's rows and columns from a stacked DataFrame."""
        return stacked.filter(self.owns_row()).select(*self.columns(rules))

    def compute(self, reports: DataFrame, rules: Rules = BATCH) -> DataFrame:
        """Compute this indicator, reading only the columns and rows that it needs."""
        in_scope = _SCOPE_FILTERS[self.scope](reports, rules) if self.scope else reports
        total_exprs = (
            _cast_column_sql(measure, name) for name, measure in self.totals.items()
        )
        totals = aggregate_reports(in_scope, rules, [self.grain]).selectExpr(
            *self.keys, "n_scored", *total_exprs
        )
        labelled = totals.withColumn("indicator", F.lit(self.name))
        return with_means(labelled, [self], rules.running_means).select(
            *self.columns(rules)
        )


REPORTED_DRUGS = Indicator(
    "top_reported_drugs", "drug", {"total_reports": "n_reports"}, value="total_reports"
)
SEVERE_DRUGS = Indicator(
    "severe_reported_drugs",
    "drug",
    {"severe_reports": "n_severe_reports"},
    value="severe_reports",
    scope="severe",
)
FREQUENT_EVENTS = Indicator(
    "frequent_adverse_events",
    "event",
    {"event_count": "n_reports"},
    value="event_count",
)
# The mean covers all reports of the event. The name refers to the ranking, not to a severity filter.
SERIOUS_EVENTS = Indicator(
    "severe_adverse_events",
    "event",
    {"report_count": "n_reports", SCORE_SUM: "score_sum"},
    value="avg_seriousness_score",
    mean="avg_seriousness_score",
)
# Severe rows are counted here even without an id, so a month's severe count can exceed its total.
MONTHS = Indicator(
    "temporal_analysis",
    "month",
    {"total_reports": "n_reports", "severe_reports": "n_severe_rows"},
    value="total_reports",
)
DRUG_RISK = Indicator(
    "drug_risk_scores",
    "drug",
    {"total_reports": "n_reports", SCORE_SUM: "score_sum"},
    value=RISK_SCORE,
    mean="avg_seriousness",
)
HOSPITAL_PAIRS = Indicator(
    "hospitalization_signals",
    "pair",
    {"hospitalization_count": "n_hospital_reports"},
    value="hospitalization_count",
    scope="hospital",
)

INDICATORS = (
    REPORTED_DRUGS,
    SEVERE_DRUGS,
    FREQUENT_EVENTS,
    SERIOUS_EVENTS,
    MONTHS,
    DRUG_RISK,
    HOSPITAL_PAIRS,
)
COUNT_INDICATORS = (REPORTED_DRUGS, SEVERE_DRUGS, FREQUENT_EVENTS, HOSPITAL_PAIRS)
TOTAL_COLUMNS = tuple(
    dict.fromkeys(name for indicator in INDICATORS for name in indicator.totals)
)
DERIVED_COLUMNS = (SERIOUS_EVENTS.mean, DRUG_RISK.mean, RISK_SCORE)


def compute_indicators(
    reports: DataFrame,
    rules: Rules = BATCH,
    indicators: Sequence[Indicator] = INDICATORS,
    count_rows: bool = False,
) -> DataFrame:
    """Compute the stacked indicators, with all ``STACKED_TYPES`` columns, in one scan and one shuffle.

    If ``count_rows`` is set, add ``row_count``: the number of in-scope rows per key, with or without an id.
    """
    grains = list(dict.fromkeys(indicator.grain for indicator in indicators))
    aggregates = aggregate_reports(reports, rules, grains, all_pairs=False)

    def build_name_sql(indicator: Indicator) -> str:
        return f"if(grain = '{indicator.grain}' AND {indicator.row_measure} > 0, '{indicator.name}', NULL)"

    names_sql = ", ".join(map(build_name_sql, indicators))
    exploded = aggregates.selectExpr("*", f"explode(array({names_sql})) AS indicator")

    def build_source_sql(name: str) -> str:
        cases = [
            f"WHEN '{i.name}' THEN {i.totals[name]}"
            for i in indicators
            if name in i.totals
        ]
        if cases:
            return f"CASE indicator {' '.join(cases)} END"
        return name if name in exploded.columns else "NULL"

    columns = [_cast_column_sql(build_source_sql(name), name) for name in STACKED_TYPES]
    if count_rows:
        count_cases = (
            f"WHEN '{indicator.name}' THEN {indicator.row_measure}"
            for indicator in indicators
        )
        columns.append(f"CASE indicator {' '.join(count_cases)} END AS {ROW_COUNT}")
    totals = exploded.filter("indicator IS NOT NULL").selectExpr(*columns, "n_scored")
    return with_means(totals, indicators, rules.running_means).drop("n_scored")


def with_means(
    totals: DataFrame, indicators: Sequence[Indicator], running_means: bool = True
) -> DataFrame:
    """Derive the means and the risk score from stacked totals. See ``Rules.running_means``."""
    for indicator in indicators:
        if indicator.mean:
            count_col, _ = indicator.totals
            running_mean_sql = (
                f"if({count_col} = 0, 0D, try_divide({SCORE_SUM}, {count_col}))"
            )
            mean_sql = (
                running_mean_sql
                if running_means
                else f"try_divide({SCORE_SUM}, n_scored)"
            )
            totals = totals.withColumn(
                indicator.mean, F.when(indicator.owns_row(), F.expr(mean_sql))
            )
    return (
        totals.withColumn(RISK_SCORE, risk_score())
        if DRUG_RISK in indicators
        else totals
    )


def case_by_indicator(build_column: Callable[[Indicator], Column]) -> Column:
    """Build a column that selects the expression for each stacked row's indicator."""
    return F.coalesce(
        *(
            F.when(indicator.owns_row(), build_column(indicator))
            for indicator in INDICATORS
        )
    )


def indicator_value() -> Column:
    """Return the ranking value of each stacked row as a double."""
    cases = " ".join(
        f"WHEN '{indicator.name}' THEN double({indicator.value})"
        for indicator in INDICATORS
    )
    return F.expr(f"CASE indicator {cases} END")


def get_visible_columns(
    rules: Rules, indicators: Sequence[Indicator] = INDICATORS
) -> list[str]:
    """Return the stacked columns exposed to consumers for the given rules and indicators."""
    visible_columns = {"indicator"}.union(
        *(indicator.columns(rules) for indicator in indicators)
    )
    return [name for name in STACKED_TYPES if name in visible_columns]


def _cast_column_sql(expression: str, name: str) -> str:
    return f"CAST({expression} AS {STACKED_TYPES[name]}) AS {name}"
