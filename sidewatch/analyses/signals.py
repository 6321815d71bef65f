"""Signal detection: drug-event pairs reported more often than expected from the archive.

Unless stated otherwise, these analyses use reports with a non-null id, drug and event, including
duplicates. Each scans the archive once to count pairs and derives marginal totals from those counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sidewatch.functions.dates import format_month_index
from sidewatch.functions.grading import in_hospital
from sidewatch.functions.statistics import (
    MIN_SIGNAL_REPORTS,
    ContingencyTable,
    wilson_lower_bound,
)
from sidewatch.operators.combine import null_safe_join, salted_join
from sidewatch.operators.contingency import (
    MARGINS,
    compute_margin,
    count_pairs,
    filter_min_reports,
    contingency_table,
    with_margins,
)
from sidewatch.operators.indicators import HOSPITAL_PAIRS
from sidewatch.operators.normalize import (
    drop_incomplete_rows,
    hospital_reports,
    with_month_index,
)
from sidewatch.operators.serving import REPORT_PAIRS, build_served_list
from sidewatch.schema import PAIR, REPORT_COLUMNS
from sidewatch.storage.scratch import materialize


def compute_disproportionality(reports: DataFrame) -> DataFrame:
    """Compute the 2x2 table and disproportionality measures for each pair with at least three reports."""
    pairs = filter_min_reports(with_margins(count_pairs(reports)))
    cells = contingency_table()
    contingency_df = pairs.select(
        *PAIR, *(getattr(cells, name).alias(name) for name in "abcd")
    )
    table = ContingencyTable(*map(F.col, "abcd"))
    return contingency_df.withColumns(
        {
            "prr": table.prr(),
            "ror": table.ror(),
            "ror_lower": table.ror_lower(),
            "chi_square": table.chi_square(),
            "information_component": table.information_component(),
            "is_signal": table.is_signal(),
        }
    )


def compute_stratified_odds_ratios(
    reports: DataFrame, strata: Sequence[str] = ("age_group", "country")
) -> DataFrame:
    """Compute each pair's crude odds ratio and its Mantel-Haenszel odds ratio adjusted for ``strata``.

    A stratum contributes to the denominator if it contains both the drug and the event, even in
    different reports. Each pair with at least three reports is therefore joined to its drug's strata
    and filtered to those containing its event. The join output is much larger than its inputs, so
    it is aggregated in the task that produces it.
    """
    stratum = F.xxhash64(F.to_json(F.array(*strata))).alias("stratum")
    stratified_counts = materialize(
        count_pairs(reports, *strata).select(*PAIR, stratum, "pair_reports")
    )
    pairs = with_margins(compute_margin(stratified_counts, PAIR, "pair_reports"))
    crude_ratios = filter_min_reports(pairs).select(
        *PAIR,
        F.col("pair_reports").alias("overall"),
        contingency_table().odds_ratio().alias("crude_ror"),
    )

    drug_strata = null_safe_join(
        compute_margin(stratified_counts, ["drug_name", "stratum"], "drug_reports"),
        compute_margin(stratified_counts, ["stratum"], "all_reports"),
        ["stratum"],
    )
    event_strata = compute_margin(
        stratified_counts, ["adverse_event", "stratum"], "event_reports"
    )
    lookups = [
        (materialize(event_strata), ["adverse_event", "stratum"], "inner"),
        (stratified_counts, [*PAIR, "stratum"], "left"),
    ]
    pair_strata = salted_join(
        materialize(crude_ratios), materialize(drug_strata), *PAIR, lookups
    )
    pair_strata = pair_strata.fillna({"pair_reports": 0})

    table = contingency_table()
    stratum_size = F.col("all_reports")
    adjusted_ror = F.try_divide(
        F.sum(table.concordant() / stratum_size),
        F.sum(table.discordant() / stratum_size),
    )
    odds_ratios = pair_strata.groupBy(*PAIR, "overall", "crude_ror").agg(
        adjusted_ror.alias("adjusted_ror")
    )
    return odds_ratios.withColumnRenamed("overall", "pair_reports")


def detect_hospitalization_rate_signals(reports: DataFrame) -> DataFrame:
    """Return pairs whose hospitalization rate exceeds that of all known outcomes with 95% confidence."""
    pairs = materialize(
        drop_incomplete_rows(reports, "report_id", *PAIR, "outcome")
        .groupBy(*PAIR)
        .agg(
            F.count("*").alias("pair_reports"),
            F.count_if(in_hospital()).alias("hospitalization_count"),
        )
    )
    hospitalizations = F.col("hospitalization_count")
    report_count = F.col("pair_reports")
    rate_columns = {
        "hospital_share": hospitalizations / report_count,
        "share_lower": wilson_lower_bound(
            hospitalizations / report_count, report_count
        ),
        "overall_share": pairs.select(
            F.sum(hospitalizations) / F.sum(report_count)
        ).scalar(),
    }
    pair_rates = pairs.filter(hospitalizations >= MIN_SIGNAL_REPORTS).withColumns(
        rate_columns
    )
    return pair_rates.filter(F.col("share_lower") > F.col("overall_share"))


def find_first_signal_month(reports: DataFrame) -> DataFrame:
    """Find the first month each pair met the signal criteria, using reports dated up to that month.

    All months are evaluated at once from running totals, rather than by replaying the archive.
    """
    monthly_counts = materialize(count_pairs(with_month_index(reports), "month"))

    def compute_running_total(keys: Sequence[str], name: str) -> DataFrame:
        cumulative_sum = F.sum(name).over(Window.partitionBy(*keys).orderBy("month"))
        return compute_margin(monthly_counts, [*keys, "month"], name).withColumn(
            name, cumulative_sum
        )

    pair_window = Window.partitionBy(*PAIR).orderBy("month")
    cumulative_columns = {
        "pair_reports": F.sum("pair_reports").over(pair_window),
        "first_month": F.min("month").over(pair_window),
    }
    candidates = filter_min_reports(monthly_counts.withColumns(cumulative_columns))
    for name, key in MARGINS.items():
        candidates = null_safe_join(
            candidates, compute_running_total([key], name), [key, "month"]
        )
    candidates = null_safe_join(
        candidates, compute_running_total([], "all_reports"), ["month"]
    )

    table = contingency_table()
    return (
        candidates.filter(table.is_signal())
        .groupBy(*PAIR)
        .agg(
            format_month_index(F.min("first_month")).alias("first_month"),
            format_month_index(F.min("month")).alias("signal_month"),
            F.min_by("pair_reports", "month").alias("pair_reports"),
            F.min_by(table.prr(), "month").alias("prr"),
        )
    )


def detect_reporting_spikes(
    reports: DataFrame, min_reports: int = 5, min_score: float = 3
) -> DataFrame:
    """Return months in which a pair's share of all reports far exceeds its share in the prior 12 months."""
    monthly_counts = materialize(count_pairs(with_month_index(reports), "month"))

    def sum_prior_year(count_column: str, keys: Sequence[str]) -> Column:
        return F.sum(count_column).over(
            Window.partitionBy(*keys).orderBy("month").rangeBetween(-12, -1)
        )

    totals = compute_margin(monthly_counts, ["month"], "all_reports")
    totals = drop_incomplete_rows(
        totals.withColumn("all_before", sum_prior_year("all_reports", [])), "all_before"
    )
    pairs = monthly_counts.withColumn(
        "pair_before", F.zeroifnull(sum_prior_year("pair_reports", PAIR))
    )

    observed = F.col("pair_reports")
    expected = (
        F.col("pair_before").cast("double") * F.col("all_reports") / F.col("all_before")
    )
    scored = null_safe_join(
        pairs.filter(observed >= min_reports), totals, ["month"]
    ).select(
        *PAIR,
        format_month_index(F.col("month")).alias("report_month"),
        observed,
        expected.alias("expected_reports"),
        ((observed - expected) / F.sqrt(expected + 1)).alias("spike_score"),
    )
    return scored.filter(F.col("spike_score") > min_score)


def build_case_listing(reports: DataFrame, num_pairs: int = REPORT_PAIRS) -> DataFrame:
    """List the reports counted in the top hospitalization pairs. A null drug or event is a valid key."""
    hospitalizations = drop_incomplete_rows(hospital_reports(reports), "report_id")
    top_pairs = build_served_list(
        HOSPITAL_PAIRS, HOSPITAL_PAIRS.compute(hospitalizations), num_pairs
    )
    # The list of top pairs has a fixed size, so broadcast it to avoid shuffling the reports.
    cases = null_safe_join(hospitalizations, F.broadcast(top_pairs), PAIR)
    return cases.select("position", "hospitalization_count", *REPORT_COLUMNS)
