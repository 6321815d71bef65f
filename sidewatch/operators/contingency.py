"""Drug-event pair counts and marginal totals for building 2x2 contingency tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidewatch.functions.statistics import MIN_SIGNAL_REPORTS, ContingencyTable
from sidewatch.operators.combine import null_safe_join
from sidewatch.operators.normalize import drop_incomplete_rows
from sidewatch.schema import PAIR

MARGINS = {"drug_reports": "drug_name", "event_reports": "adverse_event"}


def count_pairs(reports: DataFrame, *extra_keys: str) -> DataFrame:
    """Count ``pair_reports`` per pair and ``extra_keys``, skipping rows missing an ID, drug or event."""
    complete_reports = drop_incomplete_rows(reports, "report_id", *PAIR)
    return complete_reports.groupBy(*PAIR, *extra_keys).agg(
        F.count("*").alias("pair_reports")
    )


def compute_margin(
    counts: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Sum ``pair_reports`` by ``keys`` into ``output_col``."""
    return counts.groupBy(*keys).agg(F.sum("pair_reports").alias(output_col))


def with_margins(pairs: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ``drug_reports``, ``event_reports`` and ``all_reports``, overall or within groups."""
    df = pairs
    for name, key in MARGINS.items():
        df = null_safe_join(
            df, compute_margin(pairs, [*within, key], name), [*within, key]
        )
    if within:
        return null_safe_join(df, compute_margin(pairs, within, "all_reports"), within)
    return df.withColumn(
        "all_reports", compute_margin(pairs, [], "all_reports").scalar()
    )


def filter_min_reports(pairs: DataFrame) -> DataFrame:
    """Keep pairs that meet the minimum report count for a signal."""
    return pairs.filter(F.col("pair_reports") >= MIN_SIGNAL_REPORTS)


def contingency_table() -> ContingencyTable:
    """Build the 2x2 contingency table from a row's pair count and three marginal totals."""
    return ContingencyTable(
        a=F.expr("pair_reports"),
        b=F.expr("drug_reports - pair_reports"),
        c=F.expr("event_reports - pair_reports"),
        d=F.expr("all_reports - drug_reports - event_reports + pair_reports"),
    )
