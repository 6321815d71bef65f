"""Sensitivity analyses for signal detection, using alternative comparators and datasets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidewatch.functions.statistics import ContingencyTable
from sidewatch.operators.combine import null_safe_join
from sidewatch.operators.contingency import (
    count_pairs,
    filter_min_reports,
    contingency_table,
    with_margins,
)
from sidewatch.operators.ranking import top_k_per_group, descending_order
from sidewatch.schema import PAIR
from sidewatch.storage.scratch import materialize


def detect_within_class_signals(reports: DataFrame, catalog: DataFrame) -> DataFrame:
    """Screen each catalog drug's pairs using only other drugs in the same class as comparators.

    Drugs in a class treat similar patients and share class effects, so any remaining signal is
    specific to the drug.
    """
    catalog_pairs = count_pairs(reports).join(
        catalog.select("drug_name", "drug_class"), "drug_name"
    )
    table = contingency_table()
    return filter_min_reports(
        with_margins(materialize(catalog_pairs), within=["drug_class"])
    ).select(
        "drug_class",
        *PAIR,
        "pair_reports",
        F.col("all_reports").alias("class_reports"),
        table.prr().alias("prr"),
        table.is_signal().alias("is_signal"),
    )


def detect_masked_signals(reports: DataFrame) -> DataFrame:
    """Return pairs that become signals when the event's most reported drug is excluded as a comparator.

    A drug heavily reported for an event inflates its background rate, masking signals for other drugs.
    """
    pairs = materialize(filter_min_reports(with_margins(count_pairs(reports))))
    top_drugs = top_k_per_group(
        pairs, ["adverse_event"], descending_order("pair_reports", PAIR), 1
    )
    masking_drugs = top_drugs.selectExpr(
        "adverse_event",
        "drug_name AS masking_drug",
        "pair_reports AS mask_with_event",
        "drug_reports - pair_reports AS mask_without_event",
    )
    table = contingency_table()
    unmasked = ContingencyTable(
        table.a,
        table.b,
        table.c - F.col("mask_with_event"),
        table.d - F.col("mask_without_event"),
    )
    candidates = null_safe_join(pairs, masking_drugs, ["adverse_event"]).filter(
        "drug_name <> masking_drug"
    )
    return candidates.filter(unmasked.is_signal() & ~table.is_signal()).select(
        *PAIR,
        "pair_reports",
        "masking_drug",
        table.prr().alias("prr"),
        unmasked.prr().alias("unmasked_prr"),
    )


def check_signal_replication(archive: DataFrame, feed: DataFrame) -> DataFrame:
    """Detect signals in the archive and the feed separately, and compare the results.

    ``status`` is ``replicated`` for a signal in both, ``emerging`` for feed only, and
    ``unreplicated`` for archive only. A dataset's metrics are null where it has no signal.
    """

    def detect_signals(reports: DataFrame, prefix: str) -> DataFrame:
        table = contingency_table()
        signals = filter_min_reports(with_margins(count_pairs(reports))).filter(
            table.is_signal()
        )
        return signals.select(
            *PAIR,
            table.a.alias(f"{prefix}_reports"),
            table.prr().alias(f"{prefix}_prr"),
        )

    status = (
        F.when(F.col("archive_reports").isNull(), "emerging")
        .when(F.col("feed_reports").isNull(), "unreplicated")
        .otherwise("replicated")
    )
    joined = detect_signals(archive, "archive").join(
        detect_signals(feed, "feed"), list(PAIR), "full"
    )
    return joined.withColumn("status", status)
