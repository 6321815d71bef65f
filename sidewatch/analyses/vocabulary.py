"""Fuzzy matching of drug and event names, and validation against the drug catalog.

Reports are aggregated by spelling first, so matching only runs on distinct names.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidewatch.functions.grading import risk_score
from sidewatch.functions.text import sha256_digest, normalize_text
from sidewatch.operators.combine import null_safe_join, union_all
from sidewatch.operators.components import connected_components
from sidewatch.operators.edit_distance import near_matches, one_edit_links
from sidewatch.operators.indicators import FREQUENT_EVENTS, REPORTED_DRUGS
from sidewatch.operators.normalize import drop_incomplete_rows
from sidewatch.operators.ranking import top_k_per_group, most_frequent
from sidewatch.operators.tallies import aggregate_reports
from sidewatch.rules import BATCH
from sidewatch.storage.scratch import materialize

MAX_EDITS = 2


def match_drug_names(
    reports: DataFrame, catalog: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Match each reported spelling to the closest catalog name, ignoring case and surrounding spaces.

    ``candidates`` counts the catalog names at that edit ``distance``: more than one means the
    match is ambiguous, and 0 means no name is within ``max_edits``.
    """
    return _with_catalog_matches(
        REPORTED_DRUGS.compute(drop_incomplete_rows(reports, "drug_name")),
        catalog,
        max_edits,
    )


def _with_catalog_matches(
    counts: DataFrame, catalog: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    spellings = materialize(counts.withColumn("text", normalize_text("drug_name")))
    catalog_names = catalog.select(
        normalize_text("drug_name").alias("entry"), "drug_name"
    )
    matches = near_matches(
        spellings.select("text").distinct(),
        catalog_names.select("entry").distinct(),
        max_edits,
    )
    by_distance = (
        matches.join(catalog_names, "entry")
        .groupBy("text", "distance")
        .agg(F.min("drug_name").alias("catalog_name"), F.count("*").alias("candidates"))
    )
    best_matches = top_k_per_group(by_distance, ["text"], ["distance"], 1)
    return null_safe_join(spellings, best_matches, ["text"], "left").select(
        *counts.columns,
        "catalog_name",
        "distance",
        F.zeroifnull("candidates").alias("candidates")
    )


def risk_by_catalog_name(reports: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the risk table for catalog drugs, including reports with misspelled drug names.

    A spelling is attributed to a drug only if the match is unambiguous. ``recovered_reports``
    counts the reports that the standard risk table groups under a different spelling.
    """
    counts = aggregate_reports(
        drop_incomplete_rows(reports, "drug_name"), BATCH, ["drug"]
    )
    counts = counts.select("drug_name", "n_reports", "n_scored", "score_sum")
    unambiguous_matches = _with_catalog_matches(counts, catalog).filter(
        "candidates = 1"
    )
    drug_totals = unambiguous_matches.groupBy("catalog_name").agg(
        F.count("*").alias("spellings"),
        F.sum("n_reports").alias("total_reports"),
        F.expr("sum(if(drug_name = catalog_name, 0, n_reports))").alias(
            "recovered_reports"
        ),
        F.try_divide(F.sum("score_sum"), F.sum("n_scored")).alias("avg_seriousness"),
    )
    return drug_totals.withColumn("custom_risk_score", risk_score())


def cluster_event_spellings(reports: DataFrame) -> DataFrame:
    """Cluster event terms linked by chains of single edits, preferring each cluster's most frequent term.

    Case and surrounding spaces are ignored. A term with no neighbours forms a singleton cluster.
    """
    counts = FREQUENT_EVENTS.compute(drop_incomplete_rows(reports, "adverse_event"))
    terms = materialize(counts.withColumn("text", normalize_text("adverse_event")))
    components = connected_components(one_edit_links(terms.select("text").distinct()))
    members = null_safe_join(
        terms.withColumn("node", sha256_digest("text")), components, ["node"], "left"
    ).select(
        "adverse_event", "event_count", F.coalesce("component", "node").alias("cluster")
    )
    clusters = members.groupBy("cluster").agg(
        most_frequent(F.col("adverse_event"), F.col("event_count")).alias(
            "preferred_event"
        ),
        F.count("*").alias("cluster_terms"),
        F.sum("event_count").alias("cluster_reports"),
    )
    return null_safe_join(members, clusters, ["cluster"]).drop("cluster")


def find_catalog_conflicts(reports: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each drug's catalog status and its counts of class and manufacturer mismatches."""
    report_counts = (
        drop_incomplete_rows(reports, "drug_name")
        .groupBy("drug_name", "drug_class", "manufacturer")
        .agg(F.count("*").alias("rows"))
    )
    zero_counts = catalog.select("drug_name", F.lit(0).alias("rows"))
    catalog_lookup = catalog.withColumnsRenamed(
        {"drug_class": "listed_class", "manufacturer": "listed_maker"}
    )

    row_count = F.col("rows")
    manufacturer = F.col("manufacturer")
    is_class_mismatch = F.col("drug_class") != F.col("listed_class")
    by_manufacturer = (
        union_all([report_counts, zero_counts])
        .join(catalog_lookup, "drug_name", "left")
        .groupBy(
            "drug_name",
            F.col("listed_class").isNotNull().alias("is_listed"),
            F.when(manufacturer != F.col("listed_maker"), manufacturer).alias(
                "other_maker"
            ),
        )
        .agg(
            F.sum(row_count).alias("rows"),
            F.sum(F.when(is_class_mismatch, row_count).otherwise(0)).alias(
                "class_conflicts"
            ),
        )
    )

    is_listed = F.col("is_listed")
    other_manufacturer = F.col("other_maker")
    status = (
        F.when(~is_listed, "unlisted")
        .when(F.sum(row_count) == 0, "unreported")
        .otherwise("listed")
    )
    manufacturer_conflicts = F.sum(
        F.when(other_manufacturer.isNotNull(), row_count).otherwise(0)
    )
    by_drug = by_manufacturer.groupBy("drug_name", "is_listed").agg(
        status.alias("status"),
        F.sum(row_count).alias("row_count"),
        F.when(is_listed, F.sum("class_conflicts")).alias("class_conflicts"),
        F.when(is_listed, manufacturer_conflicts).alias("manufacturer_conflicts"),
        most_frequent(other_manufacturer, row_count).alias("other_manufacturer"),
    )
    return by_drug.drop("is_listed")
