"""Similarity between catalog drugs, based on their adverse event profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidewatch.operators.combine import null_safe_join
from sidewatch.operators.contingency import count_pairs
from sidewatch.operators.cosine import nearest_neighbours
from sidewatch.schema import PAIR
from sidewatch.storage.scratch import materialize

MIN_PROFILE_REPORTS = 10


def build_event_profiles(
    reports: DataFrame, catalog: DataFrame, min_reports: int = MIN_PROFILE_REPORTS
) -> DataFrame:
    """Build an L2-normalized event count vector for each catalog drug with at least ``min_reports`` reports.

    The result is materialized, with one row per drug and event holding its ``weight`` and the
    drug's ``total_reports``.
    """
    pairs = count_pairs(reports)
    count = F.col("pair_reports")
    drug_stats = (
        pairs.groupBy("drug_name")
        .agg(
            F.sum(count).alias("total_reports"), F.sqrt(F.sum(count**2)).alias("length")
        )
        .filter(F.col("total_reports") >= min_reports)
        .join(catalog.select("drug_name"), "drug_name")
    )
    weight = (count / F.col("length")).alias("weight")
    return materialize(
        null_safe_join(pairs, drug_stats, ["drug_name"]).select(
            *PAIR, weight, "total_reports"
        )
    )


def similar_drugs(reports: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """Return each profiled drug's ``k`` nearest neighbours by cosine similarity of event profiles."""
    vectors = (
        build_event_profiles(reports, catalog)
        .select(*PAIR, "weight")
        .toDF("item", "feature", "weight")
    )
    neighbours = nearest_neighbours(vectors, k)
    return neighbours.toDF(
        "drug_name", "position", "similar_drug", "similarity", "shared_events"
    )
