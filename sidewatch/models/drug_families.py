"""Cluster drugs by adverse event profile using k-means.

Misspellings make the number of distinct events grow with the archive, which rules out MLlib's dense
centroids. Profiles and centroids are kept as sparse tables, and Lloyd's algorithm runs as joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidewatch.analyses.similarity import build_event_profiles
from sidewatch.operators.combine import (
    null_safe_join,
    repartition_for_compute,
    union_all,
)
from sidewatch.operators.ranking import top_k
from sidewatch.storage.scratch import broadcast_if_small

# Squared distances within this tolerance are treated as equal, to allow for rounding error.
_FLOAT_TOLERANCE = 1e-14


def cluster_drugs(
    reports: DataFrame,
    catalog: DataFrame,
    num_clusters: int = 20,
    convergence_threshold: float = 0.04,
) -> DataFrame:
    """Return each profiled drug's ``cluster_id`` and its ``distance`` to that cluster's centroid.

    Stops once the fraction of drugs closer to another centroid is at most ``convergence_threshold``.
    """
    profiles = build_event_profiles(reports, catalog)
    assignments = _compute_centroid_distances(
        profiles, _initialize_clusters(profiles, num_clusters)
    )
    needs_reassignment = (
        F.col("nearest_square") < F.col("own_square") - _FLOAT_TOLERANCE
    )
    while (
        assignments.agg(F.avg(needs_reassignment.cast("int"))).first()[0] or 0
    ) > convergence_threshold:
        assignments = _compute_centroid_distances(
            profiles, assignments.withColumn("cluster_id", F.col("nearest"))
        )
    distance = F.when(
        F.col("own_square") > _FLOAT_TOLERANCE, F.sqrt("own_square")
    ).otherwise(0.0)
    return assignments.select(
        "drug_name", "total_reports", "cluster_id", distance.alias("distance")
    )


def _initialize_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Seed a cluster for each of the highest-variance events.

    Each drug is assigned to the seed event for which its weight most exceeds the mean.
    """
    num_drugs = profiles.select(F.count_distinct("drug_name")).scalar()
    weight = F.col("weight")
    mean = F.col("total") / num_drugs
    event_stats = (
        profiles.groupBy("adverse_event")
        .agg(F.sum(weight).alias("total"), F.sum(weight**2).alias("squares"))
        .withColumns({"mean": mean, "variance": F.col("squares") / num_drugs - mean**2})
    )
    seed_events = F.broadcast(
        top_k(event_stats, "variance", ["adverse_event"], num_clusters)
    )
    best_seed_rank = F.max(F.struct(weight - F.col("mean"), "position"))["position"]
    return broadcast_if_small(
        profiles.join(seed_events, "adverse_event", "left")
        .groupBy("drug_name", "total_reports")
        .agg(F.zeroifnull(best_seed_rank - 1).alias("cluster_id"))
    )


def _compute_centroid_distances(
    profiles: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Compute each drug's squared distance to its assigned centroid and to the ``nearest`` one.

    For a unit-length profile p and a centroid c, this is (1 + |c|^2) - 2 * dot(p, c). The norm term
    (1 + |c|^2) enters the sum through a null event added to every drug, so centroids that share no
    events with a drug are still considered.
    """
    cluster_sizes = F.broadcast(assignments.groupBy("cluster_id").count())
    centroids = (
        null_safe_join(
            profiles, assignments.select("drug_name", "cluster_id"), ["drug_name"]
        )
        .join(cluster_sizes, "cluster_id")
        .groupBy(F.col("cluster_id").alias("centre"), "adverse_event")
        .agg(F.sum(F.col("weight") / F.col("count")).alias("mean"))
    )
    cross_terms = centroids.select(
        "centre", "adverse_event", (-2 * F.col("mean")).alias("term")
    )
    norm_terms = centroids.groupBy("centre").agg(
        (1 + F.sum(F.col("mean") ** 2)).alias("term")
    )
    terms = broadcast_if_small(union_all([cross_terms, norm_terms]))
    augmented_profiles = union_all(
        [profiles, assignments.select("drug_name", F.lit(1.0).alias("weight"))]
    )
    squared_distances = (
        null_safe_join(
            repartition_for_compute(augmented_profiles, "drug_name"),
            terms,
            ["adverse_event"],
        )
        .groupBy("drug_name", "centre")
        .agg(F.sum(F.col("weight") * F.col("term")).alias("square"))
    )
    return broadcast_if_small(
        squared_distances.join(assignments, "drug_name")
        .groupBy("drug_name", "total_reports", "cluster_id")
        .agg(
            F.max(
                F.when(F.col("centre") == F.col("cluster_id"), F.col("square"))
            ).alias("own_square"),
            F.min("square").alias("nearest_square"),
            F.min(F.struct("square", "centre"))["centre"].alias("nearest"),
        )
    )
