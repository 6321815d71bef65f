"""Approximate heavy hitter detection for drug-event pairs, without shuffling the long tail."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidewatch.operators.normalize import drop_incomplete_rows
from sidewatch.schema import PAIR

# A frequent-items sketch with m counters is off by at most 3.5 / m of the rows, in any row order.
_SKETCH_ERROR = 3.5

# Task sketches are first merged in this many groups, so that no task has to merge them all.
_MERGE_GROUPS = 256


def find_frequent_pairs(
    reports: DataFrame, min_share: float = 0.001, max_error: float = 0.0002
) -> DataFrame:
    """Return every pair with at least ``min_share`` of the complete reports, with its estimated count.

    Estimates never undercount, and overcount by at most ``max_error`` of all reports, so no pair
    with a share below ``min_share - max_error`` is returned.
    """
    num_counters = math.ceil(_SKETCH_ERROR / max_error)
    max_candidates = math.ceil(1 / (min_share - max_error))
    sketch = (
        drop_incomplete_rows(reports, "report_id", *PAIR)
        .select(
            F.to_json(F.array(*PAIR)).alias("pair"),
            F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(pair, {num_counters})").alias("sketch"),
            F.count("*").alias("reports"),
        )
        # Group by a constant: a global aggregate would fail combining zero sketches in an empty task.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("reports").alias("all_reports"),
        )
    )
    candidates = sketch.select(
        F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_candidates})")),
        "all_reports",
    )
    pair = F.from_json("item", "array<string>")
    return candidates.filter(F.col("count") / F.col("all_reports") >= min_share).select(
        *(pair[index].alias(name) for index, name in enumerate(PAIR)),
        F.col("count").alias("estimated_reports"),
        "all_reports",
    )
