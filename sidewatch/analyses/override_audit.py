"""Audit manual risk overrides: the computed score each one replaced and how long it was in effect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidewatch.operators.combine import null_safe_join, union_all
from sidewatch.operators.overrides import (
    RISK_OVERRIDE,
    accepted_requests,
    check_requests,
)
from sidewatch.operators.sequences import (
    LONG_SEQUENCE_ROWS,
    Sequences,
    running_sum,
    next_non_null,
)
from sidewatch.storage.scratch import materialize


def audit_risk_overrides(
    requests: DataFrame, feed: DataFrame, long_sequence_rows: int = LONG_SEQUENCE_ROWS
) -> DataFrame:
    """Return one row per accepted risk override request.

    ``computed_score`` is the score from the feed alone as of the request time. An override ends
    at the drug's next feed arrival (``ended_by`` is ``feed``) or, if strictly earlier, at its next
    request (``override``). Requests and arrivals are unioned into one timeline per drug and scored
    from running totals, which avoids joining each request to all of its drug's reports.
    """
    accepted = materialize(accepted_requests(check_requests(requests), RISK_OVERRIDE))
    arrivals = feed.groupBy("drug_name", "arrived_at").agg(
        F.count("*").alias("rows"),
        F.count("report_id").alias("reports"),
        F.sum("seriousness_score").alias("score"),
    )
    overridden_drugs = accepted.select("drug_name").distinct()
    timeline = union_all(
        [
            null_safe_join(arrivals, overridden_drugs, ["drug_name"], "left_semi"),
            accepted,
        ]
    )
    timeline = materialize(
        timeline.withColumn("time", F.coalesce("arrived_at", "received_at"))
    )

    # Arrivals have a null request_id, so they sort before requests with the same timestamp.
    scanned = Sequences.of(
        timeline, ["drug_name"], ["time", "request_id"], long_sequence_rows
    ).scan(
        rows_so_far=running_sum(F.col("rows")),
        reports_so_far=running_sum(F.col("reports")),
        score_so_far=running_sum(F.col("score")),
        next_arrival=next_non_null(F.col("arrived_at")),
        next_request=next_non_null(F.col("received_at")),
    )
    computed_score = F.when(F.col("reports_so_far") > 0, F.col("score_so_far")).when(
        F.col("rows_so_far") > 0, 0
    )
    ended_at = F.least("next_arrival", "next_request")
    ended_by = F.when(ended_at == F.col("next_arrival"), "feed").when(
        ended_at.isNotNull(), "override"
    )
    return scanned.rows.filter(F.col("request_id").isNotNull()).select(
        "request_id",
        "drug_name",
        "received_at",
        F.col("custom_risk_score").alias("override_score"),
        computed_score.cast("double").alias("computed_score"),
        ended_at.alias("ended_at"),
        ended_by.alias("ended_by"),
    )
