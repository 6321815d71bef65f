"""Flag follow-up reports that markedly raise a recent case's seriousness score.

A late row can precede rows that were evaluated long ago. The scores of all cases are therefore
retained, and each micro-batch re-evaluates its cases over its own time range, extended on both
sides by the escalation window.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sidewatch.analyses.cases import ESCALATION_MICROS, case_escalations, scored_lines
from sidewatch.operators.combine import null_safe_join
from sidewatch.operators.ranking import top_k_per_group
from sidewatch.storage.store import Snapshot, Store, Table
from sidewatch.streaming.runner import StreamSettings, start_incremental_writes

_CASE_SCORE_SCHEMA = "line_id bigint, report_id string, drug_name string, arrived_at timestamp, seriousness_score int"


def _merge_escalations(findings: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``earlier_score`` per line, breaking ties by latest arrival.

    Additional predecessors can only lower that score or match it with a later arrival.
    """
    order_by = ["earlier_score", F.desc("earlier_arrived_at")]
    return top_k_per_group(findings, ["line_id"], order_by, 1).drop("position")


CASE_SCORES = Table("case_scores", _CASE_SCORE_SCHEMA)
CASE_ESCALATIONS = Table(
    "case_escalations",
    f"{_CASE_SCORE_SCHEMA}, earlier_score int, earlier_arrived_at timestamp",
    merge=_merge_escalations,
)


def start_escalations(
    feed: DataFrame, store: Store, settings: StreamSettings
) -> StreamingQuery:
    """Start the query that maintains ``CASE_ESCALATIONS``: one row per escalating feed line."""
    return start_incremental_writes(
        scored_lines(feed), store, settings, _compute_table_updates
    )


def escalated_lines(store: Store) -> DataFrame:
    """Return the escalating feed lines so far, each with the earlier score that it exceeds."""
    return store.read(CASE_ESCALATIONS)


def _compute_table_updates(
    batch: DataFrame, stored: Snapshot
) -> dict[Table, DataFrame]:
    window_micros = ESCALATION_MICROS
    arrival_micros = F.unix_micros("arrived_at")
    start, end = batch.agg(F.min(arrival_micros), F.max(arrival_micros)).first()
    if start is None:
        return {}
    time_range = [
        F.timestamp_micros(F.lit(micros))
        for micros in (start - window_micros, end + window_micros)
    ]
    in_range_df = stored.read(CASE_SCORES).filter(
        F.col("arrived_at").between(*time_range)
    )
    history_df = null_safe_join(
        in_range_df, batch.select("report_id").distinct(), ["report_id"], "left_semi"
    )
    return {
        CASE_SCORES: batch,
        CASE_ESCALATIONS: case_escalations(batch.unionByName(history_df)),
    }
