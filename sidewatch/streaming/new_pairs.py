"""Detect drug-event pairs in the feed that are absent from the archive, for drugs in the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sidewatch.functions.grading import is_severe
from sidewatch.operators.normalize import drop_incomplete_rows
from sidewatch.schema import PAIR
from sidewatch.storage.history import read_matching_rows
from sidewatch.storage.store import Snapshot, Store, Table
from sidewatch.streaming.runner import StreamSettings, start_incremental_writes


def _merge_pairs(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*PAIR).agg(
        F.min("first_arrived_at").alias("first_arrived_at"),
        F.sum("total_reports").alias("total_reports"),
        F.sum("severe_reports").alias("severe_reports"),
    )


ARCHIVED_PAIRS = Table(
    "archived_pairs", "drug_name string, adverse_event string", sort_by="adverse_event"
)
NEW_PAIRS = Table(
    "new_pairs",
    "drug_name string, adverse_event string, first_arrived_at timestamp,"
    " total_reports bigint, severe_reports bigint",
    merge=_merge_pairs,
)


def start_new_pairs(
    feed: DataFrame,
    archive: DataFrame,
    catalog: DataFrame,
    store: Store,
    settings: StreamSettings,
) -> StreamingQuery:
    """Start a stream that updates ``NEW_PAIRS``. The archive is only read on the first run."""
    base_snapshot = store.snapshot()
    if not base_snapshot.has(ARCHIVED_PAIRS):
        archived_pairs = (
            archive.select(*PAIR).distinct().join(catalog, "drug_name", "left_semi")
        )
        store.commit(base_snapshot, replace={ARCHIVED_PAIRS: archived_pairs})

    def build_increments(
        batch_df: DataFrame, snapshot: Snapshot
    ) -> dict[Table, DataFrame]:
        batch_pairs = _merge_pairs(batch_df).join(catalog, "drug_name", "left_semi")
        known_pairs = read_matching_rows(
            snapshot, ARCHIVED_PAIRS, batch_df.select(*PAIR)
        )
        return {NEW_PAIRS: batch_pairs.join(known_pairs, list(PAIR), "left_anti")}

    increments = drop_incomplete_rows(feed, "report_id", *PAIR).select(
        *PAIR,
        F.col("arrived_at").alias("first_arrived_at"),
        F.lit(1).alias("total_reports"),
        F.when(is_severe(), 1).otherwise(0).alias("severe_reports"),
    )
    return start_incremental_writes(increments, store, settings, build_increments)


def new_pairs(store: Store, catalog: DataFrame) -> DataFrame:
    """Return the new pairs with drug class, manufacturer, first arrival time and report counts."""
    enriched_df = store.read(NEW_PAIRS).join(catalog, "drug_name")
    return enriched_df.select(
        *PAIR,
        "drug_class",
        "manufacturer",
        "first_arrived_at",
        "total_reports",
        "severe_reports",
    )
