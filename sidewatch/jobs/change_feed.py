"""Change data feed that keeps an external replica of the indicators in sync.

The destination store holds one append-only change table, which consumers upsert in ``store_version``
order. Each batch also records the source version it covers, so the next sync catches up after a
failed or missed one and no batch is written twice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidewatch.jobs.indicator_store import INDICATOR_TABLES, KEY_EXISTS, IndicatorStore
from sidewatch.operators.combine import null_safe_join
from sidewatch.operators.indicators import STACKED_KEY, STACKED_TYPES
from sidewatch.operators.overrides import clamp_counts
from sidewatch.storage.store import Delivery, Snapshot, Store, Table

INDICATOR_CHANGES = Table(
    "indicator_changes",
    "store_version int, delivery string, action string, "
    + ", ".join(f"{name} {data_type}" for name, data_type in STACKED_TYPES.items()),
)

_SOURCE_NAME = "indicator store"


def send_changes(
    store: IndicatorStore, destination: Store, delivery_name: str | None = None
) -> None:
    """Send the rows changed since the last sync, labelled with ``delivery_name``.

    A new destination receives all rows unless :func:`mark_as_synced` was called for it.
    An export resends all rows but emits no deletes for dropped keys, so start a new replica after one.
    """
    source_snapshot = store.snapshot()
    destination_snapshot = destination.snapshot()
    last_synced_version = destination_snapshot.deliveries.get(_SOURCE_NAME, 0)
    if last_synced_version < source_snapshot.version:
        metadata_columns = {
            "store_version": F.lit(source_snapshot.version),
            "delivery": F.lit(delivery_name).cast("string"),
        }
        changes = {
            INDICATOR_CHANGES: get_changed_rows(
                source_snapshot, last_synced_version
            ).withColumns(metadata_columns)
        }
        destination.add_once(
            Delivery(_SOURCE_NAME, source_snapshot.version), changes, compact=False
        )


def mark_as_synced(store: IndicatorStore, destination: Store) -> None:
    """Record that the replica is in sync with the current store version, without sending rows."""
    destination.add_once(Delivery(_SOURCE_NAME, store.snapshot().version), {})


def get_changed_rows(snapshot: Snapshot, since_version: int) -> DataFrame:
    """Return cumulative values for keys ``inserted``, ``updated`` or ``deleted`` after ``since_version``."""
    unmerged_rows = snapshot.read_unmerged(INDICATOR_TABLES)
    changed_rows = unmerged_rows.filter(F.col("changed_in") > since_version)
    if len(snapshot.segments.get(INDICATOR_TABLES.name, ())) > 1:
        changed_rows = INDICATOR_TABLES.merged(
            null_safe_join(
                unmerged_rows, changed_rows.select(*STACKED_KEY), STACKED_KEY, "semi"
            )
        )
    upsert_action = F.when(F.col("added_in") > since_version, "inserted").otherwise(
        "updated"
    )
    return clamp_counts(changed_rows).withColumn(
        "action", F.when(F.expr(KEY_EXISTS), upsert_action).otherwise("deleted")
    )
