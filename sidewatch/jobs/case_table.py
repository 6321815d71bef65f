"""Maintain the current reports table by upserting the latest version of each case."""

from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidewatch.analyses.cases import current_versions
from sidewatch.operators.combine import null_safe_join, union_all
from sidewatch.schema import ARRIVAL_ORDER, REPORT_COLUMNS, REPORT_SCHEMA, to_ddl
from sidewatch.storage.scratch import cached
from sidewatch.storage.store import Delivery, Store, Table


def _split_versioned_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into versioned feed rows and unversioned rows (archive rows and rows without an id)."""
    is_versioned = F.col("report_id").isNotNull() & F.col("line_id").isNotNull()
    return rows.filter(is_versioned), rows.filter(~is_versioned)


def _drop_older_versions(rows: DataFrame) -> DataFrame:
    """Keep the latest feed row for each case, plus all unversioned rows."""
    versioned, unversioned = _split_versioned_rows(rows)
    return union_all([unversioned, current_versions(versioned)])


def _keep_current_records(rows: DataFrame) -> DataFrame:
    """Keep each case's latest feed row (or its archive rows if it has none), plus rows without an id."""
    versioned, unversioned = _split_versioned_rows(rows)
    # Selecting these ids from the deduplicated rows would make Spark rank all versions a second time.
    feed_ids = (
        versioned.select("report_id").distinct().withColumn("replaced", F.lit(True))
    )
    # Avoid an anti join: Spark would run it, and recompute the ids, for both the stored and the new rows.
    retained = null_safe_join(unversioned, feed_ids, ["report_id"], "left").filter(
        "replaced IS NULL"
    )
    return union_all([retained.drop("replaced"), current_versions(versioned)])


# The arrival columns (null for archive rows) are stored so deliveries can be applied in any order.
CURRENT_REPORTS = Table(
    "current_reports",
    f"{to_ddl(REPORT_SCHEMA)}, arrived_at timestamp, line_id bigint",
    merge=_keep_current_records,
    partial_merge=_drop_older_versions,
)


def load_archive(store: Store, reports: DataFrame) -> None:
    """Overwrite the table with the archive rows, including duplicates, and reset delivery tracking."""
    rows = reports.select(
        *REPORT_COLUMNS,
        F.lit(None).cast("timestamp").alias("arrived_at"),
        F.lit(None).cast("bigint").alias("line_id"),
    )
    store.commit(
        store.snapshot(), replace={CURRENT_REPORTS: rows}, forget_deliveries=True
    )


def upsert_delivery(
    store: Store, feed: DataFrame, delivery: Delivery, cache: bool = True
) -> None:
    """Upsert feed rows by report id. Reapplying a delivery is a no-op.

    The rows are read more than once. Set ``cache=False`` if the input is already cached.
    """
    rows = feed.select(*REPORT_COLUMNS, *ARRIVAL_ORDER)
    with cached(rows) if cache else nullcontext():
        store.add_once(delivery, {CURRENT_REPORTS: rows})
