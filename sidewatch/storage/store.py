"""Parquet tables with atomic multi-table commits, applied exactly once per input batch.

Plain Parquet has neither upserts nor transactions, and the jobs need both. Each change is therefore
written to a new directory, a *segment*. A small versioned commit manifest then lists the segments
that make up each table and the input batches (*deliveries*) they contain::

    <store>/_commits/0000000007/note
    <store>/drug_risk_scores/segment=7-3f2a.../part-....parquet

A job that fails before writing its manifest leaves the tables unchanged. One that fails afterwards
finds its delivery recorded and skips it. If two jobs try to commit the same version, one retries.
"""

import json
import uuid
from collections import deque
from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property, wraps
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sidewatch.storage.files import Folder
from sidewatch.storage.parallel import run_in_parallel
from sidewatch.storage.scratch import create_scratch_folder

SMALL_SEGMENT_BYTES = 1 << 20
READABLE_COMMITS = 100
COMMIT_ATTEMPTS = 20


def retry_on_conflict(change: Callable[..., None]) -> Callable[..., None]:
    """Retry a function that takes a snapshot and commits, if another job commits in between."""

    @wraps(change)
    def wrapper(*args, **kwargs) -> None:
        for _ in range(COMMIT_ATTEMPTS - 1):
            with suppress(FileExistsError):
                return change(*args, **kwargs)
        return change(*args, **kwargs)

    return wrapper


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    Attributes:
        name: Table name within the store.
        columns: Schema as a DDL string.
        merge: Combines rows that share a key, turning appends into upserts. Merging incrementally
            must give the same result as merging all at once. Without it, rows are appended.
        partition_by: Partition columns within each segment.
        sort_by: Column by which each file is sorted, to speed up selective lookups.
        partial_merge: The part of ``merge`` worth applying when new rows are written as their own
            segment alongside existing ones. The full merge then runs on read anyway.
    """

    name: str
    columns: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    partition_by: tuple[str, ...] = ()
    sort_by: str | None = None
    partial_merge: Callable[[DataFrame], DataFrame] | None = None

    @cached_property
    def schema(self) -> StructType:
        """The schema parsed from the ``columns`` DDL."""
        return StructType.fromDDL(self.columns)

    def conformed(self, df: DataFrame) -> DataFrame:
        """Conform the DataFrame to the table's schema, filling missing columns with nulls."""
        return df.to(self.schema)

    def merged(self, df: DataFrame) -> DataFrame:
        """Merge rows by key and conform the result. No-op if the table has no merge function."""
        return self.conformed(self.merge(df)) if self.merge else df


class Delivery(NamedTuple):
    """Idempotency key of an input batch: a source name and an optional increasing sequence number."""

    source: str
    number: int = 0


class Segment(NamedTuple):
    """One data directory of a table, and its size in bytes."""

    folder: str
    size: int


@dataclass(frozen=True)
class Snapshot:
    """All tables of a store as of one commit. Version 0 is the empty store."""

    store: "Store"
    version: int
    segments: Mapping[str, list[Segment]]
    deliveries: Mapping[str, int]

    def contains(self, delivery: Delivery) -> bool:
        """Return whether the delivery has been committed."""
        return self.deliveries.get(delivery.source, -1) >= delivery.number

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written."""
        return table.name in self.segments

    def is_large(self, table: Table) -> bool:
        """Return whether the table's total size exceeds the store's ``small_segment_bytes``."""
        total_bytes = sum(segment.size for segment in self.segments.get(table.name, ()))
        return total_bytes > self.store.small_segment_bytes

    def read(self, table: Table) -> DataFrame:
        """Read the table, merging its segments. The result is empty if it was never written."""
        df = self.read_unmerged(table)
        return table.merged(df) if len(self.segments.get(table.name, ())) > 1 else df

    def read_unmerged(self, table: Table) -> DataFrame:
        """Read all segments without merging, so callers can filter by key before they merge."""
        return self.store.scan(table, self.segments.get(table.name, []))


class Store:
    """A directory of versioned Parquet tables.

    Args:
        spark: Session used for reads and writes.
        path: Root directory, on a file system with atomic renames.
        small_segment_bytes: A table up to this size is fully compacted on every commit. A larger
            one keeps its older segments, so that write cost scales with the size of the change.
        readable_commits: Number of subsequent commits for which a snapshot is retained. After that,
            this instance deletes superseded segments and manifests, but only those it wrote itself.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        small_segment_bytes: int = SMALL_SEGMENT_BYTES,
        readable_commits: int = READABLE_COMMITS,
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.small_segment_bytes = small_segment_bytes
        self._readable_commits = readable_commits
        self._own_folders: set[str] = set()
        self._superseded: deque[set[str]] = deque()

    @classmethod
    def scratch(cls, spark: SparkSession, **kwargs) -> Self:
        """Create an empty store in a scratch directory that is deleted on application exit."""
        return cls(spark, create_scratch_folder(spark, "store"), **kwargs)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at the given version, by default the latest."""
        version = self._latest_version() if version is None else version
        if version == 0:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(self._folder.read_note(_commit_name(version)))
        segments = {
            name: [Segment(*segment) for segment in table_segments]
            for name, table_segments in manifest["segments"].items()
        }
        return Snapshot(self, version, segments, manifest["deliveries"])

    def read(self, table: Table) -> DataFrame:
        """Read the table as of the latest commit."""
        return self.snapshot().read(table)

    def scan(self, table: Table, segments: list[Segment]) -> DataFrame:
        """Read the given segments of a table without merging them."""
        if not segments:
            return table.conformed(self.spark.range(0).limit(0))
        reader = self.spark.read.schema(table.schema).option(
            "basePath", self._folder / table.name
        )
        return table.conformed(
            reader.parquet(*(self._folder / segment.folder for segment in segments))
        )

    @retry_on_conflict
    def add_once(
        self,
        delivery: Delivery,
        updates: Mapping[Table, DataFrame],
        compact: bool = True,
    ) -> None:
        """Idempotently add a delivery's rows to the tables, skipping it if already committed."""
        snapshot = self.snapshot()
        if not snapshot.contains(delivery):
            untouched = {
                table: len(snapshot.segments.get(table.name, ()))
                for table in updates
                if not compact
            }
            self.commit(snapshot, add=updates, delivery=delivery, untouched=untouched)

    def commit(
        self,
        base: Snapshot,
        *,
        add: Mapping[Table, DataFrame] | None = None,
        replace: Mapping[Table, DataFrame] | None = None,
        delivery: Delivery | None = None,
        forget_deliveries: bool = False,
        untouched: Mapping[Table, int] | None = None,
    ) -> None:
        """Atomically add rows to some tables and overwrite others.

        Args:
            base: The snapshot from which the changes were derived.
            add: Rows to upsert or append, per table.
            replace: Rows that overwrite the existing contents, per table.
            delivery: Recorded with the commit, for :meth:`Snapshot.contains`.
            forget_deliveries: Clear earlier delivery records, because their rows are being replaced.
            untouched: Number of oldest segments to exclude from compaction, per table.

        Raises:
            FileExistsError: Another writer has committed since ``base``.
        """
        version = base.version + 1
        writes = {table: table.conformed(df) for table, df in (replace or {}).items()}
        segments = {**base.segments, **{table.name: [] for table in writes}}
        for table, df in (add or {}).items():
            existing_segments = segments.get(table.name, [])
            num_protected = (untouched or {}).get(table, 0)
            num_retained = num_protected + self._segments_to_keep(
                existing_segments[num_protected:]
            )
            segments[table.name] = existing_segments[:num_retained]
            if table.partial_merge and 0 < num_retained == len(existing_segments):
                writes[table] = table.conformed(
                    table.partial_merge(table.conformed(df))
                )
            else:
                to_compact_df = self.scan(table, existing_segments[num_retained:])
                writes[table] = table.merged(to_compact_df.union(table.conformed(df)))

        def write_segment(table: Table) -> None:
            folder = f"{table.name}/segment={version}-{uuid.uuid4().hex}"
            df = (
                writes[table].sortWithinPartitions(table.sort_by)
                if table.sort_by
                else writes[table]
            )
            df.write.partitionBy(*table.partition_by).parquet(self._folder / folder)
            self._own_folders.add(folder)
            segments[table.name].append(Segment(folder, self._folder.size(folder)))

        run_in_parallel(self.spark, write_segment, writes)
        deliveries = {} if forget_deliveries else dict(base.deliveries)
        if delivery:
            deliveries[delivery.source] = delivery.number
        self._publish(
            version, json.dumps({"segments": segments, "deliveries": deliveries})
        )
        self._expire_own_folders(version, segments)

    def _publish(self, version: int, manifest_json: str) -> None:
        # An unused path doesn't rule out a conflict: that version's manifest may have expired.
        if self._latest_version() >= version:
            raise FileExistsError(self._folder / _commit_name(version))
        self._folder.create_note(_commit_name(version), manifest_json)
        self._own_folders.add(_commit_name(version))

    def _segments_to_keep(self, segments: list[Segment]) -> int:
        """Count the oldest segments that each exceed the size threshold and all newer ones combined.

        Compacting only the rest keeps both the segment count and the write amplification
        logarithmic in the table's size.
        """
        for index, segment in enumerate(segments):
            newer_bytes = sum(newer.size for newer in segments[index + 1 :])
            if segment.size <= max(newer_bytes, self.small_segment_bytes):
                return index
        return len(segments)

    def _latest_version(self) -> int:
        return int(self._folder.last_name("_commits/[0-9]*") or 0)

    def _expire_own_folders(
        self, version: int, segments: Mapping[str, list[Segment]]
    ) -> None:
        active_folders = {
            segment.folder
            for table_segments in segments.values()
            for segment in table_segments
        }
        active_folders.add(_commit_name(version))
        self._superseded.append(self._own_folders - active_folders)
        self._own_folders &= active_folders
        if len(self._superseded) > self._readable_commits:
            for folder in self._superseded.popleft():
                self._folder.remove(folder)


def _commit_name(version: int) -> str:
    return f"_commits/{version:010}"
