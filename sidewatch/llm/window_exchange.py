"""Find word windows that occur more than once in a corpus.

There are as many windows as words, so Spark shuffles them as compressed blocks rather than rows.
The bucket count scales with the data, which bounds the size of each group. A window that repeats
within an input slice is sent to its bucket once per slice. Its other occurrences are marked locally
as duplicates and spread evenly, so a passage found in every document does not become a hot key.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sidewatch.llm.words import combine_hashes, run_starts

WINDOWS_PER_BUCKET = 1 << 20
# Above this bucket count, an input slice has too few windows per bucket to fill a block.
DIRECT_BUCKETS = 1 << 13

# Windows are compared by "name", their content key. "state" never decreases.
WINDOW = np.dtype([("name", "u8"), ("doc_id", "i8"), ("start", "i4"), ("state", "u1")])
SINGLE, REPEATED, SEEN_EARLIER = range(3)

BLOCKS = pa.schema(
    {"bucket": pa.int32(), "n_windows": pa.int64(), "block": pa.binary()}
)

_TYPICAL_WORD_BYTES = 6
_BUCKETS_PER_TASK = 4

_BucketHandler = Callable[[np.ndarray], pa.RecordBatch | pa.Table]


@dataclass(frozen=True)
class WindowPartitioner:
    """Assigns windows to buckets by a 64-bit partition key, computed by ``addresses``.

    With very many buckets, windows are first routed to any one of ``detour`` adjacent buckets and
    then forwarded to their target. This costs a second shuffle but keeps the blocks large.
    """

    addresses: Callable[[np.ndarray], np.ndarray]
    buckets: int
    detour: int

    def send(self, windows: np.ndarray) -> pa.RecordBatch:
        """Partition and pack the windows into a record batch with the ``BLOCKS`` schema."""
        bucket_ids = self._buckets(windows)
        bucket_offset = int(_position_hashes(windows[:1]).sum()) % self.detour
        return _pack_windows(
            windows, bucket_ids - bucket_ids % self.detour + bucket_offset
        )

    def receive(
        self, blocks: DataFrame, handler: _BucketHandler, schema: pa.Schema
    ) -> DataFrame:
        """Shuffle the blocks from ``send`` and apply ``handler`` to all windows in each bucket."""
        if self.detour > 1:
            blocks = self._per_bucket(
                blocks,
                lambda windows: _pack_windows(windows, self._buckets(windows)),
                BLOCKS,
            )
        return self._per_bucket(blocks, handler, schema)

    def _per_bucket(
        self, blocks: DataFrame, handler: _BucketHandler, schema: pa.Schema
    ) -> DataFrame:
        """Apply ``handler`` per bucket. Buckets go to tasks round-robin, as hashing would cause skew."""

        def process_bucket(group: pa.Table) -> pa.Table:
            return pa.table(handler(_unpack_windows(group)))

        num_cores = blocks.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            min(self.buckets, num_cores), math.ceil(self.buckets / _BUCKETS_PER_TASK)
        )
        partitioned = blocks.repartitionById(num_partitions, "bucket")
        return partitioned.groupBy("bucket").applyInArrow(
            process_bucket, from_arrow_schema(schema)
        )

    def _buckets(self, windows: np.ndarray) -> np.ndarray:
        """Assign bucket IDs by key range, so keys in a block share leading bits and compress well."""
        return ((self.addresses(windows) >> 32) * self.buckets >> 32).astype(np.int32)


@dataclass(frozen=True)
class Exchange:
    """Shuffles windows by content to find duplicates, then regroups them by document."""

    by_name: WindowPartitioner
    by_document: WindowPartitioner

    @classmethod
    def for_windows(cls, num_windows: int) -> "Exchange":
        """Create an exchange with enough buckets for ``num_windows`` windows."""
        num_buckets = max(math.ceil(num_windows / WINDOWS_PER_BUCKET), 1)
        fanout = math.isqrt(num_buckets) if num_buckets > DIRECT_BUCKETS else 1
        return cls(
            WindowPartitioner(_content_partition_keys, num_buckets, fanout),
            WindowPartitioner(_document_partition_keys, num_buckets, fanout),
        )

    @classmethod
    def for_texts(cls, docs: DataFrame) -> "Exchange":
        """Create an exchange, estimating the window count from the byte size of the ``text`` column."""
        total_bytes = docs.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
        return cls.for_windows(total_bytes // _TYPICAL_WORD_BYTES)

    def repeated(self, blocks: DataFrame) -> DataFrame:
        """Filter the blocks from ``by_name`` to repeated windows and repack them by document."""

        def filter_repeated(windows: np.ndarray) -> pa.RecordBatch:
            _mark_repeats(windows)
            return self.by_document.send(
                windows.take(np.flatnonzero(windows["state"] != SINGLE))
            )

        return self.by_name.receive(blocks, filter_repeated, BLOCKS)


def _unpack_windows(blocks: pa.Table) -> np.ndarray:
    counts = blocks["n_windows"].to_numpy()
    rows = np.empty((counts.sum(), WINDOW.itemsize), np.uint8)
    decompressor = zstandard.ZstdDecompressor()
    for block, count, stop in zip(blocks["block"], counts, np.cumsum(counts)):
        byte_planes = np.frombuffer(
            decompressor.decompress(block.as_buffer()), np.uint8
        )
        rows[stop - count : stop] = byte_planes.reshape(WINDOW.itemsize, count).T
    return rows.view(WINDOW).ravel()


def _pack_windows(windows: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Pack windows into one block per bucket, using a byte-stream-split layout to improve compression."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    bucket_ids = bucket_ids[order]
    rows = windows.take(order).view(np.uint8).reshape(-1, WINDOW.itemsize)
    bounds = np.append(run_starts(bucket_ids), len(bucket_ids))
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = [
        compressor.compress(rows[start:stop].T.copy())
        for start, stop in zip(bounds, bounds[1:])
    ]
    return pa.record_batch(
        [bucket_ids[bounds[:-1]], np.diff(bounds), blocks], schema=BLOCKS
    )


def _content_partition_keys(windows: np.ndarray) -> np.ndarray:
    """Mark local duplicates in place and return content-based partition keys.

    Later occurrences need no further comparison, so they are keyed by position to avoid skew.
    """
    _mark_repeats(windows)
    partition_keys = windows["name"].copy()
    duplicate_indices = np.flatnonzero(windows["state"] == SEEN_EARLIER)
    partition_keys[duplicate_indices] = _position_hashes(
        windows.take(duplicate_indices)
    )
    return partition_keys


def _document_partition_keys(windows: np.ndarray) -> np.ndarray:
    return combine_hashes(windows["doc_id"].astype("u8"), np.uint64(1))


def _position_hashes(windows: np.ndarray) -> np.ndarray:
    return combine_hashes(
        windows["doc_id"].astype("u8"), windows["name"] + windows["start"].astype("u8")
    )


def _mark_repeats(windows: np.ndarray) -> None:
    """Mark duplicate windows in place, never lowering an existing state.

    The earliest occurrence is marked ``REPEATED`` and the rest ``SEEN_EARLIER``.
    """
    content_keys = windows["name"].copy()
    order = np.argsort(content_keys)
    matches_previous = np.zeros(len(content_keys) + 1, bool)
    matches_previous[1:-1] = np.diff(content_keys[order]) == 0
    is_duplicate = matches_previous[:-1] | matches_previous[1:]
    duplicate_indices = order[is_duplicate]
    is_group_start = ~matches_previous[:-1][is_duplicate]
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1

    duplicates = windows.take(duplicate_indices)
    is_earliest = np.ones(len(duplicate_indices), bool)
    for field in ("doc_id", "start"):
        candidates = np.where(
            is_earliest, duplicates[field], np.iinfo(WINDOW[field]).max
        )
        is_earliest &= (
            duplicates[field]
            == np.minimum.reduceat(candidates, group_starts)[group_ids]
        )
    windows["state"][duplicate_indices] = np.maximum(
        duplicates["state"], np.where(is_earliest, REPEATED, SEEN_EARLIER)
    )
