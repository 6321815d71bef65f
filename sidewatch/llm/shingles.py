"""Convert documents to shingle sets, retaining shingles only for near-duplicate candidates."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sidewatch.llm.window_exchange import BLOCKS, WINDOW, Exchange
from sidewatch.llm.words import slice_batches, run_starts, split_words, window_hashes
from sidewatch.storage.scratch import broadcast_if_small

# Number of hash bits that distinguish shingles within a bucket when counting shared shingles.
_SHORT_HASH_BITS = 30

_IDS_SCHEMA = pa.schema({"doc_id": pa.int64()})
_SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "fingerprint": pa.binary(),
        "shingles": pa.list_(pa.int64()),
    }
)


def find_candidate_ids(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Return the ``doc_id`` of each document that shares at least ``percent`` of its shingles with any others.

    Hashes are truncated to reduce shuffle size. Collisions can cause false positives, but never false negatives.
    """
    exchange = Exchange.for_texts(docs)
    dropped_bits = max(64 - _SHORT_HASH_BITS - exchange.by_name.buckets.bit_length(), 0)

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = _hash_shingles(batch["text"], length)
            sizes = list(map(len, shingle_sets))
            windows = np.zeros(sum(sizes), WINDOW)
            windows["name"] = (
                np.concatenate(shingle_sets) >> dropped_bits << dropped_bits
            )
            windows["doc_id"] = np.repeat(batch["doc_id"].to_numpy(), sizes)
            # Sets have no positions, so reuse this field to store the set size.
            windows["start"] = np.repeat(sizes, sizes)
            yield exchange.by_name.send(windows)

    def select_candidates(windows: np.ndarray) -> pa.RecordBatch:
        run_offsets = run_starts(windows["doc_id"])
        doc_ids, first_runs, doc_indices = np.unique(
            windows["doc_id"][run_offsets], return_index=True, return_inverse=True
        )
        n_shared = np.bincount(doc_indices, np.diff(run_offsets, append=len(windows)))
        sizes = windows["start"][run_offsets[first_runs]].astype(np.int64)
        return pa.record_batch(
            [doc_ids[100 * n_shared >= percent * sizes]], schema=_IDS_SCHEMA
        )

    blocks = docs.mapInArrow(emit_shingles, from_arrow_schema(BLOCKS))
    return exchange.by_document.receive(
        exchange.repeated(blocks), select_candidates, _IDS_SCHEMA
    )


def build_shingle_sets(
    docs: DataFrame, candidate_ids: DataFrame, length: int
) -> DataFrame:
    """Compute the ``size`` of each document's shingle set.

    Documents in ``candidate_ids`` also get their 64-bit ``shingles`` and a 128-bit ``fingerprint``
    of the set. Both columns are null for all other documents, which cannot have a match.
    """

    def build_set_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = _hash_shingles(batch["text"], length)
            sizes = np.fromiter(map(len, shingle_sets), np.int64)
            flags = batch["linkable"].to_pylist()
            candidate_sets = [
                hashes.view(np.int64) if is_candidate else None
                for hashes, is_candidate in zip(shingle_sets, flags)
            ]
            fingerprints = [
                None if hashes is None else xxhash.xxh3_128_digest(hashes)
                for hashes in candidate_sets
            ]
            yield pa.record_batch(
                [batch["doc_id"], sizes, fingerprints, candidate_sets],
                schema=_SETS_SCHEMA,
            )

    flagged_ids = broadcast_if_small(candidate_ids.withColumn("linkable", F.lit(True)))
    return docs.join(flagged_ids, "doc_id", "left").mapInArrow(
        build_set_batches, from_arrow_schema(_SETS_SCHEMA)
    )


def _hash_shingles(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(texts, fold_case=True)
    word_hashes = words.hashes()
    shingle_hashes = window_hashes(word_hashes, length)

    def get_distinct_shingles(start: int, stop: int) -> np.ndarray:
        if stop - start < length:
            return window_hashes(word_hashes[start:stop], stop - start)
        sorted_hashes = np.sort(shingle_hashes[start : stop - length + 1])
        return sorted_hashes[run_starts(sorted_hashes)]

    bounds = words.bounds.tolist()
    return list(map(get_distinct_shingles, bounds, bounds[1:]))
