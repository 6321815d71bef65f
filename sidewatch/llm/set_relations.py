"""Executor-side logic for the Jaccard join: probe posting lists and compute the links within a tile."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CLUSTER_PAIRS_SCHEMA = pa.schema({"left": pa.int64(), "right": pa.int64()})
TILE_LINKS_SCHEMA = pa.schema(
    {"node": pa.int64(), "other": pa.int64(), "n_links": pa.int64()}
)

_MATMUL_BATCH_SHINGLES = 4096


class Posting(NamedTuple):
    """The entry for one cluster (``family``) in a shingle's posting list.

    ``reach`` is the largest size of a candidate set that can still meet the threshold if this is
    the first shared shingle. It decreases as the shingle's position in the set increases.
    """

    size: int
    reach: int
    family: int


def probe_posting_list(postings: list[Posting]) -> Iterator[tuple[int, int]]:
    """Yield the cluster pairs in a posting list that pass the length and positional filters.

    Postings of equal size form a block, ordered by position. Once a posting fails the positional
    filter for the probing set, the rest of its block must also fail and is skipped.
    """
    postings = sorted(postings, key=lambda posting: (posting.size, -posting.reach))
    block_end = {posting.size: index for index, posting in enumerate(postings, 1)}
    for index, probe in enumerate(postings, 1):
        while (
            index < len(postings) and (posting := postings[index]).size <= probe.reach
        ):
            if posting.reach < probe.size:
                index = block_end[posting.size]
            else:
                yield min(probe.family, posting.family), max(
                    probe.family, posting.family
                )
                index += 1


def probe_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield candidate cluster pairs from the ``entries`` column, deduplicated within each output batch."""
    pairs = set()
    for batch in batches:
        for row_number, postings in enumerate(batch["entries"], 1):
            pairs.update(
                probe_posting_list([Posting(**posting) for posting in postings.as_py()])
            )
            if pairs and (len(pairs) > 100_000 or row_number == len(batch)):
                yield pa.record_batch([*zip(*pairs)], schema=CLUSTER_PAIRS_SCHEMA)
                pairs.clear()


class _Chunk(NamedTuple):
    """A chunk of a cluster's sets, each encoded as shingles added to (+1) or missing from (-1) the pivot."""

    pivot: np.ndarray
    doc_ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    members: np.ndarray
    shingles: np.ndarray
    signs: np.ndarray

    @classmethod
    def of(cls, chunk: pa.StructScalar) -> "_Chunk":
        doc_ids, sizes, copies, added, missing = chunk["members"].values.flatten()
        counts = np.concatenate([added.value_lengths(), missing.value_lengths()])
        member_indices = np.repeat(np.tile(np.arange(len(doc_ids)), 2), counts)
        signs = np.repeat(np.repeat([1, -1], len(doc_ids)), counts)
        shingles = np.concatenate([added.flatten(), missing.flatten()])
        columns = map(np.asarray, (chunk["pivot"].values, doc_ids, sizes, copies))
        return cls(*columns, member_indices, shingles, signs)

    def change_against(self, other_pivot: np.ndarray) -> np.ndarray:
        """Return each member's overlap with ``other_pivot`` minus the overlap between the two pivots."""
        deltas = self.signs * np.isin(self.shingles, other_pivot)
        return np.bincount(self.members, deltas, len(self.doc_ids)).astype(np.int64)


def answer_tiles(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Compare each pair of chunks, emitting one row per linked set instead of one per link.

    Each row holds the number of documents linked to the set within the tile, and the minimum
    ``doc_id`` of its connected component in that tile.
    """
    for batch in batches:
        tiles = zip(map(_Chunk.of, batch["left"]), map(_Chunk.of, batch["right"]))
        if tile_links := [
            _compare_chunks(left, right, percent) for left, right in tiles
        ]:
            yield pa.record_batch(
                [*np.concatenate(tile_links, axis=1)], schema=TILE_LINKS_SCHEMA
            )


def _compare_chunks(left: _Chunk, right: _Chunk, percent: int) -> np.ndarray:
    overlaps = _compute_overlaps(left, right)
    adjacency = 100 * overlaps >= percent * (
        left.sizes[:, None] + right.sizes - overlaps
    )
    if left.doc_ids.min() == right.doc_ids.min():
        adjacency &= left.doc_ids[:, None] < right.doc_ids
    n_links = np.concatenate([adjacency @ right.copies, left.copies @ adjacency])
    doc_ids = np.concatenate([left.doc_ids, right.doc_ids])
    return np.stack([doc_ids, _propagate_min_ids(adjacency, doc_ids), n_links])[
        :, n_links > 0
    ]


def _compute_overlaps(left: _Chunk, right: _Chunk) -> np.ndarray:
    """Compute pairwise intersection sizes by adjusting the left pivot's overlaps for each member's diff."""
    base_overlap = np.isin(left.pivot, right.pivot, assume_unique=True).sum()
    left_pivot_overlaps = base_overlap + right.change_against(left.pivot)
    overlaps = left_pivot_overlaps + left.change_against(right.pivot)[:, None]
    shared_diff_shingles = np.intersect1d(left.shingles, right.shingles)
    for start in range(0, len(shared_diff_shingles), _MATMUL_BATCH_SHINGLES):
        shingles = shared_diff_shingles[start : start + _MATMUL_BATCH_SHINGLES]
        overlaps += (
            _build_difference_matrix(left, shingles)
            @ _build_difference_matrix(right, shingles).T
        ).astype(np.int64)
    return overlaps


def _build_difference_matrix(chunk: _Chunk, shingles: np.ndarray) -> np.ndarray:
    column_indices = np.searchsorted(shingles, chunk.shingles).clip(
        max=len(shingles) - 1
    )
    is_match = shingles[column_indices] == chunk.shingles
    matrix = np.zeros((len(chunk.doc_ids), len(shingles)), np.float32)
    matrix[chunk.members[is_match], column_indices[is_match]] = chunk.signs[is_match]
    return matrix


def _propagate_min_ids(adjacency: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Label connected components by propagating the minimum id between rows and columns until convergence."""
    labels = doc_ids.copy()
    sentinel = np.iinfo(np.int64).max
    row_labels = labels[: len(adjacency)]
    column_labels = labels[len(adjacency) :]
    while True:
        previous_labels = labels.copy()
        np.minimum(
            column_labels,
            np.where(adjacency, row_labels[:, None], sentinel).min(axis=0),
            out=column_labels,
        )
        np.minimum(
            row_labels,
            np.where(adjacency, column_labels, sentinel).min(axis=1),
            out=row_labels,
        )
        if np.array_equal(labels, previous_labels):
            return labels
