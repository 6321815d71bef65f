"""Deduplicate repeated passages across a corpus using prefix doubling.

A window can only repeat if both its halves do (Karp, Miller and Rosenberg, 1972), so the full set of
windows is only compared at a short length. Two adjacent repeated windows then form a candidate of twice
the length, keyed by their combined hashes, and so on until no candidates remain. Each level is
smaller than the previous one, and only the first reads the text.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sidewatch.llm.corpus import deduplicate_by_doc_id, select_texts
from sidewatch.llm.window_exchange import BLOCKS, SEEN_EARLIER, SINGLE, WINDOW, Exchange
from sidewatch.llm.words import (
    combine_hashes,
    slice_batches,
    run_starts,
    split_words,
    window_hashes,
)
from sidewatch.operators.combine import union_all
from sidewatch.storage.scratch import Scratch, stored

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_REMOVALS_SCHEMA = pa.schema({"doc_id": pa.int64(), "removed": _SPANS_TYPE})
# Each level's table holds two row types: candidate blocks and per-document results.
_LEVEL_SCHEMA = pa.unify_schemas([BLOCKS, _REMOVALS_SCHEMA])
_CLEANED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": _SPANS_TYPE,
        "longest_repeat": pa.int64(),
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    first_length: int = 10,
    last_length: int | None = None,
) -> DataFrame:
    """Remove every word covered by a window that duplicates an earlier window.

    Windows are ordered by document id, then by start position. Words are split on ASCII
    whitespace and are not normalized. Windows are compared by a 64-bit hash.

    Null or empty texts have no words, and texts shorter than the window are unchanged. Rows with a
    null id are dropped, and rows that share an id are deduplicated, keeping the maximum text.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored.
        window: Minimum passage length to remove, in words. Must be ``first_length`` times a power of two.
        first_length: Initial window length. It should be long enough that few windows repeat by chance.
        last_length: Maximum window length, even if candidates remain. Any value of at least ``window``
            removes the same words and only caps ``longest_repeat``.

    Returns:
        ``doc_id``; the remaining ``text``, with formatting preserved; the original ``n_words``;
        ``n_removed``; the ``removed`` word spans (zero-based, end-exclusive); and ``longest_repeat``,
        the largest length at which the document had a repeated window, or 0. The latter distinguishes
        boilerplate from large-scale copying, and is also set for the first occurrence.
    """
    factor, remainder = divmod(window, first_length)
    if remainder or factor.bit_count() != 1 or (last_length or window) < window:
        raise ValueError(
            "Doubling from first_length to last_length must pass through the window."
        )

    docs = deduplicate_by_doc_id(select_texts(docs))
    with Scratch(docs.sparkSession, "doubling") as scratch:
        levels = union_all(
            _run_prefix_doubling(
                docs, first_length, window, last_length or math.inf, scratch
            )
        )
        per_document = levels.groupBy("doc_id").agg(
            F.any_value("removed", True).alias("removed"),
            F.max("length").alias("longest_repeat"),
        )
        repeats = stored(per_document, "repeats")
    return docs.join(repeats, "doc_id", "left").mapInArrow(
        _remove_spans, from_arrow_schema(_CLEANED_SCHEMA)
    )


def _run_prefix_doubling(
    docs: DataFrame, length: int, window: int, last_length: float, scratch: Scratch
) -> Iterator[DataFrame]:
    """Yield the documents with a repeated window at each length, with spans when ``length == window``."""
    exchange = Exchange.for_texts(docs)
    # The first shuffle is by far the largest, and materializing its result lets Spark release it.
    first_level = exchange.repeated(_generate_windows(docs, length, exchange))
    repeated, n_windows = scratch.store_and_sum(first_level, F.col("n_windows"))
    previous = repeated
    while True:
        onward = Exchange.for_windows(n_windows)
        extend_fn = partial(
            _extend, length=length, with_spans=length == window, onward=onward
        )
        extended = exchange.by_document.receive(repeated, extend_fn, _LEVEL_SCHEMA)
        level, n_windows = scratch.store_and_sum(extended, F.col("n_windows"))
        scratch.drop(previous)
        doc_rows = level.where("doc_id IS NOT NULL")
        yield scratch.store(
            doc_rows.select(
                "doc_id", "removed", F.lit(length).cast("long").alias("length")
            )
        )
        if not n_windows or 2 * length > last_length:
            return
        candidates = level.where("doc_id IS NULL").select(*BLOCKS.names)
        exchange = onward
        repeated = onward.repeated(candidates)
        previous = level
        length = 2 * length


def _generate_windows(docs: DataFrame, length: int, exchange: Exchange) -> DataFrame:
    def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            row_indices = words.owners()
            starts = np.arange(len(row_indices)) - words.bounds[row_indices]
            in_bounds = np.flatnonzero(starts + length <= words.counts()[row_indices])
            windows = np.zeros(len(in_bounds), WINDOW)
            windows["name"] = window_hashes(words.hashes(), length)[in_bounds]
            windows["doc_id"] = batch["doc_id"].to_numpy()[row_indices[in_bounds]]
            windows["start"] = starts[in_bounds]
            yield exchange.by_name.send(windows)

    return docs.mapInArrow(emit_windows, from_arrow_schema(BLOCKS))


def _extend(
    repeated: np.ndarray, length: int, with_spans: bool, onward: Exchange
) -> pa.Table:
    """Build double-length candidates and document rows from all repeated windows of a set of documents."""
    doc_ids = np.unique(repeated["doc_id"][run_starts(repeated["doc_id"])])
    # Pack (document index, start) into one global position, leaving large gaps between documents.
    positions = np.searchsorted(doc_ids, repeated["doc_id"]) << 33 | repeated["start"]
    order = np.argsort(positions)
    repeated = repeated.take(order)
    positions = positions[order]

    right = np.searchsorted(positions, positions + length).clip(max=len(positions) - 1)
    left = np.flatnonzero(positions[right] == positions + length)
    doubled = repeated.take(left)
    doubled["name"], doubled["state"] = (
        combine_hashes(doubled["name"], repeated["name"][right[left]]),
        SINGLE,
    )

    doc_columns = {"doc_id": doc_ids}
    if with_spans:
        dups = np.flatnonzero(repeated["state"] == SEEN_EARLIER)
        doc_columns["removed"] = _merge_windows_into_spans(
            repeated.take(dups), positions[dups], length, doc_ids
        )
    tables = [pa.table(onward.by_name.send(doubled)), pa.table(doc_columns)]
    return pa.concat_tables(
        [_LEVEL_SCHEMA.empty_table(), *tables], promote_options="default"
    )


def _merge_windows_into_spans(
    windows: np.ndarray, positions: np.ndarray, length: int, doc_ids: np.ndarray
) -> pa.Array:
    """Merge windows sorted by position into a list of disjoint spans for each document."""
    is_boundary = np.ones(len(positions) + 1, bool)
    is_boundary[1:-1] = np.diff(positions) > length
    first = windows[is_boundary[:-1]]
    last = windows[is_boundary[1:]]
    endpoints = (
        first["start"].astype(np.int64),
        last["start"].astype(np.int64) + length,
    )
    offsets = np.append(np.searchsorted(first["doc_id"], doc_ids), len(first))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(endpoints, ["start", "end"])
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        removed = [spans or [] for spans in batch["removed"].to_pylist()]
        for row, spans in enumerate(removed):
            if spans:
                offsets = words.offsets_in(row)
                bounds = [
                    0,
                    *(
                        offsets[span[field]]
                        for span in spans
                        for field in ("start", "end")
                    ),
                    None,
                ]
                texts[row] = b"".join(
                    texts[row][start:stop]
                    for start, stop in zip(bounds[::2], bounds[1::2])
                )
        n_removed = [
            sum(span["end"] - span["start"] for span in spans) for spans in removed
        ]
        longest_repeat = batch["longest_repeat"].fill_null(0)
        yield pa.record_batch(
            [
                batch["doc_id"],
                texts,
                words.counts(),
                n_removed,
                removed,
                longest_repeat,
            ],
            schema=_CLEANED_SCHEMA,
        )
