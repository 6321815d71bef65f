"""Vectorized word tokenization and window hashing for batches of texts within a Spark task."""

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

from sidewatch.session import unless_configured

WHITESPACE = b" \t\n\x0b\x0c\r"
TEXT_SLICE_BYTES = 4 << 20


class WordBatch(NamedTuple):
    """The flattened words of several texts. Text ``i`` has ``tokens[bounds[i]:bounds[i + 1]]``."""

    tokens: pa.LargeBinaryArray
    bounds: np.ndarray
    byte_starts: np.ndarray
    text_starts: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def offsets_in(self, text_index: int) -> np.ndarray:
        """Return the byte offset of each word in one text, followed by the text's byte length."""
        starts = self.byte_starts[self.bounds[text_index] : self.bounds[text_index + 1]]
        return (
            np.append(starts, self.text_starts[text_index + 1])
            - self.text_starts[text_index]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.tokens.dictionary_encode()
        return hash_each(encoded.dictionary)[encoded.indices.to_numpy()]


def hash_each(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each byte string."""
    strings = values.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings))


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with a few megabytes of ``text`` each, to bound task memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        bounds = [
            *run_starts((np.cumsum(sizes) - sizes) // TEXT_SLICE_BYTES),
            len(batch),
        ]
        yield from (
            batch.slice(start, stop - start) for start, stop in zip(bounds, bounds[1:])
        )
        pa.default_memory_pool().release_unused()


def limit_arrow_batch_bytes(
    spark: SparkSession, max_bytes: int = TEXT_SLICE_BYTES
) -> AbstractContextManager:
    """Temporarily limit the Arrow batches that Spark sends to Python to about ``max_bytes``."""
    return unless_configured(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(max_bytes)}
    )


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, fold_case: bool = False
) -> WordBatch:
    """Split non-null texts on ASCII separators, lowercasing A-Z first if ``fold_case`` is set."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    text_offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    raw = data[text_offsets[0] : text_offsets[-1]].to_pybytes() if data else b""
    raw = raw.lower() if fold_case else raw
    text_offsets = text_offsets - text_offsets[0]

    in_word = np.frombuffer(
        raw.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    is_word_start = in_word.copy()
    is_word_start[1:] &= ~in_word[:-1]
    text_starts = text_offsets[text_offsets < len(raw)]
    is_word_start[text_starts] = in_word[text_starts]

    token_bytes = raw.translate(None, separators)
    token_offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(token_bytes))
    buffers = [None, pa.py_buffer(token_offsets), pa.py_buffer(token_bytes)]
    tokens = pa.Array.from_buffers(pa.large_binary(), len(token_offsets) - 1, buffers)
    word_starts = np.flatnonzero(is_word_start)
    return WordBatch(
        tokens, np.searchsorted(word_starts, text_offsets), word_starts, text_offsets
    )


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive hashes, using SplitMix64's multipliers."""
    mixed = left * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(31)
    mixed += right
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` words, including windows that cross text boundaries."""
    num_windows = max(len(hashes) - length + 1, 0)
    windows = hashes[:num_windows]
    for shift in range(1, length):
        windows = combine_hashes(windows, hashes[shift : shift + num_windows])
    return windows


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)
