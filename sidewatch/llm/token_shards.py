"""Write a corpus as token ids in Arrow stream files, and read it back.

Documents are concatenated in id order and packed into fixed-length sequences. A shard is an
Arrow IPC stream whose batches all hold the same number of sequences, except the last:

=================== ============================= ================================================
``input_ids``       fixed-size list of uint16/32  Token ids; only a shard's last sequence is padded
``attention_mask``  fixed-size list of bool       False on padding
``document_starts`` fixed-size list of bool       True on the first token of each document
``doc_ids``         list of int64                 The documents that start in the sequence
=================== ============================= ================================================

The Parquet table ``manifest`` lists the shards and the byte offset of each batch, so any sequence
can be read as a view into a memory-mapped file. Each task attempt writes to a unique file name and
Spark commits the manifest, so orphaned files from lost executors are never read.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sidewatch.llm.corpus import select_texts
from sidewatch.llm.tokenizing import TextEncoder
from sidewatch.llm.words import slice_batches, limit_arrow_batch_bytes
from sidewatch.operators.combine import get_shuffle_partitions

# Keep text batches small, since each worker also holds the tokenizer and its word cache in memory.
_TEXT_BATCH_BYTES = 2 << 20

_MANIFEST_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "file": pa.string(),
        "n_tokens": pa.int64(),
        "n_sequences": pa.int64(),
        "batch_sequences": pa.int32(),
        "batch_offsets": pa.list_(pa.int64()),
    }
)
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)

# Token ids, a mask of document starts, and the ids of the documents that start in the chunk.
_TokenChunk = tuple[np.ndarray, np.ndarray, pa.Array]


@dataclass(frozen=True)
class ShardLayout:
    """Shard dimensions: tokens per sequence and sequences per batch."""

    sequence_length: int = 2048
    batch_sequences: int = 256


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    layout: ShardLayout = ShardLayout(),
    by_word: bool = False,
    max_shards: int | None = None,
) -> None:
    """Tokenize every text, append ``eos_id`` to each, and write the token ids to a new folder.

    Duplicate rows are preserved, as required for multi-epoch data mixtures. Null ids sort first,
    and ties on id are broken by a hash of the text. A null or empty text produces only the EOS
    token. An empty input produces a manifest with no shards.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored.
        folder: An absolute path or URI accessible to both Spark and PyArrow on every executor.
        tokenizer_file: A ``tokenizers`` JSON file on the driver.
        eos_id: The end-of-document token id. It may also be an ordinary token.
        layout: The sequence length and batch size.
        by_word: See :class:`~sidewatch.llm.tokenizing.TextEncoder`.
        max_shards: Maximum number of files to write. Defaults to the session's shuffle partition count.
    """
    encoder = TextEncoder(tokenizer_file, by_word)
    id_dtype = np.uint16 if max(encoder.largest_id, eos_id) < 1 << 16 else np.uint32
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
        _SelfContainedPickle(encoder)
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[_TokenChunk]:
        for batch in slice_batches(batches):
            ids, offsets = broadcast_encoder.value.encode(batch["text"])
            ids = np.insert(ids.astype(id_dtype), offsets[1:], eos_id)
            starts = np.zeros(len(ids), bool)
            starts[offsets[:-1] + np.arange(len(batch))] = True
            yield ids, starts, batch["doc_id"]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is not None:
            sequences = _pack_sequences(
                encode_batches(chain([first], batches)), layout, id_dtype
            )
            yield _write_shard(
                sequences, folder, TaskContext.get().partitionId(), layout
            )

    keys = [F.col("doc_id"), F.xxhash64("text")]
    partitioned = select_texts(docs).repartitionByRange(
        max_shards or get_shuffle_partitions(docs), *keys
    )
    manifest = partitioned.sortWithinPartitions(*keys).mapInArrow(
        write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    )
    with limit_arrow_batch_bytes(docs.sparkSession, _TEXT_BATCH_BYTES):
        manifest.write.parquet(f"{folder}/manifest")


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct the documents from the shards, reading one batch at a time.

    Returns:
        ``doc_id``, ``start`` (the global token offset), ``n_tokens``, and ``ids`` as
        little-endian unsigned 32-bit integers. The EOS token is included and padding is not.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(folder)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_stream(f"{root}/{shard['file']}") as stream:
                yield from _unpack_documents(pa.ipc.open_stream(stream), shard["start"])

    manifest = spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        f"{folder}/manifest"
    )
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards = manifest.select("file", start.alias("start")).repartition(
        get_shuffle_partitions(manifest)
    )
    return shards.mapInArrow(read_partition, from_arrow_schema(_DOCUMENTS_SCHEMA))


class TokenSequences:
    """Random access to the sequences in a mounted folder of shards, for a training loop."""

    def __init__(self, folder: str):
        self._folder = Path(folder)
        self._shards = (
            pq.read_table(self._folder / "manifest").sort_by("shard").to_pylist()
        )
        self._bounds = np.cumsum([0, *(shard["n_sequences"] for shard in self._shards)])

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        """Return the four columns of one sequence as zero-copy views into the file."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        shard_index = np.searchsorted(self._bounds, index, side="right") - 1
        shard = self._shards[shard_index]
        batch_index, row = divmod(
            int(index - self._bounds[shard_index]), shard["batch_sequences"]
        )
        with pa.memory_map(str(self._folder / shard["file"])) as file:
            buffer = file.read_buffer()
        schema = pa.ipc.read_schema(buffer)
        sequences = pa.ipc.read_record_batch(
            buffer[shard["batch_offsets"][batch_index] :], schema
        )
        return {name: sequences[name][row].values for name in schema.names}


@dataclass(frozen=True)
class _SelfContainedPickle:
    """Unpickles to the wrapped value. Unlike a plain broadcast, it works without this library installed."""

    value: object

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)


def _pack_sequences(
    chunks: Iterable[_TokenChunk], layout: ShardLayout, id_dtype: type
) -> Iterator[pa.RecordBatch]:
    """Pack a token stream into full batches of sequences, plus a final batch for any remainder."""
    tokens_per_batch = layout.sequence_length * layout.batch_sequences
    buffer = np.empty(0, id_dtype), np.empty(0, bool), pa.array([], pa.int64())
    for chunk in chunks:
        buffer = _concat_chunks(buffer, chunk)
        while len(buffer[0]) >= tokens_per_batch:
            full_chunk, buffer = _split_chunk(buffer, tokens_per_batch)
            yield _to_sequence_batch(full_chunk, layout.sequence_length)
    if len(buffer[0]):
        yield _to_sequence_batch(buffer, layout.sequence_length)


def _unpack_documents(
    batches: Iterable[pa.RecordBatch], start: int
) -> Iterator[pa.RecordBatch]:
    """Unpack sequences into documents, buffering each until the next one starts or the shard ends."""
    buffer = np.empty(0, "<u4"), np.empty(0, bool), pa.array([], pa.int64())
    for batch in batches:
        n_tokens = batch["attention_mask"].flatten().true_count
        ids = batch["input_ids"].flatten()[:n_tokens].to_numpy()
        starts = (
            batch["document_starts"].flatten()[:n_tokens].to_numpy(zero_copy_only=False)
        )
        buffer = _concat_chunks(buffer, (ids, starts, batch["doc_ids"].flatten()))
        complete_docs, buffer = _split_chunk(buffer, np.flatnonzero(buffer[1])[-1])
        yield _to_document_batch(complete_docs, start)
        start += len(complete_docs[0])
    yield _to_document_batch(buffer, start)


def _concat_chunks(first: _TokenChunk, second: _TokenChunk) -> _TokenChunk:
    ids, starts, doc_ids = zip(first, second)
    return np.concatenate(ids), np.concatenate(starts), pa.concat_arrays(doc_ids)


def _split_chunk(chunk: _TokenChunk, index: int) -> tuple[_TokenChunk, _TokenChunk]:
    ids, starts, doc_ids = chunk
    n_docs = np.count_nonzero(starts[:index])
    return (ids[:index], starts[:index], doc_ids[:n_docs]), (
        ids[index:],
        starts[index:],
        doc_ids[n_docs:],
    )


def _to_sequence_batch(chunk: _TokenChunk, length: int) -> pa.RecordBatch:
    ids, starts, doc_ids = chunk
    flat = {
        "input_ids": ids,
        "attention_mask": np.ones(len(ids), bool),
        "document_starts": starts,
    }
    flat = {
        name: np.pad(values, (0, -len(ids) % length)) for name, values in flat.items()
    }
    doc_offsets = flat["document_starts"].reshape(-1, length).sum(axis=1).cumsum()
    columns = {
        name: pa.FixedSizeListArray.from_arrays(values, length)
        for name, values in flat.items()
    }
    return pa.record_batch(
        columns
        | {"doc_ids": pa.ListArray.from_arrays(np.append(0, doc_offsets), doc_ids)}
    )


def _to_document_batch(chunk: _TokenChunk, start: int) -> pa.RecordBatch:
    ids, starts, doc_ids = chunk
    offsets = np.append(np.flatnonzero(starts), len(ids))
    buffers = [None, pa.py_buffer(offsets * ids.itemsize), pa.py_buffer(ids)]
    packed = pa.Array.from_buffers(pa.large_binary(), len(doc_ids), buffers).cast(
        pa.binary()
    )
    return pa.record_batch(
        [doc_ids, start + offsets[:-1], np.diff(offsets), packed],
        schema=_DOCUMENTS_SCHEMA,
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, shard: int, layout: ShardLayout
) -> pa.RecordBatch:
    """Write one Arrow stream file and return its manifest row."""
    fs, root = pyarrow.fs.FileSystem.from_uri(folder)
    fs.create_dir(root)
    filename = f"shard-{shard:06}-{uuid.uuid4().hex}.arrows"
    first = next(batches)
    offsets = [first.schema.serialize().size]
    n_tokens = 0
    n_sequences = 0
    with fs.open_output_stream(f"{root}/{filename}") as file, pa.ipc.new_stream(
        file, first.schema
    ) as writer:
        for batch in chain([first], batches):
            writer.write_batch(batch)
            offsets.append(file.tell())
            n_tokens += batch["attention_mask"].flatten().true_count
            n_sequences += len(batch)
    entry = (
        shard,
        filename,
        n_tokens,
        n_sequences,
        layout.batch_sequences,
        offsets[:-1],
    )
    return pa.record_batch([[value] for value in entry], schema=_MANIFEST_SCHEMA)
