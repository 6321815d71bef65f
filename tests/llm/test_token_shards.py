"""Tests that token shards match the tokenizer output exactly and support random access."""

import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sidewatch.llm import queries, tokenizing
from sidewatch.llm.token_shards import (
    ShardLayout,
    TokenSequences,
    read_token_documents,
    write_token_shards,
)
from sidewatch.llm.tokenizing import TextEncoder
from tests.builders import read_table, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    make_rows_with_edge_cases,
    prose,
)

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
SMALL_LAYOUT = ShardLayout(sequence_length=50, batch_sequences=3)


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    "name, by_word, end_id", [(WORD_LEVEL, True, 1), (BYTE_LEVEL, False, 70_000)]
)
def test_round_trip_returns_all_rows_in_doc_id_order(
    spark, tmp_path, name, by_word, end_id
):
    rows = make_rows_with_edge_cases(['""" quotes are id 1', *map(prose, range(20))])
    write_token_shards(
        documents(spark, rows),
        str(tmp_path),
        get_tokenizer_path(name),
        end_id,
        SMALL_LAYOUT,
        by_word,
    )
    actual = read_token_documents(spark, str(tmp_path)).orderBy("start").collect()

    expected = [
        (row[0], [*ids, end_id])
        for row, ids in zip(rows, encode_texts(name, (row[1] for row in rows)))
    ]
    assert sort_rows(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ) == sort_rows(expected)
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(row[0] for row in rows[:-1]),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]


def test_empty_input_writes_no_shards(spark, tmp_path):
    write_token_shards(
        documents(spark, []), str(tmp_path), get_tokenizer_path(WORD_LEVEL), 1
    )
    assert read_token_documents(spark, str(tmp_path)).isEmpty()
    assert len(TokenSequences(str(tmp_path))) == 0


def test_sequences_support_zero_copy_random_access(spark, tmp_path):
    texts = [prose(seed) for seed in range(12)]
    shard_dir = tmp_path / "new" / "shards"
    write_token_shards(
        documents(spark, enumerate(texts)),
        str(shard_dir),
        get_tokenizer_path(WORD_LEVEL),
        1,
        SMALL_LAYOUT,
    )
    (shard_dir / "shard-000000-of-a-lost-executor.arrows").write_bytes(b"half a file")
    sequences = TokenSequences(str(shard_dir))

    allocated_before = pa.total_allocated_bytes()
    reversed_seqs = [sequences[i] for i in reversed(range(len(sequences)))]
    assert pa.total_allocated_bytes() <= allocated_before
    assert {len(seq["input_ids"]) for seq in reversed_seqs} == {
        SMALL_LAYOUT.sequence_length
    }
    ids = pa.concat_arrays(
        [seq["input_ids"].filter(seq["attention_mask"]) for seq in reversed_seqs[::-1]]
    )
    assert ids.to_pylist() == [
        token
        for text_ids in encode_texts(WORD_LEVEL, texts)
        for token in (*text_ids, 1)
    ]
    assert all(
        seq["document_starts"].true_count == len(seq["doc_ids"])
        for seq in reversed_seqs
    )
    with pytest.raises(IndexError):
        sequences[len(sequences)]


def test_word_cache_handles_eviction_and_hash_collisions(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 150)
    monkeypatch.setattr(
        tokenizing, "hash_each", lambda words: np.arange(len(words), dtype="u8") % 7
    )
    encoder = TextEncoder(get_tokenizer_path(WORD_LEVEL), by_word=True)
    texts = [prose(i // 2) for i in range(6)] + EDGE_CASE_TEXTS[1:-2]
    assert [
        encoder.encode(pa.array([text]))[0].tolist() for text in texts
    ] == encode_texts(WORD_LEVEL, texts)


def test_by_word_mode_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        TextEncoder(get_tokenizer_path(BYTE_LEVEL), by_word=True)


def test_token_export_includes_every_document(spark, sample_dir):
    docs = sorted(
        (row["doc_id"], row["text"]) for row in read_table(sample_dir, "documents")
    )
    ids = [
        np.array([*text_ids, 1], "<u4")
        for text_ids in encode_texts(WORD_LEVEL, (text for _, text in docs))
    ]
    columns = (
        dict(docs),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert collect_sorted_rows(queries.token_export(spark, sample_dir)) == sort_rows(
        zip(*columns)
    )
