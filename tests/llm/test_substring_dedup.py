"""Tests that substring deduplication by prefix doubling matches a brute-force reference."""

import random
from collections import Counter

import numpy as np
import pytest

from sidewatch.llm import window_exchange
from sidewatch.llm.substring_dedup import remove_repeated_passages
from sidewatch.llm.window_exchange import WINDOW, Exchange
from tests.builders import collect_as_dict
from tests.llm.corpora import (
    deduplicate_by_id,
    documents,
    make_rows_with_edge_cases,
    words,
)


def brute_force_substring_dedup(texts, window_size):
    """Map each document ID to (word count, removed count, remaining words, longest repeated window length)."""
    tokens_by_id = {
        doc_id: tuple(text.encode().split()) for doc_id, text in texts.items()
    }

    def get_ngrams(doc_id, length):
        return [
            tokens_by_id[doc_id][i : i + length]
            for i in range(len(tokens_by_id[doc_id]) - length + 1)
        ]

    longest_repeat, active_ids, length = (
        dict.fromkeys(tokens_by_id, 0),
        set(tokens_by_id),
        window_size // 2,
    )
    while active_ids:
        counts = Counter(
            ngram for doc_id in active_ids for ngram in get_ngrams(doc_id, length)
        )
        active_ids = {
            doc_id
            for doc_id in active_ids
            if any(counts[ngram] > 1 for ngram in get_ngrams(doc_id, length))
        }
        longest_repeat, length = (
            longest_repeat | dict.fromkeys(active_ids, length),
            2 * length,
        )

    seen, results = set(), {}
    for doc_id, tokens in sorted(tokens_by_id.items()):
        removed_positions = set()
        for i, ngram in enumerate(get_ngrams(doc_id, window_size)):
            removed_positions.update(range(i, i + window_size) if ngram in seen else ())
            seen.add(ngram)
        remaining_words = [
            word for i, word in enumerate(tokens) if i not in removed_positions
        ]
        results[doc_id] = (
            len(tokens),
            len(removed_positions),
            remaining_words,
            longest_repeat[doc_id],
        )
    return results


def run_substring_dedup(spark, rows, **kwargs):
    result = remove_repeated_passages(documents(spark, rows), **kwargs)
    rows_by_id = collect_as_dict(
        result, "doc_id", "n_words", "n_removed", "text", "longest_repeat"
    )
    return {
        doc_id: (*row[:2], row[2].encode().split(), row[3])
        for doc_id, row in rows_by_id.items()
    }


def test_matches_brute_force_on_boundary_lengths_and_edge_case_rows(spark):
    passage = words("passage", 70)
    texts = [
        words(0, 9) + passage,
        passage,
        [word.upper() for word in passage],
        words(1, 15) * 4,
    ]
    texts += [
        words(size, 30) + passage[5 : 5 + size] + words(-size, 3)
        for size in (10, 19, 20, 21, 55)
    ]
    partial_matches = [passage[:10] + passage[30:40], passage[:12], passage[12:25]]
    rows = make_rows_with_edge_cases(
        [" ".join(text) for text in texts + partial_matches] + ["\n\t".join(passage)]
    )
    assert run_substring_dedup(spark, rows) == brute_force_substring_dedup(
        deduplicate_by_id(rows), 20
    )


def test_dense_repeats_with_many_buckets_and_multi_stage_shuffle(spark, monkeypatch):
    monkeypatch.setattr(window_exchange, "WINDOWS_PER_BUCKET", 200)
    monkeypatch.setattr(window_exchange, "DIRECT_BUCKETS", 4)
    rng = random.Random(3)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(70))))
        for doc_id in range(80)
    ]
    assert run_substring_dedup(
        spark, rows, window=8, first_length=4
    ) == brute_force_substring_dedup(deduplicate_by_id(rows), 8)


def test_preserves_whitespace_and_allows_last_length_equal_to_window(spark):
    docs = documents(spark, [(1, "a b c d"), (2, "Title\n\na  b c d\nend\tof it")])
    result = remove_repeated_passages(docs, window=4, first_length=4, last_length=4)
    assert collect_as_dict(result, "doc_id", "text", "removed") == {
        1: ("a b c d", []),
        2: ("Title\n\nend\tof it", [{"start": 1, "end": 5}]),
    }


def test_hot_key_is_distributed_evenly_across_buckets():
    windows = np.zeros(16_000, WINDOW)
    windows["name"], windows["doc_id"] = 7, np.arange(len(windows))
    buckets = Exchange.for_windows(
        16 * window_exchange.WINDOWS_PER_BUCKET
    ).by_name.send(windows)
    assert buckets["n_windows"].to_pylist() == pytest.approx([1000] * 16, rel=0.15)


def test_empty_input(spark):
    assert run_substring_dedup(spark, []) == {}


def test_rejects_window_size_not_reachable_by_doubling(spark):
    with pytest.raises(ValueError, match="window"):
        remove_repeated_passages(documents(spark, []), window=30)
