"""Tests for text statistics (against a Python reference) and the label model (against known accuracies)."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sidewatch.llm.quality_rules import (
    ABSTAIN,
    BAD,
    GOOD,
    fit_label_model,
    apply_quality_rules,
)
from tests.builders import create_df, collect_as_dict, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    sort_rows,
    junk,
    make_rows_with_edge_cases,
    prose,
    words,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_counts(text):
    tokens = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    failed = len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_counts_match_reference_on_edge_case_rows(spark):
    rng, phrase = random.Random(4), "v w x y z"
    boundary_texts = [
        " ".join([phrase, *words(5, count), phrase]) for count in (39, 40)
    ]
    noise = [
        "".join(rng.choices("aab  \n\t#|", k=rng.randrange(300))) for _ in range(100)
    ]
    rows = make_rows_with_edge_cases(
        [*boundary_texts, prose(6, 9), prose(6, 10), *noise, *map(junk, range(4))]
    )
    result = apply_quality_rules(documents(spark, rows))
    expected = [(doc_id, *compute_base_counts(text or "")) for doc_id, text in rows]
    assert collect_sorted_rows(result, "doc_id", *BASE_COLUMNS) == sort_rows(expected)
    assert result.filter(
        "base_failed AND kept OR NOT quality_probability BETWEEN 0 AND 1"
    ).isEmpty()


def test_rejects_junk_but_keeps_good_text_with_one_bad_vote(spark):
    unpunctuated_text = " ".join(words(7, 200))
    good_texts = [
        unpunctuated_text,
        *(prose(seed, 10 + 3 * seed) for seed in range(150)),
    ]
    result = apply_quality_rules(
        documents(spark, enumerate([*good_texts, *map(junk, range(32))]))
    )
    verdicts = collect_as_dict(result, "doc_id", "kept", "votes")
    assert {doc_id for doc_id, (kept, _) in verdicts.items() if kept} == set(
        range(len(good_texts))
    )
    assert BAD in verdicts[0][1]


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = random.Random(8)
    good_accuracies = (0.98, 0.9, 0.95, 0.6, 0.85)
    bad_accuracies = (0.9, 0.8, 0.5, 0.55, 0.95)

    def sample_vote(label, accuracy):
        return (
            ABSTAIN
            if rng.random() < 0.2
            else label if rng.random() < accuracy else -label
        )

    true_labels = rng.choices([GOOD, BAD], [7, 3], k=20_000)
    accuracies = {GOOD: good_accuracies, BAD: bad_accuracies}
    rows = [
        (label, [sample_vote(label, accuracy) for accuracy in accuracies[label]])
        for label in true_labels
    ]
    votes_df = create_df(spark, rows, "truth int, votes array<int>")
    model = fit_label_model(votes_df, len(good_accuracies))
    assert model.parameters() == pytest.approx(
        (0.7, *good_accuracies, *bad_accuracies), abs=0.025
    )

    n_correct = votes_df.filter(
        (model.posterior(F.col("votes")) >= 0.5) == (F.col("truth") == GOOD)
    ).count()
    n_correct_baseline = sum(
        (BAD not in votes) == (label == GOOD) for label, votes in rows
    )
    assert n_correct > 0.95 * len(rows) > 1.3 * n_correct_baseline


def test_empty_input(spark):
    assert apply_quality_rules(documents(spark, [])).isEmpty()
