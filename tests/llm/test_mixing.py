"""Tests for hierarchical token budget allocation and per-source sampling from shuffled epochs."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from sidewatch.llm.mixing import MIX_LEVELS, MixConfig, mix_sources
from tests.builders import collect_sorted_rows
from tests.llm.corpora import deduplicate_by_id, documents, make_rows_with_edge_cases


def allocate_leaf_budgets(budget, capacities, config, depth=0):
    """Return each leaf's budget, using weighted water-filling at each level to respect capacities."""
    if depth == len(MIX_LEVELS):
        return dict.fromkeys(capacities, budget)
    children = defaultdict(dict)
    for leaf, capacity in capacities.items():
        children[leaf[depth]][leaf] = capacity
    child_caps = {name: sum(leaves.values()) for name, leaves in children.items()}
    weights, shares = {
        name: config.weights.get(MIX_LEVELS[depth], {}).get(name, 1)
        for name in children
    }, {}
    while weights:
        rate = (budget - sum(shares.values())) / sum(weights.values())
        saturated = [
            name for name in weights if child_caps[name] <= rate * weights[name]
        ]
        shares |= {
            name: min(child_caps[name], rate * weights.pop(name))
            for name in saturated or list(weights)
        }
    allocations = (
        allocate_leaf_budgets(shares[name], leaves, config, depth + 1)
        for name, leaves in children.items()
    )
    return {
        leaf: share for allocation in allocations for leaf, share in allocation.items()
    }


def test_unused_budget_is_redistributed_to_siblings_first(spark):
    doc_counts = {
        ("en", "tiny"): 5,
        ("en", "big"): 200,
        ("de", "big"): 200,
        ("en", "shelf"): 200,
    }
    leaves = [leaf for leaf, count in doc_counts.items() for _ in range(count)]
    docs = documents(
        spark, [(doc_id, "word", *leaf) for doc_id, leaf in enumerate(leaves)]
    )
    config = MixConfig(
        {"tiny": "web", "big": "web", "shelf": "books"},
        {"domain": {"web": 3}},
        total_tokens=200,
    )
    sampled_counts = Counter(
        collect_sorted_rows(mix_sources(docs, config), "lang", "source")
    )
    assert sampled_counts == {
        ("en", "tiny"): 5,
        ("en", "big"): 70,
        ("de", "big"): 75,
        ("en", "shelf"): 50,
    }


def test_budgets_and_samples_match_reference_with_skewed_sources(spark):
    rng = random.Random(9)
    sources = ["hot"] * 12 + ["a", "b", "c", "d", "banned", None]
    langs = ["en"] * 9 + ["de", "de", None]
    rows = [
        (n, None, rng.choice(langs), rng.choice(sources), rng.randint(1, 50))
        for n in range(1500)
    ]
    domains = {"hot": "web", "a": "web", "banned": "web", "b": "books", "c": "books"}
    weights = {
        "domain": {"web": 5, "books": 1.5},
        "lang": {"en": 3},
        "source": {"banned": 0, "c": 2},
    }
    config = MixConfig(domains, weights, corpus_share=1.2, max_epochs=3, seed=4)
    docs = documents(spark, rows)
    mixed_df = mix_sources(docs, config, tokens=F.col("n_chars"))

    leaves = defaultdict(dict)
    for doc_id, _, lang, source, size in rows:
        leaves[domains.get(source, "other"), lang, source][doc_id] = size
    capacities = {
        leaf: 3 * sum(sizes.values())
        for leaf, sizes in leaves.items()
        if "banned" not in leaf
    }
    budgets = {
        row[:3]: row[3] for row in collect_sorted_rows(mixed_df, *MIX_LEVELS, "budget")
    }
    assert budgets == pytest.approx(
        allocate_leaf_budgets(1.2 * sum(row[4] for row in rows), capacities, config),
        abs=0.51,
    )

    epochs_df = docs.selectExpr("doc_id", "explode(sequence(0L, 2L)) AS epoch")
    order = sorted(
        collect_sorted_rows(
            epochs_df,
            "epoch",
            F.xxhash64(F.lit(config.seed), "epoch", "doc_id"),
            "doc_id",
        )
    )
    expected = []
    for leaf, remaining in budgets.items():
        for epoch, _, doc_id in order:
            if doc_id in leaves[leaf] and remaining > 0:
                expected.append((doc_id, epoch))
                remaining -= leaves[leaf][doc_id]
    assert sorted(collect_sorted_rows(mixed_df, "doc_id", "epoch")) == sorted(expected)


def test_oversized_budget_selects_all_non_blank_documents_in_every_epoch(spark):
    rows = make_rows_with_edge_cases(["a b", "c"])
    mixed_df = mix_sources(
        documents(spark, rows), MixConfig(total_tokens=10**15, max_epochs=2)
    )
    expected = [
        (doc_id, epoch)
        for doc_id, text in deduplicate_by_id(rows).items()
        if text.strip()
        for epoch in (0, 1)
    ]
    assert sorted(collect_sorted_rows(mixed_df, "doc_id", "epoch")) == expected


def test_empty_input(spark):
    assert mix_sources(documents(spark, []), MixConfig()).isEmpty()


@pytest.mark.parametrize(
    "change", [{"max_epochs": 0}, {"corpus_share": -1}, {"weights": {"language": {}}}]
)
def test_rejects_invalid_config(change):
    with pytest.raises(ValueError):
        replace(MixConfig(), **change)
