"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from sidewatch.llm.jaccard_join import jaccard_join
from sidewatch.llm.set_relations import Posting, probe_posting_list
from tests.brute_force import find_connected_components
from tests.builders import collect_as_dict
from tests.llm.corpora import (
    deduplicate_by_id,
    documents,
    make_rows_with_edge_cases,
    words,
)


def brute_force_jaccard_join(texts, length=5, percent=80):
    """Return the shingle count, connected component ID and link count for each document ID."""

    def get_shingles(text):
        tokens = tuple(text.encode().lower().split())
        return {
            tokens[i : i + length] for i in range(max(len(tokens) - length, 0) + 1)
        } - {()}

    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    links = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= percent * (len(left) + len(right) - overlap)
    ]
    component_ids = {
        doc_id: min(component)
        for component in find_connected_components(set(shingle_sets), links)
        for doc_id in component
    }
    endpoints = [doc_id for link in links for doc_id in link]
    return {
        doc_id: (len(shingles), component_ids[doc_id], endpoints.count(doc_id))
        for doc_id, shingles in shingle_sets.items()
    }


def run_jaccard_join(spark, rows, **kwargs):
    result = jaccard_join(documents(spark, rows), **kwargs)
    return collect_as_dict(result, *result.columns)


def generate_near_duplicates(seed):
    """Generate exact and near duplicates in star- and chain-shaped clusters, many sharing a footer."""
    rng = random.Random(seed)
    footer = words("footer", 25)
    texts = []
    for cluster_id in range(12):
        members = [
            words(f"{seed} {cluster_id}", rng.choice([12, 40, 90, 200]))
            + footer * (cluster_id % 2)
        ]
        for _ in range(rng.choice([1, 3, 25])):
            tokens = list(rng.choice([members[0], members[-1]]))
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(tokens))
                tokens[pos : pos + rng.randrange(3)] = words(
                    rng.random(), rng.randrange(3)
                )
            members.append(tokens)
        texts += map(" ".join, members)
    rng.shuffle(texts)
    return texts


def test_handles_threshold_boundary_short_texts_and_edge_cases(spark):
    base = words("base", 104)
    texts = [
        base,
        base[:84],
        base[21:],
        [word.upper() for word in base],
        ["a", "b"],
        ["A\t", "B"],
        ["a"],
    ]
    rows = make_rows_with_edge_cases(
        [*map(" ".join, texts), "É x", "é x", " ".join(words("long", 30_000))]
    )
    actual = run_jaccard_join(spark, rows)
    assert actual == brute_force_jaccard_join(deduplicate_by_id(rows))
    assert (actual[1], actual[2]) == ((80, 0, 1), (79, 2, 0))


def test_matches_brute_force_on_templated_documents(spark):
    def fill_template(template_name, lengths):
        suffixes = (
            [f"{template_name}{i}.{pos}" for pos in range(size)]
            for i, size in enumerate(lengths)
        )
        return [" ".join(words(template_name, 84) + suffix) for suffix in suffixes]

    texts = fill_template("alone", [0, 20]) + fill_template("apart", [11, 11, 11, 15])
    texts += fill_template("mixed", [5, 5, 10, 10, 15, 15, 16, 16, 21])
    rows = list(enumerate(texts + texts[2::3]))
    actual = run_jaccard_join(spark, rows)
    assert actual == brute_force_jaccard_join(deduplicate_by_id(rows)) and actual[
        1
    ] == (100, 0, 1)


@pytest.mark.parametrize("length, percent, tile_side", [(5, 80, 4), (2, 55, 512)])
def test_matches_brute_force_on_near_duplicate_clusters(
    spark, length, percent, tile_side
):
    rows = list(enumerate(generate_near_duplicates(percent)))
    actual = run_jaccard_join(
        spark, rows, words=length, percent=percent, tile_side=tile_side
    )
    assert actual == brute_force_jaccard_join(deduplicate_by_id(rows), length, percent)


def test_matches_brute_force_on_unclustered_random_sets(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.choices("abcdefghijklmnop", k=rng.randrange(25))))
        for doc_id in range(150)
    ]
    assert run_jaccard_join(
        spark, rows, words=1, percent=70, tile_side=3
    ) == brute_force_jaccard_join(deduplicate_by_id(rows), 1, 70)


def test_disabling_link_counts_preserves_components(spark):
    rows = list(enumerate(generate_near_duplicates(2)))
    expected = {
        doc_id: row[:2]
        for doc_id, row in brute_force_jaccard_join(deduplicate_by_id(rows)).items()
    }
    assert run_jaccard_join(spark, rows, tile_side=4, count_links=False) == expected


def test_block_skipping_preserves_all_candidate_pairs():
    rng = random.Random(2)
    postings = [
        Posting(rng.randrange(10, 16), rng.randrange(8, 20), family)
        for family in range(80)
    ]
    pairs = combinations(postings, 2)
    expected = [
        (a.family, b.family)
        for a, b in pairs
        if a.size <= b.reach and b.size <= a.reach
    ]
    assert sorted(probe_posting_list(postings)) == expected


def test_handles_empty_input(spark):
    assert run_jaccard_join(spark, []) == {}
