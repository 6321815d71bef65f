"""Test generic operators against brute-force results, including code paths used only for large inputs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sidewatch.operators.components import connected_components
from sidewatch.operators.cosine import nearest_neighbours
from sidewatch.operators.sequences import (
    Sequences,
    previous_non_null,
    running_sum,
    next_non_null,
)
from sidewatch.sources import tables
from tests.brute_force import find_connected_components
from tests.builders import create_df, collect_as_dict, collect_sorted_rows


@pytest.mark.parametrize("long_rows, sliced", [(10, True), (1000, False)])
def test_sequence_scans_handle_skewed_key(spark, long_rows, sliced):
    rng = random.Random(1)
    keys = rng.choices(["a", "hot", None, "z"], [1, 12, 1, 1], k=300)
    # Use sparse values so that some slices have no non-null value to propagate.
    rows = [
        (key, time, time if time % 110 < 6 else None) for time, key in enumerate(keys)
    ]
    df = create_df(spark, rows, "key string, time int, value int")
    sequences = Sequences.of(df, ["key"], ["time"], long_rows)
    value = F.col("value")
    scanned = sequences.scan(
        total=running_sum(value),
        before=previous_non_null(value),
        after=next_non_null(value),
    )

    def compute_expected_row(key, time, current_value):
        values = [
            value for row_key, _, value in rows if row_key == key and value is not None
        ]
        preceding = [v for v in values if v < time]
        following = [v for v in values if v > time]
        total = sum(preceding) + (current_value or 0)
        return (
            key,
            time,
            current_value,
            total,
            max(preceding, default=None),
            min(following, default=None),
        )

    assert sequences.sliced == sliced
    assert collect_sorted_rows(scanned.rows) == sorted(
        (compute_expected_row(*row) for row in rows), key=repr
    )


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    rng = random.Random(2)
    chain = rng.sample(range(120), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(201, 240)),
        (300, 301),
        (301, 300),
    ]
    edges += [tuple(rng.sample(range(400, 480), 2)) for _ in range(40)]
    edges_df = create_df(spark, [*edges, (999, 999)], "node long, other long")
    labels = collect_as_dict(connected_components(edges_df), "node", "component")
    actual = {
        frozenset(node for node in labels if labels[node] == label)
        for label in labels.values()
    }
    assert actual == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


@pytest.mark.parametrize("tile", [(7, 3), (512, 4096)])
def test_nearest_neighbours_across_tiles(spark, tile):
    counts = np.random.default_rng(5).poisson(0.15, (40, 12)).astype(float)
    counts[:9] = np.arange(12) < 2
    counts = np.hstack([counts, np.diag(np.arange(40) % 5 == 0)])
    counts = counts[counts.any(axis=1)]
    unit_vectors = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    nonzero_entries = [
        (int(i), int(j), unit_vectors[i, j]) for i, j in zip(*unit_vectors.nonzero())
    ]
    vectors_df = create_df(
        spark, nonzero_entries, "item int, feature int, weight double"
    )

    expected = []
    for item, similarities in enumerate((unit_vectors @ unit_vectors.T).round(9)):
        similarities[item] = 0
        neighbours = sorted(
            (-similarity, neighbour)
            for neighbour, similarity in enumerate(similarities)
            if similarity
        )
        for rank, (_, neighbour) in enumerate(neighbours[:3], 1):
            expected.append(
                (
                    item,
                    rank,
                    neighbour,
                    np.count_nonzero(counts[item] * counts[neighbour]),
                )
            )
    actual_df = nearest_neighbours(vectors_df, 3, *tile).drop("similarity")
    assert sorted(collect_sorted_rows(actual_df)) == expected
