"""Test fuzzy matching and spelling clustering against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

from sidewatch.analyses.vocabulary import (
    cluster_event_spellings,
    match_drug_names,
    risk_by_catalog_name,
)
from sidewatch.schema import CATALOG_SCHEMA
from tests.brute_force import (
    find_connected_components,
    edit_distance,
    generate_random_words,
)
from tests.builders import create_df, report, collect_sorted_rows


def distance(left, right):
    return edit_distance(left.strip(" ").lower(), right.strip(" ").lower())


def test_drug_names_match_nearest_catalog_name(spark):
    catalog_names = [
        "Alphazol",
        "ALPHAZOL",
        "Alphazil",
        "ΟΔΟΣ",
        "Éa",
        *generate_random_words(6, 30, "abC"),
    ]
    reported_names = [
        " alphazol ",
        "Alphazel",
        "Alphzaol",
        "\tAlphazol\t",
        "οδος",
        "Éa",
        "x" * 500,
    ]
    reported_names += generate_random_words(7, 80, "aBc 🌿")
    rows = [report(drug_name=name) for name in [*reported_names, None]]
    rows.append(report(drug_name="E\u0301a", report_id=None))
    catalog_df = create_df(
        spark, [(name, "blocker", "Acme") for name in catalog_names], CATALOG_SCHEMA
    )

    def build_expected_row(name, report_count):
        min_distance = min(distance(name, entry) for entry in catalog_names)
        nearest = [
            entry for entry in catalog_names if distance(name, entry) == min_distance
        ]
        return (
            name,
            report_count,
            *(
                (min(nearest), min_distance, len(nearest))
                if min_distance <= 2
                else (None, None, 0)
            ),
        )

    expected = [
        *(build_expected_row(name, 1) for name in reported_names),
        build_expected_row("E\u0301a", 0),
    ]
    assert collect_sorted_rows(
        match_drug_names(create_df(spark, rows), catalog_df)
    ) == sorted(expected, key=repr)


def test_catalog_drug_risk_includes_only_unambiguous_matches(spark):
    catalog_rows = [
        (name, "blocker", "Acme") for name in ("Alphazol", "Alphazil", "Betamine")
    ]
    scores = {
        "Alphazol": 2,
        " ALPHAZOL": 4,
        "Alfazol": None,
        "Alphazel": 10,
        "Gamma": 10,
        None: 10,
    }
    rows = [
        report(drug_name=name, seriousness_score=score)
        for name, score in scores.items()
    ]
    rows.append(report(drug_name="Betamin", report_id=None, seriousness_score=None))
    risk_df = risk_by_catalog_name(
        create_df(spark, rows), create_df(spark, catalog_rows, CATALOG_SCHEMA)
    )
    assert collect_sorted_rows(risk_df) == [
        ("Alphazol", 3, 3, 2, 3.0, 9.0),
        ("Betamine", 1, 0, 0, None, None),
    ]


def test_event_terms_cluster_transitively_within_edit_distance_one(spark):
    long_term = "fell ill 痛み after the second dose; " * 8
    terms = [
        long_term,
        long_term[1:],
        long_term[:-3] + "!; ",
        long_term[:130] + "x" + long_term[130:],
        long_term + "abc",
    ]
    terms += [
        "Rash",
        " rash",
        "rsah",
        "İtch",
        "itch",
        "",
        "  ",
        "z",
        "xyz",
        "xz",
        "qq",
        "qr",
    ]
    terms += [f"pain {word}" for word in generate_random_words(8, 120, longest=6)]
    counts = Counter(terms + terms[::3])
    rows = [report(adverse_event=term) for term in [*counts.elements(), None]]

    edges = [pair for pair in combinations(counts, 2) if distance(*pair) <= 1]
    expected = []
    for cluster in find_connected_components(counts, edges):
        preferred_term = min(cluster, key=lambda term: (-counts[term], term))
        total = sum(counts[term] for term in cluster)
        expected += [
            (term, counts[term], preferred_term, len(cluster), total)
            for term in cluster
        ]
    assert collect_sorted_rows(
        cluster_event_spellings(create_df(spark, rows))
    ) == sorted(expected, key=repr)
