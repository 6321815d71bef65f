"""Test the suffix automaton and license scanner against brute-force substring and token searches."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sidewatch.llm.license_texts import LICENSE_TITLES, LICENSE_TEMPLATES
from sidewatch.llm.licenses import scan_licenses
from sidewatch.llm.suffix_automaton import SuffixAutomaton
from tests.builders import collect_as_dict, collect_sorted_rows
from tests.llm.corpora import documents, sort_rows, make_rows_with_edge_cases, prose

LICENSE_TEXTS = dict(reversed(LICENSE_TEMPLATES))


def tokenize_license(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("abc", min_size=1, max_size=12), min_size=1, max_size=4),
    st.lists(st.text("abcx", min_size=1, max_size=25), min_size=1, max_size=3),
)
def test_matching_statistics_returns_longest_matching_suffixes(patterns, texts):
    automaton = SuffixAutomaton(
        [list(map("abc".find, pattern)) for pattern in patterns], 3
    )
    positions = [
        (i, end)
        for i, pattern in enumerate(patterns)
        for end in range(len(pattern) + 1)
    ]
    prefixes = [text[: end + 1] for text in texts for end in range(len(text))]
    tokens, is_start = np.array(
        [("abc".find(prefix[-1]), len(prefix) == 1) for prefix in prefixes]
    ).T
    for prefix, state, length in zip(
        prefixes, *automaton.matching_statistics(tokens, is_start.astype(bool))
    ):
        suffixes = (prefix[start:] for start in range(len(prefix) + 1))
        longest = next(
            suffix
            for suffix in suffixes
            if any(suffix in pattern for pattern in patterns)
        )
        end_positions = {
            (i, end) for i, end in positions if patterns[i][:end].endswith(longest)
        }
        assert length == len(longest) and set(automaton.occurrences[state]) == (
            end_positions if longest else set()
        )


def test_finds_all_license_names_in_random_and_edge_case_rows(spark):
    parts = [
        "MIT",
        "mit-",
        "Apache",
        "general public",
        "LICENSE",
        "license_",
        "licenses",
        "licenseé",
        "\n",
    ]
    rng = random.Random(7)
    rows = make_rows_with_edge_cases(
        [" ".join(rng.choices(parts, k=rng.randrange(20))) for _ in range(300)]
    )

    def build_expected_row(doc_id, text):
        tokens = tokenize_license(text)
        name_matches = [
            {"label": label, "start": start}
            for label, name_tokens in (
                (label, tokenize_license(name)) for label, name in LICENSE_TITLES
            )
            for start in range(len(tokens))
            if tokens[start : start + len(name_tokens)] == name_tokens
        ]
        return doc_id, len(tokens), name_matches

    result = scan_licenses(documents(spark, rows))
    assert collect_sorted_rows(result, "doc_id", "n_words", "names") == sort_rows(
        build_expected_row(*row) for row in rows
    )
    assert result.filter(
        "NOT score BETWEEN 0 AND 1 OR doc_id < 0 AND score > 0"
    ).isEmpty()


def test_distinguishes_similar_license_templates(spark):
    rows = enumerate(
        f"{prose(label, 30)} {text} {prose(text)}" for label, text in LICENSE_TEMPLATES
    )
    actual = collect_as_dict(scan_licenses(documents(spark, rows)), "doc_id", "spans")
    for doc_id, (label, text) in enumerate(LICENSE_TEMPLATES):
        end = 30 + len(tokenize_license(text))
        assert actual[doc_id] == [
            {"label": label, "start": 30, "end": end, "coverage": 1}
        ]


def test_spans_tolerate_small_edits_but_exclude_scattered_fragments(spark):
    edited = (
        LICENSE_TEXTS["bsd-3-clause"]
        .replace("the copyright holder", "Acme Ltd")
        .replace("binary", "object")
    )
    fragments = re.findall(r"(?:\S+\s*){1,6}", LICENSE_TEXTS["mit"])
    texts = [
        edited,
        " ".join(reversed(fragments)),
        f" {prose(0, 20)} ".join(fragments),
        LICENSE_TEXTS["isc"] * 2,
    ]
    actual = collect_as_dict(
        scan_licenses(documents(spark, enumerate(texts))),
        "doc_id",
        "spans.label",
        "score",
    )
    assert [actual[doc_id][0] for doc_id in range(4)] == [
        ["bsd-3-clause"],
        [],
        [],
        ["isc", "isc"],
    ]
    assert 0.9 < actual[0][1] < 1 and 0 < actual[1][1] < 0.3


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
