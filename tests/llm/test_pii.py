"""Tests for PII format detection (against reference regexes) and bootstrapping. All PII here is synthetic."""

import hashlib
import random
import re

from sidewatch.llm import queries
from sidewatch.llm.pii import detect_pii, redact
from tests.builders import create_df, collect_as_dict, read_table, collect_sorted_rows
from tests.llm.corpora import (
    deduplicate_by_id,
    documents,
    sort_rows,
    make_rows_with_edge_cases,
    prose,
)


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 13 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_formatted_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_FORMATS.items()
        for match in re.finditer(pattern, text if re.search("[0-9@]", text) else "")
        if is_valid(match[0])
    ]


def collect_detected_pii(spark, texts, **kwargs):
    spans_df = detect_pii(documents(spark, enumerate(texts)), **kwargs).filter(
        "NOT by_format"
    )
    spans = collect_sorted_rows(spans_df, "doc_id", "kind", "start", "end")
    return {(kind, texts[doc_id][start:end]) for doc_id, kind, start, end in spans}


def test_format_detection_matches_regexes_on_random_and_edge_case_rows(spark):
    parts = [
        "a@b.example",
        "x.y+z",
        "@",
        ".",
        ".",
        " ",
        "-",
        "+",
        "(",
        "\n",
        "🌿",
        "é",
        "0",
        "25",
        "256",
    ]
    parts += [
        "192.0.2.7",
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
        "0000000000000",
        "٣",
    ]
    rng = random.Random(5)
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(600)]
    rows = make_rows_with_edge_cases(
        [
            *texts,
            "1 " * 100_000,
            "a@b" + ".c" * 50_000,
            "9" * 400 + ".1.1.1",
            "7 é " * 20_000,
        ]
    )
    spans_df = detect_pii(documents(spark, rows))
    expected = [
        (doc_id, *span)
        for doc_id, text in deduplicate_by_id(rows).items()
        for span in find_formatted_pii_spans(text)
    ]
    assert collect_sorted_rows(
        spans_df.filter("by_format"), "doc_id", "kind", "start", "end"
    ) == sort_rows(expected)


def test_bootstrapping_learns_patterns_transitively_from_seeds(spark):
    seeds = [
        f"{prose(n, 8)} Call me on +1 555 010 {1000 + n}\n{prose(-n, 8)}"
        for n in range(200)
    ]
    local_numbers = [f"0555/{7000 + n}" for n in range(20)]
    first_hop = [f"🌿 call me on {number}" for number in local_numbers]
    second_hop = [f"Mobile: {number}" for number in (*local_numbers, "0555-99-99")]
    unrelated = [f"order number {500_000 + n} has shipped" for n in range(30)]
    unrelated += [f"order number +1 555 010 {1000 + n} has shipped" for n in range(5)]
    detected = collect_detected_pii(spark, seeds + first_hop + second_hop + unrelated)
    assert detected == {("phone", number) for number in (*local_numbers, "0555-99-99")}


def test_learns_patterns_from_custom_seeds_but_not_from_one_repeated_value(spark):
    patients = [f"Patient no: PX-{1000 + n}" for n in range(12)]
    duplicates = ["write to a@b.example"] * 50 + ["write to room-101"]
    seed_rows = [("patient", f"PX-{1000 + n}") for n in range(11)]
    tied_seed_rows = [("case", value) for _, value in seed_rows]
    seeds_df = create_df(
        spark, [*seed_rows, *tied_seed_rows, (None, None)], "kind string, value string"
    )
    assert collect_detected_pii(spark, patients + duplicates, seeds=seeds_df) == {
        ("patient", text[-7:]) for text in patients
    }


def test_credential_assignments_seed_detection_in_other_contexts(spark):
    keys = [f"not-a-real-key-{i}" for i in range(11)]
    texts = [f'TOKEN = "{key}"' for key in keys[1:]] + [
        f"Authorization: Bearer {key}" for key in keys
    ]
    assert collect_detected_pii(spark, [*texts, "a token of 2025-01-01"]) == {
        ("secret", key) for key in keys
    }


def test_seeds_and_assigned_values_do_not_require_digits_or_min_length(spark):
    # These credentials, names and handles are made up for the test.
    texts = [
        'password = "correcthorsebattery"',
        "🌿 API_KEY: x7",
        "secret:\n  token: größe",
        "Token: it",
    ]
    texts += [
        "ask @night_owl or Jo Doe (Jo)",
        "it is a token of thanks to Joan",
        "password: a@b.example",
    ]
    seed_rows = [("handle", "@night_owl"), ("name", "Jo Doe"), ("name", "Jo")]
    docs = documents(spark, enumerate(texts))
    spans_df = detect_pii(
        docs, seeds=create_df(spark, seed_rows, "kind string, value string")
    )
    actual = [
        (n, kind, texts[n][a:b])
        for n, kind, a, b in collect_sorted_rows(
            spans_df, "doc_id", "kind", "start", "end"
        )
    ]
    secrets = [
        (0, "correcthorsebattery"),
        (1, "x7"),
        (2, "token"),
        (2, "größe"),
        (3, "it"),
    ]
    expected = [(n, "secret", value) for n, value in secrets] + [
        (4, *seed) for seed in seed_rows
    ]
    assert sort_rows(actual) == sort_rows([*expected, (6, "email", "a@b.example")])


def test_redaction_merges_overlapping_spans(spark):
    docs = documents(
        spark, [(1, "é a@192.0.2.7, 192.0.2.8 end"), (2, "nothing"), (3, None)]
    )
    redacted = collect_as_dict(redact(docs, detect_pii(docs)), "doc_id", "text")
    assert redacted == {1: "é [email], [ip] end", 2: "nothing", 3: ""}


def test_empty_input(spark):
    assert detect_pii(documents(spark, [])).isEmpty()


def test_query_returns_span_counts_and_hash_per_document(spark, larger_dir):
    results = {
        row.doc_id: row for row in queries.personal_data(spark, larger_dir).collect()
    }
    docs = read_table(larger_dir, "documents")
    assert len(results) == len(docs)
    for doc in docs:
        row, spans = results[doc["doc_id"]], [
            ":".join(map(str, s)) for s in find_formatted_pii_spans(doc["text"] or "")
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
            for kind in PII_FORMATS
        )
        assert set(spans) <= set(row.spans.split(","))
