"""Test detection of verbatim and reparameterised benchmark items. All questions here are synthetic."""

import pytest

from sidewatch.llm import queries
from sidewatch.llm.decontamination import find_benchmark_matches, flag_contamination
from tests.builders import create_df, collect_as_dict, read_table, collect_sorted_rows
from tests.llm.corpora import (
    deduplicate_by_id,
    documents,
    make_rows_with_edge_cases,
    prose,
    with_clashes,
    words,
)

ITEM_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the shop and {1} rides {3} {4} to the lake. If {0} turns back halfway,"
    " how much further than {0} has {1} gone by the time that both are home?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Ada", "Bruno", 3, 12, "miles")
SHORT_QUESTION = "Why do owls hunt at night?"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, None),
    (4, ""),
    (5, "12 + 7"),
]
BENCHMARK_ITEMS += [(None, prose("item", 30))]

# Maps each passage to its expected (item_ids, reparameterised) result.
EXPECTED_LEAKS = {
    ORIGINAL_QUESTION: ([1], False),
    ORIGINAL_QUESTION.upper().replace(" ", " \n"): ([1], False),
    QUESTION_TEMPLATE.format("Mei Lin", "Örjan", "1,250.5", 7, "km"): ([1], True),
    " ".join(ORIGINAL_QUESTION.split()[4:19]): ([1], False),
    f"{SHORT_QUESTION} {ORIGINAL_QUESTION}": ([1, 2], False),
    prose("item", 30): ([], False),
}
CLEAN_TEXTS = [
    " ".join(ORIGINAL_QUESTION.split()[4:14]),
    "Ada walks 3 miles to the farm. Has Bruno gone home by the time that she turns back?",
    "Why do owls hunt at dawn? 12 + 7",
]


def test_flags_only_contaminated_documents(spark):
    passages = [*EXPECTED_LEAKS, *CLEAN_TEXTS]
    rows = make_rows_with_edge_cases(
        [f"{prose(n)} {passage} {prose(-n)}" for n, passage in enumerate(passages, 1)]
        + [SHORT_QUESTION]
    )
    flagged = flag_contamination(
        documents(spark, rows),
        with_clashes(create_df(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)),
    )
    expected = dict.fromkeys(deduplicate_by_id(rows), (False, [], False))
    expected |= {
        doc_id: (True, *leak) for doc_id, leak in enumerate(EXPECTED_LEAKS.values())
    }
    expected[len(passages)] = (True, [2], False)
    assert (
        collect_as_dict(
            flagged, "doc_id", "contaminated", "item_ids", "reparameterised"
        )
        == expected
    )


def test_template_match_with_inconsistent_substitutions_is_not_a_leak(spark):
    inconsistent_text = ORIGINAL_QUESTION.replace("If Ada", "If Carl").replace(
        "than Ada has Bruno", "than Dora has Emil"
    )
    docs = documents(spark, [(1, f"See: {ORIGINAL_QUESTION}"), (2, inconsistent_text)])
    matches = find_benchmark_matches(
        docs, create_df(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)
    ).filter("coverage = 1")
    actual = collect_sorted_rows(
        matches, "doc_id", "start", "n_changed", "consistency", "is_leak"
    )
    assert actual == [(1, 1, 0, 1.0, True), (2, 0, 3, 0.25, False)]


def test_detects_verbatim_and_reparameterised_items_with_many_parameters(spark):
    reparameterised = {
        "Tom ran 5 km in 30 minutes and Anna ran 8 km in 45 minutes. Who was faster?": (
            "Raj ran 2 miles in 11 hours and Mia ran 9 miles in 50 hours. Who was faster?"
        ),
        "A train travels 120 km in 2 hours and 180 km in 3 hours. Find its speed.": (
            "A train travels 75 miles in 4 days and 90 miles in 6 days. Find its speed."
        ),
        "Find the median of 12, 15, 7, 9, 22, 31, 4, 18, 27, 40.": (
            "Find the median of 1, 2, 3, 5, 8, 13, 21, 34, 55, 89."
        ),
    }
    items = [
        *reparameterised,
        "Who wrote Pride and Prejudice?",
        "Who wrote Hamlet?",
        "Compute 17 * 23 - 5",
    ]
    items += ["2 3 5 7 11 13 17 19 23 29 31 37 41 43"]
    unrelated = [
        "Who wrote Romeo and Juliet?",
        "Room 4 5 6",
        "part of " + " ".join(map(str, range(40))),
    ]
    passages = [*items, *reparameterised.values(), *unrelated]
    texts = [
        f"{prose(n, 9)} Intro {passage} Outro" for n, passage in enumerate(passages)
    ] + ["12 + 7"]
    benchmark = create_df(
        spark, list(enumerate([*items, "12 + 7", "part"])), ITEM_SCHEMA
    )
    flagged = flag_contamination(documents(spark, enumerate(texts)), benchmark).filter(
        "contaminated"
    )
    expected = {n: ([n], 1.0, False) for n in range(len(items))}
    expected |= {len(items) + n: ([n], 1.0, True) for n in range(len(reparameterised))}
    expected[len(passages)] = ([len(items)], 1.0, False)
    assert (
        collect_as_dict(flagged, "doc_id", "item_ids", "coverage", "reparameterised")
        == expected
    )


def test_coverage_combines_nearby_fragments_but_not_repeated_or_distant_ones(spark):
    item = words("edited", 20)
    repetitive_item = ["again"] * 20
    passages = [
        [*item[:10], "extra", *item[10:]],
        item[:10] + item[11:],
        item[:8] * 2,
        item[:10] + words("between", 60) + item[10:],
        repetitive_item[:9],
    ]
    docs = documents(spark, enumerate(map(" ".join, passages)))
    flagged = flag_contamination(
        docs,
        create_df(
            spark, [(1, " ".join(item)), (2, " ".join(repetitive_item))], ITEM_SCHEMA
        ),
    )
    assert collect_as_dict(flagged.filter("contaminated"), "doc_id", "coverage") == {
        0: 1.0,
        1: 0.95,
    }


@pytest.mark.parametrize(
    "rows, items", [([], BENCHMARK_ITEMS), ([(1, ORIGINAL_QUESTION)], [])]
)
def test_handles_empty_input(spark, rows, items):
    flagged = flag_contamination(
        documents(spark, rows), create_df(spark, items, ITEM_SCHEMA)
    )
    assert collect_sorted_rows(flagged, "contaminated") == [(False,)] * len(rows)


def test_query_flags_all_verbatim_matches_and_no_unrelated_documents(spark, larger_dir):
    def get_ngrams(text, n):
        tokens = "".join(
            char if char.isalnum() else " " for char in (text or "").lower()
        ).split()
        return {tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)}

    def find_overlapping_doc_ids(n):
        benchmark_ngrams = set().union(*(get_ngrams(item["text"], n) for item in items))
        return {
            doc["doc_id"]
            for doc in docs
            if get_ngrams(doc["text"], n) & benchmark_ngrams
        }

    items = read_table(larger_dir, "benchmark")
    docs = read_table(larger_dir, "documents")
    flagged = collect_as_dict(
        queries.benchmark_leaks(spark, larger_dir).filter("contaminated"), "doc_id"
    )
    assert (
        set()
        < find_overlapping_doc_ids(13)
        <= set(flagged)
        <= find_overlapping_doc_ids(8)
    )


def test_detects_every_benchmark_item_between_capitalised_words(spark, largest_dir):
    items = [
        (item["item_id"], item["text"]) for item in read_table(largest_dir, "benchmark")
    ]
    docs = documents(
        spark,
        [
            (item_id, f"{prose(item_id, 9)} Intro {text} Outro")
            for item_id, text in items
        ],
    )
    flagged = collect_as_dict(
        flag_contamination(docs, create_df(spark, items, ITEM_SCHEMA)),
        "doc_id",
        "item_ids",
    )
    assert flagged == {item_id: [item_id] for item_id, _ in items}
