"""Builders for small test corpora. All texts, names and numbers in these tests are synthetic."""

import random

from pyspark.sql import functions as F

from tests.builders import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = """n_words score kept start end size count words tokens template key at value kind family bucket
votes host path rule verdict block domain budget n_tokens epoch removed length unwanted_id row""".split()

_SYLLABLES = "ka lo mi ren tu sa vor ne pli os éa ün".split()


def words(seed, count):
    """Generate random words with enough variety to avoid accidental duplicate passages."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(count)]


def prose(seed, count=120):
    """Generate clean text with punctuation and line breaks."""
    separators = {7: ". ", 15: ", ", 23: ".\n"}
    return "".join(
        word + separators.get(i % 24, " ") for i, word in enumerate(words(seed, count))
    ).strip()


def junk(seed):
    """Generate low-quality text using one of four corruption patterns."""
    tokens = prose(f"junk {seed}", 80).split()
    variants = (
        "### ".join(tokens),
        "!! ".join(tokens).upper(),
        " | ".join(tokens),
        " ".join(tokens[:3] * 30),
    )
    return variants[seed % len(variants)]


# Null, blank, very short, irregularly spaced, non-ASCII, repetitive and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    " a b c\x1cd\x00e\x85f \n\n a b ",
    "İ ΣΑΣ ß 🌿 é ́x 漢字。 <|endoftext|>",
    "again " * 90,
    "same line\r\nsame line\r\n\nsame line\n \n \n",
    "x" * 200_000,
    prose("long", 30_000),
]


def make_rows_with_edge_cases(texts):
    """Assign IDs to ``texts`` and add edge-case texts, a duplicate row, a duplicate ID and a null ID."""
    rows = [
        *enumerate(texts),
        *((-1 - i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    return [
        *rows,
        rows[0],
        (2**62, prose("twin a")),
        (2**62, prose("twin b")),
        (None, prose("no id")),
    ]


def deduplicate_by_id(rows):
    """Keep the lexicographically greatest text per non-null ID, as cross-document operators do."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def with_clashes(df):
    conflicting_columns = {
        name: F.lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    edge_case_columns = {
        "extra.tags": F.create_map(F.lit("a"), F.lit(1)),
        "a `quoted` name": F.lit(0),
    }
    return df.withColumns(conflicting_columns | edge_case_columns)


def documents(spark, rows):
    """Create a multi-partition document DataFrame with extra columns that operators must tolerate."""
    return with_clashes(create_df(spark, rows, DOCUMENT_SCHEMA).repartition(3))


def sort_rows(rows):
    """Sort expected rows in the same order as ``collect_sorted_rows``."""
    return sorted(rows, key=repr)
