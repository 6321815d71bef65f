"""Text quality statistics, computed with row-level DataFrame expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sidewatch.llm.corpus import select_texts
from sidewatch.llm.expressions import bind_once, indices, total, split_on_whitespace

REPEAT_WINDOW = 5

# Counted after whitespace and ordinary letters have been stripped from the text.
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_bars": "|",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"\p{Nd}",
    "n_exclamations": "!",
    "n_stops": ".?。",
}
_ORDINARY_CHARS_PATTERN = r"[a-z\s\p{Ll}\p{Lo}\p{M}]++"
_SYMBOL_WORD_PATTERN = r"\s[^a-z\s\p{L}\p{N}]++(?!\S)"


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Compute statistics for each row of ``docs`` in a single pass, without a shuffle.

    Words are split on ASCII whitespace. All counts are 0 for a null or empty text.

    Returns:
        ``doc_id`` and these counts:

        - ``n_words``, ``word_chars`` (in code points) and ``n_mark_words`` (no letters or digits);
        - ``n_letters``, ``n_capitals`` and ``n_digits``;
        - ``n_symbols``, ``n_bars``, ``n_exclamations`` and ``n_stops``;
        - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (those duplicating an earlier line);
        - ``n_repeat_words`` (words covered by a 5-gram that occurs more than once in the text);
        - ``n_stutters`` (words equal to the previous word).
    """
    text = F.col("text")
    parts = F.struct(
        split_on_whitespace(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        F.regexp_replace(text, _ORDINARY_CHARS_PATTERN, "").alias("marks"),
        F.regexp_count(F.concat(F.lit(" "), text), F.lit(_SYMBOL_WORD_PATTERN)).alias(
            "mark_words"
        ),
    )
    return select_texts(docs).select(
        "doc_id", F.inline(F.transform(F.array(parts), _counts_struct))
    )


def share(numerator: str, denominator: str) -> Column:
    """Return the ratio of two count columns, clamping the denominator to at least 1 so that 0/0 is 0."""
    return F.col(numerator) / F.greatest(denominator, F.lit(1))


def _counts_struct(parts: Column) -> Column:
    words = parts["words"]
    lines = parts["lines"]
    special_chars = parts["marks"]
    word_chars = F.length(F.concat_ws("", words))
    char_counts = {
        name: F.length(F.regexp_replace(special_chars, f"[^{char_class}]++", ""))
        for name, char_class in _CHARACTER_CLASSES.items()
    }
    counts = {
        "n_words": F.size(words),
        "word_chars": word_chars,
        "n_mark_words": parts["mark_words"],
        "n_letters": word_chars - F.length(special_chars) + char_counts["n_capitals"],
        **char_counts,
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": bind_once(_hash_windows(words), _count_words_in_repeats),
        "n_stutters": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _hash_windows(words: Column) -> Column:
    """Return a 64-bit hash of each window, which is far cheaper to build and compare than its text."""

    def combine_word_hashes(word_hashes: Column) -> Column:
        def hash_window(start: Column) -> Column:
            return F.xxhash64(
                *(word_hashes[start + offset] for offset in range(REPEAT_WINDOW))
            )

        return F.transform(
            indices(F.size(word_hashes) - REPEAT_WINDOW + 1), hash_window
        )

    return bind_once(
        F.transform(words, lambda word: F.xxhash64(word)), combine_word_hashes
    )


def _count_words_in_repeats(windows: Column) -> Column:
    """Count words covered by duplicate windows, found by sorting. Most texts have none and skip the sort."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                *(F.get(sorted_windows, i + offset)["window"] for offset in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW))

        return total(F.transform(starts, count_newly_covered))

    indexed = F.transform(
        windows, lambda window, i: F.struct(window.alias("window"), i.alias("start"))
    )
    n_repeat_words = bind_once(
        bind_once(F.sort_array(indexed), find_duplicate_starts), count_covered_words
    )
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), n_repeat_words
    ).otherwise(0)
