"""Detect benchmark items in documents, even if their numbers, names and units were changed.

Both sides are normalized to templates that replace such values with typed placeholders (slots). Sliding
windows (n-grams) of the document templates are hash-joined with those of the benchmark. Aligned hits form
a match, which is a leak if it is long enough and its slots are consistent: where the item repeats a value,
so does the document. A placeholder-only (``bare``) window would match any numeric table, so it is joined
on its values, and compared as a template only where another hit has aligned its item with the document.

Only DataFrame operations are used, and no text is shuffled unless the benchmark or its hits are very large.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sidewatch.llm.corpus import deduplicate_by_doc_id, select_texts, text_or_empty
from sidewatch.llm.expressions import bind_once
from sidewatch.storage.scratch import broadcast_if_small, stored

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Units of money, length, mass, volume, time and speed, as symbols and as regular English nouns.
_UNIT_SYMBOLS = "% $ € £ ¥ ° mm cm km ft mg kg lb lbs oz ml mph kph percent foot feet inch inches".split()
_UNIT_NOUNS = """dollar cent euro pound meter metre kilometer kilometre centimeter centimetre mile yard
gram kilogram ounce ton liter litre gallon cup second minute hour day week month year degree""".split()
UNITS = (*_UNIT_SYMBOLS, *_UNIT_NOUNS, *(f"{noun}s" for noun in _UNIT_NOUNS))

# Words that often start an English sentence, and so are capitalized without being names.
_SENTENCE_STARTERS = """The An If How What When Where Which Who Why In On At Of To For And But Is It He She They We
There This That Then Each After Before""".split()

_LETTER_PATTERN = r"[a-z\p{L}\p{M}]"
_CAPITALIZED_WORD_PATTERN = rf"(?=\p{{Lu}}\p{{Ll}})(?!(?:{'|'.join(_SENTENCE_STARTERS)})(?!{_LETTER_PATTERN})){_LETTER_PATTERN}++"
_TOKEN_PATTERN = rf"{_CAPITALIZED_WORD_PATTERN}(?: {_CAPITALIZED_WORD_PATTERN})*+|{_LETTER_PATTERN}++|[0-9]++(?:[.,][0-9]++)*+|[%$€£¥°]"

# Hits belong to one match if they align the same case variant of an item with a document at the same offset.
_PAIR_KEYS = ("doc_id", "item_id", "item", "item_tokens")
_MATCH_KEYS = (*_PAIR_KEYS, "shift")
_HIT_COLUMNS = (*_MATCH_KEYS, "at", "values", "slots")


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_plain_words: int = 4,
    min_consistency: float = 0.75,
    max_drift: int = 8,
) -> DataFrame:
    """Find every document span that matches the wording of a benchmark item.

    Case, punctuation and whitespace are ignored. A name is a sequence of capitalized words. Null and
    empty texts match nothing. Benchmark rows are deduplicated, and an item with a null id is matched
    like any other. Documents are deduplicated by id, and those with a null id are dropped.
    An item that is a single word, or fewer than ``min_plain_words`` numbers and units, could occur
    anywhere by chance, so it matches only a document that contains nothing else.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored.
        benchmark: ``item_id`` and ``text``. Broadcast only if its measured size is small.
        window: Number of tokens per joined window (n-gram size). A shorter item is a single window.
        min_tokens: Minimum number of item tokens a match must cover, unless it covers the whole item.
        min_plain_words: Minimum number of words, excluding numbers and units, a match must share with
            its item. With fewer, the template is too generic, so only unchanged tokens count toward length.
        min_consistency: Among matched slots that repeat a value in the item, the minimum fraction
            that must also repeat the value in the document.
        max_drift: Matches of an item whose offsets differ by at most this many tokens, for example
            after insertions or deletions, are also merged into one additional match.

    Returns:
        ``doc_id``, ``item_id``, ``start`` (token offset in the document), ``n_tokens``, item ``coverage``,
        ``n_changed`` slots, ``consistency``, and ``is_leak`` if the length and consistency checks pass.
    """
    hits = _find_window_hits(
        deduplicate_by_doc_id(select_texts(docs)), benchmark, window, min_plain_words
    )
    tokens = stored(_align_tokens(hits), "matched-tokens")
    matches = _aggregate_matches(tokens.repartition(*_PAIR_KEYS)).union(
        _aggregate_matches(_merge_nearby_offsets(tokens, max_drift))
    )
    length_penalty = F.when(
        F.col("n_words") < min_plain_words, F.col("n_changed")
    ).otherwise(0)
    meets_min_length = F.col("n_tokens") - length_penalty >= F.least(
        F.lit(min_tokens), "item_tokens"
    )
    is_leak = meets_min_length & (F.col("consistency") >= min_consistency)
    return matches.withColumn("is_leak", is_leak).drop(
        "item", "item_tokens", "shift", "n_words"
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Aggregate :func:`find_benchmark_matches` into one row per non-null ``doc_id``.

    Returns:
        ``doc_id``, ``contaminated``, the sorted leaked ``item_ids``, the maximum ``coverage`` of a
        leaked item (0 if none), and ``reparameterised`` if a leak's values differ from its item's.
    """
    matches = find_benchmark_matches(docs, benchmark, **settings)
    leaks = (
        matches.filter("is_leak")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            F.bool_or(F.col("n_changed") > 0).alias("reparameterised"),
        )
    )
    doc_ids = select_texts(docs).select("doc_id").dropna().distinct()
    return doc_ids.join(stored(leaks, "leaks"), "doc_id", "left").select(
        "doc_id",
        F.col("coverage").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.zeroifnull("coverage").alias("coverage"),
        F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
    )


def _find_window_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, min_plain_words: int
) -> DataFrame:
    """Return each item window that matches a document, with its position ``at`` and the document's ``values``."""
    item_windows = broadcast_if_small(
        _build_benchmark_windows(benchmark, window, min_plain_words)
    )
    window_types = item_windows.select("width", "bare").distinct().collect()
    widths = sorted({row.width for row in window_types}) or [window]
    placeholder_widths = {row.width for row in window_types if row.bare}
    keys = [
        _window_join_key(width) if width in placeholder_widths else _template_key(width)
        for width in widths
    ]
    tokenized = docs.select("doc_id", _tokenize(F.col("text"))).withColumn(
        "doc_tokens", F.size("template")
    )
    hits = _explode_windows(tokenized, keys, window, "doc_id", "doc_tokens").join(
        item_windows, "key"
    )
    hits = hits.filter("NOT trivial OR doc_tokens = item_tokens")
    hits = hits.withColumn("shift", F.col("at") - F.col("item_at")).select(
        *_HIT_COLUMNS
    )
    if not placeholder_widths:
        return hits
    hits = stored(hits, "hits")
    return hits.union(
        _find_placeholder_only_hits(docs, hits, item_windows.filter("bare"), window)
    )


def _find_placeholder_only_hits(
    docs: DataFrame, hits: DataFrame, placeholder_windows: DataFrame, window: int
) -> DataFrame:
    """Return the placeholder-only windows whose templates match at the offset of another hit of their item."""
    placeholder_windows = placeholder_windows.select(
        "item", "item_at", "template_key", "slots"
    ).distinct()
    candidates = (
        hits.filter(F.col("item_tokens") > window)
        .select(*_MATCH_KEYS)
        .distinct()
        .join(placeholder_windows, "item")
    )
    candidates = broadcast_if_small(
        candidates.withColumn("at", F.col("item_at") + F.col("shift")).filter("at >= 0")
    )
    hit_docs = docs.join(
        broadcast_if_small(candidates.select("doc_id").distinct()), "doc_id", "semi"
    )
    aligned = hit_docs.select("doc_id", _tokenize(F.col("text"))).join(
        candidates, "doc_id"
    )
    matched = aligned.filter(_template_key(window) == F.col("template_key"))
    return matched.withColumn(
        "values", F.slice("tokens", F.col("at") + 1, window)
    ).select(*_HIT_COLUMNS)


def _align_tokens(hits: DataFrame) -> DataFrame:
    """Return one row per match and token. Slots have an item (``wanted``) and a document (``found``) value."""
    # Repartition before exploding, since there are fewer windows than tokens to shuffle.
    partitioned = hits.repartition(*_MATCH_KEYS)
    tokens = partitioned.select(
        *_MATCH_KEYS, "at", "values", F.posexplode("slots").alias("step", "wanted")
    )
    item_value = F.col("wanted")
    doc_value = F.lower(F.get("values", "step"))
    # A name may have been tokenized together with an adjacent capitalized word.
    is_unchanged = item_value.isNull() | F.format_string(" %s ", doc_value).contains(
        F.format_string(" %s ", item_value)
    )
    found = F.when(is_unchanged, item_value).otherwise(doc_value).alias("found")
    return tokens.select(
        *_MATCH_KEYS, (F.col("at") + F.col("step")).alias("at"), item_value, found
    ).distinct()


def _merge_nearby_offsets(tokens: DataFrame, max_drift: int) -> DataFrame:
    """Merge the tokens of complementary matches at nearby offsets, keyed by their lowest ``shift``."""
    shift = F.col("shift")
    shift_window = Window.partitionBy(*_PAIR_KEYS).orderBy("shift")
    is_chain_start = F.coalesce(
        shift - F.lag(shift).over(shift_window) > max_drift, F.lit(True)
    )
    n_unchanged = F.count_if(F.col("wanted").eqNullSafe(F.col("found"))).over(
        Window.partitionBy(*_MATCH_KEYS)
    )
    chained = tokens.withColumn("opening", F.when(is_chain_start, shift)).withColumn(
        "unchanged", n_unchanged
    )
    chained = chained.withColumn("chain", F.max("opening").over(shift_window))
    # Repetitive text matches at several offsets, so deduplicate by item position, then by document position.
    for position in (F.col("at") - shift, F.col("at")):
        rank_window = Window.partitionBy(*_PAIR_KEYS, "chain", position).orderBy(
            F.desc("unchanged"), shift
        )
        chained = chained.withColumn("choice", F.row_number().over(rank_window)).filter(
            "choice = 1"
        )
    chain_window = Window.partitionBy(*_PAIR_KEYS, "chain")
    flagged = chained.withColumn(
        "pieced", F.min(shift).over(chain_window) < F.max(shift).over(chain_window)
    )
    return (
        flagged.filter("pieced")
        .withColumn("shift", F.col("chain"))
        .select(*tokens.columns)
    )


def _aggregate_matches(tokens: DataFrame) -> DataFrame:
    """Compute per-match metrics. Slots sharing an item value agree if they hold its most common document value."""
    start = F.min("at").alias("at")
    occurrences = F.col("uses")
    is_slot = F.col("wanted").isNotNull()
    pair_counts = tokens.groupBy(*_MATCH_KEYS, "wanted", "found").agg(
        start, F.count("*").alias("uses")
    )
    value_stats = pair_counts.groupBy(*_MATCH_KEYS, "wanted").agg(
        start,
        F.sum(occurrences).alias("uses"),
        F.when(is_slot, F.sum(occurrences) - 1).alias("repeats"),
        F.when(is_slot, F.max(occurrences) - 1).alias("agreeing"),
        F.sum(F.when(F.col("wanted") != F.col("found"), occurrences)).alias("changed"),
    )
    item_value = F.col("wanted")
    n_unchanged = occurrences - F.zeroifnull("changed")
    is_name = (item_value >= "A") & ~item_value.isin(*UNITS)
    word_count = (
        F.when(~is_slot, 1).when(is_name, F.size(F.split(item_value, " "))).otherwise(0)
    )
    return value_stats.groupBy(*_MATCH_KEYS).agg(
        F.min("at").cast("long").alias("start"),
        F.sum(occurrences).alias("n_tokens"),
        F.sum(n_unchanged * word_count).alias("n_words"),
        (F.sum(occurrences) / F.col("item_tokens")).alias("coverage"),
        F.zeroifnull(F.sum("changed")).alias("n_changed"),
        F.coalesce(F.try_divide(F.sum("agreeing"), F.sum("repeats")), F.lit(1.0)).alias(
            "consistency"
        ),
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window: int, min_plain_words: int
) -> DataFrame:
    """Build each item's windows in its original case, and in lowercase to match copies with uncapitalized names.

    A window's ``slots`` hold the original value for each placeholder, and null for each plain word.
    """
    case_variants = F.explode(F.array(text_or_empty(), F.lower(text_or_empty()))).alias(
        "text"
    )
    items = benchmark.select("item_id", case_variants).select(
        "item_id", _tokenize(F.col("text"))
    )
    items = items.withColumn("tokens", F.transform("tokens", F.lower)).distinct()
    is_numeric = F.forall("template", lambda token: token.isin(NUMBER, UNIT))
    is_single_word = ~F.array_join("tokens", " ").contains(" ")
    item_metadata = {
        "item": F.xxhash64("template", "tokens"),
        "item_tokens": F.size("template"),
        "width": F.least(F.size("template"), F.lit(window)),
        "trivial": is_single_word
        | (is_numeric & (F.size("template") < min_plain_words)),
    }
    positions = items.withColumns(item_metadata).select(
        "*", F.posexplode("template").alias("at", "token")
    )

    def get_slot_value(token: Column, value: Column) -> Column:
        return F.when(token.isin(NUMBER, NAME, UNIT), value)

    slots = F.zip_with(
        *(F.slice(name, F.col("at") + 1, window) for name in ("template", "tokens")),
        get_slot_value,
    )
    return positions.filter("at + width <= item_tokens").select(
        "item_id",
        *item_metadata,
        F.col("at").alias("item_at"),
        _window_join_key(window).alias("key"),
        _template_key(window).alias("template_key"),
        _is_placeholder_only(window).alias("bare"),
        slots.alias("slots"),
    )


def _tokenize(text: Column) -> Column:
    """Tokenize text into two array columns: the raw ``tokens`` and the normalized ``template``."""

    def with_template(tokens: Column) -> Column:
        template = F.zip_with(tokens, F.transform(tokens, F.lower), _normalize_token)
        return F.array(F.struct(tokens.alias("tokens"), template.alias("template")))

    return F.inline(
        bind_once(F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0), with_template)
    )


def _normalize_token(token: Column, lowercased: Column) -> Column:
    is_name = (lowercased != token) & token.rlike(f"^{_CAPITALIZED_WORD_PATTERN}")
    placeholder = (
        F.when(lowercased.isin(*UNITS), UNIT)
        .when(token < "A", NUMBER)
        .when(is_name, NAME)
    )
    return placeholder.otherwise(lowercased)


def _explode_windows(
    tokenized: DataFrame, keys: Sequence[Column], window: int, *extra_columns: str
) -> DataFrame:
    """Return one row per position ``at`` and join ``key``, with the window's tokens in ``values``.

    Avoids higher-order functions, so Spark compiles this and the join into one loop with no array copies.
    """
    positions = tokenized.select("*", F.posexplode("template").alias("at", "token"))
    keyed = positions.withColumn("key", F.stack(F.lit(len(keys)), *keys))
    return keyed.select(
        *extra_columns,
        "at",
        "key",
        F.slice("tokens", F.col("at") + 1, window).alias("values"),
    )


def _window_join_key(width: int) -> Column:
    """Hash the window at position ``at`` into a join key, including its values if it is placeholder-only."""
    # Use only a name's innermost word, as it may have been tokenized together with one outside the window.
    tokens = enumerate(_window_elements("tokens", width))
    values = (
        F.lower(F.substring_index(token, " ", 1 if offset else -1))
        for offset, token in tokens
    )
    return F.when(
        _is_placeholder_only(width), F.xxhash64(_template_key(width), *values)
    ).otherwise(_template_key(width))


def _template_key(width: int) -> Column:
    return F.xxhash64(*_window_elements("template", width))


def _is_placeholder_only(width: int) -> Column:
    return reduce(
        and_,
        (
            token.isNull() | token.isin(NUMBER, NAME, UNIT)
            for token in _window_elements("template", width)
        ),
    )


def _window_elements(array_column: str, width: int) -> list[Column]:
    return [F.get(array_column, F.col("at") + offset) for offset in range(width)]
