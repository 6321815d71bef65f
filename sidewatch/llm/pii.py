"""Detect PII by bootstrapping from known formats, using only DataFrame operations.

Entities in a known format are the seeds. The words around them become context patterns, and a pattern
is accepted for an entity kind if most of the distinct values that it matches are of that kind.
Accepted patterns yield new values, which in turn support further patterns, until convergence
(Agichtein and Gravano, 2000). For example, "call me on" finds phone numbers that match no known format.
"""

import re
from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sidewatch.llm.corpus import deduplicate_by_doc_id, select_texts
from sidewatch.llm.expressions import bind_once, lookup_or_default, total
from sidewatch.operators.combine import null_safe_join
from sidewatch.storage.scratch import Scratch, broadcast_if_small, stored

_CONTEXT_CHARS = 48

# Credentials have no fixed format, so they are seeded from the values assigned to these keywords.
_CREDENTIAL_WORDS = ("token", "secret", "password", "api_key", "access_key")
SEED_PATTERNS = {
    f"{word} {separator} *": "secret"
    for word in _CREDENTIAL_WORDS
    for separator in "=:"
}


class EntityFormat(NamedTuple):
    """An entity format, defined as the leftmost, non-overlapping ``pattern`` matches that pass ``is_valid``.

    ``hint`` is a prefilter regex: a text that doesn't match it contains no entities of this format.
    """

    kind: str | None
    hint: str
    pattern: str | Column
    is_valid: Callable[[Column], Column]
    matches_words: bool = False


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    reversed_digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0)
    luhn_sum = total(F.transform(reversed_digits, apply_luhn_weight))
    return F.length(_extract_digits(value)).between(13, 19) & (luhn_sum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


# Possessive quantifiers and lookbehinds don't affect the matches, but keep the search linear and avoid stack overflows.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL_PATTERN = rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ENTITY_FORMATS = (
    EntityFormat("email", "@", _EMAIL_PATTERN, lambda value: F.lit(True)),
    EntityFormat(
        "ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address
    ),
    EntityFormat("card", "[0-9]", "[0-9](?:[ -]?[0-9])++", _is_card),
    EntityFormat("phone", r"\+", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
)

# Candidate identifiers: delimited alphanumeric groups that contain at least one digit.
_PART, _JOINER = "[A-Za-z0-9_]", "[-.@/+]"
_CANDIDATE_FORMAT = EntityFormat(
    None,
    "[0-9]",
    rf"(?<!{_PART})(?<!{_PART}{_JOINER})(?=(?:[A-Za-z_]++{_JOINER}?+)*+[0-9])"
    rf"{_PART}++(?:(?:{_JOINER}|(?<=[0-9]) (?=[0-9])){_PART}++)*+",
    lambda value: F.length(value) >= 6,
)

# Regexes for a token of any script and length, and for the separators between a context pattern's words.
_WORD_CHAR = r"[\p{L}\p{M}0-9_]"
_WORD_PATTERN = rf"{_WORD_CHAR}++(?:(?:{_JOINER}|(?<=[0-9]) (?=[0-9])){_WORD_CHAR}++)*+"
_FILLER_PATTERN = rf"[^\p{{L}}0-9_:=#]{{0,{_CONTEXT_CHARS}}}"


def detect_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    seed_patterns: Mapping[str, str] = SEED_PATTERNS,
    min_confidence: float = 0.8,
    min_support: int = 3,
) -> DataFrame:
    """Detect email and IP addresses, card and phone numbers, and other values in the same contexts.

    Null and empty texts have no spans. Rows with a null id are dropped and the rest are deduplicated
    by id. A value counts once per pattern, however often it is repeated. If two kinds have equal
    confidence, the one that sorts last alphabetically is used.

    Seeds match anywhere in a text, and any token matches in the slot of a seed pattern. Elsewhere,
    including in learned patterns, a value needs a digit and at least six characters. Otherwise
    "the secret: it" would flag every "it", and "call me on Monday" would yield a phone number.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``; other columns are ignored.
        seeds: Additional known entities as ``kind`` and ``value``, such as a few patient numbers.
        seed_patterns: Mapping from pattern to kind. Every value in the ``*`` slot becomes a seed.
        min_confidence: Minimum confidence required to accept a pattern or a value.
        min_support: Minimum number of distinct accepted values required to accept a pattern.

    Returns:
        One row per span: ``doc_id``, ``kind``, ``start`` and exclusive ``end`` in code points,
        ``confidence``, and ``by_format``. Spans of different formats may overlap; a bootstrapped
        span never overlaps another span.
    """
    with Scratch(docs.sparkSession, "personal-data") as scratch:
        mentions = scratch.store(
            _find_mentions(
                deduplicate_by_doc_id(select_texts(docs)), seeds, seed_patterns
            )
        )
        format_matches, candidates = (
            mentions.filter(f"kind IS {null_check}")
            for null_check in ("NOT NULL", "NULL")
        )
        graph = scratch.store(
            mentions.select(F.explode("patterns").alias("pattern"), "value").distinct()
        )
        pattern_seeds = graph.select(
            lookup_or_default(seed_patterns, F.col("pattern")), "value"
        )
        all_seeds = format_matches.select("kind", "value").union(pattern_seeds)
        if seeds is not None:
            all_seeds = all_seeds.union(seeds.select("kind", "value"))
        entities = _bootstrap_entities(
            graph, all_seeds.dropna().distinct(), min_confidence, min_support, scratch
        )

        best_kinds = entities.groupBy("value").agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        )
        bootstrapped_spans = null_safe_join(candidates, best_kinds, ["value"]).select(
            "doc_id",
            "best.kind",
            "start",
            "end",
            "best.confidence",
            F.lit(False).alias("by_format"),
        )
        format_spans = format_matches.select(
            "doc_id", "kind", "start", "end", F.lit(1.0), F.lit(True)
        )
        return stored(
            _trim_overlapping_spans(bootstrapped_spans).union(format_spans), "spans"
        )


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` with each span replaced by ``[kind]``. Overlapping spans are merged."""
    span_window = Window.partitionBy("doc_id").orderBy("start", "end", "kind")
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    redactions = spans.withColumn("resume", F.zeroifnull(max_previous_end)).groupBy(
        "doc_id"
    )
    redaction = F.when(
        F.col("start") >= F.col("resume"), F.struct("resume", "start", "kind")
    )
    redactions = redactions.agg(
        F.sort_array(F.collect_list(redaction)).alias("cuts"), F.max("end").alias("end")
    )
    text = F.col("text")

    def render_segment(redaction: Column) -> Column:
        preceding_text = F.substr(
            text, redaction["resume"] + 1, redaction["start"] - redaction["resume"]
        )
        return F.concat(preceding_text, F.lit("["), redaction["kind"], F.lit("]"))

    redacted = F.concat(
        F.array_join(F.transform("cuts", render_segment), ""),
        F.substr(text, F.col("end") + 1),
    )
    joined = deduplicate_by_doc_id(select_texts(docs)).join(
        redactions, "doc_id", "left"
    )
    return joined.select("doc_id", F.coalesce(redacted, text).alias("text"))


def _bootstrap_entities(
    graph: DataFrame,
    seeds: DataFrame,
    min_confidence: float,
    min_support: int,
    scratch: Scratch,
) -> DataFrame:
    """Expand the seeds over the pattern-value graph, returning ``kind``, ``value`` and ``confidence``.

    A pattern's confidence is the mean confidence of its values, smoothed with one extra unknown value
    to penalize low support. A new value inherits the confidence of its best pattern. Confidence
    therefore decays with distance from the seeds, which prevents semantic drift.
    """
    entities, n_added = scratch.store_and_sum(
        seeds.withColumn("confidence", F.lit(1.0)), F.lit(1)
    )
    degrees = graph.groupBy("pattern").agg(F.count("*").alias("degree"))
    graph = scratch.store(
        null_safe_join(
            graph, degrees.filter(F.col("degree") >= min_support), ["pattern"]
        )
    )
    confidence = F.col("confidence")
    while n_added:
        patterns = graph.join(entities, "value").groupBy("pattern", "degree", "kind")
        patterns = patterns.agg(
            F.count("*").alias("support"),
            F.round(F.sum(confidence) / (F.col("degree") + 1), 9).alias("confidence"),
        )
        patterns = patterns.filter(
            (F.col("support") >= min_support) & (confidence >= min_confidence)
        )
        inferred = graph.join(patterns, "pattern").groupBy("kind", "value")
        inferred = inferred.agg(F.max(confidence).alias("confidence"))
        new_entities, n_added = scratch.store_and_sum(
            inferred.join(entities, ["kind", "value"], "anti"), F.lit(1)
        )
        entities = entities.union(new_entities)
    return entities


def _trim_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Trim the part of each span covered by an earlier or longer one, and drop fully covered spans."""
    span_window = Window.partitionBy("doc_id").orderBy("start", F.desc("end"))
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return spans.withColumn("start", F.greatest("start", max_previous_end)).filter(
        F.col("start") < F.col("end")
    )


def _extract_identifiers(value: Column) -> Column:
    return F.filter(
        F.regexp_extract_all(value, F.lit(_CANDIDATE_FORMAT.pattern), 0),
        _CANDIDATE_FORMAT.is_valid,
    )


def _build_slot_format(patterns: Iterable[str]) -> EntityFormat:
    """Build a format for tokens that fill a pattern's slot and contain no candidate identifier."""
    hints, slots = [], []
    for pattern in patterns:
        left, right = (
            [*map(re.escape, side.split())] for side in pattern.partition("*")[::2]
        )
        before = "".join(word + _FILLER_PATTERN for word in left)
        after = "".join(_FILLER_PATTERN + word for word in right)
        hints.append(_FILLER_PATTERN.join(left or right))
        slots.append(f"(?<={before})(?={_WORD_PATTERN}{after})")
    hint, slot = (
        f"(?iu:{'|'.join(alternatives) or '(?!)'})" for alternatives in (hints, slots)
    )
    return EntityFormat(
        None,
        hint,
        f"(?<!{_WORD_CHAR})(?={_WORD_CHAR}){slot}{_WORD_PATTERN}",
        _has_no_identifiers,
        matches_words=True,
    )


def _has_no_identifiers(value: Column) -> Column:
    return F.size(_extract_identifiers(value)) == 0


def _find_seed_matches(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Match seeds that are not candidate identifiers, searching only texts that contain their first word."""
    value = F.col("value")
    text = F.col("text")
    word_regex = F.lit(f"{_WORD_CHAR}++")
    literal_seeds = seeds.select("kind", value.cast("string")).dropna()
    literal_seeds = literal_seeds.filter(
        ~F.array_contains(_extract_identifiers(value), value)
    )
    lookup = broadcast_if_small(
        literal_seeds.select(
            value, F.regexp_substr(value, word_regex).alias("word")
        ).distinct()
    )
    doc_words = docs.withColumn(
        "word", F.explode(F.array_distinct(F.regexp_extract_all(text, word_regex, 0)))
    )
    candidate_pairs = broadcast_if_small(
        doc_words.join(lookup, "word").select("doc_id", value)
    )
    escaped_value = F.regexp_replace(value, r"\p{Punct}", r"\\$0")
    pattern = F.concat(
        F.lit(f"(?<!{_WORD_CHAR})"), escaped_value, F.lit(f"(?!{_WORD_CHAR})")
    )
    match_array = _extract_matches(
        text,
        EntityFormat(None, "", pattern, lambda value: F.lit(True), matches_words=True),
    )
    return (
        docs.join(candidate_pairs, "doc_id")
        .filter(text.contains(value))
        .select("doc_id", F.inline(match_array))
    )


def _find_mentions(
    docs: DataFrame, seeds: DataFrame | None, seed_patterns: Iterable[str]
) -> DataFrame:
    """Return entities in a known format, plus candidates (null ``kind``) that overlap none of them."""
    text = F.col("text")
    slot_format = _build_slot_format(seed_patterns)
    match_array = F.concat(
        *(
            _extract_matches(text, fmt)
            for fmt in (*ENTITY_FORMATS, _CANDIDATE_FORMAT, slot_format)
        )
    )
    matches = docs.filter(text.rlike("[0-9@]") | text.rlike(slot_format.hint)).select(
        "doc_id", F.inline(match_array)
    )
    if seeds is not None:
        matches = matches.union(_find_seed_matches(docs, seeds))
    doc_window = Window.partitionBy("doc_id")
    end = F.sum("advance").over(
        Window.partitionBy("doc_id", "search").orderBy("number")
    )
    spans = matches.repartition("doc_id").withColumn("end", end).filter("is_valid")
    spans = spans.withColumn("start", F.col("end") - F.length("value"))

    is_format_match = F.col("kind").isNotNull()
    max_previous_end = F.max(F.when(is_format_match, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_start = F.min(F.when(is_format_match, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = F.coalesce(
        (max_previous_end > F.col("start")) | (next_start < F.col("end")), F.lit(False)
    )
    mentions = spans.withColumn("overlaps", overlaps).filter(
        is_format_match | ~F.col("overlaps")
    )
    return mentions.select("doc_id", "kind", "value", "start", "end", "patterns")


def _extract_matches(text: Column, fmt: EntityFormat) -> Column:
    """Return an array with one struct per match of the format's pattern.

    Splitting on the pattern gives the text between matches, which determines their offsets and contexts.
    """

    def build_matches(parts: Column) -> Column:
        gaps, values = parts[0], parts[1]

        def build_match(value: Column, index: Column) -> Column:
            before, after = gaps[index], gaps[index + 1]
            if fmt.matches_words:
                # A match can be part of an adjacent match's context pattern, as in "secret: password: *".
                before = F.concat_ws(
                    "", F.get(gaps, index - 1), F.get(values, index - 1), before
                )
                after = F.concat_ws(
                    "", after, F.get(values, index + 1), F.get(gaps, index + 2)
                )
            return F.struct(
                F.lit(fmt.kind).cast("string").alias("kind"),
                F.xxhash64(F.lit(fmt.pattern)).alias("search"),
                index.alias("number"),
                value.alias("value"),
                fmt.is_valid(value).alias("is_valid"),
                (F.length(gaps[index]) + F.length(value)).alias("advance"),
                _context_patterns(before, after).alias("patterns"),
            )

        return F.transform(values, build_match)

    pattern = F.lit(fmt.pattern)
    match_array = bind_once(
        F.array(F.split(text, pattern), F.regexp_extract_all(text, pattern, 0)),
        build_matches,
    )
    return F.when(text.rlike(fmt.hint), match_array).otherwise(F.array())


def _context_patterns(before: Column, after: Column) -> Column:
    """Build a value's context patterns: the two words before it, one on each side, and the two after it."""
    left = F.lower(F.right(before, F.lit(_CONTEXT_CHARS)))
    right = F.lower(F.left(after, F.lit(_CONTEXT_CHARS)))
    context_words = F.array(
        *(
            F.regexp_extract_all(side, F.lit(r"[\p{L}_]++|[:=#]"), 0)
            for side in (left, right)
        )
    )

    def build_trigrams(words: Column) -> Column:
        neighbors = [
            F.try_element_at(words[0 if offset < 0 else 1], F.lit(offset))
            for offset in (-2, -1, 1, 2)
        ]
        tokens = [*neighbors[:2], F.lit("*"), *neighbors[2:]]
        space = F.lit(" ")
        return F.array(
            *(
                F.concat(tokens[i], space, tokens[i + 1], space, tokens[i + 2])
                for i in range(3)
            )
        )

    return F.array_compact(bind_once(context_words, build_trigrams))
