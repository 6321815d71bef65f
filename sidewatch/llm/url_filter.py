"""Match URLs against allowlist and blocklist rules using only DataFrame operations.

Each URL is expanded into the few rule keys that could match it. A size-capped blocked Bloom filter
of the rules (Putze, Sanders and Singler, 2007) discards nearly all of these candidates map-side.
Only the possible matches reach the exact join with the rules table.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sidewatch.llm.expressions import bind_once, indices
from sidewatch.operators.combine import null_safe_join
from sidewatch.storage.scratch import BROADCAST_THRESHOLD_BYTES, broadcast_if_small

ALLOW, BLOCK = "allow", "block"

_LANES = 8
_BLOCK_BYTES = 8 * _LANES
_URL_PATTERN = r"://([^/?#]*+)([^?#]*+)"
# A percent sign that doesn't start a percent-encoded letter, digit or one of "-._~" (RFC 3986).
_PRESERVED_ESCAPE_PATTERN = r"%(?!(?i:3[0-9]|[46][1-9a-f]|[57][0-9a]|2[de]|5f|7e))"


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    bits_per_rule: int = 16,
    max_filter_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Label each page with the verdict of the longest rule that matches its URL.

    A rule matches its host and all subdomains if its path is a prefix of the URL's. Block rules win
    ties. If no rule matches the raw URL, matching falls back to the canonical form, which has no
    credentials, port, trailing dot, unnecessary percent-encoding, repeated slashes or dot segments.

    Each input row produces one output row, including duplicates and null ids. A URL that is null or lacks
    ``://`` has an empty host and path and gets the default. Rules without a host or verdict are ignored.

    Args:
        pages: ``page_id`` and ``url``; other columns are ignored.
        rules: ``host``, ``path`` and ``verdict``, with any number of rows. A null path matches all paths.
        default: The verdict when no rule matches.
        bits_per_rule: Bloom filter bits per rule. At 16, the false positive rate is about 0.1%.
        max_filter_bytes: Size cap for the broadcast filter. Saturation affects speed, never correctness.

    Returns:
        ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict``, plus ``canonical_rule``
        and ``canonical_verdict`` for callers that always match on the canonical form.
    """
    normalized = broadcast_if_small(_normalize_rules(rules))
    n_rules, max_depth, lengths = normalized.agg(
        F.count("*"), F.max("depth"), F.collect_set("path_length")
    ).first()
    n_blocks = max(
        min(math.ceil(n_rules * bits_per_rule / 8), max_filter_bytes) // _BLOCK_BYTES, 1
    )

    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed = pages.select(
        "page_id",
        "url",
        _lower_ascii(F.regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _URL_PATTERN, 2).alias("path"),
    )
    host, path = F.col("host"), F.col("path")
    url_variants = F.array(
        F.struct(F.lit(True).alias("as_written"), host, path),
        F.struct(
            F.lit(False).alias("as_written"),
            normalize_host(host).alias("host"),
            normalize_path(path).alias("path"),
        ),
    )
    probes = parsed.select("page_id", "url", F.inline(url_variants))
    probes = probes.withColumn("host", F.explode(_host_suffixes(host, max_depth or 0)))
    probes = probes.withColumn("path", F.explode(_path_prefixes(path, lengths)))
    probes = probes.select(
        "page_id", "url", "as_written", F.concat(host, path).alias("rule")
    )

    matches = probe_bloom_filter(
        probes, build_bloom_filter(normalized, n_blocks), n_blocks
    ).join(normalized, "rule")
    priority = F.struct(F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict")
    best_matches = matches.groupBy("page_id", "url").agg(
        F.max(F.when(F.col("as_written"), priority)).alias("written"),
        F.max(F.when(~F.col("as_written"), priority)).alias("canonical"),
    )
    return null_safe_join(parsed, best_matches, ["page_id", "url"], "left").select(
        *parsed.columns,
        "written.rule",
        F.coalesce("written.verdict", "canonical.verdict", F.lit(default)).alias(
            "verdict"
        ),
        F.col("canonical.rule").alias("canonical_rule"),
        F.coalesce("canonical.verdict", F.lit(default)).alias("canonical_verdict"),
    )


def build_url_rules(urls: DataFrame, verdict: str = BLOCK) -> DataFrame:
    """Build a host and path-prefix rule with the given verdict for each value in the ``url`` column."""
    host, path = (F.regexp_extract("url", _URL_PATTERN, group) for group in (1, 2))
    return urls.select(
        host.alias("host"), path.alias("path"), F.lit(verdict).alias("verdict")
    )


def build_bloom_filter(rules: DataFrame, n_blocks: int) -> DataFrame:
    """Return the non-empty blocks of a Bloom filter on ``rule``. Each key sets one bit per 64-bit lane."""
    lanes = [
        F.bit_or(_bloom_bit_mask(lane)).alias(f"lane_{lane}") for lane in range(_LANES)
    ]
    return rules.groupBy(_bloom_block_index(n_blocks)).agg(*lanes)


def probe_bloom_filter(probes: DataFrame, bloom: DataFrame, n_blocks: int) -> DataFrame:
    """Return the probes whose ``rule`` may be in the Bloom filter. There are no false negatives."""
    bit_checks = (
        F.col(f"lane_{lane}").bitwiseAND(_bloom_bit_mask(lane)) != 0
        for lane in range(_LANES)
    )
    joined = probes.select("*", _bloom_block_index(n_blocks)).join(
        F.broadcast(bloom), "block"
    )
    return joined.filter(reduce(lambda acc, check: acc & check, bit_checks)).select(
        *probes.columns
    )


def normalize_host(host: Column) -> Column:
    """Lowercase the host and strip any credentials, port and trailing dot."""
    return F.regexp_replace(
        _lower_ascii(F.substring_index(host, "@", -1)), r"\.?(:[0-9]*+)?\z", ""
    )


def normalize_path(path: Column) -> Column:
    """Return the absolute path with unreserved characters decoded and dot segments resolved."""
    escaped = F.replace(
        F.regexp_replace(path, _PRESERVED_ESCAPE_PATTERN, "%25"),
        F.lit("+"),
        F.lit("%2B"),
    )
    absolute = F.regexp_replace(
        F.concat(F.lit("/"), F.url_decode(escaped)), r"/(?:\.?(?:/|\z))++", "/"
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"(?<=/)[^/]++/\z", "")
        return F.when(segment.isin("..", "../"), parent).otherwise(
            F.concat(acc, segment)
        )

    def resolve_parent_segments(decoded: Column) -> Column:
        resolved = F.aggregate(F.split(decoded, "(?<=/)"), F.lit(""), apply_segment)
        return F.when(decoded.contains("/.."), resolved).otherwise(decoded)

    return bind_once(absolute, resolve_parent_segments)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = normalize_host(F.col("host"))
    path = F.when(F.col("path") != "", normalize_path(F.col("path"))).otherwise("")
    valid_rules = rules.filter((host != "") & F.col("verdict").isNotNull()).select(
        F.concat(host, path).alias("rule"),
        "verdict",
        F.size(F.split(host, r"\.")).alias("depth"),
        F.length(path).alias("path_length"),
    )
    return valid_rules.distinct()


def _host_suffixes(host: Column, max_depth: int) -> Column:
    levels = indices(F.least(F.size(F.split(host, r"\.")), F.lit(max_depth)))
    return F.transform(
        levels,
        lambda level: F.call_function("substring_index", host, F.lit("."), -1 - level),
    )


def _path_prefixes(path: Column, lengths: list[int]) -> Column:
    valid_lengths = F.filter(
        F.lit(sorted(lengths)).cast("array<int>"),
        lambda length: length <= F.length(path),
    )
    return F.transform(valid_lengths, lambda length: F.left(path, length))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _bloom_block_index(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("rule"), F.lit(n_blocks)).alias("block")


def _bloom_bit_mask(lane: int) -> Column:
    bit_index = F.shiftrightunsigned(
        F.xxhash64(F.lit("bits"), "rule"), 6 * lane
    ).bitwiseAND(63)
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index.cast("int"))
