"""Strict number and JSON parsers, plus text normalization and hashing for matching."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# From the end of the previous match, skip strings and punctuation up to the next numeric value.
_NEXT_JSON_NUMBER_PATTERN = (
    rf'\G((?:{_JSON_STRING_PATTERN}|[^"\d-]++)*+)({_JSON_NUMBER_PATTERN})(?!\s*:)'
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": str(2**31 - 1),
}


def strip_whitespace(text: Column | str) -> Column:
    """Strip surrounding Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return F.regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text for comparison."""
    return F.lower(F.trim(text))


def sha256_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the text, for use as a fixed-size join or state key."""
    return F.unhex(F.sha2(text, 256))


def fingerprint(*columns: Column | str) -> Column:
    """Hash multiple columns, distinguishing null from empty and preserving column boundaries."""
    return sha256_digest(F.to_json(F.struct(*columns)))


def parse_strict_integer(text: Column, data_type: str) -> Column:
    """Parse an optional sign and ASCII digits as ``data_type``; null if malformed or out of range."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def strict_double(text: Column) -> Column:
    """Parse a finite decimal number; a cast alone would accept ``nan`` and ``1d``."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_json_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the named fields into a struct of strings; null unless the text is one valid JSON object.

    Numbers keep their original formatting, even in nested arrays and objects, which are returned
    as compact JSON.

    ``from_json`` reformats numbers and ignores anything after the first value. To preserve numbers,
    they are quoted and wrapped in markers containing the text's hash. To detect trailing content,
    the text is parsed inside an array that ends with a sentinel, which the parser only reaches if
    nothing follows the object.
    """
    marker = F.concat(F.lit("<"), F.xxhash64(text).cast("string"), F.lit(">"))
    replacement = F.concat(F.lit('$1"'), marker, F.lit("$2"), marker, F.lit('"'))
    marked_json = F.regexp_replace(text, F.lit(_NEXT_JSON_NUMBER_PATTERN), replacement)
    wrapped_json = F.concat(
        F.lit("["), marked_json, F.lit(',{"_end":"'), marker, F.lit('"}]')
    )
    fields_ddl = ", ".join(f"`{name}` string" for name in (*field_names, "_end"))
    parsed = F.from_json(
        wrapped_json, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS
    )

    def extract_valid_object(values: Column) -> Column:
        body = F.get(values, 0)
        sentinel = F.get(values, 1)["_end"]
        restored = F.struct(
            *(_unmark_numbers(body[name], sentinel).alias(name) for name in field_names)
        )
        return F.when(body.isNotNull() & (sentinel == marker), restored)

    # Bind the parsed value to a lambda argument so it is evaluated once, however often it is referenced.
    return F.transform(F.array(parsed), extract_valid_object)[0]


def _unmark_numbers(field: Column, marker: Column) -> Column:
    """Strip number markers and added quotes. Parsing unquotes top-level numbers but not nested ones."""
    quote = F.lit('"')
    for delimiter in (F.concat(quote, marker), F.concat(marker, quote), marker):
        field = F.replace(field, delimiter)
    return field
