"""Split CSV text into lines and fields. Unlike Spark's CSV parser, this handles any number of fields."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma followed by a quoted or unquoted field.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'


def non_blank_lines(text: Column) -> Column:
    """Split text into lines, dropping those that contain only spaces and control characters."""
    return F.filter(F.split(text, r"[\r\n]+"), lambda line: line.rlike(r"[^\x00- ]"))


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def field_value(field: Column) -> Column:
    """Unquote a raw field, returning null if it is empty."""
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.endswith('"')
    return (
        F.when(field.isin("", '"', '""'), None)
        .when(is_quoted, unquoted)
        .otherwise(field)
    )


def is_header(line: Column, column_names: Sequence[str]) -> Column:
    """Check whether the line's fields exactly match the column names, ignoring a byte order mark."""
    fields = split_raw_fields(F.regexp_replace(line, r"^\x{FEFF}", ""))
    return F.transform(fields, field_value) == F.lit(list(column_names))
