"""String and array column expressions shared by several operators."""

from collections.abc import Callable, Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression referenced inside a lambda for every array element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def indices(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def lookup_or_default(
    mapping: Mapping[str, object], key: Column, default: object = None
) -> Column:
    """Look up ``key`` in a small mapping, returning ``default`` if the key is null or missing."""
    if not mapping:
        return F.lit(default)
    entries = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    return F.coalesce(F.try_element_at(entries, key), F.lit(default))


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace (space and U+0009 to U+000D), dropping empty tokens."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\t-\r]", " "), " "), "")
