"""Date parsing and time bucketing expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
HOUR_MICROS = HOUR_SECONDS * 1_000_000


def lenient_date(text: Column | str) -> Column:
    """Parse ``yyyy``, ``yyyy-M`` or ``yyyy-M-d``, returning null for anything else.

    Surrounding whitespace and a trailing time are ignored, and a missing month or day defaults to 1.
    Only years 1 to 9999 are accepted, which bounds the number of distinct days or months in a group.
    """
    parsed_date = F.try_to_date(text)
    return F.when(F.year(parsed_date).between(1, 9999), parsed_date)


def strict_date(text: Column | str) -> Column:
    """Parse a valid date in exactly ``yyyy-MM-dd`` format, returning null for anything else."""
    is_well_formed = F.regexp_like(text, F.lit(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"))
    return F.when(is_well_formed, F.try_to_date(text))


def month_text(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring(date.cast("string"), 1, 7)


def month_index(date: Column | str) -> Column:
    """Convert a date to a sequential month index, which is cheap to group by and increment."""
    return F.year(date) * 12 + F.month(date) - 1


def format_month_index(index: Column) -> Column:
    """Format a :func:`month_index` as ``yyyy-MM``."""
    return month_text(F.make_date((index / 12).cast("int"), index % 12 + 1, F.lit(1)))


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and a timestamp."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY_SECONDS).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(period_index(timestamp, HOUR_SECONDS) * HOUR_SECONDS)


def reporting_delay() -> Column:
    """Return the days from a feed row's report date to its arrival, or null if strict parsing fails."""
    return F.datediff(utc_day("arrived_at"), strict_date("report_date"))
