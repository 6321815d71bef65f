"""Schemas of the input tables. All report columns are nullable, and reports have no unique key."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

REPORT_TEXT_COLUMNS = (
    "report_id",
    "report_date",
    "drug_name",
    "drug_class",
    "adverse_event",
    "severity",
    "outcome",
    "age_group",
    "country",
    "manufacturer",
    "source_type",
)
REPORT_COLUMNS = (*REPORT_TEXT_COLUMNS, "seriousness_score")

# The drug-event pair, used as the grouping key for signal detection.
PAIR = ("drug_name", "adverse_event")

# Sort key for feed rows in arrival order. Line IDs are unique, so there are no ties.
ARRIVAL_ORDER = ("arrived_at", "line_id")


def _text(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


REPORT_SCHEMA = StructType(
    [*_text(*REPORT_TEXT_COLUMNS), StructField("seriousness_score", IntegerType())]
)

FEED_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("arrived_at", TimestampType()),
        *REPORT_SCHEMA.fields,
    ]
)

INBOX_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("arrived_at", TimestampType()),
        StructField("csv_text", StringType()),
    ]
)

REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("payload", StringType()),
    ]
)

WITHDRAWAL_SCHEMA = StructType(
    [
        StructField("withdrawal_id", LongType()),
        StructField("report_id", StringType()),
        StructField("withdrawn_at", TimestampType()),
    ]
)

CATALOG_SCHEMA = StructType(_text("drug_name", "drug_class", "manufacturer"))


def to_ddl(schema: StructType) -> str:
    """Convert a schema to a DDL string for use in table definitions."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )
