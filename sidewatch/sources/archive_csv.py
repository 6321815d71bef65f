"""Read and write the report archive as UTF-8 CSV with headers.

Values round-trip unchanged, except that empty strings become null.
"""

import re
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from sidewatch.operators.combine import union_all
from sidewatch.schema import REPORT_COLUMNS, REPORT_TEXT_COLUMNS
from sidewatch.storage.files import read_first_lines

# RFC 4180: embedded quotes are doubled, backslashes are literal, and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# About 30 MB per file for typical reports.
ROWS_PER_FILE = 200_000

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def write_archive(
    reports: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Export reports to a new folder of CSV files, each with a header.

    Multiline CSV files are not splittable, so the row count per file is capped to let large
    archives be read in parallel.
    """
    reports.write.options(
        header=True, maxRecordsPerFile=rows_per_file, **CSV_DIALECT
    ).csv(path)


def read_archive(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV file or folder, resolving columns by header name.

    Args:
        spark: The Spark session.
        path: The file or folder to read. Column order may differ between files.
        schema: The columns to return, in any order. Values that can't be cast become null.
            If omitted, the types are inferred, which takes an extra pass over the data.
        multi_line: Whether values may contain line breaks. Spark then reads each file in one task,
            so disable this for a single large file with no multiline values.
    """
    files_by_header = defaultdict(list)
    files = list(map(unquote, spark.read.text(path).inputFiles()))
    for file, header in zip(files, read_first_lines(spark, files)):
        files_by_header[header].append(_GLOB_CHARACTER.sub(r"\\\g<0>", file))
    files_by_header.pop(None, None)
    groups = files_by_header.values() if len(files_by_header) > 1 else [path]
    return union_all(
        _read_same_header_files(spark, group, schema, multi_line) for group in groups
    )


def _read_same_header_files(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None,
    multi_line: bool,
) -> DataFrame:
    """Read files that have the same header."""
    options = {
        "header": True,
        "enforceSchema": False,
        "multiLine": multi_line,
        **CSV_DIALECT,
    }
    infer_on_read = schema is None and not multi_line
    source_schema = (
        spark.read.options(inferSchema=infer_on_read, **options).csv(path).schema
    )
    string_schema = StructType(
        [StructField(name, StringType()) for name in source_schema.names]
    )
    raw_df = spark.read.options(**options).schema(string_schema).csv(path)
    if schema is None and multi_line:
        source_schema = _infer_types(raw_df)
    target_fields = schema or sorted(
        map(_resolve_field_type, source_schema), key=_column_sort_key
    )
    return raw_df.select(
        *(
            F.col(f"`{field.name}`").try_cast(field.dataType).alias(field.name)
            for field in target_fields
        )
    )


def _infer_types(df: DataFrame) -> StructType:
    """Run Spark's CSV schema inference over all rows, for columns not in ``REPORT_TEXT_COLUMNS``.

    When run directly on multiline files, inference uses its own partitioning and ignores
    ``spark.sql.files.maxPartitionBytes``. Running it on the DataFrame reuses the scan's partitions.
    """
    columns = [name for name in df.columns if name not in REPORT_TEXT_COLUMNS]
    if not columns:
        return df.schema
    spark = df.sparkSession
    values = F.struct(*(f"`{name}`" for name in columns))
    # Quote all values so that a whitespace-only value isn't treated as a blank line.
    lines = df.select(F.to_csv(values, {"quoteAll": "true", **CSV_DIALECT}))
    # Use a JVM Dataset: PySpark's reader only accepts lines as an RDD, which serializes them through Python.
    dataset = getattr(lines._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    inferred_df = DataFrame(
        spark.read.options(inferSchema=True, **CSV_DIALECT)._jreader.csv(dataset), spark
    )
    types = {name: field.dataType for name, field in zip(columns, inferred_df.schema)}
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in df.columns]
    )


def _resolve_field_type(inferred: StructField) -> StructField:
    """Override inferred types so that IDs like ``007`` stay strings and all-null scores stay numeric."""
    if inferred.name in REPORT_TEXT_COLUMNS:
        return StructField(inferred.name, StringType())
    if inferred.name == "seriousness_score" and not isinstance(
        inferred.dataType, NumericType
    ):
        return StructField(inferred.name, IntegerType())
    return inferred


def _column_sort_key(field: StructField) -> int:
    """Return a sort key that puts report columns in schema order, followed by any extra columns."""
    return (
        REPORT_COLUMNS.index(field.name)
        if field.name in REPORT_COLUMNS
        else len(REPORT_COLUMNS)
    )
