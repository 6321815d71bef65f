"""Readers for the inbox, the landing folder for incoming CSV report files."""

import logging
import threading
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from sidewatch.functions.csv_lines import (
    field_value,
    non_blank_lines,
    is_header,
    split_raw_fields,
)
from sidewatch.functions.text import parse_strict_integer
from sidewatch.schema import REPORT_COLUMNS
from sidewatch.sources.replay import FILE_STREAM_OPTIONS
from sidewatch.storage.files import Folder

_LOG = logging.getLogger(__name__)

# Lines never contain a carriage return, so these options skip the header without splitting fields.
_WHOLE_LINE_CSV_OPTIONS = {
    "header": "true",
    "sep": "\r\r",
    "quote": "\r",
    "escape": "\r",
}

_HIDDEN_FILE_GLOB = "[._]*.csv"
_POLL_INTERVAL_SECONDS = 30


def read_inbox_stream(
    spark: SparkSession,
    folder: str,
    files_per_trigger: int = 1,
    check_headers: bool = False,
) -> DataFrame:
    """Stream the folder's ``.csv`` files recursively as typed reports with a ``file_name`` column.

    Senders write with a different extension, such as ``.tmp``, and rename on completion, so only
    complete files are read. Blank lines and each file's first line are skipped. Fields are mapped
    by position: missing fields and non-integer scores become null, and extra fields are dropped.
    Malformed content never fails the stream, except for an invalid header with ``check_headers``.

    Spark ignores the files returned by :func:`list_hidden_files`. For a backlog with thousands of
    files per trigger, see ``session.SMALL_FILES_CONFIG``.
    """
    reader = spark.readStream.options(
        pathGlobFilter="*.csv", maxFilesPerTrigger=files_per_trigger
    )
    lines = (_read_validated_lines if check_headers else _read_data_lines)(
        reader.options(**FILE_STREAM_OPTIONS), folder
    )
    columns = {
        name: field_value(F.get("fields", index))
        for index, name in enumerate(REPORT_COLUMNS)
    }
    columns["seriousness_score"] = parse_strict_integer(
        columns["seriousness_score"], "int"
    )
    fields_df = lines.select(
        "file_name", split_raw_fields(F.col("line")).alias("fields")
    )
    return fields_df.withColumns(columns).drop("fields")


def list_hidden_files(spark: SparkSession, folder: str) -> set[str]:
    """Return the ``.csv`` file names that Spark ignores because of a leading dot or underscore."""
    names = Folder(spark, folder).names(_HIDDEN_FILE_GLOB)
    return {name for name in names if name.startswith(".") or "=" not in name}


def warn_of_hidden_files(
    spark: SparkSession, folder: str, query: StreamingQuery
) -> None:
    """Log one warning per hidden file, checking immediately and then polling while the query is active."""
    logged_files = set()

    def log_new_hidden_files() -> None:
        for name in sorted(list_hidden_files(spark, folder) - logged_files):
            logged_files.add(name)
            _LOG.warning(
                "%s in %s is not counted until it is given a visible name.",
                name,
                folder,
            )

    def poll_hidden_files() -> None:
        time.sleep(_POLL_INTERVAL_SECONDS)
        while query.isActive:
            log_new_hidden_files()
            time.sleep(_POLL_INTERVAL_SECONDS)

    log_new_hidden_files()
    threading.Thread(target=poll_hidden_files, daemon=True).start()


def list_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's non-empty files as raw text, in the schema expected by the inbox audit."""
    files = spark.read.options(**FILE_STREAM_OPTIONS).text(folder, wholetext=True)
    return files.select(
        _file_name(),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("csv_text"),
    )


def _read_data_lines(reader: DataStreamReader, folder: str) -> DataFrame:
    """Read data lines, splitting large files across tasks instead of loading them fully into memory."""
    return (
        reader.schema("line string")
        .options(**_WHOLE_LINE_CSV_OPTIONS)
        .csv(folder)
        .select(_file_name(), "line")
    )


def _read_validated_lines(reader: DataStreamReader, folder: str) -> DataFrame:
    numbered_lines = F.posexplode(non_blank_lines(F.col("value"))).alias(
        "number", "line"
    )
    lines = reader.text(folder, wholetext=True).select(_file_name(), numbered_lines)
    header_error = F.raise_error(F.concat(F.lit("Wrong header in "), "file_name"))
    is_data = F.when(F.col("number") > 0, True).when(
        is_header(F.col("line"), REPORT_COLUMNS), False
    )
    return lines.filter(is_data.otherwise(header_error))


def _file_name() -> Column:
    """Decode Spark's URI-encoded file name, preserving literal plus signs."""
    encoded_name = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return F.url_decode(encoded_name).alias("file_name")
