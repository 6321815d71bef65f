"""Audit raw inbox files for data quality issues that the streaming job does not report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidewatch.functions.csv_lines import (
    field_value,
    non_blank_lines,
    is_header,
    split_raw_fields,
)
from sidewatch.functions.text import sha256_digest, parse_strict_integer
from sidewatch.operators.combine import null_safe_join
from sidewatch.schema import REPORT_COLUMNS
from sidewatch.storage.scratch import materialize


def audit_files(files: DataFrame) -> DataFrame:
    """Return one row per file with its status, malformed line counts and any earlier file it duplicates.

    Args:
        files: DataFrame with ``file_name``, ``arrived_at`` and the full file content in ``csv_text``.

    Returns:
        ``status`` is ``ignored`` (not a ``.csv``), ``empty``, ``bad_header`` or ``ok``.
        ``data_lines`` counts the lines after the first. Of those, ``wrong_width`` counts lines without
        exactly twelve fields and ``bad_scores`` counts lines with a non-integer score. ``copy_of``
        is the earliest file with identical content, and is only set for duplicates with data lines.
    """
    summaries = materialize(_summarize_files(files))
    has_data = F.col("data_lines") > 0
    originals = (
        summaries.filter(has_data)
        .groupBy("content")
        .agg(F.min(F.struct("arrived_at", "file_name"))["file_name"].alias("original"))
    )
    is_csv = F.col("content").isNotNull()
    status = (
        F.when(~is_csv, "ignored")
        .when(F.col("header_ok").isNull(), "empty")
        .when(F.col("header_ok"), "ok")
        .otherwise("bad_header")
    )
    return null_safe_join(summaries, originals, ["content"], "left").select(
        "file_name",
        status.alias("status"),
        *(
            F.when(is_csv, F.col(name)).alias(name)
            for name in ("data_lines", "wrong_width", "bad_scores")
        ),
        F.nullif("original", "file_name").alias("copy_of"),
    )


def _summarize_files(files: DataFrame) -> DataFrame:
    """Compute each file's content hash and line counts map-side, so its text is never shuffled."""
    text = F.when(F.col("file_name").endswith(".csv"), F.col("csv_text"))
    numbered_lines = F.posexplode_outer(non_blank_lines(text)).alias("number", "line")
    lines = files.withColumn("content", sha256_digest(text)).select(
        "file_name", "arrived_at", "content", numbered_lines
    )

    line, is_data = F.col("line"), F.col("number") > 0
    score = field_value(F.get("fields", REPORT_COLUMNS.index("seriousness_score")))
    is_invalid_score = score.isNotNull() & parse_strict_integer(score, "int").isNull()
    return (
        lines.withColumn("fields", split_raw_fields(line))
        .groupBy("file_name", "arrived_at", "content")
        .agg(
            F.bool_or(F.when(~is_data, is_header(line, REPORT_COLUMNS))).alias(
                "header_ok"
            ),
            F.count_if(is_data).alias("data_lines"),
            F.count_if(is_data & (F.size("fields") != len(REPORT_COLUMNS))).alias(
                "wrong_width"
            ),
            F.count_if(is_data & is_invalid_score).alias("bad_scores"),
        )
    )
