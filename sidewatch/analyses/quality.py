"""How dirty the reports are, and what the counting conventions make of that."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sidewatch.functions.dates import month_index, format_month_index
from sidewatch.functions.grading import count_reports, in_hospital_any_case, is_severe
from sidewatch.operators import quantiles
from sidewatch.operators.combine import (
    get_shuffle_partitions,
    union_with_label,
    union_all,
)
from sidewatch.operators.indicators import (
    DRUG_RISK,
    HOSPITAL_PAIRS,
    MONTHS,
    SERIOUS_EVENTS,
    STACKED_KEY,
)
from sidewatch.operators.ranking import most_frequent
from sidewatch.rules import BATCH, LIVE
from sidewatch.schema import REPORT_COLUMNS

HIGH_SCORE = 7
PROFILED_ROWS_PER_TASK = 250_000

_COUNTED_BYTES = 32 << 20


def profile_columns(
    tables: Mapping[str, DataFrame], rows_per_task: int = PROFILED_ROWS_PER_TASK
) -> DataFrame:
    """Nulls, padding, distinct values, length and the top value of each table's report columns.

    Each table's values are read once, and everything follows from the count of each value. A column
    can have as many values as rows, so the rows are counted first, to give larger tables more tasks.
    """

    def cells(rows: DataFrame) -> DataFrame:
        as_text = rows.select(*(F.col(name).cast("string") for name in REPORT_COLUMNS))
        # Rows of weight 0 keep the columns of an empty table in the profile.
        placeholder = rows.sparkSession.range(1, numPartitions=1).toDF("weight")
        placeholders = placeholder.withColumn(
            "column_name", F.explode(F.lit(list(REPORT_COLUMNS)))
        )
        return union_all([_partial_value_counts(as_text), placeholders])

    counted = union_with_label(
        {name: cells(rows) for name, rows in tables.items()}, "table_name"
    )
    tasks = max(
        get_shuffle_partitions(counted),
        sum(rows.count() for rows in tables.values()) // rows_per_task,
    )
    value, count = F.col("value"), F.col("count")
    return (
        counted.repartition(tasks, "table_name", "column_name", "value")
        .groupBy("table_name", "column_name", "value")
        .agg(F.sum("weight").alias("count"))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(value.isNull(), count)).alias("null_count"),
            F.sum(F.when(F.trim(value) != value, count).otherwise(0)).alias(
                "padded_count"
            ),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent(value, count).alias("top_value"),
            F.max(F.when(value.isNotNull(), count)).alias("top_count"),
        )
    )


def _partial_value_counts(texts: DataFrame) -> DataFrame:
    """Each column's values, with their count within a stretch of rows as ``weight``.

    A partial aggregate would hold every id of its task's input. A stretch has a fixed size, and is
    long enough to reduce a frequent value to a few rows.
    """

    def counts(stretch: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(stretch)
        for name in table.column_names:
            values, weights = table[name].value_counts().flatten()
            names = pa.repeat(pa.scalar(name, values.type), len(values))
            yield pa.record_batch(
                {"column_name": names, "value": values, "weight": weights}
            )

    def count_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch, size = [], 0
        for batch in batches:
            stretch.append(batch)
            size += batch.nbytes
            if size >= _COUNTED_BYTES:
                yield from counts(stretch)
                stretch, size = [], 0
        if stretch:
            yield from counts(stretch)

    return texts.mapInArrow(
        count_stretches, "column_name string, value string, weight bigint"
    )


def audit_severity_labels(reports: DataFrame) -> DataFrame:
    """Scores and outcomes behind each severity label, to find serious cases not counted as such."""
    histogram = reports.groupBy("severity", "seriousness_score").agg(
        F.count("*").alias("rows"),
        F.count_if(in_hospital_any_case()).alias("hospital_rows"),
    )
    score = F.col("seriousness_score")
    rows = F.col("rows")
    return (
        quantiles.with_cumulative_counts(
            histogram, ["severity"], "seriousness_score", "rows"
        )
        .groupBy("severity")
        .agg(
            F.coalesce(is_severe(), F.lit(False)).alias("counted_as_severe"),
            F.sum(rows).alias("row_count"),
            (F.sum(score * rows) / F.sum(F.when(score.isNotNull(), rows))).alias(
                "avg_score"
            ),
            quantiles.median("seriousness_score").alias("median_score"),
            F.sum(F.when(score >= HIGH_SCORE, rows).otherwise(0)).alias(
                "high_score_rows"
            ),
            F.sum("hospital_rows").alias("hospital_rows"),
        )
    )


def find_rule_mismatches(reports: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """The indicator values that differ between the batch and the live rules, on the same reports.

    One scan grades each report under both rules, and one shuffle adds up both sets of measures.
    """
    graded = reports.withColumns(
        {
            "batch_month": month_index(BATCH.read_date("report_date")),
            "stream_month": month_index(LIVE.read_date("report_date")),
            "batch_stay": BATCH.in_hospital(),
            "stream_stay": LIVE.in_hospital(),
        }
    )
    # The keys that a report counts for, and whether it does so in the batch and in the stream.
    same_month = "batch_month <=> stream_month"
    keys = f"""stack(5,
        '{DRUG_RISK.name}', drug_name, NULL, NULL, true, true,
        '{SERIOUS_EVENTS.name}', NULL, adverse_event, NULL, true, true,
        '{HOSPITAL_PAIRS.name}', drug_name, adverse_event, NULL, batch_stay, stream_stay,
        '{MONTHS.name}', NULL, NULL, batch_month, true, {same_month},
        '{MONTHS.name}', NULL, NULL, stream_month, false, NOT {same_month}
    ) AS ({", ".join(STACKED_KEY)}, in_batch, in_stream)"""
    counted = graded.selectExpr("report_id", "seriousness_score", keys).filter(
        "in_batch OR in_stream"
    )

    def value(side: str, mean: Column) -> Column:
        count = count_reports(F.col(f"in_{side}"))
        averaged = F.when(SERIOUS_EVENTS.owns_row(), mean).when(
            DRUG_RISK.owns_row(), count * mean
        )
        return averaged.when(F.bool_or(f"in_{side}"), count).alias(f"{side}_value")

    running_mean = F.zeroifnull(
        F.try_divide(F.sum("seriousness_score"), F.count("report_id"))
    )
    values = value("batch", F.avg("seriousness_score")), value("stream", running_mean)
    batch = F.col("batch_value")
    stream = F.col("stream_value")
    apart = F.abs(batch - stream) > tolerance * F.greatest(F.abs(batch), F.abs(stream))
    differing = (
        counted.groupBy(*STACKED_KEY)
        .agg(*values)
        .filter(apart | (batch.isNull() != stream.isNull()))
    )
    return differing.withColumn(
        "report_month", format_month_index(F.col("report_month"))
    )
