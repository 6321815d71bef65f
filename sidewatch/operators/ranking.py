"""Top-k and ranking operators that avoid sorting an entire table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sidewatch.operators.combine import null_safe_join
from sidewatch.operators.sequences import Sequences, running_sum
from sidewatch.storage.scratch import materialize


def descending_order(measure: str, keys: Sequence[str]) -> list[Column]:
    """Return a deterministic order: measure descending (nulls last), then keys ascending (nulls first)."""
    return [F.desc_nulls_last(measure), *(F.asc_nulls_first(key) for key in keys)]


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int = 10) -> DataFrame:
    """Return the ``k`` rows with the highest measure, with a 1-based ``position`` as the first column.

    Each task emits its local top ``k`` rows, and only the final ``k`` are numbered.
    """
    order_by = descending_order(measure, keys)
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(position.alias("position"), "*")


def top_k_per_group(
    df: DataFrame,
    group_keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the first ``k`` rows of each group in the given order, with a 1-based ``position``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark limits each
    group to ``k`` rows per task before the shuffle, so a hot key does not cause skew.
    """
    position = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def with_ranks(df: DataFrame, **measures: str) -> DataFrame:
    """Add a rank column for each ``name=measure``: 1 plus the number of rows with a higher measure.

    Ranks are computed on the distinct values and joined back, so tied rows are ranked only once.
    """
    df = materialize(df)
    values = df.unpivot([], list(measures.values()), "measure", "value")
    histogram = (
        values.groupBy("measure", "value")
        .count()
        .withColumn("descent", -F.col("value"))
    )
    cumulative = Sequences.of(histogram, ["measure"], ["descent"]).scan(
        through=running_sum(F.col("count"))
    )
    rank = F.col("through") - F.col("count") + 1
    for name, measure in measures.items():
        ranks = cumulative.rows.filter(F.col("measure") == measure)
        df = null_safe_join(
            df, ranks.select(F.col("value").alias(measure), rank.alias(name)), [measure]
        )
    return df


def most_frequent(value: Column, count: Column) -> Column:
    """Return an aggregate for the non-null mode of a histogram, breaking ties by smallest value."""
    sort_key = F.struct((-count).alias("rarity"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]
