"""Join, union and aggregation helpers for DataFrames in which null is a valid key."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIN_SALT_BUCKETS = 8
_ROWS_PER_TILE = 500_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping one copy of each key column.

    Also use this to attach group totals to rows, since a window function would move each group into
    a single task. With a join, Spark broadcasts the totals if they are small at runtime, and
    otherwise reshuffles both sides, which lets adaptive query execution (AQE) split skewed keys.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), join_condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    salt_col: str,
    extra_joins: Sequence[tuple[DataFrame, Sequence[str], str]] = (),
) -> DataFrame:
    """Run a many-to-many join on a non-null key, salted to spread the output evenly across tasks.

    AQE uses a join's input size and cannot detect fan-out. The left rows are therefore hashed into
    a square grid of partitions, with ``join_key`` on one axis and ``salt_col`` on the other. A table
    with only one of these columns is replicated along the other axis. The grid is sized by counting
    the inputs, so materialize them first if they are expensive to compute.

    ``extra_joins`` lists subsequent joins as (DataFrame, join keys, join type) tuples. Their keys
    must include whichever of the two columns the table has. They run in the same tasks, so the
    fanned-out rows are never shuffled, sorted or written.
    """
    joins = [(right, [join_key], "inner"), *extra_joins]
    total_rows = left.count() + sum(table.count() for table, _, _ in joins)
    num_buckets = max(
        _MIN_SALT_BUCKETS,
        math.isqrt(max(get_shuffle_partitions(left), total_rows // _ROWS_PER_TILE)),
    )

    def partition_by_tile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        df = df.withColumn("_tile", F.lit(0))
        for name in (join_key, salt_col):
            bucket = (
                F.pmod(F.hash(name), F.lit(num_buckets))
                if name in keys
                else F.explode(F.lit([*range(num_buckets)]))
            )
            df = df.withColumn("_lane", bucket).withColumn(
                "_tile", F.col("_tile") * num_buckets + F.col("_lane")
            )
        return df.drop("_lane").repartitionById(num_buckets * num_buckets, "_tile")

    joined = partition_by_tile(left, [join_key, salt_col])
    for table, keys, how in joins:
        joined = joined.join(
            partition_by_tile(table, keys).hint("shuffle_hash"), ["_tile", *keys], how
        )
    return joined.drop("_tile")


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition for compute-heavy work, where Spark's size-based planning would use too few tasks."""
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the named DataFrames, recording each row's source name in ``label_col``."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def sum_by(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all remaining columns."""
    sums = [
        F.expr(f"sum({name}) AS {name}") for name in rows.columns if name not in keys
    ]
    return rows.groupBy(*keys).agg(*sums)


def aggregate_grouping_sets(
    rows: DataFrame,
    levels: Mapping[str, Sequence[str]],
    label_col: str,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate over several named grouping sets in one scan and one shuffle.

    ``label_col`` names each row's grouping set, which distinguishes null keys from rolled-up ones.
    """
    keys = list(dict.fromkeys(key for level in levels.values() for key in level))

    def grouping_id(level: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in level
        )

    labels = [
        F.when(F.grouping_id() == grouping_id(level), name)
        for name, level in levels.items()
    ]
    grouped = rows.groupingSets([list(level) for level in levels.values()], *keys)
    return grouped.agg(F.coalesce(*labels).alias(label_col), *aggregates)
