"""Materialize and cache intermediate results in ways that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructField,
    TimestampType,
)

from sidewatch.session import unless_configured
from sidewatch.storage.files import Folder

BROADCAST_THRESHOLD_BYTES = 32 << 20

# A written table is never recomputed, so its shuffle files can be deleted without waiting for GC.
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# By default, a cache after a shuffle keeps all shuffle partitions, however few rows they hold.
_CACHE_REPARTITION_CONFIG = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a folder that ends with it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = Folder(spark, tempfile.gettempdir()).new_temporary_folder(
            "sidewatch"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory under the checkpoint directory, deleted on application exit."""
    return Folder(spark, get_checkpoint_folder(spark)).new_temporary_folder(
        f"sidewatch-{label}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute the DataFrame and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


class Scratch:
    """Manages a job's intermediate Parquet tables and deletes them when the ``with`` block exits.

    Unlike checkpoints, these tables support column pruning and give Spark size statistics.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = Folder(spark, create_scratch_folder(spark, label))
        self._names: dict[DataFrame, str] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.drop(*self._names)

    def store(self, df: DataFrame) -> DataFrame:
        """Write the DataFrame to Parquet and read it back, truncating its lineage."""
        name = uuid.uuid4().hex
        with unless_configured(self._spark, _SHUFFLE_CLEANUP_CONFIG):
            df.write.parquet(self._folder / name)
        stored_df = self._spark.read.schema(df.schema).parquet(self._folder / name)
        self._names[stored_df] = name
        return stored_df

    def store_and_sum(self, df: DataFrame, value_col: Column) -> tuple[DataFrame, int]:
        """Store the DataFrame and sum ``value_col`` in the same pass."""
        observation = Observation()
        stored_df = self.store(
            df.observe(observation, F.sum(value_col).alias("amount"))
        )
        return stored_df, observation.get.get("amount") or 0

    def drop(self, *dfs: DataFrame) -> None:
        """Delete the given intermediate tables. They must not be read afterwards."""
        for df in dfs:
            self._folder.remove(self._names.pop(df))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize the DataFrame as a temporary Parquet table, deleted on application exit."""
    return Scratch(df.sparkSession, label).store(df)


def broadcast_if_small(
    df: DataFrame, broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Materialize a join input and add a broadcast hint if its estimated size is within the limit.

    Spark would switch to a broadcast join by itself, but only after shuffling the large side.
    """
    row_size_sql = " + ".join(map(_estimated_size_sql, df.schema))
    observation = Observation()
    stored_df = materialize(
        df.observe(observation, F.expr(f"sum({row_size_sql}) AS bytes"))
    )
    return (
        F.broadcast(stored_df)
        if (observation.get.get("bytes") or 0) <= broadcast_bytes
        else stored_df
    )


def _estimated_size_sql(field: StructField) -> str:
    """Return SQL estimating a value's in-memory size. Nested values use their string length."""
    if isinstance(field.dataType, (NumericType, BooleanType, DateType, TimestampType)):
        return "16"
    return f"16 + zeroifnull(octet_length(string({field.name})))"


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of the block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def cached_totals(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`cached`, but let AQE coalesce an aggregation's shuffle partitions to fit its size."""
    with ExitStack() as stack:
        with unless_configured(df.sparkSession, _CACHE_REPARTITION_CONFIG):
            stack.enter_context(cached(df))
        yield df


def warm_cache(df: DataFrame) -> None:
    """Eagerly populate a DataFrame's cache in a single pass.

    Otherwise every scan that finds the cache empty starts its own job to populate it, and those
    jobs read the same input concurrently on different executors.
    """
    df.select().write.format("noop").mode("append").save()
