"""Deduplicate the feed so that resent reports don't inflate the indicators."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sidewatch.functions.text import fingerprint
from sidewatch.schema import REPORT_COLUMNS, REPORT_SCHEMA
from sidewatch.session import unless_configured
from sidewatch.streaming.runner import StreamSettings

# Duplicates can arrive arbitrarily late, so the state never expires and must be kept off the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def drop_duplicate_reports(feed: DataFrame) -> DataFrame:
    """Deduplicate on all report columns, keeping every row with a null ``report_id``.

    The state holds one hash per output row. To limit skew, each Arrow batch is first deduplicated
    statelessly, so a heavily duplicated report sends only one row per batch to the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["content"].dictionary_encode().indices, return_index=True
            )
            yield batch.take(first_indices)

    fallback_id = F.when(F.col("report_id").isNull(), F.col("line_id")).alias(
        "own_line"
    )
    hashed_df = feed.select(
        *REPORT_COLUMNS, fingerprint(*REPORT_COLUMNS, fallback_id).alias("content")
    )
    return (
        hashed_df.mapInArrow(deduplicate_batches, hashed_df.schema)
        .dropDuplicates(["content"])
        .drop("content")
    )


def start_dedup(feed: DataFrame, path: str, settings: StreamSettings) -> StreamingQuery:
    """Stream deduplicated reports to a Parquet table. Spark's file sink writes each exactly once."""
    with unless_configured(feed.sparkSession, _ROCKSDB_STATE_STORE_CONF):
        return (
            settings.writer(drop_duplicate_reports(feed)).format("parquet").start(path)
        )


def read_deduplicated_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read the deduplicated reports written so far."""
    return spark.read.schema(REPORT_SCHEMA).parquet(path)
