"""Read Parquet tables as streams, to ingest from a landing folder or backfill a streaming job."""

import math
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sidewatch.functions.dates import month_index, utc_day
from sidewatch.sources import tables
from sidewatch.storage.files import Folder
from sidewatch.storage.scratch import create_scratch_folder

MICRO_BATCHES = 3

_FILES_PER_BATCH = 2

FILE_STREAM_OPTIONS = {
    # By default Spark ignores files more than a week older than the newest file it has seen.
    "maxFileAge": "36500d",
    # Without this, a bracket or asterisk in a file name makes Spark read the rest of the micro-batch twice.
    "recursiveFileLookup": "true",
    # Hadoop's checksum file system for local and mounted paths can't open file names containing a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_trigger: int | None = 1,
) -> DataFrame:
    """Stream existing and new Parquet files from a folder recursively, regardless of file age."""
    rate_limit = {"maxFilesPerTrigger": files_per_trigger} if files_per_trigger else {}
    return (
        spark.readStream.schema(schema)
        .options(**rate_limit, **FILE_STREAM_OPTIONS)
        .parquet(folder)
    )


def replay(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    *columns: str,
    num_batches: int = MICRO_BATCHES,
) -> DataFrame:
    """Stream all rows of a recorded table, unchanged, in roughly ``num_batches`` micro-batches.

    A table with enough files is streamed in place. Files can't be split across micro-batches,
    so a table with too few is first copied to scratch space as smaller files. Pass only the
    ``columns`` the job needs to reduce the size of that copy.
    """
    df = tables.load(spark, data_dir, table_name).select(*(columns or ["*"]))
    folder = tables.table_path(data_dir, table_name)
    num_files = len(df.inputFiles())
    if num_files < num_batches:
        folder = f"{create_scratch_folder(spark, 'replay')}/{table_name}"
        rows_per_file = math.ceil(df.count() / (num_batches * _FILES_PER_BATCH))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        num_files = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
    return read_parquet_stream(
        spark, folder, df.schema, compute_files_per_trigger(num_files, num_batches)
    )


def replay_by_month(
    feed: DataFrame, start_query: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Replay the recorded feed through a streaming job, one UTC arrival month at a time, oldest first.

    Each month is staged as a partition of one or more files, then moved atomically into the
    watched folder.
    """
    spark = feed.sparkSession
    month = month_index(utc_day("arrived_at"))
    folder = Folder(spark, create_scratch_folder(spark, "replay"))
    feed_by_month = feed.withColumn("month", month).hint("rebalance", "month")
    feed_by_month.write.partitionBy("month").parquet(folder / "waiting")
    staged_partitions = folder.names("month=*", below="waiting")

    watched_folder = folder.new_temporary_folder("watched")
    query = start_query(
        read_parquet_stream(spark, watched_folder, feed.schema, files_per_trigger=None)
    )
    try:
        for name in sorted(
            staged_partitions, key=lambda name: int(name.partition("=")[2])
        ):
            folder.rename(
                f"waiting/{name}", f"{posixpath.basename(watched_folder)}/{name}"
            )
            # Wait twice: the first call may return after a file listing that started before the rename.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()


def compute_files_per_trigger(num_files: int, num_batches: int = MICRO_BATCHES) -> int:
    """Return the ``maxFilesPerTrigger`` that splits a backlog into ``num_batches`` micro-batches.

    If no value gives exactly that many, target the next higher batch count.
    """
    limit = max(math.ceil(num_files / num_batches), 1)
    return limit - 1 if limit > 1 and limit * (num_batches - 1) >= num_files else limit
