"""Spark session configuration. This is performance tuning only; the library works with any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# By default Spark lists a micro-batch's files with one task per file, which is slower than reading them.
SMALL_FILES_CONFIG = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "32"}


def session_builder(app_name: str = "sidewatch") -> SparkSession.Builder:
    """Return a session builder, leaving the master, memory and partition counts to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config(map=SMALL_FILES_CONFIG)
        # Recording a Python call site for every column expression slows down each micro-batch.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Cache the generated code for all stages to avoid recompiling it in every micro-batch.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Prevent long-running streams from accumulating unreferenced checkpoints.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )


@contextmanager
def unless_configured(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
