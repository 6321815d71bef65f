"""Start and stop streaming queries with exactly-once micro-batch writes.

Spark checkpoints a micro-batch as complete only after it is written, so a crash in between replays
it. To make writes idempotent, each micro-batch is committed as a ``Delivery`` keyed by query ID and
batch ID. The query ID is stored in the checkpoint: it is stable across restarts and changes with a
new checkpoint. A new checkpoint would also reprocess all input, so a store accepts only one query
ID per source.
"""

import signal
import threading
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sidewatch.storage.scratch import cached
from sidewatch.storage.store import Delivery, Snapshot, Store, Table


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint and trigger settings for a streaming query.

    Attributes:
        checkpoint: Checkpoint directory on durable shared storage.
        interval: Processing-time trigger interval.
        backlog: Use the ``availableNow`` trigger to process all available input and then stop.
        source: Name of the input. Use a different name to write to a store from a second checkpoint.
    """

    checkpoint: str
    interval: str = "3 seconds"
    backlog: bool = False
    source: str = "stream"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a stream writer configured with these settings."""
        trigger = (
            {"availableNow": True}
            if self.backlog
            else {"processingTime": self.interval}
        )
        return stream.writeStream.option("checkpointLocation", self.checkpoint).trigger(
            **trigger
        )


def start_foreach_batch(
    stream: DataFrame,
    store: Store,
    settings: StreamSettings,
    process_batch: Callable[[DataFrame, Delivery], None],
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch with a ``Delivery`` that is stable across replays.

    The query fails before processing any batch if the store has this source from another checkpoint.
    Spark can't prune a scan from inside the callback, so filter and project the stream first.
    """
    prefix = f"{settings.source}@"
    source_id_future = Future()
    known_source_ids = {
        source for source in store.snapshot().deliveries if source.startswith(prefix)
    }

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        if known_source_ids - {source_id_future.result()}:
            raise ValueError(
                f"The store has the source '{settings.source}' from another checkpoint. Resume from"
                " that one, or name another source if this input is really new."
            )
        process_batch(batch_df, Delivery(source_id_future.result(), batch_id))

    query = settings.writer(stream).foreachBatch(on_batch).start()
    source_id_future.set_result(f"{prefix}{query.id}")
    return query


def start_incremental_writes(
    stream: DataFrame,
    store: Store,
    settings: StreamSettings,
    build_increments: Callable[[DataFrame, Snapshot], Mapping[Table, DataFrame]],
) -> StreamingQuery:
    """Idempotently commit the rows derived from each micro-batch and the current store snapshot."""

    def process_batch(batch_df: DataFrame, delivery: Delivery) -> None:
        snapshot = store.snapshot()
        if not snapshot.contains(delivery):
            with cached(batch_df):
                store.commit(
                    snapshot,
                    add=build_increments(batch_df, snapshot),
                    delivery=delivery,
                )

    return start_foreach_batch(stream, store, settings, process_batch)


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates, shutting down gracefully on interrupt.

    The first interrupt waits for the current micro-batch, stops the query and is then re-raised.
    A second interrupt stops the query immediately, and that micro-batch is replayed on restart.
    """
    # Wait on a separate thread, because interrupting a JVM call breaks the Py4J connection.
    with ThreadPoolExecutor(1) as pool, _suspend_spark_sigint_handler():
        termination_future = pool.submit(query.awaitTermination)
        try:
            termination_future.result()
        except KeyboardInterrupt:
            _await_current_micro_batch(query)
            raise
        finally:
            query.stop()


def _await_current_micro_batch(query: StreamingQuery) -> None:
    def get_progress_time() -> str | None:
        progress = query.lastProgress
        return progress["timestamp"] if progress else None

    initial_time = get_progress_time()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_progress_time() == initial_time
    ):
        time.sleep(0.02)


@contextmanager
def _suspend_spark_sigint_handler() -> Iterator[None]:
    """Temporarily disable PySpark's SIGINT handler, which cancels all running jobs."""
    with ExitStack() as stack:
        if threading.current_thread() is threading.main_thread():
            previous_handler = signal.signal(signal.SIGINT, signal.default_int_handler)
            stack.callback(
                signal.signal, signal.SIGINT, previous_handler or signal.SIG_DFL
            )
        yield
