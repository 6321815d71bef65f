"""Publish the stored indicators to JSON files or a database."""

import json
import uuid
from collections import deque
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidewatch.jobs.indicator_store import (
    IndicatorStore,
    get_snapshot_rules,
    stacked_rows,
)
from sidewatch.operators import serving
from sidewatch.operators.indicators import STACKED_TYPES
from sidewatch.storage.connectors import Connector
from sidewatch.storage.files import Folder
from sidewatch.storage.store import Snapshot

LATEST_POINTER_FILE = "latest.json"

_RECORD_DDL = ", ".join(
    f"{name} {dtype}" for name, dtype in STACKED_TYPES.items() if name != "indicator"
)


class Site:
    """A directory of endpoint results in JSON Lines format that any web server can serve.

    Each edition is a ``<time>-<id>`` directory with one file per ``endpoint=<name>`` partition. Once
    it is fully written, ``latest.json`` is updated to point to it and its files.

    Args:
        spark: The session used for reads and writes.
        path: The output directory. With concurrent publishers, the last writer wins until the next change.
        kept_editions: Number of editions to retain. Applies only to those written by this instance.
    """

    def __init__(self, spark: SparkSession, path: str, kept_editions: int = 100):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._kept_editions = kept_editions
        self._own_editions: deque[str] = deque()

    def publish(
        self,
        snapshot: Snapshot,
        read_tables: Callable[[Snapshot], DataFrame] = stacked_rows,
    ) -> str:
        """Write each endpoint's records in serving order, and return the new edition's path.

        Args:
            snapshot: The snapshot to publish.
            read_tables: Function that reads the stacked indicators from the snapshot.
        """
        edition = (
            f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%fZ}-{uuid.uuid4().hex[:8]}"
        )
        records = serving.to_json_records(
            serving.build_served_lists(read_tables(snapshot)),
            get_snapshot_rules(snapshot),
        )
        sorted_records = records.repartition("endpoint").sortWithinPartitions(
            "endpoint", "position"
        )
        sorted_records.select("endpoint", "record").write.partitionBy("endpoint").text(
            self._folder / edition
        )

        files = {
            endpoint: f"{edition}/endpoint={endpoint}/{name}"
            for endpoint in serving.ENDPOINTS.values()
            for name in self._folder.names(
                "part-*", below=f"{edition}/endpoint={endpoint}"
            )
        }
        pointer = {
            "edition": edition,
            "store_version": snapshot.version,
            "files": files,
        }
        self._folder.swap_in(LATEST_POINTER_FILE, json.dumps(pointer))
        self._own_editions.append(edition)
        if len(self._own_editions) > self._kept_editions:
            self._folder.remove(self._own_editions.popleft())
        return self._folder / edition

    def catch_up(
        self,
        snapshot: Snapshot,
        read_tables: Callable[[Snapshot], DataFrame] = stacked_rows,
    ) -> None:
        """Publish the snapshot unless the latest edition is already at its version."""
        if snapshot.version != self._latest().get("store_version", 0):
            self.publish(snapshot, read_tables)

    def records(self) -> DataFrame:
        """Read the latest edition: ``endpoint``, ``position``, the JSON ``record`` and its parsed fields."""
        paths = [
            self._folder / file for file in self._latest().get("files", {}).values()
        ]
        lines = self._spark.read.text(paths, wholetext=True).select(
            F.regexp_extract(F.input_file_name(), r"/endpoint=([^/]+)/[^/]+$", 1).alias(
                "endpoint"
            ),
            F.posexplode(F.array_remove(F.split("value", "\n"), "")).alias(
                "line", "record"
            ),
        )
        position = F.col("line") + 1
        values = F.from_json("record", _RECORD_DDL)
        parsed = lines.select(
            "endpoint", position.alias("position"), "record", values.alias("values")
        )
        return parsed.select("endpoint", "position", "record", "values.*")

    def _latest(self) -> dict:
        return (
            json.loads(self._folder.read_text(LATEST_POINTER_FILE))
            if self._folder.exists(LATEST_POINTER_FILE)
            else {}
        )


def publish_to_database(store: IndicatorStore, database: Connector) -> None:
    """Fully overwrite each indicator table in the database. A failed write fails the job."""
    stacked, rules = store.stacked(), store.rules()
    for indicator in store.indicators:
        database.replace(indicator.name, indicator.pick(stacked, rules))
