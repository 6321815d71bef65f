"""Test that commits are atomic and idempotent, and that a store deletes only its own obsolete files."""

import json
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from sidewatch.jobs.indicator_store import IndicatorStore
from sidewatch.jobs.publishing import publish_to_database
from sidewatch.operators.combine import sum_by
from sidewatch.operators.indicators import REPORTED_DRUGS
from sidewatch.storage.connectors import Connector
from sidewatch.storage.files import Folder
from sidewatch.storage.scratch import create_scratch_folder, get_checkpoint_folder
from sidewatch.storage.store import Delivery, Store, Table
from tests.builders import create_df, report, collect_sorted_rows

COUNTS_TABLE = Table(
    "counts", "key string, n bigint", merge=partial(sum_by, keys=["key"])
)
LOG_TABLE = Table("log", "key string, n bigint")


def create_unit_counts_df(spark, *keys):
    return create_df(spark, [(key, 1) for key in keys], "key string, n int")


def test_unwritten_table_is_empty(store):
    assert store.read(COUNTS_TABLE).dtypes == [("key", "string"), ("n", "bigint")]
    assert store.read(COUNTS_TABLE).isEmpty()


def test_each_delivery_is_merged_once(spark, store):
    for delivery in (
        Delivery("a", 0),
        Delivery("a", 1),
        Delivery("a", 0),
        Delivery("b"),
        Delivery("b"),
    ):
        store.add_once(
            delivery,
            {COUNTS_TABLE: create_unit_counts_df(spark, None, delivery.source)},
        )
    assert set(collect_sorted_rows(store.read(COUNTS_TABLE))) == {
        (None, 3),
        ("a", 2),
        ("b", 1),
    }


def test_failed_write_leaves_all_tables_unchanged(spark, store):
    store.add_once(
        Delivery("a"),
        {
            COUNTS_TABLE: create_unit_counts_df(spark, "x"),
            LOG_TABLE: create_unit_counts_df(spark, "x"),
        },
    )
    failing_df = spark.range(1).select(
        F.raise_error(F.lit("lost")).cast("string").alias("key")
    )
    with pytest.raises(PySparkException):
        store.add_once(
            Delivery("b"),
            {COUNTS_TABLE: create_unit_counts_df(spark, "x"), LOG_TABLE: failing_df},
        )
    assert (
        collect_sorted_rows(store.read(COUNTS_TABLE))
        == collect_sorted_rows(store.read(LOG_TABLE))
        == [("x", 1)]
    )
    assert not store.snapshot().contains(Delivery("b"))


def test_commit_from_stale_snapshot_is_rejected(spark, store):
    stale_snapshot = store.snapshot()
    store.add_once(Delivery("a"), {COUNTS_TABLE: create_unit_counts_df(spark, "x")})
    with pytest.raises(FileExistsError):
        store.commit(
            stale_snapshot, add={COUNTS_TABLE: create_unit_counts_df(spark, "y")}
        )
    assert collect_sorted_rows(store.read(COUNTS_TABLE)) == [("x", 1)]


def test_create_note_does_not_overwrite_after_stale_existence_check(
    spark, tmp_path, monkeypatch
):
    folder = Folder(spark, str(tmp_path))
    folder.create_note("1", "first")
    monkeypatch.setattr(folder, "exists", lambda name: False)
    with pytest.raises(FileExistsError):
        folder.create_note("1", "second")
    assert folder.read_note("1") == "first"


def test_compaction_skips_large_segment_and_bounds_segment_count(spark, tmp_path):
    store = Store(spark, str(tmp_path), small_segment_bytes=0)
    bulk_df = spark.range(20_000).selectExpr("md5(string(id)) AS key", "1 AS n")
    store.add_once(
        Delivery("bulk"),
        {COUNTS_TABLE: bulk_df.union(create_unit_counts_df(spark, "x"))},
    )
    (large_segment,) = store.snapshot().segments[COUNTS_TABLE.name]
    for batch_id in range(10):
        store.add_once(
            Delivery("trickle", batch_id),
            {COUNTS_TABLE: create_unit_counts_df(spark, "x")},
        )
        segments = store.snapshot().segments[COUNTS_TABLE.name]
        assert segments[0] == large_segment and 2 <= len(segments) <= 5
    assert collect_sorted_rows(
        Store(spark, str(tmp_path)).read(COUNTS_TABLE).filter("key = 'x'")
    ) == [("x", 11)]


def test_store_deletes_only_its_own_superseded_segments(spark, tmp_path):
    Store(spark, str(tmp_path)).add_once(
        Delivery("earlier run"), {COUNTS_TABLE: create_unit_counts_df(spark, "x")}
    )
    store = Store(spark, str(tmp_path), readable_commits=1)
    for batch_id in range(4):
        store.add_once(
            Delivery("this run", batch_id),
            {COUNTS_TABLE: create_unit_counts_df(spark, "x")},
        )
    retained_segments = sorted(
        path.name.partition("-")[0] for path in (tmp_path / COUNTS_TABLE.name).iterdir()
    )
    assert retained_segments == ["segment=1", "segment=4", "segment=5"]
    assert sorted(int(path.name) for path in (tmp_path / "_commits").iterdir()) == [
        1,
        4,
        5,
    ]
    assert collect_sorted_rows(store.snapshot(4).read(COUNTS_TABLE)) == [("x", 4)]
    with pytest.raises(FileExistsError):
        store.commit(
            store.snapshot(1),
            add={LOG_TABLE: create_unit_counts_df(spark, "from a stale snapshot")},
        )


def test_scratch_folders_are_unique_and_under_checkpoint_folder(spark):
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    assert first != second and first.startswith(get_checkpoint_folder(spark))


def test_cluster_requires_checkpoint_folder():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_connector_rejects_path_as_table_option():
    with pytest.raises(ValueError, match="path"):
        Connector("parquet", "path")


def test_tables_round_trip_through_connector(spark, tmp_path):
    class Collection(DataSourceReader, DataSourceWriter):
        """Fake document database collection that assigns each row a generated ID."""

        def __init__(self, options):
            self.file = Path(options["database"]) / options["collection"]

        def write(self, rows):
            message = WriterCommitMessage()
            message.rows = [list(row) for row in rows]
            return message

        def commit(self, messages):
            self.file.write_text(
                json.dumps([row for message in messages for row in message.rows])
            )

        def read(self, partition):
            for document_id, row in enumerate(json.loads(self.file.read_text())):
                yield document_id, *row

    class Documents(DataSource):
        def schema(self):
            return "_id int, drug_name string, total_reports bigint"

        def reader(self, schema):
            return Collection(self.options)

        def writer(self, schema, overwrite):
            return Collection(self.options) if overwrite else None

    spark.dataSource.register(Documents)
    connector = Connector("Documents", "collection", {"database": str(tmp_path)})
    store = IndicatorStore(spark, str(tmp_path / "store"), [REPORTED_DRUGS])
    store.export(create_df(spark, [report(), report()]))
    publish_to_database(store, connector)
    assert collect_sorted_rows(connector.read(spark, REPORTED_DRUGS.name)) == [
        ("alpha", 2)
    ]
