"""Test that streams recover from stops and crashes and handle out-of-order data."""

import signal
import threading
from dataclasses import replace
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from sidewatch.jobs.change_feed import INDICATOR_CHANGES
from sidewatch.jobs.indicator_store import IndicatorStore
from sidewatch.jobs.publishing import Site
from sidewatch.jobs.request_screening import REJECTED_REQUESTS
from sidewatch.operators.indicators import MONTHS, REPORTED_DRUGS
from sidewatch.plans import corrections_sql, streams_sql
from sidewatch.schema import FEED_SCHEMA, REQUEST_SCHEMA
from sidewatch.sources import tables
from sidewatch.sources.replay import read_parquet_stream
from sidewatch.storage.files import Folder
from sidewatch.storage.store import Store
from sidewatch.streaming import (
    alerts,
    bursts,
    corrections,
    dedup,
    escalations,
    indicators,
    intake,
    new_pairs,
    sliding_counts,
)
from sidewatch.streaming.runner import StreamSettings, await_termination
from tests.builders import (
    CSV_HEADER,
    at,
    collect_as_dict,
    line,
    make_month_request,
    read_table,
    collect_sorted_rows,
    write_parquet,
)
from tests.compare import assert_matches_sql

MICROSECOND_IN_HOURS = 1 / 3.6e9

MONITORS = {
    "intake": (
        intake.start_intake,
        intake.hourly_intake,
        streams_sql.STREAM_HOURLY_INTAKE,
    ),
    "sliding counts": (
        sliding_counts.start_weekly_counts,
        sliding_counts.sliding_counts,
        streams_sql.STREAM_SLIDING_SEVERE_COUNTS,
    ),
    "bursts": (
        bursts.start_bursts,
        bursts.severe_bursts,
        streams_sql.STREAM_SEVERE_BURSTS,
    ),
    "alerts": (
        alerts.start_alerts,
        alerts.signal_alerts,
        streams_sql.STREAM_SIGNAL_ALERTS,
    ),
    "escalations": (
        escalations.start_escalations,
        escalations.escalated_lines,
        streams_sql.STREAM_CASE_ESCALATIONS,
    ),
}


class LandingZone:
    """Streaming source directory that tests write Parquet files to, one at a time."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder, self.schema = folder, schema
        self.stream = read_parquet_stream(spark, str(folder), schema)

    def deliver(self, rows):
        write_parquet(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            rows,
            self.schema,
        )


@pytest.fixture
def feed(spark, tmp_path):
    return LandingZone(spark, tmp_path / "feed", FEED_SCHEMA)


@pytest.fixture
def store(spark, tmp_path):
    """Return a store that treats every table as large, so that tests exercise merge-on-read."""
    return Store(spark, str(tmp_path / "store"), small_segment_bytes=0)


@pytest.fixture
def rough_ride(feed, awkward_dir, monkeypatch):
    """Stream the edge-case feed in three batches, injecting one crash before a commit and one after."""
    lines = read_table(awkward_dir, "report_feed")
    original_create_note = Folder.create_note

    def run_until_crash(start_query, after_commit):
        def failing_create_note(folder, name, text):
            if after_commit:
                original_create_note(folder, name, text)
            raise RuntimeError("power cut")

        with monkeypatch.context() as patch:
            patch.setattr(Folder, "create_note", failing_create_note)
            with pytest.raises(StreamingQueryException, match="power cut"):
                await_termination(start_query())

    def run_with_restarts(start_query):
        feed.deliver(lines[0::3])
        await_termination(start_query())
        feed.deliver(lines[1::3])
        run_until_crash(start_query, after_commit=False)
        run_until_crash(start_query, after_commit=True)
        feed.deliver(lines[2::3])
        await_termination(start_query())
        await_termination(start_query())

    return run_with_restarts


@pytest.mark.parametrize("name", MONITORS)
def test_monitors_count_rows_exactly_once(
    feed, store, backlog, rough_ride, awkward_dir, name
):
    start_query, read_results, sql = MONITORS[name]
    rough_ride(partial(start_query, feed.stream, store, backlog))
    assert store.snapshot().version == 3
    assert_matches_sql(read_results(store), sql, awkward_dir)


def test_restarts_do_not_duplicate_archive_or_feed(
    spark, feed, backlog, rough_ride, awkward_dir
):
    store = IndicatorStore.scratch(spark, small_segment_bytes=0)
    archive_df = tables.reports(spark, awkward_dir)
    rough_ride(
        partial(indicators.start_after_archive, archive_df, feed.stream, store, backlog)
    )
    assert_matches_sql(store.tables(), streams_sql.STREAM_AFTER_BATCH, awkward_dir)


def test_new_pairs_count_rows_exactly_once(
    spark, feed, store, backlog, rough_ride, awkward_dir
):
    archive_df = tables.reports(spark, awkward_dir)
    catalog_df = tables.read_catalog(spark, awkward_dir)
    rough_ride(
        partial(
            new_pairs.start_new_pairs,
            feed.stream,
            archive_df,
            catalog_df,
            store,
            backlog,
        )
    )
    assert_matches_sql(
        new_pairs.new_pairs(store, catalog_df),
        streams_sql.STREAM_NEW_PAIRS,
        awkward_dir,
    )


def test_corrections_can_arrive_before_or_after_reports(
    spark, tmp_path, feed, store, backlog, rough_ride, awkward_dir
):
    requests = LandingZone(spark, tmp_path / "requests", REQUEST_SCHEMA)
    request_rows = read_table(awkward_dir, "override_requests")
    start_query = partial(
        corrections.start_corrected_indicators,
        feed.stream,
        requests.stream,
        store,
        backlog,
    )
    requests.deliver(request_rows[0::2])
    await_termination(start_query())
    rough_ride(start_query)
    requests.deliver(request_rows[1::2])
    await_termination(start_query())

    corrected_df = corrections.read_corrected_tables(store)
    assert_matches_sql(corrected_df, streams_sql.STREAM_WITH_OVERRIDES, awkward_dir)
    rejected_df = store.read(REJECTED_REQUESTS).select("request_id", "reason")
    sql = f"SELECT request_id, reason FROM {corrections_sql.VALIDATED_REQUESTS} WHERE reason NOT NULL"
    assert_matches_sql(rejected_df, sql, awkward_dir)


@pytest.fixture
def months_after(spark, tmp_path, feed, store, backlog):
    """Run one micro-batch of feed lines and requests, and return each month's total."""
    requests = LandingZone(spark, tmp_path / "requests", REQUEST_SCHEMA)

    def run_micro_batch(lines, request_rows):
        feed.deliver(lines)
        requests.deliver(request_rows)
        await_termination(
            corrections.start_corrected_indicators(
                feed.stream, requests.stream, store, backlog
            )
        )
        return collect_as_dict(
            store.read(corrections.LIVE_MONTHS), "report_month", "total_reports"
        )

    return run_micro_batch


def test_late_correction_recomputes_exact_totals_with_nulls_and_duplicates(
    months_after,
):
    lines = [
        line(line_id, hours)
        for line_id, hours in enumerate(
            (4, 5.25, 5.5, 5.5 + MICROSECOND_IN_HOURS, 6, 6)
        )
    ]
    lines += [
        line(6) | {"arrived_at": None},
        line(7, 7, report_id=None),
        line(8, 7, report_date=None),
    ]
    assert months_after(lines, []) == months_after([], []) == {"2025-01": 7, None: 1}
    undated_request = make_month_request(1, 0, "2025-01", 50, 0) | {"received_at": None}
    assert months_after([], [undated_request]) == {"2025-01": 50, None: 1}
    duplicate_requests = [make_month_request(2, 5.5, "2025-01", 100, 0)] * 2
    assert months_after([], duplicate_requests) == {"2025-01": 103, None: 1}
    stale_request = make_month_request(3, 1, "2025-01", 0, 0)
    assert months_after(
        [line(9, 5), line(10, 8)], [*duplicate_requests, stale_request]
    ) == {"2025-01": 104, None: 1}


def test_arrivals_stored_without_hour_column_are_recounted(months_after, monkeypatch):
    columns = "report_month string, arrived_at timestamp, total_reports bigint, severe_reports bigint"
    with monkeypatch.context() as patch:
        patch.setattr(
            corrections,
            "MONTH_ARRIVALS",
            replace(corrections.MONTH_ARRIVALS, columns=columns),
        )
        months_after([line(1, 1), line(2, 9)], [])
    months_after([line(3, 2), line(4, 9)], [])
    assert months_after([], [make_month_request(1, 5, "2025-01", 100, 0)]) == {
        "2025-01": 102
    }


@pytest.mark.parametrize(
    "posted",
    [[], [make_month_request(1, 500, "2025-01", 100, 0)]],
    ids=["none", "later"],
)
def test_arrivals_unaffected_by_corrections_are_not_rescanned(
    months_after, monkeypatch, configure, posted
):
    # Disable AQE: an adaptive plan doesn't expose its scans as leaf nodes.
    configure({"spark.sql.adaptive.enabled": "false"})
    months_after([line(i, i) for i in range(100)], [])
    rows_read = []
    original_write = DataFrameWriter.parquet

    def count_and_write(writer, path):
        if corrections.LIVE_MONTHS.name in path:
            writer._df.collect()
            scans = writer._df._jdf.queryExecution().executedPlan().collectLeaves()
            for scan in map(scans.apply, range(scans.size())):
                rows_read.append(scan.metrics().apply("numOutputRows").value())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    assert months_after([line(100, 600)], posted) == {"2025-01": 101}
    assert 0 < sum(rows_read) < 100


def test_small_micro_batch_writes_arrivals_to_one_file(months_after, store, configure):
    configure({"spark.sql.shuffle.partitions": "50"})
    months_after([line(i, i) for i in range(100)], [])
    assert len(store.read(corrections.MONTH_ARRIVALS).inputFiles()) == 1


def test_resent_reports_are_deduplicated_after_restart(spark, tmp_path, feed, backlog):
    output = str(tmp_path / "output")
    first_batch = [line(1), line(2), line(3, report_id=None)]
    later_batch = [
        line(4, 20_000),
        line(5, 20_000, report_id=None),
        line(6, 20_000, country=None),
    ]
    for rows in (first_batch, later_batch):
        feed.deliver(rows)
        await_termination(dedup.start_dedup(feed.stream, output, backlog))
    deduplicated_rows = collect_sorted_rows(
        dedup.read_deduplicated_reports(spark, output), "report_id", "country"
    )
    assert deduplicated_rows == [
        ("R1", "Norland"),
        ("R1", None),
        (None, "Norland"),
        (None, "Norland"),
    ]


def test_dedup_state_has_one_entry_per_output_row_and_recovers_from_crash(
    spark, tmp_path, feed, backlog, configure
):
    configure({"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"})
    output = str(tmp_path / "output")
    feed.deliver([line(i, report_id=f"R{i % 20}") for i in range(3000)])
    await_termination(dedup.start_dedup(feed.stream, output, backlog))
    feed.deliver([line(i, report_id=f"R{i}") for i in range(30)])

    # A conflicting commit log file lets the second micro-batch write its output but not commit.
    commit_file = Path(backlog.checkpoint, "commits", "1")

    def block_commit(batches):
        commit_file.write_text("")
        yield from batches

    with pytest.raises(StreamingQueryException):
        await_termination(
            dedup.start_dedup(
                feed.stream.mapInArrow(block_commit, FEED_SCHEMA), output, backlog
            )
        )
    commit_file.unlink()
    await_termination(dedup.start_dedup(feed.stream, output, backlog))
    feed.deliver([line(1)])
    await_termination(query := dedup.start_dedup(feed.stream, output, backlog))
    assert [
        state["numRowsTotal"] for state in query.lastProgress["stateOperators"]
    ] == [30]
    assert dedup.read_deduplicated_reports(spark, output).count() == 30


def run_with_injected_failure(monkeypatch, target, method_name, start_query):
    """Patch a method to raise, run the stream and assert that it fails with the injected error."""
    with monkeypatch.context() as patch:
        patch.setattr(target, method_name, Mock(side_effect=RuntimeError("power cut")))
        with pytest.raises(StreamingQueryException, match="power cut"):
            await_termination(start_query())


def test_restart_publishes_data_committed_before_crash(
    spark, tmp_path, feed, store, backlog, awkward_dir, monkeypatch
):
    requests = LandingZone(spark, tmp_path / "requests", REQUEST_SCHEMA)
    streams = (feed.stream, requests.stream)
    site = Site(spark, str(tmp_path / "site"))
    start_query = partial(
        corrections.start_corrected_indicators, *streams, store, backlog, site=site
    )
    feed.deliver(read_table(awkward_dir, "report_feed"))
    await_termination(start_query())
    published_rows = collect_sorted_rows(site.records())

    requests.deliver(read_table(awkward_dir, "override_requests"))
    run_with_injected_failure(monkeypatch, Folder, "swap_in", start_query)
    assert collect_sorted_rows(site.records()) == published_rows
    await_termination(start_query())
    assert store.snapshot().version == 2
    assert_matches_sql(
        site.records().drop("record"), streams_sql.STREAM_SERVED_LISTS, awkward_dir
    )


def test_failed_send_stops_stream_and_is_retried_on_restart(
    spark, feed, store, backlog, monkeypatch
):
    indicator_store = IndicatorStore.scratch(
        spark, indicators=[MONTHS], small_segment_bytes=0
    )
    start_query = partial(
        indicators.start_sending_changes, feed.stream, indicator_store, store, backlog
    )
    feed.deliver([line(1), line(2, report_date=None)])
    run_with_injected_failure(monkeypatch, store, "add_once", start_query)
    feed.deliver([line(3, hours=24 * 31)])
    await_termination(start_query())
    assert collect_sorted_rows(
        store.read(INDICATOR_CHANGES),
        "delivery",
        "report_month",
        "action",
        "total_reports",
    ) == [
        ("2025-03", "2025-01", "inserted", 1),
        ("2025-03", None, "inserted", 1),
        ("2025-04", "2025-01", "updated", 2),
    ]


def test_store_rejects_second_checkpoint_unless_source_differs(
    feed, store, backlog, tmp_path
):
    feed.deliver([line(1)])
    await_termination(intake.start_intake(feed.stream, store, backlog))
    new_settings = replace(backlog, checkpoint=str(tmp_path / "fresh"))
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        await_termination(intake.start_intake(feed.stream, store, new_settings))
    assert store.snapshot().version == 1
    await_termination(
        intake.start_intake(
            feed.stream, store, replace(new_settings, source="second feed")
        )
    )
    assert store.snapshot().version == 2


@pytest.mark.parametrize("name", MONITORS)
def test_monitors_read_each_micro_batch_once(feed, store, backlog, name):
    feed.deliver(
        [
            line(line_id, severity="High", outcome="Hospitalized")
            for line_id in range(10)
        ]
    )
    await_termination(query := MONITORS[name][0](feed.stream, store, backlog))
    assert query.lastProgress["numInputRows"] == 10


def test_each_inbox_file_is_counted_once_or_logged_as_skipped(
    spark, tmp_path, backlog, caplog
):
    inbox = tmp_path / "inbox"
    store_path = str(tmp_path / "store")
    inbox.mkdir()
    # These files intentionally have malformed content or special characters in their names.
    contents = {
        name: f"{CSV_HEADER}\nR,,{name}"
        for name in ("c[1]", "d", "{e}*?", "b_10:30", "_a", ".b", "_x=1")
    }
    contents |= {
        "tab": f"\t\n{CSV_HEADER}\n\t \nR,,tab",
        "wide": f"{CSV_HEADER}\nR,,wide" + ',"x"' * 300_000,
    }
    for name, text in contents.items():
        (inbox / f"{name}.csv").write_text(text)
    await_termination(
        indicators.start_inbox_indicators(
            spark, str(inbox), store_path, backlog, files_per_trigger=9
        )
    )

    counts = collect_as_dict(
        IndicatorStore(spark, store_path).table(REPORTED_DRUGS),
        "drug_name",
        "total_reports",
    )
    assert counts == dict.fromkeys(contents.keys() - {"_a", ".b"}, 1)
    assert [message.split()[0] for message in caplog.messages] == [".b.csv", "_a.csv"]


def test_out_of_order_row_updates_alert(feed, store, backlog):
    for hours, alert_hour in (([10, 20, 30], 30), ([5], 20)):
        feed.deliver(
            [line(hour, hour, drug_name=None, outcome="HOSPITALIZED") for hour in hours]
        )
        await_termination(alerts.start_alerts(feed.stream, store, backlog))
        assert collect_sorted_rows(alerts.signal_alerts(store)) == [
            (None, "rash", 3, alert_hour, "R1", at(alert_hour))
        ]


def test_late_row_merges_two_bursts_and_counts_shared_case_once(feed, store, backlog):
    def run_micro_batch(*cases):
        feed.deliver(
            [
                line(int(hours), hours, report_id=report_id, severity="High")
                for report_id, hours in cases
            ]
        )
        await_termination(bursts.start_bursts(feed.stream, store, backlog))
        return collect_sorted_rows(
            bursts.severe_bursts(store), "burst_end", "severe_reports", "distinct_cases"
        )

    assert (
        run_micro_batch(
            ("A", 0),
            ("B", 1),
            ("A", 337),
            ("C", 338),
            ("D", 506 + MICROSECOND_IN_HOURS),
        )
        == []
    )
    assert run_micro_batch(("B", 169)) == [(at(338), 5, 3)]


def test_late_predecessor_flags_lines_within_escalation_window(feed, store, backlog):
    arrival_hours = {1: 0, 2: 720, 3: 720 + MICROSECOND_IN_HOURS}
    feed.deliver(
        [
            line(line_id, hours, seriousness_score=5)
            for line_id, hours in arrival_hours.items()
        ]
    )
    await_termination(escalations.start_escalations(feed.stream, store, backlog))
    feed.deliver([line(4, 0, seriousness_score=2)])
    await_termination(escalations.start_escalations(feed.stream, store, backlog))
    assert collect_sorted_rows(
        escalations.escalated_lines(store), "line_id", "earlier_score"
    ) == [(2, 2)]


def test_interrupt_stops_stream_cleanly(feed, store, tmp_path):
    query = intake.start_intake(
        feed.stream, store, StreamSettings(str(tmp_path / "checkpoint"))
    )
    threading.Timer(
        1, signal.pthread_kill, (threading.get_ident(), signal.SIGINT)
    ).start()
    with pytest.raises(KeyboardInterrupt):
        await_termination(query)
    assert not query.isActive and query.exception() is None


def test_running_inbox_job_assigns_late_report_to_its_report_month(spark, tmp_path):
    inbox = tmp_path / "inbox"
    store_path = str(tmp_path / "store")
    inbox.mkdir()
    settings = StreamSettings(str(tmp_path / "checkpoint"), interval="100 milliseconds")
    query = indicators.start_inbox_indicators(spark, str(inbox), store_path, settings)
    try:
        for i, lines in enumerate(
            ["R1,2025-03-01\nR2,2019-01-01", "", "R3,2019-01-31"]
        ):
            (inbox / f"{i}.tmp").write_text(f"{CSV_HEADER}\n{lines}")
            (inbox / f"{i}.tmp").rename(inbox / f"{i}.csv")
            query.processAllAvailable()
    finally:
        query.stop()
    store = IndicatorStore(spark, store_path)
    assert collect_sorted_rows(store.table(MONTHS)) == [
        ("2019-01", 2, 0),
        ("2025-03", 1, 0),
    ]
    assert store.snapshot().version == 2
