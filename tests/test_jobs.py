"""Test that batch jobs writing to a store modify only the intended data and are idempotent."""

import json
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sidewatch.jobs import case_table, month_archive, quarantine
from sidewatch.jobs.batch import REPORT_CHARTS, export_archive, build_safety_report
from sidewatch.jobs.change_feed import INDICATOR_CHANGES, send_changes
from sidewatch.jobs.indicator_store import IndicatorStore
from sidewatch.jobs.publishing import LATEST_POINTER_FILE, Site
from sidewatch.jobs.request_screening import REJECTED_REQUESTS
from sidewatch.jobs.retraction import RetractableStore
from sidewatch.operators.indicators import (
    DRUG_RISK,
    MONTHS,
    compute_indicators,
    get_visible_columns,
)
from sidewatch.rules import BATCH, HANDOVER, LIVE
from sidewatch.schema import FEED_SCHEMA, REQUEST_SCHEMA, WITHDRAWAL_SCHEMA
from sidewatch.sources.archive_csv import write_archive
from sidewatch.storage.store import SMALL_SEGMENT_BYTES, Delivery, Store
from tests.builders import (
    FIRST_BATCH,
    SECOND_BATCH,
    at,
    create_df,
    collect_as_dict,
    line,
    make_month_request,
    report,
    make_risk_request,
    collect_sorted_rows,
)

EDGE_CASE_REPORTS = FIRST_BATCH + SECOND_BATCH
CORRECTIONS = [
    make_risk_request(1, 5, " alpha ", "99"),
    make_risk_request(2, 4, "alpha", "50"),
    make_risk_request(3, 5, "delta", 0),
    make_month_request(4, 5, "2025-01", "100", "10"),
    make_risk_request(5, 5, "beta", "nan"),
]


@pytest.fixture(
    params=[SMALL_SEGMENT_BYTES, 0], ids=["merged on write", "merged on read"]
)
def indicators(spark, tmp_path, request):
    return IndicatorStore(
        spark, str(tmp_path / "store"), small_segment_bytes=request.param
    )


def risk_scores(store):
    return collect_as_dict(
        store.table(DRUG_RISK), "drug_name", "total_reports", "custom_risk_score"
    )


def collect_monthly_counts(store):
    return collect_as_dict(
        store.table(MONTHS), "report_month", "total_reports", "severe_reports"
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_REPORTS), max_size=6), min_size=2, max_size=4
    )
)
def test_incremental_merges_match_full_recompute(spark, deliveries):
    store = IndicatorStore.scratch(spark, small_segment_bytes=0)
    for batch_id, rows in enumerate(deliveries):
        store.merge(create_df(spark, rows), Delivery("feed", batch_id))
    expected_df = compute_indicators(create_df(spark, sum(deliveries, [])), LIVE)
    assert collect_sorted_rows(store.tables(LIVE)) == collect_sorted_rows(expected_df)


def test_empty_or_duplicate_delivery_creates_no_commit(spark, indicators):
    indicators.export(create_df(spark, FIRST_BATCH))
    indicators.merge(create_df(spark, SECOND_BATCH), Delivery("second"))
    indicators.merge(create_df(spark, SECOND_BATCH), Delivery("second"))
    indicators.merge(create_df(spark, []), Delivery("empty"))
    assert indicators.snapshot().version == 2


def test_new_reports_clear_risk_correction_and_increment_monthly_correction(
    spark, indicators
):
    requests_df = create_df(spark, CORRECTIONS, REQUEST_SCHEMA)
    indicators.merge(create_df(spark, FIRST_BATCH), Delivery("feed", 0))
    indicators.correct(requests_df)
    assert risk_scores(indicators) == {
        "alpha": (3, 99.0),
        "beta": (0, 0.0),
        "delta": (None, 0.0),
    }
    assert collect_monthly_counts(indicators)["2025-01"] == (100, 10)

    indicators.merge(create_df(spark, SECOND_BATCH), Delivery("feed", 1))
    indicators.correct(requests_df)
    scores = risk_scores(indicators)
    assert (scores["alpha"], scores["delta"]) == ((4, 26.0), (None, 0.0))
    assert collect_monthly_counts(indicators)["2025-01"] == (101, 11)
    assert collect_sorted_rows(
        indicators.read(REJECTED_REQUESTS), "request_id", "reason"
    ) == [(5, "not_a_number")]


def test_merge_retries_after_concurrent_correction(spark, tmp_path, monkeypatch):
    merge_store = IndicatorStore(spark, str(tmp_path))
    correction_store = IndicatorStore(spark, str(tmp_path))

    def commit_with_conflict(*args, **kwargs):
        monkeypatch.undo()
        correction_store.correct(create_df(spark, CORRECTIONS, REQUEST_SCHEMA))
        merge_store.commit(*args, **kwargs)

    monkeypatch.setattr(merge_store, "commit", commit_with_conflict)
    merge_store.merge(create_df(spark, SECOND_BATCH), Delivery("feed"))
    assert collect_monthly_counts(correction_store)["2025-01"] == (101, 11)


def test_corrections_write_only_risk_and_monthly_partitions(spark, indicators):
    indicators.export(create_df(spark, EDGE_CASE_REPORTS))
    files_before = set(indicators.stacked().inputFiles())
    indicators.correct(create_df(spark, CORRECTIONS, REQUEST_SCHEMA))
    changed_partitions = {
        Path(file).parent.name
        for file in files_before ^ set(indicators.stacked().inputFiles())
    }
    assert changed_partitions == {
        "indicator=drug_risk_scores",
        "indicator=temporal_analysis",
    }


def test_first_delivery_recomputes_all_means_and_preserves_corrections(
    spark, indicators
):
    indicators.export(create_df(spark, EDGE_CASE_REPORTS))
    indicators.correct(create_df(spark, CORRECTIONS, REQUEST_SCHEMA))
    assert risk_scores(indicators)["beta"] == (1, 5.5)
    indicators.merge(create_df(spark, [report(drug_name="other")]), Delivery("feed"))
    scores = risk_scores(indicators)
    assert (scores["alpha"], scores["beta"], scores["gamma"]) == (
        (4, 99.0),
        (1, 11.0),
        (1, 0.0),
    )


def test_merge_flags_overflow_after_max_long_correction(spark, indicators):
    indicators.correct(
        create_df(
            spark, [make_month_request(1, 0, "2025-01", 2**63 - 1, 0)], REQUEST_SCHEMA
        )
    )
    indicators.merge(create_df(spark, [report(severity="High")]), Delivery("feed"))
    assert collect_monthly_counts(indicators) == {"2025-01": (2**63 - 1, 1)}
    overflow_df = indicators.stacked().filter("overflow IS NOT NULL")
    assert collect_sorted_rows(
        overflow_df, "report_month", "overflow.total_reports"
    ) == [("2025-01", 2**63)]


def test_corrections_are_idempotent(spark, indicators):
    indicators.export(create_df(spark, FIRST_BATCH))
    requests_df = create_df(spark, CORRECTIONS, REQUEST_SCHEMA)
    expected = {
        1: (201, None, "updated", 50.0, None),
        2: (201, None, "updated", 27.0, None),
        3: (201, None, "inserted", None, None),
        4: (201, None, "updated", None, 2),
        5: (400, "not_a_number", None, None, None),
    }
    response_columns = (
        "status",
        "reason",
        "action",
        "previous_risk_score",
        "previous_total_reports",
    )
    for _ in range(2):
        assert (
            collect_as_dict(
                indicators.correct(requests_df), "request_id", *response_columns
            )
            == expected
        )
        assert indicators.snapshot().version == 2

    late_rows = [
        make_risk_request(6, 1, "alpha", 1),
        make_risk_request(8, 1, "delta", 3),
    ]
    response_df = indicators.correct(
        create_df(
            spark, [*late_rows, make_risk_request(7, 9, "alpha", 2)], REQUEST_SCHEMA
        )
    )
    assert collect_as_dict(response_df, "request_id", "previous_risk_score") == {
        6: 99.0,
        7: 99.0,
        8: 0.0,
    }
    assert (risk_scores(indicators)["alpha"], risk_scores(indicators)["delta"]) == (
        (3, 2.0),
        (None, 0.0),
    )


def test_successive_corrections_are_compacted_into_one_segment(spark, tmp_path):
    store = IndicatorStore(spark, str(tmp_path))
    store.export(create_df(spark, FIRST_BATCH))
    for i in range(3):
        store.correct(
            create_df(
                spark, [make_month_request(i, i, "2025-01", 7 * i, 1)], REQUEST_SCHEMA
            )
        )
    assert collect_monthly_counts(store)["2025-01"] == (14, 1)
    assert sorted(map(len, store.snapshot().segments.values())) == [1, 1, 2]


def test_withdrawals_retract_matching_rows_once_regardless_of_delivery_order(
    spark, tmp_path
):
    store = RetractableStore(spark, str(tmp_path), small_segment_bytes=0)

    def retract(delivery_name, *withdrawals):
        rows = [
            (i, report_id, at(hours))
            for i, (report_id, hours) in enumerate(withdrawals)
        ]
        store.retract(
            create_df(spark, rows, WITHDRAWAL_SCHEMA), Delivery(delivery_name)
        )
        return risk_scores(store)

    archive_rows = [
        report(report_id="A", drug_name=name) for name in ("gone", "anonymous")
    ]
    store.export(
        create_df(
            spark, [*archive_rows, report(report_id=None, drug_name="anonymous")]
        ),
        HANDOVER,
    )
    feed_rows = [line(hours, hours, report_id="A") for hours in (5, 6, 9)]
    store.merge(create_df(spark, feed_rows, FEED_SCHEMA), Delivery("feed"))
    remaining_scores = retract("first", ("A", 5), ("A", 1), ("a", 9), (None, 9))
    assert remaining_scores == {"alpha": (2, 4.0), "anonymous": (0, 0.0)}

    version = store.snapshot().version
    assert (
        retract("first", ("A", 9)) == retract("empty") == retract("earlier", ("A", 2))
    )
    assert store.snapshot().version == version
    store.merge(
        create_df(spark, [line(3, 3, report_id="A")], FEED_SCHEMA),
        Delivery("out of turn"),
    )
    assert retract("later", ("A", 6))["alpha"] == (1, 2.0)


def test_change_feed_emits_inserts_updates_and_deletes(spark, tmp_path, store):
    source = RetractableStore(
        spark, str(tmp_path / "source"), [DRUG_RISK], small_segment_bytes=0
    )
    source.export(
        create_df(spark, [report(report_id=name, drug_name=name) for name in "abc"]),
        HANDOVER,
    )
    send_changes(source, store, "load")
    source.retract(
        create_df(spark, [(1, "a", at(0))], WITHDRAWAL_SCHEMA), Delivery("withdrawals")
    )
    source.correct(create_df(spark, [make_risk_request(1, 0, "b", 7)], REQUEST_SCHEMA))
    for _ in range(2):
        send_changes(source, store, "next")
    changes = collect_sorted_rows(
        store.read(INDICATOR_CHANGES),
        "delivery",
        "drug_name",
        "action",
        "custom_risk_score",
    )
    initial_inserts = [("load", name, "inserted", 2.0) for name in "abc"]
    assert changes == [
        *initial_inserts,
        ("next", "a", "deleted", 0.0),
        ("next", "b", "updated", 7.0),
    ]


def test_failed_publish_keeps_latest_pointer_on_last_complete_edition(spark, tmp_path):
    store = IndicatorStore(spark, str(tmp_path / "store"))
    site_dir = tmp_path / "site"
    store.export(create_df(spark, [report()]))
    site = Site(spark, str(site_dir), kept_editions=1)
    site.publish(store.snapshot())
    edition_dir = Path(site.publish(store.snapshot()))
    assert {path.name for path in site_dir.iterdir()} == {
        LATEST_POINTER_FILE,
        edition_dir.name,
    }
    failing_df = store.stacked().filter(
        "if(row_count > 0, raise_error('disk full'), true)"
    )
    with pytest.raises(Exception, match="disk full"):
        site.publish(store.snapshot(), lambda _: failing_df)
    pointer = json.loads((site_dir / LATEST_POINTER_FILE).read_text())
    assert pointer["edition"] == edition_dir.name
    assert (
        json.loads((site_dir / pointer["files"]["top-reported-drugs"]).read_text())[
            "total_reports"
        ]
        == 1
    )


def test_export_overwrites_deliveries_and_corrections(spark, tmp_path):
    store = IndicatorStore(spark, str(tmp_path / "store"))
    store.merge(create_df(spark, SECOND_BATCH), Delivery("feed"))
    store.correct(create_df(spark, CORRECTIONS, REQUEST_SCHEMA))
    archive_df = create_df(spark, FIRST_BATCH)
    write_archive(archive_df, str(tmp_path / "csv"))
    for _ in range(2):
        export_archive(spark, str(tmp_path / "csv"), str(tmp_path / "store"))
        assert collect_sorted_rows(store.tables()) == collect_sorted_rows(
            compute_indicators(archive_df), *get_visible_columns(BATCH)
        )


def test_large_archive_is_split_by_max_records_per_file_and_fully_exported(
    spark, tmp_path
):
    archive_df = spark.range(300_000, numPartitions=1).selectExpr(
        *(f"{value!r} AS {name}" for name, value in report().items())
    )
    write_archive(archive_df, str(tmp_path / "csv"))
    row_counts = [
        file.read_bytes().count(b"\n") - 1 for file in (tmp_path / "csv").glob("*.csv")
    ]
    assert sorted(row_counts) == [100_000, 200_000]
    store = export_archive(spark, str(tmp_path / "csv"), str(tmp_path / "store"))
    assert collect_as_dict(store.table(DRUG_RISK), "drug_name", "total_reports") == {
        "alpha": 300_000
    }


def test_published_json_preserves_endpoint_sort_order(spark, tmp_path):
    store = IndicatorStore(spark, str(tmp_path / "store"))
    rows = [
        report(drug_name=f"d{n}", report_date=f"{2000 + n}", seriousness_score=n)
        for n in range(14)
    ]
    store.export(create_df(spark, rows))
    edition_dir = Site(spark, str(tmp_path / "site")).publish(store.snapshot())

    def read_published_values(endpoint, field):
        (file,) = Path(edition_dir, f"endpoint={endpoint}").glob("part-*")
        return [
            json.loads(json_line)[field] for json_line in file.read_text().splitlines()
        ]

    assert read_published_values("risk-scores", "drug_name") == [
        f"d{n}" for n in range(13, 3, -1)
    ]
    assert read_published_values("temporal-data", "report_month") == [
        f"{2000 + n}-01" for n in range(14)
    ]
    assert Path(edition_dir, "_SUCCESS").exists()


def test_safety_report_lists_twelve_months_and_charts_all_months(spark, store):
    hospitalized_fields = {"outcome": "Hospitalized", "severity": "High"}
    rows = [
        report(drug_name=f"d{n}", report_date=f"{2000 + n}", **hospitalized_fields)
        for n in range(20)
    ]
    sections_df = build_safety_report(compute_indicators(create_df(spark, rows)), store)
    expected_counts = dict.fromkeys(
        ["top_reported_drugs", "severe_reported_drugs", "drug_risk_scores"], 10
    )
    expected_counts |= {"frequent_adverse_events": 1, "hospitalization_signals": 15}
    section_counts = collect_as_dict(
        sections_df.groupBy("section").count(), "section", "count"
    )
    assert section_counts == expected_counts | {
        "severe_adverse_events": 1,
        "temporal_analysis": 12,
    }
    panel_counts = collect_as_dict(
        store.read(REPORT_CHARTS).groupBy("panel").count(), "panel", "count"
    )
    assert panel_counts == expected_counts | {"temporal_analysis": 40}


def test_upsert_ignores_late_arriving_older_version(spark, store):
    case_table.load_archive(
        store, create_df(spark, [report(report_id=report_id) for report_id in "AABB"])
    )
    newer_rows = [
        line(1, hours=9, report_id="A", severity=None),
        line(2, report_id=None),
    ]
    older_rows = [line(3, hours=8, report_id="A")]
    for name, rows in (
        ("newer", newer_rows),
        ("older", older_rows),
        ("newer", newer_rows),
    ):
        case_table.upsert_delivery(
            store, create_df(spark, rows, FEED_SCHEMA), Delivery(name)
        )
    current_rows = collect_sorted_rows(
        store.read(case_table.CURRENT_REPORTS), "report_id", "line_id", "severity"
    )
    assert current_rows == [
        ("A", 1, None),
        ("B", None, "Mild"),
        ("B", None, "Mild"),
        (None, 2, "Mild"),
    ]


@pytest.mark.parametrize("small_segment_bytes", [0, SMALL_SEGMENT_BYTES])
@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_upsert_handles_nulls_duplicates_and_empty_deliveries(
    spark, tmp_path, small_segment_bytes, order
):
    store = Store(spark, str(tmp_path), small_segment_bytes)
    archive_rows = [
        report(report_id=key) for key in ("A", "A", "B", "B", "", None, None)
    ]
    case_table.load_archive(store, create_df(spark, archive_rows))
    duplicate_rows = [line(1, hours=9, report_id="A"), line(2, report_id=None)] * 2
    null_line_id_rows = [line(None, hours=10, report_id=key) for key in "ABC"]
    null_arrival_rows = [
        line(line_id, report_id=key) | {"arrived_at": None}
        for line_id, key in ((3, "A"), (4, "C"))
    ]
    deliveries = (
        duplicate_rows + null_line_id_rows,
        [],
        [*null_arrival_rows, line(5, report_id=""), line(6, report_id="")],
    )
    for index in order:
        delivery_df = create_df(spark, deliveries[index], FEED_SCHEMA)
        case_table.upsert_delivery(store, delivery_df, Delivery(f"part {index}"))
    expected = [
        ("", 6),
        ("A", 1),
        *[("B", None)] * 3,
        ("C", 4),
        *[(None, 2)] * 2,
        *[(None, None)] * 2,
    ]
    assert (
        collect_sorted_rows(
            store.read(case_table.CURRENT_REPORTS), "report_id", "line_id"
        )
        == expected
    )


def test_upsert_into_empty_store_deduplicates_delivery(spark, store):
    feed_df = create_df(spark, [line(1), line(2), line(None)], FEED_SCHEMA)
    case_table.upsert_delivery(store, feed_df, Delivery("first"))
    assert collect_sorted_rows(store.read(case_table.CURRENT_REPORTS), "line_id") == [
        (2,)
    ]


def test_late_rows_are_appended_without_rewriting_other_partitions(spark, store):
    archive_df = create_df(
        spark, [report(report_date=day) for day in ("2024-1-5", "2024-02-05", "junk")]
    )
    month_archive.append_reports(store, archive_df, "archive", Delivery("archive"))
    files_before = set(store.read(month_archive.REPORTS_BY_MONTH).inputFiles())
    late_df = create_df(spark, [line(1, report_date="2024-01-20")], FEED_SCHEMA)
    for _ in range(2):
        month_archive.append_reports(store, late_df, "feed", Delivery("late"))

    changed_files = files_before ^ set(
        store.read(month_archive.REPORTS_BY_MONTH).inputFiles()
    )
    assert [Path(file).parent.name for file in changed_files] == [
        "report_month=2024-01"
    ]
    assert collect_sorted_rows(
        month_archive.read_month(store, "2024-01"), "origin"
    ) == [("archive",), ("feed",)]
    assert collect_sorted_rows(
        month_archive.read_month(store, None), "written_date"
    ) == [("junk",)]


def test_every_row_is_either_valid_or_quarantined(spark, store):
    valid_row = line(1, report_date="2025-03-01")
    invalid_row = line(
        2,
        report_id=" ",
        report_date="2025-03-02",
        severity="mild",
        seriousness_score=11,
    )
    quarantine.validate_delivery(
        store, create_df(spark, [valid_row, invalid_row], FEED_SCHEMA), Delivery("feed")
    )
    assert collect_sorted_rows(store.read(quarantine.VALID_REPORTS)) == [
        tuple(valid_row.values())
    ]
    reasons = "missing_id,future_date,unknown_severity,bad_score"
    assert collect_sorted_rows(store.read(quarantine.QUARANTINED_REPORTS)) == [
        (*invalid_row.values(), reasons)
    ]
