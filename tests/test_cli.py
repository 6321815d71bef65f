"""End-to-end tests for common CLI workflows."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sidewatch.cli import main
from sidewatch.schema import REPORT_SCHEMA, REQUEST_SCHEMA, WITHDRAWAL_SCHEMA
from tests.builders import (
    CSV_HEADER,
    at,
    line,
    report,
    make_risk_request,
    write_parquet,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_export_stream_correct_and_publish(run, tmp_path):
    archive = tmp_path / "archive.csv"
    inbox = tmp_path / "inbox"
    store = tmp_path / "store"
    inbox.mkdir()
    archive.write_text(
        f"{CSV_HEADER}\nR1,2024-01-05,alpha,,rash,Critical,Hospitalized,,,,,10\n"
    )
    (inbox / "1.csv").write_text(
        f"{CSV_HEADER}\nR2,2024-01-06,alpha,,rash,Mild,Resolved,,,,,2\n"
    )
    requests = (
        make_risk_request(1, 0, "beta", 7),
        make_risk_request(2, 0, "beta", "high"),
    )
    (tmp_path / "requests.json").write_text(
        "\n".join(json.dumps(request, default=str) for request in requests)
    )

    run("export", archive, store, "--severe", "Severe", "Critical")
    run(
        "stream",
        inbox,
        store,
        tmp_path / "checkpoint",
        "--backlog",
        "--site",
        tmp_path / "site",
    )
    assert (
        json.loads((tmp_path / "site" / "latest.json").read_text())["store_version"]
        == 2
    )
    output = run("correct", tmp_path / "requests.json", store, "--format", "json")
    assert (
        "inserted" in output
        and "not_a_number" in output
        and "not_a_number" in run("rejected", store)
    )
    snapshot_dir = Path(run("publish", store, tmp_path / "site").strip())

    def read_endpoint(endpoint):
        (file,) = (snapshot_dir / f"endpoint={endpoint}").glob("part-*")
        return [json.loads(text) for text in file.read_text().splitlines()]

    assert [record["custom_risk_score"] for record in read_endpoint("risk-scores")] == [
        12,
        7,
    ]
    january = {"report_month": "2024-01", "total_reports": 2, "severe_reports": 1}
    assert read_endpoint("temporal-data") == [january]
    assert "drug_risk_scores" in run("report", store, tmp_path / "charts")
    assert "1.csv" in run("audit", inbox)
    run("copy", store, "noop", "collection", "--option", "database=safety")


def test_live_job_publishes_reports_and_corrections(run, tmp_path):
    feed, requests, site = (tmp_path / name for name in ("feed", "requests", "site"))
    write_parquet(feed / "1.parquet", [line(1)])
    write_parquet(
        requests / "1.parquet", [make_risk_request(1, 5, "alpha", 7)], REQUEST_SCHEMA
    )
    run(
        "live",
        feed,
        requests,
        tmp_path / "store",
        tmp_path / "checkpoint",
        site,
        "--backlog",
    )
    files = json.loads((site / "latest.json").read_text())["files"]
    assert (
        json.loads((site / files["risk-scores"]).read_text())["custom_risk_score"] == 7
    )


def test_track_retract_and_send(run, tmp_path):
    archive, feed, store, withdrawals = (
        tmp_path / name for name in ("archive", "feed", "store", "notices")
    )
    write_parquet(archive / "1.parquet", [report(drug_name="withdrawn")], REPORT_SCHEMA)
    write_parquet(feed / "1.parquet", [line(1, report_id="R2")])
    write_parquet(
        withdrawals / "1.parquet",
        [{"report_id": "R1", "withdrawn_at": at(0)}],
        WITHDRAWAL_SCHEMA,
    )
    run("track", archive, feed, store, tmp_path / "checkpoint", "--backlog")
    run("retract", withdrawals, store)
    run("send", store, tmp_path / "changes")
    changes = pq.read_table(tmp_path / "changes" / "indicator_changes").to_pylist()
    actions = {(row["drug_name"], row["action"]) for row in changes if row["drug_name"]}
    assert actions == {("alpha", "inserted"), ("withdrawn", "deleted")}


def test_monitor_and_findings(run, tmp_path):
    feed = tmp_path / "feed"
    store = tmp_path / "store"
    write_parquet(feed / "1.parquet", [line(1), line(2)])
    run("monitor", "intake", feed, store, tmp_path / "checkpoint", "--backlog")
    run("findings", "intake", store, "--output", tmp_path / "hours")
    assert pq.read_table(tmp_path / "hours")["row_count"].to_pylist() == [2]


def test_dedup(run, tmp_path):
    write_parquet(tmp_path / "feed" / "1.parquet", [line(1), line(2)])
    run(
        "dedup",
        tmp_path / "feed",
        tmp_path / "unique",
        tmp_path / "checkpoint",
        "--backlog",
    )
    assert pq.read_table(tmp_path / "unique").num_rows == 1


def test_copy_rejects_missing_store_instead_of_overwriting_database(run, tmp_path):
    with pytest.raises(SystemExit, match="no indicator tables"):
        run("copy", tmp_path / "nowhere", "noop", "collection")


def test_lists_and_runs_queries(run, awkward_dir):
    assert "top_ten_risk_scores" in run("queries")
    assert "alpha" in run("query", "top_ten_risk_scores", awkward_dir)
