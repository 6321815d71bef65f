"""Tests for reading CSV archives and the inbox stream. The malformed files are synthetic."""

import csv
import gzip
import os
from collections import Counter

import pytest

from sidewatch.analyses.inbox_audit import audit_files
from sidewatch.schema import FEED_SCHEMA, REPORT_COLUMNS, REPORT_SCHEMA
from sidewatch.sources.archive_csv import read_archive, write_archive
from sidewatch.sources.inbox import list_inbox, read_inbox_stream
from sidewatch.sources.replay import replay, read_parquet_stream
from sidewatch.streaming.runner import await_termination
from tests.brute_force import generate_random_words
from tests.builders import (
    CSV_HEADER,
    create_df,
    collect_as_dict,
    line,
    report,
    collect_sorted_rows,
    write_parquet,
)

EDGE_CASE_TEXTS = [
    "a,b",
    '"',
    '""',
    'say "ah"',
    "\\",
    '\\"',
    "a\\",
    " a ",
    " ",
    "\ta",
    "#a",
    "null",
    "\\N",
]
EDGE_CASE_TEXTS += [
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    "\r",
    "é🌿",
    "\ufeffa",
    "x" * 50_000,
    "report_id",
]
SPECIAL_CHARS = 'a,"\\ #\0\uffff'


def collect_micro_batches(stream, settings):
    batches = []
    await_termination(
        settings.writer(stream)
        .foreachBatch(lambda df, _: batches.append(df.collect()))
        .start()
    )
    return batches


@pytest.mark.parametrize("schema", [None, REPORT_SCHEMA], ids=["inferred", "given"])
def test_archive_round_trip_preserves_values(spark, tmp_path, schema):
    texts = (
        EDGE_CASE_TEXTS
        + generate_random_words(11, 3000, SPECIAL_CHARS + "\r\n", longest=5)[1:]
    )
    rows = [report(report_id=text, source_type=text) for text in texts]
    rows += [dict.fromkeys(REPORT_COLUMNS)] * 2
    write_archive(
        create_df(spark, [*rows, report(drug_name="")]), str(tmp_path / "export")
    )
    loaded_df = read_archive(spark, str(tmp_path / "export"), schema)
    expected_df = create_df(spark, [*rows, report(drug_name=None)])
    assert loaded_df.dtypes == expected_df.dtypes
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(expected_df)
    assert collect_sorted_rows(loaded_df, "source_type") == collect_sorted_rows(
        expected_df, "source_type"
    )
    assert loaded_df.count() == len(rows) + 1


def test_archive_written_by_one_task_is_inferred_and_read_in_parallel(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "10k"})
    reports_df = create_df(
        spark, [report(report_id=f"{i:04}", outcome="a\nb") for i in range(1000)]
    )
    write_archive(reports_df.coalesce(1), str(tmp_path / "export"), rows_per_file=100)
    loaded_df = read_archive(spark, str(tmp_path / "export"))
    assert loaded_df.dtypes == reports_df.dtypes and collect_sorted_rows(
        loaded_df
    ) == collect_sorted_rows(reports_df)
    partition_sizes = Counter(
        partition
        for (partition,) in loaded_df.selectExpr("spark_partition_id()").collect()
    )
    assert max(partition_sizes.values()) == 100


def test_schema_inference_respects_max_partition_bytes(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    for i in range(20):
        (tmp_path / f"{i}.csv").write_text(
            "outcome,seriousness_score\n" + '"a\nb",7\n' * 100
        )
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "inference")
    try:
        loaded_df = read_archive(spark, str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("inference"))
    assert (
        max(
            tracker.getStageInfo(stage_id).numTasks
            for job in jobs
            for stage_id in job.stageIds
        )
        == 20
    )
    assert collect_sorted_rows(loaded_df) == [("a\nb", 7)] * 2000


@pytest.mark.parametrize(
    ("usual", "rare", "data_type"),
    [
        ("1", '""', "int"),
        ("1", "3000000000", "bigint"),
        ("1", "2.5", "double"),
        ("1", '" "', "string"),
        ("1", '"2,3"', "string"),
        ("1", '"2\n3"', "string"),
        ("1", '"""2"""', "string"),
        ("", "", "string"),
        ("", "true", "boolean"),
        ("2024-01-05", "", "date"),
    ],
)
def test_schema_inference_considers_every_value_in_every_file(
    spark, tmp_path, usual, rare, data_type
):
    (tmp_path / "a.csv").write_text("report_id,lab.result\n" + f"R1,{usual}\n" * 50)
    (tmp_path / "b.csv").write_text(f"report_id,lab.result\nR2,{usual}\nR3,{rare}\n")
    assert read_archive(spark, str(tmp_path)).dtypes == [
        ("report_id", "string"),
        ("lab.result", data_type),
    ]


def test_columns_resolve_by_name_and_ids_remain_strings(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(
        "dose,seriousness_score,report_date,report_id\r\n2.5,,2024-01-05,007\r\n"
    )
    loaded_df = read_archive(spark, str(path))
    assert [data_type for _, data_type in loaded_df.dtypes] == [
        "string",
        "string",
        "int",
        "double",
    ]
    assert collect_sorted_rows(loaded_df) == [("007", "2024-01-05", None, 2.5)]


@pytest.mark.parametrize("multi_line", [True, False])
def test_column_order_can_differ_between_files(spark, tmp_path, multi_line):
    # In multiLine mode, Spark's header detection can't open a file with brackets in its name.
    (tmp_path / ("a 1.csv" if multi_line else "a [1].csv")).write_text(
        "drug_name,country\nalpha,Norland\n"
    )
    (tmp_path / "b.csv").write_text("country,drug_name\nNorland,beta\n")
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(b"country,drug_name\nNorland,gamma\n")
    )
    (tmp_path / "empty.csv").write_text("")
    loaded_df = read_archive(spark, str(tmp_path), multi_line=multi_line)
    assert collect_sorted_rows(loaded_df) == [
        (name, "Norland") for name in ("alpha", "beta", "gamma")
    ]


def test_inbox_columns_resolve_by_position(spark, tmp_path, backlog):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "a b+%é.csv").write_bytes(
        b'\n  \nany first line\r\nR1,,"x,""y""\\", b ,,,,,,,,+07,extra\rR2,""\n\nR3,,,,,,,,,,, 6'
    )
    (inbox / "empty.csv").write_text("")
    (inbox / "header.csv").write_text(CSV_HEADER + ",lost line breaks" * 30_000)
    (inbox / "unfinished.tmp").write_text(f"{CSV_HEADER}\nR9")
    batches = collect_micro_batches(read_inbox_stream(spark, str(inbox)), backlog)
    assert len(batches) == 3
    rows = [row for batch in batches for row in batch]
    assert [(*row[1:5], row.seriousness_score) for row in rows] == [
        ("R1", None, 'x,"y"\\', " b ", 7),
        ("R2", None, None, None, None),
        ("R3", None, None, None, None),
    ]
    assert {row.file_name for row in rows} == {"a b+%é.csv"}


def test_inbox_stream_and_audit_parse_csv_writer_output(spark, tmp_path, backlog):
    inbox = tmp_path / "inbox"
    texts = generate_random_words(12, 3000, SPECIAL_CHARS, longest=5)
    inbox.mkdir()
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        with open(inbox / f"{quoting}.csv", "w", newline="", encoding="utf-8") as file:
            lines = [REPORT_COLUMNS, *([text] * 11 + [7] for text in texts)]
            csv.writer(file, quoting=quoting).writerows(lines)
    (rows,) = collect_micro_batches(
        read_inbox_stream(spark, str(inbox), files_per_trigger=2), backlog
    )
    assert Counter(row[1:] for row in rows) == {
        (text or None,) * 11 + (7,): 2 for text in texts
    }
    audit_df = audit_files(list_inbox(spark, str(inbox))).drop("file_name")
    assert collect_sorted_rows(audit_df) == [("ok", len(texts), 0, 0, None)] * 2


def test_old_temp_file_is_ingested_after_rename(spark, tmp_path, backlog):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "new.csv").write_text(f"{CSV_HEADER}\nR1")
    (inbox / "old.tmp").write_text(f'{CSV_HEADER}\nR2,"broken quoting\nR3')
    os.utime(inbox / "old.tmp", (0, 0))
    assert [
        len(rows)
        for rows in collect_micro_batches(read_inbox_stream(spark, str(inbox)), backlog)
    ] == [1]
    (inbox / "old.tmp").rename(inbox / "old.csv")
    assert [
        len(rows)
        for rows in collect_micro_batches(read_inbox_stream(spark, str(inbox)), backlog)
    ] == [2]


def test_invalid_header_fails_stream_when_header_check_is_enabled(
    spark, tmp_path, backlog
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "quoted.csv").write_text(
        ",".join(f'"{name}"' for name in REPORT_COLUMNS) + "\nR1"
    )
    (rows,) = collect_micro_batches(
        read_inbox_stream(spark, str(inbox), check_headers=True), backlog
    )
    assert [row.report_id for row in rows] == ["R1"]
    (inbox / "swapped.csv").write_text(",".join(reversed(REPORT_COLUMNS)) + "\nR1")
    with pytest.raises(Exception, match="Wrong header in swapped.csv"):
        collect_micro_batches(
            read_inbox_stream(spark, str(inbox), check_headers=True), backlog
        )


def test_audit_reports_status_of_files_on_disk(spark, tmp_path):
    for name, text in {
        "a.csv": f"{CSV_HEADER}\nR1",
        "b.csv": "R1\nR2",
        "c.tmp": "R",
    }.items():
        (tmp_path / name).write_text(text)
    audit = collect_as_dict(
        audit_files(list_inbox(spark, str(tmp_path))),
        "file_name",
        "status",
        "wrong_width",
    )
    assert audit == {
        "a.csv": ("ok", 1),
        "b.csv": ("bad_header", 1),
        "c.tmp": ("ignored", None),
    }


@pytest.mark.parametrize("files", [1, 6])
def test_replay_emits_every_row_in_three_micro_batches(spark, tmp_path, backlog, files):
    for i in range(files):
        lines = [line(line_id) for line_id in range(i, 60, files)]
        write_parquet(tmp_path / "report_feed.parquet" / f"{i}.parquet", lines)
    batches = collect_micro_batches(
        replay(spark, str(tmp_path), "report_feed"), backlog
    )
    assert len(batches) == 3
    assert sorted(row.line_id for batch in batches for row in batch) == list(range(60))


def test_parquet_files_with_special_characters_in_names_are_read_once(
    spark, tmp_path, backlog
):
    for line_id, name in enumerate(["c[1]", "d", "b_10:30"]):
        write_parquet(tmp_path / "feed" / f"{name}.parquet", [line(line_id)])
    (rows,) = collect_micro_batches(
        read_parquet_stream(spark, str(tmp_path / "feed"), FEED_SCHEMA, 3), backlog
    )
    assert sorted(row.line_id for row in rows) == [0, 1, 2]
