"""Builders for small test inputs. All drugs, events and cases in the tests are synthetic."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sidewatch.schema import FEED_SCHEMA, REPORT_COLUMNS, REPORT_SCHEMA
from sidewatch.sources.tables import SCHEMAS, table_path

START_TIME = datetime(2025, 3, 1, tzinfo=timezone.utc)
CSV_HEADER = ",".join(REPORT_COLUMNS)


def at(hours):
    return START_TIME + timedelta(hours=hours)


def report(**overrides):
    """Build a valid report of mild severity, with optional field overrides."""
    defaults = (
        "R1",
        "2025-01-10",
        "alpha",
        "blocker",
        "rash",
        "Mild",
        "Resolved",
        "Minor",
    )
    return (
        dict(zip(REPORT_COLUMNS, (*defaults, "Norland", "Acme", "Doctor", 2)))
        | overrides
    )


def line(line_id, hours=0, **overrides):
    """Build a feed row that arrives the given number of hours after ``START_TIME``."""
    return {
        "line_id": line_id,
        "file_name": f"{hours}.csv",
        "arrived_at": at(hours),
    } | report(**overrides)


def request(request_id, hours=0, **payload):
    return {
        "request_id": request_id,
        "received_at": at(hours),
        "payload": json.dumps(payload),
    }


def make_risk_request(request_id, hours, drug_name, score):
    return request(
        request_id, hours, type="risk", drug_name=drug_name, custom_risk_score=score
    )


def make_month_request(request_id, hours, month, total_reports, severe_reports):
    counts = {"total_reports": total_reports, "severe_reports": severe_reports}
    return request(request_id, hours, type="temporal", report_month=month, **counts)


def create_df(spark, rows, schema=REPORT_SCHEMA):
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_parquet(path, rows, schema=FEED_SCHEMA):
    Path(path).parent.mkdir(exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_tables(data_dir, tables):
    for name, rows in tables.items():
        write_parquet(table_path(data_dir, name), rows, SCHEMAS[name])
    return str(data_dir)


def read_table(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def collect_sorted_rows(df, *columns):
    """Collect the DataFrame's rows as tuples in a deterministic order."""
    table = df.select(*(columns or df.columns)).toArrow()
    return sorted((tuple(row.values()) for row in table.to_pylist()), key=repr)


def collect_as_dict(df, key, *columns):
    """Collect the DataFrame as a dict from a unique key column to the values of ``columns``."""
    rows = collect_sorted_rows(df, key, *columns)
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def _make_edge_case_report(*values):
    columns = (
        "report_id",
        "report_date",
        "drug_name",
        "adverse_event",
        "severity",
        "outcome",
    )
    return report(**dict(zip((*columns, "seriousness_score"), values)))


# Two batches chosen so that every counting rule affects the result.
FIRST_BATCH = [
    _make_edge_case_report(
        "E1", "2025-01-10", "alpha", "rash", "Severe", "Hospitalized", 8
    ),
    _make_edge_case_report(
        "E2", "2025-01-31", "alpha", "rash", "Critical", "HOSPITALIZED", 10
    ),
    _make_edge_case_report(
        "E3", "2025-02-01", "alpha", "cough", "Mild", "Recovered", None
    ),
    _make_edge_case_report(
        None, "2025-02-02", "beta", "rash", "High", "Hospitalized", 9
    ),
]
SECOND_BATCH = [
    _make_edge_case_report(
        "E1", "2025-01-10", "alpha", "rash", "Severe", "Hospitalized", 8
    ),
    _make_edge_case_report(
        "E5", "2025-2-3", "beta", "cough", "severe", "Not hospitalized", 2
    ),
    _make_edge_case_report("E6", "junk", "gamma", "itch", "Grave", None, None),
    _make_edge_case_report("E7", "2025-02-20", None, "cough", "Moderate", "Death", 4),
]
