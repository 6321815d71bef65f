"""Validate correction requests and route them to the accepted or rejected table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidewatch.operators.combine import union_all
from sidewatch.operators.overrides import check_requests, rejected_requests
from sidewatch.schema import REQUEST_SCHEMA, to_ddl
from sidewatch.storage.scratch import cached
from sidewatch.storage.store import Delivery, Store, Table

ACCEPTED_REQUESTS = Table(
    "accepted_requests",
    "request_id bigint, received_at timestamp, override_type string,"
    " drug_name string, custom_risk_score double,"
    " report_month string, total_reports bigint, severe_reports bigint",
)
REJECTED_REQUESTS = Table(
    "rejected_requests",
    f"{to_ddl(REQUEST_SCHEMA)}, reason string",
    merge=lambda rows: rows.distinct(),
)


def validate_requests(store: Store, requests: DataFrame, delivery: Delivery) -> None:
    """Append each request to the accepted or rejected table. Malformed payloads never fail the job."""
    with cached(check_requests(requests)) as checked:
        accepted = checked.filter(F.col("reason").isNull())
        store.add_once(
            delivery,
            {
                ACCEPTED_REQUESTS: accepted,
                REJECTED_REQUESTS: rejected_requests(checked),
            },
        )


def read_validation_results(store: Store) -> DataFrame:
    """Return one row per processed request: its ``reason`` if rejected, otherwise its typed values."""
    snapshot = store.snapshot()
    combined = union_all(
        snapshot.read(table) for table in (REJECTED_REQUESTS, ACCEPTED_REQUESTS)
    )
    return combined.drop("received_at", "payload")
