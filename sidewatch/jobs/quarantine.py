"""Split the feed into valid reports and quarantined rows annotated with their failed checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sidewatch.functions.dates import reporting_delay, strict_date
from sidewatch.functions.grading import KNOWN_SEVERITIES, has_valid_score
from sidewatch.functions.text import is_blank
from sidewatch.schema import FEED_SCHEMA, to_ddl
from sidewatch.storage.scratch import cached
from sidewatch.storage.store import Delivery, Store, Table

VALID_REPORTS = Table("usable_reports", to_ddl(FEED_SCHEMA))
QUARANTINED_REPORTS = Table(
    "quarantined_reports", f"{to_ddl(FEED_SCHEMA)}, reasons string"
)


def failed_checks() -> Column:
    """Return the comma-separated names of the checks a feed row fails, or an empty string if it is valid."""
    severity = F.col("severity")
    checks = {
        "missing_id": is_blank("report_id"),
        "bad_date": strict_date("report_date").isNull(),
        "future_date": reporting_delay() < 0,
        "missing_drug": is_blank("drug_name"),
        "missing_event": is_blank("adverse_event"),
        "unknown_severity": severity.isNull() | ~severity.isin(*KNOWN_SEVERITIES),
        "bad_score": ~has_valid_score(),
    }
    return F.concat_ws(",", *(F.when(failed, name) for name, failed in checks.items()))


def validate_delivery(store: Store, feed: DataFrame, delivery: Delivery) -> None:
    """Append each full row to either the valid or the quarantine table. A duplicate delivery is a no-op."""
    is_valid = F.col("reasons") == ""
    with cached(feed.withColumn("reasons", failed_checks())) as checked:
        rows_by_table = {
            VALID_REPORTS: checked.filter(is_valid),
            QUARANTINED_REPORTS: checked.filter(~is_valid),
        }
        store.add_once(delivery, rows_by_table)
