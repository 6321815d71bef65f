"""Archive of all reports, partitioned by report month so that each month can be read independently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidewatch.operators.normalize import normalize
from sidewatch.rules import BATCH, LIVE
from sidewatch.schema import REPORT_COLUMNS, REPORT_SCHEMA, to_ddl
from sidewatch.storage.store import Delivery, Store, Table

# Maps each origin to the rules used to parse its dates.
ORIGIN_RULES = {"archive": BATCH, "feed": LIVE}

REPORTS_BY_MONTH = Table(
    "reports_by_month",
    to_ddl(REPORT_SCHEMA).replace("report_date string", "report_date date")
    + ", written_date string, origin string, report_month string",
    partition_by=("report_month",),
)


def append_reports(
    store: Store, reports: DataFrame, origin: str, delivery: Delivery
) -> None:
    """Idempotently append a delivery's rows to their month partitions, without rewriting existing files.

    ``written_date`` preserves the raw date string, so an unparseable date isn't lost.
    """
    rows = reports.select(
        *REPORT_COLUMNS,
        F.col("report_date").alias("written_date"),
        F.lit(origin).alias("origin"),
    )
    # Rebalance to handle skew: a small month gets one file and a large one is split across tasks.
    by_month = normalize(rows, ORIGIN_RULES[origin]).hint("rebalance", "report_month")
    store.add_once(delivery, {REPORTS_BY_MONTH: by_month}, compact=False)


def read_month(store: Store, month: str | None) -> DataFrame:
    """Read the reports for a ``yyyy-MM`` month, or those with an unparseable date if it is ``None``."""
    return store.read(REPORTS_BY_MONTH).filter(F.col("report_month").eqNullSafe(month))


def summarize_months(store: Store) -> DataFrame:
    """Summarize all stored rows by month: row counts per origin, date range and score sum."""
    return (
        store.read(REPORTS_BY_MONTH)
        .groupBy("report_month")
        .agg(
            *(
                F.count_if(F.col("origin") == name).alias(f"{name}_rows")
                for name in ORIGIN_RULES
            ),
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            F.zeroifnull(F.sum("seriousness_score")).alias("score_sum"),
        )
    )
