"""Retract withdrawn cases from the stored indicators without rereading the archive.

Alongside the indicators, the store keeps a narrow ledger of what each report with an id contributed.
A delivery of withdrawals is joined to the ledger, and the matching totals are negated and merged in.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sidewatch.functions.grading import SEVERE_LABELS
from sidewatch.jobs.indicator_store import (
    INDICATOR_TABLES,
    IndicatorStore,
    build_indicator_rows,
)
from sidewatch.operators.combine import null_safe_join
from sidewatch.operators.indicators import ROW_COUNT, TOTAL_COLUMNS
from sidewatch.operators.normalize import drop_incomplete_rows
from sidewatch.rules import LIVE, Rules
from sidewatch.schema import PAIR
from sidewatch.storage.history import pruned_scan
from sidewatch.storage.scratch import cached, broadcast_if_small
from sidewatch.storage.store import Delivery, Snapshot, Table, retry_on_conflict


def _get_latest_withdrawals(notices: DataFrame) -> DataFrame:
    """Return the latest withdrawal per case, which covers every row that its earlier ones do."""
    return notices.groupBy("report_id").agg(F.max("withdrawn_at").alias("withdrawn_at"))


# arrived_at is null for archived reports.
CASE_LEDGER = Table(
    "case_ledger",
    "report_id string, arrived_at timestamp, drug_name string, adverse_event string,"
    " report_date date, severity string, hospital boolean, seriousness_score int",
    sort_by="report_id",
)
WITHDRAWN_CASES = Table(
    "withdrawn_cases",
    "report_id string, withdrawn_at timestamp",
    _get_latest_withdrawals,
)

# Ledger rows were already graded by their original rules, so one rule set can read them all back.
_PASSTHROUGH_RULES = Rules(F.col, lambda: F.col("hospital"), running_means=True)


class RetractableStore(IndicatorStore):
    """An indicator store that supports retracting cases. Deliveries must include ``arrived_at``.

    Export with running-mean rules, such as ``rules.HANDOVER``, and make all writes through this class.
    """

    merged_columns = (*IndicatorStore.merged_columns, "arrived_at")

    def merge(
        self, reports: DataFrame, delivery: Delivery, rules: Rules = LIVE
    ) -> None:
        """Upsert a delivery, caching it so it is read once for both the indicators and the ledger."""
        with cached(reports.select(*self.merged_columns)) as rows:
            super().merge(rows, delivery, rules)

    @retry_on_conflict
    def retract(self, withdrawals: DataFrame, delivery: Delivery) -> None:
        """Retract each given case's archived rows, and its feed rows that arrived by ``withdrawn_at``.

        A row is retracted exactly once, even with duplicate or out-of-order withdrawals.
        A late feed row that is covered by an existing withdrawal is never counted. Null and
        unknown ids retract nothing, and an empty or duplicate delivery is a no-op.
        """
        base = self.snapshot()
        if base.contains(delivery):
            return
        previous = base.read(WITHDRAWN_CASES).withColumnRenamed(
            "withdrawn_at", "earlier"
        )
        notices = _get_latest_withdrawals(
            drop_incomplete_rows(withdrawals, "report_id")
        ).join(previous, "report_id", "left")
        notices = broadcast_if_small(
            notices.filter("earlier IS NULL OR withdrawn_at > earlier")
        )
        if notices.isEmpty():
            return
        matched = pruned_scan(base, CASE_LEDGER, notices).join(notices, "report_id")
        retracted = matched.filter(
            _is_withdrawn("withdrawn_at") & ~_is_withdrawn("earlier")
        )
        totals = build_indicator_rows(
            base, retracted, _PASSTHROUGH_RULES, self.indicators
        )
        negated = totals.withColumns(
            {name: -F.col(name) for name in (*TOTAL_COLUMNS, ROW_COUNT)}
        )
        self._add_totals(
            base, {INDICATOR_TABLES: negated, WITHDRAWN_CASES: notices}, delivery
        )

    def _exported(
        self, base: Snapshot, reports: DataFrame, rules: Rules
    ) -> dict[Table, DataFrame]:
        extra_tables = {
            CASE_LEDGER: _build_ledger_rows(reports, rules),
            WITHDRAWN_CASES: self.scan(WITHDRAWN_CASES, []),
        }
        return super()._exported(base, reports, rules) | extra_tables

    def _delivered(
        self, base: Snapshot, reports: DataFrame, rules: Rules
    ) -> dict[Table, DataFrame]:
        joined = null_safe_join(
            reports, base.read(WITHDRAWN_CASES), ["report_id"], "left"
        )
        active_reports = joined.filter(~_is_withdrawn("withdrawn_at"))
        extra_tables = {
            CASE_LEDGER: _build_ledger_rows(active_reports, rules, "arrived_at")
        }
        return super()._delivered(base, active_reports, rules) | extra_tables


def _build_ledger_rows(
    reports: DataFrame, rules: Rules, *extra_columns: str
) -> DataFrame:
    return drop_incomplete_rows(reports, "report_id").select(
        "report_id",
        *extra_columns,
        *PAIR,
        F.trunc(rules.read_date("report_date"), "month").alias("report_date"),
        F.when(rules.is_severe(), SEVERE_LABELS[0]).alias("severity"),
        rules.in_hospital().alias("hospital"),
        "seriousness_score",
    )


def _is_withdrawn(cutoff_column: str) -> Column:
    return F.expr(
        f"{cutoff_column} IS NOT NULL AND (arrived_at IS NULL OR arrived_at <= {cutoff_column})"
    )
