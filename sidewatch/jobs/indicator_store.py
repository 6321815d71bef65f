"""Storage for the seven indicator tables, with three write operations.

An *export* overwrites them with the indicators computed from an archive. A *merge* upserts a delivery
of new reports without rereading earlier ones. A *correction* manually overrides individual values.

The tables are the ``indicator=<name>`` partitions of one dataset, so a single Spark write updates
all seven, and reading one by name scans only its partition.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidewatch.jobs.request_screening import REJECTED_REQUESTS
from sidewatch.operators import overrides
from sidewatch.operators.combine import null_safe_join, union_all
from sidewatch.operators.indicators import (
    DERIVED_COLUMNS,
    INDICATORS,
    MONTHS,
    RISK_SCORE,
    ROW_COUNT,
    STACKED_KEY,
    STACKED_TYPES,
    TOTAL_COLUMNS,
    Indicator,
    compute_indicators,
    indicator_value,
    get_visible_columns,
    with_means,
)
from sidewatch.operators.tallies import AGGREGATION_INPUT_COLUMNS
from sidewatch.rules import BATCH, LIVE, Rules
from sidewatch.storage.scratch import cached
from sidewatch.storage.store import Delivery, Snapshot, Store, Table, retry_on_conflict

# Internal metadata columns: a row's report count, the commit versions that inserted, last updated and
# last corrected it, and the request that made the last correction.
_METADATA_TYPES = {
    ROW_COUNT: "bigint",
    "added_in": "int",
    "changed_in": "int",
    "corrected_in": "int",
    "request_id": "bigint",
    "received_at": "timestamp",
}
_STORED_TYPES = (
    STACKED_TYPES
    | dict.fromkeys(MONTHS.totals, overrides.WIDE_COUNT_TYPE)
    | _METADATA_TYPES
)

# Soft-delete filter: a key whose reports have all been withdrawn stays in storage but is hidden from readers.
KEY_EXISTS = f"{ROW_COUNT} > 0 OR corrected_in IS NOT NULL"


def _merge_rows(rows: DataFrame) -> DataFrame:
    """Sum the totals per key, and recompute its means if the latest change came from reports.

    A correction is stored as a delta against the totals it replaces. Corrected monthly counts
    therefore become the baseline for later deliveries, while a corrected risk score applies only
    until a delivery contains a row for the drug.
    """
    aggregates = [
        *(f"sum({name}) AS {name}" for name in (*TOTAL_COLUMNS, ROW_COUNT)),
        "min(added_in) AS added_in",
        *(f"max({name}) AS {name}" for name in ("changed_in", "corrected_in")),
        *(
            f"max_by({name}, corrected_in) AS {name}"
            for name in overrides.REQUEST_ORDER
        ),
        *(f"max_by({name}, changed_in) AS last_{name}" for name in DERIVED_COLUMNS),
        "count(*) = 1 OR max(corrected_in) = max(changed_in) AS settled",
    ]
    totals = rows.groupBy(*STACKED_KEY).agg(*map(F.expr, aggregates))
    derived = {
        name: F.expr(f"if(settled, last_{name}, {name})") for name in DERIVED_COLUMNS
    }
    return with_means(totals, INDICATORS).withColumns(derived)


def _with_running_means(rows: DataFrame) -> DataFrame:
    """Recompute exported means as the stream's running means, preserving manually overridden scores."""
    recomputed = with_means(
        rows.withColumn("stored_score", F.col(RISK_SCORE)), INDICATORS
    )
    score = F.expr(f"if(corrected_in = changed_in, stored_score, {RISK_SCORE})")
    return recomputed.withColumn(RISK_SCORE, score)


INDICATOR_TABLES = Table(
    "indicators",
    ", ".join(f"{name} {dtype}" for name, dtype in _STORED_TYPES.items()),
    merge=_merge_rows,
    partition_by=("indicator",),
)
CORRECTION_RESPONSES = Table(
    "answers",
    "request_id bigint, status int, reason string, indicator string, corrected_key string, action string,"
    " previous_risk_score double, previous_total_reports bigint, previous_severe_reports bigint",
)


class IndicatorStore(Store):
    """A store of indicator tables: all seven by default, or the given subset."""

    merged_columns: Sequence[str] = AGGREGATION_INPUT_COLUMNS

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        indicators: Sequence[Indicator] = INDICATORS,
        **settings: int,
    ):
        super().__init__(spark, path, **settings)
        self.indicators = tuple(indicators)

    def export(self, reports: DataFrame, rules: Rules = BATCH) -> None:
        """Atomically overwrite the tables, discarding merged deliveries and corrections.

        Pause the stream first: an export fails rather than overwrite a concurrent commit.
        """
        base = self.snapshot()
        self.commit(
            base, replace=self._exported(base, reports, rules), forget_deliveries=True
        )

    @retry_on_conflict
    def merge(
        self, reports: DataFrame, delivery: Delivery, rules: Rules = LIVE
    ) -> None:
        """Upsert a delivery's counts and sums. An empty or duplicate delivery is a no-op."""
        base = self.snapshot()
        if not base.contains(delivery) and not reports.isEmpty():
            self._add_totals(base, self._delivered(base, reports, rules), delivery)

    def correct(self, requests: DataFrame) -> DataFrame:
        """Apply valid requests, record rejected ones with their reason, and return the stored responses.

        Only the corrected rows are written, and the stream can keep running. Requests are idempotent
        by id: one that was already processed is a no-op and gets the same response. For the response
        schema, see :func:`~sidewatch.operators.overrides.answers`.
        """
        self._apply_new_requests(requests)
        return self.read(CORRECTION_RESPONSES).join(
            requests.select("request_id"), "request_id", "semi"
        )

    def rules(self) -> Rules:
        """Return the rules used for the stored means: ``LIVE`` once a delivery has been merged."""
        return get_snapshot_rules(self.snapshot())

    def stacked(self) -> DataFrame:
        """Read all tables as of the latest commit, with every stored column. See :func:`stacked_rows`."""
        return stacked_rows(self.snapshot())

    def table(self, indicator: Indicator, rules: Rules | None = None) -> DataFrame:
        """Read one table, with only its visible columns."""
        return indicator.pick(self.stacked(), rules or self.rules())

    def tables(self, rules: Rules | None = None) -> DataFrame:
        """Read all tables as one stacked DataFrame, with only the visible columns."""
        return self.stacked().select(
            *get_visible_columns(rules or self.rules(), self.indicators)
        )

    def changes_since(self, snapshot: Snapshot) -> DataFrame:
        """Return the stacked tables, annotated with each row's change since an earlier snapshot.

        ``previous_value`` is the row's ranking value in that snapshot, as a double, and ``merge_action``
        is ``inserted``, ``updated`` or ``kept``.
        """
        previous = stacked_rows(snapshot).select(
            *STACKED_KEY,
            indicator_value().alias("previous_value"),
            F.lit(True).alias("existed"),
        )
        action = (
            F.when(F.col("existed").isNull(), "inserted")
            .when(F.col("changed_in") > snapshot.version, "updated")
            .otherwise("kept")
        )
        joined = null_safe_join(self.stacked(), previous, STACKED_KEY, "left")
        return joined.select(
            *STACKED_TYPES, "previous_value", action.alias("merge_action")
        )

    def _exported(
        self, base: Snapshot, reports: DataFrame, rules: Rules
    ) -> dict[Table, DataFrame]:
        """Build the new contents of every table that an export overwrites."""
        truncated = (
            {CORRECTION_RESPONSES: self.scan(CORRECTION_RESPONSES, [])}
            if base.has(CORRECTION_RESPONSES)
            else {}
        )
        return truncated | {
            INDICATOR_TABLES: build_indicator_rows(
                base, reports, rules, self.indicators
            )
        }

    def _delivered(
        self, base: Snapshot, reports: DataFrame, rules: Rules
    ) -> dict[Table, DataFrame]:
        """Build the rows that a delivery appends to each table."""
        running_mean_rules = replace(rules, running_means=True)
        return {
            INDICATOR_TABLES: build_indicator_rows(
                base, reports, running_mean_rules, self.indicators
            )
        }

    def _add_totals(
        self, base: Snapshot, rows: dict[Table, DataFrame], delivery: Delivery
    ) -> None:
        """Commit a delivery's rows.

        The first delivery after an export converts all means to running means, including those of
        keys it doesn't update, so that a ranking never mixes the two kinds.
        """
        replacements = {}
        if base.has(INDICATOR_TABLES) and not base.deliveries:
            new_rows = INDICATOR_TABLES.conformed(rows.pop(INDICATOR_TABLES))
            combined = union_all(
                [_with_running_means(base.read(INDICATOR_TABLES)), new_rows]
            )
            replacements[INDICATOR_TABLES] = _merge_rows(combined)
        self.commit(base, add=rows, replace=replacements, delivery=delivery)

    @retry_on_conflict
    def _apply_new_requests(self, requests: DataFrame) -> None:
        base = self.snapshot()
        new_requests = requests.join(
            base.read(CORRECTION_RESPONSES).select("request_id"), "request_id", "anti"
        )
        stored = base.read(INDICATOR_TABLES).filter(KEY_EXISTS)
        with cached(
            overrides.join_stored_rows(overrides.check_requests(new_requests), stored)
        ) as matched:
            if not matched.isEmpty():
                deltas = overrides.compute_override_deltas(matched)
                changes = {
                    INDICATOR_TABLES: _with_commit_version(
                        deltas, base, "added_in", "changed_in", "corrected_in"
                    ),
                    REJECTED_REQUESTS: overrides.rejected_requests(matched),
                    CORRECTION_RESPONSES: overrides.answers(matched),
                }
                self.commit(base, add=changes, untouched={INDICATOR_TABLES: 1})


def stacked_rows(snapshot: Snapshot) -> DataFrame:
    """Read all indicator tables from a snapshot. ``overflow`` flags rows with a count exceeding 64 bits."""
    return overrides.clamp_counts(snapshot.read(INDICATOR_TABLES).filter(KEY_EXISTS))


def get_snapshot_rules(snapshot: Snapshot) -> Rules:
    """Return the rules used for the means stored in a snapshot."""
    return LIVE if snapshot.deliveries else BATCH


def build_indicator_rows(
    base: Snapshot, reports: DataFrame, rules: Rules, indicators: Sequence[Indicator]
) -> DataFrame:
    """Aggregate reports into ``INDICATOR_TABLES`` rows for the commit after ``base``."""
    totals = compute_indicators(reports, rules, indicators, count_rows=True)
    return _with_commit_version(totals, base, "added_in", "changed_in")


def _with_commit_version(rows: DataFrame, base: Snapshot, *columns: str) -> DataFrame:
    return rows.withColumns(dict.fromkeys(columns, F.lit(base.version + 1)))
