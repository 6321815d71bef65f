"""Maintain the live risk and monthly tables from the report and manual override streams.

A risk override applies until the drug's next report arrives. A monthly override sets the baseline
to which later arrivals are added. Ordering uses event time (``arrived_at`` and ``received_at``), not
the micro-batch, so the results don't depend on the order in which the two streams are processed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sidewatch.functions.dates import HOUR_SECONDS, period_index
from sidewatch.jobs.indicator_store import (
    INDICATOR_TABLES,
    stacked_rows,
    build_indicator_rows,
)
from sidewatch.jobs.publishing import Site
from sidewatch.jobs.request_screening import REJECTED_REQUESTS
from sidewatch.operators import overrides
from sidewatch.operators.combine import (
    null_safe_join,
    union_with_label,
    sum_by,
    union_all,
)
from sidewatch.operators.indicators import (
    DRUG_RISK,
    INDICATORS,
    MONTHS,
    RISK_SCORE,
    SCORE_SUM,
    Indicator,
    with_means,
)
from sidewatch.operators.overrides import (
    MONTH_OVERRIDE,
    RISK_OVERRIDE,
    WIDE_COUNT_TYPE,
    OverrideType,
)
from sidewatch.operators.tallies import AGGREGATION_INPUT_COLUMNS, aggregate_reports
from sidewatch.rules import LIVE, Rules
from sidewatch.schema import REQUEST_SCHEMA
from sidewatch.storage.scratch import cached, cached_totals, warm_cache
from sidewatch.storage.store import Delivery, Snapshot, Store, Table
from sidewatch.streaming.runner import StreamSettings, start_foreach_batch


def _merge_risk_scores(rows: DataFrame) -> DataFrame:
    totals_df = rows.groupBy("drug_name").agg(
        *(F.sum(name).alias(name) for name in DRUG_RISK.totals),
        *(F.max(name).alias(name) for name in ("last_arrival", "request")),
    )
    scores_df = with_means(
        totals_df.withColumn("indicator", F.lit(DRUG_RISK.name)), [DRUG_RISK]
    )
    use_computed_score = F.col("request").isNull() | (
        F.col("last_arrival") > F.col("request.received_at")
    )
    score = F.when(use_computed_score, F.col(RISK_SCORE)).otherwise(
        F.col("request")[RISK_SCORE]
    )
    return scores_df.withColumn(RISK_SCORE, score)


LIVE_RISK = Table(
    "live_drug_risk_scores",
    "drug_name string, total_reports bigint, seriousness_sum double, avg_seriousness double,"
    " custom_risk_score double, last_arrival timestamp,"
    " request struct<received_at timestamp, request_id bigint, custom_risk_score double>",
    merge=_merge_risk_scores,
)
LIVE_MONTHS = Table(
    "live_temporal_analysis",
    f"report_month string, total_reports {WIDE_COUNT_TYPE}, severe_reports {WIDE_COUNT_TYPE}, request"
    " struct<received_at timestamp, request_id bigint, total_reports bigint, severe_reports bigint>",
)
# Monthly count deltas per arrival time, replayed when an override is delivered after newer reports.
# Parquet can't push down filters on Spark's INT96 timestamps, so the hour is stored as an integer.
MONTH_ARRIVALS = Table(
    "month_arrivals",
    "report_month string, arrived_at timestamp, total_reports bigint, severe_reports bigint,"
    " arrival_hour bigint",
)

UNCORRECTED = tuple(
    indicator for indicator in INDICATORS if indicator not in (DRUG_RISK, MONTHS)
)


def start_corrected_indicators(
    feed: DataFrame,
    requests: DataFrame,
    store: Store,
    settings: StreamSettings,
    rules: Rules = LIVE,
    site: Site | None = None,
) -> StreamingQuery:
    """Start a single query over both streams, so that they share one checkpoint.

    With a ``site``, the other five indicators are maintained too, and all seven are published after
    each micro-batch. If the job fails between committing and publishing, it publishes on restart.
    A given store must be run either always with a site or always without one.
    """
    reports_df = feed.select("arrived_at", *AGGREGATION_INPUT_COLUMNS)
    checked_df = overrides.check_requests(requests.select(*REQUEST_SCHEMA.names))

    def process_batch(batch: DataFrame, delivery: Delivery) -> None:
        snapshot = store.snapshot()
        if not snapshot.contains(delivery):
            with cached(batch):
                _commit_batch(
                    batch, snapshot, delivery, rules, UNCORRECTED if site else ()
                )
        if site:
            site.catch_up(store.snapshot(), live_tables)

    return start_foreach_batch(
        union_all([reports_df, checked_df]), store, settings, process_batch
    )


def live_tables(snapshot: Snapshot) -> DataFrame:
    """Union all of the job's indicator tables, flagging counts beyond 64 bits with ``overflow``."""
    tables = {DRUG_RISK.name: LIVE_RISK, MONTHS.name: LIVE_MONTHS}
    corrected_df = union_with_label(
        {name: snapshot.read(tables[name]).drop("request") for name in tables},
        "indicator",
    )
    return union_all([overrides.clamp_counts(corrected_df), stacked_rows(snapshot)])


def read_corrected_tables(store: Store) -> DataFrame:
    """Union the risk and monthly tables from a single snapshot, excluding internal columns."""
    output_cols = dict.fromkeys(
        [*DRUG_RISK.keys, *MONTHS.columns(LIVE), *DRUG_RISK.columns(LIVE)]
    )
    corrected_df = live_tables(store.snapshot()).filter(
        DRUG_RISK.owns_row() | MONTHS.owns_row()
    )
    return corrected_df.select("indicator", *output_cols)


def _commit_batch(
    batch: DataFrame,
    snapshot: Snapshot,
    delivery: Delivery,
    rules: Rules,
    extra_indicators: Sequence[Indicator],
) -> None:
    reports_df = batch.filter(F.col("request_id").isNull()).select(
        "arrived_at", *AGGREGATION_INPUT_COLUMNS
    )
    drug_totals_df = reports_df.groupBy("drug_name").agg(
        F.count("report_id").alias("total_reports"),
        F.zeroifnull(F.sum("seriousness_score")).cast("double").alias(SCORE_SUM),
        F.max("arrived_at").alias("last_arrival"),
    )
    arrivals_df = aggregate_reports(
        reports_df, rules, ["month"], per=["arrived_at"]
    ).select(
        "report_month",
        "arrived_at",
        *(F.col(measure).alias(name) for name, measure in MONTHS.totals.items()),
    )
    updates = {
        LIVE_RISK: union_all(
            [drug_totals_df, _pack_accepted_requests(batch, RISK_OVERRIDE)]
        ),
        MONTH_ARRIVALS: arrivals_df.withColumn(
            "arrival_hour", period_index("arrived_at", HOUR_SECONDS)
        ),
        REJECTED_REQUESTS: overrides.rejected_requests(batch),
    }
    if extra_indicators:
        updates[INDICATOR_TABLES] = build_indicator_rows(
            snapshot, reports_df, rules, extra_indicators
        )
    months_df = _resolve_month_overrides(
        snapshot, _pack_accepted_requests(batch, MONTH_OVERRIDE)
    )
    with cached_totals(arrivals_df), cached_totals(months_df):
        # This also populates the micro-batch's cache before the concurrent table writes read it.
        warm_cache(arrivals_df)
        counts_df = _update_monthly_counts(snapshot, arrivals_df, months_df)
        snapshot.store.commit(
            snapshot, add=updates, replace={LIVE_MONTHS: counts_df}, delivery=delivery
        )


def _pack_accepted_requests(checked_df: DataFrame, kind: OverrideType) -> DataFrame:
    """Return accepted requests as a key and a struct, ordered so that ``max`` picks the latest."""
    request = F.struct("received_at", "request_id", *kind.values)
    return overrides.accepted_requests(checked_df, kind).select(
        kind.key, request.alias("request")
    )


def _resolve_month_overrides(snapshot: Snapshot, requests: DataFrame) -> DataFrame:
    """Return each month's stored counts and latest request, with ``renewed`` set if the request is new."""
    stored_df = snapshot.read(LIVE_MONTHS).withColumn("standing", F.col("request"))
    agg_exprs = [
        F.max(name).alias(name) for name in ("request", "standing", *MONTHS.totals)
    ]
    months_df = union_all([stored_df, requests]).groupBy("report_month").agg(*agg_exprs)
    return months_df.withColumn(
        "renewed", ~F.col("request").eqNullSafe(F.col("standing"))
    ).drop("standing")


def _update_monthly_counts(
    snapshot: Snapshot, arrivals_df: DataFrame, months_df: DataFrame
) -> DataFrame:
    """Add new arrivals to the monthly counts, recomputing only months whose latest override changed."""
    has_new_override = F.col("renewed")
    baseline_df = months_df.select(
        "report_month",
        "request",
        *(
            F.when(has_new_override, F.col("request")[name])
            .otherwise(F.col(name))
            .alias(name)
            for name in MONTHS.totals
        ),
    )

    history_df = _read_arrivals_since_earliest_request(
        snapshot, months_df.filter(has_new_override)
    )
    candidates_df = union_all(
        [history_df, arrivals_df.withColumn("is_new", F.lit(True))]
    )
    latest_requests_df = months_df.select("report_month", "request", "renewed")
    is_after_request = F.col("request").isNull() | (
        F.col("arrived_at") > F.col("request.received_at")
    )
    deltas_df = null_safe_join(
        candidates_df, latest_requests_df, ["report_month"], "left"
    ).filter((F.col("is_new") | has_new_override) & is_after_request)
    counts_df = baseline_df.unionByName(deltas_df.select(*baseline_df.columns))
    return sum_by(counts_df, ["report_month", "request"])


def _read_arrivals_since_earliest_request(
    snapshot: Snapshot, requests: DataFrame
) -> DataFrame:
    """Read stored arrivals from the earliest request's hour onward; empty if there are no requests."""
    hours_df = requests.select(
        period_index("request.received_at", HOUR_SECONDS).alias("hour")
    )
    earliest = hours_df.dropna().orderBy("hour").first()
    if earliest is None:
        return snapshot.store.scan(MONTH_ARRIVALS, [])
    # Segments in older stores may lack arrival_hour and are read in full.
    hour = F.col("arrival_hour")
    return snapshot.read(MONTH_ARRIVALS).filter((hour >= earliest.hour) | hour.isNull())
