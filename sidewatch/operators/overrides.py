"""Manual corrections of a drug's risk score or of a month's counts.

A request's payload is one of these JSON objects. Numeric values may be JSON numbers or strings::

    {"type": "risk", "drug_name": "...", "custom_risk_score": 12.5}
    {"type": "temporal", "report_month": "2024-03", "total_reports": 40, "severe_reports": 3}
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sidewatch.functions.text import (
    parse_json_fields,
    strict_double,
    parse_strict_integer,
    strip_whitespace,
)
from sidewatch.operators.combine import null_safe_join, union_all
from sidewatch.operators.indicators import DRUG_RISK, MONTHS, RISK_SCORE, Indicator
from sidewatch.operators.ranking import top_k_per_group
from sidewatch.operators.sequences import (
    LONG_SEQUENCE_ROWS,
    Sequences,
    previous_non_null,
)

# The order in which requests take effect.
REQUEST_ORDER = ("received_at", "request_id")

# Avoids overflow: a request may set a count to the maximum bigint, and later reports still add to it.
WIDE_COUNT_TYPE = "decimal(28,0)"
MAX_BIGINT = 2**63 - 1

STORED, REJECTED = 201, 400


class OverrideType(NamedTuple):
    """Definition of an override request type.

    Attributes:
        name: The value of the payload's ``type`` field.
        indicator: The indicator table to correct.
        key: The payload field that identifies the target row.
        values: The payload fields that overwrite the columns of the same name.
        unreadable: The rejection reason if a value can't be parsed as the expected numeric type.
    """

    name: str
    indicator: Indicator
    key: str
    values: tuple[str, ...]
    unreadable: str


RISK_OVERRIDE = OverrideType(
    "risk", DRUG_RISK, "drug_name", ("custom_risk_score",), "not_a_number"
)
MONTH_OVERRIDE = OverrideType(
    "temporal",
    MONTHS,
    "report_month",
    ("total_reports", "severe_reports"),
    "not_an_integer",
)
OVERRIDE_TYPES = (RISK_OVERRIDE, MONTH_OVERRIDE)

_FIELDS = {name: kind for kind in OVERRIDE_TYPES for name in (kind.key, *kind.values)}


def check_requests(requests: DataFrame) -> DataFrame:
    """Validate each request, adding either a rejection ``reason`` or its type, key and typed values.

    The reason is the first match among ``invalid_type``, ``missing_field``, ``not_a_number`` and
    ``not_an_integer``. Only the format is validated: negative values and unknown keys are accepted.
    """
    text_columns = {name: F.col(f"{name}_text") for name in _FIELDS}
    numeric_columns = {
        "custom_risk_score": strict_double(text_columns["custom_risk_score"]),
        "total_reports": parse_strict_integer(text_columns["total_reports"], "bigint"),
        "severe_reports": parse_strict_integer(
            text_columns["severe_reports"], "bigint"
        ),
    }
    reason_cases = " ".join(
        f"WHEN '{kind.name}' THEN {_rejection_reason_sql(kind)}"
        for kind in OVERRIDE_TYPES
    )
    validated = (
        requests.withColumn(
            "body", parse_json_fields(F.col("payload"), ["type", *_FIELDS])
        )
        .withColumns(
            {f"{name}_text": strip_whitespace(f"body.{name}") for name in _FIELDS}
        )
        .withColumns(text_columns | numeric_columns)
        .withColumn(
            "reason", F.expr(f"CASE body.type {reason_cases} ELSE 'invalid_type' END")
        )
        .withColumn("override_type", F.expr("if(reason IS NULL, body.type, NULL)"))
    )
    field_exprs = [
        f"if(override_type = '{kind.name}', {name}, NULL) AS {name}"
        for name, kind in _FIELDS.items()
    ]
    # The generator blocks predicate pushdown, which would otherwise parse the payload again.
    result_sql = (
        f"inline(array(struct(reason, override_type, {', '.join(field_exprs)})))"
    )
    return validated.selectExpr(*requests.columns, result_sql)


def _rejection_reason_sql(kind: OverrideType) -> str:
    missing_sql = " OR ".join(
        f"{name}_text IS NULL" for name in (kind.key, *kind.values)
    )
    unparseable_sql = " OR ".join(f"{name} IS NULL" for name in kind.values)
    return (
        f"CASE WHEN {missing_sql} OR {kind.key} = '' THEN 'missing_field'"
        f" WHEN {unparseable_sql} THEN '{kind.unreadable}' END"
    )


def rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the rejected requests with their original payload and rejection reason."""
    rejected = validated.filter(F.col("reason").isNotNull())
    return rejected.select("request_id", "received_at", "payload", "reason")


def accepted_requests(validated: DataFrame, kind: OverrideType) -> DataFrame:
    """Return the accepted requests of one type, with their key and values."""
    accepted = validated.filter(F.col("override_type") == kind.name)
    return accepted.select("request_id", "received_at", kind.key, *kind.values)


def get_latest_requests(validated: DataFrame, kind: OverrideType) -> DataFrame:
    """Return the latest accepted request for each key, breaking ties by highest request id."""
    latest_first = [F.desc("received_at"), F.desc("request_id")]
    latest = top_k_per_group(
        accepted_requests(validated, kind), [kind.key], latest_first, 1
    )
    return latest.drop("position")


def override(target: DataFrame, validated: DataFrame, kind: OverrideType) -> DataFrame:
    """Upsert the latest accepted requests of one type into its indicator table.

    Only the requested columns change, and new keys are inserted with nulls in the other columns.
    Upserted rows are flagged ``corrected`` and record their request's ``request_id`` and ``received_at``.
    """
    latest = get_latest_requests(validated, kind)
    source = latest.select(
        kind.key, "request_id", "received_at", F.struct(*kind.values).alias("new")
    )
    joined = null_safe_join(target, source, [kind.key], "full")
    updates = {name: F.coalesce(f"new.{name}", name) for name in kind.values}
    return joined.withColumns(updates | {"corrected": F.col("new").isNotNull()}).drop(
        "new"
    )


def join_stored_rows(validated: DataFrame, stacked: DataFrame) -> DataFrame:
    """Add ``indicator`` and ``corrected_key`` to validated requests and left join the ``stored`` row.

    ``applies`` is true if the request is accepted and newer than any correction already on that row.
    """
    table_names = {kind.name: kind.indicator.name for kind in OVERRIDE_TYPES}
    indicator = F.coalesce(
        *(
            F.when(F.col("override_type") == name, table_names[name])
            for name in table_names
        )
    )
    key = F.coalesce(*(kind.key for kind in OVERRIDE_TYPES))
    values = F.struct(RISK_SCORE, DRUG_RISK.mean, *MONTHS.totals, *REQUEST_ORDER).alias(
        "stored"
    )
    stored = stacked.filter(F.col("indicator").isin(*table_names.values()))
    joined = validated.withColumns({"indicator": indicator, "corrected_key": key}).join(
        stored.select("indicator", key.alias("corrected_key"), values),
        ["indicator", "corrected_key"],
        "left",
    )
    is_newer = "stored.request_id IS NULL OR (received_at, request_id) > (stored.received_at, stored.request_id)"
    return joined.withColumn("applies", F.expr(f"reason IS NULL AND ({is_newer})"))


def compute_override_deltas(joined: DataFrame) -> DataFrame:
    """Compute the stacked delta between each key's stored row and its latest applicable request."""
    latest_first = list(map(F.desc, REQUEST_ORDER))
    latest = top_k_per_group(
        joined.filter("applies"), ["indicator", "corrected_key"], latest_first, 1
    )
    deltas = (
        (F.col(name) - F.zeroifnull(f"stored.{name}")).alias(name)
        for name in MONTHS.totals
    )
    keys = (kind.key for kind in OVERRIDE_TYPES)
    return latest.select(
        "indicator",
        *keys,
        *deltas,
        RISK_SCORE,
        f"stored.{DRUG_RISK.mean}",
        *REQUEST_ORDER,
    )


def answers(joined: DataFrame, skew_threshold: int = LONG_SEQUENCE_ROWS) -> DataFrame:
    """Build the response to each request returned by :func:`join_stored_rows`.

    A request that is older than the current correction is accepted but immediately superseded.

    Returns:
        ``request_id`` and ``status``: 400 with the ``reason``, or 201 with ``indicator``,
        ``corrected_key``, the ``action`` (``inserted`` or ``updated``) and the row's values
        before the request, as ``previous_risk_score``, ``previous_total_reports`` and
        ``previous_severe_reports``.
    """
    aliases = {RISK_SCORE: "previous_risk_score"} | {
        name: f"previous_{name}" for name in MONTHS.totals
    }
    accepted = joined.filter("reason IS NULL").drop("payload")
    sequences = Sequences.of(
        accepted, ["indicator", "corrected_key"], REQUEST_ORDER, skew_threshold
    )
    scanned = sequences.scan(
        before=previous_non_null(F.when(F.col("applies"), F.struct(*aliases)))
    ).rows

    def get_previous_value(name: str) -> Column:
        stored = F.col(f"stored.{name}")
        value = F.coalesce(
            f"before.{name}",
            _clamp_to_bigint(stored) if name in MONTHS.totals else stored,
        )
        return F.when(F.col(name).isNotNull(), value).alias(aliases[name])

    action = F.expr(
        "if(before IS NULL AND stored IS NULL, 'inserted', 'updated') AS action"
    )
    succeeded = scanned.select(
        "request_id",
        "indicator",
        "corrected_key",
        action,
        *map(get_previous_value, aliases),
    )
    rejected = rejected_requests(joined).select(
        "request_id", F.lit(REJECTED).alias("status"), "reason"
    )
    return union_all([rejected, succeeded.withColumn("status", F.lit(STORED))])


def clamp_counts(stacked: DataFrame) -> DataFrame:
    """Cast the stored counts to bigint, clamping them to ``MAX_BIGINT``.

    If any count in a row is clamped, ``overflow`` holds that row's original counts. Otherwise it
    is null.
    """
    clamped_counts = {name: _clamp_to_bigint(F.col(name)) for name in MONTHS.totals}
    overflow = F.when(
        F.greatest(*clamped_counts) > MAX_BIGINT, F.struct(*clamped_counts)
    )
    return stacked.withColumns({"overflow": overflow, **clamped_counts})


def _clamp_to_bigint(count: Column) -> Column:
    return F.when(count > MAX_BIGINT, MAX_BIGINT).otherwise(count).cast("bigint")
