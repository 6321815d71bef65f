"""Approximate distinct case counts per drug, using incrementally updated HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidewatch.operators.combine import union_with_label
from sidewatch.storage.store import Delivery, Store, Table

# 2**13 registers: about 4 KB per drug at most, and a standard error of about 1.2%.
_REGISTER_BITS = 13


def _merge_sketches(
    rows: DataFrame, keys: tuple[str, ...] = ("drug_name",)
) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.zeroifnull(F.sum("total_reports")).alias("total_reports"),
        F.hll_union_agg("cases").alias("cases"),
    )


CASE_SKETCHES = Table(
    "case_sketches",
    "drug_name string, total_reports bigint, cases binary",
    merge=_merge_sketches,
)


def add_reports(store: Store, reports: DataFrame, delivery: Delivery) -> None:
    """Merge a delivery into the stored sketches idempotently."""
    # Hash the ids because HLL sketches ignore empty strings.
    report_id_hash = F.when(F.col("report_id").isNotNull(), F.xxhash64("report_id"))
    sketches = reports.groupBy("drug_name").agg(
        F.count("report_id").alias("total_reports"),
        F.hll_sketch_agg(report_id_hash, _REGISTER_BITS).alias("cases"),
    )
    store.add_once(delivery, {CASE_SKETCHES: sketches})


def distinct_cases(store: Store) -> DataFrame:
    """Return exact report counts and estimated distinct cases at each ``level``: per drug and total."""
    drug_sketches = store.read(CASE_SKETCHES)
    rollup = union_with_label(
        {"drug": drug_sketches, "total": _merge_sketches(drug_sketches, keys=())},
        "level",
    )
    estimate = F.least(F.hll_sketch_estimate("cases"), "total_reports")
    return rollup.select(
        "level", "drug_name", "total_reports", estimate.alias("distinct_cases")
    )
