"""Test the error bounds of sketches and samples against exact counts."""

import math
import random
import statistics
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from sidewatch.analyses.heavy_hitters import find_frequent_pairs
from sidewatch.analyses.timeliness import estimate_delay_quantiles
from sidewatch.jobs import case_sketches
from sidewatch.plans.reports import normalize_lenient, preview_reports
from sidewatch.schema import FEED_SCHEMA, PAIR
from sidewatch.storage.store import Delivery
from tests.builders import (
    START_TIME,
    create_df,
    collect_as_dict,
    line,
    report,
    collect_sorted_rows,
)


def test_distinct_cases_count_shared_ids_once(spark, store):
    def make_cases(drug, start, end):
        return spark.range(start, end).selectExpr(
            "string(id) AS report_id", f"'{drug}' AS drug_name"
        )

    edge_case_rows = [
        report(report_id=None, drug_name="no ids"),
        report(report_id="", drug_name=None),
    ]
    archive_df = make_cases("alpha", 0, 60_000).union(
        create_df(spark, edge_case_rows).select("report_id", "drug_name")
    )
    feed_df = make_cases("alpha", 40_000, 80_000).union(
        make_cases("beta", 79_000, 81_000)
    )
    for name, df in (("archive", archive_df), ("feed", feed_df), ("feed", feed_df)):
        case_sketches.add_reports(store, df, Delivery(name))

    actual = {
        row[:3]: row[3]
        for row in collect_sorted_rows(case_sketches.distinct_cases(store))
    }
    expected = {
        ("drug", "alpha", 100_000): 80_000,
        ("drug", "beta", 2000): 2000,
        ("drug", "no ids", 0): 0,
        ("drug", None, 1): 1,
        ("total", None, 102_001): 81_001,
    }
    assert actual == pytest.approx(expected, rel=0.05)


def test_finds_frequent_pairs_when_long_tail_exceeds_sketch_capacity(spark):
    def repeat_pair(drug, event, count):
        return spark.range(count).select(F.lit(drug), F.lit(event)).toDF(*PAIR)

    heavy_hitters = {("a", 'b","c'): 100_000, ("", "🌿"): 300}
    long_tail_df = repeat_pair(F.col("id").cast("string"), "rash", 300_000 - 100_539)
    df = long_tail_df.union(repeat_pair("too", "rare", 239)).union(
        repeat_pair("a", None, 5000)
    )
    for pair, count in heavy_hitters.items():
        df = df.union(repeat_pair(*pair, count))

    actual = collect_sorted_rows(
        find_frequent_pairs(df.repartition(4).withColumn("report_id", F.lit("R1")))
    )
    assert {row[:2]: row[2] for row in actual} == pytest.approx(heavy_hitters, abs=60)
    assert {row[3] for row in actual} == {300_000}


def test_delay_quantiles_are_within_rank_error_bound(spark):
    delays = sorted(random.Random(9).sample(range(40_000), 8000))
    report_dates = [str(START_TIME.date() - timedelta(delay)) for delay in delays] + [
        "2099-01-01",
        "2025-1-1",
        None,
    ]
    rows = [line(n, report_date=day) for n, day in enumerate(report_dates)] + [
        line(-1, drug_name=None)
    ]
    estimates_df = estimate_delay_quantiles(create_df(spark, rows, FEED_SCHEMA))
    actual = collect_as_dict(estimates_df, *estimates_df.columns)
    assert actual[None] == (1, 50, 50, 50)
    count, *quantiles = actual["alpha"]
    assert count == len(delays)
    for probability, delay in zip((0.5, 0.9, 0.99), quantiles):
        assert (delays.index(delay) + 1) / count == pytest.approx(
            probability, abs=0.005
        )


def test_preview_returns_five_normalized_reports(spark, awkward_dir):
    preview_counts = Counter(collect_sorted_rows(preview_reports(spark, awkward_dir)))
    assert preview_counts.total() == 5
    assert preview_counts <= Counter(
        collect_sorted_rows(normalize_lenient(spark, awkward_dir))
    )
