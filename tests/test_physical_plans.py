"""Query plan tests for scalability: scan pruning, early limits and skew handling."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from sidewatch.jobs import case_table
from sidewatch.jobs.indicator_store import IndicatorStore
from sidewatch.operators.combine import null_safe_join, salted_join
from sidewatch.operators.indicators import DRUG_RISK, compute_indicators
from sidewatch.plans.registry import QUERIES
from sidewatch.schema import FEED_SCHEMA
from sidewatch.sources import tables
from sidewatch.storage.history import read_matching_rows
from sidewatch.storage.scratch import broadcast_if_small
from sidewatch.storage.store import Delivery, Store, Table
from tests.builders import create_df, collect_as_dict, line, read_table, report


@pytest.fixture
def explain(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def count_plan_nodes(df):
    """Count the nodes of each type in the optimized plan. A cached relation counts as one node."""
    node_counts = Counter()
    stack = [df._jdf.queryExecution().optimizedPlan()]
    while stack:
        node = stack.pop()
        node_counts[node.nodeName()] += 1
        stack += map(node.children().apply, range(node.children().size()))
    return node_counts


@pytest.fixture
def written_steps(monkeypatch):
    """Record the plan node counts of the latest segment write for each stored table."""
    node_counts_by_table = {}
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        node_counts_by_table[Path(path).parent.name] = count_plan_nodes(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return node_counts_by_table


@pytest.fixture
def cache_fills(spark, monkeypatch):
    """Record the materialized fraction of each new cache at the start of every commit that adds rows."""
    sc = spark.sparkContext._jsc.sc()
    cached_fractions = []
    original_commit = Store.commit
    baseline_rdd_id = sc.newRddId()

    def record_and_commit(store, base, **changes):
        if "add" in changes:
            sc.listenerBus().waitUntilEmpty()
            caches = [
                cache
                for cache in sc.getRDDStorageInfo()
                if cache.id() > baseline_rdd_id
            ]
            cached_fractions.append(
                [
                    cache.numCachedPartitions() / cache.numPartitions()
                    for cache in caches
                ]
            )
        original_commit(store, base, **changes)

    monkeypatch.setattr(Store, "commit", record_and_commit)
    return cached_fractions


@pytest.mark.parametrize(
    "name, columns",
    {
        "top_reported_drugs": {"report_id", "drug_name"},
        "severe_adverse_events": {"adverse_event", "seriousness_score"},
        "temporal_analysis": {"report_id", "report_date", "severity"},
        "hospitalization_signals": {
            "report_id",
            "drug_name",
            "adverse_event",
            "outcome",
        },
    }.items(),
)
def test_indicator_prunes_columns_and_shuffles_once(
    spark, sample_dir, explain, name, columns
):
    plan = explain(QUERIES[name](spark, sample_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert {field.partition(":")[0] for field in read_schema.split(",")} == columns
    assert plan.count("Exchange") == 1 and "partial_" in plan


def test_all_indicators_share_one_scan_and_one_shuffle(spark, sample_dir, explain):
    plan = explain(compute_indicators(tables.reports(spark, sample_dir)))
    assert plan.count("FileScan") == plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "name, feature",
    {
        "severe_reported_drugs": r"PushedFilters: \[In\(severity",
        "hospitalization_signals": r"PushedFilters: \[Or\(StringContains\(outcome",
        "top_ten_risk_scores": "TakeOrderedAndProject",
        "top_events_per_drug": "WindowGroupLimit .* Partial",
        "review_sample": "WindowGroupLimit .* Partial",
    }.items(),
)
def test_filters_and_limits_are_pushed_down(spark, sample_dir, explain, name, feature):
    assert re.search(feature, explain(QUERIES[name](spark, sample_dir)))


def test_reading_one_stored_table_prunes_partitions(spark, tmp_path, explain):
    store = IndicatorStore(spark, str(tmp_path), small_segment_bytes=0)
    for batch_id in range(2):
        store.merge(create_df(spark, [report()]), Delivery("feed", batch_id))
    assert re.search(
        r"PartitionFilters: \[[^]]*= drug_risk_scores", explain(store.table(DRUG_RISK))
    )


def test_small_micro_batch_pushes_keys_down_to_history_scan(spark, tmp_path, explain):
    history = Table("history", "id bigint", sort_by="id")
    store = Store(spark, str(tmp_path), small_segment_bytes=0)
    store.add_once(Delivery("all"), {history: spark.range(1000)})
    small_df, large_df = (
        read_matching_rows(store.snapshot(), history, spark.range(size))
        for size in (3, 500)
    )
    assert "PushedFilters: [In(id" in explain(small_df) and small_df.count() == 3
    assert "PushedFilters: [In(id" not in explain(large_df) and large_df.count() == 500


def test_pair_counts_and_marginal_totals_share_one_scan(
    spark, sample_dir, explain, configure
):
    # Disable AQE: its explain output includes earlier plan versions whose scans never run.
    configure({"spark.sql.adaptive.enabled": "false"})
    assert (
        explain(QUERIES["disproportionality_signals"](spark, sample_dir)).count(
            "FileScan"
        )
        == 1
    )


def test_lookup_table_is_broadcast_only_if_small(spark, explain, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(1000)
    lookup_df = spark.range(10).withColumn("name", F.lit("x" * 1000))
    assert "Broadcast" in explain(
        df.join(broadcast_if_small(lookup_df, broadcast_bytes=20_000), "id")
    )
    assert "Broadcast" not in explain(
        df.join(broadcast_if_small(lookup_df, broadcast_bytes=5000), "id")
    )


def test_joining_totals_on_hot_key_uses_skew_join(spark, explain, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    skewed_df = spark.range(50_000).selectExpr(
        "if(id % 50 = 0, string(id), 'hot') AS key", "md5(string(id))"
    )
    joined_df = null_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 50_000
    assert "skew=true" in explain(joined_df)


def test_salted_join_balances_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "8",
        }
    )
    pairs_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS drug", "id AS event"
    )
    strata_df = spark.range(2200).selectExpr(
        "if(id < 200, -1, id % 1000) AS drug", "id AS stratum"
    )
    joined_df = salted_join(pairs_df, strata_df, "drug", "event")
    sizes = collect_as_dict(
        joined_df.groupBy(F.spark_partition_id().alias("task")).count(), "task", "count"
    ).values()
    assert sum(sizes) == 3000 * 200 + 6000 * 2 and max(sizes) < 2 * sum(sizes) / 8


def test_pair_strata_are_partially_aggregated_before_shuffle(
    spark, awkward_dir, explain, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    subplan = explain(QUERIES["stratified_signals"](spark, awkward_dir)).partition(
        "partial_sum"
    )[2]
    assert re.findall("Join|Exchange|Sort ", subplan)[:4] == [
        "Join",
        "Join",
        "Join",
        "Exchange",
    ]


@pytest.mark.parametrize(
    "name, table",
    {
        "reconcile_batch_and_stream": "reports",
        "risk_by_catalog_name": "reports",
        "upsert_latest_reports": "report_feed",
        "quarantine_bad_reports": "report_feed",
    }.items(),
)
def test_input_is_read_once(spark, awkward_dir, monkeypatch, name, table):
    rows_read = spark.sparkContext.accumulator(0)
    original_load = tables.load

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def load_with_row_count(spark, data_dir, table_name):
        df = original_load(spark, data_dir, table_name)
        return df.mapInArrow(count_rows, df.schema) if table_name == table else df

    monkeypatch.setattr(tables, "load", load_with_row_count)
    QUERIES[name](spark, awkward_dir).collect()
    assert rows_read.value == len(read_table(awkward_dir, table))


@pytest.mark.parametrize(
    "small_segment_bytes, joins", [(0, 0), (1 << 20, 1)], ids=["large", "small"]
)
def test_upsert_ranks_once_and_joins_only_rewritten_rows(
    spark, tmp_path, written_steps, small_segment_bytes, joins
):
    store = Store(spark, str(tmp_path), small_segment_bytes)
    case_table.load_archive(store, create_df(spark, [report()]))
    lines = [line(1), line(2), line(3, report_id=None)]
    case_table.upsert_delivery(
        store, create_df(spark, lines, FEED_SCHEMA), Delivery("feed")
    )
    write_nodes = written_steps["current_reports"]
    read_nodes = count_plan_nodes(store.read(case_table.CURRENT_REPORTS))
    assert (write_nodes["Window"], write_nodes["Join"]) == (1, joins)
    assert read_nodes["Window"] == read_nodes["Join"] == 1 - joins


def test_both_feed_deliveries_reuse_one_materialized_cache(
    spark, awkward_dir, cache_fills, monkeypatch
):
    monkeypatch.setattr(
        case_table, "cached", lambda df: pytest.fail("Cached rows were cached again.")
    )
    QUERIES["upsert_latest_reports"](spark, awkward_dir)
    assert cache_fills == [[1], [1]]


def test_micro_batch_is_read_and_aggregated_by_month_once(
    spark, awkward_dir, cache_fills, written_steps
):
    QUERIES["stream_served_lists"](spark, awkward_dir)
    assert cache_fills == [[1, 1, 1]] * 3
    assert written_steps["month_arrivals"]["Aggregate"] == 0
    assert written_steps["live_temporal_analysis"]["Aggregate"] == 1
