"""Tests that corpus queries match their reference SQL and that JVM-only queries avoid Python execution."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from sidewatch.llm import queries, queries_sql
from tests.compare import assert_same_rows

REFERENCE_SQL = {
    queries.license_scan: queries_sql.LICENSE_NAMES_SQL,
    queries.url_verdicts: queries_sql.MATCHING_URL_RULES_SQL,
    queries.quality_verdicts: queries_sql.QUALITY_COUNTS_SQL,
    queries.passage_dedup: queries_sql.PASSAGE_REMOVALS_SQL,
    queries.near_duplicate_classes: queries_sql.NEAR_DUPLICATE_CLUSTERS_SQL,
}
JVM_ONLY_QUERIES = (
    queries.url_verdicts,
    queries.quality_verdicts,
    queries.benchmark_leaks,
    queries.personal_data,
)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, larger_dir, query):
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.read_parquet(str(Path(larger_dir, f"{name}.parquet"))).create_view(
                name
            )
        expected = conn.sql(REFERENCE_SQL[query]).to_arrow_table()
    assert_same_rows(
        query(spark, larger_dir).select(*expected.column_names).toArrow(), expected
    )


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES)
def test_plans_have_no_python_udfs_or_cross_joins(
    spark, sample_dir, query, monkeypatch, capsys
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    query(spark, sample_dir).explain()
    plans = capsys.readouterr().out
    assert "FileScan" in plans
    assert not [
        node
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
        if node in plans
    ]
