"""Test that each registered query with reference SQL returns exactly the same rows as that SQL."""

import importlib
import math
from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter

import pytest

from sidewatch.plans.registry import QUERIES
from tests.compare import assert_same_rows, run_sql


def get_reference_sql(query):
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]

# Queries that inspect an intermediate result before continuing.
DATA_DEPENDENT_QUERIES = [
    "duplicate_case_clusters",
    "hospitalization_patterns",
    "merge_counts",
    "report_column_profile",
    "report_version_history",
    "retract_reports",
    "send_indicator_changes",
    "similar_drugs",
    "stream_case_escalations",
    "stream_served_lists",
    "stream_with_overrides",
]

CASES = [
    (name, tables)
    for tables in ("awkward_dir", "sample_dir")
    for name in QUERIES_WITH_SQL
]
CASES += [(name, "empty_dir") for name in DATA_DEPENDENT_QUERIES]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases in a thread pool, since tiny Spark jobs spend most of their time waiting."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(run_query, name, request.getfixturevalue(tables))
        for name, tables in map(itemgetter("name", "tables"), selected_params)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, tables", CASES)
def test_query_matches_reference_sql(request, results, name, tables):
    expected = run_sql(
        get_reference_sql(QUERIES[name]), request.getfixturevalue(tables)
    )
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize(
    "name, tables", [(name, "empty_dir") for name in QUERIES_WITHOUT_SQL]
)
def test_queries_without_sql_accept_empty_tables(results, name, tables):
    rows = [tuple(row.values()) for row in results[name, tables].result().to_pylist()]
    assert rows == ([("total", None, 0, 0)] if name == "approx_distinct_cases" else [])


@pytest.mark.parametrize(
    "name, tables", [(name, "awkward_dir") for name in QUERIES_WITHOUT_SQL]
)
def test_queries_without_sql_return_finite_values_on_edge_cases(results, name, tables):
    values = [
        value
        for row in results[name, tables].result().to_pylist()
        for value in row.values()
    ]
    assert values
    assert all(math.isfinite(value) for value in values if isinstance(value, float))
