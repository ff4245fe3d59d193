"""Check every query that can be expressed in plain SQL against its reference SQL.

A small query leaves most cores idle, so a fixture runs the comparisons for each data directory
concurrently and each test reports the result for its own query.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from salesmart.dashboards import queries as dashboards
from salesmart.ml import queries as ml
from salesmart.plans import queries as plans
from salesmart.sql_checks import get_query_sql
from salesmart.streaming import queries as streaming
from tests.support import NO_BROADCAST, assert_matches_sql, discover_queries, settings

QUERIES = discover_queries(plans, dashboards, streaming, ml)
QUERIES_WITH_SQL = [query for query in QUERIES if get_query_sql(query)]


def run_comparisons(request, spark, data_dir):
    """Run comparisons for selected tests using the calling fixture; return completed futures by query."""
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    queries = (test.callspec.params["query"] for test in tests)
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(assert_matches_sql, spark, query, data_dir)
            for query in queries
        }


@pytest.fixture(scope="module")
def on_ordinary_rows(request, spark, data_dir):
    return run_comparisons(request, spark, data_dir)


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_dir):
    with settings(spark, NO_BROADCAST):
        return run_comparisons(request, spark, odd_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return run_comparisons(request, spark, empty_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql(on_ordinary_rows, query):
    on_ordinary_rows[query].result()


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases_without_broadcasts(on_odd_rows, query):
    on_odd_rows[query].result()


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql_on_empty_tables(on_empty_tables, query):
    on_empty_tables[query].result()


@pytest.mark.parametrize(
    "query", [query for query in QUERIES if query not in QUERIES_WITH_SQL]
)
def test_query_without_sql_handles_empty_tables(spark, empty_dir, query):
    expected_counts = {ml.select_detector: 2, ml.retrain_models: 3}
    assert len(query(spark, empty_dir).collect()) == expected_counts.get(query, 0)
