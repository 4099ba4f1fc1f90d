"""Check that every query with reference SQL matches DuckDB on typical and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from farelane.catalog import duckdb_sql, queries
from tests.support import assert_matches_sql


@pytest.fixture(scope="module", params=["small", "odd"])
def dataset(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def running(request, spark, dataset):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)

    def run_query(name):
        return queries()[name](spark, dataset.path).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in queries() if duckdb_sql(name)])
def test_query_matches_reference_sql(running, dataset, name):
    assert_matches_sql(running[name].result(), dataset, duckdb_sql(name))
