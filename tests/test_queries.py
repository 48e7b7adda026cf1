"""Compare every query that has an exact plain SQL equivalent against that reference SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tapewright.queries import (
    incremental,
    ingestion,
    mapping,
    models,
    portfolio,
    profiling,
    quality,
    streams,
)
from tapewright.queries.plain_sql import has_plain_sql, plain_sql
from tests.odd_snapshot import generate_edge_case_tables, write_snapshot
from tests.support import assert_same_table, data_dir, run_in_duckdb

QUERIES = {
    name: query
    for module in (
        incremental,
        ingestion,
        mapping,
        models,
        portfolio,
        profiling,
        quality,
        streams,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if has_plain_sql(name)
}


@pytest.fixture(scope="module", params=["sf0.001", "awkward"])
def snapshot(request, tmp_path_factory):
    if request.param == "awkward":
        return write_snapshot(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        )
    return data_dir(request.param)


@pytest.fixture(scope="module")
def results(request, spark, snapshot):
    """Yield futures for the selected queries, run concurrently since one query leaves cores idle."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)

    def run_query(name):
        return QUERIES[name](spark, snapshot).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, snapshot, name):
    assert_same_table(results[name].result(), run_in_duckdb(plain_sql(name), snapshot))
