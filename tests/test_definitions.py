"""Test each query against its reference SQL on sample data, edge-case data and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.definitions import find_sql_files, build_standalone_sql
from tallyhouse.queries import discover_queries
from tests.comparing import assert_matches_sql
from tests.made_up import LARGE_SCALE_CONF

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in find_sql_files()]
# These queries report on every table at every stage, even when the table is empty.
EXPECTED_ROW_COUNTS = {
    "load_counters": 4,
    "load_new_files_only": 9,
    "daily_warehouse_run": 8,
    "warehouse_apply_deletes": 24,
}


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield the data directory and a future for each selected query.

    Small queries spend most of their time waiting, so they run concurrently.
    """
    data_dir = request.getfixturevalue(request.param)
    cases = (
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    )
    names = [case["name"] for case in cases if case["outcomes"] == request.param]
    session = spark.newSession()
    if request.param == "awkward_data":
        for key, value in LARGE_SCALE_CONF.items():
            session.conf.set(key, value)

    def run_query(name: str):
        return QUERIES[name](session, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield data_dir, {name: pool.submit(run_query, name) for name in reversed(names)}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("outcomes", ["small_sample", "awkward_data"], indirect=True)
def test_query_matches_reference_sql(outcomes, name):
    data_dir, futures = outcomes
    assert_matches_sql(futures[name].result(), build_standalone_sql(name), data_dir)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("outcomes", ["empty_data"], indirect=True)
def test_query_accepts_empty_tables(outcomes, name):
    data_dir, futures = outcomes
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(futures[name].result(), build_standalone_sql(name), data_dir)
    else:
        assert futures[name].result().num_rows == EXPECTED_ROW_COUNTS.get(name, 0)
