"""Tests that every query expressible in SQL matches its DuckDB reference result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from clickframe.queries import (
    cleaning_sql,
    encodings_sql,
    evaluation_sql,
    profiles_sql,
    samples_sql,
    sequences_sql,
    streams_sql,
    tables_sql,
)
from clickframe.queries.catalog import QUERIES
from tests.helpers import LARGE_SCALE_CONF, assert_matches_sql, settings

SQL_MODULES = (
    tables_sql,
    profiles_sql,
    cleaning_sql,
    encodings_sql,
    sequences_sql,
    samples_sql,
    evaluation_sql,
    streams_sql,
)
REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for module in SQL_MODULES
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.fixture(
    scope="module",
    params=[("awkward", LARGE_SCALE_CONF), ("small", {})],
    ids=["awkward", "sample"],
)
def results(request, spark):
    """Run the selected queries concurrently and yield the data directory and their futures, keyed by query name."""
    dataset_fixture, conf_overrides = request.param
    data_dir = request.getfixturevalue(dataset_fixture)
    selected_queries = {
        item.callspec.params["name"]: None
        for item in request.session.items
        if item.module is request.module
    }

    def run_query(name):
        return QUERIES[name](spark, str(data_dir)).toArrow()

    with settings(spark, conf_overrides), ThreadPoolExecutor(4) as pool:
        yield data_dir, {
            name: pool.submit(run_query, name) for name in selected_queries
        }


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(results, name):
    data_dir, futures = results
    assert_matches_sql(futures[name].result(), REFERENCE_SQL[name], data_dir)
