"""Test that every query with a SQL spec returns the same rows as that spec."""

from __future__ import annotations

import pytest

from starmill.catalog import QUERIES
from starmill.sql_specs import load_spec, list_spec_names
from tests.ahead import prefetch_query_results
from tests.comparison import assert_matches_sql

QUERIES_WITH_SPECS = [name for name in QUERIES if name in list_spec_names()]


@pytest.fixture(scope="module")
def generated(request, spark, small_dir):
    return prefetch_query_results(request, lambda name: QUERIES[name](spark, small_dir))


@pytest.fixture(scope="module")
def awkward(request, spark, awkward_dir):
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    return prefetch_query_results(
        request, lambda name: QUERIES[name](no_coalesce_session, awkward_dir)
    )


@pytest.fixture(scope="module")
def empty(request, spark, empty_dir):
    return prefetch_query_results(request, lambda name: QUERIES[name](spark, empty_dir))


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_query_matches_spec_on_generated_tables(generated, small_dir, name):
    assert_matches_sql(generated[name].result(), load_spec(name), small_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_query_matches_spec_on_edge_case_tables(awkward, awkward_dir, name):
    assert_matches_sql(awkward[name].result(), load_spec(name), awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(empty, empty_dir, name):
    if name in QUERIES_WITH_SPECS:
        assert_matches_sql(empty[name].result(), load_spec(name), empty_dir)
    else:
        assert empty[name].result().isEmpty()
