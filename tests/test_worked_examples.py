"""Test queries against expected results calculated by hand, independently of their SQL statements."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from starmill.catalog import QUERIES
from tests.ahead import prefetch_query_results
from tests.comparison import assert_rows_equal
from tests.samples import SHOP, write_sources
from tests.worked_examples import EXAMPLES


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("examples")

    def run_query(name: str) -> DataFrame:
        return QUERIES[name](
            spark, write_sources(folder / name, SHOP | EXAMPLES[name].tables)
        )

    return prefetch_query_results(request, run_query)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_result_matches_worked_example(results, name):
    assert_rows_equal(
        results[name].result().filter(EXAMPLES[name].shown), EXAMPLES[name].rows
    )
