"""Runs the queries of a parametrised test concurrently. On small inputs a single query leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from starmill.operators.staging import materialize


def prefetch_query_results(
    request: pytest.FixtureRequest, query: Callable[[str], DataFrame]
) -> dict[str, Future[DataFrame]]:
    """Materialize ``query`` for the ``name`` parameter of every selected test that uses the requesting fixture."""
    dependent_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = dict.fromkeys(
        test.callspec.params["name"]
        for test in dependent_tests
        if test.module is request.module
    )
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(lambda name: materialize(query(name)), name)
            for name in names
        }
