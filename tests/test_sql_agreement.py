"""Tests that every query expressible in SQL matches its reference statement run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from crewlens.catalog import JOBS
from tests.statements import STATEMENTS
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Yield futures for the selected comparisons, run in parallel as each leaves most cores idle."""

    def compare(name, data_dir):
        assert_matches_sql(JOBS[name](spark, data_dir), data_dir, STATEMENTS[name])

    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    selected_params = [
        (test.callspec.params["name"], test.callspec.params["data"])
        for test in module_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, data): pool.submit(compare, name, request.getfixturevalue(data))
        for name, data in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["medium_data", "odd_data", "empty_data"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_result_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
