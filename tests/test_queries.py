"""Compare each catalog query with its reference SQL on realistic, edge-case and empty tables."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.compare import assert_same_rows, run_sql
from wickline.queries.catalog import all_queries

QUERIES = all_queries()


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a single small query underutilizes Spark."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name].run(spark, data_dir).toArrow()

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_items]
    if not os.environ.get("TEST_DATA_DIR"):
        cases = [case for case in cases if case["tables"] != "sample"]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(f"{case['tables']}_dir")
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query(request, results, name, tables):
    data_dir = request.getfixturevalue(f"{tables}_dir")
    actual = results[name, tables].result()
    if QUERIES[name].sql:
        assert_same_rows(actual, run_sql(QUERIES[name].sql, data_dir))
    elif tables == "empty":
        assert actual.num_rows == 0
    if tables != "empty":
        assert actual.num_rows > 0
