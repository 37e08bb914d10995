"""Check that each query with a SQL equivalent matches it on typical, edge-case and empty data."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest

from claimlake.registry import discover_queries
from claimlake.sqlspec import get_query_sql
from tests.comparison import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in discover_queries().items() if get_query_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict]:
    """Run the selected comparisons in a thread pool, since each is mostly idle on small tables."""

    def compare(name: str, data_dir: str) -> None:
        assert_matches_sql(
            QUERIES_WITH_SQL[name](spark, data_dir), QUERIES_WITH_SQL[name], data_dir
        )

    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (name, dataset): pool.submit(
            compare, name, request.getfixturevalue(f"{dataset}_dir")
        )
        for name, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["small", "awkward", "empty"])
def test_query_matches_sql(comparisons, name, data):
    comparisons[name, data].result()
