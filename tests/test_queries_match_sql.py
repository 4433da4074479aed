"""Compare every query that has a SQL equivalent with its reference statement, using dirty and skewed data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_rows, run_sql
from tickerloom.cli import get_named_queries
from tickerloom.queries.sql import has_statement, statement

QUERIES = {
    name: query for name, query in get_named_queries().items() if has_statement(name)
}

# These results are rounded to eight decimals, so the two engines may differ by one in the last decimal place.
EIGHT_DECIMAL_QUERIES = {"extended_ranking"}


@pytest.fixture(scope="module")
def results(request, spark, rough_data):
    """Yield futures for the selected queries, run concurrently because a single query leaves most cores idle."""
    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, rough_data).toArrow(), QUERIES[name]
            )
            for name in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(name, results, rough_data):
    expected = run_sql(statement(name), rough_data)
    assert len(expected) > 0
    assert_same_rows(
        results[name].result(),
        expected,
        tolerance=2e-8 if name in EIGHT_DECIMAL_QUERIES else 1e-9,
    )
