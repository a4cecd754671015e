"""Test that queries match their plain SQL equivalents and handle empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_matches_sql
from tillroll.cli import discover_queries
from tillroll.plain_sql import PACKAGES, load_statements

QUERIES = discover_queries()
STATEMENTS = {
    name: sql for package in PACKAGES for name, sql in load_statements(package).items()
}


def run_queries_concurrently(spark, root, names) -> dict:
    """Return a future per query. Run concurrently because tiny inputs leave most cores idle."""
    with ThreadPoolExecutor(5) as pool:
        return {
            n: pool.submit(lambda n=n: QUERIES[n](spark, root).checkpoint())
            for n in names
        }


@pytest.fixture(scope="module")
def awkward_results(spark, awkward_root):
    return run_queries_concurrently(spark, awkward_root, STATEMENTS)


@pytest.fixture(scope="module")
def empty_results(spark, empty_root):
    return run_queries_concurrently(spark, empty_root, QUERIES)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_edge_cases(awkward_root, awkward_results, name):
    assert (
        assert_matches_sql(
            awkward_results[name].result(), STATEMENTS[name], awkward_root
        )
        > 0
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(empty_root, empty_results, name):
    result = empty_results[name].result()
    if name in STATEMENTS:
        assert_matches_sql(result, STATEMENTS[name], empty_root)
    else:
        assert result.isEmpty()
