"""Check each query against its reference SQL statement, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from echolake.registry import all_queries
from echolake.statements import has_statement, build_statement
from tests.support import assert_matches_sql

QUERIES = all_queries()
# Exclude the migration query: it returns column metadata even when its tables are empty.
QUERIES_WITHOUT_SQL = [
    name for name in QUERIES.keys() - {"warehouse_migration"} if not has_statement(name)
]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare_with_sql(name, data_dir):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), build_statement(name), data_dir
        )

    selected_cases = [
        (test.callspec.params["name"], test.callspec.params["data"])
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, data_fixture): pool.submit(
            compare_with_sql, name, request.getfixturevalue(data_fixture)
        )
        for name, data_fixture in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_query_without_sql_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
