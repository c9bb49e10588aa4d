"""Tests that every built-in query matches its SQL definition on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tests.definitions import SQL_DEFINITIONS
from tests.sessions import create_shuffle_session


@pytest.fixture(scope="module")
def checks(request, spark):
    """Yield a future per selected test case. Cases run concurrently because each mostly waits on small Spark jobs."""

    def check_query(query, tables_dir: str, use_shuffle_session: bool) -> int:
        session = (
            create_shuffle_session(spark) if use_shuffle_session else spark.newSession()
        )
        return assert_matches_sql(
            query(session, tables_dir), SQL_DEFINITIONS[query], tables_dir
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["query"], case["tables"]): pool.submit(
                check_query,
                case["query"],
                request.getfixturevalue(case["tables"]),
                case["tables"] == "odd_tables",
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_DEFINITIONS, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["small_tables", "odd_tables", "empty_tables"])
def test_query_matches_sql_definition(checks, tables, query):
    row_count = checks[query, tables].result()
    assert row_count > 0 or tables != "odd_tables"
