"""Every query that SQL can state returns exactly what its statement does in DuckDB."""

import os

import pytest

from footfall import Settings
from footfall.plans import streams
from tests.helpers import assert_matches_sql, check_concurrently
from tests.statements import STATEMENTS


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_its_statement(spark, small_dir, awkward_dir, empty_dir, query):
    """On ordinary, awkward and empty tables, and for streams also in many deliveries."""
    cases = [(small_dir,), (awkward_dir,), (empty_dir,)]
    if query.__module__ == streams.__name__:
        a_third = os.path.getsize(f"{awkward_dir}/page_visits.parquet") // 3
        cases.append((awkward_dir, Settings(delivery_bytes=a_third)))

    def check(session, arguments):
        assert_matches_sql(query(session, *arguments), arguments[0], STATEMENTS[query])

    check_concurrently(spark, check, cases)
