"""Check each query that has reference SQL against the result of running that SQL in DuckDB."""

import pytest

from musterbook.queries import (
    backups,
    estimates,
    exchange,
    history,
    loading,
    matching,
    quality,
    reports,
    streams,
    trends,
)
from tests.comparing import assert_matches_sql, build_query_sql_cases

_LARGE_JOIN_MODULES = (backups, estimates, loading, matching, trends)
_ALL_MODULES = (*_LARGE_JOIN_MODULES, exchange, history, quality, reports, streams)


@pytest.mark.parametrize(("query", "statement"), build_query_sql_cases(*_ALL_MODULES))
def test_query_matches_reference_sql(spark, any_data, query, statement):
    assert_matches_sql(query(spark, any_data), statement, any_data)


@pytest.mark.parametrize(
    ("query", "statement"), build_query_sql_cases(*_LARGE_JOIN_MODULES)
)
def test_query_matches_reference_sql_with_broadcast_disabled(
    spark, no_broadcast, awkward_data, query, statement
):
    assert_matches_sql(query(spark, awkward_data), statement, awkward_data)
