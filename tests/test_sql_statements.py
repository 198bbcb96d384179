"""Tests that each query with a reference SQL statement returns the same result as that statement."""

from shelfspark.cli import discover_queries
from shelfspark.plans.statements import sql_files, build_sql_statement
from tests.helpers import SqlResults, assert_frames_equal, parametrize_queries


@parametrize_queries(*(name for name in discover_queries() if name in sql_files()))
def test_query_matches_reference_sql(query, result, query_runs, sql):
    assert len(result) > 0
    assert query_runs[query].result().schema.types == sql.arrow(query).schema.types
    assert_frames_equal(result, sql.arrow(query))


def test_sql_statement_includes_its_dependencies(data_dir, sql):
    assert_frames_equal(
        SqlResults(data_dir).connection.sql(build_sql_statement("market_sizes")).df(),
        sql["market_sizes"],
    )
